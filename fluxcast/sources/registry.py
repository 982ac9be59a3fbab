"""The model registry: saved models, and an append-only table of versions and their aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxcast.sources.tables import read_if_present

#: The trained forecaster, and the comparison of two plain forecasts, which never serves.
FORECASTER = "flux-forecaster"
COMPARISON = "flux-comparison"

VERSIONS = T.StructType([
    T.StructField("artifact_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("aliases", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
])


def versions(spark: SparkSession, registry: str, artifact: str = FORECASTER) -> DataFrame:
    """All registered versions of one artifact."""
    return read_if_present(spark, f"{registry}/versions", VERSIONS).filter(F.col("artifact_name") == artifact)


def register_version(spark: SparkSession, registry: str, version: str, run_id: str | None, metrics: dict,
                     promoted: bool, artifact: str = FORECASTER) -> None:
    """Append a version row; aliases are 'latest' and, when promoted, 'production'."""
    aliases = ["latest", "production"] if promoted else ["latest"]
    row = (artifact, version, aliases, None, run_id, {k: float(v) for k, v in metrics.items() if v is not None})
    spark.createDataFrame([row], VERSIONS).withColumn(
        "created_at", F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss.SSSSSS")).write.mode("append").parquet(f"{registry}/versions")


def production_version(spark: SparkSession, registry: str, artifact: str = FORECASTER) -> tuple[str, str | None] | None:
    """Version and run of the newest row with the 'production' alias, or None."""
    row = versions(spark, registry, artifact).filter(F.array_contains("aliases", "production")).orderBy(
        F.desc("created_at"), F.desc("version")).first()
    return None if row is None else (row["version"], row["run_id"])
