"""Declared schemas of the input tables and a checked reader."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FLUX_READINGS = T.StructType([
    T.StructField("detector_id", T.LongType()),
    T.StructField("platform_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("xrsb_flux", T.DoubleType()),
    T.StructField("xrsb_flag", T.IntegerType()),
    T.StructField("electron_correction_flag", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

FEED_PULLS = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("detector_id", T.LongType()),
    T.StructField("pulled_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

ARCHIVE_LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("platform_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

PLATFORMS = T.StructType([
    T.StructField("platform_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("slot_longitude_deg", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("commissioned_at", T.TimestampType()),
    T.StructField("decommissioned_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

DETECTORS = T.StructType([
    T.StructField("detector_id", T.LongType()),
    T.StructField("platform_id", T.LongType()),
    T.StructField("serial", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("unit_model", T.StringType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("retired_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "flux_readings": FLUX_READINGS,
    "feed_pulls": FEED_PULLS,
    "archive_listings": ARCHIVE_LISTINGS,
    "platforms": PLATFORMS,
    "detectors": DETECTORS,
    "score_requests": SCORE_REQUESTS,
}


class SchemaMismatch(ValueError):
    """A source's stored columns do not have the declared names and types."""


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table on any file system Spark can reach; empty if nothing is there yet.

    Only a missing path counts as empty. Every other error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one input table with its declared schema; a stored type that differs is an error."""
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    if check:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)
