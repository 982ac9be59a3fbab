"""The offline feature store (Parquet partitioned by year and month) and the online
snapshot store (Parquet partitioned by detector), with idempotent writes.

An offline store may lie on top of another one: it then holds only the rows added to it and the months it
replaced, and reads merge both, so that nobody copies a store to change it. Beside its rows every store keeps a small
table of each detector's latest stored time, so that finding what is new needs no scan. Folders starting with an
underscore hold these notes; readers of Parquet skip them.

Plain Parquet has no transaction spanning both stores, so every write here is safe to
repeat: the offline append skips rows whose (detector_id, time) is already stored, and a
snapshot write replaces only the partitions of the detectors it carries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxcast.operators.features import MINUTE_FEATURES
from fluxcast.sources.tables import read_if_present

KEY = ["detector_id", "time"]
PARTITIONS = ["year", "month"]

FEATURE_FIELDS = [
    T.StructField("detector_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("xrsb_flux", T.DoubleType()),
    T.StructField(MINUTE_FEATURES.label_name, T.DoubleType()),
    *[T.StructField(n, T.DoubleType()) for n in MINUTE_FEATURES.feature_names[:-1]],
    T.StructField(MINUTE_FEATURES.crossings, T.LongType()),
]
FEATURE_COLUMNS = [f.name for f in FEATURE_FIELDS]
OFFLINE_SCHEMA = T.StructType([*FEATURE_FIELDS, T.StructField("year", T.IntegerType()),
                               T.StructField("month", T.IntegerType())])
OFFLINE_COLUMNS = OFFLINE_SCHEMA.fieldNames()
ONLINE_SCHEMA = T.StructType([
    *[f for f in FEATURE_FIELDS if f.name != "detector_id"],
    T.StructField("written_at", T.TimestampType()),
    T.StructField("detector_id", T.LongType()),
])


_PARENT = T.StructType([T.StructField("path", T.StringType())])
_MONTHS = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])
_LATEST = T.StructType([T.StructField("detector_id", T.LongType()), T.StructField("latest_time", T.TimestampType())])


def month_number() -> Column:
    """Year and month as one number, for comparisons that leave out whole folders."""
    return F.col("year") * 12 + F.col("month")


def lay_over(spark: SparkSession, base: str, root: str) -> str:
    """Start a store at ``root`` on top of the one at ``base``, which it only reads and which must not change."""
    spark.createDataFrame([(base,)], _PARENT).coalesce(1).write.parquet(f"{root}/_parent")
    latest_stored_times(spark, base).coalesce(1).write.parquet(f"{root}/_latest")
    return root


def read_offline(spark: SparkSession, root: str) -> DataFrame:
    """The whole offline store; year and month come from the folder names."""
    own = read_if_present(spark, root, OFFLINE_SCHEMA).select(*OFFLINE_COLUMNS)
    below = read_if_present(spark, f"{root}/_parent", _PARENT).first()
    if below is None:
        return own
    replaced = [r[0] for r in read_if_present(spark, f"{root}/_replaced", _MONTHS).select(month_number()).distinct().collect()]
    return read_offline(spark, below["path"]).filter(~month_number().isin(replaced)).unionByName(own)


def write_offline(rows: DataFrame, root: str, emptied: Iterable[tuple[int, int]] = ()) -> None:
    """Write complete rows partitioned by year and month, replacing only the months written.

    Each task writes the months its rows fall in, so there is no shuffle by month and no
    single task per month. ``emptied`` lists months that have no rows any more.
    """
    spark = rows.sparkSession
    (rows.select(*OFFLINE_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(root))
    for year, month in emptied:
        # Replacing partitions leaves a month alone that gets no rows.
        spark.createDataFrame([], OFFLINE_SCHEMA).drop(*PARTITIONS).write.mode("overwrite").parquet(f"{root}/year={year}/month={month}")
    if not read_if_present(spark, f"{root}/_parent", _PARENT).isEmpty():
        written = rows.select(*PARTITIONS).distinct().union(spark.createDataFrame(list(emptied), _MONTHS))
        written.coalesce(1).write.mode("append").parquet(f"{root}/_replaced")
    _scanned_latest(spark, root).coalesce(1).write.mode("overwrite").parquet(f"{root}/_latest")


def append_offline(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Append the rows of ``batch`` whose (detector_id, time) is not stored yet.

    Only the months from the batch's first to its last are read. The new rows are
    checkpointed before the append, so the read of the store finishes before the store
    changes; the latest times follow last, so that a repeat after a stop completes both. Returns the appended rows.
    """
    batch = batch.select(*OFFLINE_COLUMNS).checkpoint(eager=True)
    first, last = batch.agg(F.min(month_number()), F.max(month_number())).first()
    if first is None:
        return batch
    known = latest_stored_times(spark, root)
    if read_if_present(spark, f"{root}/_latest", _LATEST).isEmpty():
        known.coalesce(1).write.mode("append").parquet(f"{root}/_latest")
    years = F.col("year").between((first - 1) // 12, (last - 1) // 12)
    stored = read_offline(spark, root).filter(years & month_number().between(first, last)).select(*KEY, *PARTITIONS)
    fresh = batch.join(stored, [*KEY, *PARTITIONS], "left_anti")
    fresh = fresh.checkpoint(eager=True)
    if not fresh.isEmpty():
        fresh.write.mode("append").partitionBy(*PARTITIONS).parquet(root)
    batch.groupBy("detector_id").agg(F.max("time").alias("latest_time")).coalesce(1).write.mode("append").parquet(f"{root}/_latest")
    return fresh


def compact_offline(spark: SparkSession, root: str, files: int = 32) -> list[tuple[int, int]]:
    """Rewrite months that appends have cut into more than ``files`` files; returns these months.

    A store on top of another one takes over the rewritten months in whole. The rows stay the same.
    """
    own = read_if_present(spark, root, OFFLINE_SCHEMA)
    many = [tuple(r)[:2] for r in own.select(*PARTITIONS, F.input_file_name().alias("file")).groupBy(*PARTITIONS).agg(
        F.count_distinct("file").alias("n")).where(F.col("n") > files).collect()]
    if many:
        # A stop between writing and noting the months leaves rows twice, which end here.
        rows = read_offline(spark, root).filter(month_number().isin([12 * y + m for y, m in many])).dropDuplicates(KEY)
        write_offline(rows.repartition(*PARTITIONS, F.pmod("detector_id", F.lit(max(1, files // 4)))).checkpoint(eager=True), root)
    return sorted(many)


def _scanned_latest(spark: SparkSession, root: str) -> DataFrame:
    return read_offline(spark, root).groupBy("detector_id").agg(F.max("time").alias("latest_time"))


def latest_stored_times(spark: SparkSession, root: str) -> DataFrame:
    """(detector_id, latest_time): one row per stored detector, from the store's notes.

    Only a store without notes, as another program may have written it, is scanned.
    """
    noted = read_if_present(spark, f"{root}/_latest", _LATEST)
    return _scanned_latest(spark, root) if noted.isEmpty() else noted.groupBy("detector_id").agg(F.max("latest_time").alias("latest_time"))


def read_online(spark: SparkSession, root: str) -> DataFrame:
    """Current snapshots: what was last written for each detector."""
    return read_if_present(spark, root, ONLINE_SCHEMA).select(
        "detector_id", *FEATURE_COLUMNS[1:], "written_at")


def write_online(snapshot: DataFrame, root: str, written_at=None) -> None:
    """Replace the snapshots of the detectors in ``snapshot``; others stay."""
    stamp = F.current_timestamp() if written_at is None else F.lit(written_at).cast("timestamp")
    if "written_at" not in snapshot.columns:
        snapshot = snapshot.withColumn("written_at", stamp)
    (snapshot.select(*FEATURE_COLUMNS[1:], "written_at", "detector_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("detector_id").parquet(root))


def latest_rows(df: DataFrame, keys=("detector_id",), time: str = "time") -> DataFrame:
    """All rows at each key's latest time, ties kept (a per-key max joined back)."""
    keys = list(keys)
    top = df.groupBy(*keys).agg(F.max(time).alias("_top"))
    return df.join(top, keys).filter(F.col(time) == F.col("_top")).drop("_top")


def visible_snapshots(writes: DataFrame, as_of=None, max_age_days: int = 3) -> DataFrame:
    """Snapshots the expiring bucket still holds: per detector its newest write at or before
    ``as_of`` (default: the newest write), if written less than ``max_age_days`` before it.
    Ties on written_at keep the greater pull_id."""
    if as_of is None:
        as_of = writes.agg(F.max("written_at")).first()[0]
    if as_of is None:
        return writes.select("detector_id", "pull_id", "written_at").limit(0)
    cutoff = F.lit(as_of).cast("timestamp")
    newest = writes.filter(F.col("written_at") <= cutoff).groupBy("detector_id").agg(
        F.max(F.struct("written_at", "pull_id")).alias("_w"))
    return newest.filter(F.col("_w.written_at") > cutoff - F.expr(f"INTERVAL {max_age_days} DAYS")) \
        .select("detector_id", F.col("_w.pull_id").alias("pull_id"), F.col("_w.written_at").alias("written_at"))
