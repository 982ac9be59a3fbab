"""The backfill job: the whole archive to the offline feature store.

Scan (declared schema) → latest reading per (detector, time) → scale, NaN to null → mask
by the quality flags → forward fill → label and features (row windows over halo blocks)
→ complete rows → year, month → partitioned write with dynamic overwrite. No minute grid
is built: windows count rows in time order, so gaps and off-minute rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.functions.scalar import calendar_parts
from fluxcast.operators.features import complete_rows, feature_set
from fluxcast.operators.series import DEFAULT_BLOCK_ROWS, series_frame
from fluxcast.session import ensure_utc, new_work_dir
from fluxcast.sources import stores
from fluxcast.sources.tables import read_table

# Store folders already built in this session, by input folder: later jobs that only read
# the store reuse them instead of recomputing the backfill.
_BUILT: dict[tuple[str, str], str] = {}


def labelled_rows(readings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Complete labelled feature rows of every detector in ``readings``, with year and month."""
    rows = complete_rows(feature_set(series_frame(readings), block_rows=block_rows))
    return rows.select("*", *[c.alias(n) for n, c in calendar_parts("time").items()])


def backfill_rows(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The labelled rows of the whole archive."""
    ensure_utc(spark)
    return labelled_rows(read_table(spark, data_dir, "flux_readings"), block_rows)


def run_backfill(spark: SparkSession, data_dir: str, store_root: str,
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> str:
    """Compute and write the offline store at ``store_root``; a rerun replaces only the
    months it writes."""
    stores.write_offline(backfill_rows(spark, data_dir, block_rows), store_root)
    return store_root


def built_store(spark: SparkSession, data_dir: str) -> str:
    """The offline store of ``data_dir`` built in this session (built on first use).

    Callers must not modify it; jobs that append lay a store of their own over it (``own_store``).
    """
    key = (spark.sparkContext.applicationId, data_dir)
    root = _BUILT.get(key)
    if root is None:
        root = run_backfill(spark, data_dir, new_work_dir(spark, "offline-store"))
        _BUILT[key] = root
    return root


def own_store(spark: SparkSession, data_dir: str) -> str:
    """A store of one's own on top of the backfilled one, for a job that appends to it; no rows are copied."""
    return stores.lay_over(spark, built_store(spark, data_dir), new_work_dir(spark, "offline-store"))


def backfill_offline_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offline store from the whole archive and return it as read back."""
    root = run_backfill(spark, data_dir, new_work_dir(spark, "offline-store"))
    return stores.read_offline(spark, root)


def offline_store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backfilled store read back as one table, year and month from the folder names."""
    return stores.read_offline(spark, built_store(spark, data_dir))


def offline_store_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backfill rows as a store, write them again (a no-op by dynamic overwrite),
    and return the store read back."""
    root = new_work_dir(spark, "offline-store")
    rows = stores.read_offline(spark, built_store(spark, data_dir))
    stores.write_offline(rows, root)
    stores.write_offline(stores.read_offline(spark, built_store(spark, data_dir)), root)
    return stores.read_offline(spark, root)


def partition_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-month partitions of the backfill rows, each with its file stamp (earliest time
    as yyyyMMdd_HHmmss UTC) and row count."""
    rows = stores.read_offline(spark, built_store(spark, data_dir))
    return rows.groupBy("year", "month").agg(
        F.date_format(F.min("time"), "yyyyMMdd_HHmmss").alias("batch_stamp"),
        F.count(F.lit(1)).alias("rows"))


def table_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the backfill rows equal the same rows written and read back, as multisets."""
    left = backfill_rows(spark, data_dir)
    right = stores.read_offline(spark, built_store(spark, data_dir))
    return multiset_difference(left.select(*stores.OFFLINE_COLUMNS), right, ["detector_id", *stores.PARTITIONS])


def unlike_groups(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The groups of ``keys`` whose rows are not the same on both sides, by count and two sums of row hashes."""
    hashes = [F.xxhash64(*left.columns), F.xxhash64(F.lit(1), *left.columns)]
    side = lambda df, sign: df.select(*keys, F.lit(sign).cast("long").alias("_n"), *[
        (h.cast("decimal(20,0)") * F.lit(sign)).alias(f"_h{i}") for i, h in enumerate(hashes)])
    return side(left, 1).unionByName(side(right, -1)).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("_n", "_h0", "_h1")]).filter("_n <> 0 or _h0 <> 0 or _h1 <> 0").select(*keys)


def multiset_difference(left: DataFrame, right: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(equal, only_left, only_right): rows of one side without an equal row on the other,
    with multiplicity; doubles compare exactly and nulls equal nulls.

    With ``keys`` the rows are first summed up by these columns, and only groups whose sums differ are compared row by row.
    """
    right = right.select(*left.columns)
    if keys:
        unlike = unlike_groups(left, right, keys).checkpoint(eager=True)
        if unlike.isEmpty():
            return left.sparkSession.createDataFrame([(True, 0, 0)], "equal boolean, only_left long, only_right long")
        same = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in keys]
        left, right = (df.alias("_l").join(unlike.alias("_r"), same, "left_semi") for df in (left, right))
    only_left = left.exceptAll(right).select(F.lit(1).alias("_l"), F.lit(0).alias("_r"))
    only_right = right.exceptAll(left).select(F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    counts = only_left.unionByName(only_right).agg(
        F.coalesce(F.sum("_l"), F.lit(0)).cast("long").alias("only_left"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("only_right"))
    return counts.select(((F.col("only_left") == 0) & (F.col("only_right") == 0)).alias("equal"),
                         "only_left", "only_right")
