"""Keyed time series: one row per key and time, a row index, and halo blocks.

Windows over a series count rows, not time. A plain ``Window.partitionBy(key)`` would put a
whole series into one task, and one detector may hold a large share of all rows. Instead:

1. ``latest_per_time`` keeps one reading per (key, time), shuffling once on (key, day).
2. ``with_row_index`` numbers rows in time order per key from per-day counts: each
   (key, day) holds at most a day of readings, so no task ever sees a whole series.
3. ``with_halo_blocks`` cuts the index into blocks of ``block_rows`` and copies the rows a
   window needs from the neighbouring blocks (``back`` rows before, ``fwd`` after) into each
   block. Windows then run per (key, block) and only the rows a block owns are kept.

The number of partitions of both shuffles follows the number of rows, so that a task's memory stays the same
however long the archive is.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluxcast.functions.scalar import nan_to_null, quality_masked, unit_scale
from fluxcast.session import written

IDX = "_idx"
PART = "_part"
OWN = "_own"
NROWS = "_nrows"
DAY = "_day"

MICROS_PER_DAY = 86_400_000_000
DEFAULT_BLOCK_ROWS = 1 << 16
#: Rows that a task gets on average where a series is dealt out by day; it sorts them.
DAY_TASK_ROWS = 1 << 18
#: Days (of all series) whose offsets are sent to every task, about 100 bytes each. The rows are only shuffled for more.
SHARED_DAYS = 1 << 20


@dataclass(frozen=True)
class SeriesSpec:
    """How a table forms series: key columns, time column and the regular step."""

    keys: tuple[str, ...] = ("detector_id",)
    time: str = "time"
    step_seconds: int = 60

    @property
    def key_cols(self) -> list[str]:
        return list(self.keys)


DETECTOR_MINUTES = SeriesSpec()
DETECTOR_HOURS = SeriesSpec(step_seconds=3600)


def day_bucket(time: str | Column, bucket_micros: int = MICROS_PER_DAY) -> Column:
    t = F.col(time) if isinstance(time, str) else time
    return F.floor(F.unix_micros(t) / F.lit(bucket_micros)).cast("long")


def partitions_for(rows: int, task_rows: int) -> int:
    """Partitions that hold ``task_rows`` rows each on average; two at least, so that rows stay dealt out by their keys."""
    return max(2, -(-rows // task_rows))


def latest_per_time(readings: DataFrame, spec: SeriesSpec = DETECTOR_MINUTES,
                    order_by: Sequence[str] = ("received_at", "source_file"),
                    carry: Sequence[str] = ("xrsb_flux", "xrsb_flag", "electron_correction_flag"),
                    bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """One row per (key, time): the reading with the greatest ``order_by`` values wins.

    The shuffle is on (key, day), which also serves the row index that follows, so the
    series costs one exchange of the fact rows up to here.
    """
    keys = spec.key_cols
    picked = F.max(F.struct(*[F.col(c) for c in (*order_by, *carry)])).alias("_pick")
    return (
        readings.select(*keys, spec.time, *order_by, *carry)
        .withColumn(DAY, day_bucket(spec.time, bucket_micros))
        .repartition(partitions_for(readings.count(), DAY_TASK_ROWS), *keys, DAY)
        .groupBy(*keys, DAY, spec.time)
        .agg(picked)
        .select(*keys, DAY, spec.time, *[F.col(f"_pick.{c}").alias(c) for c in (*order_by, *carry)])
    )


def series_frame(readings: DataFrame, spec: SeriesSpec = DETECTOR_MINUTES,
                 bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """The cleaned archive series: latest reading per (key, time), flux scaled by 1e6 with
    NaN as null (``x``), and whether the quality flags mask the row (``masked``)."""
    s = latest_per_time(readings, spec, bucket_micros=bucket_micros)
    return s.select(
        *spec.key_cols, DAY, spec.time,
        nan_to_null(unit_scale("xrsb_flux")).alias("x"),
        quality_masked("xrsb_flag", "electron_correction_flag").alias("masked"),
    )


def with_row_index(series: DataFrame, spec: SeriesSpec = DETECTOR_MINUTES,
                   bucket_micros: int = MICROS_PER_DAY,
                   order: Sequence[str | Column] | None = None) -> DataFrame:
    """Add ``_idx`` (0-based position in time order within the key) and ``_nrows``.

    Rows are numbered within their (key, day), where the shuffle before has put them, and written
    once to the work folder. Each day's offset comes from the days' row counts, read back from
    one narrow column, so the input is read and shuffled only once. The counts are about a thousand times
    fewer than the rows and go to every task; only beyond ``SHARED_DAYS`` are the rows dealt out by day once more.
    Times must be unique per key. With ``order`` the rows are numbered in that order
    instead, which must agree with the order of ``_day`` (set by the caller).
    """
    return _counted_index(series, spec, bucket_micros, order)[0]


def _counted_index(series: DataFrame, spec: SeriesSpec, bucket_micros: int,
                   order: Sequence[str | Column] | None = None) -> tuple[DataFrame, int]:
    """``with_row_index``, and the number of rows, which the files written know."""
    keys = spec.key_cols
    if DAY not in series.columns:
        series = series.withColumn(DAY, day_bucket(spec.time, bucket_micros))
    within = Window.partitionBy(*keys, DAY).orderBy(*(order or [spec.time]))
    numbered = written(series.withColumn("_nth", F.row_number().over(within).cast("long")), "numbered")
    rows = numbered.count()
    counts = written(numbered.groupBy(*keys, DAY).agg(F.max("_nth").alias("_n")), "numbered-days")
    by_key = Window.partitionBy(*keys)
    offsets = counts.select(
        *keys, DAY,
        F.coalesce(
            F.sum("_n").over(by_key.orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).cast("long").alias("_off"),
        F.sum("_n").over(by_key).cast("long").alias(NROWS),
    )
    if counts.count() <= SHARED_DAYS:
        offsets = F.broadcast(offsets)
    else:
        numbered = numbered.repartition(partitions_for(rows, DAY_TASK_ROWS), *keys, DAY)
    indexed = (
        numbered.join(offsets, [*keys, DAY])
        .withColumn(IDX, F.col("_off") + F.col("_nth") - F.lit(1))
        .drop("_off", "_nth")
    )
    return indexed, rows


def with_halo_blocks(indexed: DataFrame, spec: SeriesSpec, back: int, fwd: int,
                     block_rows: int = DEFAULT_BLOCK_ROWS, rows: int | None = None) -> DataFrame:
    """Copy each row into the blocks whose windows need it and hash-partition by block.

    There is a partition for every ``DEFAULT_BLOCK_ROWS`` of the ``rows``, which are counted if not given.

    A row at offset ``o`` of block ``b`` also goes to block ``b + 1`` when ``o >= B - back``
    and to ``b - 1`` when ``o < fwd``. ``_own`` marks the copy in the row's own block.
    The extra volume is ``(back + fwd) / block_rows`` of the input.
    """
    if back > block_rows or fwd > block_rows:
        raise ValueError(f"block_rows={block_rows} must cover the halo (back={back}, fwd={fwd})")
    keys = spec.key_cols
    blk = F.floor(F.col(IDX) / F.lit(block_rows)).cast("long")
    off = F.col(IDX) - blk * F.lit(block_rows)
    last_blk = F.floor((F.col(NROWS) - F.lit(1)) / F.lit(block_rows)).cast("long")
    targets = F.filter(
        F.array(
            blk,
            F.when((off >= F.lit(block_rows - back)) & (blk < last_blk), blk + 1),
            F.when((off < F.lit(fwd)) & (blk > 0), blk - 1),
        ),
        lambda t: t.isNotNull(),
    )
    return (
        indexed.withColumn("_blk", blk)
        .withColumn(PART, F.explode(targets))
        .withColumn(OWN, F.col(PART) == F.col("_blk"))
        .drop("_blk")
        .repartition(partitions_for(indexed.count() if rows is None else rows, DEFAULT_BLOCK_ROWS), *keys, PART)
    )


def owned_rows(df: DataFrame) -> DataFrame:
    """Drop the halo copies and the helper columns."""
    helpers = [c for c in (PART, OWN, NROWS, DAY) if c in df.columns]
    return df.filter(F.col(OWN)).drop(*helpers)


def block_window(spec: SeriesSpec) -> Window:
    """Row order within a (key, block) partition."""
    return Window.partitionBy(*spec.key_cols, PART).orderBy(IDX)


def prepared_series(series: DataFrame, spec: SeriesSpec, back: int, fwd: int,
                    block_rows: int = DEFAULT_BLOCK_ROWS,
                    bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Row index plus halo blocks: ready for row-counting windows."""
    indexed, rows = _counted_index(series, spec, bucket_micros)
    return with_halo_blocks(indexed, spec, back, fwd, block_rows, rows)
