"""Time splits without leakage: a purged holdout and purged, expanding CV folds.

Bounds are computed once from the pooled time range (two scalars) with exact integer
microsecond arithmetic, then applied as literal predicates, so the split itself is a
filter that prunes store partitions and never shuffles.

Holdout: ``s = floor_minute(max − 0.2·span)``; test is ``time ≥ s``; train is
``time < s − 24 h``; rows in between are purged. Folds (on the train rows): ``d = span // 10``;
fold 0 ends at ``max``; fold k validates ``[s_k, end_k]`` with ``s_k = floor_minute(end_k − d)``
and trains on ``time < s_k − 24 h``; ``end_{k+1} = s_k − 1 min``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
DAY_US = 86_400_000_000
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_us(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.astimezone(dt.timezone.utc)
    delta = t - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_us(us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=us)


def floor_minute_us(us: int) -> int:
    return (us // MINUTE_US) * MINUTE_US


@dataclass(frozen=True)
class Window:
    """A validation (or test) window and the exclusive end of its training rows (µs)."""

    fold: int
    start: int
    end: int
    train_end: int


def time_range(df: DataFrame, time: str = "time") -> tuple[int, int] | None:
    row = df.agg(F.min(time).alias("lo"), F.max(time).alias("hi")).first()
    if row["lo"] is None:
        return None
    return to_us(row["lo"]), to_us(row["hi"])


def holdout_window(lo: int, hi: int, test_fraction: tuple[int, int] = (1, 5),
                   purge_us: int = DAY_US) -> Window:
    num, den = test_fraction
    span = hi - lo
    start = ((den * hi - num * span) // (den * MINUTE_US)) * MINUTE_US
    return Window(-1, start, hi, start - purge_us)


def cv_windows(lo: int, hi: int, folds: int = 5, divisor: int = 10, purge_us: int = DAY_US) -> list[Window]:
    d = (hi - lo) // divisor
    end = hi
    out = []
    for k in range(folds):
        start = floor_minute_us(end - d)
        out.append(Window(k, start, end, start - purge_us))
        end = start - MINUTE_US
    return out


def _lit_ts(us: int):
    return F.timestamp_micros(F.lit(us))


def assign_holdout(df: DataFrame, window: Window, time: str = "time") -> DataFrame:
    """Add ``split`` ('train' or 'test'); purged rows are dropped."""
    t = F.col(time)
    split = F.when(t >= _lit_ts(window.start), F.lit("test")).when(t < _lit_ts(window.train_end), F.lit("train"))
    return df.withColumn("split", split).filter(F.col("split").isNotNull())


def assign_folds(df: DataFrame, windows: list[Window], time: str = "time") -> DataFrame:
    """One row per (fold, member row) with ``role`` 'train' or 'validation'. A row may be in
    several folds; the copies are bounded by the number of folds."""
    t = F.col(time)
    tags = F.array(*[
        F.when((t >= _lit_ts(w.start)) & (t <= _lit_ts(w.end)),
               F.struct(F.lit(w.fold).alias("fold"), F.lit("validation").alias("role")))
        .when(t < _lit_ts(w.train_end), F.struct(F.lit(w.fold).alias("fold"), F.lit("train").alias("role")))
        for w in windows])
    return df.select("*", F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("_f")) \
        .select(F.col("_f.fold").alias("fold"), *df.columns, F.col("_f.role").alias("role"))


def fold_masks(windows: list[Window], time: str = "time") -> tuple[Column, Column]:
    """The folds that a row trains and those that it validates, as bit masks, so that each row is kept once."""
    t = F.col(time)
    held = [(t >= _lit_ts(w.start)) & (t <= _lit_ts(w.end)) for w in windows]
    total = lambda conditions: reduce(Column.__add__, [F.when(c, 1 << w.fold).otherwise(0) for c, w in zip(conditions, windows)]).cast("long")
    return total([~h & (t < _lit_ts(w.train_end)) for h, w in zip(held, windows)]), total(held)


def bounds_frame(spark, windows: list[Window]) -> DataFrame:
    rows = [(w.fold, from_us(w.start), from_us(w.end), from_us(w.train_end)) for w in windows]
    return spark.createDataFrame(rows, "fold int, window_start timestamp, window_end timestamp, train_end timestamp")
