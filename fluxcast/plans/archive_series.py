"""Jobs over the cleaned archive series: one feature at a time, the full feature set, the
minute grid, positional access and the hourly forecast table.

The cleaned series keeps one reading per (detector_id, time): the latest ``received_at``,
ties to the greatest ``source_file``. ``x`` is the flux × 1e6 with NaN as null. Positions
count rows in time order within a detector, not minutes.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.functions.scalar import calendar_parts, mask_value
from fluxcast.operators.features import (HOURLY_FEATURES, MINUTE_FEATURES, FeatureParams,
                                         complete_rows, feature_set as compute_features)
from fluxcast.operators.grid import upsample
from fluxcast.operators.series import (DAY, DEFAULT_BLOCK_ROWS, DETECTOR_MINUTES, IDX, SeriesSpec,
                                       owned_rows, prepared_series, series_frame, with_row_index)
from fluxcast.operators.windows import (Trailing, forward_fill, guarded, lag_rows, lead_rows,
                                        trailing_windows, upward_crossing)
from fluxcast.session import ensure_utc
from fluxcast.sources.tables import read_table

SPEC = DETECTOR_MINUTES
P = MINUTE_FEATURES


def archive_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned series of every detector (keys, ``_day``, time, x, masked)."""
    ensure_utc(spark)
    return series_frame(read_table(spark, data_dir, "flux_readings"), SPEC)


def _windowed(spark: SparkSession, data_dir: str, back: int, fwd: int, block_rows: int, build) -> DataFrame:
    s = archive_series(spark, data_dir)
    prepared = prepared_series(s, SPEC, back, fwd, block_rows)
    return owned_rows(build(prepared)).drop(IDX)


def forward_fill_limit(spark: SparkSession, data_dir: str, limit: int = P.fill_limit,
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Fill each null with the nearest earlier value among the previous ``limit`` rows."""
    return _windowed(spark, data_dir, limit, 0, block_rows, lambda df: df.select(
        "detector_id", "time", F.col("x").alias("xrsb_flux"),
        forward_fill("x", SPEC, limit).alias("filled"), IDX, "_part", "_own"))


def lag_features(spark: SparkSession, data_dir: str, lags: Sequence[int] = P.lags,
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The flux of ``n`` rows earlier in the same series, for each lag."""
    return _windowed(spark, data_dir, max(lags), 0, block_rows, lambda df: df.select(
        "detector_id", "time", F.col("x").alias("xrsb_flux"),
        *[lag_rows("x", SPEC, n).alias(f"lag_{n}") for n in lags], IDX, "_part", "_own"))


def _rolling(spark, data_dir, kind: str, width: int, min_count: int, block_rows: int, out: str):
    def build(df):
        df = trailing_windows(df, SPEC, [Trailing("x", width, (kind, "count") if kind != "mean"
                                                  else ("sum", "count"), "_r")])
        value = F.col("_r_sum") / F.col("_r_count") if kind == "mean" else F.col(f"_r_{kind}")
        return df.select("detector_id", "time", F.col("x").alias("xrsb_flux"),
                         guarded("_r_count", min_count, value).alias(out), IDX, "_part", "_own")
    return _windowed(spark, data_dir, width, 0, block_rows, build)


def rolling_max(spark: SparkSession, data_dir: str, width: int = P.roll_width,
                min_count: int = P.roll_min, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Trailing maximum over ``width`` rows, current row included, when enough values exist."""
    return _rolling(spark, data_dir, "max", width, min_count, block_rows, f"roll_max_{width}")


def rolling_mean(spark: SparkSession, data_dir: str, width: int = P.roll_width,
                 min_count: int = P.roll_min, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Trailing mean over ``width`` rows when enough values exist."""
    return _rolling(spark, data_dir, "mean", width, min_count, block_rows, f"roll_mean_{width}")


def rolling_std(spark: SparkSession, data_dir: str, width: int = P.roll_width,
                min_count: int = P.roll_min, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Trailing sample standard deviation over ``width`` rows when enough values exist."""
    return _rolling(spark, data_dir, "std", width, min_count, block_rows, f"roll_std_{width}")


def first_difference(spark: SparkSession, data_dir: str, step: int = P.diff_step,
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """x[i] − x[i−step], not divided by time."""
    return _windowed(spark, data_dir, step, 0, block_rows, lambda df: df.select(
        "detector_id", "time", F.col("x").alias("xrsb_flux"),
        (F.col("x") - lag_rows("x", SPEC, step)).alias(f"deriv_1_{step}"), IDX, "_part", "_own"))


def second_difference(spark: SparkSession, data_dir: str, step: int = P.diff_step,
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(x[i] − x[i−s]) − (x[i−s] − x[i−2s]), in that order to keep the rounding."""
    def build(df):
        l1 = lag_rows("x", SPEC, step)
        l2 = lag_rows("x", SPEC, 2 * step)
        return df.select("detector_id", "time", F.col("x").alias("xrsb_flux"),
                         ((F.col("x") - l1) - (l1 - l2)).alias(f"deriv_2_{step}"), IDX, "_part", "_own")
    return _windowed(spark, data_dir, 2 * step, 0, block_rows, build)


def threshold_crossing(spark: SparkSession, data_dir: str, threshold: float = P.crossing_threshold,
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Upward crossing of the C-class threshold from the previous row (three-valued AND)."""
    return _windowed(spark, data_dir, 1, 0, block_rows, lambda df: df.select(
        "detector_id", "time", F.col("x").alias("xrsb_flux"),
        upward_crossing("x", lag_rows("x", SPEC, 1), threshold).alias("c_cross"), IDX, "_part", "_own"))


def rolling_crossing_count(spark: SparkSession, data_dir: str, width: int = P.roll_width,
                           min_count: int = P.roll_min, threshold: float = P.crossing_threshold,
                           block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Crossings in the trailing ``width`` rows, when at least ``min_count`` flags are known."""
    def build(df):
        df = df.withColumn("_c", upward_crossing("x", lag_rows("x", SPEC, 1), threshold).cast("int"))
        df = trailing_windows(df, SPEC, [Trailing("_c", width, ("sum", "count"), "_r")])
        return df.select("detector_id", "time", F.col("x").alias("xrsb_flux"),
                         guarded("_r_count", min_count, F.col("_r_sum")).cast("long")
                         .alias(f"roll_c_class_cross_{width}"), IDX, "_part", "_own")
    return _windowed(spark, data_dir, width + 1, 0, block_rows, build)


def lookahead_max_label(spark: SparkSession, data_dir: str, width: int = P.label_width,
                        min_count: int = P.label_min, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Maximum of the next ``width`` rows, current excluded; null unless row i+width exists
    and at least ``min_count`` of those values are present."""
    def build(df):
        df = trailing_windows(df, SPEC, [Trailing("x", width, ("max", "count"), "_l")])
        return df.select("detector_id", "time", F.col("x").alias("xrsb_flux"),
                         F.when(lead_rows("_l_count", SPEC, width) >= min_count,
                                lead_rows("_l_max", SPEC, width)).alias(P.label_name),
                         IDX, "_part", "_own")
    return _windowed(spark, data_dir, 0, width, block_rows, build)


def feature_set(spark: SparkSession, data_dir: str, params: FeatureParams = P,
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The label and the ten features of every row, on the masked and filled flux."""
    return compute_features(archive_series(spark, data_dir), SPEC, params, block_rows=block_rows)


def complete_feature_rows(spark: SparkSession, data_dir: str,
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Feature rows with a value in every column, label included."""
    return complete_rows(feature_set(spark, data_dir, block_rows=block_rows))


def calendar_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC year and month of every series row."""
    s = archive_series(spark, data_dir)
    return s.select("detector_id", "time", *[c.alias(n) for n, c in calendar_parts("time").items()])


def upsample_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detector's series on a one-minute grid from its first to its last time."""
    s = archive_series(spark, data_dir)
    return upsample(s, SPEC, ["x"]).select("detector_id", "time", F.col("x").alias("xrsb_flux"))


def take_rows(spark: SparkSession, data_dir: str, positions: Sequence[int] = (0, 1, 4, 0)) -> DataFrame:
    """Rows at the given 0-based positions of each series, in the order asked, repeats kept."""
    ensure_utc(spark)
    s = archive_series(spark, data_dir)
    indexed = with_row_index(s, SPEC)
    asked = spark.createDataFrame([(i, int(p)) for i, p in enumerate(positions)], "idx int, pos long")
    return indexed.join(F.broadcast(asked), indexed[IDX] == asked["pos"]).select(
        "detector_id", "idx", "pos", "time", F.col("x").alias("xrsb_flux"))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly peak of x per detector at the start of each UTC hour (null if all null)."""
    s = archive_series(spark, data_dir)
    hour = F.date_trunc("hour", F.col("time"))
    return s.groupBy("detector_id", hour.alias("time")).agg(F.max("x").alias("h"))


def hourly_features(spark: SparkSession, data_dir: str, params: FeatureParams = HOURLY_FEATURES,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Hourly forecast table: hourly peaks on a regular hourly grid, filled, featurised,
    labelled with the next 24 hours' peak, complete rows only, with year and month."""
    spec = SeriesSpec(step_seconds=3600)
    grid = upsample(hourly_series(spark, data_dir), spec, ["h"]).drop(DAY)
    feats = compute_features(grid, spec, params, value="h", masked=None, block_rows=block_rows)
    return complete_rows(feats).select("*", *[c.alias(n) for n, c in calendar_parts("time").items()])



# Reference SQL (DuckDB) over the raw tables, used by the tests to check the jobs above.

# The cleaned series: latest reading per (detector_id, time), x = flux × 1e6 with NaN as null.
CLEAN_SERIES_SQL = """
s AS (
  SELECT detector_id, time,
         CASE WHEN isnan(xrsb_flux) THEN NULL ELSE xrsb_flux * 1000000.0 END AS x,
         coalesce((xrsb_flag & 3) <> 0, false) OR coalesce((electron_correction_flag & 17) <> 0, false) AS masked
  FROM (SELECT *, row_number() OVER (PARTITION BY detector_id, time
                                     ORDER BY received_at DESC, source_file DESC) AS rn
        FROM flux_readings)
  WHERE rn = 1)"""

FORWARD_FILL_LIMIT_SQL = f"""WITH {CLEAN_SERIES_SQL}
SELECT detector_id, time, x AS xrsb_flux,
       last_value(x IGNORE NULLS) OVER (PARTITION BY detector_id ORDER BY time
                                        ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS filled
FROM s"""

LAG_FEATURES_SQL = f"""WITH {CLEAN_SERIES_SQL}
SELECT detector_id, time, x AS xrsb_flux,
       lag(x, 15) OVER w AS lag_15, lag(x, 60) OVER w AS lag_60,
       lag(x, 120) OVER w AS lag_120, lag(x, 1440) OVER w AS lag_1440
FROM s WINDOW w AS (PARTITION BY detector_id ORDER BY time)"""

_ROLL_WINDOW = "WINDOW w AS (PARTITION BY detector_id ORDER BY time ROWS BETWEEN 719 PRECEDING AND CURRENT ROW)"

ROLLING_MAX_SQL = f"""WITH {CLEAN_SERIES_SQL}
SELECT detector_id, time, x AS xrsb_flux,
       CASE WHEN count(x) OVER w >= 576 THEN max(x) OVER w END AS roll_max_720
FROM s {_ROLL_WINDOW}"""

ROLLING_MEAN_SQL = f"""WITH {CLEAN_SERIES_SQL}
SELECT detector_id, time, x AS xrsb_flux,
       CASE WHEN count(x) OVER w >= 576 THEN avg(x) OVER w END AS roll_mean_720
FROM s {_ROLL_WINDOW}"""

ROLLING_STD_SQL = f"""WITH {CLEAN_SERIES_SQL}
SELECT detector_id, time, x AS xrsb_flux,
       CASE WHEN count(x) OVER w >= 576 THEN stddev_samp(x) OVER w END AS roll_std_720
FROM s {_ROLL_WINDOW}"""

FIRST_DIFFERENCE_SQL = f"""WITH {CLEAN_SERIES_SQL}
SELECT detector_id, time, x AS xrsb_flux, x - lag(x, 5) OVER w AS deriv_1_5
FROM s WINDOW w AS (PARTITION BY detector_id ORDER BY time)"""

SECOND_DIFFERENCE_SQL = f"""WITH {CLEAN_SERIES_SQL}
SELECT detector_id, time, x AS xrsb_flux,
       (x - lag(x, 5) OVER w) - (lag(x, 5) OVER w - lag(x, 10) OVER w) AS deriv_2_5
FROM s WINDOW w AS (PARTITION BY detector_id ORDER BY time)"""

THRESHOLD_CROSSING_SQL = f"""WITH {CLEAN_SERIES_SQL}
SELECT detector_id, time, x AS xrsb_flux, (x >= 1) AND (lag(x, 1) OVER w < 1) AS c_cross
FROM s WINDOW w AS (PARTITION BY detector_id ORDER BY time)"""

ROLLING_CROSSING_COUNT_SQL = f"""WITH {CLEAN_SERIES_SQL},
c AS (SELECT detector_id, time, x,
             CAST((x >= 1) AND (lag(x, 1) OVER (PARTITION BY detector_id ORDER BY time) < 1) AS INTEGER) AS c
      FROM s)
SELECT detector_id, time, x AS xrsb_flux,
       CASE WHEN count(c) OVER w >= 576 THEN sum(c) OVER w END::BIGINT AS roll_c_class_cross_720
FROM c {_ROLL_WINDOW}"""

LOOKAHEAD_MAX_LABEL_SQL = f"""WITH {CLEAN_SERIES_SQL}
SELECT detector_id, time, x AS xrsb_flux,
       CASE WHEN lead(time, 1440) OVER w IS NOT NULL AND count(x) OVER f >= 1152
            THEN max(x) OVER f END AS max_24h_la
FROM s WINDOW w AS (PARTITION BY detector_id ORDER BY time),
              f AS (PARTITION BY detector_id ORDER BY time ROWS BETWEEN 1 FOLLOWING AND 1440 FOLLOWING)"""

# Features on v: x masked by the flags, then forward-filled over the previous 10 rows.
FEATURE_SET_SQL = f"""WITH {CLEAN_SERIES_SQL},
v AS (SELECT detector_id, time,
             last_value(CASE WHEN masked THEN NULL ELSE x END IGNORE NULLS)
               OVER (PARTITION BY detector_id ORDER BY time ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS v
      FROM s),
c AS (SELECT *, CAST((v >= 1) AND (lag(v, 1) OVER (PARTITION BY detector_id ORDER BY time) < 1) AS INTEGER) AS c
      FROM v)
SELECT detector_id, time, v AS xrsb_flux,
       CASE WHEN lead(time, 1440) OVER w IS NOT NULL AND count(v) OVER f >= 1152 THEN max(v) OVER f END AS max_24h_la,
       lag(v, 15) OVER w AS lag_15, lag(v, 60) OVER w AS lag_60,
       lag(v, 120) OVER w AS lag_120, lag(v, 1440) OVER w AS lag_1440,
       CASE WHEN count(v) OVER r >= 576 THEN max(v) OVER r END AS roll_max_720,
       CASE WHEN count(v) OVER r >= 576 THEN stddev_samp(v) OVER r END AS roll_std_720,
       CASE WHEN count(v) OVER r >= 576 THEN avg(v) OVER r END AS roll_mean_720,
       v - lag(v, 5) OVER w AS deriv_1_5,
       (v - lag(v, 5) OVER w) - (lag(v, 5) OVER w - lag(v, 10) OVER w) AS deriv_2_5,
       CASE WHEN count(c) OVER r >= 576 THEN sum(c) OVER r END::BIGINT AS roll_c_class_cross_720
FROM c WINDOW w AS (PARTITION BY detector_id ORDER BY time),
              r AS (PARTITION BY detector_id ORDER BY time ROWS BETWEEN 719 PRECEDING AND CURRENT ROW),
              f AS (PARTITION BY detector_id ORDER BY time ROWS BETWEEN 1 FOLLOWING AND 1440 FOLLOWING)"""

COMPLETE_ROWS_SQL = f"""SELECT * FROM ({FEATURE_SET_SQL}) t
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(xrsb_flux) AND NOT isnan(max_24h_la)
  AND NOT isnan(roll_std_720) AND NOT isnan(roll_mean_720)"""

CALENDAR_PARTS_SQL = f"""WITH {CLEAN_SERIES_SQL}
SELECT detector_id, time, CAST(year(timezone('UTC', time)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', time)) AS INTEGER) AS month
FROM s"""

UPSAMPLE_GRID_SQL = f"""WITH {CLEAN_SERIES_SQL},
b AS (SELECT detector_id, min(time) AS t0, max(time) AS t1 FROM s GROUP BY detector_id),
g AS (SELECT detector_id, unnest(range(t0, t1 + INTERVAL 1 MICROSECOND, INTERVAL 1 MINUTE)) AS time FROM b)
SELECT g.detector_id, g.time, s.x AS xrsb_flux
FROM g LEFT JOIN s ON g.detector_id = s.detector_id AND g.time = s.time"""

TAKE_ROWS_SQL = f"""WITH {CLEAN_SERIES_SQL},
i AS (SELECT *, row_number() OVER (PARTITION BY detector_id ORDER BY time) - 1 AS pos FROM s),
asked AS (SELECT * FROM (VALUES (0, 0), (1, 1), (2, 4), (3, 0)) t(idx, pos))
SELECT i.detector_id, asked.idx, i.pos, i.time, i.x AS xrsb_flux
FROM i JOIN asked ON i.pos = asked.pos"""

HOURLY_FEATURES_SQL = """WITH s0 AS (
  SELECT detector_id, time,
         CASE WHEN isnan(xrsb_flux) THEN NULL ELSE xrsb_flux * 1000000.0 END AS x
  FROM (SELECT *, row_number() OVER (PARTITION BY detector_id, time
                                     ORDER BY received_at DESC, source_file DESC) AS rn
        FROM flux_readings) WHERE rn = 1),
hr AS (SELECT detector_id, date_trunc('hour', time) AS time, max(x) AS h FROM s0 GROUP BY 1, 2),
b AS (SELECT detector_id, min(time) AS t0, max(time) AS t1 FROM hr GROUP BY detector_id),
g AS (SELECT detector_id, unnest(range(t0, t1 + INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS time FROM b),
gh AS (SELECT g.detector_id, g.time, hr.h FROM g LEFT JOIN hr USING (detector_id, time)),
v AS (SELECT detector_id, time,
             last_value(h IGNORE NULLS) OVER (PARTITION BY detector_id ORDER BY time
                                              ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS v FROM gh),
c AS (SELECT *, CAST((v >= 1) AND (lag(v, 1) OVER (PARTITION BY detector_id ORDER BY time) < 1) AS INTEGER) AS c FROM v),
f AS (
SELECT detector_id, time, v AS xrsb_flux,
       CASE WHEN lead(time, 24) OVER w IS NOT NULL AND count(v) OVER f >= 19 THEN max(v) OVER f END AS max_24h_la,
       lag(v, 1) OVER w AS lag_1, lag(v, 2) OVER w AS lag_2, lag(v, 3) OVER w AS lag_3, lag(v, 24) OVER w AS lag_24,
       CASE WHEN count(v) OVER r >= 9 THEN max(v) OVER r END AS roll_max_12,
       CASE WHEN count(v) OVER r >= 9 THEN stddev_samp(v) OVER r END AS roll_std_12,
       CASE WHEN count(v) OVER r >= 9 THEN avg(v) OVER r END AS roll_mean_12,
       v - lag(v, 1) OVER w AS deriv_1_1,
       (v - lag(v, 1) OVER w) - (lag(v, 1) OVER w - lag(v, 2) OVER w) AS deriv_2_1,
       CASE WHEN count(c) OVER r >= 9 THEN sum(c) OVER r END::BIGINT AS roll_c_class_cross_12
FROM c WINDOW w AS (PARTITION BY detector_id ORDER BY time),
              r AS (PARTITION BY detector_id ORDER BY time ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
              f AS (PARTITION BY detector_id ORDER BY time ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING))
SELECT *, CAST(year(timezone('UTC', time)) AS INTEGER) AS year, CAST(month(timezone('UTC', time)) AS INTEGER) AS month
FROM f WHERE COLUMNS(*) IS NOT NULL"""
