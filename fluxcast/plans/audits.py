"""Audits and raw-row transforms of the archive table (every row, repeats kept unless noted)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.functions.scalar import (ELECTRON_BAD_BITS, XRSB_BAD_BITS, XRSB_OK_BIT, mask_value,
                                       minutes_between, nan_to_null, quality_masked, unit_scale)
from fluxcast.operators.quantiles import nearest_rank
from fluxcast.operators.series import (DAY, DEFAULT_BLOCK_ROWS, DETECTOR_MINUTES, IDX, PART,
                                       SeriesSpec, day_bucket, owned_rows, with_halo_blocks,
                                       with_row_index)
from fluxcast.operators.windows import lag_rows
from fluxcast.plans.archive_series import archive_series
from fluxcast.session import ensure_utc
from fluxcast.sources.tables import FLUX_READINGS, read_table

SPEC = DETECTOR_MINUTES


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "flux_readings")


def archive_rows_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows with the declared schema as the feature jobs receive them; NaN fill
    values become null, nothing else changes. A stored type that differs is an error."""
    r = _readings(spark, data_dir)
    return r.select(*[nan_to_null(c).alias(c) if c == "xrsb_flux" else F.col(c)
                      for c in FLUX_READINGS.fieldNames()])


def unit_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flux in the stored unit (× 1e6); null, NaN and negatives pass through."""
    r = _readings(spark, data_dir)
    return r.select("detector_id", "time", "source_file", "received_at",
                    unit_scale("xrsb_flux").alias("xrsb_flux"))


def quality_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null the flux of rows the quality or electron-correction flags mark as bad."""
    r = _readings(spark, data_dir)
    masked = quality_masked()
    return r.select("detector_id", "time", "source_file", "received_at",
                    mask_value("xrsb_flux", masked).alias("xrsb_flux"), masked.alias("masked"))


def flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector: all rows, rows passing the quality flag, rows failing each flag, and
    rows with a null flag (which count as neither ok nor bad)."""
    r = _readings(spark, data_dir)
    q = F.col("xrsb_flag")
    e = F.col("electron_correction_flag")
    return r.groupBy("detector_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((q.bitwiseAND(XRSB_BAD_BITS) == 0) | (q.bitwiseAND(XRSB_OK_BIT) == XRSB_OK_BIT))
        .alias("xrsb_ok_rows"),
        F.count_if(q.bitwiseAND(XRSB_BAD_BITS) != 0).alias("xrsb_bad_rows"),
        F.count_if(e.bitwiseAND(ELECTRON_BAD_BITS) != 0).alias("electron_bad_rows"),
        F.count_if(q.isNull() | e.isNull()).alias("null_flag_rows"),
    )


def negative_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with negative flux; null and NaN are not negative."""
    r = _readings(spark, data_dir)
    return r.filter(F.col("xrsb_flux") < 0).select(
        "detector_id", "time", "xrsb_flux", "source_file", "received_at")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column and NaN in the flux column, in one pass."""
    r = _readings(spark, data_dir)
    cols = FLUX_READINGS.fieldNames()
    counts = r.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
                   F.count_if(F.isnan("xrsb_flux")).alias("_nan"))
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"),
                 (F.col("_nan") if c == "xrsb_flux" else F.lit(None).cast("long")).alias("nans"))
        for c in cols])).alias("r")).select("r.*")


def distinct_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct value of both flag columns, null included, with its row count."""
    r = _readings(spark, data_dir)
    stacked = r.select(F.explode(F.array(
        F.struct(F.lit("xrsb_flag").alias("flag"), F.col("xrsb_flag").alias("value")),
        F.struct(F.lit("electron_correction_flag").alias("flag"),
                 F.col("electron_correction_flag").alias("value")),
    )).alias("f")).select("f.*")
    return stacked.groupBy("flag", "value").agg(F.count(F.lit(1)).alias("rows"))


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest reading time per detector and the span in minutes."""
    r = _readings(spark, data_dir)
    b = r.groupBy("detector_id").agg(F.min("time").alias("min_time"), F.max("time").alias("max_time"))
    return b.withColumn("span_minutes", minutes_between("max_time", "min_time"))


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row at its detector's latest time, ties and repeats kept.

    The per-detector maxima form a table of one row per detector, joined back to the rows.
    """
    r = _readings(spark, data_dir)
    latest = r.groupBy("detector_id").agg(F.max("time").alias("_latest"))
    return r.join(latest, "detector_id").filter(F.col("time") == F.col("_latest")).select(
        "detector_id", "time", "xrsb_flux", "source_file", "received_at")


def gap_rows(series: DataFrame, spec: SeriesSpec = SPEC, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rows more than one step after the previous row of their series, with the gap."""
    step_minutes = spec.step_seconds / 60.0
    prepared = with_halo_blocks(with_row_index(series, spec), spec, 1, 0, block_rows)
    prev = lag_rows(spec.time, spec, 1)
    out = prepared.select(*spec.key_cols, spec.time, prev.alias("prev_time"), IDX, PART, "_own")
    out = owned_rows(out).drop(IDX).withColumn(
        "gap_minutes", F.coalesce(minutes_between(spec.time, "prev_time"), F.lit(step_minutes)))
    return out.filter(F.col("gap_minutes") > step_minutes)


def gap_audit(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rows more than a minute after the previous row of the cleaned series."""
    s = archive_series(spark, data_dir).select("detector_id", DAY, "time")
    return gap_rows(s, SPEC, block_rows)


def disordered_rows(readings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rows whose time is at or before the time of the previous arrival of the same detector
    (arrival order: received_at, then time, then source_file)."""
    spec = SPEC
    arrivals = readings.select("detector_id", "time", "received_at", "source_file") \
        .withColumn(DAY, day_bucket("received_at"))
    indexed = with_row_index(arrivals, spec, order=["received_at", "time", "source_file"])
    prepared = with_halo_blocks(indexed, spec, 1, 0, block_rows)
    out = prepared.select("detector_id", "time", "received_at", "source_file",
                          lag_rows("time", spec, 1).alias("prev_time"), IDX, PART, "_own")
    return owned_rows(out).drop(IDX).filter(F.col("time") <= F.col("prev_time"))


def order_audit(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Archive rows arriving with a time at or before the previous arrival's: repeats and disorder."""
    return disordered_rows(_readings(spark, data_dir), block_rows)


QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q25", "q50", "q75")


def _moments(s: DataFrame) -> DataFrame:
    return s.groupBy("detector_id").agg(
        F.count("x").alias("count"),
        F.count_if(F.col("x").isNull()).alias("null_count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-detector summary of x with exact nearest-rank quartiles."""
    s = archive_series(spark, data_dir).select("detector_id", "x")
    q = nearest_rank(s, ["detector_id"], "x", QUARTILES, QUARTILE_NAMES)
    return _moments(s).join(q, "detector_id", "left").select(
        "detector_id", "count", "null_count", "mean", "std", "min", *QUARTILE_NAMES, "max")


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-detector summary of x for series of any size.

    The quartiles are the exact ones: a histogram of value ranges finds where they lie, so
    they need no sort of a whole series and no approximation."""
    s = archive_series(spark, data_dir).select("detector_id", "x")
    q = nearest_rank(s, ["detector_id"], "x", QUARTILES, QUARTILE_NAMES)
    return _moments(s).join(q, "detector_id", "left").select(
        "detector_id", "count", "null_count", "mean", "std", "min", *QUARTILE_NAMES, "max")


def data_quality_report(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One health row per detector: repeats, corrections, missing, bad and negative values,
    gaps, disorder and time bounds, with the detector's platform and clean serial."""
    r = _readings(spark, data_dir)
    per_row = r.groupBy("detector_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("xrsb_flux").isNull()).alias("null_flux"),
        F.count_if(F.isnan("xrsb_flux")).alias("nan_flux"),
        F.count_if(F.col("xrsb_flux") < 0).alias("negative_flux"),
        F.count_if(quality_masked()).alias("masked"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    distinct_rows = r.distinct().groupBy("detector_id").agg(F.count(F.lit(1)).alias("_distinct_rows"))
    distinct_keys = r.select("detector_id", "time").distinct().groupBy("detector_id") \
        .agg(F.count(F.lit(1)).alias("_distinct_keys"))
    gaps = gap_audit(spark, data_dir, block_rows).groupBy("detector_id").agg(
        F.count(F.lit(1)).alias("gaps"), F.max("gap_minutes").alias("longest_gap_minutes"))
    disorder = disordered_rows(r, block_rows).groupBy("detector_id").agg(
        F.count(F.lit(1)).alias("disordered"))
    det = read_table(spark, data_dir, "detectors").select(
        "detector_id", "platform_id", F.upper(F.trim("serial")).alias("serial"))
    out = (per_row.join(distinct_rows, "detector_id").join(distinct_keys, "detector_id")
           .join(gaps, "detector_id", "left").join(disorder, "detector_id", "left")
           .join(det, "detector_id", "left"))
    return out.select(
        "detector_id", "platform_id", "serial", "rows",
        (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats"),
        (F.col("rows") - F.col("_distinct_keys")).alias("repeated_keys"),
        "null_flux", "nan_flux", "negative_flux", "masked",
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        F.coalesce("longest_gap_minutes", F.lit(0.0)).alias("longest_gap_minutes"),
        F.coalesce("disordered", F.lit(0)).cast("long").alias("disordered"),
        "first_time", "last_time",
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests to check the jobs above.

ARCHIVE_ROWS_INGEST_SQL = """
SELECT detector_id, platform_id, time, CASE WHEN isnan(xrsb_flux) THEN NULL ELSE xrsb_flux END AS xrsb_flux,
       xrsb_flag, electron_correction_flag, source_file, received_at
FROM flux_readings"""

UNIT_SCALE_SQL = """
SELECT detector_id, time, source_file, received_at, xrsb_flux * 1000000.0 AS xrsb_flux FROM flux_readings"""

QUALITY_MASK_SQL = """
SELECT detector_id, time, source_file, received_at,
       CASE WHEN m THEN NULL ELSE xrsb_flux END AS xrsb_flux, m AS masked
FROM (SELECT *, coalesce((xrsb_flag & 3) <> 0, false) OR coalesce((electron_correction_flag & 17) <> 0, false) AS m
      FROM flux_readings)"""

FLAG_AUDIT_SQL = """
SELECT detector_id, count(*) AS rows,
       count(*) FILTER (WHERE (xrsb_flag & 3) = 0 OR (xrsb_flag & 4) = 4) AS xrsb_ok_rows,
       count(*) FILTER (WHERE (xrsb_flag & 3) <> 0) AS xrsb_bad_rows,
       count(*) FILTER (WHERE (electron_correction_flag & 17) <> 0) AS electron_bad_rows,
       count(*) FILTER (WHERE xrsb_flag IS NULL OR electron_correction_flag IS NULL) AS null_flag_rows
FROM flux_readings GROUP BY detector_id"""

NEGATIVE_VALUE_AUDIT_SQL = """
SELECT detector_id, time, xrsb_flux, source_file, received_at FROM flux_readings WHERE xrsb_flux < 0"""

NULL_PROFILE_SQL = """
SELECT column_name, nulls, nans FROM (
  SELECT 1 AS o, 'detector_id' AS column_name, count(*) FILTER (WHERE detector_id IS NULL) AS nulls, NULL::BIGINT AS nans FROM flux_readings
  UNION ALL SELECT 2, 'platform_id', count(*) FILTER (WHERE platform_id IS NULL), NULL FROM flux_readings
  UNION ALL SELECT 3, 'time', count(*) FILTER (WHERE time IS NULL), NULL FROM flux_readings
  UNION ALL SELECT 4, 'xrsb_flux', count(*) FILTER (WHERE xrsb_flux IS NULL), count(*) FILTER (WHERE isnan(xrsb_flux)) FROM flux_readings
  UNION ALL SELECT 5, 'xrsb_flag', count(*) FILTER (WHERE xrsb_flag IS NULL), NULL FROM flux_readings
  UNION ALL SELECT 6, 'electron_correction_flag', count(*) FILTER (WHERE electron_correction_flag IS NULL), NULL FROM flux_readings
  UNION ALL SELECT 7, 'source_file', count(*) FILTER (WHERE source_file IS NULL), NULL FROM flux_readings
  UNION ALL SELECT 8, 'received_at', count(*) FILTER (WHERE received_at IS NULL), NULL FROM flux_readings)
ORDER BY o"""

DISTINCT_FLAGS_SQL = """
SELECT 'xrsb_flag' AS flag, xrsb_flag AS value, count(*) AS rows FROM flux_readings GROUP BY xrsb_flag
UNION ALL
SELECT 'electron_correction_flag', electron_correction_flag, count(*) FROM flux_readings GROUP BY electron_correction_flag"""

TIME_BOUNDS_SQL = """
SELECT detector_id, min(time) AS min_time, max(time) AS max_time,
       (epoch_us(max(time)) - epoch_us(min(time))) / 60000000.0 AS span_minutes
FROM flux_readings GROUP BY detector_id"""

LATEST_ROW_SQL = """
SELECT detector_id, time, xrsb_flux, source_file, received_at FROM flux_readings f
WHERE time = (SELECT max(time) FROM flux_readings g WHERE g.detector_id = f.detector_id)"""

_CLEAN_SERIES = """
s AS (
  SELECT detector_id, time, CASE WHEN isnan(xrsb_flux) THEN NULL ELSE xrsb_flux * 1000000.0 END AS x
  FROM (SELECT *, row_number() OVER (PARTITION BY detector_id, time
                                     ORDER BY received_at DESC, source_file DESC) AS rn
        FROM flux_readings)
  WHERE rn = 1)"""

GAP_AUDIT_SQL = f"""WITH {_CLEAN_SERIES},
g AS (SELECT detector_id, time, lag(time) OVER (PARTITION BY detector_id ORDER BY time) AS prev_time FROM s)
SELECT detector_id, time, prev_time,
       coalesce((epoch_us(time) - epoch_us(prev_time)) / 60000000.0, 1.0) AS gap_minutes
FROM g WHERE coalesce((epoch_us(time) - epoch_us(prev_time)) / 60000000.0, 1.0) > 1"""

ORDER_AUDIT_SQL = """
SELECT detector_id, time, received_at, source_file, prev_time FROM (
  SELECT detector_id, time, received_at, source_file,
         lag(time) OVER (PARTITION BY detector_id ORDER BY received_at, time, source_file) AS prev_time
  FROM flux_readings)
WHERE time <= prev_time"""

DESCRIBE_SQL = f"""WITH {_CLEAN_SERIES},
r AS (SELECT detector_id, x, row_number() OVER (PARTITION BY detector_id ORDER BY x) - 1 AS rk,
             count(x) OVER (PARTITION BY detector_id) AS n
      FROM s WHERE x IS NOT NULL),
q AS (SELECT detector_id,
             max(x) FILTER (WHERE rk = floor(0.25 * (n - 1) + 0.5)) AS q25,
             max(x) FILTER (WHERE rk = floor(0.5 * (n - 1) + 0.5)) AS q50,
             max(x) FILTER (WHERE rk = floor(0.75 * (n - 1) + 0.5)) AS q75
      FROM r GROUP BY detector_id),
m AS (SELECT detector_id, count(x) AS count, count(*) FILTER (WHERE x IS NULL) AS null_count,
             avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max
      FROM s GROUP BY detector_id)
SELECT m.detector_id, count, null_count, mean, std, min, q25, q50, q75, max
FROM m LEFT JOIN q USING (detector_id)"""

DATA_QUALITY_REPORT_SQL = f"""WITH {_CLEAN_SERIES},
g AS (SELECT detector_id, (epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY detector_id ORDER BY time))) / 60000000.0 AS gap
      FROM s),
gaps AS (SELECT detector_id, count(*) FILTER (WHERE gap > 1) AS gaps, coalesce(max(gap) FILTER (WHERE gap > 1), 0.0) AS longest
         FROM g GROUP BY detector_id),
o AS (SELECT detector_id, time, lag(time) OVER (PARTITION BY detector_id ORDER BY received_at, time, source_file) AS prev_time
      FROM flux_readings),
dis AS (SELECT detector_id, count(*) FILTER (WHERE time <= prev_time) AS disordered FROM o GROUP BY detector_id),
dr AS (SELECT detector_id, count(*) AS n FROM (SELECT DISTINCT * FROM flux_readings) GROUP BY detector_id),
dk AS (SELECT detector_id, count(*) AS n FROM (SELECT DISTINCT detector_id, time FROM flux_readings) GROUP BY detector_id),
base AS (SELECT detector_id, count(*) AS rows,
                count(*) FILTER (WHERE xrsb_flux IS NULL) AS null_flux,
                count(*) FILTER (WHERE isnan(xrsb_flux)) AS nan_flux,
                count(*) FILTER (WHERE xrsb_flux < 0) AS negative_flux,
                count(*) FILTER (WHERE coalesce((xrsb_flag & 3) <> 0, false) OR coalesce((electron_correction_flag & 17) <> 0, false)) AS masked,
                min(time) AS first_time, max(time) AS last_time
         FROM flux_readings GROUP BY detector_id)
SELECT b.detector_id, d.platform_id, upper(trim(d.serial)) AS serial, b.rows,
       b.rows - dr.n AS exact_repeats, b.rows - dk.n AS repeated_keys,
       null_flux, nan_flux, negative_flux, masked,
       gaps.gaps, gaps.longest AS longest_gap_minutes, dis.disordered, first_time, last_time
FROM base b JOIN dr USING (detector_id) JOIN dk USING (detector_id) JOIN gaps USING (detector_id)
     JOIN dis USING (detector_id) LEFT JOIN detectors d USING (detector_id)"""
