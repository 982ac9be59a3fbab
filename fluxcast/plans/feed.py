"""Feed jobs: parse pulls, find what is new for the store, featurise it with just enough
history, and apply it to the offline store and the online snapshots.

For a pull with new records (times after its detector's latest stored time ``L``) and
earliest new time ``F``, the stored (time, xrsb_flux) rows with ``F − 1440 min ≤ time ≤ L``
are its history. History plus new records go on a one-minute grid from their first time
(off-grid rows are lost, missing minutes are null), are forward-filled and featurised; rows
from ``F`` on are kept. Complete rows are appended to the offline store and each detector's
rows at its latest time replace its online snapshot. Records at or before ``L`` are never
taken, even when their values differ (``late_corrections`` lists those).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.functions.scalar import LONG_BAND, calendar_parts
from fluxcast.operators.features import MINUTE_FEATURES, FeatureParams, complete_rows
from fluxcast.operators.features import feature_set as compute_features
from fluxcast.operators.grid import upsample
from fluxcast.operators.series import SeriesSpec, day_bucket
from fluxcast.plans.backfill import built_store, own_store
from fluxcast.session import ensure_utc, new_work_dir
from fluxcast.sources import stores
from fluxcast.sources.feed import last_record_per_time, parse_time_tag, scan_pulls, usable_pulls, usable_records
from fluxcast.sources.tables import read_table

PULL_SPEC = SeriesSpec(keys=("pull_id", "detector_id"))
P = MINUTE_FEATURES
HISTORY_MINUTES = P.label_width


def _pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "feed_pulls")


def feed_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every valid pull (invalid pulls are left to the quarantine)."""
    records, _ = scan_pulls(_pulls(spark, data_dir))
    return records.select("pull_id", "detector_id", "pos", "time_tag", "energy", "flux")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pulls rejected by the JSON, energy or time-tag checks, with the reason."""
    _, quarantine = usable_records(_pulls(spark, data_dir))
    return quarantine


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's time tag parsed strictly as UTC, with a validity flag."""
    records, _ = scan_pulls(_pulls(spark, data_dir))
    t = parse_time_tag("time_tag")
    return records.select("pull_id", "pos", "time_tag", t.alias("time"), t.isNotNull().alias("valid"))


def band_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the long-wavelength band, exact spelling only."""
    records, _ = scan_pulls(_pulls(spark, data_dir))
    return records.filter(F.col("energy") == LONG_BAND).select(
        "pull_id", "pos", "detector_id", "time_tag", "flux")


def _time_window_literals(df: DataFrame, lo_col: str, hi_col: str):
    """Batch-wide time bounds as two scalars, so store scans prune months and row groups."""
    row = df.agg(F.min(lo_col).alias("lo"), F.max(hi_col).alias("hi")).first()
    return row["lo"], row["hi"]


def _pruned_store(spark: SparkSession, store_root: str, lo, hi) -> DataFrame:
    store = stores.read_offline(spark, store_root)
    if lo is None or hi is None:
        return store.limit(0)
    lo_l, hi_l = F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")
    months = (F.col("year") * 12 + F.col("month"))
    return store.filter(
        (months >= F.year(lo_l) * 12 + F.month(lo_l)) & (months <= F.year(hi_l) * 12 + F.month(hi_l))
        & (F.col("time") >= lo_l) & (F.col("time") <= hi_l))


def new_records(records: DataFrame, latest: DataFrame) -> DataFrame:
    """Records strictly after their detector's latest stored time (all, for a detector the
    store does not hold). ``latest`` has one row per stored detector."""
    return records.join(latest, "detector_id", "left").filter(
        F.col("latest_time").isNull() | (F.col("time") > F.col("latest_time")))


def pull_bounds(new: DataFrame) -> DataFrame:
    """Per pull: its earliest new time ``first_new`` and its detector's ``latest_time``."""
    return new.groupBy("pull_id", "detector_id").agg(
        F.min("time").alias("first_new"), F.first("latest_time").alias("latest_time"))


def history_rows(spark: SparkSession, store_root: str, bounds: DataFrame) -> DataFrame:
    """Stored (time, xrsb_flux) each pull needs: from ``first_new − 1440 min`` to ``latest_time``.

    Pulls find their rows by detector and day, as one detector may hold a large share of the store.
    """
    with_lo = bounds.filter(F.col("latest_time").isNotNull()).withColumn(
        "_lo", F.col("first_new") - F.expr(f"INTERVAL {HISTORY_MINUTES} MINUTES"))
    lo, hi = _time_window_literals(with_lo, "_lo", "latest_time")
    store = _pruned_store(spark, store_root, lo, hi).select("detector_id", day_bucket("time").alias("_day"), "time", "xrsb_flux")
    asked = with_lo.filter(F.col("_lo") <= F.col("latest_time")).withColumn(
        "_day", F.explode(F.sequence(day_bucket("_lo"), day_bucket("latest_time"))))
    return store.join(asked, ["detector_id", "_day"]).filter(
        (F.col("time") >= F.col("_lo")) & (F.col("time") <= F.col("latest_time"))
    ).select("pull_id", "detector_id", "time", "xrsb_flux")


def featurise_pulls(history: DataFrame, new: DataFrame, bounds: DataFrame,
                    params: FeatureParams = P) -> DataFrame:
    """Grid, fill and features over history plus new rows per pull; rows from the pull's
    first new time on, nulls kept."""
    series = history.unionByName(new.select("pull_id", "detector_id", "time", "xrsb_flux"))
    grid = upsample(series, PULL_SPEC, ["xrsb_flux"]).drop("_day")
    feats = compute_features(grid, PULL_SPEC, params, value="xrsb_flux", masked=None, fill=True)
    return feats.join(bounds.select("pull_id", "first_new"), "pull_id") \
        .filter(F.col("time") >= F.col("first_new")).drop("first_new")


def _prepare(spark: SparkSession, records: DataFrame, store_root: str):
    latest = stores.latest_stored_times(spark, store_root)
    new_all = new_records(records, latest)
    new = last_record_per_time(new_all.select("pull_id", "detector_id", "time", "pos", "xrsb_flux",
                                              "latest_time"))
    bounds = pull_bounds(new)
    return new_all, new, bounds


def derive_pulls(spark: SparkSession, records: DataFrame, store_root: str,
                 params: FeatureParams = P) -> tuple[DataFrame, DataFrame]:
    """What usable records of at most one pull per detector add to the stores as they are now.

    Returns (complete rows with year and month, snapshot rows with pull_id); both are empty if
    nothing is new. Changes neither store.
    """
    _, new, bounds = _prepare(spark, records, store_root)
    bounds = bounds.checkpoint(eager=True)
    if bounds.isEmpty():
        empty = spark.createDataFrame([], stores.OFFLINE_SCHEMA)
        return empty, empty.drop("year", "month").withColumn("pull_id", F.lit(None).cast("long"))
    history = history_rows(spark, store_root, bounds)
    feats = featurise_pulls(history, new, bounds, params).checkpoint(eager=True)
    rows = complete_rows(feats.drop("pull_id")).select(
        "*", *[c.alias(n) for n, c in calendar_parts("time").items()])
    return rows, stores.latest_rows(feats, keys=("detector_id",))


def storable(times: np.ndarray, values: np.ndarray, known: np.ndarray, params: FeatureParams = P) -> tuple[np.ndarray, np.ndarray]:
    """Times and filled values of those rows of one series that its features will leave complete.

    ``times`` are microseconds in order; ``known`` says where there is a value. Whether a row is complete depends only on
    where its windows hold values, so this finds the rows of ``complete_rows(featurise_pulls(...))`` without any feature.
    """
    step, p = PULL_SPEC.step_seconds * 1_000_000, params
    offset = times - times[0]
    end = offset[-1] // step
    on_grid = known & (offset % step == 0)
    at, values = offset[on_grid] // step, values[on_grid]
    lasts = np.minimum(np.diff(at, append=end + 1), p.fill_limit + 1)
    at = np.repeat(at - np.cumsum(lasts) + lasts, lasts) + np.arange(lasts.sum())
    values = np.repeat(values, lasts)

    def count(rows: np.ndarray, first: int, last: int) -> np.ndarray:
        """How many of ``rows`` lie from ``first`` to ``last`` rows after each row."""
        return np.searchsorted(rows, at + last, "right") - np.searchsorted(rows, at + first, "left")

    low = values < p.crossing_threshold
    # A crossing is known if both values are, or if one of them rules it out.
    crossings = np.union1d(at[low | (count(at, -1, -1) > 0)], at[~low] + 1)
    nan, endless = at[np.isnan(values)], at[~np.isfinite(values)]
    whole = (at + p.label_width <= end) & (count(at, 1, p.label_width) >= p.label_min) & (count(nan, 1, p.label_width) == 0)
    for rows in (at, crossings):
        whole &= count(rows, 1 - p.roll_width, 0) >= p.roll_min
    whole &= count(endless, 1 - p.roll_width, 0) == 0
    for n in (*p.lags, p.diff_step, 2 * p.diff_step):
        whole &= (count(at, -n, -n) > 0) & (count(nan, -n, -n) == 0)
    return times[0] + at[whole] * step, values[whole]


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each pull finds in the store if all pulls of its detector before it have been applied.

    Rows come by detector, first what is stored, then its pulls in order. Only the last stored day of one detector is kept.
    """
    detector, times, values, latest = None, np.zeros(0, np.int64), np.zeros(0), None
    for batch in batches:
        found = []
        for i in range(batch.num_rows):
            own, pull, old = (batch.column(c)[i].as_py() for c in ("detector_id", "pull_id", "latest"))
            t = batch.column("times")[i].values.to_numpy()
            flux = batch.column("flux")[i].values
            v, known = flux.to_numpy(zero_copy_only=False), flux.is_valid().to_numpy(zero_copy_only=False)
            if own != detector:
                detector, times, values, latest = own, np.zeros(0, np.int64), np.zeros(0), None
            if pull is None:
                times, values, latest = t, v, old
                continue
            new = np.ones(len(t), bool) if latest is None else t > latest
            if not new.any():
                continue
            t, v, known = t[new], v[new], known[new]
            back = times >= t[0] - HISTORY_MINUTES * 60_000_000
            found.append((pull, own, int(t[0]), times[back], values[back]))
            added, filled = storable(np.concatenate((times[back], t)), np.concatenate((values[back], v)),
                                     np.concatenate((np.ones(back.sum(), bool), known)))
            added, filled = added[added >= t[0]], filled[added >= t[0]]
            if len(added):
                latest = int(added[-1])
                times, values = np.concatenate((times, added)), np.concatenate((values, filled))
                recent = times >= latest - HISTORY_MINUTES * 60_000_000
                times, values = times[recent], values[recent]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in found], kind) for k, kind in enumerate(
                (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())))],
            ["pull_id", "detector_id", "first_new", "times", "flux"])


def derive_in_order(spark: SparkSession, records: DataFrame, store_root: str) -> tuple[DataFrame, DataFrame]:
    """What usable records of any number of pulls add to the stores if each detector's pulls are applied one after another.

    The order is that of pulled_at, then pull_id. One light pass per detector finds what is stored when each pull comes; then
    the features of all pulls are computed together. Returns (complete rows with year and month, the snapshot rows after every
    pull with pull_id, and ``newest`` for those that stay). Changes neither store.
    """
    _, new, _ = _prepare(spark, records, store_root)
    new = new.join(records.select("pull_id", "pulled_at").distinct(), "pull_id").checkpoint(eager=True)
    first = new.groupBy("detector_id").agg(F.min("time").alias("first_new"), F.first("latest_time").alias("latest_time")) \
        .withColumn("pull_id", F.lit(None).cast("long"))
    columns = ["detector_id", "pulled_at", "pull_id", "latest_time"]
    stored = history_rows(spark, store_root, first).join(first.select("detector_id", "latest_time"), "detector_id") \
        .withColumn("pulled_at", F.lit(None).cast("timestamp")).select(*columns, "time", "xrsb_flux")
    # A detector whose stored rows are too old to help still has a latest time.
    known = first.filter(F.col("latest_time").isNotNull()).select(
        "detector_id", F.lit(None).cast("timestamp").alias("pulled_at"), "pull_id", "latest_time",
        F.lit(None).cast("timestamp").alias("time"), F.lit(None).cast("double").alias("xrsb_flux"))
    rows = F.array_sort(F.collect_list(F.when(F.col("time").isNotNull(), F.struct(F.unix_micros("time").alias("time"), "xrsb_flux"))))
    series = new.select(*columns, "time", "xrsb_flux").unionByName(stored).unionByName(known).groupBy(*columns).agg(rows.alias("_rows"))
    in_order = series.select("detector_id", "pulled_at", "pull_id", F.unix_micros("latest_time").alias("latest"),
                             F.col("_rows.time").alias("times"), F.col("_rows.xrsb_flux").alias("flux")) \
        .repartition("detector_id").sortWithinPartitions("detector_id", F.asc_nulls_first("pulled_at"), "pull_id")
    seen = in_order.mapInArrow(_follow, "pull_id long, detector_id long, first_new long, times array<long>, flux array<double>") \
        .withColumn("first_new", F.timestamp_micros("first_new")).checkpoint(eager=True)
    history = seen.select("pull_id", "detector_id", F.explode(F.arrays_zip("times", "flux")).alias("_r")).select(
        "pull_id", "detector_id", F.timestamp_micros("_r.times").alias("time"), F.col("_r.flux").alias("xrsb_flux"))
    taken = new.join(seen.select("pull_id", "first_new"), "pull_id").filter(F.col("time") >= F.col("first_new"))
    feats = featurise_pulls(history, taken, seen).checkpoint(eager=True)
    rows = complete_rows(feats.drop("pull_id")).select("*", *[c.alias(n) for n, c in calendar_parts("time").items()])
    last = taken.groupBy("detector_id").agg(F.max(F.struct("pulled_at", "pull_id")).alias("_p")).select(
        F.col("_p.pull_id").alias("pull_id"), F.lit(True).alias("newest"))
    snapshots = stores.latest_rows(feats, keys=("pull_id",)).join(last, "pull_id", "left").fillna(False, ["newest"])
    return rows, snapshots


def store_pulls(spark: SparkSession, rows: DataFrame, snapshot: DataFrame, store_root: str, online_root: str) -> None:
    """Write derived rows and snapshots; a repeat changes nothing, and empty input writes nothing."""
    if not snapshot.isEmpty():
        stores.write_online(snapshot.drop("pull_id"), online_root)
        stores.append_offline(spark, rows, store_root)


def apply_pulls(spark: SparkSession, records: DataFrame, store_root: str, online_root: str,
                params: FeatureParams = P) -> tuple[DataFrame, DataFrame]:
    """Apply usable records of at most one pull per detector to both stores; returns what
    derive_pulls found."""
    rows, snapshot = derive_pulls(spark, records, store_root, params)
    store_pulls(spark, rows, snapshot, store_root, online_root)
    return rows, snapshot


def latest_usable_pull(records: DataFrame, usable: DataFrame) -> DataFrame:
    """Records of each detector's latest usable pull (pulled_at, ties greater pull_id)."""
    pick = usable.groupBy("detector_id").agg(F.max(F.struct("pulled_at", "pull_id")).alias("_p")) \
        .select(F.col("_p.pull_id").alias("pull_id"))
    return records.join(pick, "pull_id", "left_semi")


def incremental_update(spark: SparkSession, pulls: DataFrame, store_root: str, online_root: str,
                       quarantine_root: str | None = None) -> DataFrame:
    """Apply each detector's latest usable pull to the stores; returns the appended rows."""
    records, quarantine = usable_records(pulls)
    if quarantine_root:
        quarantine.write.mode("append").parquet(quarantine_root)
    rows, _ = apply_pulls(spark, latest_usable_pull(records, usable_pulls(pulls, quarantine)), store_root, online_root)
    return rows


def incremental_feature_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each detector's latest valid feed pull to a store on top of the backfilled one and
    return the rows appended to it."""
    root = own_store(spark, data_dir)
    work = new_work_dir(spark, "feed")
    rows = incremental_update(spark, _pulls(spark, data_dir), root, f"{work}/online", f"{work}/quarantine")
    return rows.select(*stores.OFFLINE_COLUMNS)


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable long-band records after their detector's latest stored time, repeats kept."""
    records, _ = usable_records(_pulls(spark, data_dir))
    new_all, _, _ = _prepare(spark, records, built_store(spark, data_dir))
    return new_all.select("pull_id", "pos", "detector_id", "time", "xrsb_flux")


def history_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows each pull's features need."""
    root = built_store(spark, data_dir)
    records, _ = usable_records(_pulls(spark, data_dir))
    _, _, bounds = _prepare(spark, records, root)
    return history_rows(spark, root, bounds)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows and new feed rows of each pull stacked, repeats kept, with their source."""
    root = built_store(spark, data_dir)
    records, _ = usable_records(_pulls(spark, data_dir))
    new_all, _, bounds = _prepare(spark, records, root)
    hist = history_rows(spark, root, bounds).withColumn("source", F.lit("history"))
    new = new_all.select("pull_id", "detector_id", "time", "xrsb_flux").withColumn("source", F.lit("new"))
    return hist.unionByName(new)


def trim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurised history plus new rows of every pull, from its first new time on."""
    root = built_store(spark, data_dir)
    records, _ = usable_records(_pulls(spark, data_dir))
    _, new, bounds = _prepare(spark, records, root)
    feats = featurise_pulls(history_rows(spark, root, bounds), new, bounds)
    return feats.select("pull_id", *stores.FEATURE_COLUMNS)


def empty_batch_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable pull: how many distinct new record times it carries, and whether it has work."""
    root = built_store(spark, data_dir)
    pulls = _pulls(spark, data_dir)
    records, quarantine = usable_records(pulls)
    return pull_work(usable_pulls(pulls, quarantine), records, stores.latest_stored_times(spark, root))


def pull_work(usable: DataFrame, records: DataFrame, latest: DataFrame) -> DataFrame:
    """New record times of each usable pull; one without long-band records has none."""
    new = new_records(records, latest).groupBy("pull_id").agg(F.count_distinct("time").alias("new_rows"))
    return usable.join(new, "pull_id", "left").select(
        "pull_id", "detector_id", F.coalesce("new_rows", F.lit(0)).alias("new_rows")).withColumn(
        "has_work", F.col("new_rows") > 0)


def late_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed values at or before the latest stored time that differ from the stored value."""
    root = built_store(spark, data_dir)
    records, _ = usable_records(_pulls(spark, data_dir))
    latest = stores.latest_stored_times(spark, root)
    old = records.join(latest, "detector_id").filter(F.col("time") <= F.col("latest_time"))
    lo, hi = _time_window_literals(old, "time", "time")
    stored = _pruned_store(spark, root, lo, hi).select("detector_id", "time", F.col("xrsb_flux").alias("stored_flux"))
    return old.join(stored, ["detector_id", "time"]).filter(
        ~F.col("xrsb_flux").eqNullSafe(F.col("stored_flux"))).select(
        "pull_id", "pos", "detector_id", "time", F.col("xrsb_flux").alias("feed_flux"), "stored_flux")


def online_store_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots after applying each detector's latest usable pull, read back."""
    root = own_store(spark, data_dir)
    work = new_work_dir(spark, "feed")
    incremental_update(spark, _pulls(spark, data_dir), root, f"{work}/online")
    return stores.read_online(spark, f"{work}/online").drop("written_at")


def online_store_expiry(spark: SparkSession, data_dir: str, as_of=None, max_age_days: int = 3) -> DataFrame:
    """Snapshots still visible ``max_age_days`` after writing, writes stood in by the
    successful pulls (one snapshot write per pull, at its pull time)."""
    pulls = _pulls(spark, data_dir)
    as_of = as_of or pulls.agg(F.max("pulled_at")).first()[0]
    writes = pulls.filter(F.col("http_status") == 200).select(
        "detector_id", "pull_id", F.col("pulled_at").alias("written_at"))
    return stores.visible_snapshots(writes, as_of, max_age_days)


def offline_store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incremental rows to a store on top of the backfilled one twice; the second append adds
    nothing. Returns the store read back."""
    root = own_store(spark, data_dir)
    work = new_work_dir(spark, "feed")
    rows = incremental_update(spark, _pulls(spark, data_dir), root, f"{work}/online")
    stores.append_offline(spark, rows, root)
    return stores.read_offline(spark, root)


# Reference SQL (DuckDB) used by the tests.

FEED_JSON_SCAN_SQL = """
WITH p AS (
  SELECT pull_id, detector_id,
         from_json(payload, '[{"time_tag":"VARCHAR","energy":"VARCHAR","flux":"DOUBLE"}]') AS recs
  FROM feed_pulls
  WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'ARRAY'),
e AS (SELECT pull_id, detector_id, recs, generate_subscripts(recs, 1) AS i FROM p),
x AS (SELECT pull_id, detector_id, CAST(i - 1 AS INTEGER) AS pos, recs[i].time_tag AS time_tag,
             recs[i].energy AS energy, recs[i].flux AS flux FROM e),
bad AS (SELECT pull_id FROM x GROUP BY pull_id
        HAVING bool_or(energy IS NULL OR energy NOT IN ('0.05-0.4nm', '0.1-0.8nm')))
SELECT pull_id, detector_id, pos, time_tag, energy, flux FROM x WHERE pull_id NOT IN (SELECT pull_id FROM bad)"""

BAND_FILTER_SQL = f"""
SELECT pull_id, pos, detector_id, time_tag, flux FROM ({FEED_JSON_SCAN_SQL}) WHERE energy = '0.1-0.8nm'"""

PARSE_TIMESTAMP_SQL = f"""
SELECT pull_id, pos, time_tag, t AS time, t IS NOT NULL AS valid FROM (
  SELECT pull_id, pos, time_tag,
         CASE WHEN regexp_full_match(time_tag, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
              THEN try_strptime(time_tag, '%Y-%m-%dT%H:%M:%SZ') END AS t
  FROM ({FEED_JSON_SCAN_SQL}))"""
