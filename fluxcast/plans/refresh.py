"""Keeping a built offline store true to the archive: late rows, and the check that feeding a
series bit by bit gives what one backfill gives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.functions.scalar import mask_value
from fluxcast.operators.features import LABEL
from fluxcast.operators.series import DAY, DETECTOR_MINUTES, day_bucket, series_frame
from fluxcast.plans.backfill import labelled_rows, unlike_groups
from fluxcast.plans.feed import derive_pulls
from fluxcast.session import ensure_utc, new_work_dir
from fluxcast.sources import stores
from fluxcast.sources.tables import read_table

KEY = stores.KEY


def refresh_store(spark: SparkSession, readings: DataFrame, touched: DataFrame, root: str) -> DataFrame:
    """Bring the series of the ``touched`` detectors in the store at ``root`` up to date with ``readings``.

    A late row can change labels before it and features after it, by row counts that gaps may stretch
    over any time, so the series that received rows are computed anew. Days whose rows sum up to the same on both
    sides are not compared row by row. Only months in which a stored row differs are written. Returns the differing
    rows as (detector_id, time, old, new), old and new being whole store rows, null where absent. A repeat finds
    none and writes nothing.
    """
    # One row per detector: sent to every task, so that no table is dealt out by detector.
    touched = F.broadcast(touched.checkpoint(eager=True))
    new = labelled_rows(readings.join(touched, "detector_id", "left_semi")).select(*stores.OFFLINE_COLUMNS).checkpoint(eager=True)
    old = stores.read_offline(spark, root).join(touched, "detector_id", "left_semi")
    by_day = lambda rows: rows.withColumn(DAY, day_bucket("time"))
    unlike = unlike_groups(by_day(old), by_day(new), ["detector_id", DAY]).checkpoint(eager=True)
    whole = lambda rows, name: by_day(rows).join(F.broadcast(unlike), ["detector_id", DAY], "left_semi").select(
        *KEY, F.struct(*stores.OFFLINE_COLUMNS).alias(name))
    differing = whole(old, "old").join(whole(new, "new"), KEY, "full_outer").filter(
        ~F.col("old").eqNullSafe(F.col("new"))).checkpoint(eager=True)
    months = [tuple(r) for r in differing.select(
        F.coalesce("old.year", "new.year"), F.coalesce("old.month", "new.month")).distinct().collect()]
    if months:
        in_months = (F.col("year") * 12 + F.col("month")).isin([12 * year + month for year, month in months])
        others = stores.read_offline(spark, root).filter(in_months).join(touched, "detector_id", "left_anti")
        rows = others.unionByName(new.filter(in_months)).checkpoint(eager=True)
        filled = {tuple(r) for r in rows.select("year", "month").distinct().collect()}
        stores.write_offline(rows, root, set(months) - filled)
    return differing


def late_archive_refresh(spark: SparkSession, data_dir: str, as_of=None, late_days: int = 60) -> DataFrame:
    """Apply archive rows received after ``as_of`` to a store built from those before it.

    ``as_of`` is by default ``late_days`` before the newest arrival. Returns the rows added to the store,
    removed from it, or stored with another flux or label than before.
    """
    ensure_utc(spark)
    readings = read_table(spark, data_dir, "flux_readings")
    if as_of is None:
        as_of = readings.agg(F.max("received_at") - F.expr(f"INTERVAL {late_days} DAYS")).first()[0]
    root = new_work_dir(spark, "offline-store")
    late = F.col("received_at") > F.lit(as_of).cast("timestamp")
    stores.write_offline(labelled_rows(readings.filter(~late)), root)
    differing = refresh_store(spark, readings, readings.filter(late).select("detector_id").distinct(), root)
    return store_changes(differing)


def store_changes(differing: DataFrame) -> DataFrame:
    """Rows added, removed, or with another flux or label, with both values."""
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(
        (F.col("old.xrsb_flux") != F.col("new.xrsb_flux")) | (F.col(f"old.{LABEL}") != F.col(f"new.{LABEL}")), "changed")
    return differing.withColumn("change", change).filter("change is not null").select(
        *KEY, "change", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("xrsb_flux", LABEL) for side in ("old", "new")])


def agreement(spark: SparkSession, readings: DataFrame, split_at=None, rel: float = 1e-9) -> DataFrame:
    """Compare one backfill of each series with a backfill of its start that is fed the rest.

    ``split_at`` parts start and rest, by default seven days before each detector's own newest reading. One row per
    detector, for the time after the part that both share: rows equal within ``rel``, rows that differ, and rows that only
    one way gives. A series whose start gives no complete row is fed whole; one too short for any complete row has zeros.
    Feeding works on a minute grid, so series with gaps, off-minute rows or long masked stretches may differ; others must not.
    """
    split = F.max("time") - F.expr("INTERVAL 7 DAYS") if split_at is None else F.lit(split_at).cast("timestamp")
    splits = readings.filter("detector_id is not null").groupBy("detector_id").agg(split.alias("split_at")).checkpoint(eager=True)
    early = readings.join(F.broadcast(splits), "detector_id").filter(F.col("time") < F.col("split_at")).select(readings.columns)
    root = new_work_dir(spark, "offline-store")
    stores.write_offline(labelled_rows(early), root)
    latest = splits.select("detector_id").join(stores.latest_stored_times(spark, root), "detector_id", "left").checkpoint(eager=True)
    latest = F.broadcast(latest)
    after = F.col("latest_time").isNull() | (F.col("time") > F.col("latest_time"))
    value = mask_value("x", F.col("masked"))
    rest = series_frame(readings, DETECTOR_MINUTES).join(latest, "detector_id").filter(after)
    # Each detector's rest arrives as one pull.
    records = rest.select(F.col("detector_id").alias("pull_id"), "detector_id", "time", F.lit(0).alias("pos"), value.alias("xrsb_flux"))
    fed, _ = derive_pulls(spark, records, root)
    whole = labelled_rows(readings).join(latest, "detector_id").filter(after)
    values = stores.FEATURE_COLUMNS[2:]
    side = lambda rows, name: rows.select(*KEY, F.array(*[F.col(c).cast("double") for c in values]).alias(name))
    near = lambda a, b: F.abs(a - b) <= rel * F.greatest(F.abs(a), F.abs(b), F.lit(1.0))
    same = F.forall(F.zip_with("fed", "whole", near), lambda ok: ok)
    both = side(fed, "fed").join(side(whole, "whole"), KEY, "full_outer")
    counts = both.groupBy("detector_id").agg(
        F.count_if(same).alias("equal_rows"), F.count_if(~same).alias("different_rows"),
        F.count_if(F.col("whole").isNull()).alias("only_fed"), F.count_if(F.col("fed").isNull()).alias("only_backfill"))
    return splits.select("detector_id").join(counts, "detector_id", "left").fillna(0, counts.columns[1:])


def backfill_incremental_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector, whether feeding the last week of its series to the store gives what one backfill gives."""
    ensure_utc(spark)
    return agreement(spark, read_table(spark, data_dir, "flux_readings"))
