"""Flares, warnings, alert outcomes, input drift and store refreshes, on small made-up series and the tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from fluxcast.operators.metrics import metrics_report
from fluxcast.plans import backfill, refresh
from fluxcast.session import new_work_dir
from fluxcast.sources import stores
from fluxcast.sources.tables import FLUX_READINGS, read_table

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def utc(t: dt.datetime) -> dt.datetime:
    return t.astimezone(dt.timezone.utc)


def test_refreshed_store_equals_a_new_backfill(spark, sf001):
    readings = read_table(spark, sf001, "flux_readings")
    as_of = readings.agg(F.max("received_at") - F.expr("INTERVAL 60 DAYS")).first()[0]
    late = F.col("received_at") > F.lit(as_of)
    touched = readings.filter(late).select("detector_id").distinct()
    root = new_work_dir(spark, "refreshed")
    stores.write_offline(backfill.labelled_rows(readings.filter(~late)), root)
    changes = refresh.store_changes(refresh.refresh_store(spark, readings, touched, root))
    assert changes.count() > 0
    whole = backfill.labelled_rows(readings).select(*stores.OFFLINE_COLUMNS)
    assert backfill.multiset_difference(whole, stores.read_offline(spark, root)).first()["equal"]
    assert refresh.refresh_store(spark, readings, touched, root).isEmpty()


def test_a_refresh_deals_no_readings_out_by_detector(spark, monkeypatch):
    plans, labelled = [], refresh.labelled_rows

    def noted(readings):
        plans.append(readings._jdf.queryExecution().executedPlan().toString())
        return labelled(readings)

    monkeypatch.setattr(refresh, "labelled_rows", noted)
    readings = _gap_free(spark, 4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = refresh.refresh_store(spark, readings, readings.select("detector_id").distinct(), new_work_dir(spark, "refreshed"))
        assert changes.count() == 4 * 1440 - 2 * 1440
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 1 and "hashpartitioning(detector_id" not in plans[0]


def _gap_free(spark, days: int):
    # A made-up series with a reading every minute.
    rng = np.random.default_rng(9)
    flux = np.exp(np.cumsum(rng.normal(0, 0.05, days * 1440)) * 0.3) * 1e-6
    rows = [(1, 1, at(i), float(x), 0, 0, "f", at(i)) for i, x in enumerate(flux)]
    return spark.createDataFrame(rows, FLUX_READINGS)


def test_feeding_a_series_gives_what_one_backfill_gives(spark):
    found = refresh.agreement(spark, _gap_free(spark, 8), split_at=at(5 * 1440)).collect()
    assert [tuple(r) for r in found] == [(1, 3 * 1440, 0, 0, 0)]


def test_every_series_is_compared_up_to_its_own_end(spark):
    series = _gap_free(spark, 11).drop("detector_id")
    # Made-up detectors: one ends a month before the first, one is five days long, one a hundred minutes.
    whole = lambda n, rows: rows.withColumn("detector_id", F.lit(n).cast("long")).select(FLUX_READINGS.fieldNames())
    readings = whole(1, series).union(whole(2, series.withColumn("time", F.col("time") - F.expr("INTERVAL 30 DAYS")))).union(
        whole(3, series.filter(F.col("time") < F.lit(at(5 * 1440))))).union(whole(4, series.filter(F.col("time") < F.lit(at(100)))))
    found = refresh.agreement(spark, readings).orderBy("detector_id").collect()
    assert [tuple(r) for r in found] == [(1, 7 * 1440 + 1, 0, 0, 0), (2, 7 * 1440 + 1, 0, 0, 0), (3, 3 * 1440, 0, 0, 0), (4, 0, 0, 0, 0)]


def test_a_month_without_rows_is_emptied(spark):
    readings = _gap_free(spark, 4)
    root = new_work_dir(spark, "emptied")
    stores.write_offline(backfill.labelled_rows(readings), root)
    masked = readings.withColumn("xrsb_flag", F.lit(1))
    changes = refresh.store_changes(refresh.refresh_store(spark, masked, readings.select("detector_id").distinct(), root))
    assert {r.change for r in changes.select("change").distinct().collect()} == {"removed"}
    assert stores.read_offline(spark, root).isEmpty()


def test_report_on_equal_labels_has_no_deviance_share(spark):
    report = metrics_report(spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "y double, mu double"), 1.0, 1.5).first()
    assert report["tweedie_deviance"] is None and report["rmsle_baseline"] == 0
