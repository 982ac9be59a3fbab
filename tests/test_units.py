"""Hand-worked cases for splits, metrics, masks, parsers, promotion and alerts."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fluxcast.functions.scalar import quality_masked
from fluxcast.operators.metrics import baseline_constant, metrics_report, prf, rmsle
from fluxcast.operators.series import SeriesSpec
from fluxcast.operators.splits import (assign_folds, assign_holdout, cv_windows, from_us, holdout_window,
                                       time_range)
from fluxcast.plans.backfill import multiset_difference
from fluxcast.plans.evaluation import alert_text, promotion_decision, scored_rows
from fluxcast.sources.feed import parse_time_tag, scan_pulls


def minutes(spark, start: str, end: str):
    return spark.sql(f"SELECT explode(sequence(timestamp'{start}', timestamp'{end}', interval 1 minute)) AS time")


def test_holdout_split_example(spark):
    df = minutes(spark, "2024-01-01 00:00:00", "2024-01-11 00:00:00")
    lo, hi = time_range(df)
    w = holdout_window(lo, hi)
    assert from_us(w.start) == dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)
    counts = {r["split"]: r["count"] for r in assign_holdout(df, w).groupBy("split").count().collect()}
    assert counts == {"train": 10080, "test": 2881}
    assert df.count() - sum(counts.values()) == 1440


def test_cv_folds_example(spark):
    df = minutes(spark, "2024-01-01 00:00:00", "2024-01-11 00:00:00")
    folds = cv_windows(*time_range(df))
    starts = [from_us(w.start).strftime("%m-%d %H:%M") for w in folds]
    assert starts == ["01-10 00:00", "01-08 23:59", "01-07 23:58", "01-06 23:57", "01-05 23:56"]
    members = assign_folds(df, folds)
    val = {r["fold"]: r["count"] for r in members.filter(F.col("role") == "validation").groupBy("fold").count().collect()}
    assert val == {k: 1441 for k in range(5)}
    # no training row's 24-hour label window reaches its fold's validation window
    worst = members.filter(F.col("role") == "train").groupBy("fold").agg(F.max("time").alias("t")).collect()
    for r in worst:
        start = from_us(folds[r["fold"]].start).replace(tzinfo=None)
        assert r["t"] + dt.timedelta(hours=24) < start


def test_metric_examples(spark):
    df = spark.createDataFrame([(1.0, 1.0), (10.0, 5.0), (100.0, 100.0), (20.0, 10.0)], "y double, mu double")
    got = df.agg(rmsle(F.col("y"), F.col("mu")).alias("r")).first()["r"]
    assert abs(got - 0.4432) < 1e-4  # the stated value is rounded to four places
    m = df.agg(*[v.alias(k) for k, v in prf(F.col("y"), F.col("mu"), 10.0).items()]).first()
    assert (m["precision"], round(m["recall"], 6), round(m["f1"], 6)) == (1.0, round(2 / 3, 6), 0.8)
    x = df.agg(*[v.alias(k) for k, v in prf(F.col("y"), F.col("mu"), 100.0).items()]).first()
    assert (x["precision"], x["recall"], x["f1"]) == (1.0, 1.0, 1.0)
    none = spark.createDataFrame([(1.0, 1.0)], "y double, mu double")
    z = none.agg(*[v.alias(k) for k, v in prf(F.col("y"), F.col("mu"), 10.0).items()]).first()
    assert (z["precision"], z["recall"], z["f1"]) == (0.0, 0.0, 0.0)
    assert math.isclose(baseline_constant(spark.createDataFrame([(0.0,), (3.0,)], "y double")), 1.0)
    report = metrics_report(df, 1.0, None, prefix="test_").first()
    assert report["test_tweedie_deviance"] is None and abs(report["test_rmsle"] - got) < 1e-12


def test_rmsle_fails_outside_domain(spark):
    df = spark.createDataFrame([(1.0, -1.0)], "y double, mu double")
    with pytest.raises(Exception):
        df.agg(rmsle(F.col("y"), F.col("mu"))).collect()


def test_quality_mask_cases(spark):
    keep = [(0, 0), (4, 0), (0, 2), (0, 8), (None, 0)]
    mask = [(1, 0), (2, 0), (3, 0), (0, 1), (0, 16), (None, 16)]
    df = spark.createDataFrame(keep + mask, "xrsb_flag int, electron_correction_flag int")
    got = [r["m"] for r in df.select(quality_masked().alias("m")).collect()]
    assert got == [False] * len(keep) + [True] * len(mask)


def test_time_tag_parsing(spark):
    # made-up tags for the test, valid and malformed
    tags = ["2025-05-12T12:00:00Z", "2025-05-12 12:00:00", "2025-02-30T00:00:00Z", " 2025-05-12T12:00:00Z",
            "2025-5-12T12:00:00Z", "2025-05-12T12:00:00"]
    df = spark.createDataFrame([(t,) for t in tags], "t string")
    got = [r["v"] for r in df.select(parse_time_tag("t").alias("v")).collect()]
    assert got[0] == dt.datetime(2025, 5, 12, 12, 0)
    assert got[1:] == [None] * 5


def test_feed_scan_rejects_whole_pulls(spark):
    # made-up pull bodies for the test: one good, one truncated, one with an unknown band
    good = '[{"time_tag":"2025-05-12T12:00:00Z","energy":"0.1-0.8nm","flux":1e-6},{"time_tag":"2025-05-12T12:00:00Z","energy":"0.05-0.4nm","flux":null}]'
    truncated = good[:40]
    odd_band = '[{"time_tag":"2025-05-12T12:00:00Z","energy":"0.1-0.8 nm","flux":1e-6}]'
    pulls = spark.createDataFrame(
        [(1, 7, dt.datetime(2025, 5, 13), 200, good), (2, 7, dt.datetime(2025, 5, 13), 200, truncated),
         (3, 7, dt.datetime(2025, 5, 13), 200, odd_band), (4, 7, dt.datetime(2025, 5, 13), 503, None)],
        "pull_id long, detector_id long, pulled_at timestamp, http_status int, payload string")
    records, quarantine = scan_pulls(pulls)
    assert [(r["pull_id"], r["pos"], r["flux"]) for r in records.orderBy("pos").collect()] == [(1, 0, 1e-6), (1, 1, None)]
    assert {(r["pull_id"], r["reason"]) for r in quarantine.collect()} == {(2, "invalid_json"), (3, "unknown_energy")}


def test_promotion_cases():
    assert promotion_decision(1.0, None) == (True, ["latest", "production"])
    assert promotion_decision(1.0, 1.5) == (True, ["latest", "production"])
    assert promotion_decision(1.0, 1.0) == (False, ["latest"])
    assert promotion_decision(1.0, 0.5) == (False, ["latest"])


def test_alert_of_scaled_prediction(spark):
    pred = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), 10.0), (2, dt.datetime(2025, 1, 1), 1.2345)],
                                 "detector_id long, time timestamp, pred double")
    scored = scored_rows(pred, "v7")
    rows = {r["detector_id"]: r for r in scored.collect()}
    assert rows[1]["predicted_max_flux_24h"] == 1e-05 and rows[1]["m_class_alert"] is True
    assert rows[2]["m_class_alert"] is False
    text = {r["detector_id"]: r for r in alert_text(scored).collect()}
    assert text[1]["forecast_text"] == "1.00e-05" and text[2]["forecast_text"] == "1.23e-06"
    assert text[1]["risk"].startswith("HIGH RISK") and text[2]["risk"].startswith("Nominal")
    assert text[1]["caption"] == "Served by Model Version: v7 | Run ID: None"


def test_multiset_difference(spark):
    a = spark.createDataFrame([(1, 1.0), (1, 1.0), (2, None)], "k int, v double")
    b = spark.createDataFrame([(1, 1.0), (2, None)], "k int, v double")
    r = multiset_difference(a, b).first()
    assert (r["equal"], r["only_left"], r["only_right"]) == (False, 1, 0)
    assert multiset_difference(b, b).first()["equal"] is True


def test_only_unlike_groups_are_compared_by_row(spark, monkeypatch):
    a = spark.createDataFrame([(1, 1.0), (1, 1.0), (2, 2.0), (None, None), (3, 3.0)], "k int, v double")
    b = spark.createDataFrame([(1, 1.0), (2, 2.0), (None, None), (None, None), (3, 3.5)], "k int, v double")
    assert tuple(multiset_difference(a, b, ["k"]).first()) == (False, 2, 2) == tuple(multiset_difference(a, b).first())
    monkeypatch.setattr(type(a), "exceptAll", None)
    assert tuple(multiset_difference(a, a, ["k"]).first()) == (True, 0, 0)



def test_series_spec_default_keys():
    assert SeriesSpec().key_cols == ["detector_id"]
