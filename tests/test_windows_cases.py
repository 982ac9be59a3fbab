"""Hand-worked window cases on series built in the test, cut into tiny blocks."""

from __future__ import annotations

from pyspark.sql import functions as F

from fluxcast.operators import series as series_steps
from fluxcast.operators.features import FeatureParams, feature_set
from fluxcast.operators.series import SeriesSpec, owned_rows, prepared_series
from fluxcast.operators.windows import forward_fill, lag_rows, upward_crossing

N = None


def series(spark, values, key=1):
    rows = [(key, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "detector_id long, m int, x double") \
        .withColumn("time", F.timestamp_seconds(F.col("m") * 60)).drop("m")


def test_width_three_features(spark):
    p = FeatureParams(fill_limit=0, lags=(1,), roll_width=3, roll_min=2, label_width=3, label_min=2, diff_step=1)
    out = feature_set(series(spark, [1, 5, 2, N, 4, 3]), SeriesSpec(), p, masked=None, fill=False, block_rows=4)
    rows = out.orderBy("time").collect()
    assert [r["max_24h_la"] for r in rows] == [5, 4, 4, None, None, None]
    assert [r["roll_max_3"] for r in rows] == [None, 5, 5, 5, 4, 4]
    assert [None if r["roll_mean_3"] is None else round(r["roll_mean_3"], 4) for r in rows] == \
        [None, 3, 2.6667, 3.5, 3, 3.5]
    assert [None if r["roll_std_3"] is None else round(r["roll_std_3"], 4) for r in rows] == \
        [None, 2.8284, 2.0817, 2.1213, 1.4142, 0.7071]


def test_fill_differences_and_crossing(spark):
    spec = SeriesSpec()
    df = prepared_series(series(spark, [N, 5, N, N, N, 7]), spec, back=2, fwd=0, block_rows=3)
    got = owned_rows(df.select("time", forward_fill("x", spec, 2).alias("f"), "_idx", "_part", "_own"))
    assert [r["f"] for r in got.orderBy("time").collect()] == [None, 5, 5, 5, None, 7]
    d = prepared_series(series(spark, [1, 4, 9, 16]), spec, back=2, fwd=0, block_rows=2)
    l1 = lag_rows("x", spec, 1)
    diffs = owned_rows(d.select("time", (F.col("x") - l1).alias("d1"),
                                ((F.col("x") - l1) - (l1 - lag_rows("x", spec, 2))).alias("d2"),
                                "_idx", "_part", "_own")).orderBy("time").collect()
    assert [r["d1"] for r in diffs] == [None, 3, 5, 7] and [r["d2"] for r in diffs] == [None, None, 2, 2]
    c = prepared_series(series(spark, [0.5, 1, N, 2, N, 0.5, N, 0.5, 3]), spec, back=1, fwd=0, block_rows=2)
    cross = owned_rows(c.select("time", upward_crossing("x", lag_rows("x", spec, 1), 1.0).alias("c"),
                                "_idx", "_part", "_own")).orderBy("time").collect()
    assert [r["c"] for r in cross] == [False, True, False, None, False, False, None, False, True]


def test_no_feature_reads_a_later_row(spark):
    p = FeatureParams(fill_limit=2, lags=(1, 3), roll_width=4, roll_min=2, label_width=4, label_min=2, diff_step=1)
    values = [1, 3, N, 8, 2, N, N, N, 5, 9, 1, 4]
    full = feature_set(series(spark, values), SeriesSpec(), p, masked=None, block_rows=6)
    cut = feature_set(series(spark, values[:8]), SeriesSpec(), p, masked=None, block_rows=6)
    feats = p.feature_names + ["xrsb_flux"]
    a = {r["time"]: tuple(r[c] for c in feats) for r in full.collect()}
    b = {r["time"]: tuple(r[c] for c in feats) for r in cut.collect()}
    assert all(a[t] == b[t] for t in b)


def test_longer_series_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(series_steps, "DEFAULT_BLOCK_ROWS", 1000)
    monkeypatch.setattr(series_steps, "DAY_TASK_ROWS", 1000)
    for rows in (5_000, 20_000):
        readings = spark.range(rows).select(
            (F.col("id") % 1).alias("detector_id"), F.timestamp_seconds(F.col("id") * 60).alias("time"), F.lit(1e-6).alias("xrsb_flux"),
            F.lit(0).alias("xrsb_flag"), F.lit(0).alias("electron_correction_flag"), F.lit("a").alias("source_file"),
            F.timestamp_seconds(F.lit(0)).alias("received_at"))
        cleaned = series_steps.series_frame(readings)
        assert cleaned.rdd.getNumPartitions() == rows // 1000
        assert series_steps.prepared_series(cleaned, series_steps.DETECTOR_MINUTES, 10, 10, 1000).rdd.getNumPartitions() == rows // 1000


def test_numbering_a_long_archive_does_not_shuffle_its_rows_again(spark, monkeypatch):
    spec = SeriesSpec()
    two = series(spark, range(4000)).unionByName(series(spark, range(3000), key=2))
    rows = lambda df: sorted((r["detector_id"], r["time"], r["_idx"], r["_nrows"]) for r in df.collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if the days were too many to be sent to every task by default.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        indexed = series_steps.with_row_index(two, spec)
        assert "SortMergeJoin" not in indexed._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(series_steps, "SHARED_DAYS", 0)
        monkeypatch.setattr(series_steps, "DAY_TASK_ROWS", 500)
        dealt = series_steps.with_row_index(two, spec)
        assert dealt.rdd.getNumPartitions() == 14
        assert rows(dealt) == rows(indexed)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [r[2] for r in rows(indexed)] == [*range(4000), *range(3000)]
