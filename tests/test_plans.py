"""Physical-plan checks: no window runs over a single partition of fact rows, and store
scans for a feed batch carry partition and time filters."""

from __future__ import annotations

from fluxcast.plans import archive_series
from fluxcast.plans.backfill import built_store
from fluxcast.plans.feed import _pruned_store, history_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_windows_are_partitioned_by_key_and_block(spark, sf001):
    plan = plan_text(archive_series.feature_set(spark, sf001))
    assert "SinglePartition" not in plan
    assert "Window" in plan and "_part" in plan


def test_archive_is_read_once_for_the_features(spark, sf001):
    # Rows are numbered in one pass; what follows reads only the numbered rows.
    files = archive_series.feature_set(spark, sf001).inputFiles()
    assert files and all("numbered-" in f for f in files)


def test_store_slice_prunes_months(spark, sf001):
    import datetime as dt

    root = built_store(spark, sf001)
    df = _pruned_store(spark, root, dt.datetime(2025, 5, 1), dt.datetime(2025, 5, 3))
    plan = plan_text(df)
    assert "PartitionFilters" in plan and "month" in plan
    assert "PushedFilters" in plan and "time" in plan


def test_history_of_one_detector_is_spread_over_tasks(spark, sf001):
    import datetime as dt

    root = built_store(spark, sf001)
    stored = spark.read.parquet(root).groupBy("detector_id").agg({"time": "max"}).orderBy("detector_id").first()
    # The second pull comes long after the last stored row and needs none.
    pulls = [(1, stored[0], stored[1] + dt.timedelta(minutes=1), stored[1]), (2, stored[0], stored[1] + dt.timedelta(days=9), stored[1])]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = history_rows(spark, root, spark.createDataFrame(pulls, "pull_id long, detector_id long, first_new timestamp, latest_time timestamp"))
        assert "hashpartitioning(detector_id" in plan_text(found) and ", _day" in plan_text(found).split("hashpartitioning(detector_id")[1][:20]
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    since = stored[1] + dt.timedelta(minutes=1 - 1440)
    expected = spark.read.parquet(root).where(f"detector_id = {stored[0]}").select("time").collect()
    assert sorted(r["time"] for r in rows) == sorted(t for (t,) in expected if t >= since)
    assert {r["pull_id"] for r in rows} == {1}
