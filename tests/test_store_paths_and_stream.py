"""Stores addressed by URI, and a feed stream that stops between any two of its writes."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fluxcast.functions.scalar import sci2
from fluxcast.plans import backfill, feed
from fluxcast.sources import stores
from fluxcast.sources.feed import scan_pulls


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_store_by_uri_equals_store_by_path(spark, sf0001):
    rows = backfill.backfill_rows(spark, sf0001).checkpoint()
    path = tempfile.mkdtemp(prefix="store-")
    uri = f"file://{path}/by-uri"
    assert stores.read_offline(spark, uri).isEmpty()
    assert stores.append_offline(spark, rows, uri).count() == rows.count() > 0
    assert stores.append_offline(spark, rows, uri).isEmpty()
    assert _rows(stores.read_offline(spark, uri)) == _rows(stores.read_offline(spark, f"{path}/by-uri"))


def test_other_read_errors_are_raised(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        stores.read_offline(spark, str(tmp_path)).count()


class Stopped(Exception):
    pass


def test_pull_without_long_band_records_has_no_work(spark):
    # One pull whose body is an empty array, made up for the test.
    usable = spark.createDataFrame([(1, 7)], "pull_id long, detector_id long")
    records = spark.createDataFrame([], "pull_id long, detector_id long, time timestamp")
    latest = spark.createDataFrame([], "detector_id long, latest_time timestamp")
    assert [tuple(r) for r in feed.pull_work(usable, records, latest).collect()] == [(1, 7, 0, False)]


def test_two_decimals_as_c_prints_them(spark):
    values = [1.115e-06, 1.125e-05, 2.5, 1.005, 0.0, 9.995e-4, 1.235e-07, 123456.0, -1.115e-06]
    shown = spark.createDataFrame([(v,) for v in values], "x double").select("x", sci2("x").alias("t")).collect()
    assert [(r.x, r.t) for r in shown] == [(v, f"{v:.2e}") for v in values]


def test_store_on_top_of_another(spark, sf001):
    base = backfill.built_store(spark, sf001)
    before = _rows(stores.read_offline(spark, base))
    rows = stores.read_offline(spark, base).orderBy(F.desc("time")).limit(40).withColumn("detector_id", F.lit(7).cast("long")).checkpoint()
    root = backfill.own_store(spark, sf001)
    for part in (rows.filter("minute(time) % 2 = 0"), rows.filter("minute(time) % 2 = 1"), rows):
        stores.append_offline(spark, part, root)
    want = sorted(before + _rows(rows.select(*stores.OFFLINE_COLUMNS)))
    assert _rows(stores.read_offline(spark, root)) == want
    latest = {r[0]: r[1] for r in stores.latest_stored_times(spark, root).collect()}
    assert latest == {r[0]: r[1] for r in stores.read_offline(spark, root).groupBy("detector_id").agg(F.max("time")).collect()}
    assert stores.compact_offline(spark, root, files=1)
    assert _rows(stores.read_offline(spark, root)) == want and _rows(stores.read_offline(spark, base)) == before
    # What is new follows from the notes alone.
    files = stores.latest_stored_times(spark, root).inputFiles()
    assert files and all("/_latest/" in f for f in files)


def test_white_space_around_feed_bodies(spark):
    # Feed bodies made up for the test.
    record = '{"time_tag": "2025-01-01T00:00:00Z", "energy": "0.1-0.8nm", "flux": 1e-6}'
    bodies = [f"\n\t[{record}]\r\n", f"[\n{record}\n]", f"\n{record}", f"[[{record}]]"]
    pulls = spark.createDataFrame([(i, 1, 200, b) for i, b in enumerate(bodies)], "pull_id long, detector_id long, http_status int, payload string")
    records, quarantine = scan_pulls(pulls.withColumn("pulled_at", F.current_timestamp()))
    assert sorted(r.pull_id for r in records.collect()) == [0, 1]
    assert sorted((r.pull_id, r.reason) for r in quarantine.collect()) == [(2, "invalid_json"), (3, "invalid_json")]


def test_pulls_featurised_together_equal_pulls_applied_one_by_one(spark, tmp_path, monkeypatch):
    # A made-up archive of four days, and pulls of 36 hours every 12 hours with gaps, nulls, NaN, off-minute and revised records.
    minute = lambda n: F.timestamp_micros(F.lit(1_740_000_000_000_000) + n * 60_000_000)
    flux = 3 + 2.5 * F.sin(F.col("id") / 97) + F.when(F.col("id") % 1009 == 0, 20).otherwise(0)
    readings = spark.range(5760).select(
        F.lit(1).cast("long").alias("detector_id"), minute(F.col("id")).alias("time"), (flux / 1e6).alias("xrsb_flux"),
        F.lit(0).alias("xrsb_flag"), F.lit(0).alias("electron_correction_flag"), F.lit("f").alias("source_file"), minute(F.col("id")).alias("received_at"))
    base = str(tmp_path / "base")
    stores.write_offline(backfill.labelled_rows(readings), base)
    known = F.when((F.col("id") % 31 == 0) | F.col("id").between(7000, 7030), None).when(F.col("id") == 8500, float("nan")).otherwise(flux)
    records = spark.range(4300, 9400).join(spark.range(5).withColumnRenamed("id", "pull_id")).filter(
        (F.col("id") >= 4300 + 720 * F.col("pull_id")) & (F.col("id") < 6460 + 720 * F.col("pull_id")) & (F.col("id") % 53 != 7)).select(
        "pull_id", F.when(F.col("pull_id") == 4, 2).otherwise(1).cast("long").alias("detector_id"), minute(6460 + 720 * F.col("pull_id")).alias("pulled_at"),
        F.col("id").cast("int").alias("pos"), F.timestamp_micros(F.unix_micros(minute(F.col("id"))) + F.when(F.col("id") % 401 == 0, 5_000_000).otherwise(0)).alias("time"),
        (known + F.col("pull_id") / 100).alias("xrsb_flux")).checkpoint()

    root, want, last = stores.lay_over(spark, base, str(tmp_path / "own")), [], []
    for pull in range(5):
        rows, snapshot = feed.apply_pulls(spark, records.filter(F.col("pull_id") == pull), root, str(tmp_path / "online"))
        want += _rows(rows.select(*stores.OFFLINE_COLUMNS))
        last += _rows(snapshot.select("pull_id", *stores.FEATURE_COLUMNS))
    runs, real = [], feed.featurise_pulls
    monkeypatch.setattr(feed, "featurise_pulls", lambda *a: runs.append(1) or real(*a))
    rows, snapshots = feed.derive_in_order(spark, records, base)
    assert len(want) > 1000 and _rows(rows.select(*stores.OFFLINE_COLUMNS)) == sorted(want)
    assert _rows(snapshots.select("pull_id", *stores.FEATURE_COLUMNS)) == sorted(last)
    assert sorted(r.pull_id for r in snapshots.filter("newest").collect()) == [3, 4]
    assert len(runs) == 1


def test_pulls_of_one_file_are_parsed_by_several_tasks(spark, tmp_path):
    # Feed bodies made up for the test.
    body = '[{"time_tag": "2025-01-01T00:00:00Z", "energy": "0.1-0.8nm", "flux": 1e-6}]'
    spark.range(100).selectExpr("id AS pull_id", "1L AS detector_id", "timestamp'2025-01-02' AS pulled_at", "200 AS http_status", f"'{body}' AS payload") \
        .coalesce(1).write.parquet(str(tmp_path / "pulls"))
    records, _ = scan_pulls(spark.read.parquet(str(tmp_path / "pulls")))
    assert records.count() == 100 and len(records.inputFiles()) > 4
