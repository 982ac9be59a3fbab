"""Store idempotence, incremental replays, stream restarts and boosting laws."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from fluxcast.operators.features import MODEL_INPUTS
from fluxcast.plans import backfill, feed
from fluxcast.sources import stores
from fluxcast.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_store_writes_are_idempotent(spark, sf001):
    rows = backfill.backfill_rows(spark, sf001).checkpoint(eager=True)
    root = tempfile.mkdtemp(prefix="store-")
    stores.write_offline(rows, root)
    first = _rows(stores.read_offline(spark, root))
    assert len(first) == rows.count()
    stores.write_offline(rows, root)
    assert _rows(stores.read_offline(spark, root)) == first
    one_month = rows.filter((F.col("year") == 2025) & (F.col("month") == 3))
    stores.write_offline(one_month, root)
    assert _rows(stores.read_offline(spark, root)) == first
    assert stores.append_offline(spark, rows, root).count() == 0
    assert _rows(stores.read_offline(spark, root)) == first


def test_same_pull_twice_changes_nothing(spark, sf001):
    root = backfill.own_store(spark, sf001)
    online = tempfile.mkdtemp(prefix="online-")
    pulls = read_table(spark, sf001, "feed_pulls")
    feed.incremental_update(spark, pulls, root, online)
    after_one = _rows(stores.read_offline(spark, root))
    appended = feed.incremental_update(spark, pulls, root, online)
    assert _rows(stores.read_offline(spark, root)) == after_one
    assert appended.join(stores.read_offline(spark, root), ["detector_id", "time"], "left_anti").count() == 0


def _autocorrelated(spark, n=3000, seed=7):
    # a generated, strongly autocorrelated positive series and its forward maximum, made up for the test
    rng = np.random.default_rng(seed)
    z = np.zeros(n)
    for i in range(1, n):
        z[i] = 0.97 * z[i - 1] + rng.normal(0, 0.3)
    x = np.exp(z)
    y = np.array([x[i + 1:i + 30].max() if i + 30 < n else np.nan for i in range(n)])
    rows = []
    for i in range(n - 31):
        feats = [x[i], x[max(i - 15, 0)], x[max(i - 60, 0)], x[max(i - 120, 0)], x[max(i - 300, 0)],
                 x[max(i - 30, 0):i + 1].max(), x[max(i - 30, 0):i + 1].std(), x[max(i - 30, 0):i + 1].mean(),
                 x[i] - x[max(i - 5, 0)], 0.0, float(i % 7)]
        rows.append((i, "train" if i < 2000 else "valid", float(y[i]), *map(float, feats)))
    cols = "i int, role string, y double, " + ", ".join(f"{c} double" for c in MODEL_INPUTS)
    return spark.createDataFrame(rows, cols).withColumn("model", F.lit(0))
