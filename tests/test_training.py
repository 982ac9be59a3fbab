"""The parameter search: whole results, a stop and a restart, and metrics that add up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fluxcast.operators.metrics import METRIC_NAMES, SUMS, metric_sums, metrics_from_sums, metrics_report

SMALL = {"trials": 4, "max_rounds": 12, "patience": 3, "at_once": 2}


def test_metrics_add_up_from_parts(spark):
    rng = np.random.default_rng(4)
    y, mu = np.exp(rng.normal(1, 2, 500)), np.exp(rng.normal(1, 2, 500))
    y[:20] = 0
    parts = metric_sums(y[:100], mu[:100], 1.4) + metric_sums(y[100:], mu[100:], 1.4)
    got = metrics_from_sums(dict(zip(SUMS, parts)), 2.5, 1.4)
    scored = spark.createDataFrame(list(zip(y.tolist(), mu.tolist())), "y double, mu double")
    want = metrics_report(scored, 2.5, 1.4).first()
    assert all(math.isclose(got[n], want[n], rel_tol=1e-9) for n in METRIC_NAMES)
