"""Forecast metrics as plain aggregates, so they can be grouped by fold, trial or model.

``y`` is the label and ``mu`` the forecast, both in the stored unit. Inputs outside a
metric's domain fail the query instead of being skipped.
"""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxcast.functions.scalar import M_CLASS, X_CLASS

CLASSES = (("m_class", M_CLASS), ("x_class", X_CLASS))


def _checked(cond: Column, value: Column, message: str) -> Column:
    return F.when(cond, value).otherwise(F.raise_error(F.lit(message)))


def log_error_sq(y: Column, mu: Column) -> Column:
    """(ln(1+y) − ln(1+mu))², failing when y or mu is at most −1 or null."""
    ok = (y > -1) & (mu > -1)
    return _checked(F.coalesce(ok, F.lit(False)), F.pow(F.log1p(y) - F.log1p(mu), 2),
                    "rmsle needs labels and forecasts above -1")


def rmsle(y: Column, mu: Column) -> Column:
    return F.sqrt(F.avg(log_error_sq(y, mu)))


def baseline_constant(train_labels: DataFrame, y: str = "y") -> float:
    """The best constant under RMSLE: exp(mean(ln(1 + y))) − 1 over the training labels."""
    return train_labels.agg(F.expm1(F.avg(F.log1p(F.col(y))))).first()[0]


def prf(y: Column, mu: Column, threshold: float) -> dict[str, Column]:
    """Precision, recall and F1 at a threshold; each 0 when its denominator is 0."""
    actual = y >= F.lit(threshold)
    pred = mu >= F.lit(threshold)
    tp = F.count_if(actual & pred)
    fp = F.count_if(~actual & pred)
    fn = F.count_if(actual & ~pred)

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    return {"precision": ratio(tp, tp + fp), "recall": ratio(tp, tp + fn), "f1": ratio(2 * tp, 2 * tp + fp + fn)}


def tweedie_unit_deviance(y: Column, m: Column, p: float) -> Column:
    return 2 * (F.pow(y, 2 - p) / ((1 - p) * (2 - p)) - y * F.pow(m, 1 - p) / (1 - p) + F.pow(m, 2 - p) / (2 - p))


def d2_sums(y: Column, mu: Column, mean_y: float, p: float) -> tuple[Column, Column]:
    ok = F.coalesce((y >= 0) & (mu > 0), F.lit(False))
    dev = _checked(ok, tweedie_unit_deviance(y, mu, p), "tweedie deviance needs y >= 0 and mu > 0")
    return F.sum(dev), F.sum(tweedie_unit_deviance(y, F.lit(mean_y), p))


def tweedie_nloglik(y: Column, mu: Column, p: float) -> Column:
    ok = F.coalesce(mu > 0, F.lit(False))
    term = -y * F.pow(mu, 1 - p) / (1 - p) + F.pow(mu, 2 - p) / (2 - p)
    return F.avg(_checked(ok, term, "tweedie log-likelihood needs mu > 0"))


def metrics_report(scored: DataFrame, baseline: float, power: float | None = None, prefix: str = "",
                   group: Sequence[str] = (), y: str = "y", mu: str = "mu") -> DataFrame:
    """RMSLE, baseline RMSLE, M and X precision/recall/F1 and (given a power) Tweedie D²,
    as one prefixed row per group. D² is null where all labels are equal."""
    yc, mc = F.col(y), F.col(mu)
    group = list(group)
    aggs = [rmsle(yc, mc).alias(f"{prefix}rmsle"),
            rmsle(yc, F.lit(baseline)).alias(f"{prefix}rmsle_baseline")]
    for name, t in CLASSES:
        m = prf(yc, mc, t)
        aggs += [m["f1"].alias(f"{prefix}f1_{name}"), m["recall"].alias(f"{prefix}recall_{name}"),
                 m["precision"].alias(f"{prefix}precision_{name}")]
    if power is None:
        out = (scored.groupBy(*group) if group else scored).agg(*aggs)
        return out.withColumn(f"{prefix}tweedie_deviance", F.lit(None).cast("double"))
    means = (scored.groupBy(*group) if group else scored).agg(F.avg(yc).alias("_ybar"))
    base = scored.join(F.broadcast(means), group) if group else None
    if group:
        ok = F.coalesce((yc >= 0) & (mc > 0), F.lit(False))
        dev = _checked(ok, tweedie_unit_deviance(yc, mc, power), "tweedie deviance needs y >= 0 and mu > 0")
        dev0 = tweedie_unit_deviance(yc, F.col("_ybar"), power)
        out = base.groupBy(*group).agg(*aggs, (1 - F.try_divide(F.sum(dev), F.sum(dev0))).alias(f"{prefix}tweedie_deviance"))
        return out
    ybar = means.first()["_ybar"]
    num, den = d2_sums(yc, mc, ybar, power)
    return scored.agg(*aggs, (1 - F.try_divide(num, den)).alias(f"{prefix}tweedie_deviance"))


METRIC_NAMES = ["rmsle", "rmsle_baseline", "f1_m_class", "recall_m_class", "precision_m_class",
                "f1_x_class", "recall_x_class", "precision_x_class", "tweedie_deviance"]

#: Sums from which every metric follows, so that parts of the rows can be added up apart.
SUMS = ["n", "label", "log_label", "log_label_sq", "log_error_sq", "deviance", "label_power",
        *[f"{kind}_{name}" for name, _ in CLASSES for kind in ("tp", "fp", "fn")]]


def metric_sums(y: np.ndarray, mu: np.ndarray, p: float) -> np.ndarray:
    """The values of SUMS for some labels and forecasts of a model with variance power ``p``."""
    if len(y) and (y.min() < 0 or mu.min() <= 0):
        raise ValueError("tweedie deviance needs y >= 0 and mu > 0")
    log_y, power = np.log1p(y), y ** (2 - p)
    deviance = 2 * (power / ((1 - p) * (2 - p)) - y * mu ** (1 - p) / (1 - p) + mu ** (2 - p) / (2 - p))
    counts = [c.sum() for _, t in CLASSES for a, b in [(y >= t, mu >= t)] for c in (a & b, ~a & b, a & ~b)]
    return np.array([len(y), y.sum(), log_y.sum(), (log_y ** 2).sum(), ((log_y - np.log1p(mu)) ** 2).sum(), deviance.sum(), power.sum(), *counts], float)


def metrics_from_sums(sums: dict[str, float], baseline: float, p: float, prefix: str = "") -> dict[str, float | None]:
    """The row of metrics_report from the values of SUMS over all rows, of which there is at least one."""
    n, c = sums["n"], math.log1p(baseline)
    ratio = lambda a, b: a / b if b else 0.0
    mean = sums["label"] / n
    spread = 2 * (sums["label_power"] / ((1 - p) * (2 - p)) - sums["label"] * mean ** (1 - p) / (1 - p) + n * mean ** (2 - p) / (2 - p)) if mean else 0.0
    out = {"rmsle": math.sqrt(sums["log_error_sq"] / n),
           "rmsle_baseline": math.sqrt(max(0.0, sums["log_label_sq"] - 2 * c * sums["log_label"] + n * c * c) / n),
           "tweedie_deviance": 1 - sums["deviance"] / spread if spread > 1e-12 * n else None}
    for name, _ in CLASSES:
        tp, fp, fn = (sums[f"{k}_{name}"] for k in ("tp", "fp", "fn"))
        out |= {f"f1_{name}": ratio(2 * tp, 2 * tp + fp + fn), f"recall_{name}": ratio(tp, tp + fn), f"precision_{name}": ratio(tp, tp + fp)}
    return {f"{prefix}{k}": out[k] for k in METRIC_NAMES}
