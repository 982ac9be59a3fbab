"""Splits of the offline store and forecast evaluation.

Evaluation queries here score a simple persistence forecast — the trailing 720-row maximum
``roll_max_720`` standing in for the model's prediction of ``max_24h_la`` — on the test rows
of the purged holdout, with the baseline fitted on the train rows. The same operators score
the trained model in ``training``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.functions.scalar import FLUX_SCALE, M_CLASS, X_CLASS, at_least, sci2
from fluxcast.operators.features import LABEL, MODEL_INPUTS
from fluxcast.operators.metrics import (CLASSES, baseline_constant, metrics_report, prf, rmsle,
                                        tweedie_nloglik as nloglik, d2_sums)
from fluxcast.operators.splits import (assign_folds, assign_holdout, bounds_frame, cv_windows,
                                       holdout_window, time_range)
from fluxcast.plans.backfill import built_store
from fluxcast.session import work_root
from fluxcast.sources import stores
from fluxcast.sources.registry import COMPARISON, register_version

STAND_IN = "roll_max_720"


def store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.read_offline(spark, built_store(spark, data_dir))


def split_store(store: DataFrame):
    """(rows with ``split``, holdout window, fold windows on the train rows)."""
    lo, hi = time_range(store)
    holdout = holdout_window(lo, hi)
    split = assign_holdout(store, holdout)
    train_range = time_range(split.filter(F.col("split") == "train"))
    folds = cv_windows(*train_range) if train_range else []
    return split, holdout, folds


def purged_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows as train or test, purged rows dropped."""
    split, _, _ = split_store(store_rows(spark, data_dir))
    return split.select("detector_id", "time", "split")


def purged_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows in five purged, expanding folds, newest first."""
    split, _, folds = split_store(store_rows(spark, data_dir))
    train = split.filter(F.col("split") == "train").select("detector_id", "time")
    return assign_folds(train, folds)


def split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of the holdout (fold -1) and the five folds."""
    _, holdout, folds = split_store(store_rows(spark, data_dir))
    return bounds_frame(spark, [holdout, *folds])


def _stand_in(spark: SparkSession, data_dir: str):
    split, _, _ = split_store(store_rows(spark, data_dir))
    scored = split.select("detector_id", "time", "split", F.col(LABEL).alias("y"), F.col(STAND_IN).alias("mu"),
                          *MODEL_INPUTS)
    test = scored.filter(F.col("split") == "test")
    train = scored.filter(F.col("split") == "train")
    return train, test


def rmsle_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSLE of the stand-in forecast on the test rows."""
    _, test = _stand_in(spark, data_dir)
    return test.agg(F.count(F.lit(1)).alias("n"), rmsle(F.col("y"), F.col("mu")).alias("rmsle"))


def constant_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best constant from the train labels and its RMSLE on the test rows."""
    train, test = _stand_in(spark, data_dir)
    c = baseline_constant(train)
    return test.agg(F.lit(c).alias("constant"), rmsle(F.col("y"), F.lit(c)).alias("rmsle_baseline"))


def threshold_prf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the stand-in as an M-class and an X-class detector."""
    _, test = _stand_in(spark, data_dir)
    aggs = []
    for name, t in CLASSES:
        m = prf(F.col("y"), F.col("mu"), t)
        aggs.append(F.struct(F.lit(name).alias("class"), F.lit(float(t)).alias("threshold"),
                             m["precision"].alias("precision"), m["recall"].alias("recall"),
                             m["f1"].alias("f1")))
    return test.agg(F.array(*aggs).alias("_c")).select(F.explode("_c").alias("c")).select("c.*")


def tweedie_d2(spark: SparkSession, data_dir: str, power: float = 1.5) -> DataFrame:
    """Share of Tweedie deviance the stand-in explains over the mean test label."""
    _, test = _stand_in(spark, data_dir)
    ybar = test.agg(F.avg("y")).first()[0]
    num, den = d2_sums(F.col("y"), F.col("mu"), ybar, power)
    return test.agg(F.lit(power).alias("power"), (1 - F.try_divide(num, den)).alias("d2"))


def metrics_report_query(spark: SparkSession, data_dir: str, power: float | None = 1.5) -> DataFrame:
    """Every metric of the stand-in on the test rows as one test_-prefixed row."""
    train, test = _stand_in(spark, data_dir)
    return metrics_report(test, baseline_constant(train), power, prefix="test_")


def tweedie_nloglik(spark: SparkSession, data_dir: str, power: float = 1.1) -> DataFrame:
    """Mean Tweedie negative log-likelihood of the stand-in and its ratio to the mean label."""
    _, test = _stand_in(spark, data_dir)
    out = test.agg(F.lit(power).alias("power"), nloglik(F.col("y"), F.col("mu"), power).alias("nloglik"),
                   F.avg("y").alias("label_mean"))
    return out.withColumn("ratio", F.when(F.col("label_mean") == 0, F.lit(0.0))
                          .otherwise(F.col("nloglik") / F.col("label_mean")))


def threshold_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """M and X indicators of labels and stand-in forecasts on the test rows (X implies M)."""
    _, test = _stand_in(spark, data_dir)
    return test.select("detector_id", "time", at_least("y", M_CLASS).alias("actual_m"),
                       at_least("y", X_CLASS).alias("actual_x"), at_least("mu", M_CLASS).alias("pred_m"),
                       at_least("mu", X_CLASS).alias("pred_x"))


def label_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, label mean and population and sample deviations, feature means."""
    split, _, _ = split_store(store_rows(spark, data_dir))
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(LABEL).alias("label_mean"),
        F.stddev_pop(LABEL).alias("label_std_pop"), F.stddev_samp(LABEL).alias("label_std_samp"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in MODEL_INPUTS])


def feature_label_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design rows: the 11 inputs as an ordered array of doubles, and the label."""
    store = store_rows(spark, data_dir)
    return store.select("detector_id", "time", F.array(*[F.col(c).cast("double") for c in MODEL_INPUTS])
                        .alias("features"), F.col(LABEL).alias("label"))


def scored_rows(pred: DataFrame, model_version: str, run_id: str | None = None,
                keys=("detector_id", "time")) -> DataFrame:
    """Forecast in W/m², the M-class alert and the serving model's identity per scored row."""
    return pred.select(*keys, (F.col("pred") / F.lit(FLUX_SCALE)).alias("predicted_max_flux_24h"),
                       (F.col("pred") >= F.lit(M_CLASS)).alias("m_class_alert"),
                       F.lit(model_version).alias("model_version"), F.lit(run_id).cast("string").alias("run_id"))


def score_and_alert(spark: SparkSession, data_dir: str, model_version: str = "v0",
                    run_id: str | None = None) -> DataFrame:
    """Every store row scored by the stand-in forecast."""
    pred = store_rows(spark, data_dir).select("detector_id", "time", F.col(STAND_IN).alias("pred"))
    return scored_rows(pred, model_version, run_id)


HIGH_RISK = "HIGH RISK: M-Class Flare Threshold Exceeded!"
NOMINAL = "Nominal: No critical flares predicted."


def alert_text(scored: DataFrame) -> DataFrame:
    """Dashboard text: ``%.2e`` forecast, risk message and serving caption."""
    return scored.select(
        "detector_id", "time", sci2("predicted_max_flux_24h").alias("forecast_text"),
        F.when(F.col("m_class_alert"), F.lit(HIGH_RISK)).otherwise(F.lit(NOMINAL)).alias("risk"),
        F.concat(F.lit("Served by Model Version: "), F.col("model_version"), F.lit(" | Run ID: "),
                 F.coalesce(F.col("run_id"), F.lit("None"))).alias("caption"))


def alert_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard text of every stand-in forecast."""
    return alert_text(score_and_alert(spark, data_dir))


def promotion_decision(challenger_rmsle: float, champion_rmsle: float | None) -> tuple[bool, list[str]]:
    """Promote when there is no champion or the champion's RMSLE is strictly higher."""
    promoted = champion_rmsle is None or champion_rmsle > challenger_rmsle
    return promoted, (["latest", "production"] if promoted else ["latest"])


def champion_challenger(spark: SparkSession, data_dir: str, has_champion: bool = True,
                        registry: str | None = None) -> DataFrame:
    """Challenger (roll_max_720) against champion (roll_mean_720) on the same test rows.

    The decision is appended to the versions table of the model registry (by default the one in the session's shared folder)
    under a name of its own, so that it never serves, and the champion's metrics are kept there as (metric, score) rows.
    """
    _, test = _stand_in(spark, data_dir)
    scores = test.agg(rmsle(F.col("y"), F.col("mu")).alias("challenger"),
                      rmsle(F.col("y"), F.col("roll_mean_720")).alias("champion")).first()
    champion = scores["champion"] if has_champion else None
    promoted, aliases = promotion_decision(scores["challenger"], champion)
    registry = registry or f"{work_root(spark)}/registry"
    register_version(spark, registry, STAND_IN, None, {"challenger_rmsle": scores["challenger"], "champion_rmsle": champion}, promoted, COMPARISON)
    if has_champion:
        spark.createDataFrame([("rmsle", float(champion))], "metric string, score double") \
            .write.mode("append").parquet(f"{registry}/champion_metrics")
    return spark.createDataFrame([(float(scores["challenger"]), champion, promoted, aliases)],
                                 "challenger_rmsle double, champion_rmsle double, promoted boolean, aliases array<string>")
