"""A text quality score: random Fourier features of document statistics, ridge, isotonic calibration."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxcast.llm.frames import stored, text_slices

STATISTICS = ("log_words", "word_length", "distinct_words", "top_word", "symbols", "exclamations", "capitals",
              "digits", "punctuation", "repeated_lines", "words_per_line", "repeated_pairs")
_CAPITALS, _DIGITS, _PUNCTUATION = (frozenset(x.encode()) for x in (string.ascii_uppercase, string.digits, string.punctuation))


def _class_table(members: frozenset[int]) -> np.ndarray:
    return np.array([b in members for b in range(256)], dtype=np.int64)


_CLASSES = np.stack([_class_table(frozenset(b"#*$%&|<>")), _class_table(frozenset(b"!")), _class_table(_CAPITALS),
                     _class_table(_DIGITS), _class_table(_PUNCTUATION)])


def text_statistics(text: str) -> list[float]:
    """The values named in STATISTICS for one whole text; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    raw = text.encode()
    symbols, shouts, capitals, digits, marks = _CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = [line for line in text.split("\n") if line.strip()]
    pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
    n, size = len(words), len(raw)
    return [float(np.log1p(n)), min(size / n, 40.0), len(counts) / n, max(counts.values()) / n, min(symbols / n, 4.0),
            min(shouts / n, 3.0), capitals / size, digits / size, marks / size, 1 - len(set(lines)) / len(lines),
            float(np.log1p(n / len(lines))), 1 - pairs if n > 1 else 0.0]


def statistics_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, stats) for every row, from its whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                rows = [text_statistics(t or "") for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(pa.float64()))], ["id", "stats"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "id long, stats array<double>")


@dataclass
class QualityModel:
    """Standardisation, random features, ridge weights and the steps of the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated chance of label 1; a thousandth of it follows the uncalibrated score, so
        that documents on one calibration step keep their order."""
        raw = self.raw(stats)
        steps = np.interp(raw, self.knots, self.levels)
        return 0.999 * steps + 0.001 / (1 + np.exp(-np.clip(4 * (raw - 0.5), -30, 30)))


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares rising fit of y over sorted x by pooling neighbours that fall: the mean x and
    the level of each pool."""
    pools: list[list[float]] = []
    for a, b, w in zip(x, y, weight):
        pools.append([a * w, b * w, w])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit_quality(stats: DataFrame, labels: DataFrame, n_features: int = 256, width: float = 3.0, ridge: float = 1e-3,
                max_rows: int = 200_000, seed: int = 5) -> QualityModel | None:
    """Fit on rows of (id, stats) that ``labels`` (id, label 0/1) covers.

    At most about ``max_rows`` labelled rows take part, chosen by a hash of the id. A fifth of
    them is kept out of the regression and calibrates it. Each partition sums its own normal
    equations; only those sums, of fixed size, reach the driver. Returns None if no labelled row exists.
    """
    labelled = stats.join(labels.toDF("id", "label").where("label is not null"), "id")
    bucket = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000))
    labelled = stored(labelled.withColumn("bucket", bucket), "labelled")
    total = labelled.count()
    if not total:
        return None
    chosen = labelled.where(F.col("bucket") < int(1_000_000 * min(1.0, max_rows / total)) + 1)
    fold = F.pmod(F.col("bucket"), F.lit(5))
    size = len(STATISTICS)
    moments = chosen.select(*[F.avg(F.col("stats")[i]) for i in range(size)],
                            *[F.stddev_pop(F.col("stats")[i]) for i in range(size)]).first()
    random = np.random.default_rng(seed)
    model = QualityModel(np.array(moments[:size], float), np.maximum(np.array(moments[size:], float), 1e-3),
                         random.normal(0, 1 / width, (size, n_features)), random.uniform(0, 2 * np.pi, n_features),
                         np.zeros(n_features + 1), np.zeros(1), np.zeros(1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_features + 1, n_features + 2))
        for batch in batches:
            z = model.features(np.array(batch.column("stats").to_pylist()))
            gram += z.T @ np.hstack([z, np.array(batch.column("label").to_pylist(), float)[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([gram.tobytes()], pa.binary())], ["gram"])

    parts = chosen.where(fold != 0).select("stats", "label").coalesce(8).mapInArrow(sums, "gram binary").collect()
    gram = sum(np.frombuffer(p[0]).reshape(n_features + 1, n_features + 2) for p in parts)
    model.weights = np.linalg.solve(gram[:, :-1] + ridge * max(1.0, gram[-1, -2]) * np.eye(n_features + 1), gram[:, -1])
    tested = _scored(chosen.where(fold == 0), model.raw, ["label"])
    steps = tested.groupBy(F.round("score", 3).alias("x")).agg(F.avg("label").alias("y"), F.count("*").alias("n")).orderBy("x").collect()
    if steps:
        model.knots, model.levels = isotonic(*(np.array([r[i] for r in steps], float) for i in range(3)))
    else:
        model.knots, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def _scored(stats: DataFrame, score, keep: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = score(np.array(batch.column("stats").to_pylist(), float))
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(values)], [*keep, "score"])

    kinds = dict(stats.dtypes)
    return stats.select(*keep, "stats").mapInArrow(run, ", ".join(f"{c} {kinds[c]}" for c in keep) + ", score double")


def score_quality(docs: DataFrame, labels: DataFrame, may_learn: Column, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Score every whole text between 0 and 1; higher means that label 1 is likelier.

    ``labels`` has (id, label); only rows for which ``may_learn`` (a condition on ``id``) holds
    are learned from. One row per input row: (id, score). Without usable labels every score
    is 0.5. Null and empty texts are scored by their (zero) statistics.
    """
    stats = stored(statistics_table(docs, id_col, text_col), "statistics")
    known = labels.toDF("id", "label").where(may_learn).groupBy("id").agg(F.max("label").alias("label"))
    model = fit_quality(stats, known)
    scored = stats.select("id", F.lit(0.5).alias("score")) if model is None else _scored(stats, model.score, ["id"])
    return scored.withColumnRenamed("id", id_col)
