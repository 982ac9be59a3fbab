"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxcast.llm.frames import stored, text_slices
from fluxcast.llm.jaccard import shingle_sets
from fluxcast.llm.words import mix

#: Lengths of word beginnings that serve as features beside the whole word.
STEMS = (4, 5, 6)
#: Upper ends of the evidence levels (log-odds); a word's level is its observation in the chain.
LEVELS = (2.0, 3.0, 4.0, 5.5)
MEMO_SIZE = 150_000
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_WORD = re.compile(r"\S+")


def word_features(token: str) -> list[str]:
    """The lower-case word without surrounding marks, and its beginnings (with a trailing "~")."""
    word = _EDGES.sub("", token.lower())
    return [word, *[word[:n] + "~" for n in STEMS if len(word) > n]] if word else []


@dataclass
class ToxicityModel:
    """Log-odds of features, and the chain's parameters: a toxic tag's score at each evidence
    level, and the scores of entering, leaving and staying in a toxic span."""

    evidence: dict[str, float]
    emit: np.ndarray = field(default_factory=lambda: np.array([-4.0, 0.0, 1.0, 2.0, 3.0, 4.0]))
    enter: float = -2.0
    leave: float = 0.0
    stay: float = 0.0

    def level(self, token: str) -> int:
        """0 for a word without evidence, else 1 and up."""
        best = max((self.evidence.get(f, 0.0) for f in word_features(token)), default=0.0)
        return 0 if best <= 0 else 1 + sum(best > x for x in LEVELS)

    def with_parameters(self, p: np.ndarray) -> ToxicityModel:
        return ToxicityModel(self.evidence, p[:len(LEVELS) + 2], *map(float, p[len(LEVELS) + 2:]))

    @property
    def parameters(self) -> np.ndarray:
        return np.concatenate([self.emit, [self.enter, self.leave, self.stay]])

    def _step(self, level: int) -> np.ndarray:
        e = math.exp(self.emit[level])
        return np.array([[1.0, math.exp(self.enter) * e], [math.exp(self.leave), math.exp(self.stay) * e]])

    def chain(self) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, float]:
        """Transition matrices by level, and the projectors and ratio that give powers of the
        matrix for words without evidence: a run of them is one step, however long."""
        steps = [self._step(k) for k in range(len(self.emit))]
        values, vectors = np.linalg.eig(steps[0])
        order = np.argsort(-values.real)
        values, vectors = values.real[order], vectors.real[:, order]
        inverse = np.linalg.inv(vectors)
        first, second = (np.outer(vectors[:, i], inverse[i]) for i in (0, 1))
        self_scale = float(values[0])
        return [s / self_scale for s in steps], first, second, float(values[1] / values[0])


def marginals(chain, levels: list[int], gaps: list[int]) -> tuple[np.ndarray, float]:
    """Chance of the toxic tag at each word with evidence, by the forward-backward algorithm.

    ``gaps`` has the number of other words before each of them and after the last. Also returns
    the logarithm of the chain's normaliser (without the common scale of all steps).
    """
    steps, first, second, ratio = chain
    skip = [first + second * ratio ** g for g in gaps]
    forward, scale, state = [], 0.0, np.array([1.0, 0.0])
    for level, gap in zip(levels, skip):
        state = state @ gap @ steps[level]
        total = state.sum()
        state, scale = state / total, scale + math.log(total)
        forward.append(state)
    state = skip[-1].sum(axis=1)
    scale += math.log(float(forward[-1] @ state) if forward else float(state[0]))
    chances = np.empty(len(levels))
    for i in range(len(levels) - 1, -1, -1):
        both = forward[i] * state
        chances[i] = both[1] / both.sum()
        state = skip[i] @ steps[levels[i]] @ state
        state /= state.sum()
    return chances, scale


class _Sequences:
    """Observed documents (label, levels, gaps), ready for the likelihoods of many parameter sets at once.

    Equal ones are merged into one with a weight. Longer ones come first, so that those which still have words with
    evidence at some position are always the first rows.
    """

    def __init__(self, rows: list[tuple[int, list[int], list[int]]]):
        merged = sorted(Counter((label, tuple(levels), tuple(gaps)) for label, levels, gaps in rows).items(), key=lambda r: -len(r[0][1]))
        self.weight = np.array([n for _, n in merged], float)
        self.n_words = np.array([len(levels) + sum(gaps) for (_, levels, gaps), _ in merged], float)
        self.last_gap = np.array([gaps[-1] for (_, _, gaps), _ in merged], float)
        self.with_evidence = max(1.0, float(self.weight[[bool(levels) for (_, levels, _), _ in merged]].sum()))
        sizes = np.array([len(levels) for (_, levels, _), _ in merged])
        longest = int(sizes.max(initial=0))
        self.active = np.searchsorted(-sizes, -np.arange(longest)).tolist()
        self.levels = [np.array([r[0][1][k] for r in merged[:n]]) for k, n in enumerate(self.active)]
        self.gaps = [np.array([r[0][2][k] for r in merged[:n]], float) for k, n in enumerate(self.active)]
        # How often each parameter occurs in the score of a document's own tags.
        self.uses = np.zeros((len(merged), len(LEVELS) + 5))
        for row, ((toxic, levels, gaps), _) in zip(self.uses, merged):
            if toxic and levels:
                row[:len(LEVELS) + 2] = np.bincount(levels, minlength=len(LEVELS) + 2)
                stays = sum(g == 0 for g in gaps[1:-1])
                row[-3:] = len(levels) - stays, sum(g > 0 for g in gaps[1:]), stays

    def likelihoods(self, parameters: np.ndarray) -> np.ndarray:
        """Log-likelihood of the token labels for each row of ``parameters``, less a penalty for distance from the start.

        Words with evidence are toxic in toxic documents, and every other word is not.
        """
        emit, (enter, leave, stay) = np.exp(parameters[:, :-3]), np.exp(parameters[:, -3:]).T
        steps = np.empty((*emit.shape, 2, 2))
        steps[..., 0, 0], steps[..., 0, 1] = 1.0, enter[:, None] * emit
        steps[..., 1, 0], steps[..., 1, 1] = leave[:, None], stay[:, None] * emit
        # Both eigenvalues of the step for words without evidence give its powers.
        plain = steps[:, 0]
        middle, spread = (plain[:, 0, 0] + plain[:, 1, 1]) / 2, np.sqrt(
            ((plain[:, 0, 0] - plain[:, 1, 1]) / 2) ** 2 + plain[:, 0, 1] * plain[:, 1, 0])
        top, low = middle + spread, middle - spread
        first = (plain - low[:, None, None] * np.eye(2)) / (2 * spread)[:, None, None]
        second, ratio = np.eye(2) - first, (low / top)[:, None]
        steps = steps / top[:, None, None, None]

        def skip(state: np.ndarray, gap: np.ndarray) -> np.ndarray:
            return state @ first + (state @ second) * (ratio ** gap)[..., None]

        state = np.zeros((len(parameters), len(self.weight), 2))
        state[..., 0] = 1.0
        scale = np.log(top)[:, None] * self.n_words
        for n, levels, gaps in zip(self.active, self.levels, self.gaps):
            moved = (skip(state[:, :n], gaps)[..., None, :] @ steps[:, levels])[..., 0, :]
            total = moved.sum(axis=-1)
            state[:, :n] = moved / total[..., None]
            scale[:, :n] += np.log(total)
        scale += np.log(skip(state, self.last_gap).sum(axis=-1))
        away = ((parameters - ToxicityModel({}).parameters) ** 2).sum(axis=1)
        return (parameters @ self.uses.T - scale) @ self.weight / self.with_evidence - 1e-3 * away


def _fit_chain(model: ToxicityModel, rows: list[tuple[int, list[int], list[int]]], rounds: int = 25) -> ToxicityModel:
    """Climb the likelihood by its numerical gradient, with a step size for each parameter."""
    seen, at = _Sequences(rows), model.parameters
    step, last = np.full(len(at), 0.3), np.zeros(len(at))
    for _ in range(rounds):
        base, *moved = seen.likelihoods(at + 1e-4 * np.vstack([np.zeros(len(at)), np.eye(len(at))]))
        slope = np.array(moved) - base
        step = np.clip(np.where(slope * last > 0, step * 1.2, np.where(slope * last < 0, step * 0.5, step)), 1e-3, 1.0)
        at, last = np.clip(at + np.sign(slope) * step, -12, 12), slope
    return model.with_parameters(at)


def _observed(text: str, level_of: Callable[[str], int]) -> tuple[list[int], list[int]]:
    """Levels of the words with evidence, and the number of other words before each and after the last."""
    levels, gaps, gap = [], [], 0
    for token in text.split():
        if level := level_of(token):
            levels.append(level)
            gaps.append(gap)
            gap = 0
        else:
            gap += 1
    return levels, [*gaps, gap]


def _one_of_each_copy(docs: DataFrame) -> DataFrame:
    """Drop labelled documents that look like a copy of one with a smaller id.

    Copies share most of their five-word shingles, and so the smallest hash under a salt. Words of a
    passage copied a thousand times would otherwise count as evidence a thousand times.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1)
        for whole in batches:
            for batch in text_slices(whole, "text"):
                sets = shingle_sets([(t or "").encode() for t in batch.column("text").to_pylist()], 5)
                least = [(s[:, None] * salts).min(axis=0).astype(np.int64) if len(s) else np.zeros(4, np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.list_(pa.int64()))], [*batch.schema.names, "least"])

    marked = stored(docs.mapInArrow(run, "id long, text string, label int, least array<long>"), "labelled")
    copies = marked.select("id", F.posexplode("least")).groupBy("pos", "col").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = marked.select("id", F.posexplode("least")).join(copies, ["pos", "col"]).where("id > first").select("id").distinct()
    return stored(marked.join(later, "id", "left_anti").drop("least"), "labelled")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, chain_docs: int = 3_000,
                 least_evidence: float = 20.0, max_features: int = 50_000, seed: int = 3) -> ToxicityModel:
    """Learn from documents (id, text) that ``labels`` (id, label 0/1) covers.

    At most about ``max_docs`` labelled documents take part, chosen by a hash of the id, and one of each
    group of copies. Words
    and word beginnings that occur in more toxic documents than chance allows (likelihood
    ratio statistic of at least ``least_evidence``, the strongest ``max_features`` kept) label
    the tokens of toxic documents. The chain is then fitted on about ``chain_docs`` of the documents, also chosen by a hash of the
    id. Without toxic labels the model has no evidence and finds nothing.
    """
    total = labels.count()
    bucket = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000))
    share = lambda n: int(1_000_000 * min(1.0, n / max(1, total))) + 1
    chosen = _one_of_each_copy(docs.join(labels.where(bucket < share(max_docs)), "id").select("id", "text", F.col("label").cast("int")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for whole in batches:
            for batch in text_slices(whole, "text"):
                for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                    found = {f for token in set((text or "").split()) for f in word_features(token)}
                    seen[label].update(found)
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *[
            pa.array([side[f] for f in names], pa.int64()) for side in seen]], ["feature", "clean", "toxic"])

    counts = chosen.mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3")
    both = chosen.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    n_clean, n_toxic = max(1, both[0]), max(1, both[1])
    prior = n_toxic / (n_clean + n_toxic)
    n = F.col("clean") + F.col("toxic")
    term = lambda seen, p: F.when(seen > 0, seen * F.log(seen / (n * F.lit(p)))).otherwise(0.0)
    ratio = 2 * (term(F.col("toxic"), prior) + term(F.col("clean"), 1 - prior))
    odds = F.log((F.col("toxic") + 0.5) / n_toxic) - F.log((F.col("clean") + 0.5) / n_clean)
    rows = counts.select("feature", odds.alias("odds"), ratio.alias("ratio")).where(
        (F.col("ratio") >= least_evidence) & (F.col("odds") >= 1)).orderBy(F.desc("ratio"), "feature").limit(max_features).collect()
    model = ToxicityModel({r["feature"]: r["odds"] for r in rows})
    if not rows:
        return model

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [_observed(t or "", model.level) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("label"), *[pa.array([s[i] for s in seen], pa.list_(pa.int32())) for i in (0, 1)]],
                ["label", "levels", "gaps"])

    sample = chosen.where(F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(1_000_000))
                          < int(1e6 * chain_docs / (n_clean + n_toxic)) + 1).select("label", "text")
    rows = sample.mapInArrow(observe, "label int, levels array<int>, gaps array<int>").collect()
    return _fit_chain(model, [(r["label"], r["levels"], r["gaps"]) for r in rows])


def scorer(model: ToxicityModel) -> Callable[[str | None], tuple[float, list[dict]]]:
    """A function that gives the score and the toxic spans of a text.

    The score is the chance that at least one word with evidence is toxic. Spans hold start, end
    (code points, end exclusive) and chance, for words whose chance is at least one half.
    """
    chain, memo = model.chain(), {}

    def level_of(token: str) -> int:
        found = memo.get(token)
        if found is None:
            if len(memo) > MEMO_SIZE:
                memo.clear()
            found = memo[token] = model.level(token)
        return found

    def score(text: str | None) -> tuple[float, list[dict]]:
        levels, gaps = _observed(text or "", level_of)
        if not levels:
            return 0.0, []
        chances, _ = marginals(chain, levels, gaps)
        total = float(1 - np.prod(1 - np.clip(chances, 0, 1)))
        words = [m.span() for m in _WORD.finditer(text) if level_of(m[0])] if total >= 0.5 else []
        return total, [{"start": a, "end": b, "chance": float(c)} for (a, b), c in zip(words, chances) if c >= 0.5]

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text and mark its toxic spans; one row (id, score, spans) per input row.

    Null, empty and wordless texts score 0 and have no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())])
        score = scorer(model)
        for whole in batches:
            for batch in text_slices(whole, "text"):
                found = [score(t) for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([f[0] for f in found], pa.float64()),
                                                  pa.array([f[1] for f in found], pa.list_(span))], ["id", "score", "spans"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, score double, spans array<struct<start:bigint,end:bigint,chance:double>>"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def detect_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fit on the labels for which ``may_learn`` (a condition on ``id``) holds, then score all documents."""
    known = labels.toDF("id", "label").where("label is not null").where(may_learn).groupBy("id").agg(F.max("label").alias("label"))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return score_toxicity(docs, fit_toxicity(source, known), id_col, text_col)


def filter_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose toxicity score is below ``limit``, in all their columns."""
    known = labels.toDF("id", "label").where("label is not null").groupBy("id").agg(F.max("label").alias("label"))
    model = fit_toxicity(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(model)
        for whole in batches:
            for batch in text_slices(whole, text_col):
                yield batch.filter(pa.array([score(t)[0] < limit for t in batch.column(text_col).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
