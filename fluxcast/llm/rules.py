"""Quality rules whose cutoffs are certified on labelled documents, in DataFrame functions only."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluxcast.llm.frames import stored

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Each rule's cutoffs from lenient to strict; a document above the cutoff is rejected.
CUTOFFS = {
    "symbols_per_word": [2.5, 2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05],
    "shouts_per_word": [2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05],
    "capital_share": [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1],
    "repeated_word_share": [0.99, 0.97, 0.95, 0.9, 0.85, 0.8, 0.75, 0.7, 0.65, 0.6, 0.55],
    "repeated_line_share": [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3],
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_window_words(words: Column) -> Column:
    """Words inside five-word windows that occur more than once in the text.

    Windows are compared by hash; sorted by it, equal ones are neighbours. Each repeated window
    then covers the words up to the next repeated one, five at most.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 5), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(5)]))

    def covered(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = lambda s: F.sort_array(F.transform(
            F.filter(s, lambda e, i: F.coalesce(e["h"] == F.get(s, i - 1)["h"], F.lit(False))
                     | F.coalesce(e["h"] == F.get(s, i + 1)["h"], F.lit(False))), lambda e: e["i"]))
        steps = lambda p: F.aggregate(F.transform(p, lambda at, i: F.least(F.lit(5), F.coalesce(F.get(p, i + 1) - at, F.lit(5)))),
                                      F.lit(0), lambda total, n: total + n)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(_let(order, places), steps))

    return F.when(F.size(words) < 5, 0).otherwise(_let(windows, covered))


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Counts and rule values of every whole text; null texts count as empty, repeated rows stay."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.translate(F.col("t"), SPACES, "")
    # Without the outer spaces, splitting at runs of spaces gives exactly the words.
    words = F.when(F.length(bare) == 0, F.array().cast("array<string>")).otherwise(
        F.split(F.btrim("t", F.lit(SPACES)), r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split("t", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    summary = _let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct"),
        _repeated_window_words(w).alias("n_repeat_words")))
    line_summary = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counted = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), text.alias("t")).select(
        "id", "stratum", F.xxhash64("t").alias("text_hash"), summary.alias("w"), line_summary.alias("l"), F.length(bare).alias("word_chars"),
        _count_of(F.col("t"), SYMBOLS).alias("n_symbols"), _count_of(F.col("t"), "!").alias("n_shouts"),
        _count_of(F.col("t"), CAPITALS).alias("n_capitals"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counted.select("id", "stratum", "text_hash", "w.*", "l.*", "word_chars", "n_symbols", "n_shouts", "n_capitals").select(
        "id", "stratum", "text_hash", *[F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        share("n_symbols", "n_words").alias("symbols_per_word"), share("n_shouts", "n_words").alias("shouts_per_word"),
        share("n_capitals", "word_chars").alias("capital_share"),
        (1 - F.coalesce(F.try_divide(F.col("n_distinct"), F.col("n_words")), F.lit(1.0))).alias("repeated_word_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"))


def _log_gamma(x: Column) -> Column:
    """Stirling's series at x + 8, brought back by the recurrence; good to about 1e-11 for x >= 1."""
    y = x + 8
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - F.log(reduce(lambda a, b: a * b, [x + k for k in range(8)]))


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """Exact P(X <= k) for X ~ Binomial(n, p) where k is below the mean, else 1.

    Starts from the largest term and sums down to zero successes.
    """
    top = F.exp(_log_gamma(n + 1.0) - _log_gamma(k + 1.0) - _log_gamma(n - k + 1.0) + k * math.log(p) + (n - k) * math.log1p(-p))
    sums = F.aggregate(
        F.sequence(F.lit(0).cast("long"), k.cast("long")), F.struct(top.alias("term"), F.lit(0.0).alias("total")),
        lambda s, i: F.struct((s["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("term"), (s["total"] + s["term"]).alias("total")),
        lambda s: s["total"])
    return F.when(k >= n * p, 1.0).otherwise(sums)


def _steps(texts: DataFrame) -> DataFrame:
    """The order in which cutoffs are tightened, per stratum: (stratum, place, rule, turn, cutoff).

    Cutoffs that catch labelled bad texts which the rule's milder ones let through come in order of the good texts
    set aside for this (``trial``) that they would reject, milder ones first.
    """
    reached = texts.select("stratum", "label", "trial", F.explode("exceeded").alias("e")).select("stratum", "label", "trial", "e.*")
    counts = reached.groupBy("stratum", "rule", "turn", "cutoff").agg(
        F.count_if(F.col("label") == 0).alias("caught"), F.count_if((F.col("label") == 1) & F.col("trial")).alias("lost"))
    milder = Window.partitionBy("stratum", "rule").orderBy("turn")
    order = Window.partitionBy("stratum").orderBy("lost", "turn", "rule")
    return counts.withColumn("lost", F.sum("lost").over(milder)).where("caught > 0").select(
        "stratum", F.row_number().over(order).alias("place"), "rule", "turn", "cutoff")


def certified_cutoffs(stats: DataFrame, labels: DataFrame, limit: float = 0.05, risk: float = 0.05) -> DataFrame:
    """The strictest set of cutoffs that provably rejects few good texts, per stratum.

    ``labels`` has (id, label), 1 for good and 0 for bad documents. ``limit`` is the tolerated share of a stratum's good texts
    that all rules together reject; with probability 1 - ``risk`` no stratum exceeds it.

    All rules of a stratum share one sequence of steps, each of which tightens one cutoff. A quarter of the good texts and
    the bad ones set its order; the others test it. A step holds if so few of them are rejected by the steps
    so far that a true share above ``limit`` would show this with at most the allowed probability (an exact binomial, or
    Clopper-Pearson, bound). Steps are tried up to the first failure, which needs no correction for their number; ``risk``
    is divided among the strata (Bonferroni). Copies of a text count once, as they are no independent evidence.

    Returns one row per stratum with a ``max_<rule>`` column for each rule, null where nothing is certified. A stratum with
    too few labels (at four strata, fewer than 86 good texts in the test) or without bad ones has no row.
    """
    marks = labels.toDF("id", "label").where("id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label"))
    # The mildest cutoff that a text exceeds stands for all stricter ones.
    exceeded = F.array(*[F.struct(F.lit(rule).alias("rule"), F.size(F.filter(F.lit(cuts), lambda c: c >= F.col(rule))).alias("turn"))
                         for rule, cuts in CUTOFFS.items()])
    cutoffs = F.create_map(*[part for rule, cuts in CUTOFFS.items() for part in (F.lit(rule), F.lit(cuts))])
    exceeded = F.filter(F.transform(exceeded, lambda e: F.struct(
        e["rule"].alias("rule"), e["turn"].alias("turn"), F.get(cutoffs[e["rule"]], e["turn"]).alias("cutoff"))), lambda e: e["cutoff"].isNotNull())
    texts = stored(stats.join(marks, "id").groupBy("stratum", "text_hash").agg(
        F.max("label").alias("label"), *[F.max(rule).alias(rule) for rule in CUTOFFS]).select(
        "stratum", "text_hash", "label", (F.pmod("text_hash", F.lit(4)) == 0).alias("trial"), exceeded.alias("exceeded")), "labelled")
    steps = stored(_steps(texts), "steps")

    tested = texts.where("label = 1 and not trial")
    hits = tested.select("stratum", "text_hash", F.explode("exceeded").alias("e")).alias("t").join(
        steps.alias("s"), F.col("t.stratum").eqNullSafe(F.col("s.stratum")) & (F.col("e.rule") == F.col("s.rule")) & (F.col("s.turn") >= F.col("e.turn")))
    rejected = hits.groupBy("t.stratum", "text_hash").agg(F.min("place").alias("place")).groupBy("stratum", "place").agg(F.count("*").alias("k"))
    none = F.lit(0).cast("long")
    # Place 0 holds the number of tested texts, so that every stratum's steps see it.
    events = steps.select("stratum", "place", none.alias("k"), none.alias("n")).unionByName(
        rejected.select("stratum", "place", "k", none.alias("n"))).unionByName(
        tested.groupBy("stratum").agg(F.count("*").alias("n")).select("stratum", F.lit(0).alias("place"), none.alias("k"), "n"))
    upto = Window.partitionBy("stratum").orderBy("place")
    counts = events.groupBy("stratum", "place").agg(F.sum("k").alias("k"), F.sum("n").alias("n")).select(
        "stratum", "place", F.sum("k").over(upto).cast("double").alias("k"), F.sum("n").over(upto).cast("double").alias("n"))
    allowed = texts.agg((F.lit(risk) / F.count_distinct(F.struct("stratum"))).alias("allowed"))
    passed = binomial_at_most(F.col("k"), F.col("n"), limit) <= F.col("allowed")
    held = counts.crossJoin(F.broadcast(allowed)).withColumn("held", F.min(passed.cast("int")).over(upto)).where("held = 1")
    return steps.alias("s").join(held.alias("h"), F.col("s.stratum").eqNullSafe(F.col("h.stratum")) & (F.col("s.place") == F.col("h.place"))).groupBy(
        "s.stratum").agg(*[F.min(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"max_{r}") for r in CUTOFFS])


def apply_rules(docs: DataFrame, labels: DataFrame, limit: float = 0.05, risk: float = 0.05, id_col: str = "doc_id",
                text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Statistics, certified cutoffs and verdict for every row.

    ``base_failed`` marks texts with fewer than ten words or more than a fifth of their words in
    repeated five-word windows; ``kept`` is false for them and for texts above a certified
    cutoff of their stratum. A null stratum is a stratum of its own.
    """
    stats = stored(rule_statistics(docs, id_col, text_col, stratum_col), "rules")
    cutoffs = certified_cutoffs(stats, labels, limit, risk).withColumnRenamed("stratum", "of")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    above = reduce(lambda a, b: a | b, [F.coalesce(F.col(r) > F.col(f"max_{r}"), F.lit(False)) for r in CUTOFFS])
    return (stats.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~above).withColumnRenamed("id", id_col))
