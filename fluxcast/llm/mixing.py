"""Mix sources to target weights by hash-random order, distributed prefix sums and exact cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluxcast.llm.frames import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """Target size of each source.

    ``sizes`` has one row per source (source, source_size, n_docs). Sources take the weights in
    turn, in code point order with null last, and divide ``share`` times all words by weight.
    A target stops at ``max_epochs`` times its source; what is over goes to the others by
    weight. Sorted by how early a source fills up, the level at which the shares add up
    follows from running sums, so no iteration is needed.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    filling = Window.orderBy("full_at", F.col("source").isNull(), F.col("source").cast("binary"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(1))
    ranked = (
        sizes.withColumn("turn", ((F.row_number().over(order) - 1) % len(weights)).cast("int"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everyone) * F.lit(float(share))
                              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        # The first source that does not fill up sets the level for itself and all after it.
        .withColumn("common", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level")))
                    .over(everyone)["level"])
    )
    return ranked.select("source", "source_size", "n_docs",
                         F.when(F.col("common").isNull(), F.col("cap"))
                         .otherwise(F.least("cap", F.col("common") * F.col("weight"))).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: list[float] | None = None, share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17, id_col: str = "doc_id",
                source_col: str = "source") -> DataFrame:
    """Decide how much of each document a mix takes so that sources reach target weights.

    Documents get a random key from a hash of their id; within a source they are sorted by it
    and taken up to the source's budget in words, going round again where the budget exceeds
    the source. The document at the cut is taken in part, so each source's sum is its target
    rounded down. The order is cut into slices of hash range: sums of slices give each slice
    its offset, and running sums within slices the rest, so one large source is shared by many
    tasks.

    Returns (id, source, size, source_size, target, taken), one row per input row. Repeated
    ids share a key and are taken one after the other; a null id is an id like any other.
    Null sources form one source; empty documents take nothing; no rows give no rows.
    """
    weights = weights or [3, 1, 2]
    drawn = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
                               drawn.alias("drawn")), "sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(per_source, weights, share, max_epochs)
    targets = targets.withColumn("slices", F.ceil(F.sqrt("n_docs")).cast("long"))
    targets = targets.withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))
    unit = F.shiftrightunsigned("drawn", 11) / F.lit(float(1 << 53))
    sliced = sized.join(targets, same).select(
        "id", "source", "size", "drawn", "source_size", "target",
        F.floor(unit * F.col("slices")).cast("long").alias("slice"))
    sums = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("of"), F.col("slice").alias("nth"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    running = (Window.partitionBy("source", "slice").orderBy(F.shiftrightunsigned("drawn", 1), "drawn", "id", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    summed = sliced.withColumn("within", F.coalesce(F.sum("size").over(running), F.lit(0)))
    placed = summed.join(offsets, same & (F.col("slice") == F.col("nth"))).select(
        "id", "source", "size", "source_size", "target", (F.col("within") + F.col("offset")).alias("start"))
    budget = F.floor("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - rounds * F.col("source_size")
    return placed.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        (rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("start")))).alias("taken"))


def take_words(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply a mix: repeat documents taken more than once and cut the one at the budget's end.

    ``mix`` is the result of mix_sources over the same rows. Columns of ``docs`` stay as they
    are; a cut text ends after its last taken word. Rows with the same id and size are taken
    alike, each by its own share.
    """
    size = word_count(F.col(text_col))
    rank = lambda columns: F.row_number().over(Window.partitionBy("__id", "__size").orderBy(*columns))
    left = docs.withColumn("__id", F.col(id_col)).withColumn("__size", size).withColumn("__nth", rank([text_col]))
    right = mix.select(F.col(id_col).alias("__id"), F.col("size").alias("__size"), F.col("taken").alias("__taken")).withColumn(
        "__nth", rank([F.desc("__taken")])).where("__taken > 0").withColumnsRenamed(
        {"__id": "__mix_id", "__size": "__mix_size", "__nth": "__mix_nth"})
    taken = left.join(right, F.col("__id").eqNullSafe(F.col("__mix_id")) & (F.col("__size") == F.col("__mix_size"))
                      & (F.col("__nth") == F.col("__mix_nth")))
    copies = F.transform(F.sequence(F.lit(1), F.ceil(F.col("__taken") / F.col("__size")).cast("int")),
                         lambda k: F.least(F.col("__size"), F.col("__taken") - (k - 1) * F.col("__size")))
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("__words").cast("int")), "")
    text = F.when(F.col("__words") == F.col("__size"), F.col(text_col)).otherwise(cut)
    return taken.withColumn("__words", F.explode(copies)).select(
        *[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])
