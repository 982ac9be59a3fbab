"""The operators applied to the corpus tables below a folder, each as (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm import (benchmarks, jaccard, mixing, packing, periodic, pii, pivots, quality, repeats, rules, tokens, toxicity,
                          tries)
from fluxcast.llm.frames import read_corpus


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold_of(id_column: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the checksum of its id as text (0 for a null id)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds, F.lit(0))


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1, 2, and so on."""
    return mixing.mix_sources(read_corpus(spark, data_dir, "documents"), mixing.word_count(F.col("text"))).drop("source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the verdict of the certified quality rules for each document."""
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "quality")
    return rules.apply_rules(read_corpus(spark, data_dir, "documents"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts by kind, and spans as text with a digest of the plain ones."""
    found = pii.find_pii(read_corpus(spark, data_dir, "documents"))
    rank = lambda s: F.array_position(F.array(*map(F.lit, pii.KINDS)), s["kind"])
    order = F.sort_array(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"), s["disguised"].alias("disguised"))))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = found.withColumn("spans", order)
    base = lambda: F.filter("spans", lambda s: ~s["disguised"])
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base()), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "quality")
    scored = quality.score_quality(read_corpus(spark, data_dir, "documents"), labels, fold_of("id", 4) != 2)
    return scored.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document; a fifth of the labels is held out."""
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "toxic")
    scored = toxicity.detect_toxicity(read_corpus(spark, data_dir, "documents"), labels, fold_of("id", 5) != 0)
    return scored.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    counts = tokens.token_counts(read_corpus(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector among those of its label."""
    return pivots.near_duplicates(read_corpus(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document by similarity of five-word shingle sets."""
    return jaccard.jaccard_components(read_corpus(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document left after passages that occur earlier are cut."""
    return repeats.remove_repeats(read_corpus(spark, data_dir, "documents"), with_text=False)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and a digest of the items found in it."""
    found = benchmarks.find_contamination(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of beginnings that conversations share, for the ids that ``conversations`` lists."""
    return tries.conversation_trie(turns, conversations)


def periodic_stretches(docs: DataFrame) -> DataFrame:
    """Number of periodic stretches in each document, the longest one, and digests of all and of the collapsed text."""
    found = periodic.find_periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.floor(F.col("top.length") * 1000 / -F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), "collapsed_sha256")
