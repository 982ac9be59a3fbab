"""A corpus preparation pipeline: filter, deduplicate, mask, mix and pack documents.

Each stage takes (spark, docs, data_dir) and works on everything its predecessor kept. All but the last
return the columns of the documents table.

Null and empty texts pass the first four stages as they are, except that the mix takes no empty document; repeated rows are
copies, of which one stays; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fluxcast.llm import jaccard, mixing, packing, pii, toxicity
from fluxcast.llm.frames import read_corpus, stored
from fluxcast.llm.jobs import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose chance of holding a toxic span is below one half."""
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "toxic")
    return toxicity.filter_toxic(docs, labels)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones, the one with the smallest id."""
    found = jaccard.jaccard_components(docs).where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(found.hint("merge"), "doc_id", "left_anti").select(docs.columns)
    # A document stored twice under one id is a copy as well.
    first = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0)))
    return kept.withColumn("__nth", first).where("__nth = 1 or doc_id is null").drop("__nth")


def measured(docs: DataFrame) -> DataFrame:
    """The rows with their texts' new length in column n_chars, if there is one."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind."""
    return measured(pii.mask_pii(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source the words that its weight allows, repeating small sources."""
    mix = stored(mixing.mix_sources(docs, mixing.word_count(F.col("text"))), "mix")
    return measured(mixing.take_words(docs, mix))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of each document's pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written and read again."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
