"""Shared helpers: reading a corpus table, cutting lineage with a written table, and
walking Arrow batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.session import new_work_dir

#: Bytes of text that a Python task holds as objects or NumPy arrays at one time.
SLICE_BYTES = 4 << 20


#: Rows per Arrow batch. Texts are long, and Spark's default of 10,000 rows can take a large part of a small executor.
BATCH_ROWS = 1_000
_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (documents, labels, embeddings) below a folder or URI.

    Sets smaller Arrow batches for the session unless it already has a size of its own; results do not depend on it.
    """
    if spark.conf.get(_ROWS_SETTING) == "10000":
        spark.conf.set(_ROWS_SETTING, str(BATCH_ROWS))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs
    only its own tasks, and an expensive pass over the texts runs once.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of one piece stay near ``limit`` bytes (one long text
    may exceed it alone)."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if len(sizes) > start:
        yield batch.slice(start)
    pa.default_memory_pool().release_unused()


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of consecutive rows with one value of a long column, from a partition sorted by it."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(edges, edges[1:]):
            if held and keys[start] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def in_blocks(members: DataFrame, group: str, count: str, item: str, limit: int) -> DataFrame:
    """Cut groups of more than ``limit`` rows into blocks, so that any two rows still meet.

    Adds ``run`` and ``block``: rows of one run are compared with each other. A group of up to
    ``limit`` rows is one run of one block. A larger one is split at random into blocks of about half
    that size; each block is a run, and so is each pair of blocks, in which only rows of different
    blocks need comparing.
    """
    blocks = F.when(F.col(count) <= limit, 1).otherwise(F.ceil(2 * F.col(count) / limit)).cast("int")
    dealt = members.withColumn("__blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64(group, item), F.col("__blocks")).cast("int"))
    return dealt.withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1))).withColumn(
        "run", F.xxhash64(group, F.least("block", "__other"), F.greatest("block", "__other"))).drop("__blocks", "__other")
