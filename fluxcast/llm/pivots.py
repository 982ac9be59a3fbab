"""Near-duplicate vectors through an index of their nearest reference points."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxcast.llm.frames import in_blocks, key_runs, stored
from fluxcast.llm.links import connected_components

#: Vectors that one task compares with each other at a time.
RUN_ROWS = 4_000


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``size`` items over the given pairs."""
    labels = np.arange(size)
    while True:
        low = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def reference_points(count: int, size: int) -> np.ndarray:
    """``count`` unit vectors of ``size`` values in uniformly random directions, the same on every call."""
    points = np.random.default_rng(size).normal(size=(count, size))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, nearest: int = 8, least_shared: int = 2,
                    max_pivots: int = 32_768, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``, and group them.

    Equal vectors are first collapsed. About as many reference points as the square root of the table's
    size (at most ``max_pivots``) are spread at random over all directions; every vector is described by
    its ``nearest`` ones. As the points do not follow the rows, the chance that two vectors share some
    depends on their cosine alone, also inside a large group of near copies. Inverted lists by label and reference point bring together
    vectors that name the same one; those that share at least ``least_shared`` are compared
    exactly, in the list of their first shared point only. Long lists are compared block by block, and each
    run returns counts and one link per vector, never its pairs.

    Returns (id, n_links, component_id, kept), one row per input row. Vectors that are null, zero,
    or hold null or non-finite values, and those without a label, link with nothing; a row
    without links is its own component. Rows with the same id and different vectors share a component.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    wide = F.transform("v", lambda x: x.cast("double"))
    usable = (F.col("label").isNotNull() & F.col("v").isNotNull() & F.exists("v", lambda x: x != 0)
              & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    groups = stored(rows.where(usable & F.col("id").isNotNull()).groupBy("label", wide.alias("v")).agg(
        F.min("id").alias("node"), F.count("*").alias("weight")), "vectors")
    total = groups.count()
    n_pivots = min(max_pivots, max(32, 1 << round(math.log2(max(1, total)) / 2)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("v").to_pylist()])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = np.stack(part.column("v").to_pylist()).astype("f8")
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                if size not in by_length:
                    by_length[size] = reference_points(n_pivots, int(size))
                order = np.argpartition(-(x @ by_length[size].T), min(nearest, n_pivots) - 1, axis=1)[:, :nearest].astype("i4")
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), part.column("node"), part.column("weight"),
                     pa.array(list(order), pa.list_(pa.int32())), pa.array([r.tobytes() for r in x], pa.binary())],
                    ["label", "node", "weight", "near", "unit"])

    kind = dict(groups.dtypes)["label"]
    described = stored(groups.mapInArrow(describe, f"label {kind}, node long, weight long, near array<int>, unit binary"), "described")
    # Vectors of different lengths never meet in one list.
    posted = described.withColumn("size", F.octet_length("unit")).withColumn("pivot", F.explode("near"))
    lists = posted.groupBy("label", "size", "pivot").agg(F.count("*").alias("n")).where("n > 1")
    members = posted.join(lists, ["label", "size", "pivot"]).withColumn("list", F.xxhash64("label", "size", "pivot"))
    runs = in_blocks(members, "list", "n", "node", RUN_ROWS).select("run", "block", "pivot", "node", "weight", "near", "unit")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, "run"):
            nodes, weights, block = (run.column(c).to_numpy() for c in ("node", "weight", "block"))
            units = run.column("unit").to_pylist()
            if len({len(u) for u in units}) > 1 or len(nodes) < 2:
                continue
            x = np.frombuffer(b"".join(units)).reshape(len(nodes), -1)
            near = np.array(run.column("near").to_pylist())
            here = int(run.column("pivot")[0].as_py())
            known, place = np.unique(near, return_inverse=True)
            named = np.zeros((len(nodes), len(known)), "f4")
            np.put_along_axis(named, place.reshape(near.shape), 1, axis=1)
            earlier = named[:, known < here]
            count, lefts, rights = np.zeros(len(nodes), np.int64), [], []
            for at in range(0, len(nodes), 512):
                part = slice(at, at + 512)
                linked = (named[part] @ named.T >= min(least_shared, near.shape[1])) & (earlier[part] @ earlier.T < 1)
                linked &= x[part] @ x.T >= threshold
                linked[np.arange(len(linked)), at + np.arange(len(linked))] = False
                if block.min() != block.max():
                    linked &= block[part, None] != block[None]
                i, j = np.nonzero(linked)
                count[part] += linked @ weights
                lefts.append(i + at)
                rights.append(j)
            root = local_components(len(nodes), np.concatenate(lefts), np.concatenate(rights))
            some = count > 0
            yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(nodes[root][some]), pa.array(count[some])],
                                             ["node", "root", "links"])

    found = stored(runs.repartition("run").sortWithinPartitions("run").mapInArrow(
        compare, "node long, root long, links long"), "compared")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "root"))
    classes = groups.join(links, "node", "left").join(components, "node", "left").select(
        F.col("label").alias("of_label"), F.col("v").alias("of_v"), "node",
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    joined = rows.withColumn("w", F.when(usable, wide)).join(
        classes, (F.col("label") == F.col("of_label")) & (F.col("w") == F.col("of_v")) & F.col("id").isNotNull(), "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
