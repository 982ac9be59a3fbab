"""Exact Jaccard join of documents by word n-grams, with signature trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxcast.llm.frames import in_blocks, key_runs, stored, text_slices
from fluxcast.llm.links import connected_components
from fluxcast.llm.pivots import local_components
from fluxcast.llm.words import mix, window_hashes, word_hashes

#: Two linked documents (similarity 0.8) miss each other in all bands with a chance below 5e-10.
BANDS, ROWS = 30, 3
MAP_WORDS = 32
RUN_ROWS = 4_000
SET_ROWS = 2_000
_SALTS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words, A-Z read as a-z.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    words, counts = word_hashes(texts, lower=True)
    windows = window_hashes(words, width)
    start = 0
    for count in counts.tolist():
        if count >= width:
            yield np.unique(windows[start:start + count - width + 1])
        else:
            yield window_hashes(words[start:start + count], count) if count else np.empty(0, np.uint64)
        start += count


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """The set's signature: one bit for each shingle, by its hash."""
    bits = np.zeros(MAP_WORDS * 64, np.uint8)
    bits[(shingles >> np.uint64(40)) % np.uint64(len(bits))] = 1
    return np.packbits(bits).view(np.uint64)


def possible_pairs(sizes: np.ndarray, maps: np.ndarray, percent: int, arity: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that may reach ``percent`` similarity, with the bits in which they differ.

    Builds a tree over the sets in order of size. A node holds the OR of its signatures and the range of
    its sizes. Both ends of a pair descend together; a pair of nodes is dropped if no two sets of their
    sizes can be similar, or if the bits common to both nodes, plus the shingles that share a bit
    with another of their set, are too few. The leaves get the sharper test: each differing bit is
    a shingle that one set lacks.
    """
    order = np.argsort(sizes, kind="stable")
    spare = (sizes - np.bitwise_count(maps).sum(axis=1))[order]
    levels = [(sizes[order], sizes[order], maps[order], spare)]
    while len(levels[-1][0]) > arity:
        low, high, bits, extra = levels[-1]
        cuts = np.arange(0, len(low), arity)
        levels.append((np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts),
                       np.bitwise_or.reduceat(bits, cuts, axis=0), np.maximum.reduceat(extra, cuts)))
    i, j = np.triu_indices(len(levels[-1][0]))
    out = [[], [], []]
    for depth in range(len(levels) - 1, -1, -1):
        low, high, bits, extra = levels[depth]
        kept_i, kept_j = [], []
        for at in range(0, len(i), 20_000):
            a, b = i[at:at + 20_000], j[at:at + 20_000]
            near = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
            a, b = a[near], b[near]
            if depth:
                overlap = np.bitwise_count(bits[a] & bits[b]).sum(axis=1) + np.minimum(extra[a], extra[b])
                near = (100 + percent) * overlap >= percent * (low[a] + low[b])
                kept_i.append(a[near])
                kept_j.append(b[near])
            else:
                a, b = a[a < b], b[a < b]
                differ = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1)
                near = (100 + percent) * differ.astype(np.int64) <= (100 - percent) * (low[a] + low[b])
                for held, found in zip(out, (order[a[near]], order[b[near]], differ[near])):
                    held.append(found)
        if depth:
            i, j = np.concatenate(kept_i or [i[:0]]), np.concatenate(kept_j or [j[:0]])
            below = len(levels[depth - 1][0])
            steps = np.arange(arity)
            i, j = (np.broadcast_arrays(i[:, None, None] * arity + steps[:, None], j[:, None, None] * arity + steps))
            i, j = i.reshape(-1), j.reshape(-1)
            fits = (i < below) & (j < below) & (i <= j)
            i, j = i[fits], j[fits]
    return tuple(np.concatenate(held) if held else np.empty(0, np.int64) for held in out)


def linked_roots(sets: list[np.ndarray], percent: int, fixed: np.ndarray | None = None) -> np.ndarray:
    """Components of the exact similarity links among some sets, as the smallest index of each.

    Only pairs of different components are still compared: in each round every component
    tries its most alike pair, until no possible pair is left. ``fixed`` gives components that are known already.
    """
    sizes = np.array([len(s) for s in sets])
    i, j, differ = possible_pairs(sizes, np.stack([bitmap(s) for s in sets]), percent)
    order = np.argsort(differ, kind="stable")
    i, j = i[order], j[order]
    labels = np.arange(len(sets))
    if fixed is not None:
        _, first, group = np.unique(fixed, return_index=True, return_inverse=True)
        labels = first[group]
    found_i, found_j = [np.arange(len(sets))], [labels]
    while True:
        apart = labels[i] != labels[j]
        i, j = i[apart], j[apart]
        if not len(i):
            return labels
        tried = np.union1d(np.unique(labels[i], return_index=True)[1], np.unique(labels[j], return_index=True)[1])
        for k in tried.tolist():
            a, b = sets[i[k]], sets[j[k]]
            common = len(np.intersect1d(a, b, assume_unique=True))
            if 100 * common >= percent * (len(a) + len(b) - common):
                found_i.append(i[k:k + 1])
                found_j.append(j[k:k + 1])
        i, j = np.delete(i, tried), np.delete(j, tried)
        labels = local_components(len(sets), np.concatenate(found_i), np.concatenate(found_j))


def _signature(shingles: np.ndarray) -> int:
    return int(mix(shingles).sum(dtype=np.uint64).astype(np.int64))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                rows = []
                for s in shingle_sets([(t or "").encode() for t in batch.column("text").to_pylist()], width):
                    mins = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
                    for at in range(0, len(s), 20_000):
                        mins = np.minimum(mins, (s[at:at + 20_000, None] * _SALTS).min(axis=0))
                    keys = mix(mix(mins.reshape(BANDS, ROWS) + np.arange(ROWS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
                               + np.arange(BANDS, dtype=np.uint64))
                    rows.append((len(s), _signature(s), _signature(mix(s + np.uint64(7))), keys.astype(np.int64), bitmap(s).tobytes()))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(c, t) for c, t in zip(map(list, zip(*rows)), kinds)]],
                                                 ["id", "n", "s1", "s2", "bands", "bits"])

    return docs.mapInArrow(run, "id long, n long, s1 long, s2 long, bands array<long>, bits binary")


def _rough_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for run in key_runs(batches, "run"):
        nodes = run.column("node").to_numpy()
        maps = np.frombuffer(b"".join(run.column("bits").to_pylist()), np.uint64).reshape(len(nodes), -1)
        i, j, _ = possible_pairs(run.column("n").to_numpy(), maps, percent)
        if len(i):
            root = local_components(len(nodes), i, j)
            some = root != np.arange(len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(nodes[root][some])], ["a", "b"])


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Group documents connected by shingle-set similarity of at least ``percent`` in a hundred.

    1. Documents with equal shingle sets are collapsed into classes.
    2. Classes that agree in a band of minimum hashes meet, and signature trees keep those that may be
       similar. This only groups classes; a group's sets then travel together.
    3. Within a group, exact set intersections decide the links. Groups of any size are worked on
       in blocks: first each block, then pairs of blocks for the components still apart.

    Returns (id, n_shingles, component_id), one row per input row; component_id is the smallest id
    reachable by links, itself included. Texts that are null or have no words link with nothing.
    Rows with one id count as one document for links; a row without an id has no component.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(source, width), "sketches")
    classes = stored(sketches.where("n > 0 and id is not null").groupBy("n", "s1", "s2").agg(
        F.min("id").alias("node"), F.min_by(F.struct("bands", "bits"), "id").alias("m")).select(
        "n", "s1", "s2", "node", "m.*"), "classes")
    posted = classes.select("node", F.explode("bands").alias("band"))
    # Most near copies agree in many bands; one band for each set of members is enough.
    shared = posted.groupBy("band").agg(F.count("*").alias("members"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who")).where(
        "members > 1").groupBy("members", "who").agg(F.min("band").alias("band")).select("band", "members")
    met = stored(posted.join(shared, "band"), "met")
    runs = in_blocks(met.join(classes.select("node", "n", "bits"), "node"), "band", "members", "node", RUN_ROWS)
    rough = runs.select("run", "node", "n", "bits").repartition("run").sortWithinPartitions("run").mapInArrow(
        lambda batches: _rough_links(batches, percent), "a long, b long")
    groups = connected_components(rough).withColumnRenamed("component", "group")
    sizes = groups.groupBy("group").agg(F.count("*").alias("members"))
    wanted = stored(groups.join(sizes, "group").join(classes.select("node", "s1"), "node"), "wanted")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["group", "members", "node"]
        for whole in batches:
            for batch in text_slices(whole, "text"):
                found = list(shingle_sets([(t or "").encode() for t in batch.column("text").to_pylist()], width))
                out = pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], pa.array([s.tobytes() for s in found], pa.binary())],
                                                 [*names, "shingles"])
                # Another text under the same id is not the class that is asked for.
                yield out.filter(pa.array([_signature(s) == s1 for s, s1 in zip(found, batch.column("s1").to_pylist())]))

    # The list of wanted texts grows with the corpus, so it is merged, not sent to every executor.
    texts = source.join(wanted.hint("merge"), F.col("id") == F.col("node")).select("group", "members", "node", "s1", "text")
    members = stored(texts.mapInArrow(sets, "group long, members long, node long, shingles binary"), "members")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, "run"):
            nodes, known = run.column("node").to_numpy(), run.column("known").to_numpy()
            if len(nodes) < 2:
                continue
            root = linked_roots([np.frombuffer(s, np.uint64) for s in run.column("shingles").to_pylist()], percent, known)
            some = root != np.arange(len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(nodes[root][some])], ["a", "b"])

    blocks = F.ceil(F.col("members") / SET_ROWS)
    first = members.withColumn("known", F.col("node")).withColumn(
        "run", F.xxhash64("group", F.pmod(F.xxhash64("node"), blocks)))
    linking = lambda df: df.select("run", "node", "known", "shingles").repartition("run").sortWithinPartitions("run").mapInArrow(
        link, "a long, b long")
    links = stored(linking(first), "exact")
    components = connected_components(links)
    large = members.where(F.col("members") > SET_ROWS)
    if not large.isEmpty():
        labelled = large.join(components, "node", "left").withColumn("known", F.coalesce("component", "node")).drop("component")
        apart = labelled.groupBy("group").agg(F.min("known").alias("low"), F.max("known").alias("high")).where("low < high").select("group")
        second = in_blocks(labelled.join(apart, "group"), "group", "members", "node", 2 * SET_ROWS)
        components = connected_components(links.union(linking(second)))
    found = classes.join(components, "node", "left").select(
        F.col("n").alias("of_n"), F.col("s1").alias("of_1"), F.col("s2").alias("of_2"), F.coalesce("component", "node").alias("component"))
    joined = sketches.select("id", "n", "s1", "s2").join(
        found, (F.col("n") == F.col("of_n")) & (F.col("s1") == F.col("of_1")) & (F.col("s2") == F.col("of_2")), "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return joined.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
