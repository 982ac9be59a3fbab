"""Finds passages of benchmark items in documents, and removes those words or documents.

A word is a run of letters, digits and characters beyond ASCII, in lower case. A document word counts as hit
if it lies in ten consecutive words that some item holds as well; an item of fewer words counts as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fluxcast.llm.frames import text_slices
from fluxcast.llm.words import window_hashes, word_hashes

#: Bytes of item texts whose windows are sent to every task at once. Larger benchmarks take several passes.
PART_BYTES = 16 << 20

# Lower case for A-Z, and a space for everything that is not part of a word.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


@dataclass
class PassageIndex:
    """The windows of some items: for each window length the sorted hashes, and item and first word of each."""

    ids: list[str | None]
    texts: list[bytes]
    window: int
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(init=False)

    def __post_init__(self):
        self.texts = [t.translate(_PLAIN) for t in self.texts]
        hashes, counts = word_hashes(self.texts) if self.texts else (np.empty(0, np.uint64), np.empty(0, np.int64))
        first = np.cumsum(counts) - counts
        self.tables = {}
        for length in np.unique(np.minimum(counts, self.window)).tolist():
            if not length:
                continue
            items = np.flatnonzero(counts == length if length < self.window else counts >= length)
            windows = counts[items] - length + 1
            item = np.repeat(items, windows)
            place = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
            found = window_hashes(hashes, length)[first[item] + place]
            order = np.argsort(found)
            # One flag for each range of hashes tells most other windows apart without a search.
            shift = np.uint64(64 - max(16, (8 * len(found)).bit_length()))
            flags = np.zeros(1 << (64 - int(shift)), bool)
            flags[found >> shift] = True
            self.tables[length] = found[order], item[order], place[order], flags

    def find(self, texts: list[bytes]) -> tuple[list[int], list[list[int]], list[list[str]]]:
        """For each text: its number of words, the numbers of the hit words, and the ids of the items found."""
        plain = [t.translate(_PLAIN) for t in texts]
        hashes, counts = word_hashes(plain)
        ends = np.cumsum(counts)
        covered: dict[int, set[int]] = {}
        named: dict[int, set[str]] = {}
        words: dict[int, list[bytes]] = {}
        own: dict[int, list[bytes]] = {}
        for length, (known, item, place, flags) in self.tables.items():
            windows = window_hashes(hashes, length)
            at = np.flatnonzero(flags[windows >> np.uint64(64 - (len(flags).bit_length() - 1))])
            low, high = (np.searchsorted(known, windows[at], side) for side in ("left", "right"))
            text = np.searchsorted(ends, at, "right")
            keep = (high > low) & (at + length <= ends[np.minimum(text, len(ends) - 1)])
            for t, start, a, b in zip(*(x[keep].tolist() for x in (text, at - (ends - counts)[np.minimum(text, len(ends) - 1)], low, high))):
                if t not in own:
                    own[t] = plain[t].split()
                window = own[t][start:start + length]
                for i, k in zip(item[a:b].tolist(), place[a:b].tolist()):
                    if i not in words:
                        words[i] = self.texts[i].split()
                    if words[i][k:k + length] == window:
                        covered.setdefault(t, set()).update(range(start, start + length))
                        named.setdefault(t, set()).add(self.ids[i])
        every = range(len(texts))
        return counts.tolist(), [sorted(covered.get(t, ())) for t in every], [sorted(named.get(t, set()) - {None}) for t in every]


_FOUND = [T.StructField("__words", T.LongType()), T.StructField("__hit", T.ArrayType(T.IntegerType())),
          T.StructField("__items", T.ArrayType(T.StringType()))]


def _mark(docs: DataFrame, index: PassageIndex, text_col: str) -> DataFrame:
    """The rows with three more columns: number of words, hit words and items found."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, text_col):
                texts = [t or b"" for t in batch.column(text_col).cast(pa.binary()).to_pylist()]
                found = [pa.array(c, t) for c, t in zip(shared.value.find(texts), (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string())))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *(f.name for f in _FOUND)])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *_FOUND]))


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with the columns __words (number of words), __hit (numbers of the hit words) and __items (ids found).

    The windows of the items are sent to all tasks as a set of hashes, and each hit is checked word by word. If the
    items have more than ``part_bytes`` of text, they are dealt into parts that are searched one after the other,
    and what each part finds is put together by document.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).cast("binary").alias("text")).dropna(subset=["text"])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // part_bytes
    part = F.pmod(F.xxhash64("id", "text"), F.lit(parts))

    def index(k: int) -> PassageIndex:
        rows = items.where(part == k).collect()
        return PassageIndex([r["id"] for r in rows], [bytes(r["text"]) for r in rows], window)

    if parts == 1:
        return _mark(docs, index(0), text_col)
    # Rows with equal texts have equal hits, so the text's digest stands for the row.
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    texts = docs.select(F.col(text_col).alias("text"), digest.alias("__text"))
    found = [_mark(texts, index(k), "text").where("size(__hit) > 0").drop("text").dropDuplicates(["__text"]) for k in range(parts)]
    merged = reduce(DataFrame.union, found).groupBy("__text").agg(
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("__hit", "__items")])
    counted = _mark(docs, PassageIndex([], [], window), text_col).drop("__hit", "__items").withColumn("__text", digest)
    nothing = lambda c, kind: F.coalesce(c, F.array().cast(f"array<{kind}>")).alias(c)
    return counted.join(merged, "__text", "left").select(
        *docs.columns, "__words", nothing("__hit", "int"), nothing("__items", "string"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """How much of each document comes from benchmark items; one row per input row.

    Returns (id, n_words, n_hit, items), items being the ids of the items found, as sorted texts. Null and empty texts have
    no words; items without words are never found; items without an id hit words but are not listed.
    """
    marked = mark_passages(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), benchmark, **options)
    return marked.select(F.col("id").alias(id_col), F.col("__words").alias("n_words"),
                         F.size("__hit").cast("long").alias("n_hit"), F.col("__items").alias("items"))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, text_col: str = "text",
                         **options) -> DataFrame:
    """The rows without benchmark passages: hit words are cut out, or with ``whole_documents`` their rows dropped.

    Columns and all other rows stay as they are, null texts included. A cut goes from the first to the last of
    neighbouring hit words; what stood around it stays.
    """
    marked = mark_passages(docs, benchmark, text_col=text_col, **options)
    if whole_documents:
        return marked.where("size(__hit) = 0").select(docs.columns)
    names, place = docs.columns, docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut_words(t, h) if h else t for t, h in zip(batch.column(place).to_pylist(), batch.column("__hit").to_pylist())]
            own = batch.select(names)
            yield own.set_column(place, text_col, pa.array(texts, own.schema.field(place).type))

    return marked.mapInArrow(run, docs.schema)


def cut_words(text: str, numbers: list[int]) -> str:
    """The text without the words of these numbers."""
    raw = text.encode()
    plain = np.frombuffer(raw.translate(_PLAIN), np.uint8) != 32
    edges = np.flatnonzero(np.diff(plain, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    runs = np.split(numbers, np.flatnonzero(np.diff(numbers) > 1) + 1)
    kept, at = [], 0
    for run in runs:
        kept.append(raw[at:starts[run[0]]])
        at = ends[run[-1]]
    return b"".join([*kept, raw[at:]]).decode()
