"""Remove passages that occur earlier in the corpus, found through anchors of fixed blocks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxcast.llm.frames import key_runs, text_slices
from fluxcast.llm.words import window_hashes, word_hashes

_ALIGNED = np.uint32(1 << 31)
#: Bytes of text whose windows share one hash range, on average.
RANGE_BYTES = 32 << 20


def _gaps(places: np.ndarray) -> bytes:
    """Rising positions as distances, in two bytes each where they fit."""
    steps = np.diff(places, prepend=0)
    return steps.astype("<u2" if not len(steps) or steps.max() < 1 << 16 else "<u4").tobytes()


def _places(gaps: bytes, count: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(gaps, "<u2" if len(gaps) == 2 * count else "<u4"), dtype=np.int64)


def _by_range(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Indices of the hashes in each part of the hash range, in their order."""
    parts = (hashes >> np.uint64(64 - bits)).astype(np.uint32)
    order = np.argsort(parts, kind="stable")
    cuts = np.flatnonzero(np.diff(parts[order])) + 1
    for index in np.split(order, cuts):
        if len(index):
            yield int(parts[index[0]]), index


def _anchor_probes(width: int, bits: int):
    """Map: hashes of every rolling window of ``width`` words, those at multiples of ``width`` marked
    as reference blocks, cut up by hash range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slab = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in text_slices(whole, "text"):
                words, counts = word_hashes([(t or "").encode() for t in batch.column("text").to_pylist()])
                begins = np.cumsum(counts) - counts
                hashes = window_hashes(words, width)
                within = np.arange(len(words)) - np.repeat(begins, counts)
                fits = np.flatnonzero((within + width <= np.repeat(counts, counts))[:len(hashes)])
                hashes, aligned = hashes[fits], within[fits] % width == 0
                # A window that repeats within the slab and is a block there is a hit already; one copy stands for all.
                order = np.argsort(hashes, kind="stable")
                edges = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
                sizes = np.diff(edges, append=len(order))
                known = (sizes > 1) & (np.bitwise_or.reduceat(aligned[order], edges) if len(edges) else np.empty(0, bool))
                settled = np.zeros(len(hashes), bool)
                settled[order[np.repeat(known, sizes)]] = True
                aligned |= settled
                first = np.zeros(len(hashes), bool)
                first[order[edges]] = True
                sent = np.flatnonzero(~settled | first)
                marks = ((hashes >> np.uint64(8)).astype(np.uint32) & ~_ALIGNED) | np.where(aligned, _ALIGNED, np.uint32(0))
                rows = [(slab % (1 << bits), slab, 1, None, _gaps(fits[settled]), int(settled.sum()), None, None, None),
                        (slab % (1 << bits), slab, 2, None, None, 0, batch.column("id").to_pylist(),
                         batch.column("stamp").to_pylist(), counts.tolist())]
                rows += [(part, slab, 0, marks[sent[index]].tobytes(), _gaps(fits[sent[index]]), len(index), None, None, None)
                         for part, index in _by_range(hashes[sent], bits)]
                slab += 1
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(),
                         pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(map(list, zip(*rows)), kinds)],
                                                 ["part", "slab", "kind", "marks", "gaps", "n", "ids", "stamps", "counts"])

    return run


_PROBE = "slab long, kind int, gaps binary, n long, ids array<long>, stamps array<long>, counts array<long>"


def _anchor_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash range: windows equal to a reference block elsewhere, and those blocks themselves."""
    names = ["slab", "kind", "gaps", "n", "ids", "stamps", "counts"]
    for run in key_runs(batches, "part"):
        kinds = run.column("kind").to_numpy()
        yield from run.filter(pa.array(kinds > 0)).select(names).to_batches()
        probes = run.filter(pa.array(kinds == 0))
        if not len(probes):
            continue
        sizes = probes.column("n").to_numpy()
        marks = np.frombuffer(b"".join(probes.column("marks").to_pylist()), np.uint32)
        plain = marks & ~_ALIGNED
        order = np.argsort(plain, kind="stable")
        edges = np.concatenate(([0], np.flatnonzero(np.diff(plain[order])) + 1))
        runs = np.diff(edges, append=len(order))
        good = (runs > 1) & (np.bitwise_or.reduceat(marks[order], edges) >= _ALIGNED)
        hit = np.zeros(len(marks), bool)
        hit[order[np.repeat(good, runs)]] = True
        rows, at = [], 0
        for slab, gaps, size in zip(probes.column("slab").to_pylist(), probes.column("gaps").to_pylist(), sizes.tolist()):
            places = _places(gaps, size)[hit[at:at + size]]
            at += size
            if len(places):
                rows.append((slab, _gaps(places), len(places)))
        if rows:
            slabs, gaps, counts = map(list, zip(*rows))
            none = pa.nulls(len(rows), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(slabs, pa.int64()), pa.array([1] * len(rows), pa.int32()), pa.array(gaps, pa.binary()),
                                              pa.array(counts, pa.int64()), none, none, none], names)


def _spans(flags: np.ndarray) -> list[int]:
    """Starts and ends, in turn, of the runs of true values."""
    return np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0)).tolist()


def _candidates(width: int, window: int):
    """One slab: the window starts of each document that contain a hit anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in key_runs(batches, "slab"):
            table = slab.filter(pa.array(slab.column("kind").to_numpy() == 2)).to_pylist()[0]
            total = sum(table["counts"])
            edge = np.zeros(total + 1, np.int64)
            for gaps, n, kind in zip(*(slab.column(c).to_pylist() for c in ("gaps", "n", "kind"))):
                if kind == 1 and n:
                    places = _places(gaps, n)
                    np.add.at(edge, np.maximum(places - (window - width), 0), 1)
                    np.add.at(edge, places + 1, -1)
            covered = np.cumsum(edge)[:-1] > 0
            rows, at = [], 0
            for doc_id, stamp, count in zip(table["ids"], table["stamps"], table["counts"]):
                spans = _spans(covered[at:at + max(0, count - window + 1)])
                at += count
                if spans:
                    rows.append((doc_id, stamp, spans))
            if rows:
                ids, stamps, spans = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(stamps, pa.int64()), pa.array(spans, pa.list_(pa.int32()))],
                                                 ["of", "of_stamp", "spans"])

    return run


_ENTRY = np.dtype([("id", "<i8"), ("stamp", "<i8"), ("start", "<i8")])


def _grouped(found: np.ndarray, kind: int, parts: int) -> list[tuple]:
    """Removed windows packed by a hash of their document."""
    where = found["stamp"] % parts
    order = np.argsort(where, kind="stable")
    cuts = np.flatnonzero(np.diff(where[order])) + 1
    return [(int(where[i[0]]), kind, None, *(found[f][i].tobytes() for f in _ENTRY.names)) for i in np.split(order, cuts) if len(i)]


def _full_windows(window: int, bits: int):
    """Map: hashes of the candidate windows, cut up by hash range. Of equal ones in a slab only the
    first can be the corpus's first; the others are settled as repeats at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                words, counts = word_hashes([t.encode() for t in batch.column("text").to_pylist()])
                hashes = window_hashes(words, window)
                begins = np.cumsum(counts) - counts
                starts, lengths = [], []
                for spans in batch.column("spans").to_pylist():
                    own = np.concatenate([np.arange(a, b) for a, b in zip(spans[::2], spans[1::2])])
                    starts.append(own)
                    lengths.append(len(own))
                entries = np.empty(sum(lengths), _ENTRY)
                entries["start"] = np.concatenate(starts)
                for name in ("id", "stamp"):
                    entries[name] = np.repeat(batch.column(name).to_numpy(), lengths)
                own = hashes[entries["start"] + np.repeat(begins, lengths)]
                first, later = _firsts(own, entries)
                later = later[_apart(own, entries, later, first)]
                rows = _grouped(entries[later], 1, 1 << bits)
                keep = np.sort(first)
                rows += [(part, 0, own[keep[i]].tobytes(), *(entries[f][keep[i]].tobytes() for f in _ENTRY.names))
                         for part, i in _by_range(own[keep], bits)]
                yield _entry_batch(rows, ["part", "kind", "hashes", *_ENTRY.names])

    return run


def _entry_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"part": pa.int64(), "kind": pa.int32()}
    columns = list(map(list, zip(*rows))) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.binary())) for c, n in zip(columns, names)], names)


def _firsts(hashes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the earliest entry of each hash, and of the others in hash order."""
    order = np.lexsort((entries["start"], entries["id"], hashes))
    new = np.ones(len(order), bool)
    new[1:] = np.diff(hashes[order]) != 0
    return order[new], order[~new]


def _apart(hashes: np.ndarray, entries: np.ndarray, later: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether later entries lie elsewhere than the first of their hash; a repeated row does not
    repeat itself."""
    lead = first[np.searchsorted(hashes[first], hashes[later])]
    return (entries["id"][later] != entries["id"][lead]) | (entries["start"][later] != entries["start"][lead])


def _repeats(bits: int):
    """One hash range: every occurrence of a window but the earliest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", *_ENTRY.names]
        for table in key_runs(batches, "part"):
            kinds = table.column("kind").to_numpy()
            yield from table.filter(pa.array(kinds == 1)).select(names).to_batches()
            table = table.filter(pa.array(kinds == 0))
            if not len(table):
                continue
            hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
            entries = np.empty(len(hashes), _ENTRY)
            for name in _ENTRY.names:
                entries[name] = np.frombuffer(b"".join(table.column(name).to_pylist()), "<i8")
            first, later = _firsts(hashes, entries)
            later = later[_apart(hashes, entries, later, first)]
            yield _entry_batch([(r[0], *r[3:]) for r in _grouped(entries[later], 0, 1 << bits)], names)

    return run


def _removed(window: int):
    """Documents of one part: the word spans that repeated windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, "part"):
            ids, stamps, starts = (np.frombuffer(b"".join(table.column(n).to_pylist()), "<i8") for n in _ENTRY.names)
            order = np.lexsort((starts, stamps, ids))
            ids, stamps, starts = ids[order], stamps[order], starts[order]
            cuts = np.flatnonzero((np.diff(ids) != 0) | (np.diff(stamps) != 0)) + 1
            rows = []
            for own, at in zip(np.split(starts, cuts), [0, *cuts.tolist()]):
                breaks = np.flatnonzero(np.diff(own) > window)
                spans = np.stack([own[np.concatenate(([0], breaks + 1))], own[np.append(breaks, len(own) - 1)] + window], axis=1)
                rows.append((int(ids[at]), int(stamps[at]), spans.reshape(-1).tolist()))
            names, kinds = ["of", "of_stamp", "removed"], [pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(map(list, zip(*rows)), kinds)], names)

    return run


def _range_bits(text_bytes: int, partitions: int) -> int:
    """Bits that number the hash ranges: one range at least for each partition and each RANGE_BYTES of text.

    A task holds one range at a time, so its memory does not grow with the corpus.
    """
    return max(3, (max(partitions, -(-text_bytes // RANGE_BYTES)) - 1).bit_length())


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Word spans that are covered by windows of ``window`` words whose words start earlier too.

    ``docs`` has id, stamp (tells rows with one id apart) and text. Earlier means a smaller id, or the same id
    and an earlier start. Returns (of, of_stamp, removed), removed listing starts and ends in turn.

    1. Each text is cut into reference blocks of half a window, end to end. Any window contains a whole
       block, so a repeat of it contains a rolling window equal to that block.
    2. Every rolling window of every text is looked up among the blocks. Hashes travel packed by
       hash range with their positions; each range is one bounded look-up.
    3. Hits are extended: all full windows around an anchor are compared, and every occurrence but the
       earliest is marked. Runs of marked windows are the maximal repeats.

    A passage that many documents share is first reduced to one entry per slab of texts.
    """
    spark = docs.sparkSession
    width = window // 2
    bits = _range_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0, int(spark.conf.get("spark.sql.shuffle.partitions")))
    together = lambda df, key: df.repartition(key).sortWithinPartitions(key)
    probes = docs.mapInArrow(_anchor_probes(width, bits), "part long, slab long, kind int, marks binary, gaps binary, n long, "
                             "ids array<long>, stamps array<long>, counts array<long>")
    hits = together(probes, "part").mapInArrow(_anchor_hits, _PROBE)
    candidates = together(hits, "slab").mapInArrow(_candidates(width, window), "of long, of_stamp long, spans array<int>")
    around = docs.join(candidates.distinct(), (F.col("id") == F.col("of")) & (F.col("stamp") == F.col("of_stamp")))
    entries = around.select("id", "stamp", "text", "spans").mapInArrow(
        _full_windows(window, bits), "part long, kind int, hashes binary, id binary, stamp binary, start binary")
    repeats = together(entries, "part").mapInArrow(_repeats(bits), "part long, id binary, stamp binary, start binary")
    return together(repeats, "part").mapInArrow(_removed(window), "of long, of_stamp long, removed array<int>")


def remove_repeats(docs: DataFrame, window: int = 20, with_text: bool = True, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut every word that lies in a repeated window, judged on the input as a whole.

    Returns (id, n_words, n_removed, kept_sha256) and, ``with_text``, the kept words joined by single
    spaces; one row per input row. Null and empty texts have no words. Rows with the same id and text
    do not repeat each other; different texts under one id are judged apart, by their starts. Rows without
    an id come last in order.
    """
    last = F.lit((1 << 63) - 1)
    stamp = F.coalesce(F.crc32(F.col(text_col).cast("binary")), F.lit(0)).cast("long")
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), last).alias("id"), stamp.alias("stamp"), F.col(text_col).alias("text"))
    marked = source.join(repeated_spans(source, window), (F.col("id") == F.col("of")) & (F.col("stamp") == F.col("of_stamp")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                rows = []
                for text, spans in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
                    words = (text or "").encode().split()
                    kept, at = words if not spans else [], 0
                    for start, end in zip((spans or [])[::2], (spans or [])[1::2]):
                        kept += words[at:start]
                        at = end
                    kept = kept + words[at:] if spans else kept
                    joined = b" ".join(kept)
                    rows.append((len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode() if with_text else None))
                columns = [pa.array(c, t) for c, t in zip(map(list, zip(*rows)), [pa.int64(), pa.int64(), pa.string(), pa.string()])]
                names = ["n_words", "n_removed", "kept_sha256", "kept_text"]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns[:3 + with_text]], ["id", *names[:3 + with_text]])

    out = marked.select("id", "text", "removed").mapInArrow(
        cut, "id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text)
    return out.withColumn("id", F.when(F.col("id") != last, F.col("id"))).withColumnRenamed("id", id_col)
