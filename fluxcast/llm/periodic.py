"""Finds stretches of words that repeat with a period, through a grammar of the texts.

The words of many texts are compressed by replacing frequent neighbours with a new symbol, round after round. Any periodic
stretch crosses the middle of one symbol of that grammar, so it is enough to look around the middle of each
distinct symbol once, and to carry what is found there to all places where the symbol stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxcast.llm.frames import text_slices
from fluxcast.llm.words import mix, word_hashes

#: A stretch counts from this many periods and this many words on.
MIN_PERIODS = 4
MIN_WORDS = 6
#: Candidate periods that are looked at together, and bits of the table of pair counts.
CHUNK = 1 << 21
_COUNT_BITS = 20
_LEFT, _BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _frequent(pairs: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Places of pairs that occur more than once and more often than the pairs they overlap with."""
    cell = (pairs >> np.uint64(64 - _COUNT_BITS)).astype(np.int64)
    seen = np.bincount(cell[allowed], minlength=1 << _COUNT_BITS)[cell]
    rank = np.where(allowed & (seen > 1), (seen.astype(np.uint64) << np.uint64(40)) | (pairs >> np.uint64(24)), np.uint64(0))
    before, after = np.append(np.uint64(0), rank[:-1]), np.append(rank[1:], np.uint64(0))
    # In a row of equal pairs every other one is taken.
    at = np.arange(len(rank))
    since = at - np.maximum.accumulate(np.where(rank != before, at, 0))
    return np.flatnonzero((rank > 0) & (after <= rank) & ((rank > before) | ((rank == before) & (since % 2 == 0))))


def grammar(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Symbols of six words or more, as columns name, start, middle and end, one row per place.

    ``words`` holds the words of all texts in order and ``counts`` their number in each text. Equal names mean equal words
    and an equal middle. Once hardly any pair repeats, the symbols of each text are joined two by two until one is left.
    """
    counts = counts[counts > 0]
    names, starts = words, np.arange(len(words))
    text = np.repeat(np.arange(len(counts)), counts)
    out, repeating = [np.empty((4, 0), np.uint64)], True
    while len(names) > len(counts):
        pairs, allowed = mix(names[:-1] * _LEFT + names[1:]), text[:-1] == text[1:]
        chosen = _frequent(pairs, allowed) if repeating else None
        if chosen is None or 64 * len(chosen) <= len(names):
            repeating = False
            first = np.searchsorted(text, text)
            chosen = np.flatnonzero(allowed & ((np.arange(len(text)) - first)[:-1] % 2 == 0))
        ends = np.append(starts[1:], len(words))
        place = np.stack([pairs[chosen], *(x.astype(np.uint64) for x in (starts[chosen], starts[chosen + 1], ends[chosen + 1]))])
        out.append(place[:, place[3] - place[1] >= MIN_WORDS])
        names = names.copy()
        names[chosen] = pairs[chosen]
        keep = np.ones(len(names), bool)
        keep[chosen + 1] = False
        names, starts, text = names[keep], starts[keep], text[keep]
    return np.concatenate(out, axis=1)


class _Equal:
    """Tells whether two stretches of words are equal, from sums of their hashes."""

    def __init__(self, words: np.ndarray):
        self.powers = np.full(len(words) + 1, _BASE)
        self.powers[0] = 1
        self.powers = np.cumprod(self.powers, dtype=np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * self.powers[:-1], dtype=np.uint64)))

    def __call__(self, left: np.ndarray, shift: np.ndarray, size: np.ndarray) -> np.ndarray:
        right = left + shift
        return (self.sums[left + size] - self.sums[left]) * self.powers[shift] == self.sums[right + size] - self.sums[right]

    def reach(self, start: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``start`` on (or before it) equal those ``shift`` later, at most ``most``."""
        low, high = np.zeros_like(most), most
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self(start - middle if back else start, shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _crossing(words: np.ndarray, equal: _Equal, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Periodic stretches that cross the middle of each symbol: columns symbol, start, end, period.

    A stretch of four periods has two of them on one side of the middle, next to it.
    """
    found = [np.empty((4, 0), np.int64)]
    longest = (end - start) // MIN_PERIODS
    for before in (True, False):
        most = np.minimum((middle - start if before else end - middle) // 2, longest)
        total = np.append(0, np.cumsum(most))
        cuts = [0, *(np.flatnonzero(np.diff(total[1:] // CHUNK)) + 1).tolist(), len(most)]
        for a, b in zip(cuts, cuts[1:]):
            symbol = np.repeat(np.arange(a, b), most[a:b])
            period = np.arange(len(symbol)) - np.repeat(total[a:b] - total[a], most[a:b]) + 1
            at = middle[symbol]
            near = words[at - 1] == words[at - 1 - period] if before else words[at] == words[at + period]
            symbol, period, at = symbol[near], period[near], at[near]
            first = at - 2 * period if before else at
            same = equal(first, period, period)
            symbol, period, first = symbol[same], period[same], first[same]
            low = first - equal.reach(first, period, first - start[symbol], back=True)
            last = first + 2 * period
            high = last + equal.reach(last - period, period, end[symbol] - last)
            long = high - low >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
            found.append(np.stack([symbol, low, high, period])[:, long])
    every = np.concatenate(found, axis=1)
    # Multiples of the smallest period give the same stretch again.
    every = every[:, np.lexsort(every[::-1])]
    return every[:, np.append(True, (np.diff(every[:3]) != 0).any(axis=0))[:every.shape[1]]]


def periodic_runs(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All maximal periodic stretches in some texts: columns start, end and smallest period, sorted.

    Starts and ends number the words of all texts in order; no stretch goes beyond its text.
    """
    symbols = grammar(words, counts)
    _, first, name = np.unique(symbols[0], return_index=True, return_inverse=True)
    start, middle, end = symbols[1:].astype(np.int64)
    runs = _crossing(words, _Equal(words), start[first], middle[first], end[first])
    # Carry the stretches of each distinct symbol to all of its places.
    own, size = np.searchsorted(runs[0], name), np.bincount(runs[0], minlength=len(first))[name]
    place = np.repeat(np.arange(len(name)), size)
    run = np.repeat(own - (np.cumsum(size) - size), size) + np.arange(len(place))
    move = start[place] - start[first][name[place]]
    low, high, period = runs[1, run] + move, runs[2, run] + move, runs[3, run]
    # What a smaller symbol cuts off lies within the whole stretch of the same period.
    order = np.lexsort((-high, low, period))
    low, high, period = low[order], high[order], period[order]
    reached = np.maximum.accumulate(high + period * (len(words) + 1)) if len(high) else high
    new = np.append(True, np.diff(reached) > 0)[:len(high)]
    return np.stack([low, high, period])[:, new][:, np.lexsort((period[new], low[new]))]


def find_periodic_runs(docs: DataFrame, with_text: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic stretches of every whole text, and the text with each stretch collapsed to its first period.

    A stretch has a smallest period q (words q apart are equal), at least six words and four periods, and no neighbouring word
    continues it. Returns (id, runs, collapsed_sha256) and, ``with_text``, collapsed_text: runs are structs of
    start, length and period by start, then period; the collapsed text joins the kept words by single spaces. One row per
    input row; null and empty texts have no runs and collapse to an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                texts = [t or b"" for t in batch.column("text").to_pylist()]
                hashes, counts = word_hashes(texts)
                ends = np.cumsum(counts)
                low, high, period = periodic_runs(hashes, counts)
                dropped = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(dropped, low + period, 1)
                np.add.at(dropped, high, -1)
                kept = np.cumsum(dropped) == 0
                edges = np.searchsorted(low, np.append(0, ends)) if len(ends) else np.zeros(1, int)
                runs = pa.StructArray.from_arrays([pa.array(c) for c in (
                    low - (ends - counts)[np.searchsorted(ends, low, "right")], high - low, period)], ["start", "length", "period"])
                collapsed = []
                for i, (text, end) in enumerate(zip(texts, ends.tolist())):
                    own = text.split()
                    if edges[i] < edges[i + 1]:
                        own = [own[k] for k in np.flatnonzero(kept[end - len(own):end]).tolist()]
                    collapsed.append(b" ".join(own))
                columns = [batch.column("id"), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs),
                           pa.array([hashlib.sha256(t).hexdigest() for t in collapsed], pa.string())]
                names = ["id", "runs", "collapsed_sha256"]
                if with_text:
                    columns, names = [*columns, pa.array(collapsed, pa.binary()).cast(pa.string())], [*names, "collapsed_text"]
                yield pa.RecordBatch.from_arrays(columns, names)

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = "id long, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed_sha256 string"
    return source.mapInArrow(run, schema + ", collapsed_text string" * with_text).withColumnRenamed("id", id_col)
