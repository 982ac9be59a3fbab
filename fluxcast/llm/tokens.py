"""Exact token counts at text prefixes for a sentence-piece BPE model."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxcast.llm.frames import text_slices

#: Chunks and pairs of pieces that a Python worker remembers before it drops the older half, and the longest chunk it remembers.
MEMO_SIZE = 300_000
MEMO_CHARS = 100
_CHUNK = re.compile(" +[^ ]*")


@lru_cache(maxsize=2)
def prefix_counter(model_path: str) -> Callable[[str], np.ndarray]:
    """A function that gives the token counts of a text's starts, one for each character.

    The model writes a space as a word mark, and no piece has a mark after another character,
    so merges never reach across the start of a run of spaces, and the counts of chunks add up.
    Within a chunk, the tokens of a start are those of a shorter start and one last token. It is
    the one that stays apart from the token before it when both are merged together, so each
    start takes a look at the few pieces that end there.
    """
    import ahocorasick
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not special(i)}
    if any("▁" in p.lstrip("▁") for p in scores):
        raise ValueError(f"{model_path}: pieces cross spaces, so prefixes are not additive")

    def merged(text: str) -> list[str]:
        parts = list(text)
        while True:
            best = max(((scores[pair], -i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    pieces = [p for p in scores if merged(p) == [p]]
    many = len(pieces)
    ending = ahocorasick.Automaton()
    for i, piece in enumerate(pieces):
        ending.add_word(piece, (len(piece), i))
    ending.make_automaton()
    apart: dict[int, bool] = {}
    memo: dict[str, bytes] = {}

    def starts(chunk: str) -> bytes:
        marked = "▁" + chunk.replace(" ", "▁")
        # Tokens of each start, and the number of its last piece; nothing merges with -1.
        counts, last, done = [0], [-1], 0
        # The pieces that end at a character come longest first; the first that fits is its last token.
        for end, (size, piece) in ending.iter(marked):
            if end < done:
                continue
            while done < end:
                # A character without a piece becomes one token for each of its bytes.
                counts.append(counts[done] + len(marked[done].encode()))
                last.append(-1)
                done += 1
            start = end + 1 - size
            before = last[start]
            if before >= 0:
                pair = before * many + piece
                if pair not in apart:
                    apart[pair] = merged(pieces[before] + pieces[piece]) == [pieces[before], pieces[piece]]
                if not apart[pair]:
                    continue
            counts.append(counts[start] + 1)
            last.append(piece)
            done += 1
        for char in marked[done:]:
            counts.append(counts[-1] + len(char.encode()))
        return array("i", counts[1:]).tobytes()

    def count(text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, "i4")
        text = text.replace("▁", " ")
        chunks = text.split(" ")
        if "" in chunks:
            # Every chunk is counted with a mark before it, which stands for its first space.
            chunks = [c[1:] for c in _CHUNK.findall(" " + text)]
        for known in (memo, apart):
            if len(known) > MEMO_SIZE:
                for old in list(islice(known, MEMO_SIZE // 2)):
                    del known[old]
        parts = list(map(memo.get, chunks))
        for i, part in enumerate(parts):
            if part is None:
                parts[i] = memo.get(chunks[i]) or starts(chunks[i])
                if len(chunks[i]) <= MEMO_CHARS:
                    memo[chunks[i]] = parts[i]
        counts, sizes = np.frombuffer(b"".join(parts), "i4"), np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        own = counts[np.cumsum(sizes) - 1]
        return (counts + np.repeat(np.cumsum(own, dtype="i4") - own, sizes))[1:]

    return count


def token_counts(docs: DataFrame, model_path: str, with_prefixes: bool = False, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, one row per input row.

    Returns (id, n_bytes, n_tokens). ``with_prefixes`` adds ``prefix_chars`` and
    ``prefix_tokens``: the length of each start of the text, and its exact token count;
    truncation and budget questions are then array look-ups (see text_within). Null and empty
    texts have no bytes, tokens or prefixes; repeated rows stay.
    """
    schema = "id long, n_bytes long, n_tokens long" + ", prefix_chars array<int>, prefix_tokens array<int>" * with_prefixes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = prefix_counter(model_path)
        for whole in batches:
            for batch in text_slices(whole, "text"):
                sizes, tokens, chars, marks = [], [], [], []
                for text in batch.column("text").to_pylist():
                    text = text or ""
                    sums = count(text)
                    sizes.append(len(text.encode()))
                    tokens.append(int(sums[-1]) if len(sums) else 0)
                    if with_prefixes:
                        marks.append(sums)
                        chars.append(np.arange(1, len(text) + 1, dtype="i4"))
                columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())]
                names = ["id", "n_bytes", "n_tokens"]
                if with_prefixes:
                    columns += [pa.array(chars, pa.list_(pa.int32())), pa.array(marks, pa.list_(pa.int32()))]
                    names += ["prefix_chars", "prefix_tokens"]
                yield pa.RecordBatch.from_arrays(columns, names)

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def text_within(text: Column, prefix_chars: Column, prefix_tokens: Column, budget: int) -> Column:
    """The longest start of a text that has at most ``budget`` tokens.

    A longer start can have fewer tokens than a shorter one, so the last that fits counts.
    """
    fitting = F.filter(prefix_chars, lambda end, i: F.get(prefix_tokens, i) <= budget)
    return F.substring(text, F.lit(1), F.coalesce(F.array_max(fitting), F.lit(0)))
