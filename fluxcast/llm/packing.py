"""Pack tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxcast.llm.frames import stored, text_slices

#: Items that one task packs at a time.
GROUP_ITEMS = 50_000
#: The pre-tokenisation rule of byte-level BPE models.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint>"


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> Callable[[str], np.ndarray]:
    """An encoder with the ids that the tokenizers library gives for a byte-level BPE file.

    Where the file's ids follow its merge order, ranks alone decide the merges, and the same
    ids come several times faster from tiktoken; any other file goes through tokenizers.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    vocab, merges = model["vocab"], model["merges"]
    names = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in merges]
    ordered = len(vocab) == 256 + len(names) and all(vocab.get(n) == 256 + i for i, n in enumerate(names))
    plain = (split.get("type"), split.get("add_prefix_space"), split.get("use_regex"), spec.get("normalizer"),
             model.get("ignore_merges", False)) == ("ByteLevel", False, True, None, False)
    added = spec.get("added_tokens", [])
    if ordered and plain and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        import tiktoken

        # Byte-level files write printable bytes as themselves and the others as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        encoding = tiktoken.Encoding(
            path, pat_str=_SPLIT, mergeable_ranks={bytes(byte_of[c] for c in t): i for t, i in vocab.items()},
            special_tokens={t["content"]: t["id"] for t in added})
        return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise each text, end it with ``end_id`` and cut it into pieces of at most ``length``.

    Only documents above ``length`` are cut; their first piece takes the remainder. Returns
    (doc_id, piece, start, length, ids_crc32) without the ids, which any reader can rebuild.
    Null and empty texts give one piece with the end token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(tokenizer_path)
        for whole in batches:
            for batch in text_slices(whole, "text"):
                rows = []
                for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                    ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(ids) % length or length, len(ids), length), len(ids)]
                    rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item: largest first, into the fullest bin that still has room."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, bins = 0, 0
    out = np.empty(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = open_rooms >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, chosen, bins = capacity, bins, bins + 1
        left -= size
        out[item] = chosen
        if left:
            room[left].append(chosen)
            open_rooms |= 1 << left
    return out


def _merge(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        fill = table.column("fill").to_numpy()
        held = table.column("pieces").combine_chunks()
        held = held.combine_chunks() if isinstance(held, pa.ChunkedArray) else held
        chosen = best_fit(fill, capacity)
        order = np.argsort(chosen, kind="stable")
        sizes = np.diff(held.offsets.to_numpy())
        per_bin = np.bincount(chosen, weights=sizes).astype("i4")
        offsets = np.concatenate(([0], np.cumsum(per_bin))).astype("i4")
        return pa.table({"fill": pa.array(np.bincount(chosen, weights=fill).astype("i8")),
                         "pieces": pa.ListArray.from_arrays(pa.array(offsets), held.take(pa.array(order)).flatten())})

    return run


def pack(pieces: DataFrame, capacity: int = 2048, spare: int = 8) -> DataFrame:
    """Place pieces in as few sequences of at most ``capacity`` tokens as best fit finds.

    Pieces are dealt at random to groups of bounded size, and each group packs its own. Bins
    with at most ``spare`` free tokens are done. Any two bins up to half full fit together, so each group leaves at
    most one such bin. These become items of the next round, with as many of the emptiest other bins, as no more of them
    can be filled up; rounds go on until one group holds all that is left. Every round works in bounded tasks.

    Adds ``sequence_id`` and ``offset`` to each piece. No pieces give no rows.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    items = pieces.select(F.col("length").alias("fill"), F.array(F.struct(*names)).alias("pieces"))
    done = [items.where(f"fill >= {capacity - spare}")]
    items, count = items.where(f"fill < {capacity - spare}"), pieces.where(f"length < {capacity - spare}").count()
    while count:
        groups = -(-count // GROUP_ITEMS)
        dealt = items.withColumn("part", F.pmod(F.xxhash64("pieces", "fill"), F.lit(groups)))
        bins = stored(dealt.groupBy("part").applyInArrow(_merge(capacity), f"fill long, pieces array<{_PIECE}>"), "bins")
        done.append(bins.where(f"fill >= {capacity - spare}"))
        items = bins.where(f"fill < {capacity - spare}")
        half, few = capacity // 2, items.where(f"fill <= {capacity // 2}").count()
        if groups == 1 or not few:
            done.append(items)
            break
        # The least fill up to which ``few`` fuller bins are found, and what share of the bins with that fill it takes.
        limit, every, found = capacity, 1, 0
        for fill, number in items.where(f"fill > {half}").groupBy("fill").count().orderBy("fill").collect():
            if found + number >= few:
                limit, every = fill, max(1, number // (few - found))
                break
            found += number
        wanted = (F.col("fill") <= half) | (F.col("fill") < limit) | (
            (F.col("fill") == limit) & (F.pmod(F.xxhash64("pieces"), F.lit(every)) == 0))
        done.append(items.where(~wanted))
        items = items.where(wanted)
        count = items.count()
    sequences = reduce(DataFrame.union, done).withColumn("sequence_id", F.monotonically_increasing_id())
    ends = F.aggregate("pieces", F.array(F.lit(0).cast("long")),
                       lambda sums, p: F.array_append(sums, F.element_at(sums, -1) + p["length"]))
    placed = sequences.select("sequence_id", "pieces", ends.alias("ends")).select(
        "sequence_id", F.explode(F.arrays_zip("pieces", F.slice("ends", F.lit(1), F.size("pieces")).alias("offset"))).alias("p"))
    return placed.select(*[F.col(f"p.pieces.{n}").alias(n) for n in names], "sequence_id", F.col("p.offset").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise and pack a corpus; one row per piece with its sequence and place."""
    return pack(stored(token_pieces(docs, tokenizer_path, length, end_id, id_col, text_col), "pieces"), length)
