"""Benchmark passages, periodic stretches and conversation trees against plain versions on small odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fluxcast.llm import benchmarks, periodic, tries
from fluxcast.llm.words import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def item_words(text):
    return ITEM_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def benchmark(spark):
    # Items made up for the test: short ones, one without words, nulls, repeats, and one that shares windows with another.
    long = " ".join(f"word{i}" for i in range(20, 45))
    rows = [(1, long, 0), (2, "Two, WORDS!", 0), (3, "?!", 0), (4, None, 0), (None, "of text", 0), (2, "Two, WORDS!", 0), (10, f"other {long}", 0)]
    return spark.createDataFrame(rows, "item_id long, text string, doc_id long")


@pytest.mark.parametrize("part_bytes", [1 << 20, 100])
def test_benchmark_words_match_plain_search(spark, odd_docs, no_docs, benchmark, part_bytes):
    windows = {}
    for r in benchmark.collect():
        own = item_words(r.text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(r.item_id)

    def plain(text):
        own, hit, items = item_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i:i + size])):
                    hit |= set(range(i, i + size))
                    items |= found
        return len(own), len(hit), sorted(str(i) for i in items - {None})

    got = benchmarks.find_contamination(odd_docs, benchmark, part_bytes=part_bytes)
    assert sorted(repr((r.doc_id, (r.n_words, r.n_hit, r["items"]))) for r in got.collect()) == sorted(
        repr((r.doc_id, plain(r.text))) for r in odd_docs.collect())
    assert benchmarks.find_contamination(no_docs, benchmark, part_bytes=part_bytes).isEmpty()
    assert benchmarks.find_contamination(odd_docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_benchmark_words_are_cut_out(spark, benchmark):
    docs = spark.createDataFrame([(1, "He said two words, twice: two words.", 5), (2, "clean\ttext", 6), (3, None, 7)], "doc_id long, text string, __hits int")
    cut = {r.doc_id: (r.text, r["__hits"]) for r in benchmarks.remove_contamination(docs, benchmark).collect()}
    assert cut == {1: ("He said , twice: .", 5), 2: ("clean\ttext", 6), 3: (None, 7)}
    assert {r.doc_id for r in benchmarks.remove_contamination(docs, benchmark, whole_documents=True).collect()} == {2, 3}


def plain_runs(words):
    out = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                out.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e, q) for (s, e), q in out.items())


def test_periodic_runs_match_plain_search():
    draw = random.Random(3)
    for _ in range(200):
        texts = []
        for _ in range(draw.randint(1, 6)):
            words = []
            for _ in range(draw.randint(0, 5)):
                unit = [draw.choice("abcdefgh"[:draw.choice([1, 2, 8])]) for _ in range(draw.randint(1, 12))]
                words += (unit * draw.randint(1, 9))[draw.randint(0, 1):]
            texts.append(words)
        texts.append(texts[0])
        hashes, counts = word_hashes([" ".join(t).encode() for t in texts])
        starts = np.cumsum(counts) - counts
        want = [(s + at, e + at, q) for t, at in zip(texts, starts.tolist()) for s, e, q in plain_runs(t)]
        assert [tuple(r) for r in periodic.periodic_runs(hashes, counts).T.tolist()] == want


def test_periodic_texts_collapse(odd_docs, no_docs):
    def plain(text):
        words = WORD.findall(text or "")
        runs = plain_runs(words) if len(words) < 5_000 else [(0, len(words), 1)]
        dropped = {i for s, e, q in runs for i in range(s + q, e)}
        return [(s, e - s, q) for s, e, q in runs], " ".join(w for i, w in enumerate(words) if i not in dropped)

    got = periodic.find_periodic_runs(odd_docs, with_text=True).collect()
    assert sorted(repr((r.doc_id, ([tuple(x) for x in r.runs], r.collapsed_text))) for r in got) == sorted(
        repr((r.doc_id, plain(r.text))) for r in odd_docs.collect())
    assert all(r.collapsed_sha256 == hashlib.sha256(r.collapsed_text.encode()).hexdigest() for r in got)
    assert periodic.find_periodic_runs(no_docs).isEmpty()


def plain_tree(turns, ids):
    filled = lambda v: v or ""
    convs = {c: [] for c in ids if c is not None}
    for c, _, role, text in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        convs[c].append((filled(role), filled(text)))
    members = {}
    for c, own in convs.items():
        for d in range(len(own) + 1):
            members.setdefault(tuple(own[:d]), []).append(c)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[n] for n in members if n and n[:-1] == node]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        ending = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                     sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below), hashlib.sha256(ending.encode()).hexdigest())
    return sorted(map(repr, out.values()))


@pytest.fixture
def many_small_tasks(spark):
    """Settings that cut even small tables into several tasks and batches."""
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "5",
               "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_conversation_tree_matches_plain_version(spark, many_small_tasks):
    # Chat turns made up for the test: shared beginnings, equal conversations, one long one, nulls, and ids without turns.
    draw = random.Random(8)
    rows = [(c, t, "user" if t % 2 else None, draw.choice(["hi", "", "so long", None])) for c in range(40) for t in range(draw.randint(1, 5))]
    rows += [(50, t, "user", f"turn {t % 7}") for t in range(60)] + [(51, t, "user", f"turn {t % 7}") for t in range(45)]
    rows += [(60, None, "user", "first"), (60, 1, "user", "second"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = [r[0] for r in rows] + [70, 71]
    listed = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    got = tries.conversation_trie(turns, listed, chunk_nodes=4, last_parts=10)
    assert sorted(repr(tuple(r)) for r in got.collect()) == plain_tree(rows, ids)
    assert tries.conversation_trie(turns.limit(0)).isEmpty()
