"""Disguised addresses with any ending, packing across groups, and the stages of the pipeline on odd rows."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fluxcast.llm import mixing, packing, pii, repeats, toxicity


@pytest.mark.parametrize("address", [
    "anna (at) example (dot) se", "anna [at] mail.example.dk", "anna at example (dot) no", "anna {@} example {.} kr", "anna (at) example.co",
    "anna @ example [dot] xyz", "anna at example dot com", "anna <at> news dot example dot museum"])
def test_disguised_addresses_are_masked(address):
    # Addresses made up for the test.
    assert pii.mask_text(f"Write to {address} today") == "Write to [EMAIL] today"


@pytest.mark.parametrize("text", ["We met at noon dot", "Look at the dot on the map", "Dinner at eight (or nine). Then home", "see you at home. Bring a pen"])
def test_prose_about_dots_stays(text):
    assert pii.mask_text(text) == text


def test_underfull_sequences_of_different_groups_are_joined(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 8)
    sizes = np.random.default_rng(6).integers(1, 1200, 300).tolist() + [1025] * 40
    rows = [(i, 0, 0, n, 0) for i, n in enumerate(sizes)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    placed = packing.pack(pieces).collect()
    assert sorted(r.doc_id for r in placed) == list(range(len(rows)))
    fills = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fills.get(r.sequence_id, 0)
        fills[r.sequence_id] = r.offset + r.length
    assert max(fills.values()) <= 2048
    assert sum(f <= 1024 for f in fills.values()) <= 1


def test_mix_of_documents_with_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", "s", 9), (2, "d e", "t", 8)], "doc_id long, text string, source string, taken int")
    mix = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    taken = mixing.take_words(docs, mix)
    assert taken.columns == docs.columns and {r["taken"] for r in taken.collect()} <= {8, 9}


def test_pipeline_stages_on_odd_rows(spark, odd_docs, no_docs, tokenizer_dir, tmp_path):
    spark.createDataFrame([(3, 1, 0), (4, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for docs in (odd_docs, no_docs):
        docs.write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
        kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, str(tmp_path)).checkpoint()
            assert kept.columns == docs.columns
        packed = corpus_pipeline.run(spark, str(tmp_path))
        assert packed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()
        assert docs is odd_docs or packed.isEmpty()


def test_tag_chances_and_likelihoods_match_all_taggings():
    # Every way to tag a short text is scored and summed.
    random = np.random.default_rng(2)
    cases = [(1, [2, 4], [1, 0, 2]), (1, [1, 5, 3], [0, 2, 0, 0]), (0, [3], [2, 1]), (0, [], [4]), (1, [2, 4], [1, 0, 2])]
    settings = np.array([toxicity.ToxicityModel({}).parameters + random.normal(size=9) * size for size in (0, 0.5, 1)])
    expected = np.zeros(len(settings))
    for which, parameters in enumerate(settings):
        model = toxicity.ToxicityModel({}).with_parameters(parameters)
        for toxic, levels, gaps in cases:
            words = [w for level, gap in zip(levels, gaps) for w in [0] * gap + [level]] + [0] * gaps[-1]
            own = tuple(int(toxic and w > 0) for w in words)
            score = lambda tags: math.exp(sum(
                (model.emit[w] + (model.stay if before else model.enter)) if tag else (model.leave if before else 0.0)
                for w, tag, before in zip(words, tags, (0, *tags))))
            every = {tags: score(tags) for tags in itertools.product((0, 1), repeat=len(words))}
            whole = sum(every.values())
            expected[which] += math.log(every[own] / whole) / 4
            chances, _ = toxicity.marginals(model.chain(), levels, gaps)
            at = [i for i, w in enumerate(words) if w]
            assert np.allclose(chances, [sum(v for tags, v in every.items() if tags[i]) / whole for i in at])
        expected[which] -= 1e-3 * ((parameters - settings[0]) ** 2).sum()
    assert np.allclose(toxicity._Sequences(cases).likelihoods(settings), expected)


def test_hash_ranges_stay_small_in_large_corpora():
    for text_bytes in (0, 1, 10 ** 9, 10 ** 12, 10 ** 14):
        assert text_bytes / 2 ** repeats._range_bits(text_bytes, 8) <= repeats.RANGE_BYTES
    assert 2 ** repeats._range_bits(10, 200) >= 200


def test_repeats_do_not_depend_on_the_number_of_ranges(spark, odd_docs, monkeypatch):
    few = sorted(map(repr, repeats.remove_repeats(odd_docs).collect()))
    monkeypatch.setattr(repeats, "RANGE_BYTES", 500)
    assert sorted(map(repr, repeats.remove_repeats(odd_docs).collect())) == few
