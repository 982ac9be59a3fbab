"""Each corpus operator against a plain version of itself on small odd rows."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fluxcast.llm import jaccard, mixing, packing, pii, pivots, quality, repeats, rules, tokens, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def test_mix_reaches_targets_and_repeats(spark, odd_docs, no_docs):
    mix = mixing.mix_sources(odd_docs, mixing.word_count(F.col("text")))
    rows = mix.collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix_sources(odd_docs, mixing.word_count(F.col("text"))).collect()))
    assert len(rows) == odd_docs.count()
    assert Counter(r["size"] for r in rows) == Counter(len(words(r.text)) for r in odd_docs.collect())
    total = sum(r["size"] for r in rows)
    by_source = {r.source: r for r in rows}
    assert math.isclose(sum(r.target for r in by_source.values()), 1.5 * total)
    for source, first in by_source.items():
        assert first.target <= 2 * first.source_size
        assert abs(sum(r.taken for r in rows if r.source == source) - first.target) < 1
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken = mixing.take_words(odd_docs, mix)
    assert taken.columns == odd_docs.columns
    assert sum(len(words(r.text)) for r in taken.collect()) == sum(r.taken for r in rows)
    assert mixing.mix_sources(no_docs, mixing.word_count(F.col("text"))).isEmpty()


def test_targets_reshare_what_is_over(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 1000, 1), ("c", 100, 1), (None, 100, 1)], "source string, source_size long, n_docs long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, [3, 1, 2], 1.5, 2.0).collect()}
    assert got == {"a": 20.0, "c": 200.0, None: 200.0, "b": 1395.0}


def test_rule_counts(spark, odd_docs, no_docs):
    def plain(text):
        own, lines = words(text), [x for x in (text or "").split("\n") if WORD.search(x)]
        seen = Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
        covered = {i + k for i in range(len(own) - 4) if seen[tuple(own[i:i + 5])] > 1 for k in range(5)}
        return len(own), sum(map(len, own)), sum(map((text or "").count, rules.SYMBOLS)), len(lines) - len(set(lines)), len(covered)

    got = rules.rule_statistics(odd_docs).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == Counter(plain(r.text) for r in odd_docs.collect())
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert rules.apply_rules(no_docs, labels).isEmpty()


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.01), (3, 1000, 0.01), (40, 5000, 0.01), (2, 100, 0.05)]
    for k, n, p in cases:
        exact = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1)) if k < n * p else 1.0
        got = spark.range(1).select(rules.binomial_at_most(F.lit(float(k)), F.lit(float(n)), p)).first()[0]
        assert math.isclose(got, exact, rel_tol=1e-7)


def test_rules_reject_junk_and_few_good_texts(spark):
    # Good texts and texts full of symbols, made up for the test.
    good = [(i, " ".join(f"w{(i * 7 + k * k) % 997}" for k in range(40)), "en") for i in range(900)]
    junk = [(1000 + i, " ".join(f"w{(i + k * k) % 997}$$$" for k in range(40)), "en") for i in range(50)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _, _ in good + junk], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in rules.apply_rules(docs, labels).collect()}
    assert not any(kept[i] for i, _, _ in junk)
    assert sum(not kept[i] for i, _, _ in good) <= 0.05 * len(good)


def test_certified_cutoffs_keep_the_limit(spark):
    # Each stratum is one draw of 400 good and 60 bad texts. A good text exceeds any cutoff with a known chance, so the
    # true share that the certified cutoffs reject is known, and may exceed the limit in few draws only.
    random, strata, names = np.random.default_rng(5), 150, list(rules.CUTOFFS)
    rows = []
    for stratum in range(strata):
        for i in range(460):
            values = random.random(len(names)) ** (40 if i < 400 else 0.5)
            rows.append((stratum * 1000 + i, f"s{stratum}" if stratum else None, int(random.integers(1 << 62)), int(i < 400), *values.tolist()))
    table = spark.createDataFrame(rows, "id long, stratum string, text_hash long, label int, " + ", ".join(f"{n} double" for n in names))
    found = rules.certified_cutoffs(table.drop("label"), table.select("id", "label"), 0.05, 0.1 * strata).collect()
    kept = lambda row: math.prod(min(1.0, row[f"max_{n}"]) ** (1 / 40) if row[f"max_{n}"] is not None else 1.0 for n in names)
    assert len(found) > 0.9 * strata and None in {r.stratum for r in found}
    assert sum(1 - kept(r) > 0.05 for r in found) <= 0.1 * strata + 3 * math.sqrt(0.09 * strata)


def test_copies_are_one_piece_of_evidence(spark):
    values = ", ".join(f"{n} double" for n in rules.CUTOFFS)
    good = [(i, "en", i % 40, *[0.0] * 5) for i in range(1000)]
    bad = [(2000 + i, "en", 100 + i, *[3.0] * 5) for i in range(20)]
    stats = spark.createDataFrame(good + bad, f"id long, stratum string, text_hash long, {values}")
    labels = spark.createDataFrame([(r[0], int(r[0] < 2000)) for r in good + bad], "id long, label int")
    assert rules.certified_cutoffs(stats, labels).isEmpty()
    apart = stats.withColumn("text_hash", F.col("id"))
    assert rules.certified_cutoffs(apart, labels).first()["max_symbols_per_word"] == 2.5


def test_vector_links_match_brute_force(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(60, 16))
    rows = [(int(i), (centres[i % 60] + random.normal(size=16) * random.choice([0.05, 0.2, 1.0])).tolist(), int(i % 3)) for i in range(900)]
    rows += [(900, rows[0][1], 0), (901, None, 1), (902, [0.0] * 16, 1), (903, [math.nan] * 16, 1), (904, rows[1][1], None), (905, [None] * 16, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in pivots.near_duplicates(table).collect()}
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in range(901, 906))
    unit = np.array([r[1] for r in rows[:901]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:901]])
    true = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(true, False)
    found = sum(got[i].n_links for i in range(901))
    assert 0.9 * true.sum() <= found <= true.sum()
    assert all(got[i].n_links <= true[i].sum() for i in range(901))
    assert pivots.near_duplicates(table.limit(0)).isEmpty()


def test_near_copies_of_one_vector_all_link(spark):
    random = np.random.default_rng(3)
    centre, noise = random.normal(size=64), random.normal(size=(4000, 64))
    vectors = centre / np.linalg.norm(centre) + 0.24 * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    # A second group with shorter vectors under the same label.
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(5000 + i, [1.0, i / 1000], 1) for i in range(20)]
    got = {r.vec_id: r for r in pivots.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.93).sum() - len(unit)
    assert 0.98 * true <= sum(got[i].n_links for i in range(4000)) <= true
    assert {got[i].component_id for i in range(4000)} == {0}
    assert all((got[5000 + i].n_links, got[5000 + i].component_id) == (19, 5000) for i in range(20))


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_plain_identifiers_match_the_patterns():
    # Identifiers made up for the test.
    texts = ["a@b.c@d.e", "mail x.y@z-1.example.com, 10.0.0.256 10.0.0.1.2.3.4.5", "4111 1111 1111 1111 and 4111-1111-1111-1112",
             "+1 (269) 555-3296 4524132264652876", "@@a@b", "+1 2", "1.2.3.4" * 3, "5" * 5000, "a" * 5000 + "@", ""]
    for text in texts:
        for kind, name in enumerate(pii.KINDS):
            expected = []
            for m in re.finditer(PATTERNS[name], text):
                digits = re.sub("[^0-9]", "", m[0])
                if (name == "email" or name == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                        or name == "card" and 12 <= len(digits) <= 19 and pii._luhn(digits) or name == "phone" and 9 <= len(digits) <= 15):
                    expected.append(m.span())
            assert [(s, e) for s, k, e in pii.plain_spans(text) if k == kind] == expected, (text[:40], name)


@pytest.mark.parametrize("text,expected", [
    # Disguised identifiers made up for the test.
    ("mail john (at) example (dot) com now", ["john (at) example (dot) com"]), ("see ѕаm@ехample.com", ["ѕаm@ехample.com"]),
    ("look at the dot on it", []), ("ip 10 dot 0 dot 0 dot 1", ["10 dot 0 dot 0 dot 1"]),
    ("call plus one five five five oh one two three four five six", ["plus one five five five oh one two three four five six"])])
def test_disguised_identifiers_map_back(text, expected):
    assert [text[s:e] for s, _, e in pii.disguised_spans(text)] == expected


@pytest.mark.parametrize("left,right", ["()", "[]", "{}", "<>"])
@pytest.mark.parametrize("space", ["", " "])
def test_bracketed_signs_need_no_other_words(left, right, space):
    # Disguised addresses made up for the test.
    inside = lambda sign: f"{left}{space}{sign}{space}{right}"
    for text in (f"anna {inside('at')} example.com", f"anna {inside('@')} example.com", f"anna at example {inside('.')} com",
                 f"anna {inside('at')} example {inside('dot')} com"):
        assert pii.mask_text(f"to {text}, please") == "to [EMAIL], please", text
    assert pii.mask_text("host 10{0}0{0}0{0}1".format(f" {inside('.')} ")) == "host [IP]"


@pytest.mark.parametrize("text,expected", [
    # Identifiers with several disguises at once or short spelled runs, made up for the test.
    ("ping one two seven dot zero dot zero dot one now", "ping [IP] now"), ("ip 10.zero.zero.1", "ip [IP]"),
    ("john (at) ехample (dot) com", "[EMAIL]"), ("john (аt) example (dоt) com", "[EMAIL]"), ("ann at two dot com", "[EMAIL]"),
    ("card 4111 one one one one 1111 one one one one.", "card [CARD]."), ("call +1 555 one two three 4567", "call [PHONE]"),
    ("call plus 1 five five five 123 4567", "call [PHONE]"), ("one or two of the four, oh my, plus 3", None), ("fıve two three four ſix", None)])
def test_combined_disguises_are_masked(text, expected):
    assert pii.mask_text(text) == (expected or text)


def test_masking_keeps_other_columns(spark, odd_docs, no_docs):
    assert pii.mask_pii(odd_docs).schema == odd_docs.schema
    assert pii.mask_pii(odd_docs).exceptAll(odd_docs).isEmpty()
    assert pii.find_pii(odd_docs).count() == odd_docs.count() and pii.find_pii(no_docs).isEmpty()


def test_repeats_match_brute_force(spark, odd_docs, no_docs):
    rows = sorted({(r.doc_id if r.doc_id is not None else math.inf, r.text or "") for r in odd_docs.collect()})
    seen, expected = set(), {}
    for doc_id, text in rows:
        own = words(text)
        gone = set()
        for i in range(len(own) - 19):
            if (window := tuple(own[i:i + 20])) in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        expected[doc_id] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    got = repeats.remove_repeats(odd_docs).collect()
    assert len(got) == odd_docs.count()
    for r in got:
        assert (r.n_words, r.n_removed, r.kept_text) == expected[math.inf if r.doc_id is None else r.doc_id]
    assert repeats.remove_repeats(no_docs).isEmpty()


def test_packing_fills_sequences_without_gaps(spark, odd_docs, no_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack_documents(odd_docs, path).collect()
    places = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 2048
    sums = Counter((r.start, r.length, r.ids_crc32) for r in got)
    expected = Counter()
    for r in odd_docs.collect():
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048), len(ids)]
        expected.update((a, b - a, zlib.crc32(ids[a:b])) for a, b in zip(cuts, cuts[1:]))
    assert sums == expected
    assert packing.pack_documents(no_docs, path).isEmpty()


def test_best_fit_never_overfills():
    sizes = np.random.default_rng(2).integers(1, 2000, 3000)
    fill = np.bincount(packing.best_fit(sizes, 2048), weights=sizes)
    assert fill.max() <= 2048 and len(fill) <= 1.1 * sizes.sum() / 2048 + 1


def _labelled(spark, mark):
    # Labelled texts made up for the test.
    rows = [(i, " ".join(f"w{(i * 31 + k * k) % 499}" for k in range(60)) + (mark if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_quality_score_on_held_out_rows(spark, odd_docs, no_docs):
    table = _labelled(spark, " $$$ !!! ***" * 8)
    scored = quality.score_quality(table, table.select("doc_id", "label"), F.col("id") % 3 != 0).collect()
    held = [r for r in scored if r.doc_id % 3 == 0]
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in held) and all(0 <= r.score <= 1 for r in scored)
    none = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in quality.score_quality(odd_docs, none, F.lit(True)).collect()} == {0.5}
    assert quality.score_quality(no_docs, none, F.lit(True)).isEmpty()


def test_toxic_words_are_found_and_marked(spark, odd_docs, no_docs):
    table = _labelled(spark, " you grumblefig, ")
    scored = toxicity.detect_toxicity(table, table.select("doc_id", "label"), F.col("id") % 3 != 0).collect()
    texts = {r.doc_id: r.text for r in table.collect()}
    for r in scored:
        assert (r.score >= 0.5) == (r.doc_id % 4 == 0)
        assert all("grumblefig" in texts[r.doc_id][s.start:s.end] or "you" in texts[r.doc_id][s.start:s.end] for s in r.spans)
    none = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in toxicity.detect_toxicity(odd_docs, none, F.lit(True)).collect()} == {0.0}
    assert toxicity.detect_toxicity(no_docs, none, F.lit(True)).isEmpty()


def test_token_counts_and_prefixes(spark, odd_docs, no_docs, tokenizer_dir):
    import sentencepiece

    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    counted = tokens.token_counts(odd_docs, path, with_prefixes=True)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for r in counted.collect():
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text))), text[:40]
        for end, count in list(zip(r.prefix_chars, r.prefix_tokens))[:50]:
            assert len(model.encode(text[:end])) == count
    cut = counted.join(odd_docs.select("doc_id", "text"), "doc_id").select(
        tokens.text_within(F.col("text"), F.col("prefix_chars"), F.col("prefix_tokens"), 7).alias("t"))
    assert all(len(model.encode(r.t or "")) <= 7 for r in cut.collect())
    assert tokens.token_counts(no_docs, path).isEmpty()


def test_texts_without_spaces_are_cut_where_the_budget_ends(spark, tokenizer_dir):
    import sentencepiece

    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    size = lambda text, model=sentencepiece.SentencePieceProcessor(model_file=path): len(model.encode(text))
    # Texts made up for the test.
    texts = ["東京都に住んでいます。日本語の文章には空白がありません", "first\nsecond\tthird\nfourth\nfifth" * 3, "aGVsbG8gd29ybGQsIHRoaXMgaXMgYmFzZTY0" * 3,
             "a" + " " * 40 + "indented    internationalization 𓀀𓀀"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = tokens.token_counts(docs, path, with_prefixes=True).join(docs, "doc_id")
    for r in counted.withColumn("cut", tokens.text_within(F.col("text"), F.col("prefix_chars"), F.col("prefix_tokens"), 9)).collect():
        exact = [size(r.text[:end]) for end in range(1, len(r.text) + 1)]
        assert r.prefix_tokens == exact and r.n_tokens == exact[-1]
        assert r.cut == r.text[:max(end for end, n in enumerate(exact, 1) if n <= 9)]


def test_jaccard_components_match_brute_force(spark, odd_docs, no_docs):
    sets = {}
    for r in odd_docs.collect():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    parent = {i: i for i in sets if i is not None}
    for _ in parent:
        for a in parent:
            for b in parent:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    for r in jaccard.jaccard_components(odd_docs).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), parent.get(r.doc_id))
    assert jaccard.jaccard_components(no_docs).isEmpty()


def test_signature_tree_loses_no_similar_pair():
    random = np.random.default_rng(4)
    base = [random.integers(0, 2 ** 63, n).astype(np.uint64) for n in random.integers(20, 400, 80)]
    sets = [np.unique(np.concatenate([b[: int(len(b) * f)], random.integers(0, 2 ** 63, 5).astype(np.uint64)])) for b in base for f in (1.0, 0.95, 0.85)]
    i, j, _ = jaccard.possible_pairs(np.array(list(map(len, sets))), np.stack(list(map(jaccard.bitmap, sets))), 80)
    found = set(map(frozenset, zip(i.tolist(), j.tolist())))
    for a in range(len(sets)):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            assert 100 * common < 80 * (len(sets[a]) + len(sets[b]) - common) or frozenset((a, b)) in found
