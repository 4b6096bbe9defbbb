"""Operators that read texts, against plain versions over a few rows."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wavemark.llm import decontamination, fingerprints, languages, near_duplicates, repeats, scoring


def _shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + n]) for k in range(max(len(words) - n, 0) + 1)} if words else set()


def test_near_duplicates_equal_all_pairs(docs, nothing):
    rows = [(r.doc_id, _shingles(r.text, 3)) for r in docs.collect() if r.doc_id is not None]
    group = {i: i for i, _ in rows}
    for _ in rows:
        for a, one in rows:
            for b, two in rows:
                if one and 100 * len(one & two) >= 90 * len(one | two):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(docs, n=3, percent=90)
    assert Counter(tuple(r) for r in got.where("doc_id IS NOT NULL").collect()) == Counter(
        (i, len(s), group[i]) for i, s in rows)
    assert got.count() == docs.count() and near_duplicates.near_duplicates(nothing).count() == 0


def test_largest_component_does_not_depend_on_the_order_of_rows(spark):
    rows = [(shingle, component) for shingle in range(5) for component in range(4)]
    found = [set(near_duplicates._largest_components(
        spark.createDataFrame(some, "shingle long, component long").coalesce(1)).collect()) for some in (rows, rows[::-1])]
    assert found[0] == found[1] == {(shingle, 3) for shingle in range(5)}


def test_repeated_strings_equal_a_full_scan(docs, nothing):
    length = 250
    rows = [(r.text or "").encode() for r in docs.collect()]
    seen = Counter(t[k:k + length] for t in rows for k in range(len(t) - length + 1))
    want = Counter()
    for text in rows:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                gone[k:k + length] = b"x" * length
        want[bytes(b for b, x in zip(text, gone) if not x)] += 1
    got = repeats.remove_repeats(docs, length)
    assert Counter(bytes(r.kept) for r in got.collect()) == want
    assert got.columns == ["doc_id", "lang", "score", "kept", "n_removed", "spans"]
    assert repeats.remove_repeats(nothing, length).count() == 0


def test_benchmark_windows_are_found_with_their_places(spark, nothing, monkeypatch):
    item = " ".join(f"w{k}" for k in range(20))
    text = "Éa, x " + item.replace(" ", ",  ").upper() + " w3 tail"
    docs = spark.createDataFrame([(1, text), (2, " ".join(f"w{k}" for k in range(12))), (3, None), (4, "Tiny item!")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("a", item), ("b", "tiny item"), ("c", None), ("d", item)],
                                  "item_id string, text string")
    for limit in (decontamination.AUTOMATON_BYTES, 40):  # in one automaton, and in parts
        monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", limit)
        got = {r.doc_id: r for r in decontamination.scan(docs, items).collect()}
        assert (got[1].n_words, got[1].n_hit, got[1].items) == (24, 20, ["a", "d"])
        span = got[1].spans[0]
        assert text.encode()[span.first_byte:span.last_byte].decode().lower().startswith("w0,") and len(got[1].spans) == 1
        assert [got[k].n_hit for k in (2, 3, 4)] == [0, 0, 2]
    assert decontamination.scan(nothing, items).count() == 0


def test_fingerprints_tell_edits_from_other_texts(docs, nothing):
    rows = fingerprints.compare_with_edits(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == docs.count() and all(r.n_chars == len(texts[r.doc_id]) for r in rows)
    prints = {}
    for r in rows:
        assert prints.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    long = [r for r in rows if r.n_chars > 300]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long])
    assert fingerprints.compare_with_edits(nothing).count() == 0


def test_languages_of_held_out_texts(spark, nothing):
    kinds = {"aa": "abcde", "bb": "vwxyz"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join("".join(rng.choice(list(kinds[k]), 5)) for _ in range(30)), k)
            for i, k in enumerate(["aa", "bb"] * 40)]
    model = languages.train(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    odd = [(100, None, None), (101, "123 !", None), (102, "語" * 50, None)]
    got = {r.doc_id: r for r in languages.identify(
        spark.createDataFrame(rows[60:] + odd, "doc_id long, text string, lang string"), model).collect()}
    assert all(got[i].lang_pred == k and not got[i].rejected for i, _, k in rows[60:])
    assert got[100].lang_pred == got[101].lang_pred == "und" and all(got[i].rejected for i in (100, 101, 102))
    assert languages.identify(nothing, languages.train(nothing)).count() == 0


def test_a_language_of_many_copies_is_learned(spark):
    rows = [(f"abc cab {'abcde'[k % 5] * (k % 20 + 1)}", "aa") for k in range(4000)]
    rows += [(f"xyz zyx {'vwxyz'[k % 5] * (k + 1)}", "bb") for k in range(20)]
    model = languages.train(spark.createDataFrame(rows, "text string, lang string"), most=40)
    assert set(model.languages) == {"aa", "bb"}
    assert list(model.predict(pa.array(["abc cab", "xyz zyx"])).lang_pred) == ["aa", "bb"]


def test_scores_of_words_and_bytes(docs, nothing):
    training = docs.where("doc_id % 2 = 0")
    counts = Counter()
    for r in training.collect():
        counts.update([*(r.text or "").encode().lower().split(), None])
    total, different = sum(counts.values()), len(counts)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in scoring.score(docs, training).collect():
        words = [*texts[r.doc_id].encode().lower().split(), None]
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (different + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score <= 0
    assert scoring.score(nothing, nothing).count() == 0


def test_byte_model_is_a_probability():
    codes, random = scoring.Codes.of(np.arange(256)), np.random.default_rng(0)
    every = np.arange(256, dtype=np.uint8)
    grams = scoring._grams(every, np.arange(257))
    keys = np.unique(scoring._keys(grams))
    counts = scoring.Decisions.of(codes, keys, random.integers(0, 1 << 40, len(keys)))
    model = scoring.ByteModel(codes, grams, counts.along(keys[scoring._dealt(keys, 3)[0]]), 3)
    assert math.isclose((10 ** model.log10(every, np.arange(257))).sum(), 1, rel_tol=1e-4)


def test_other_training_texts_do_not_blur_a_known_one(spark):
    random = np.random.default_rng(2)
    known = "".join(random.choice(list("0123456789"), 2000))
    others = ["".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 100_000)) for _ in range(20)]
    docs, few, many = (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
                       for texts in ([known], [known] * 20, [known] * 20 + others))
    alone, among = (scoring.score(docs, training).first().score for training in (few, many))
    assert among > 1.5 * alone


def test_lexicon_is_a_band_of_document_frequencies(spark):
    docs = spark.createDataFrame([(f"all {'half' if k % 2 else 'odd'} only{k}",) for k in range(10)], "text string")
    found = fingerprints.lexicon(docs, band=(0.5, 1.0))
    assert set(found) == set(fingerprints.terms(pa.array(["half odd"]))[1])
    assert docs.select(F.count("*")).first()[0] == 10


def test_parity_bits_never_overstate_how_much_two_sets_differ():
    random = np.random.default_rng(5)
    for size in (0, 1, 7, 60, 700):
        one = random.integers(0, 1 << 62, size).astype(np.uint64)
        two = np.concatenate([one[: size * 9 // 10], random.integers(0, 1 << 62, 3 * size).astype(np.uint64)])
        a, b = near_duplicates._parities(np.repeat([0, 1], [len(one), len(two)]), np.concatenate([one, two]),
                                         np.array([len(one), len(two)]))
        differ = len(set(one.tolist()) ^ set(two.tolist()))
        assert near_duplicates.least_difference(a, b) == near_duplicates.least_difference(b, a) <= differ
        assert near_duplicates.least_difference(a, a) == 0


def test_a_text_has_the_same_ngrams_behind_any_neighbour():
    alone = languages.ngram_counts(pa.array(["word"]))[0]
    for texts in (["word", "!next"], ["before", "word", " after"], ["", "word", ""], ["word", "", "x"]):
        assert (languages.ngram_counts(pa.array(texts))[texts.index("word")] == alone).all()


def test_blocks_bound_rows_as_well_as_bytes():
    from wavemark.llm.arrays import blocks

    batch = pa.record_batch([pa.array(["ab"] * 25 + ["c" * 50])], ["text"])
    assert [b.num_rows for b in blocks(iter([batch]), size=40, rows=10)] == [10, 10, 5, 1]


def test_nul_is_part_of_a_word(spark):
    docs = spark.createDataFrame([(1, "a\0b c d e"), (2, "a b c d e")], "doc_id long, text string")
    found = {r.doc_id: r.n_shingles for r in near_duplicates.near_duplicates(docs, n=3, percent=90).collect()}
    assert found == {1: 2, 2: 3}
    assert {r.doc_id: r.n_tokens for r in scoring.score(docs, docs).collect()} == {1: 5, 2: 6}


def test_benchmark_items_without_id_count(spark):
    text = "one two three"
    items = spark.createDataFrame([(None, text), ("b", text)], "item_id string, text string")
    row = decontamination.scan(spark.createDataFrame([(1, text)], "doc_id long, text string"), items).first()
    assert (row.n_hit, row.items) == (3, ["b", None])


def test_contamination_equals_a_search_of_every_window(spark):
    random = np.random.default_rng(4)

    def said(n):
        return " ".join(random.choice(["a", "B", "c1"], n))

    items = [(f"i{k}", said(n)) for k, n in enumerate((0, 3, 5, 6, 9, 14))]
    docs = [(k, said(n) + ", End") for k, n in enumerate(random.integers(0, 60, 40))]
    got = {r.doc_id: r for r in decontamination.scan(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string"), window=5).collect()}
    for i, text in docs:
        words, hit, found = text.lower().replace(",", "").split(), set(), set()
        for item, other in items:
            other = other.lower().split()
            windows = [other[k:k + 5] for k in range(max(1, len(other) - 4))] if other else []
            for w in windows:
                for at in range(len(words) - len(w) + 1):
                    if words[at:at + len(w)] == w:
                        hit.update(range(at, at + len(w)))
                        found.add(item)
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(words), len(hit), sorted(found))


def test_every_connection_among_many_near_copies_is_found(spark):
    random = np.random.default_rng(8)
    base, docs = [f"w{k}" for k in range(120)], []
    for doc in range(90):
        text = list(base)
        for at in random.choice(120, random.integers(1, 5), replace=False):
            text[at] = f"x{doc}y{at}"
        docs.append((doc, " ".join(text)))
    sets = [_shingles(text, 3) for _, text in docs]
    group = list(range(90))
    for a in range(90):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), n=3, percent=90)
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(group))
    assert 1 < len(set(group)) < 90
