"""Periodic runs against a search of every start and period."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from wavemark.llm.periodic_runs import periodic_runs, word_runs


def by_hand(words, min_length, min_periods):
    found = set()
    for p in range(1, len(words) // min_periods + 1):
        start = 0
        while start < len(words) - p:
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            length = end - start + p
            if length >= max(min_length, min_periods * p):
                part = words[start:start + length]
                if all(any(a != b for a, b in zip(part, part[q:])) for q in range(1, p)):
                    found.add((start, length, p))
            start = end + 1
    return sorted(found)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=60), st.integers(2, 4), st.sampled_from([4, 6, 9, 12]))
def test_all_runs_over_two_words(words, min_periods, min_length):
    assert word_runs(words, min_length, min_periods) == by_hand(words, min_length, min_periods)


def test_runs_in_longer_texts():
    rng = random.Random(3)
    for _ in range(150):
        words = []
        while len(words) < 300:
            unit = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randrange(1, 25))]
            words += (unit * rng.randrange(1, 6))[:rng.randrange(5, 120)]
        assert word_runs(words, 24, 3) == by_hand(words, 24, 3)


def test_texts_with_defined_results(spark):
    # "\x00" and no-break spaces are parts of words
    texts = [None, "", " \n", "one two", "a\xa0b x\x00y \t" * 12, "go " * 30 + "stop", "é " * 23, "é " * 24]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert rows == {
        0: (0, [], ""), 1: (0, [], ""), 2: (0, [], ""), 3: (2, [], "one two"),
        4: (24, [(0, 24, 2)], "a\xa0b x\x00y"), 5: (31, [(0, 30, 1)], "go stop"),
        6: (23, [], " ".join("é" * 23)), 7: (24, [(0, 24, 1)], "é")}
