"""Secrets found in made-up texts; every credential here is invented for the test."""

import hashlib
import re

import pytest

from wavemark.llm.jobs import document_secrets
from wavemark.llm.secrets import candidates, find_secrets, looks_random

HEX = "0123456789abcdef01234567"
KEY = "AKIA" + "Z9" * 8
RANDOM = "qX7vB2nM9kL4wR8tY1zC"


def test_candidates_of_each_kind():
    assert candidates(f"é password: 'hunter22' {KEY}") == [
        ("assign", 2, 21, "hunter22"), ("access", 23, 43, KEY)]
    assert candidates(f"API_KEY=\"{HEX}\"") == [("assign", 0, 33, HEX), ("hex", 9, 33, HEX)]
    assert candidates("token=short secret = 123456") == [("assign", 12, 27, "123456")]
    assert candidates("token: ab token:") == candidates("ſecret=123456") == []  # long s is no s
    assert candidates(f"{KEY[:-1]} {HEX[:-1]}") == []
    assert candidates(f"see {RANDOM}.") == [("random", 4, 24, RANDOM)]
    assert looks_random(RANDOM) and not looks_random("ThisIsALongName2WithWordsWords")


def test_values_of_several_owners_are_examples(spark):
    rows = [(1, "a", "r1", f"token={HEX}"), (2, "b", "r2", f"token={HEX} {RANDOM}"), (3, "b", "r3", f"x {RANDOM}"),
            (4, "a", "r1", f"secret=mine99 {RANDOM[::-1]}"), (5, "c", "r4", RANDOM[::-1]), (6, None, None, None),
            (None, "a", "r1", "secret=mine99"), (None, "a", "r1", "secret=mine99"), (7, "a", "r1", "")]
    docs = spark.createDataFrame(rows, "doc_id long, owner string, repo string, text string").repartition(3)
    docs = docs.selectExpr("*", "'old' AS secrets", "doc_id AS kind")
    got = {}
    for r in find_secrets(docs, "owner", "repo").collect():
        got.setdefault(r.doc_id, []).append([(s.kind, s.start, s.owners, s.repositories, s.live) for s in r.secrets])
    assert got == {
        1: [[("assign", 0, 2, 2, False), ("hex", 6, 2, 2, False)]],
        2: [[("assign", 0, 2, 2, False), ("hex", 6, 2, 2, False), ("random", 31, 1, 2, True)]],
        3: [[("random", 2, 1, 2, True)]], 4: [[("assign", 0, 1, 1, True)]], 5: [[]], 6: [[]], 7: [[]],
        None: [[("assign", 0, 1, 1, True)]] * 2}
    assert find_secrets(docs.limit(0), "owner", "repo").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_every_pattern_match_of_all_documents_is_listed(spark, data_dir, scale):
    patterns = {
        "assign": (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                              re.A), lambda m: len(m[2]) >= 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)}
    want = {}
    for r in spark.read.parquet(f"{data_dir}/{scale}/documents.parquet").collect():
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (p, ok)) in enumerate(patterns.items())
                 for m in p.finditer(r.text or "") if ok(m)]
        want[r.doc_id] = (*[sum(i == k for _, i, _ in spans) for k in range(3)],
                          hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest())
    got = {r.doc_id: r for r in document_secrets(spark, f"{data_dir}/{scale}").collect()}
    assert {i: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for i, r in got.items()} == want
    assert scale == "sf0.001" or sum(w[0] for w in want.values()) > 0  # the smallest tables hold none
