"""Each pipeline stage on a few made-up rows: null and repeated ids, clashing names, no rows."""

import random

import pytest

import corpus_pipeline as pipeline

DRAW = random.Random(8)
WORDS = ["".join(DRAW.choices("abcdefghijklmnop", k=DRAW.randint(2, 9))) for _ in range(2000)]


def prose(n):
    return " ".join(DRAW.choices(WORDS, k=n))


@pytest.fixture()
def table(spark, scratch):
    def write(rows):
        """A stored table with columns named like those that the operators add."""
        schema = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, place long"
        data = [(i, t, "en", "s", len(t or ""), "own score", "own", k) for k, (i, t) in enumerate(rows)]
        path = f"{scratch}/{len(rows)}-{DRAW.random()}"
        spark.createDataFrame(data, schema).repartition(3).write.parquet(path)
        return spark.read.parquet(path)
    return write


def places(docs, given):
    rows = docs.collect()
    assert docs.columns == given.columns and all((r.score, r.kept) == ("own score", "own") for r in rows)
    return sorted(r.place for r in rows)


def test_known_language(spark, table):
    given = table([(1, prose(80)), (1, prose(80)), (None, prose(80)), (2, None), (3, "123 !"), (4, "")])
    assert places(pipeline.known_language(spark, given, ""), given) == [0, 1, 2]


def test_one_of_each_group(spark, table):
    a, b = prose(120), prose(120)
    near = a.replace(a.split()[60], "changed", 1)
    given = table([(5, a), (None, a), (3, near), (7, b), (7, prose(90)), (None, prose(90)), (9, None), (9, "")])
    assert places(pipeline.one_of_each_group(spark, given, ""), given) == [2, 3, 4, 5, 6, 7]


def test_without_repeated_passages(spark, table):
    shared, own = prose(51), prose(70)
    given = table([(1, f"{own} {shared}"), (None, f"{shared} {prose(70)}"), (2, shared), (3, prose(60)), (4, None)])
    out = pipeline.without_repeated_passages(spark, given, "")
    assert places(out, given) == [0, 1, 3, 4]
    rows = {r.place: r for r in out.collect()}
    assert rows[0].text.strip() == own and rows[0].n_chars == len(rows[0].text)


def test_without_benchmarks(spark, table, scratch):
    item = prose(30)
    spark.createDataFrame([("q", item), (None, item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    given = table([(1, prose(50)), (1, f"{prose(50)} {item}"), (None, item), (None, prose(50)), (2, None)])
    assert places(pipeline.without_benchmarks(spark, given, scratch), given) == [0, 3, 4]


def test_packed_and_empty_tables(spark, table, scratch):
    given = table([(1, prose(900)), (2, None), (None, "short"), (2, "short")])
    pieces = pipeline.packed(spark, given, "").collect()
    assert all(r.length <= 1024 for r in pieces) and {r.doc_id for r in pieces} == {1, 2, None}
    nothing = given.where("false")
    spark.createDataFrame([("q", prose(30))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in pipeline.STAGES:
        assert stage(spark, nothing, scratch).count() == 0
