"""Upsert, append and per-key collapse on hand-made rows."""

from helpers import plan_text

from wavemark.operators.merge import append, collapse, settle_listed, settle_repeats, upsert


def test_upsert_overwrites_with_nulls_and_inserts(spark):
    target = spark.createDataFrame([(1, "x"), (2, "y")], "k long, v string")
    batch = spark.createDataFrame([(2, None), (3, "z")], "k long, v string")
    got = sorted(upsert(target, batch, "k").collect())
    assert [tuple(r) for r in got] == [(1, "x"), (2, None), (3, "z")]


def test_upsert_is_idempotent_and_keeps_keys_unique(spark):
    target = spark.createDataFrame([(k, f"v{k}") for k in range(10)], "k long, v string")
    batch = spark.createDataFrame([(k, f"n{k}") for k in range(5, 15)], "k long, v string")
    once = upsert(target, batch, "k")
    twice = upsert(once, batch, "k")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.select("k").distinct().count() == once.count() == 15


def test_upsert_keeps_target_columns_the_batch_lacks(spark):
    target = spark.createDataFrame([(1, "a", "n1"), (2, "b", "n2")], "k long, v string, note string")
    batch = spark.createDataFrame([("B", 2), ("C", 3)], "v string, k long")
    got = sorted(tuple(r) for r in upsert(target, batch, "k").collect())
    assert got == [(1, "a", "n1"), (2, "B", "n2"), (3, "C", None)]


def test_append_keeps_repeats(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    batch = spark.createDataFrame([(1, "a"), (1, "a")], "k long, v string")
    assert append(target, batch).count() == 3


def test_collapse_takes_the_row_with_greatest_positions(spark):
    rows = [(1, 2, 1, "s"), (2, 1, 2, "s"), (3, 3, 3, "s"), (2, 1, 1, "s"), (4, 1, 1, "s")]
    df = spark.createDataFrame(rows, "id long, r long, c long, x string")
    got = sorted(tuple(r) for r in collapse(df, "id", ["r", "c"]).collect())
    assert got == [(1, 2, 1, "s"), (2, 1, 2, "s"), (3, 3, 3, "s"), (4, 1, 1, "s")]


def test_collapse_carries_a_row_once_if_it_is_its_own_order(spark):
    df = spark.createDataFrame([(1, 2, None), (1, 2, "a"), (1, None, "z"), (2, None, None)], "id long, r long, x string")
    got = collapse(df, "id", ["r", "x"])
    assert sorted(map(tuple, got.collect())) == [(1, 2, "a"), (2, None, None)]
    assert "max_by" not in plan_text(got, "simple")


def test_listed_keys_are_settled_and_others_kept_or_dropped(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "id long, v string")
    keys = spark.createDataFrame([(2,), (None,), (9,)], "id long")
    kept = settle_listed(df, "id", keys, lambda rows: rows.where("v = 'd'"))
    assert sorted(r.v for r in kept.collect()) == ["a", "c", "d"]
    assert sorted(r.v for r in settle_listed(df, "id", keys, lambda rows: rows, others=False).collect()) == ["b", "d"]


def test_only_repeated_keys_are_settled(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (None, "a"), (None, "a"), (-70, "a"), (2**40, "a")]
    seen = []

    def distinct(df):
        seen.extend(r.id for r in df.collect())
        return df.distinct()

    got = settle_repeats(spark.createDataFrame(rows, "id long, v string"), "id", distinct).collect()
    assert sorted(map(tuple, got), key=str) == sorted(set(rows), key=str)
    assert sorted(seen, key=str) == [2, 2, 2, None, None]
