"""Ranks over range partitions equal the plain window, for any groups and values."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from wavemark.operators.ranking import ranks
from wavemark.session import written_once

rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)),      # group, NULL included
              st.one_of(st.none(), st.integers(-2, 2)),     # order value
              st.one_of(st.none(), st.integers(-2, 2))),    # second order value
    min_size=0, max_size=60)


def window(df, groups, orders, tiebreak):
    """The same numbers with one window per group."""
    for name, order in orders.items():
        w = Window.partitionBy(*groups).orderBy(F.col(order).asc_nulls_last(), tiebreak)
        df = df.withColumn(name, F.row_number().over(w).cast("long"))
    return df


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(x is None, x or 0) for x in r])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows)
def test_matches_plain_window(spark, rows):
    data = [(g, a, b, i * 3 - 50) for i, (g, a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "g long, a int, b int, id long")
    orders = {"ra": "a", "rb": "b"}
    assert _rows(ranks(df, ["g"], orders, ["id"], written_once)) == _rows(window(df, ["g"], orders, "id"))


def test_several_group_columns(spark):
    data = [(k % 2, None if k % 5 == 0 else k % 3, k % 4, k) for k in range(200)]
    df = spark.createDataFrame(data, "b long, g long, a int, id long")
    got = ranks(df, ["b", "g"], {"r": "a"}, ["id"], written_once)
    assert _rows(got) == _rows(window(df, ["b", "g"], {"r": "a"}, "id"))


def test_one_hot_group_with_sparse_ids_spreads_over_partitions(spark):
    # a third of the rows in one group, all NULL-ordered rows in another, ids far apart
    data = [(1 if k % 3 == 0 else k, None if k % 7 == 0 else k % 4, k * 1_000_003 * 70_000) for k in range(6000)]
    df = spark.createDataFrame(data, "g long, a int, id long")
    kept = []

    def written(frame):
        kept.append(written_once(frame))
        return kept[-1]

    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ranks(df, ["g"], {"r": "a"}, ["id"], written)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    want = window(df, ["g"], {"r": "a"}, "id")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert kept[0].where("g = 1").select("_part").distinct().count() > 1
