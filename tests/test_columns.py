"""Column expressions against hand-made rows, including NULL and odd text."""

from datetime import datetime

from helpers import plan_text
from wavemark.functions.columns import (
    audience_text,
    changed_since,
    created_since,
    is_false,
    offer_name,
    url_domain,
)


def test_changed_since_is_strict_and_falls_back_to_created(spark):
    rows = [(1, datetime(2024, 1, 9), None), (2, datetime(2024, 1, 10), None),
            (3, datetime(2024, 1, 11), None), (4, datetime(2024, 1, 1), datetime(2024, 1, 11)),
            (5, datetime(2024, 1, 11), datetime(2024, 1, 9)), (6, None, None)]
    df = spark.createDataFrame(rows, "id long, created_dt timestamp_ntz, update_dt timestamp_ntz")
    got = df.filter(changed_since("update_dt", "created_dt", datetime(2024, 1, 10)))
    assert sorted(r.id for r in got.collect()) == [3, 4]


def test_first_run_floor_excludes_the_floor_itself(spark):
    rows = [(1, datetime(1999, 12, 31)), (2, datetime(2000, 1, 1)), (3, datetime(2000, 1, 1, 0, 0, 1))]
    df = spark.createDataFrame(rows, "id long, created_ts timestamp_ntz")
    got = df.filter(created_since("created_ts", datetime(2000, 1, 1)))
    assert [r.id for r in got.collect()] == [3]


def test_until_bound_is_inclusive(spark):
    rows = [(1, datetime(2024, 2, 1), None), (2, datetime(2024, 2, 1, 0, 0, 1), None),
            (3, datetime(2023, 1, 1), datetime(2024, 2, 1))]
    df = spark.createDataFrame(rows, "id long, created_dt timestamp_ntz, update_dt timestamp_ntz")
    got = df.filter(changed_since("update_dt", "created_dt", datetime(2024, 1, 1), datetime(2024, 2, 1)))
    assert sorted(r.id for r in got.collect()) == [1, 3]


def test_offer_name_null_and_empty(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), ("a", ""), ("", "b"), (None, "b")],
                               "name string, description string")
    got = [r[0] for r in df.select(offer_name("name", "description")).collect()]
    assert got == ["a-b", None, "a-", "-b", None]


def test_url_domain_is_text_before_first_slash(spark):
    urls = ["https://a.com/x", "a.com/x", "/x", "", None, "//a.example", "mailto:x@a.example",
            " HTTPS://Ä.com/x "]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(url_domain("u")).collect()]
    assert got == ["https:", "a.com", "", "", None, "", "mailto:x@a.example", " HTTPS:"]


def test_is_false_rejects_null_and_true(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
    assert df.filter(is_false("f")).count() == 1


def test_audience_text_keeps_empty_criteria(spark):
    df = spark.createDataFrame([("c", "b"), ("", "b"), (None, "b"), (None, None), ("  ", None)],
                               "c string, b string")
    got = [r[0] for r in df.select(audience_text("c", "b")).collect()]
    assert got == ["c", "", "Members with upcoming arrivals at the b", None, "  "]


def test_changed_since_is_pushed_to_the_parquet_scan(spark, data_dir):
    from wavemark.sources.files import Sources

    src = Sources(spark, f"{data_dir}/sf0.001")
    df = src["src_campaign"].filter(changed_since("update_dt", "created_dt", datetime(2003, 1, 1)))
    assert "PushedFilters: [Or(GreaterThan(update_dt" in plan_text(df)


def test_jdbc_reader_options_partition_and_keep_naive_timestamps():
    import pytest

    from wavemark.sources.jdbc import jdbc_options

    opts = jdbc_options("jdbc:postgresql://db/ops", "public.treatment_placement_versions",
                        "id", 1, 1_000_000, 64)
    assert opts["preferTimestampNTZ"] == "true"
    assert (opts["partitionColumn"], opts["numPartitions"]) == ("id", "64")
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "t", "id", 1, None, 4)
