"""Reports over the warehouse tables, against plain Python over small made-up rows."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

from frames import T0, table

from wavemark import settings
from wavemark.plans import reports as R
from wavemark.sources.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS


def stored(spark, **tables):
    out = {}
    for name in settings.TABLES:
        schema = WAREHOUSE_SCHEMAS[name]
        out[name] = spark.createDataFrame(
            [tuple(r.get(f) for f in schema.fieldNames()) for r in tables.get(name, [])], schema)
    return out


def test_overview_counts_shared_items_once_in_each_campaign(spark):
    tables = stored(
        spark, campaign=[{"id_campaign": 1, "campaign_name": " A "}, {"id_campaign": 2}, {"id_campaign": 3}],
        tactic=[{"id_tactic": 10, "id_campaign": 1}, {"id_tactic": 11, "id_campaign": 1},
                {"id_tactic": 20, "id_campaign": 2}, {"id_tactic": 90, "id_campaign": 9}, {"id_tactic": 91}],
        version=[{"id_version": v, "id_tactic": t, "id_offer": o} for v, t, o in (
            (100, 10, 7), (101, 11, 7), (102, 11, None), (200, 20, 7), (900, 90, 8), (901, None, 8))],
        link=[{"id_link": i, "id_version": v} for i, v in ((1, 100), (1, 101), (1, 200), (2, 102), (3, 900))],
        treatment=[{"id": n, "id_treatment": i, "id_version": v} for n, (i, v) in enumerate(
            ((5, 100), (5, 101), (None, 102), (6, 200), (6, None)))])
    got = sorted(tuple(r) for r in R.campaign_overview(tables).collect())
    assert got == [(1, " A ", 2, 3, 1, 2, 1), (2, None, 1, 1, 1, 1, 1), (3, None, 0, 0, 0, 0, 0)]


def test_treatment_detail_keeps_every_row_where_a_step_is_missing(spark):
    tables = stored(
        spark, campaign=[{"id_campaign": 1, "campaign_name": "c"}], offer=[{"id_offer": 7, "offer_name": "o"}],
        tactic=[{"id_tactic": 10, "id_campaign": 1, "tactic_name": "t"}, {"id_tactic": 11, "id_campaign": 9}],
        version=[{"id_version": 100, "id_tactic": 10, "id_offer": 7}, {"id_version": 101, "id_tactic": 11, "id_offer": 8},
                 {"id_version": 102, "id_tactic": 12}, {"id_version": 103}],
        treatment=[{"id": i, "id_version": v} for i, v in enumerate((100, 100, 101, 102, 103, 999, None))])
    rows = sorted(R.treatment_detail(tables).collect())
    assert [(r.id, r.id_version, r.id_tactic, r.id_campaign, r.campaign_name, r.id_offer, r.offer_name)
            for r in rows] == [
        (0, 100, 10, 1, "c", 7, "o"), (1, 100, 10, 1, "c", 7, "o"), (2, 101, 11, 9, None, 8, None),
        (3, 102, 12, None, None, None, None), (4, 103, None, None, None, None, None),
        (5, 999, None, None, None, None, None), (6, None, None, None, None, None, None)]


def test_calendar_equals_a_count_day_by_day(spark):
    rng, start, last = random.Random(5), date(2024, 1, 1), date(2024, 2, 20)

    def day():
        return None if rng.random() < 0.1 else start + timedelta(rng.randrange(60))

    tactics = [{"id_tactic": i, "id_campaign": rng.choice([1, 2, 3, None]), "tactic_channel": rng.choice(["a", "A ", None]),
                "tactic_start_dte": day(), "tactic_end_dte": day()} for i in range(40)]
    versions = [{"id_version": i, "id_tactic": rng.randrange(45), "id_offer": rng.choice([7, 8, 9, None])}
                for i in range(90)]
    want = []
    for n in range(100):
        today = start + timedelta(n)
        for channel in ("a", "A ", None):
            live = [t for t in tactics if t["tactic_channel"] == channel and t["tactic_start_dte"]
                    and t["tactic_start_dte"] <= today <= min(t["tactic_end_dte"] or last, last)]
            held = [v for v in versions if v["id_tactic"] in {t["id_tactic"] for t in live}]
            if live:
                want.append((today, channel, len(live), len({t["id_campaign"] for t in live} - {None}), len(held),
                             len({v["id_offer"] for v in held} - {None})))
    got = R.in_market_calendar(stored(spark, tactic=tactics, version=versions), last)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_every_missing_row_has_its_first_reason(spark):
    old = datetime(1999, 1, 1)
    given = {
        "src_campaign": [{"id": 1, "created_dt": T0}, {"id": 2}, {"id": 3, "created_dt": settings.FLOOR},
                         {"id": 4, "created_dt": T0}],
        "src_version": [{"id": 1, "created_dt": T0}, {"id": 2, "tactic_id": 1260, "created_dt": T0},
                        {"id": 3, "tactic_id": 1260, "created_dt": old}, {"id": 4, "tactic_id": 5, "module_id": 6}],
        "src_link": [{"id": 1, "outdated_flag": None, "created_ts": T0}, {"id": 2, "outdated_flag": False, "created_ts": T0},
                     {"id": 3, "tactic_id": 5, "module_id": 6, "outdated_flag": False, "created_ts": T0}],
        "src_treatment": [{"id": 1, "created_at": T0}, {"id": 1, "created_at": T0}]}
    src = {name: table(spark, name, given.get(name, [])) for name in SOURCE_SCHEMAS}
    got = sorted(map(tuple, R.missing_row_reasons(stored(spark, campaign=[{"id_campaign": 4}]), src).collect()))
    assert got == [
        ("campaign", 1, "not_validated"), ("campaign", 2, "no_stamp"), ("campaign", 3, "before_floor"),
        ("link", 1, "outdated"), ("link", 2, "unmatched"), ("link", 3, "not_validated"),
        ("treatment", 1, "not_validated"), ("version", 1, "null_tactic"), ("version", 2, "excluded"),
        ("version", 3, "before_floor"), ("version", 4, "no_stamp")]


def test_trace_of_logged_rows(spark):
    log = spark.createDataFrame([("campaign", datetime(2024, 1, 1), "1, 2, 2"), ("campaign", datetime(2024, 1, 2), "2"),
                                 ("campaign", datetime(2024, 1, 2), "10"), ("offer", datetime(2024, 1, 1), "2")],
                                "table string, ingest_start_ts timestamp_ntz, ids string")
    tables = stored(spark, campaign=[{"id_campaign": 2}, {"id_campaign": 3}])
    got = {(r.table, r.row_id): (r.first_run.day, r.last_run.day, r.times_listed, r.in_warehouse)
           for r in R.logged_row_trace(tables, log).collect()}
    assert got == {("campaign", 1): (1, 1, 1, False), ("campaign", 2): (1, 2, 3, True),
                   ("campaign", 10): (2, 2, 1, False), ("offer", 2): (1, 1, 1, False)}
    assert Counter(t for t, _ in got) == {"campaign": 3, "offer": 1}
