"""Loads, retries and the cleanse on a warehouse in a scratch folder."""

from datetime import datetime

import pytest
from frames import T0, table

from wavemark.plans.cleanse import cleanse
from wavemark.plans.refresh import refresh_table, refresh_tables
from wavemark.sources.schemas import WAREHOUSE_SCHEMAS
from wavemark.sources.warehouse import SNAPSHOT, Entry, Warehouse, WriteConflict


class Stop(RuntimeError):
    pass


def _campaigns(spark, rows):
    return {"src_campaign": table(spark, "src_campaign", rows)}


def test_load_logs_and_advances_watermark(spark, scratch):
    wh = Warehouse(spark, scratch)
    src = _campaigns(spark, [{"id": 2, "name": "b", "created_dt": T0}, {"id": 1, "name": "a", "created_dt": T0}])
    r = refresh_table(wh, src, "campaign", start=datetime(2024, 2, 1))
    assert (r.status, r.batch_rows) == ("ok", 2)
    log = wh.update_log().collect()
    assert [(x["table"], x["count"], x["ids"], x["type"]) for x in log] == [("campaign", 2, "1, 2", "upsert")]
    assert log[0].ingest_end_ts >= log[0].ingest_start_ts
    again = refresh_table(wh, src, "campaign", start=datetime(2024, 3, 1))
    assert again.status == "empty" and again.watermark == datetime(2024, 2, 1)
    assert wh.update_log().count() == 1 and wh.read("campaign").count() == 2


def test_upsert_load_overwrites_whole_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = _campaigns(spark, [{"id": 1, "name": "a", "audience": "x", "created_dt": T0}])
    refresh_table(wh, first, "campaign", start=datetime(2024, 2, 1))
    second = _campaigns(spark, [{"id": 1, "name": None, "audience": "x", "created_dt": T0,
                                 "update_dt": datetime(2024, 2, 2)}])
    refresh_table(wh, second, "campaign", start=datetime(2024, 3, 1))
    rows = wh.read("campaign").collect()
    assert len(rows) == 1 and rows[0].campaign_name is None


def test_failed_append_is_replaced_by_its_retry(spark, scratch):
    wh = Warehouse(spark, scratch)
    src = {"src_treatment": table(spark, "src_treatment", [
        {"id": 1, "treatment_id": 1, "pv_id": 5, "created_at": T0}])}

    def stop(table_name, step):
        if step == "data_written":
            raise Stop("stopped")

    res = refresh_tables(wh, src, ["treatment"], start=datetime(2024, 2, 1), hook=stop)
    assert res[0].status == "failed" and "Stop" in res[0].error
    assert wh.read("treatment").count() == 0 and wh.update_log().count() == 0
    refresh_table(wh, src, "treatment", start=datetime(2024, 2, 1))
    assert wh.read("treatment").count() == 1 and wh.update_log().count() == 1


def test_append_rerun_after_new_rows_appends_only_new(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = [{"id": 1, "treatment_id": 1, "pv_id": 5, "created_at": T0}]
    refresh_table(wh, {"src_treatment": table(spark, "src_treatment", rows)}, "treatment",
                  start=datetime(2024, 2, 1))
    rows.append({"id": 2, "treatment_id": 1, "pv_id": 5, "created_at": datetime(2024, 2, 5)})
    refresh_table(wh, {"src_treatment": table(spark, "src_treatment", rows)}, "treatment",
                  start=datetime(2024, 3, 1))
    assert sorted(r.id for r in wh.read("treatment").collect()) == [1, 2]


# Cleanse state shared by the cases below: campaigns 1-4; tactics
# (id, campaign) (10,1) (20,2) (30,NULL) (40,4); versions (id, tactic, offer)
# (100,10,7) (101,10,NULL) (200,20,8); offers 7, 8, 9; links and treatments
# on versions 100, 200 and NULL.
def _seeded(spark, folder):
    wh = Warehouse(spark, folder)

    def put(name, rows):
        schema = WAREHOUSE_SCHEMAS[name]
        df = spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)
        path = wh.new_snapshot_path(name)
        wh.commit([Entry(name, SNAPSHOT, path, wh.write(df, path))])

    put("campaign", [{"id_campaign": i} for i in (1, 2, 3, 4)])
    put("tactic", [{"id_tactic": t, "id_campaign": c} for t, c in ((10, 1), (20, 2), (30, None), (40, 4))])
    put("version", [{"id_version": v, "id_tactic": t, "id_offer": o}
                    for v, t, o in ((100, 10, 7), (101, 10, None), (200, 20, 8))])
    put("offer", [{"id_offer": o} for o in (7, 8, 9)])
    put("link", [{"id_link": i, "id_version": v} for i, v in enumerate((100, 200, None))])
    put("treatment", [{"id": i, "id_version": v} for i, v in enumerate((100, 200, None))])
    return wh


ALL = "all"
CASES = [
    ([1], {"campaign": [1], "tactic": [10], "version": [100, 101], "offer": [7], "link": [100, None]}),
    ([], {t: ALL for t in ("campaign", "tactic", "version", "offer", "link")}),
    ([3], {"campaign": [3], "tactic": ALL, "version": ALL, "offer": ALL, "link": ALL}),
    ([4], {"campaign": [4], "tactic": [40], "version": ALL, "offer": ALL, "link": ALL}),
    ([1, None], {"campaign": ALL, "tactic": [10], "version": [100, 101], "offer": [7], "link": [100, None]}),
    ([99], {"campaign": [], "tactic": ALL, "version": ALL, "offer": ALL, "link": ALL}),
]
FULL = {"campaign": [1, 2, 3, 4], "tactic": [10, 20, 30, 40], "version": [100, 101, 200],
        "offer": [7, 8, 9], "link": [100, 200, None]}
KEY = {"campaign": "id_campaign", "tactic": "id_tactic", "version": "id_version", "offer": "id_offer",
       "link": "id_version"}


@pytest.mark.parametrize("listed,expected", CASES)
def test_cleanse_cases(spark, scratch, listed, expected):
    wh = _seeded(spark, scratch)
    allow = spark.createDataFrame([(x,) for x in listed], "id_campaign long")
    cleanse(wh, allow)
    for name, want in expected.items():
        want = FULL[name] if want == ALL else want
        got = sorted((r[0] for r in wh.read(name).select(KEY[name]).collect()),
                     key=lambda x: (x is None, x or 0))
        assert got == sorted(want, key=lambda x: (x is None, x or 0)), name
    t = sorted((r[0] for r in wh.read("treatment").select("id_version").collect()),
               key=lambda x: (x is None, x or 0))
    assert t == sorted(FULL["link"] if expected["link"] == ALL else expected["link"],
                       key=lambda x: (x is None, x or 0))
    report = {r.table: (r.rows_before, r.rows_after) for r in cleanse(wh, allow).collect()}
    assert all(b == a for b, a in report.values())


def test_stopped_cleanse_changes_nothing_and_reruns(spark, scratch):
    wh = _seeded(spark, scratch)
    allow = spark.createDataFrame([(1,)], "id_campaign long")

    def stop(_, step):
        if step == "wrote:version":
            raise Stop("stopped")

    with pytest.raises(Stop):
        cleanse(wh, allow, hook=stop)
    assert wh.read("campaign").count() == 4 and wh.read("tactic").count() == 4
    report = {r.table: (r.rows_before, r.rows_after) for r in cleanse(wh, allow).collect()}
    assert report["campaign"] == (4, 1) and report["version"] == (3, 2) and report["link"] == (3, 2)


def test_load_history_reads_previous_start_as_watermark(spark, scratch):
    from wavemark.operators.audit import load_history
    from wavemark.settings import FLOOR

    wh = Warehouse(spark, scratch)
    rows = [{"id": 1, "name": "a", "created_dt": T0}]
    refresh_table(wh, {"src_campaign": table(spark, "src_campaign", rows)}, "campaign",
                  start=datetime(2024, 2, 1))
    rows.append({"id": 2, "name": "b", "created_dt": datetime(2024, 2, 3)})
    refresh_table(wh, {"src_campaign": table(spark, "src_campaign", rows)}, "campaign",
                  start=datetime(2024, 3, 1))
    got = sorted((r.ingest_start_ts, r.watermark, r.rows_loaded) for r in
                 load_history(wh.update_log(), FLOOR).collect())
    assert got == [(datetime(2024, 2, 1), FLOOR, 1), (datetime(2024, 3, 1), datetime(2024, 2, 1), 1)]
    assert all(r.seconds >= 0 for r in load_history(wh.update_log(), FLOOR).collect())


def test_compact_keeps_rows_and_leaves_one_folder(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = []
    for day in (1, 2, 3):
        rows.append({"id": day, "treatment_id": 1, "pv_id": 5, "created_at": datetime(2024, 1, day, 12)})
        refresh_table(wh, {"src_treatment": table(spark, "src_treatment", rows)}, "treatment",
                      start=datetime(2024, 1, day, 13))
    assert len(wh.paths("treatment")) == 3
    assert wh.compact("treatment") == 3
    assert len(wh.paths("treatment")) == 1
    assert sorted(r.id for r in wh.read("treatment").collect()) == [1, 2, 3]
    assert wh.update_log().count() == 3


def test_ids_of_a_load_are_joined_from_sorted_pieces(spark, scratch):
    wh = Warehouse(spark, scratch)
    ids = spark.createDataFrame([("a", i % 40) for i in range(60)] + [("b", 7)], "load string, id long")
    wh.commit([wh.write_ids(ids, per_piece=7)], spark.sql("SELECT 'link' AS table, TIMESTAMP_NTZ'2024-01-01' AS ingest_start_ts, "
                            "TIMESTAMP_NTZ'2024-01-01' AS ingest_end_ts, 'upsert' AS type, 60L AS count, "
                            "CAST(NULL AS STRING) AS ids, 'a' AS load"))
    assert wh.update_log().first()["ids"] == ", ".join(str(i) for i in sorted(i % 40 for i in range(60)))


def test_failed_attempt_with_an_early_start_keeps_committed_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = [{"id": i, "treatment_id": 1, "pv_id": 5, "created_at": T0} for i in range(5)]
    refresh_table(wh, {"src_treatment": table(spark, "src_treatment", rows)}, "treatment", start=datetime(1999, 1, 1))

    def stop(_, step):
        if step == "data_written":
            raise Stop("stopped")

    with pytest.raises(Stop):
        refresh_table(wh, {"src_treatment": table(spark, "src_treatment", rows[:2])}, "treatment",
                      start=datetime(1998, 1, 1), hook=stop)
    assert wh.read("treatment").count() == 5 and wh.update_log().count() == 1


def test_second_writer_keeps_the_first_ones_commits(spark, scratch):
    one, two = Warehouse(spark, scratch), Warehouse(spark, scratch)
    assert one.read("campaign").count() == two.read("campaign").count() == 0
    campaigns = {"src_campaign": table(spark, "src_campaign", [{"id": 1, "created_dt": T0}])}
    refresh_table(one, campaigns, "campaign", start=datetime(2024, 2, 1))
    refresh_table(two, {"src_offer": table(spark, "src_offer", [{"id": 2, "created_dt": T0}])}, "offer",
                  start=datetime(2024, 2, 1))
    late = Warehouse(spark, scratch)
    assert late.read("campaign").count() == 1 and late.read("offer").count() == 1 and late.update_log().count() == 2
    refresh_table(late, {"src_offer": table(spark, "src_offer", [{"id": 3, "created_dt": datetime(2024, 3, 1)}])},
                  "offer", start=datetime(2024, 4, 1))
    with pytest.raises(WriteConflict):  # the second writer has not seen the third one's offer
        refresh_table(two, {"src_offer": table(spark, "src_offer", [{"id": 4, "created_dt": datetime(2024, 3, 1)}])},
                      "offer", start=datetime(2024, 4, 1))


def test_monthly_backfill_logs_each_nonempty_month(spark, scratch, data_dir):
    from pyspark.sql import functions as F

    from wavemark.plans import entities as E
    from wavemark.plans.backfill import monthly_version_backfill
    from wavemark.sources.files import Sources

    src = Sources(spark, f"{data_dir}/sf0.001")
    wh = Warehouse(spark, scratch)
    results = monthly_version_backfill(wh, src, (2022, 1), (2026, 12))
    log = wh.update_log().collect()
    assert len(log) == len(results) and all(r["count"] == len(r["ids"].split(", ")) for r in log)
    bounded = E.version_extract(src, datetime(2000, 1, 1), datetime(2027, 1, 1))
    assert sum(r["count"] for r in log) == bounded.count()
    assert wh.read("version").count() == bounded.select("id_version").distinct().count()
    assert wh.read("version").groupBy("id_version").count().filter(F.col("count") > 1).count() == 0


def test_command_line_load_then_cleanse(spark, scratch, data_dir, capsys):
    from wavemark.__main__ import main, parse_args

    assert parse_args(["load", "--sources", "s", "--warehouse", "w", "--tables", "link, campaign"]).tables \
        == ["link", "campaign"]
    with pytest.raises(SystemExit):
        parse_args(["load", "--sources", "s", "--warehouse", "w", "--tables", "nope"])
    folder = f"{data_dir}/sf0.001"
    assert main(["load", "--sources", folder, "--warehouse", scratch, "--tables", "campaign,tactic"]) == 0
    assert main(["cleanse", "--sources", folder, "--warehouse", scratch]) == 0
    out = capsys.readouterr().out
    assert "campaign ok" in out and "rows_after" in out


def test_a_load_cannot_erase_what_another_writer_committed_meanwhile(spark, scratch):
    ours, other = Warehouse(spark, scratch), Warehouse(spark, scratch)
    refresh_table(ours, _campaigns(spark, [{"id": 1, "created_dt": T0}]), "campaign", start=datetime(2024, 2, 1))
    later = datetime(2024, 3, 1)

    def meanwhile(_, step):
        if step == "data_written":
            refresh_table(other, _campaigns(spark, [{"id": 2, "created_dt": later}]), "campaign", start=later)
            # our next load learns of the other writer's commit
            refresh_table(ours, {"src_offer": table(spark, "src_offer", [{"id": 9, "created_dt": T0}])}, "offer",
                          start=later)

    with pytest.raises(WriteConflict):
        refresh_table(ours, _campaigns(spark, [{"id": 3, "created_dt": later}]), "campaign", start=later, hook=meanwhile)
    assert sorted(r.id_campaign for r in Warehouse(spark, scratch).read("campaign").collect()) == [1, 2]


def test_an_upsert_writes_only_its_batch_and_the_newest_change_wins(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = [{"id": i, "name": "first", "created_dt": T0} for i in range(50)]
    refresh_table(wh, _campaigns(spark, rows), "campaign", start=datetime(2024, 2, 1))
    for day, ids in ((2, (1, 2, 60)), (3, (2, 3))):
        changed = [{"id": i, "name": f"day {day}", "created_dt": T0, "update_dt": datetime(2024, 2, day)} for i in ids]
        refresh_table(wh, _campaigns(spark, changed), "campaign", start=datetime(2024, 2, day, 12))
        assert spark.read.parquet(wh.paths("campaign")[-1]).count() == len(ids)
    names = {r.id_campaign: r.campaign_name for r in wh.read("campaign").collect()}
    assert (names[0], names[1], names[2], names[3], names[60]) == ("first", "day 2", "day 3", "day 3", "day 2")
    assert len(names) == wh.rows("campaign") == 51
    assert wh.compact("campaign") == 51 and len(wh.paths("campaign")) == 1


def test_a_key_that_stands_twice_in_a_batch_is_stored_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = [{"id": 1, "name": "old", "created_dt": T0},
            {"id": 1, "name": "new", "created_dt": T0, "update_dt": datetime(2024, 1, 20)}]
    for order in (rows, rows[::-1]):
        result = refresh_table(wh, _campaigns(spark, order), "campaign", start=datetime(2024, 1, 6))
        assert result.batch_rows in (1, 2)
        assert [r.campaign_name for r in wh.read("campaign").collect()] == ["new"]


def test_added_columns_survive_loads_and_the_cleanse(spark, scratch):
    from pyspark.sql import functions as F

    wh = Warehouse(spark, scratch)
    refresh_table(wh, _campaigns(spark, [{"id": 1, "created_dt": T0}, {"id": 2, "created_dt": T0}]), "campaign",
                  start=datetime(2024, 2, 1))
    noted = wh.read("campaign").withColumn("note", F.col("id_campaign").cast("string"))
    wh.commit([wh.snapshot("campaign", noted, wh.state("campaign"))])
    changed = [{"id": 2, "name": "x", "created_dt": T0, "update_dt": datetime(2024, 2, 2)},
               {"id": 3, "created_dt": datetime(2024, 2, 2)}]
    refresh_table(wh, _campaigns(spark, changed), "campaign", start=datetime(2024, 3, 1))
    cleanse(wh, spark.createDataFrame([(2,), (3,)], "id_campaign long"))
    rows = Warehouse(spark, scratch).read("campaign")
    assert sorted((r.id_campaign, r.campaign_name, r.note) for r in rows.collect()) == [(2, "x", "2"), (3, None, None)]


def test_cleanup_frees_replaced_rows_and_spares_running_loads(spark, scratch):
    wh = Warehouse(spark, scratch)
    for day in (1, 2):
        rows = [{"id": i, "name": f"day {day}", "created_dt": datetime(2024, 1, day)} for i in range(day, 5)]
        refresh_table(wh, _campaigns(spark, rows), "campaign", start=datetime(2024, 1, day, 12))
    before = sorted(map(tuple, wh.read("campaign").collect()))
    log = sorted(map(tuple, wh.update_log().collect()))
    with wh.working():
        running = wh.new_folder("campaign", "work")
        spark.range(3).write.parquet(running)
        report = {r.table: r for r in wh.cleanup().collect()}
        assert report["campaign"].unused_files > 0 and spark.read.parquet(running).count() == 3
    report = {r.table: r for r in wh.cleanup().collect()}
    assert all(r.unused_files == 0 and r.rows_before == r.rows_after for r in report.values())
    assert report["campaign"].rows_after == 4 and report["update_log"].rows_after == 2
    assert sorted(map(tuple, wh.read("campaign").collect())) == before
    assert sorted(map(tuple, Warehouse(spark, scratch).update_log().collect())) == log
    other = Warehouse(spark, scratch)
    other.snapshot("campaign", other.read("campaign"))  # left by a failed attempt of another process
    report = {r.table: r for r in wh.cleanup().collect()}
    assert report["campaign"].unused_files > 0 and report["offer"].unused_files == 0


def test_pieces_of_one_load_are_not_gathered_in_one_task(spark, scratch):
    from helpers import plan_text

    wh = Warehouse(spark, f"{scratch}/wh")
    ids = spark.range(50).selectExpr("'a' AS load", "id")
    log = spark.sql("SELECT t AS table, TIMESTAMP_NTZ'2024-01-01' AS ingest_start_ts, i AS ids, l AS load "
                    "FROM VALUES ('link', CAST(NULL AS STRING), 'a'), ('offer', '7, 8', NULL), ('tactic', NULL, 'b') AS v(t, i, l)")
    log = log.selectExpr("table", "ingest_start_ts", "ingest_start_ts AS ingest_end_ts", "'upsert' AS type",
                         "2L AS count", "ids", "load")
    wh.commit([wh.write_ids(ids, per_piece=7)], log)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        listed = wh.logged_ids()
        rows = listed.collect()
        assert "SortMergeJoin" not in plan_text(listed, "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    found = {t: sorted(int(i) for r in rows if r.table == t and r.ids for i in r.ids.split(", "))
             for t in ("link", "offer", "tactic")}
    assert found == {"link": list(range(50)), "offer": [7, 8], "tactic": []}
    assert sum(r.table == "link" for r in rows) > 1 and sum(r.table == "tactic" for r in rows) == 1
