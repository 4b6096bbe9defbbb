"""Changing the allowlist, and comparing a warehouse with its sources."""

from datetime import datetime

import pytest
from frames import T0, table
from helpers import plan_text
from pyspark.sql import functions as F

from wavemark import settings
from wavemark.plans.cleanse import cleanse
from wavemark.plans.reconcile import apply_allowlist, differences, drift_report, resync
from wavemark.plans.refresh import refresh_tables, succeeded
from wavemark.sources.files import last_exported
from wavemark.sources.warehouse import Warehouse

# Campaign c has tactic 10c; that has versions 100c and 100c + 1, with a link in module 1 and treatments.
# Both campaigns use offer 7 through content group 1, campaign 2 also offer 8 through group 2.


def sources(spark):
    rows = {name: [] for name in ("src_campaign", "src_tactic", "src_version", "src_link", "src_treatment")}
    for c in (1, 2):
        rows["src_campaign"].append({"id": c, "name": f"c{c}", "created_dt": T0})
        rows["src_tactic"].append({"id": 10 * c, "campaign_id": c, "name": f"t{c}", "created_dt": T0})
        for k in (0, 1):
            v = 100 * c + k
            rows["src_version"].append({"id": v, "tactic_id": 10 * c, "module_id": c if k else 1, "name": f"v{v}",
                                        "created_dt": T0})
            rows["src_treatment"].append({"id": v, "treatment_id": 5, "pv_id": v, "created_at": T0})
        rows["src_link"].append({"id": c, "tactic_id": 10 * c, "module_id": 1, "original_url": "a/b",
                                 "outdated_flag": False, "created_ts": T0})
    out = {name: table(spark, name, r) for name, r in rows.items()}
    out["src_offer"] = table(spark, "src_offer", [{"id": o, "name": "o", "description": "d", "created_dt": T0}
                                                  for o in (7, 8)])
    out["src_module"] = table(spark, "src_module", [{"id": m, "content_group_id": m} for m in (1, 2)])
    out["src_content_group"] = table(spark, "src_content_group", [{"id": g, "offer_id": 6 + g} for g in (1, 2)])
    for name in ("src_segment_version", "src_position", "src_placement_type"):
        out[name] = table(spark, name, [])
    return out


def loaded(spark, folder, src):
    wh = Warehouse(spark, folder)
    succeeded(refresh_tables(wh, src, start=datetime(2024, 2, 1)))
    return wh


def content(wh):
    return {t: sorted(map(tuple, wh.read(t).collect()), key=str) for t in settings.TABLES}


def listed(spark, *campaigns):
    return spark.createDataFrame([(c,) for c in campaigns], "id_campaign long")


def test_a_newly_listed_campaign_returns_with_everything_it_holds(spark, scratch):
    src = sources(spark)
    wh = loaded(spark, scratch, src)
    first = content(wh)
    cleanse(wh, listed(spark, 1))
    assert [len(content(wh)[t]) for t in settings.TABLES] == [1, 1, 2, 1, 2, 2]
    stamps = {t: wh.watermark(t, settings.FLOOR) for t in settings.TABLES}

    report = {r.table: tuple(r)[1:] for r in apply_allowlist(wh, src, listed(spark, 2, 2)).collect()}
    assert report == {"campaign": (1, 1, 1, 1), "tactic": (1, 1, 1, 1), "version": (2, 2, 2, 2),
                      "offer": (1, 0, 1, 2), "link": (2, 2, 1, 1), "treatment": (2, 2, 2, 2)}
    now = content(wh)
    assert all(set(now[t]) <= set(first[t]) for t in settings.TABLES)
    assert [r[0] for r in now["version"]] == [200, 201] and [r[0] for r in now["offer"]] == [7, 8]
    assert stamps == {t: wh.watermark(t, settings.FLOOR) for t in settings.TABLES}

    again = apply_allowlist(wh, src, listed(spark, 2)).collect()
    assert all(r.rows_removed == r.rows_restored == 0 for r in again) and content(wh) == now
    apply_allowlist(wh, src, listed(spark, 1, 2))
    assert content(wh) == first


@pytest.mark.parametrize("proposed", [(), (1, None), (99,)])
def test_guards_of_the_cleanse_hold_for_a_new_allowlist(spark, scratch, proposed):
    src = sources(spark)
    wh = loaded(spark, scratch, src)
    cleanse(wh, listed(spark, 1))
    report = {r.table: r for r in apply_allowlist(wh, src, listed(spark, *proposed)).collect()}
    assert all(r.rows_restored == 0 for r in report.values())
    # an unknown campaign empties the campaigns; its tactic set is empty, so nothing else goes
    assert {t: r.rows_removed for t, r in report.items() if r.rows_removed} == ({"campaign": 1} if 99 in proposed else {})


def test_drift_names_missing_deleted_and_changed_rows(spark, scratch):
    src = sources(spark)
    then = src | {"src_campaign": src["src_campaign"].where("id != 2"), "src_link": src["src_link"].where("id != 1")}
    now = src | {"src_campaign": src["src_campaign"].where("id != 1"),
                 "src_module": src["src_module"].withColumn("content_group_id", F.when(F.col("id") != 2, 1)),
                 "src_version": src["src_version"].where("id != 100")}
    wh = loaded(spark, scratch, then)
    before, log = content(wh), wh.update_log().count()
    found = sorted(map(tuple, drift_report(wh, now).collect()), key=str)
    assert found == sorted([
        ("campaign", 1, None, "deleted"), ("campaign", 2, None, "missing"), ("version", 100, None, "deleted"),
        ("version", 201, None, "changed"), ("link", 1, 101, "missing")], key=str)
    assert content(wh) == before and wh.update_log().count() == log


def test_resync_reaches_what_a_first_refresh_would_give(spark, scratch):
    src = sources(spark)
    wh = loaded(spark, scratch + "/a", src)
    noted = wh.read("link").withColumn("note", F.lit("n"))
    wh.commit([wh.snapshot("link", noted, wh.state("link"))])
    now = src | {
        "src_campaign": src["src_campaign"].where("id = 1"),
        "src_link": src["src_link"].withColumn("linked_text", F.when(F.col("id") == 2, "new text")),
        "src_treatment": src["src_treatment"].withColumn("treatment_id", F.col("pv_id")).where("id != 100")}
    allow = listed(spark, 1, 2)
    report = {r.table: tuple(r)[1:] for r in resync(wh, now, allow).collect()}
    assert report["campaign"] == (2, 0, 0, 1, 1) and report["link"] == (3, 0, 1, 0, 3)
    assert report["treatment"] == (4, 0, 3, 1, 3) and report["version"] == (4, 0, 0, 0, 4)
    other = loaded(spark, scratch + "/b", now)
    cleanse(other, allow)
    got, want = content(wh), content(other)
    assert [r[:-1] for r in got.pop("link")] == want.pop("link") and got == want
    assert {r.note for r in wh.read("link").collect()} == {"n"}
    assert all(r.rows_added == r.rows_replaced == r.rows_deleted == 0 for r in resync(wh, now, allow).collect())


def test_differences_treat_null_as_equal_and_ignore_positions(spark):
    schema = "id long, v string, position_row long"
    stored = spark.createDataFrame([(1, None, 1), (2, "a", 1), (3, "a", 1), (3, "a", 1), (4, None, 1)], schema)
    expected = spark.createDataFrame([(1, None, 9), (2, "A", 1), (4, "", 1), (5, None, 1)], schema)
    got = sorted(map(tuple, differences(stored, expected, ("id",)).collect()))
    assert got == [(2, "changed"), (3, "deleted"), (4, "changed"), (5, "missing")]


def test_the_last_export_of_a_row_wins_in_any_order(spark):
    old, new = [{"id": 1, "name": "b"}, {"id": 2, "name": "b"}], [{"id": 2, "name": "a"}]
    for turn in (1, -1):
        exports = [table(spark, "src_campaign", rows[::turn] * 2) for rows in (old, new)]
        assert sorted((r.id, r.name) for r in last_exported(exports).collect()) == [(1, "b"), (2, "a")]


def test_exports_are_merged_once_however_often_they_are_read(spark):
    first = table(spark, "src_offer", [{"id": 1, "name": "a"}, {"id": 2, "name": "b"}, {"name": "c"}])
    last = last_exported([first, table(spark, "src_offer", [{"id": 1, "name": "A"}, {"name": "C"}])])
    assert sorted(((r.id, r.name) for r in last.collect()), key=str) == [(1, "A"), (2, "b"), (None, "C")]
    assert "Aggregate" not in plan_text(last, "simple")
