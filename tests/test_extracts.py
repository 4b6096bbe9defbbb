"""Entity extracts on hand-made rows: positions, collapse, exclusion, links."""

from datetime import datetime

from frames import T0, table, versions

from wavemark.operators.audit import joined_ids
from wavemark.plans import entities as E
from wavemark.settings import FLOOR


def test_positions_rank_per_segment_with_nulls_last(spark):
    a, b = 1, 2
    src = versions(spark, [(1, a), (2, a), (3, a), (2, b), (4, None)],
                   {1: (2, 1), 2: (1, 2), 3: None, 4: (5, 5)})
    rows = E.version_batch(src, FLOOR).rows()
    got = sorted((r.id_version, r.audiencesegment_id, r.position_row, r.position_column)
                 for r in rows.collect())
    assert got == [(1, a, 2, 1), (2, a, 1, 2), (2, b, 1, 1), (3, a, 3, 3), (4, None, 1, 1)]
    batch = E.version_extract(src, FLOOR)
    assert batch.count() == 5
    assert batch.agg(joined_ids("id_version")).first()[0] == "1, 2, 2, 3, 4"
    stored = {r.id_version: (r.position_row, r.position_column)
              for r in E.version_collapse(batch).collect()}
    assert stored == {1: (2, 1), 2: (1, 2), 3: (3, 3), 4: (1, 1)}


def test_next_batch_ranks_only_itself(spark):
    src = versions(spark, [(3, 1)], {3: None})
    got = [(r.position_row, r.position_column) for r in E.version_extract(src, FLOOR).collect()]
    assert got == [(1, 1)]


def test_exclusion_list_drops_null_tactics_too(spark):
    v = table(spark, "src_version", [
        {"id": i, "tactic_id": t, "created_dt": T0}
        for i, t in enumerate([1258, 1259, 1286, 1287, None])])
    kept = E.keep_tactics(v, list(range(1259, 1287)))
    assert sorted(r.tactic_id for r in kept.collect()) == [1258, 1287]
    assert E.keep_tactics(v, []).count() == 5
    reasons = sorted((r.reason, r.id_tactic or 0) for r in E.excluded_versions(v).collect())
    assert reasons == [("excluded", 1259), ("excluded", 1286), ("null_tactic", 0)]


def test_links_need_flag_exactly_false_and_a_matching_version(spark):
    links = table(spark, "src_link", [
        {"id": 1, "tactic_id": 1, "module_id": 1, "outdated_flag": False, "created_ts": T0,
         "original_url": "https://a.com/x"},
        {"id": 2, "tactic_id": 1, "module_id": 1, "outdated_flag": True, "created_ts": T0},
        {"id": 3, "tactic_id": 1, "module_id": 1, "outdated_flag": None, "created_ts": T0},
        {"id": 4, "tactic_id": 9, "module_id": 9, "outdated_flag": False, "created_ts": T0},
        {"id": 5, "tactic_id": None, "module_id": 1, "outdated_flag": False, "created_ts": T0}])
    vers = table(spark, "src_version", [
        {"id": 10, "tactic_id": 1, "module_id": 1}, {"id": 11, "tactic_id": 1, "module_id": 1},
        {"id": 12, "tactic_id": None, "module_id": 1}])
    got = sorted((r.id_link, r.id_version, r.domain) for r in
                 E.link_extract({"src_link": links, "src_version": vers}, FLOOR).collect())
    assert got == [(1, 10, "https:"), (1, 11, "https:")]


def test_tactic_modified_ts_is_bare_update(spark):
    t = table(spark, "src_tactic", [{"id": 1, "created_dt": datetime(2024, 2, 1), "brand_name": "B"}])
    row = E.tactic_extract({"src_tactic": t}, datetime(2024, 1, 10)).first()
    assert row.modified_ts is None
    assert row.audience_desc == "Members with upcoming arrivals at the B"


def test_treatment_repeats_collapse_and_ids_sort_numerically(spark):
    t = table(spark, "src_treatment", [
        {"id": 10, "treatment_id": 1, "created_at": T0}, {"id": 9, "treatment_id": 2, "created_at": T0},
        {"id": 10, "treatment_id": 1, "created_at": T0}])
    batch = E.treatment_extract({"src_treatment": t}, FLOOR)
    assert batch.count() == 2
    assert batch.agg(joined_ids("id")).first()[0] == "9, 10"


def test_links_take_every_version_of_their_tactic_and_module(spark):
    created = datetime(2024, 1, 1)
    sources = {
        "src_link": table(spark, "src_link", [
            {"id": 1, "tactic_id": 5, "module_id": 7, "original_url": "shop.example/a/b", "final_url": "f",
             "linked_text": "go", "bit_type_name": "t", "outdated_flag": False, "created_ts": created},
            {"id": 2, "tactic_id": 5, "module_id": 7, "outdated_flag": True, "created_ts": created},
            {"id": 3, "tactic_id": 5, "module_id": 8, "outdated_flag": False, "created_ts": created}]),
        "src_version": table(spark, "src_version", [
            {"id": 10, "tactic_id": 5, "module_id": 7}, {"id": 11, "tactic_id": 5, "module_id": 7},
            {"id": 12, "tactic_id": 6, "module_id": 7}])}
    got = sorted(tuple(r) for r in E.link_extract(sources, datetime(2000, 1, 1)).select(
        "id_link", "id_version", "domain", "base_url", "final_url", "cta_text", "link_type", "modified_ts").collect())
    assert got == [(1, v, "shop.example", "shop.example/a/b", "f", "go", "t", created) for v in (10, 11)]


def test_whole_offer_rows(spark):
    from datetime import date
    from decimal import Decimal

    changed = datetime(2024, 3, 4, 5, 6)
    rows = [{"id": 1, "name": " Stay ", "description": "3 = 2", "offer_type": "Rate", "current_status": "LIVE",
             "value_amount": Decimal("-0.50"), "value_amount_type": "%", "actual_start_dt": datetime(2024, 1, 1, 23, 59),
             "actual_end_dt": None, "created_dt": T0, "update_dt": changed},
            {"id": 2, "name": None, "description": "lost", "created_dt": changed},
            {"id": 3, "name": "", "description": "", "created_dt": changed},
            {"id": 4, "name": "a", "description": "b", "created_dt": T0}]
    rows.append(rows[0])
    got = E.offer_extract({"src_offer": table(spark, "src_offer", rows)}, datetime(2024, 2, 1))
    assert got.columns == ["id_offer", "offer_name", "offer_type", "hurdle_value", "hurdle_type", "promo_code",
                           "award_value", "award_type", "status", "offer_start_dte", "offer_end_dte", "modified_ts"]
    empty = (None,) * 5
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, " Stay -3 = 2", "Rate", "", "", "", Decimal("-0.50"), "%", "LIVE", date(2024, 1, 1), None, changed),
        (2, None, None, "", "", "", *empty, changed), (3, "-", None, "", "", "", *empty, changed)]
