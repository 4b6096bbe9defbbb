"""Physical plans: no Python in the hot path, pushed filters, split skew."""

from datetime import datetime

from frames import table
from helpers import plan_text

from wavemark.jobs import capture, extracts
from wavemark.plans import entities as E
from wavemark.settings import FLOOR

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_no_python_in_extract_plans(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job in (extracts.campaign_extract, extracts.tactic_extract, extracts.offer_extract,
                extracts.link_extract, extracts.treatment_extract, extracts.version_extract):
        text = plan_text(job(spark, folder))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_insert_only_capture_is_pushed(spark, data_dir):
    text = plan_text(capture.new_treatments(spark, f"{data_dir}/sf0.001", datetime(2024, 1, 15)))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at,2024-01-15T00:00)]" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(extracts.offer_name_concat(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<id:bigint,name:string,description:string>" in text


def test_hot_link_key_is_split(spark):
    # made-up links: a third of them share one (tactic, module) pair
    link_keys = [(i, 1 if i % 3 == 0 else i) for i in range(30000)]
    version_keys = [(10_000_000 + i, 1 if i < 3 else i) for i in range(30000)]
    links = table(spark, "src_link", [
        {"id": i, "tactic_id": k, "module_id": k, "outdated_flag": False,
         "created_ts": datetime(2024, 1, 2), "final_url": "x" * 200} for i, k in link_keys])
    versions = table(spark, "src_version", [
        {"id": v, "tactic_id": k, "module_id": k} for v, k in version_keys])
    per_key = {}
    for _, k in version_keys:
        per_key[k] = per_key.get(k, 0) + 1
    expected = sum(per_key.get(k, 0) for _, k in link_keys)
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = E.link_extract({"src_link": links, "src_version": versions}, FLOOR)
        assert len(df.collect()) == expected
        final = plan_text(df, "simple")
        assert "isFinalPlan=true" in final
        assert "SortMergeJoin(skew=true)" in final
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_version_in_treatment_cleanse_is_split(spark):
    from wavemark.operators.integrity import SetGuard, survivors

    # made-up treatments: a third of them point at one version
    rows = [(i, 1, 7 if i % 3 == 0 else i, datetime(2024, 1, 2)) for i in range(30000)]
    treatment = spark.createDataFrame(rows, "id long, id_treatment long, id_version long, modified_ts timestamp_ntz")
    valid = spark.createDataFrame([(v,) for v in range(0, 30000, 2)], "id_version long")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        kept = survivors(treatment, "id_version", valid, SetGuard("version", 15000, False))
        got = kept.collect()
        expected = sum(1 for r in rows if r[2] % 2 == 0 and r[2] < 30000)
        assert len(got) == expected
        assert "SortMergeJoin(skew=true)" in plan_text(kept, "simple")
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_links_are_shuffled_once_unless_ids_repeat(spark):
    links = [{"id": i, "tactic_id": i, "module_id": 1, "outdated_flag": False, "created_ts": datetime(2024, 1, 2)}
             for i in range(5)]
    versions = table(spark, "src_version", [{"id": 10 + i, "tactic_id": i, "module_id": 1} for i in range(5)])
    once = E.link_extract({"src_link": table(spark, "src_link", links), "src_version": versions}, FLOOR)
    assert once.count() == 5 and "Aggregate" not in plan_text(once, "simple")
    twice = E.link_extract({"src_link": table(spark, "src_link", links + links[:2]), "src_version": versions}, FLOOR)
    assert twice.count() == 5
    again = E.link_extract({"src_link": table(spark, "src_link", links),
                            "src_version": versions.unionByName(versions)}, FLOOR)
    assert again.count() == 5


def test_cleansed_rows_are_not_shuffled(spark, scratch):
    from wavemark.plans.cleanse import materialize_sets, survivor_frames
    from wavemark.sources.schemas import WAREHOUSE_SCHEMAS
    from wavemark.sources.warehouse import Warehouse

    ids = [-65, -64, -1, 0, 1, 63, 64, 127, 128, 2**40, 2**63 - 1, -2**63]
    valid = ids[::2]

    def rows(name, **columns):
        df = spark.createDataFrame([(i, 1 if i in valid else 2) for i in ids] + [(None, 1)], "i long, parent long")
        return df.selectExpr(*[f"CAST({columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
                               for f in WAREHOUSE_SCHEMAS[name].fields])

    tables = {"campaign": rows("campaign", id_campaign="parent"),
              "tactic": rows("tactic", id_tactic="parent", id_campaign="parent"),
              "version": rows("version", id_version="i", id_tactic="parent", id_offer="i").where("id_version IS NOT NULL"),
              "offer": rows("offer", id_offer="i"), "link": rows("link", id_link="i", id_version="i"),
              "treatment": rows("treatment", id="i", id_version="i")}
    allowlist = spark.createDataFrame([(1,)], "id_campaign long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        sets = materialize_sets(Warehouse(spark, f"{scratch}/wh"), tables, allowlist)
        kept = survivor_frames(tables, sets)
        for name, column in (("offer", "id_offer"), ("link", "id_version"), ("treatment", "id_version")):
            got = [r[0] for r in kept[name].select(column).collect()]
            assert sorted(got, key=str) == sorted([*valid, None], key=str)
            assert "SortMergeJoin" not in plan_text(kept[name], "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_versions_stay_in_place_for_their_lookups(spark):
    src = {
        "src_version": table(spark, "src_version", [
            {"id": i, "module_id": i, "vehicle_placement_position_id": i} for i in (1, 2, 3, None)]),
        "src_module": table(spark, "src_module", [{"id": 1, "content_group_id": 5}, {"id": 2, "content_group_id": 6}]),
        "src_content_group": table(spark, "src_content_group", [{"id": 5, "offer_id": 7}]),
        "src_position": table(spark, "src_position", [
            {"id": 1, "placement_type_id": 1, "placement_type_row": 4}, {"id": 2, "placement_type_row": 8}]),
        "src_placement_type": table(spark, "src_placement_type", [{"id": 1, "placement_type_name": "Hero"}])}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = E.content_lookup(src["src_version"], src["src_module"], src["src_content_group"])
        found = E.placement_lookup(found, src["src_position"], src["src_placement_type"])
        got = found.select("id", "id_content_group", "id_offer", "placement_type_row", "placement_type").collect()
        assert sorted(map(tuple, got), key=str) == [
            (1, 5, 7, 4, "Hero"), (2, None, None, 8, None), (3, None, None, None, None), (None,) * 5]
        assert "Exchange hashpartitioning" not in plan_text(found, "simple")
        assert "SortMergeJoin" not in plan_text(found, "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
