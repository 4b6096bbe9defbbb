"""Small hand-made source tables for edge-case tests."""

from __future__ import annotations

from datetime import date, datetime

from wavemark.sources.schemas import SOURCE_SCHEMAS

T0 = datetime(2024, 1, 5)


def table(spark, name, rows):
    """A source table from dicts; missing columns are NULL."""
    fields = SOURCE_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SOURCE_SCHEMAS[name])


def versions(spark, members, positions):
    """Versions with layout positions and segment memberships.

    ``members``: (version, segment or None); ``positions``: version ->
    (row, column) or None.
    """
    ids = sorted({v for v, _ in members})
    src = {
        "src_version": table(spark, "src_version", [
            {"id": v, "tactic_id": 10, "module_id": 1, "vehicle_placement_position_id": 100 + v,
             "name": f"v{v}", "start_date": date(2024, 1, 1), "created_dt": T0} for v in ids]),
        "src_position": table(spark, "src_position", [
            {"id": 100 + v, "placement_type_id": 1,
             "placement_type_row": None if positions[v] is None else positions[v][0],
             "placement_type_column": None if positions[v] is None else positions[v][1]}
            for v in ids]),
        "src_segment_version": table(spark, "src_segment_version", [
            {"id": i, "placementversion_id": v, "audiencesegment_id": s}
            for i, (v, s) in enumerate(members) if s is not None]),
        "src_module": table(spark, "src_module", [{"id": 1, "content_group_id": 5}]),
        "src_content_group": table(spark, "src_content_group", [{"id": 5, "offer_id": 7}]),
        "src_placement_type": table(spark, "src_placement_type", [{"id": 1, "placement_type_name": "Hero "}]),
    }
    return src
