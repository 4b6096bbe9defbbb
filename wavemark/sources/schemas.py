"""Fixed schemas of the operational source tables and the warehouse tables.

Sources are read with these schemas instead of inferring them, so a column
that changes type upstream fails the read instead of silently changing the
warehouse. Timestamps are naive UTC clock values (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_I = T.IntegerType()
_B = T.BooleanType()
_DEC = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "src_campaign": _struct(
        ("id", _L), ("name", _S), ("audience", _S), ("current_status", _S),
        ("planned_start_dt", _TS), ("planned_end_dt", _TS), ("actual_start_dt", _TS),
        ("actual_end_dt", _TS), ("created_dt", _TS), ("update_dt", _TS)),
    "src_tactic": _struct(
        ("id", _L), ("campaign_id", _L), ("name", _S), ("audience_criteria", _S),
        ("brand_name", _S), ("tactic_type", _S), ("planned_start_dt", _TS),
        ("planned_end_dt", _TS), ("actual_start_dt", _TS), ("actual_end_dt", _TS),
        ("created_dt", _TS), ("update_dt", _TS)),
    "src_version": _struct(
        ("id", _L), ("tactic_id", _L), ("module_id", _L), ("vehicle_placement_position_id", _L),
        ("language", _S), ("audience_segment", _S), ("name", _S), ("start_date", _D),
        ("end_date", _D), ("actual_start_dt", _TS), ("actual_end_dt", _TS),
        ("created_dt", _TS), ("update_dt", _TS)),
    "src_module": _struct(("id", _L), ("content_group_id", _L)),
    "src_content_group": _struct(("id", _L), ("offer_id", _L)),
    "src_segment_version": _struct(
        ("id", _L), ("placementversion_id", _L), ("audiencesegment_id", _L)),
    "src_position": _struct(
        ("id", _L), ("placement_type_id", _L), ("placement_type_row", _I),
        ("placement_type_column", _I)),
    "src_placement_type": _struct(("id", _L), ("placement_type_name", _S)),
    "src_offer": _struct(
        ("id", _L), ("value_amount_type_id", _L), ("name", _S), ("description", _S),
        ("offer_type", _S), ("current_status", _S), ("value_amount", _DEC),
        ("value_amount_type", _S), ("actual_start_dt", _TS), ("actual_end_dt", _TS),
        ("created_dt", _TS), ("update_dt", _TS)),
    "src_link": _struct(
        ("id", _L), ("tactic_id", _L), ("module_id", _L), ("original_url", _S),
        ("final_url", _S), ("linked_text", _S), ("bit_type_name", _S),
        ("outdated_flag", _B), ("created_ts", _TS)),
    "src_treatment": _struct(
        ("id", _L), ("treatment_id", _L), ("pv_id", _L), ("created_at", _TS)),
    "allowlist": _struct(("id_campaign", _L)),
    "allowlist_next": _struct(("id_campaign", _L)),
}

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "campaign": _struct(
        ("id_campaign", _L), ("campaign_name", _S), ("audience_desc", _S),
        ("primary_objective", _S), ("status", _S), ("planned_start_dte", _TS),
        ("planned_end_dte", _TS), ("actual_start_dte", _TS), ("actual_end_dte", _TS),
        ("modified_ts", _TS)),
    "tactic": _struct(
        ("id_tactic", _L), ("id_campaign", _L), ("audience_desc", _S), ("tactic_name", _S),
        ("tactic_objective", _S), ("tactic_start_dte", _D), ("tactic_end_dte", _D),
        ("tactic_status", _S), ("tactic_channel", _S), ("tactic_setup_type", _S),
        ("tactic_type", _S), ("tactic_publisher", _S), ("planned_start_dte", _D),
        ("planned_end_dte", _D), ("modified_ts", _TS)),
    "version": _struct(
        ("id_version", _L), ("id_tactic", _L), ("id_content_group", _L), ("id_offer", _L),
        ("language_desc", _S), ("audience_segment_desc", _S), ("version_name", _S),
        ("planned_start_dte", _D), ("planned_end_dte", _D), ("actual_start_dte", _TS),
        ("actual_end_dte", _TS), ("position_row", _L), ("position_column", _L),
        ("placement_type", _S), ("modified_ts", _TS)),
    "offer": _struct(
        ("id_offer", _L), ("offer_name", _S), ("offer_type", _S), ("hurdle_value", _S),
        ("hurdle_type", _S), ("promo_code", _S), ("award_value", _DEC), ("award_type", _S),
        ("status", _S), ("offer_start_dte", _D), ("offer_end_dte", _D), ("modified_ts", _TS)),
    "link": _struct(
        ("id_link", _L), ("id_version", _L), ("domain", _S), ("base_url", _S),
        ("final_url", _S), ("cta_text", _S), ("link_type", _S), ("modified_ts", _TS)),
    "treatment": _struct(
        ("id", _L), ("id_treatment", _L), ("id_version", _L), ("modified_ts", _TS)),
}

UPDATE_LOG_SCHEMA = _struct(
    ("table", _S), ("ingest_start_ts", _TS), ("ingest_end_ts", _TS), ("type", _S),
    ("count", _L), ("ids", _S))

# Side table holding the ids of batches too large to list inline.
LOADED_IDS_SCHEMA = _struct(("load", _S), ("piece", _L), ("ids", _S))

# Key of each upserted table; appended tables have none.
KEYS: dict[str, str | None] = {
    "campaign": "id_campaign",
    "tactic": "id_tactic",
    "version": "id_version",
    "offer": "id_offer",
    "link": None,
    "treatment": None,
}

# Column whose values the audit row lists: each table's first column.
ID_COLUMNS: dict[str, str] = {t: s.fieldNames()[0] for t, s in WAREHOUSE_SCHEMAS.items()}
