"""Entity extracts: changed source rows reshaped into warehouse rows.

Each function takes source frames and a watermark (and an optional upper
bound) and returns a lazy DataFrame with the warehouse table's columns in
order. The change filter is applied to the driving table before any join, in
a form the scan can push down.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavemark import settings
from wavemark.functions.columns import (
    audience_text,
    changed_since,
    created_since,
    is_false,
    offer_name,
    url_domain,
)
from wavemark.operators.merge import collapse, looked_up, settle_repeats
from wavemark.operators.ranking import ranks
from wavemark.session import written_once

Frames = Mapping[str, DataFrame]
Materialize = Callable[[DataFrame], DataFrame]


def changed(df: DataFrame, since: datetime, until: datetime | None = None) -> DataFrame:
    """Rows created or updated in ``(since, until]``, all columns, plus
    ``change_ts = coalesce(update_dt, created_dt)``."""
    return (df.filter(changed_since("update_dt", "created_dt", since, until))
            .withColumn("change_ts", F.coalesce("update_dt", "created_dt")))


def created(df: DataFrame, column: str, since: datetime, until: datetime | None = None) -> DataFrame:
    """Insert-only capture: rows whose ``column`` stamp is in ``(since, until]``."""
    return df.filter(created_since(column, since, until))


def campaign_extract(src: Frames, since: datetime, until: datetime | None = None) -> DataFrame:
    """Changed campaigns as warehouse campaign rows; dates are not cast."""
    c = src["src_campaign"].filter(changed_since("update_dt", "created_dt", since, until))
    return c.select(
        F.col("id").cast("long").alias("id_campaign"),
        F.col("name").alias("campaign_name"),
        F.col("audience").alias("audience_desc"),
        F.lit("").alias("primary_objective"),
        F.col("current_status").alias("status"),
        F.col("planned_start_dt").alias("planned_start_dte"),
        F.col("planned_end_dt").alias("planned_end_dte"),
        F.col("actual_start_dt").alias("actual_start_dte"),
        F.col("actual_end_dt").alias("actual_end_dte"),
        F.coalesce("update_dt", "created_dt").alias("modified_ts"))


def tactic_extract(src: Frames, since: datetime, until: datetime | None = None) -> DataFrame:
    """Changed tactics as warehouse tactic rows.

    Selected on the coalesced stamp but ``modified_ts`` is the bare
    ``update_dt``, so a never-updated tactic stores NULL. One ``select``,
    because ``tactic_type`` is both an input column and a different output.
    """
    t = src["src_tactic"].filter(changed_since("update_dt", "created_dt", since, until))
    return t.select(
        F.col("id").alias("id_tactic"),
        F.col("campaign_id").alias("id_campaign"),
        audience_text("audience_criteria", "brand_name").alias("audience_desc"),
        F.col("name").alias("tactic_name"),
        F.lit("").alias("tactic_objective"),
        F.to_date("actual_start_dt").alias("tactic_start_dte"),
        F.to_date("actual_end_dt").alias("tactic_end_dte"),
        F.lit(settings.TACTIC_STATUS).alias("tactic_status"),
        F.col("tactic_type").alias("tactic_channel"),
        F.lit(settings.TACTIC_SETUP_TYPE).alias("tactic_setup_type"),
        F.lit(settings.TACTIC_TYPE).alias("tactic_type"),
        F.lit(settings.TACTIC_PUBLISHER).alias("tactic_publisher"),
        F.to_date("planned_start_dt").alias("planned_start_dte"),
        F.to_date("planned_end_dt").alias("planned_end_dte"),
        F.col("update_dt").alias("modified_ts"))


def offer_extract(src: Frames, since: datetime, until: datetime | None = None) -> DataFrame:
    """Changed offers as warehouse offer rows, distinct.

    The amount type's name is read from the offer itself, so no lookup join
    is needed.
    """
    o = src["src_offer"].filter(changed_since("update_dt", "created_dt", since, until))
    return o.select(
        F.col("id").alias("id_offer"),
        offer_name("name", "description").alias("offer_name"),
        F.col("offer_type"),
        F.lit("").alias("hurdle_value"),
        F.lit("").alias("hurdle_type"),
        F.lit("").alias("promo_code"),
        F.col("value_amount").alias("award_value"),
        F.col("value_amount_type").alias("award_type"),
        F.col("current_status").alias("status"),
        F.to_date("actual_start_dt").alias("offer_start_dte"),
        F.to_date("actual_end_dt").alias("offer_end_dte"),
        F.coalesce("update_dt", "created_dt").alias("modified_ts")).distinct()


def current_links(src: Frames, since: datetime, until: datetime | None = None) -> DataFrame:
    """Links a link load may pick up: flag exactly false, created in the window."""
    return src["src_link"].filter(is_false("outdated_flag") & created_since("created_ts", since, until))


def link_version_pairs(links: DataFrame, versions: DataFrame) -> DataFrame:
    """Links joined to every version with equal tactic and module (NULL matches nothing)."""
    v = versions.select(
        F.col("id").alias("_vid"), F.col("tactic_id").alias("_vt"), F.col("module_id").alias("_vm"))
    return links.join(v, (links["tactic_id"] == v["_vt"]) & (links["module_id"] == v["_vm"]), "inner")


def link_extract(src: Frames, since: datetime, until: datetime | None = None) -> DataFrame:
    """New current links as warehouse link rows, one per matching version.

    Versions are matched whole, changed or not and with no exclusion list.
    A (tactic, module) pair shared by many links and versions is a skewed
    join key; adaptive execution splits its partition.

    Two pairs give the same row only if a link or a version stands several times
    in its source. Only then are the wide rows shuffled once more to drop repeats;
    looking for such ids reads just the ids, when this function is called.
    """
    links, versions = current_links(src, since, until), src["src_version"]
    rows = link_version_pairs(links, versions).select(
        F.col("id").alias("id_link"),
        F.col("_vid").alias("id_version"),
        url_domain("original_url").alias("domain"),
        F.col("original_url").alias("base_url"),
        F.col("final_url"),
        F.col("linked_text").alias("cta_text"),
        F.col("bit_type_name").alias("link_type"),
        F.col("created_ts").alias("modified_ts"))
    repeated = _repeated_ids(links).unionByName(_repeated_ids(versions))
    return rows if repeated.isEmpty() else rows.distinct()


def _repeated_ids(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")


def treatment_extract(src: Frames, since: datetime, until: datetime | None = None) -> DataFrame:
    """New treatment-to-version rows as warehouse rows, exact repeats removed.

    Only rows whose id stands several times can be repeats, so a batch shuffles no others.
    """
    t = created(src["src_treatment"], "created_at", since, until)
    rows = t.select(
        F.col("id"),
        F.col("treatment_id").alias("id_treatment"),
        F.col("pv_id").alias("id_version"),
        F.col("created_at").alias("modified_ts"))
    return rows.distinct() if rows.isStreaming else settle_repeats(rows, "id", DataFrame.distinct)


# ----------------------------------------------------------------- versions


def excluded_versions(version: DataFrame, excluded: Sequence[int] = settings.EXCLUDED_TACTICS) -> DataFrame:
    """Versions a version load drops for their tactic: NULL or on the list.

    With an empty list nothing is dropped, NULL tactics included.
    """
    if not excluded:
        return version.filter(F.lit(False)).select(
            F.col("id").alias("id_version"), F.col("tactic_id").alias("id_tactic"),
            F.lit(None).cast("string").alias("reason"))
    t = F.col("tactic_id")
    dropped = version.filter(t.isNull() | t.isin(list(excluded)))
    return dropped.select(
        F.col("id").alias("id_version"), F.col("tactic_id").alias("id_tactic"),
        F.when(t.isNull(), F.lit("null_tactic")).otherwise(F.lit("excluded")).alias("reason"))


def keep_tactics(version: DataFrame, excluded: Sequence[int]) -> DataFrame:
    """Versions whose tactic passes SQL ``NOT IN (list)``: NULL tactics fail it."""
    if not excluded:
        return version
    return version.filter(~F.col("tactic_id").isin(list(excluded)))


def content_lookup(version: DataFrame, module: DataFrame, group: DataFrame) -> DataFrame:
    """Add ``id_content_group`` and ``id_offer`` through module -> content group.

    Both are NULL when a hop misses. The narrow lookup tables are joined with each
    other first, so the versions are joined once.
    """
    m = module.select(F.col("id").alias("_mid"), F.col("content_group_id").alias("_cg"))
    g = group.select(F.col("id").alias("id_content_group"), F.col("offer_id").alias("id_offer"))
    content = looked_up(m.join(g, m["_cg"] == g["id_content_group"], "left").drop("_cg"))
    return version.join(content, version["module_id"] == content["_mid"], "left").drop("_mid")


def placement_lookup(version: DataFrame, position: DataFrame, ptype: DataFrame) -> DataFrame:
    """Add ``placement_type_row``, ``placement_type_column`` and ``placement_type``
    through position -> placement type; NULL when a hop misses."""
    p = position.select(
        F.col("id").alias("_pid"), F.col("placement_type_id").alias("_ptid"),
        "placement_type_row", "placement_type_column")
    t = ptype.select(F.col("id").alias("_tid"), F.col("placement_type_name").alias("placement_type"))
    place = looked_up(p.join(t, p["_ptid"] == t["_tid"], "left").drop("_ptid", "_tid"))
    return version.join(place, version["vehicle_placement_position_id"] == place["_pid"], "left").drop("_pid")


def segment_fanout(version: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row per (version, segment) membership; one row with a NULL segment
    for a version in none."""
    b = bridge.select(F.col("placementversion_id").alias("_pv"), "audiencesegment_id")
    return version.join(b, version["id_version"] == b["_pv"], "left").drop("_pv")


# Columns that tell captured versions apart or place them, not stored.
_LAYOUT = ("_row", "placement_type_row", "placement_type_column")

VERSION_COLUMNS = (
    "id_version", "id_tactic", "id_content_group", "id_offer", "language_desc",
    "audience_segment_desc", "version_name", "planned_start_dte", "planned_end_dte",
    "actual_start_dte", "actual_end_dte", "position_row", "position_column",
    "placement_type", "modified_ts")


@dataclass(frozen=True)
class VersionBatch:
    """Changed versions, and their places in the audience segments.

    ``captured`` has one wide row per changed version. ``members`` has one
    narrow row per segment membership: ``id_version``, ``audiencesegment_id``
    and the two positions. Only the narrow rows are fanned out and ranked.
    """

    captured: DataFrame
    members: DataFrame

    def rows(self) -> DataFrame:
        """One wide row per segment membership, with the segment id."""
        return self._completed(self.members)

    def stored(self, members: DataFrame | None = None) -> DataFrame:
        """One warehouse row per version: that with the greatest (position_row,
        position_column). ``members`` may be a written copy of the narrow rows."""
        members = self.members if members is None else members
        greatest = ["position_row", "position_column", "_row"]
        best = collapse(members.select("id_version", *greatest), "id_version", greatest)
        return self._completed(best).select(*VERSION_COLUMNS)

    def _completed(self, members: DataFrame) -> DataFrame:
        return self.captured.drop(*_LAYOUT[1:]).join(members.drop("id_version"), "_row").drop("_row")


def version_batch(src: Frames, since: datetime, until: datetime | None = None,
                  excluded: Sequence[int] = settings.EXCLUDED_TACTICS,
                  materialize: Materialize = written_once, run: Column | None = None) -> VersionBatch:
    """Captures the versions changed in the window and ranks them.

    Positions rank only this batch, per segment (segmentless rows form one
    group), by layout row and by layout column, NULL last, ties by version id.
    ``run``, an integer expression over the source columns, splits the rows
    into several batches ranked separately, kept as column ``run``.
    """
    v = src["src_version"].filter(changed_since("update_dt", "created_dt", since, until))
    v = keep_tactics(v, excluded)
    v = v.withColumn("run", F.lit(0) if run is None else run)
    v = content_lookup(v, src["src_module"], src["src_content_group"])
    v = placement_lookup(v, src["src_position"], src["src_placement_type"])
    captured = materialize(v.select(
        F.monotonically_increasing_id().alias("_row"),
        F.col("id").alias("id_version"),
        F.col("tactic_id").alias("id_tactic"),
        "id_content_group", "id_offer",
        F.coalesce("language", F.lit(settings.DEFAULT_LANGUAGE)).alias("language_desc"),
        F.col("audience_segment").alias("audience_segment_desc"),
        F.col("name").alias("version_name"),
        F.col("start_date").alias("planned_start_dte"),
        F.col("end_date").alias("planned_end_dte"),
        F.col("actual_start_dt").alias("actual_start_dte"),
        F.col("actual_end_dt").alias("actual_end_dte"),
        "placement_type_row", "placement_type_column", "placement_type",
        F.coalesce("update_dt", "created_dt").alias("modified_ts"),
        *([] if run is None else ["run"])))
    groups = ["audiencesegment_id"] if run is None else ["run", "audiencesegment_id"]
    narrow = captured.select("id_version", *_LAYOUT, *groups[:-1])
    members = ranks(
        segment_fanout(narrow, src["src_segment_version"]), groups,
        {"position_row": "placement_type_row", "position_column": "placement_type_column"},
        ["id_version", "_row"], materialize)
    return VersionBatch(captured.drop("run"), members.drop(*_LAYOUT[1:]))


def version_extract(src: Frames, since: datetime, until: datetime | None = None,
                    excluded: Sequence[int] = settings.EXCLUDED_TACTICS,
                    materialize: Materialize = written_once) -> DataFrame:
    """Changed versions as warehouse version rows, one per segment membership."""
    return version_batch(src, since, until, excluded, materialize).rows().select(*VERSION_COLUMNS)


def version_collapse(extract: DataFrame) -> DataFrame:
    """One row per version: the row with the greatest (position_row,
    position_column), taken whole."""
    out = collapse(extract, "id_version", ["position_row", "position_column"])
    return out.select(*VERSION_COLUMNS)
