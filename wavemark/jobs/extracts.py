"""Entity extracts and the lookups, columns and matches they are built from."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemark import settings
from wavemark.functions.columns import audience_text, offer_name, url_domain
from wavemark.plans import entities as E
from wavemark.settings import FLOOR
from wavemark.sources.files import Sources


def campaign_extract(spark: SparkSession, source_dir: str, since: datetime = FLOOR) -> DataFrame:
    """Changed campaigns as warehouse campaign rows."""
    return E.campaign_extract(Sources(spark, source_dir), since)


def tactic_extract(spark: SparkSession, source_dir: str, since: datetime = FLOOR) -> DataFrame:
    """Changed tactics as warehouse tactic rows with fixed publisher metadata."""
    return E.tactic_extract(Sources(spark, source_dir), since)


def offer_extract(spark: SparkSession, source_dir: str, since: datetime = FLOOR) -> DataFrame:
    """Changed offers as warehouse offer rows with the combined offer name."""
    return E.offer_extract(Sources(spark, source_dir), since)


def link_extract(spark: SparkSession, source_dir: str, since: datetime = FLOOR) -> DataFrame:
    """New current links, one warehouse row per matching placement version."""
    return E.link_extract(Sources(spark, source_dir), since)


def treatment_extract(spark: SparkSession, source_dir: str, since: datetime = FLOOR) -> DataFrame:
    """New treatment-to-version rows as warehouse rows, exact repeats once."""
    return E.treatment_extract(Sources(spark, source_dir), since)


def version_extract(spark: SparkSession, source_dir: str, since: datetime = FLOOR,
                    excluded: Sequence[int] = settings.EXCLUDED_TACTICS) -> DataFrame:
    """Changed placement versions as warehouse rows, one per segment membership."""
    return E.version_extract(Sources(spark, source_dir), since, None, excluded)


def version_collapse(spark: SparkSession, source_dir: str, since: datetime = FLOOR,
                     excluded: Sequence[int] = settings.EXCLUDED_TACTICS) -> DataFrame:
    """One warehouse row per changed version: the row with the greatest positions."""
    return E.version_collapse(E.version_extract(Sources(spark, source_dir), since, None, excluded))


def version_positions(spark: SparkSession, source_dir: str, since: datetime = FLOOR,
                      excluded: Sequence[int] = settings.EXCLUDED_TACTICS) -> DataFrame:
    """In-batch positions of changed versions within each audience segment."""
    batch = E.version_batch(Sources(spark, source_dir), since, None, excluded)
    return batch.members.select("id_version", "audiencesegment_id", "position_row", "position_column")


def version_exclusion(spark: SparkSession, source_dir: str,
                      excluded: Sequence[int] = settings.EXCLUDED_TACTICS) -> DataFrame:
    """Versions a version load drops for a NULL or excluded tactic."""
    return E.excluded_versions(Sources(spark, source_dir)["src_version"], excluded)


def tactic_audience_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every tactic, the stored audience text."""
    t = Sources(spark, source_dir)["src_tactic"]
    return t.select(F.col("id").alias("id_tactic"),
                    audience_text("audience_criteria", "brand_name").alias("audience_desc"))


def offer_name_concat(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every offer, the stored offer name."""
    o = Sources(spark, source_dir)["src_offer"]
    return o.select(F.col("id").alias("id_offer"), offer_name("name", "description").alias("offer_name"))


def link_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every link, the leading URL segment stored as its domain."""
    link = Sources(spark, source_dir)["src_link"]
    return link.select(F.col("id").alias("id_link"), F.col("original_url").alias("base_url"),
                       url_domain("original_url").alias("domain"))


def version_content_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every version, its content group and offer through the module chain."""
    src = Sources(spark, source_dir)
    out = E.content_lookup(src["src_version"], src["src_module"], src["src_content_group"])
    return out.select(F.col("id").alias("id_version"), "id_content_group", "id_offer")


def version_placement_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every version, its layout position and placement type name."""
    src = Sources(spark, source_dir)
    out = E.placement_lookup(src["src_version"], src["src_position"], src["src_placement_type"])
    return out.select(F.col("id").alias("id_version"), "placement_type_row",
                      "placement_type_column", "placement_type")


def version_segment_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every version, its segment count and the rows it yields in a load.

    The bridge is counted per version first (map-side partial aggregation),
    so a version in many segments never gathers its rows in one task.
    """
    src = Sources(spark, source_dir)
    counts = (src["src_segment_version"].groupBy("placementversion_id")
              .agg(F.count(F.lit(1)).alias("segments")))
    v = src["src_version"].select(F.col("id").alias("id_version"))
    out = v.join(counts, v["id_version"] == counts["placementversion_id"], "left")
    segments = F.coalesce("segments", F.lit(0)).cast("long")
    return out.select("id_version", segments.alias("segments"),
                      F.greatest(segments, F.lit(1)).cast("long").alias("load_rows"))


def link_version_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every link paired with every version sharing its tactic and module."""
    src = Sources(spark, source_dir)
    pairs = E.link_version_pairs(src["src_link"], src["src_version"])
    return pairs.select(F.col("id").alias("id_link"), F.col("_vid").alias("id_version"),
                        F.col("tactic_id").alias("id_tactic"), F.col("module_id").alias("id_module"))


def unmatched_links(spark: SparkSession, source_dir: str, since: datetime = FLOOR) -> DataFrame:
    """Current links after ``since`` that match no version and so never load."""
    src = Sources(spark, source_dir)
    links = E.current_links(src, since)
    v = src["src_version"].select(F.col("tactic_id").alias("_vt"), F.col("module_id").alias("_vm"))
    lost = links.join(v, (links["tactic_id"] == v["_vt"]) & (links["module_id"] == v["_vm"]),
                      "left_anti")
    return lost.select(F.col("id").alias("id_link"), F.col("tactic_id").alias("id_tactic"),
                       F.col("module_id").alias("id_module"), "created_ts")


def links_lost_to_late_versions(spark: SparkSession, source_dir: str,
                                first_run: datetime = datetime(2024, 7, 1)) -> DataFrame:
    """Links that a load at ``first_run`` read but could not match, because
    every version they match was created later; the next load starts after
    them, so they are never stored. One row per (lost link, late version).
    """
    src = Sources(spark, source_dir)
    links = E.current_links(src, FLOOR, first_run)
    versions = src["src_version"]
    early = versions.filter(F.col("created_dt") <= F.lit(first_run.isoformat(sep=" ")).cast(
        "timestamp_ntz")).select(F.col("tactic_id").alias("_et"), F.col("module_id").alias("_em"))
    unseen = links.join(early, (links["tactic_id"] == early["_et"]) & (links["module_id"] == early["_em"]),
                        "left_anti")
    v = versions.select(F.col("id").alias("_vid"), F.col("tactic_id").alias("_vt"),
                        F.col("module_id").alias("_vm"), F.col("created_dt").alias("_vc"))
    pairs = unseen.join(v, (unseen["tactic_id"] == v["_vt"]) & (unseen["module_id"] == v["_vm"]),
                        "inner")
    return pairs.select(F.col("id").alias("id_link"), F.col("_vid").alias("id_version"),
                        F.col("created_ts").alias("link_created_ts"),
                        F.col("_vc").alias("version_created_dt"))
