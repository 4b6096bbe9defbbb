"""Change capture over the source tables.

Upserted entities are captured on ``coalesce(update_dt, created_dt) > W``,
appended ones on their creation stamp alone, so edits to an existing link or
treatment are never picked up.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wavemark.plans import entities as E
from wavemark.settings import FLOOR
from wavemark.sources.files import Sources


def changed_campaigns(spark: SparkSession, source_dir: str, since: datetime = FLOOR) -> DataFrame:
    """Campaigns created or updated after ``since``, with ``change_ts``."""
    return E.changed(Sources(spark, source_dir)["src_campaign"], since)


def changed_tactics(spark: SparkSession, source_dir: str, since: datetime = FLOOR) -> DataFrame:
    """Tactics created or updated after ``since``, with ``change_ts``."""
    return E.changed(Sources(spark, source_dir)["src_tactic"], since)


def changed_versions(spark: SparkSession, source_dir: str, since: datetime = FLOOR) -> DataFrame:
    """Placement versions created or updated after ``since``, before the
    exclusion list or any enrichment, with ``change_ts``."""
    return E.changed(Sources(spark, source_dir)["src_version"], since)


def changed_offers(spark: SparkSession, source_dir: str, since: datetime = FLOOR) -> DataFrame:
    """Offers created or updated after ``since``, with ``change_ts``."""
    return E.changed(Sources(spark, source_dir)["src_offer"], since)


def new_links(spark: SparkSession, source_dir: str, since: datetime = FLOOR) -> DataFrame:
    """Links created after ``since``; outdated ones included."""
    return E.created(Sources(spark, source_dir)["src_link"], "created_ts", since)


def new_treatments(spark: SparkSession, source_dir: str, since: datetime = FLOOR) -> DataFrame:
    """Treatment rows created after ``since``, exact repeats once."""
    return E.created(Sources(spark, source_dir)["src_treatment"], "created_at", since).distinct()


def current_links(spark: SparkSession, source_dir: str, since: datetime = FLOOR) -> DataFrame:
    """Links a link load may pick up: flag exactly false, created after ``since``."""
    return E.current_links(Sources(spark, source_dir), since)
