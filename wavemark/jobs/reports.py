"""Reports over the warehouse after a full first refresh: loads, then the allowlist cleanse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wavemark import settings
from wavemark.jobs.loads import fresh_warehouse
from wavemark.plans import reports as R
from wavemark.plans.refresh import run_refresh
from wavemark.sources.files import Sources
from wavemark.sources.warehouse import Warehouse


def refreshed(spark: SparkSession, source_dir: str, purpose: str) -> tuple[Warehouse, Sources]:
    """A fresh warehouse after a full first refresh."""
    wh, src = fresh_warehouse(spark, purpose), Sources(spark, source_dir)
    run_refresh(wh, src, src["allowlist"])
    return wh, src


def _tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read(t) for t in settings.TABLES}


def campaign_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each validated campaign holds: tactics, versions, offers, links and treatments."""
    return R.campaign_overview(_tables(refreshed(spark, source_dir, "overview")[0]))


def treatment_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every validated treatment with its version, tactic, campaign and offer."""
    return R.treatment_detail(_tables(refreshed(spark, source_dir, "treatment-detail")[0]))


def in_market_calendar(spark: SparkSession, source_dir: str, last_day: date = date(2027, 12, 31)) -> DataFrame:
    """Validated tactics, campaigns, versions and offers in market, by day and channel."""
    return R.in_market_calendar(_tables(refreshed(spark, source_dir, "calendar")[0]), last_day)


def missing_row_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why the validated warehouse lacks a source row."""
    wh, src = refreshed(spark, source_dir, "missing-rows")
    return R.missing_row_reasons(_tables(wh), src)
