"""Incremental loads run end to end on a fresh warehouse.

Each job creates a warehouse under the session's checkpoint folder, runs the
loads the way a scheduled refresh would (watermark from the update log,
materialized batch, upsert or append, commit with the audit row) and returns
a table or log of the result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wavemark import settings
from wavemark.operators.watermark import watermarks
from wavemark.plans.backfill import monthly_version_backfill
from wavemark.plans.refresh import refresh_table, refresh_tables, run_refresh, succeeded, watermark_moves
from wavemark.session import scratch_folder
from wavemark.sources.files import Sources
from wavemark.sources.warehouse import Warehouse


def fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """An empty warehouse in a new folder under the checkpoint folder."""
    return Warehouse(spark, scratch_folder(spark, purpose))


def _load_one(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    wh = fresh_warehouse(spark, f"{table}-refresh")
    refresh_table(wh, Sources(spark, source_dir), table)
    return wh.read(table)


def campaign_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """First incremental campaign load; the warehouse campaign table after it."""
    return _load_one(spark, source_dir, "campaign")


def tactic_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """First incremental tactic load; the warehouse tactic table after it."""
    return _load_one(spark, source_dir, "tactic")


def version_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """First incremental version load; the warehouse version table after it."""
    return _load_one(spark, source_dir, "version")


def offer_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """First incremental offer load; the warehouse offer table after it."""
    return _load_one(spark, source_dir, "offer")


def link_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """First incremental link load; the warehouse link table after it."""
    return _load_one(spark, source_dir, "link")


def treatment_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """First incremental treatment load; the warehouse treatment table after it."""
    return _load_one(spark, source_dir, "treatment")


def audit_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The update log after the six loads of a first run: one row per
    non-empty load with its count and ids."""
    wh = fresh_warehouse(spark, "audit")
    succeeded(refresh_tables(wh, Sources(spark, source_dir)))
    return wh.update_log()


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full first run (six loads, then the allowlist cleanse); its report."""
    wh = fresh_warehouse(spark, "full-refresh")
    src = Sources(spark, source_dir)
    return run_refresh(wh, src, src["allowlist"])


def watermark_lookup(spark: SparkSession, source_dir: str,
                     first_run: datetime = datetime(2024, 7, 1),
                     second_run: datetime = datetime(2027, 1, 1)) -> DataFrame:
    """Per table, the watermark the next run will use, after a run at
    ``first_run`` that saw only changes up to then and a run at
    ``second_run`` over everything."""
    wh = fresh_warehouse(spark, "watermarks")
    src = Sources(spark, source_dir)
    succeeded(refresh_tables(wh, src, start=first_run, until=first_run))
    succeeded(refresh_tables(wh, src, start=second_run))
    return watermarks(wh.update_log(), settings.TABLES)


def watermark_advance(spark: SparkSession, source_dir: str,
                      first_run: datetime = datetime(2024, 7, 1),
                      run: datetime = datetime(2027, 1, 1)) -> DataFrame:
    """How each watermark moves in a run at ``run`` that follows a run at
    ``first_run``: to the run start where rows loaded, else unchanged."""
    wh = fresh_warehouse(spark, "watermark-advance")
    src = Sources(spark, source_dir)
    succeeded(refresh_tables(wh, src, start=first_run, until=first_run))
    return watermark_moves(wh, src, start=run)


def version_monthly_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The version table after monthly bounded loads from 2022-01 to 2026-12."""
    wh = fresh_warehouse(spark, "version-backfill")
    monthly_version_backfill(wh, Sources(spark, source_dir), (2022, 1), (2026, 12))
    return wh.read("version")


def load_history(spark: SparkSession, source_dir: str,
                 first_run: datetime = datetime(2024, 7, 1),
                 second_run: datetime = datetime(2027, 1, 1)) -> DataFrame:
    """Per table and run of two successive runs (one at ``first_run`` seeing
    changes up to then, one at ``second_run``): the watermark each run read,
    its rows and its duration, from the update log."""
    from wavemark.operators.audit import load_history as history

    wh = fresh_warehouse(spark, "history")
    src = Sources(spark, source_dir)
    succeeded(refresh_tables(wh, src, start=first_run, until=first_run))
    succeeded(refresh_tables(wh, src, start=second_run))
    return history(wh.update_log(), settings.FLOOR)
