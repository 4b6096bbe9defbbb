"""Month-by-month backfill of the version table in one distributed pass.

A backfill replays what monthly bounded loads would do: the run of month k
has clock and upper bound U_k, the first instant of the next month, and
reads the changes after the previous run's logged start. Every version
therefore belongs to exactly one run, the first U_k at or after its change
stamp, and positions are ranked within that run's batch only.

Instead of sixty sequential jobs, each version's run is computed as a column
and all runs are ranked, collapsed and merged in one pass: positions rank
within (run, segment), and one update_log row per non-empty run is written
in the same commit as the table, with the counts and ids of that run. The
starting watermark is read back from the update log, so a backfill resumes
after the last logged run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavemark import settings
from wavemark.functions.columns import timestamp_literal
from wavemark.plans import entities as E
from wavemark.plans.refresh import LoadResult, utc_now
from wavemark.sources.warehouse import Warehouse


def month_starts(first: tuple[int, int], last: tuple[int, int]) -> list[datetime]:
    """First instants of the months after each month from ``first`` to ``last``."""
    (y, m), out = first, []
    while (y, m) <= last:
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(datetime(y, m, 1))
    return out


def _month_index(ts: datetime) -> int:
    return ts.year * 12 + ts.month - 1


def _run_of(stamp: Column, first_bound: datetime) -> Column:
    """Month index of the first month start at or after ``stamp``, at least
    the first run's."""
    before = stamp - F.expr("INTERVAL 1 MICROSECOND")
    idx = F.year(before) * 12 + F.month(before)
    return F.greatest(idx, F.lit(_month_index(first_bound))).cast("long")


def _bound(run: Column) -> Column:
    return F.make_timestamp_ntz(
        F.floor(run / 12).cast("int"), (run % 12 + 1).cast("int"), F.lit(1),
        F.lit(0), F.lit(0), F.lit(0))


def monthly_version_backfill(warehouse: Warehouse, sources: Mapping[str, DataFrame],
                             first: tuple[int, int], last: tuple[int, int],
                             clock: Callable[[], datetime] = utc_now) -> list[LoadResult]:
    """Backfill the version table for months ``first`` to ``last`` (year, month)."""
    table = "version"
    with warehouse.working():
        state = warehouse.state(table)
        since = warehouse.watermark(table, settings.FLOOR)
        bounds = [b for b in month_starts(first, last) if b > since]
        if not bounds:
            return []
        versions = E.version_batch(
            sources, since, bounds[-1], run=_run_of(F.coalesce("update_dt", "created_dt"), bounds[0]),
            materialize=lambda df: warehouse.materialize(df, warehouse.new_folder(table, "work")))
        attempt = warehouse.new_folder(table, "work")
        members = warehouse.materialize(versions.members, attempt)
        per_run = members.groupBy("run").agg(F.count("*").alias("count"))
        counts = {r["run"]: r["count"] for r in per_run.collect()}
        if not counts:
            return []
        # A version changes in one run only, so the runs' order does not matter to what is stored.
        entry = warehouse.change(table, versions.stored(members), state)
        load = F.concat(F.lit(attempt.rsplit("/", 1)[-1] + "-"), F.col("run").cast("string"))
        ids = warehouse.write_ids(members.select(load.alias("load"), F.col("id_version").alias("id")))
        log_rows = per_run.select(
            F.lit(table).alias("table"),
            _bound(F.col("run")).alias("ingest_start_ts"),
            F.greatest(timestamp_literal(clock()), _bound(F.col("run"))).alias("ingest_end_ts"),
            F.lit(settings.LOG_TYPE).alias("type"),
            F.col("count"),
            F.lit(None).cast("string").alias("ids"),
            load.alias("load"))
        warehouse.commit([entry, ids], log_rows)
    return [LoadResult(table, "ok", int(counts[k]), since) for k in sorted(counts)]
