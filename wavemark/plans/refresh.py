"""Incremental loads of the six warehouse tables and the full refresh run.

One generic load does what each table needs: read the table's watermark from
the update log, extract the batch changed since then, materialize it once,
stop if it is empty, upsert or append it, and commit the data together with
its audit row. A failed table is reported and does not stop the others; the
allowlist cleanse runs only when every load succeeded.
"""

from __future__ import annotations

import traceback
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark import settings
from wavemark.operators.audit import audit_row
from wavemark.operators.merge import newest
from wavemark.plans import entities as E
from wavemark.session import written_once
from wavemark.sources.schemas import ID_COLUMNS, KEYS
from wavemark.sources.warehouse import BATCH, Entry, Warehouse

Hook = Callable[[str, str], None]


def utc_now() -> datetime:
    """The current naive UTC time, the clock of a run."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _no_hook(table: str, step: str) -> None:
    return None


@dataclass(frozen=True)
class Batch:
    """What one load has read.

    ``rows`` are the rows that the load counts and lists; ``stored`` makes from
    a written copy of them the rows to store, one per key for upserted tables.
    """

    rows: DataFrame
    stored: Callable[[DataFrame], DataFrame]


def read_batch(table: str, sources: Mapping[str, DataFrame], since: datetime, until: datetime | None = None,
               materialize: E.Materialize = written_once) -> Batch:
    """The changes of one table in ``(since, until]``, reshaped into warehouse rows.

    If a key stands several times in the batch, the row changed last is stored;
    a version in several segments takes its greatest positions.
    """
    if table == "version":
        versions = E.version_batch(sources, since, until, materialize=materialize)
        return Batch(versions.members, versions.stored)
    extract = {"campaign": E.campaign_extract, "tactic": E.tactic_extract, "offer": E.offer_extract,
               "link": E.link_extract, "treatment": E.treatment_extract}[table]
    key = KEYS[table]
    return Batch(extract(sources, since, until), lambda rows: newest(rows, key) if key else rows)


@dataclass(frozen=True)
class LoadResult:
    """Outcome of one table's load."""

    table: str
    status: str          # 'ok', 'empty' or 'failed'
    batch_rows: int
    watermark: datetime | None
    error: str | None = None


class RefreshFailed(RuntimeError):
    """Raised at the end of a run in which at least one load failed."""

    def __init__(self, failed: list[LoadResult], report_path: str | None) -> None:
        errors = "; ".join(f"{r.table}: {r.error}" for r in failed)
        super().__init__(f"loads failed: {errors}" + (f"; report at {report_path}" if report_path else ""))
        self.failed = failed
        self.report_path = report_path


def refresh_table(warehouse: Warehouse, sources: Mapping[str, DataFrame], table: str,
                  start: datetime | None = None, until: datetime | None = None,
                  clock: Callable[[], datetime] = utc_now, hook: Hook = _no_hook) -> LoadResult:
    """Load one table incrementally and commit it with its audit row.

    ``start`` is the run's start stamp (read from ``clock`` when omitted),
    ``until`` an optional upper bound on the change stamps. ``hook(table,
    step)`` is called at 'start', 'before_write', 'data_written' and
    'logged'; raising from it aborts the load at that point.
    """
    with warehouse.working():
        start = clock() if start is None else start
        state = warehouse.state(table)
        since = warehouse.watermark(table, settings.FLOOR)
        hook(table, "start")
        batch = read_batch(table, sources, since, until, lambda df: warehouse.materialize(
            df, warehouse.new_folder(table, "work")))
        path = warehouse.new_folder(table, BATCH)
        n = warehouse.write(batch.rows, path)
        if n == 0:
            return LoadResult(table, "empty", 0, since)
        rows = warehouse.spark.read.schema(batch.rows.schema).parquet(path)
        hook(table, "before_write")
        if KEYS[table]:
            entry = warehouse.change(table, batch.stored(rows), state)
        else:
            entry = Entry(table, BATCH, path, n, state)
        load = path.rsplit("/", 1)[-1]
        ids = warehouse.write_ids(rows.select(F.lit(load).alias("load"), F.col(ID_COLUMNS[table]).alias("id")))
        log_row = audit_row(warehouse.spark, table, start, max(start, clock()), n, load)
        hook(table, "data_written")
        warehouse.commit([entry, ids], log_row)
        hook(table, "logged")
    warehouse.fold(table)
    return LoadResult(table, "ok", n, since)


def refresh_tables(warehouse: Warehouse, sources: Mapping[str, DataFrame],
                   tables: Iterable[str] = settings.TABLES, start: datetime | None = None,
                   until: datetime | None = None, clock: Callable[[], datetime] = utc_now,
                   hook: Hook = _no_hook, parallel: bool = True) -> list[LoadResult]:
    """Load several tables; a failure is recorded and the rest still run.

    The loads are independent (each reads its own sources and writes its own
    table), so by default they are submitted from threads and run as
    concurrent Spark jobs; results are returned in the order of ``tables``.
    """
    start = clock() if start is None else start
    names = list(tables)

    def one(table: str) -> LoadResult:
        try:
            return refresh_table(warehouse, sources, table, start, until, clock, hook)
        except Exception as exc:  # reported per table, raised at the end of the run
            detail = "".join(traceback.format_exception_only(type(exc), exc)).strip()
            return LoadResult(table, "failed", 0, None, detail)

    if not parallel or len(names) < 2:
        return [one(t) for t in names]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return list(pool.map(one, names))


def succeeded(results: list[LoadResult]) -> list[LoadResult]:
    """The results, or :class:`RefreshFailed` if a load failed."""
    failed = [r for r in results if r.status == "failed"]
    if failed:
        raise RefreshFailed(failed, None)
    return results


REPORT_SCHEMA = "table string, status string, batch_rows long, rows_after long, error string"


def run_refresh(warehouse: Warehouse, sources: Mapping[str, DataFrame], allowlist: DataFrame,
                start: datetime | None = None, clock: Callable[[], datetime] = utc_now,
                hook: Hook = _no_hook, raise_on_failure: bool = True) -> DataFrame:
    """The full refresh: six loads, then the allowlist cleanse, then a report.

    The cleanse runs only if every load succeeded, so a failed tactic load
    cannot make the cleanse delete the versions of tactics it did not load.
    The report (table, status, batch_rows, rows_after, error) is written under
    ``<root>/_reports``; the run then raises :class:`RefreshFailed` if any
    load failed.
    """
    from wavemark.plans.cleanse import cleanse

    start = clock() if start is None else start
    results = refresh_tables(warehouse, sources, settings.TABLES, start, None, clock, hook)
    failed = [r for r in results if r.status == "failed"]
    if not failed:
        cleanse(warehouse, allowlist, hook=hook)
    spark = warehouse.spark
    report = spark.createDataFrame(
        [(r.table, r.status, r.batch_rows, warehouse.rows(r.table), r.error) for r in results],
        REPORT_SCHEMA)
    report_path = warehouse.path("_reports", f"run-{start.strftime('%Y%m%dT%H%M%S%f')}")
    report.coalesce(1).write.mode("overwrite").parquet(report_path)
    written = spark.read.schema(REPORT_SCHEMA).parquet(report_path)
    if failed and raise_on_failure:
        raise RefreshFailed(failed, report_path)
    return written


def watermark_moves(warehouse: Warehouse, sources: Mapping[str, DataFrame],
                    start: datetime | None = None,
                    clock: Callable[[], datetime] = utc_now) -> DataFrame:
    """Run the six loads once and show each table's watermark before and after."""
    from wavemark.operators.watermark import watermarks

    spark = warehouse.spark
    before = spark.createDataFrame(
        watermarks(warehouse.update_log(), settings.TABLES).collect(),
        "table string, before timestamp_ntz")
    results = succeeded(refresh_tables(warehouse, sources, settings.TABLES, start, None, clock))
    after = watermarks(warehouse.update_log(), settings.TABLES).withColumnRenamed(
        "watermark", "after")
    loaded = spark.createDataFrame(
        [(r.table, r.batch_rows) for r in results], "table string, loaded long")
    return (before.join(after, "table").join(loaded, "table")
            .select("table", "before", "after", F.col("loaded").cast("long")))
