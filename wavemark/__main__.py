"""Command line: ``python -m wavemark <command> --sources DIR --warehouse DIR``.

Commands:

* ``refresh``  - the six incremental loads, the allowlist cleanse and the run report;
* ``load``     - incremental loads of the named tables only (``--tables``);
* ``cleanse``  - the allowlist cleanse of the committed tables;
* ``backfill`` - the month-by-month version backfill (``--first 2022-01 --last 2026-12``);
* ``compact``  - fold each append table's batches into one snapshot.

The session is taken from ``spark-submit`` (or created locally); the
checkpoint folder is read from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from wavemark import settings


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="wavemark", description=__doc__.splitlines()[0])
    p.add_argument("command", choices=["refresh", "load", "cleanse", "backfill", "compact"])
    p.add_argument("--sources", required=True, help="folder of <name>.parquet source tables")
    p.add_argument("--warehouse", required=True, help="warehouse root folder")
    p.add_argument("--tables", default=",".join(settings.TABLES),
                   help="comma-separated tables for 'load' and 'compact'")
    p.add_argument("--first", default="2022-01", help="first month of a backfill, YYYY-MM")
    p.add_argument("--last", default="2026-12", help="last month of a backfill, YYYY-MM")
    args = p.parse_args(argv)
    args.tables = [t.strip() for t in args.tables.split(",") if t.strip()]
    unknown = [t for t in args.tables if t not in settings.TABLES]
    if unknown:
        p.error(f"unknown tables: {', '.join(unknown)}")
    return args


def _month(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    from pyspark.sql import SparkSession

    from wavemark.plans.backfill import monthly_version_backfill
    from wavemark.plans.cleanse import cleanse
    from wavemark.plans.refresh import RefreshFailed, refresh_tables, run_refresh
    from wavemark.session import apply_recommended, checkpoint_root
    from wavemark.sources.files import Sources
    from wavemark.sources.warehouse import Warehouse

    spark = SparkSession.builder.appName(f"wavemark-{args.command}").getOrCreate()
    checkpoint_root(spark)
    apply_recommended(spark)
    sources = Sources(spark, args.sources)
    warehouse = Warehouse(spark, args.warehouse)
    if args.command == "refresh":
        try:
            run_refresh(warehouse, sources, sources["allowlist"]).show(truncate=False)
        except RefreshFailed as exc:
            spark.read.parquet(exc.report_path).show(truncate=False)
            return 1
    elif args.command == "load":
        results = refresh_tables(warehouse, sources, args.tables)
        for r in results:
            print(r.table, r.status, r.batch_rows, r.error or "")
        return 1 if any(r.status == "failed" for r in results) else 0
    elif args.command == "cleanse":
        cleanse(warehouse, sources["allowlist"]).show(truncate=False)
    elif args.command == "backfill":
        for r in monthly_version_backfill(warehouse, sources, _month(args.first), _month(args.last)):
            print(r.table, r.status, r.batch_rows)
    else:
        for table in args.tables:
            print(table, warehouse.compact(table))
    return 0


if __name__ == "__main__":
    sys.exit(main())
