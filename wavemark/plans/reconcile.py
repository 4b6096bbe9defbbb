"""Compares the warehouse with its sources, and brings it back in line.

Incremental loads carry over what changed since their watermark. They miss rows
committed late with an old stamp, rows deleted at the source and edits of lookup
tables, and they never bring back what an allowlist once removed. The jobs
here read the sources as a first load would and compare the outcome with what is
stored. None of them writes to the update log, so watermarks stay.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark import settings
from wavemark.operators import integrity as I
from wavemark.operators.merge import settle_listed
from wavemark.plans import entities as E
from wavemark.plans.cleanse import TESTED, materialize_sets, survivor_frames
from wavemark.plans.refresh import read_batch
from wavemark.sources.schemas import ID_COLUMNS, KEYS
from wavemark.sources.warehouse import BATCH, Entry, Warehouse

# Columns that tell the rows of a table apart. A link has a row for each of its versions.
IDENTITY: dict[str, tuple[str, ...]] = {
    **{t: (ID_COLUMNS[t],) for t in settings.TABLES}, "link": ("id_link", "id_version")}

# Positions depend on what else was in the batch of a load, so they say nothing about the source.
POSITIONS = ("position_row", "position_column")

# Columns from which the valid ids are found.
REFERRING = {"tactic": ("id_tactic", "id_campaign"), "version": ("id_version", "id_tactic", "id_offer")}

Allow = Callable[[DataFrame, str], DataFrame]


def _each(function, tables=settings.TABLES) -> dict[str, DataFrame]:
    """``function`` applied to every table, as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return dict(zip(tables, pool.map(function, tables)))


def _work(warehouse: Warehouse, table: str) -> E.Materialize:
    return lambda df: warehouse.materialize(df, warehouse.new_folder(table, "work"))


def _every_row(df: DataFrame, column: str) -> DataFrame:
    return df


def first_batch(warehouse: Warehouse, sources: Mapping[str, DataFrame], table: str) -> Callable[[Allow], DataFrame]:
    """What a first load of ``table`` would store now, as a function of the rows to keep.

    The function is given ``allow``, which keeps rows by the column that a cleanse tests. It is
    applied before the wide rows are joined or shuffled. Positions are those among all versions.
    """
    column = TESTED[table][0]
    if table == "version":
        whole = E.version_batch(sources, settings.FLOOR, materialize=_work(warehouse, table))
        return lambda allow: E.VersionBatch(allow(whole.captured, column), allow(whole.members, column)).stored()
    if table == "link":
        return lambda allow: E.link_extract(
            {"src_link": sources["src_link"], "src_version": allow(sources["src_version"], "id")}, settings.FLOOR)
    batch = read_batch(table, sources, settings.FLOOR)
    return lambda allow: batch.stored(allow(batch.rows, column))


def first_load(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """What a first load of all tables would store now, as working tables."""
    return _each(lambda table: _work(warehouse, table)(first_batch(warehouse, sources, table)(_every_row)))


def _same(keys: tuple[str, ...], left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_{k}"]) for k in keys])


def _keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return df.select(*[F.col(k).alias(f"_{k}") for k in keys])


def without(df: DataFrame, others: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows of ``df`` whose keys no row of ``others`` has."""
    others = _keys(others, keys)
    return df.join(others, _same(keys, df, others), "left_anti")


def differences(stored: DataFrame, expected: DataFrame, keys: tuple[str, ...],
                ignored: tuple[str, ...] = POSITIONS) -> DataFrame:
    """Keys that differ between two states of a table, with an ``issue``.

    ``missing``: only in ``expected``; ``deleted``: only in ``stored``; ``changed``:
    in both, with another value in a column of ``expected`` that is not ignored. NULL equals
    NULL and text is compared exactly. Keys that agree give no row, and a key
    that stands several times gives one row for each issue.
    """
    compared = F.struct(*[c for c in expected.columns if c not in (*keys, *ignored)])
    right = expected.select(*[F.col(k).alias(f"_{k}") for k in keys], compared.alias("_then"))
    left = stored.select(*keys, compared.alias("_now"))
    both = left.join(right, _same(keys, left, right), "full_outer")
    issue = (F.when(F.col("_now").isNull(), "missing").when(F.col("_then").isNull(), "deleted")
             .when(~F.col("_now").eqNullSafe(F.col("_then")), "changed"))
    return (both.select(*[F.coalesce(k, f"_{k}").alias(k) for k in keys], issue.alias("issue"))
            .where("issue IS NOT NULL").distinct())


def drift_report(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> DataFrame:
    """What incremental loads have not carried over: ``table``, ``row_id``, ``id_version``, ``issue``.

    ``row_id`` is the row's first column; ``id_version`` is given for links only, which
    have a row per version. The warehouse is read, not changed. It must not have been
    cleansed, or the rows that the cleanse removed are reported as missing.
    """
    with warehouse.working():
        expected = first_load(warehouse, sources)
    parts = []
    for table in settings.TABLES:
        found = differences(warehouse.read(table), expected[table], IDENTITY[table])
        version = F.col("id_version") if table == "link" else F.lit(None).cast("long")
        parts.append(found.select(F.lit(table).alias("table"), F.col(ID_COLUMNS[table]).alias("row_id"),
                                  version.alias("id_version"), "issue"))
    return reduce(DataFrame.unionByName, parts)


def _entries(warehouse: Warehouse, table: str, state: int, kept: DataFrame | None,
             added: DataFrame | None) -> list[Entry]:
    """Writes the rows that stay, unless all do, and those that are added."""
    entries = [] if kept is None else [warehouse.snapshot(table, kept, state)]
    if added is not None and KEYS[table]:
        entries.append(warehouse.change(table, added, state))
    elif added is not None:
        path = warehouse.new_folder(table, BATCH)
        entries.append(Entry(table, BATCH, path, warehouse.write(added, path), state))
    return entries


def _with_added_columns(rows: DataFrame, stored: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``rows`` with the columns that only the stored rows have; upserts do this by themselves."""
    lacking = [c for c in stored.columns if c not in rows.columns]
    if not lacking:
        return rows
    old = stored.select(*[F.col(k).alias(f"_{k}") for k in keys], *lacking).dropDuplicates([f"_{k}" for k in keys])
    return rows.join(old, _same(keys, rows, old), "left").select(*stored.columns)


def apply_allowlist(warehouse: Warehouse, sources: Mapping[str, DataFrame], allowlist: DataFrame) -> DataFrame:
    """Puts a new campaign allowlist into force on a warehouse cleansed with an earlier one.

    Removes what a cleanse with the new list removes, and restores from the sources
    the rows that the warehouse lacks and the new list allows. Valid ids are found first, among
    the stored and the missing rows together, so a campaign comes back with
    its tactics, versions, offers, links and treatments. All tables change in one
    commit; a second run changes nothing.

    Returns ``table``, ``rows_before``, ``rows_removed``, ``rows_restored``, ``rows_after``.
    """
    with warehouse.working():
        state = {t: warehouse.state(t) for t in settings.TABLES}
        stored = {t: warehouse.read(t) for t in settings.TABLES}
        before = {t: warehouse.rows(t) for t in settings.TABLES}
        expected = _each(lambda t: first_batch(warehouse, sources, t))

        def every(table: str) -> DataFrame:
            ids = REFERRING[table]
            lacking = without(expected[table](_every_row).select(*ids), stored[table], IDENTITY[table])
            return _work(warehouse, table)(stored[table].select(*ids).unionByName(lacking))

        sets = materialize_sets(warehouse, _each(every, tuple(REFERRING)), allowlist)

        def apply(table: str) -> tuple[int, int, list[Entry]]:
            column, name = TESTED[table]
            keys, guard = sets.tests[name], sets.guards[name]
            allowed = expected[table](lambda df, tested: I.listed(df, tested, keys))
            removed = I.removed(stored[table], column, keys, guard).count()
            kept = I.survivors(stored[table], column, keys, guard) if removed else None
            entries = _entries(warehouse, table, state[table], kept, without(allowed, stored[table], IDENTITY[table]))
            added = entries[-1].rows
            return removed, added, entries if added else entries[:-1]

        done = _each(apply)
        entries = [e for _, _, written in done.values() for e in written]
        if entries:
            warehouse.commit(entries)
    return warehouse.spark.createDataFrame(
        [(t, before[t], removed, added, before[t] - removed + added) for t, (removed, added, _) in done.items()],
        "table string, rows_before long, rows_removed long, rows_restored long, rows_after long")


def resync(warehouse: Warehouse, sources: Mapping[str, DataFrame], allowlist: DataFrame) -> DataFrame:
    """Turns the warehouse into what a first refresh from the sources would give now.

    Adds rows that the loads missed, deletes rows gone from the source or no longer
    valid, and replaces rows that differ in any column but the positions. All other rows stay as
    they are. All tables change in one commit; a second run changes nothing.

    Returns ``table``, ``rows_before``, ``rows_added``, ``rows_replaced``,
    ``rows_deleted``, ``rows_after``.
    """
    with warehouse.working():
        state = {t: warehouse.state(t) for t in settings.TABLES}
        before = {t: warehouse.rows(t) for t in settings.TABLES}
        expected = first_load(warehouse, sources)
        expected = survivor_frames(expected, materialize_sets(warehouse, expected, allowlist))

        def apply(table: str) -> tuple[dict[str, int], list[Entry]]:
            keys, stored = IDENTITY[table], warehouse.read(table)
            found = warehouse.materialize(differences(stored, expected[table], keys),
                                          warehouse.new_folder(table, "work"))
            counts = {r["issue"]: r["count"] for r in found.groupBy("issue").count().collect()}
            # An upsert replaces rows by itself; appended tables must drop the old ones first.
            gone = found.where("issue = 'deleted'" if KEYS[table] else "issue != 'missing'")
            new = _keys(found.where("issue != 'deleted'"), keys)
            kept = None
            if counts.get("deleted") or (counts.get("changed") and not KEYS[table]):
                kept = settle_listed(stored, keys[0], gone.select(keys[0]), lambda rows: without(rows, gone, keys))
            added = None
            if counts.get("missing") or counts.get("changed"):
                added = settle_listed(expected[table], keys[0], new.select(f"_{keys[0]}"), lambda rows: rows.join(
                    new, _same(keys, rows, new), "left_semi"), others=False)
            if counts.get("changed") and not KEYS[table]:
                added = _with_added_columns(added, stored, keys)
            return counts, _entries(warehouse, table, state[table], kept, added)

        done = _each(apply)
        entries = [e for _, written in done.values() for e in written]
        if entries:
            warehouse.commit(entries)
    rows = []
    for table, (counts, _) in done.items():
        added, replaced, deleted = (counts.get(issue, 0) for issue in ("missing", "changed", "deleted"))
        rows.append((table, before[table], added, replaced, deleted, before[table] + added - deleted))
    return warehouse.spark.createDataFrame(
        rows, "table string, rows_before long, rows_added long, rows_replaced long, rows_deleted long, "
              "rows_after long")
