"""The allowlist cleanse: remove warehouse rows not reachable from the
validated campaigns.

All four valid-id sets are computed from the same committed state and
written before any table is touched. Each table whose set is non-empty gets a
survivor snapshot; the snapshots are committed together in one write, so
readers see either the old tables or all cleansed ones, and a stopped cleanse
can simply run again from the start. The cleanse writes no update_log row.

| table     | tested column | set                                  |
|-----------|---------------|--------------------------------------|
| campaign  | id_campaign   | allowlist ids                        |
| tactic    | id_tactic     | tactics of listed campaigns          |
| version   | id_version    | versions of those tactics            |
| offer     | id_offer      | offers those versions refer to       |
| link      | id_version    | versions of those tactics            |
| treatment | id_version    | versions of those tactics            |
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wavemark import settings
from wavemark.operators import integrity as I
from wavemark.sources.schemas import ID_COLUMNS
from wavemark.sources.warehouse import Entry, Warehouse

# Table -> (tested column, name of the valid set).
TESTED: dict[str, tuple[str, str]] = {
    "campaign": ("id_campaign", "campaign"),
    "tactic": ("id_tactic", "tactic"),
    "version": ("id_version", "version"),
    "offer": ("id_offer", "offer"),
    "link": ("id_version", "version"),
    "treatment": ("id_version", "version"),
}

SET_COLUMNS = {"campaign": "id_campaign", "tactic": "id_tactic", "version": "id_version",
               "offer": "id_offer"}


@dataclass(frozen=True)
class ValidSets:
    """The four valid-id sets and their guards.

    ``tests`` holds each set in the form in which rows are tested against it: packed
    and broadcast, or as it is if its ids lie too far apart for that.
    """

    frames: dict[str, DataFrame]
    guards: dict[str, I.SetGuard]
    tests: dict[str, DataFrame]

    def guard_frame(self) -> DataFrame:
        spark = self.frames["campaign"].sparkSession
        return I.guard_frame(spark, [self.guards[n] for n in SET_COLUMNS])


def valid_set_frames(tables: Mapping[str, DataFrame], allowlist: DataFrame) -> dict[str, DataFrame]:
    """Lazy frames of the four sets from warehouse tables and the allowlist."""
    v1 = I.valid_campaigns(allowlist)
    v2 = I.valid_tactics(tables["tactic"], v1)
    return {
        "campaign": v1,
        "tactic": v2,
        "version": I.valid_versions(tables["version"], v2),
        "offer": I.valid_offers(tables["version"], v2),
    }


def materialize_sets(warehouse: Warehouse, tables: Mapping[str, DataFrame],
                     allowlist: DataFrame) -> ValidSets:
    """Write the four sets and measure them.

    Writing them first fixes every set before any delete and lets the three
    tables tested on versions share one computed version set.
    """
    lazy = valid_set_frames(tables, allowlist)
    guards: dict[str, I.SetGuard] = {}

    def write(name: str) -> DataFrame:
        # The sets are distinct, so the size and NULL check are two
        # aggregates observed while the set is written.
        path = warehouse.new_folder(name, "valid")
        column = SET_COLUMNS[name]
        obs = Observation(f"guard_{name}_{uuid.uuid4().hex}")
        lazy[name].observe(
            obs, F.count(F.col(column)).alias("n"),
            F.max(F.col(column).isNull().cast("int")).alias("nul"),
        ).write.parquet(path)
        got = obs.get
        guards[name] = I.SetGuard(name, int(got.get("n") or 0), bool(got.get("nul") or 0))
        return warehouse.spark.read.parquet(path)

    # The campaign set is written first; the tactic set reads it, and the
    # version and offer sets read the written tactic set.
    frames = {"campaign": write("campaign")}
    lazy = valid_set_frames(tables, frames["campaign"])
    frames["tactic"] = write("tactic")
    lazy["version"] = I.valid_versions(tables["version"], frames["tactic"])
    lazy["offer"] = I.valid_offers(tables["version"], frames["tactic"])
    with ThreadPoolExecutor(max_workers=2) as pool:
        frames["version"], frames["offer"] = pool.map(write, ["version", "offer"])

    def tested(name: str) -> DataFrame:
        path = warehouse.new_folder(name, "packed")
        if warehouse.write(I.packed(frames[name]), path) > I.BROADCAST_ROWS:
            return frames[name]
        return F.broadcast(warehouse.spark.read.schema("_block long, _ids long").parquet(path))

    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        return ValidSets(frames, guards, dict(zip(frames, pool.map(tested, frames))))


def survivor_frames(tables: Mapping[str, DataFrame], sets: ValidSets) -> dict[str, DataFrame]:
    """Survivors of each table, whole when its set keeps all rows."""
    out = {}
    for table, (column, set_name) in TESTED.items():
        out[table] = I.survivors(tables[table], column, sets.tests[set_name], sets.guards[set_name])
    return out


def removed_frame(tables: Mapping[str, DataFrame], sets: ValidSets) -> DataFrame:
    """Every removed row: table, row_id (first column), tested (the failing key)."""
    parts = []
    for table, (column, set_name) in TESTED.items():
        gone = I.removed(tables[table], column, sets.tests[set_name], sets.guards[set_name])
        parts.append(gone.select(
            F.lit(table).alias("table"),
            F.col(ID_COLUMNS[table]).cast("long").alias("row_id"),
            F.col(column).cast("long").alias("tested")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleanse(warehouse: Warehouse, allowlist: DataFrame,
            hook: Callable[[str, str], None] | None = None) -> DataFrame:
    """Cleanse the committed warehouse tables; returns table, rows_before, rows_after.

    ``hook('cleanse', 'wrote:<table>')`` is called after each survivor
    snapshot is written and before the single commit; raising from it leaves
    the warehouse unchanged.
    """
    with warehouse.working():
        state = {t: warehouse.state(t) for t in settings.TABLES}
        tables = {t: warehouse.read(t) for t in settings.TABLES}
        before = {t: warehouse.rows(t) for t in settings.TABLES}
        sets = materialize_sets(warehouse, tables, allowlist)
        targets = [(t, df) for t, df in survivor_frames(tables, sets).items()
                   if not sets.guards[TESTED[t][1]].keeps_all]

        def write(item: tuple[str, DataFrame]) -> Entry:
            table, df = item
            entry = warehouse.snapshot(table, df, state[table])
            if hook is not None:
                hook("cleanse", f"wrote:{table}")
            return entry

        # The survivor writes are independent jobs; they run concurrently and are
        # committed together once every one has finished.
        with ThreadPoolExecutor(max_workers=max(1, len(targets))) as pool:
            entries = list(pool.map(write, targets))
        if entries:
            warehouse.commit(entries)
    after = before | {e.table: e.rows for e in entries}
    return warehouse.spark.createDataFrame(
        [(t, before[t], after[t]) for t in settings.TABLES],
        "table string, rows_before long, rows_after long")
