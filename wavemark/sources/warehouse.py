"""Warehouse tables on plain Parquet with a commit table.

Parquet has no MERGE or DELETE, and overwriting a path that the same plan
reads destroys it. So every write goes to a new folder and becomes visible
only through a row of the commit table ``_commits``:

* a cleanse or a compaction writes a full **snapshot** of the table;
* an upsert writes a **change**: only the rows of its batch, one per key. A
  reader takes the newest change of a key, else the snapshot's row;
* an append commits the **batch** folder of its load;
* a table's state is its latest snapshot plus what was committed after it.

A load's commit also carries its audit row (table, run start and end, type,
count) in the same file; :meth:`Warehouse.update_log` is the view of those
rows, so the data becoming visible and the watermark advancing are one write.
The ids of a load are written before, as pieces of text for ranges of ids, and
joined only when the log's ``ids`` are read. A cleanse commits its six snapshots
in one commit with no audit row, so it stays out of the update log.

A table may have columns that the loads do not supply. They are part of the
stored rows: an upsert keeps their values for the keys it overwrites, appended
rows hold NULL in them.

Commits are numbered files that are never overwritten, so of two writers only
one gets a number. An entry that depends on what its table held names the state
it was computed from; if another writer has changed the table since,
the commit fails with :class:`WriteConflict`.

The commit table is tiny (one row per load); its metadata columns are read
once per process and kept up to date by the writer.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavemark.operators.audit import joined_ids
from wavemark.operators.merge import collapse, upsert
from wavemark.settings import COMPRESSION, FOLD_AFTER, IDS_SEPARATOR
from wavemark.sources import folders
from wavemark.sources.schemas import (
    KEYS,
    LOADED_IDS_SCHEMA,
    UPDATE_LOG_SCHEMA,
    WAREHOUSE_SCHEMAS,
)

COMMIT_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), True),
     T.StructField("table_name", T.StringType(), True),
     T.StructField("kind", T.StringType(), True),
     T.StructField("path", T.StringType(), True),
     T.StructField("rows", T.LongType(), True),
     T.StructField("columns", T.StringType(), True)]
    + [T.StructField(f"log_{f.name}", f.dataType, True) for f in UPDATE_LOG_SCHEMA.fields]
    + [T.StructField("log_load", T.StringType(), True)])

# Ids in one piece of a load's id text.
IDS_PER_PIECE = 100_000

SNAPSHOT = "snapshot"
CHANGE = "change"
BATCH = "batch"
UPDATE_LOG = "update_log"


@dataclass(frozen=True)
class Entry:
    """One row of a commit: a folder that joins or replaces what a table holds.

    ``read_at`` is the :meth:`Warehouse.state` of the table that the rows were
    computed from, or None for rows that hold whatever the table held.
    """

    table: str
    kind: str
    path: str
    rows: int
    read_at: int | None = None


class WriteConflict(RuntimeError):
    """Another writer committed a change of the same table since it was read."""


class Warehouse:
    """The warehouse tables under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str,
                 schemas: dict[str, T.StructType] | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(WAREHOUSE_SCHEMAS if schemas is None else schemas)
        self._lock = threading.Lock()
        self._meta: list[Row] | None = None
        self._made: dict[str, T.StructType | None] = {}  # folders made by this object, in order
        self._running: dict[str, int] = {}

    # ---------------------------------------------------------------- paths

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def new_folder(self, table: str, purpose: str) -> str:
        """A new folder for rows of ``table``. Nobody reads it unless it is committed."""
        path = self.path(table, f"{purpose}-{uuid.uuid4().hex}")
        self._made[path] = None
        return path

    def new_snapshot_path(self, table: str) -> str:
        return self.new_folder(table, SNAPSHOT)

    @contextmanager
    def working(self) -> Iterator[None]:
        """Keeps :meth:`cleanup` away from the folders made inside the block."""
        name = uuid.uuid4().hex
        self._running[name] = len(self._made)
        try:
            yield
        finally:
            del self._running[name]

    # --------------------------------------------------------------- commits

    def _read_commits(self) -> DataFrame:
        path = self.path("_commits")
        if not folders.exists(self.spark, path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)

    _META = ("seq", "table_name", "kind", "path", "rows", "columns", "log_table", "log_ingest_start_ts")

    def _metadata(self) -> list[Row]:
        """Commit metadata without the audit texts: one small row per commit
        entry, read once and then kept up to date by this writer."""
        with self._lock:
            if self._meta is None:
                self._meta = self._read_commits().select(*self._META).collect()
            return list(self._meta)

    def _entries(self, table: str) -> list[Row]:
        """Everything that was ever committed for the table, oldest first. In one
        commit, a snapshot comes before the changes or batches that go with it."""
        return sorted((m for m in self._metadata() if m.table_name == table and m.path is not None),
                      key=lambda m: (m.seq, m.kind != SNAPSHOT))

    def _live(self, table: str) -> list[Row]:
        """The latest snapshot of the table and what was committed after it."""
        entries = self._entries(table)
        start = max((i for i, m in enumerate(entries) if m.kind == SNAPSHOT), default=0)
        return entries[start:]

    def watermark(self, table: str, floor: datetime) -> datetime:
        """The latest logged run start of ``table``, else ``floor``."""
        return max((m.log_ingest_start_ts for m in self._metadata()
                    if m.log_table == table and m.log_ingest_start_ts is not None), default=floor)

    def state(self, table: str) -> int:
        """Number of the table's latest known commit, -1 if it has none.

        Take it before reading the table or its watermark, and hand it to the
        entries computed from them.
        """
        return max((m.seq for m in self._entries(table)), default=-1)

    def commit(self, entries: list[Entry], log_rows: DataFrame | None = None) -> int:
        """Make ``entries`` and ``log_rows`` (update_log rows) visible in one
        new file. Returns the commit sequence number."""
        self._metadata()
        with self._lock:
            while True:
                changed = [e.table for e in entries if e.read_at is not None and any(
                    m.seq > e.read_at for m in self._meta if m.table_name == e.table and m.path is not None)]
                if changed:
                    raise WriteConflict(f"changed since it was read: {', '.join(sorted(changed))}")
                seq = 1 + max((m.seq for m in self._meta), default=-1)
                rows = self.spark.createDataFrame(
                    [(seq, e.table, e.kind, e.path, e.rows, self._columns(e.path))
                     + (None,) * (len(UPDATE_LOG_SCHEMA.fields) + 1) for e in entries], COMMIT_SCHEMA)
                if log_rows is not None:
                    rows = rows.unionByName(self._log_only(log_rows, seq))
                draft, target = self.path("_drafts", uuid.uuid4().hex), self.path("_commits", f"{seq:012d}.parquet")
                rows.coalesce(1).write.parquet(draft)
                mine = folders.publish(self.spark, draft, target)
                folders.remove(self.spark, draft)
                if mine:
                    fresh = self.spark.read.schema(COMMIT_SCHEMA).parquet(target)
                    self._meta.extend(fresh.select(*self._META).collect())
                    return seq
                self._meta = self._read_commits().select(*self._META).collect()

    def _columns(self, path: str) -> str | None:
        written = self._made.get(path)
        return None if written is None else written.json()

    @staticmethod
    def _log_only(log_rows: DataFrame, seq: int) -> DataFrame:
        given = {"seq": F.lit(seq), "table_name": F.col("table")}
        given |= {f"log_{name}": F.col(name) for name in UPDATE_LOG_SCHEMA.fieldNames()}
        if "load" in log_rows.columns:
            given["log_load"] = F.col("load")
        return log_rows.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                 for f in COMMIT_SCHEMA.fields])

    def append_log(self, log_rows: DataFrame) -> None:
        """Record update_log rows with no data change, e.g. to import the log
        of an earlier system so that its watermarks carry over."""
        self.commit([], log_rows)

    # ---------------------------------------------------------------- reads

    def update_log(self) -> DataFrame:
        """The update log: one row per logged load, in the six log columns.

        ``ids`` is put together from the load's pieces here, so only a reader
        that asks for it holds the whole text of a load.
        """
        log = self._read_commits().filter(F.col("log_table").isNotNull())
        pieces = F.transform(F.array_sort(F.collect_list(F.struct("piece", "ids"))), lambda x: x["ids"])
        texts = self.loaded_ids().groupBy(F.col("load").alias("log_load")).agg(
            F.array_join(pieces, IDS_SEPARATOR).alias("_ids"))
        log = log.join(texts, "log_load", "left").withColumn("log_ids", F.coalesce("log_ids", "_ids"))
        return log.select(*[F.col(f"log_{n}").alias(n) for n in UPDATE_LOG_SCHEMA.fieldNames()])

    def loaded_ids(self) -> DataFrame:
        """The ids of all logged loads, in pieces of text: ``load``, ``piece``, ``ids``."""
        paths = self.paths(UPDATE_LOG)
        if not paths:
            return self.spark.createDataFrame([], LOADED_IDS_SCHEMA)
        return self.spark.read.schema(LOADED_IDS_SCHEMA).parquet(*paths)

    def logged_ids(self) -> DataFrame:
        """The ids of all logged loads with the ``table`` and ``ingest_start_ts`` of their run.

        A load has one row for each piece of its ``ids``, so no task holds them all.
        """
        log = self._read_commits().filter(F.col("log_table").isNotNull())
        runs = log.select(F.col("log_load").alias("load"), F.col("log_table").alias("table"),
                          F.col("log_ingest_start_ts").alias("ingest_start_ts"), F.col("log_ids").alias("_ids"))
        # One row per load is little to broadcast; shuffled by load, all pieces of a load would meet in one task.
        pieces = self.loaded_ids()
        listed = pieces.join(F.broadcast(runs), "load")
        bare = runs.join(F.broadcast(pieces.select("load").distinct()), "load", "left_anti")
        return listed.unionByName(bare, allowMissingColumns=True).select(
            "table", "ingest_start_ts", F.coalesce("_ids", "ids").alias("ids"))

    def committed_paths(self, table: str) -> set[str]:
        """Every folder that was ever committed for the table."""
        return {m.path for m in self._entries(table)}

    def paths(self, table: str) -> list[str]:
        """Folders that make up the table now: latest snapshot, later changes or batches."""
        return list(dict.fromkeys(m.path for m in self._live(table)))

    def rows(self, table: str) -> int:
        """Row count of the table: from commit metadata, or counted if changes must be merged."""
        live = self._live(table)
        if any(m.kind == CHANGE for m in live):
            return self.read(table).count()
        return sum({m.path: m.rows or 0 for m in live}.values())

    def schema(self, table: str) -> T.StructType:
        """The table's fixed columns, then those that its stored rows have beyond them."""
        fields = {f.name: f for f in self.schemas[table].fields}
        for m in self._live(table):
            for f in T.StructType.fromJson(json.loads(m.columns)).fields if m.columns else []:
                fields.setdefault(f.name, f)
        return T.StructType(list(fields.values()))

    def read(self, table: str) -> DataFrame:
        """The committed state of ``table``."""
        schema, live = self.schema(table), self._live(table)
        if not live:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        rows = reader.parquet(*dict.fromkeys(m.path for m in live if m.kind != CHANGE))
        changes = [reader.parquet(m.path).withColumn("_seq", F.lit(m.seq)) for m in live if m.kind == CHANGE]
        if not changes:
            return rows
        newest = changes[0]
        for change in changes[1:]:
            newest = newest.unionByName(change)
        if len(changes) > 1:
            newest = collapse(newest, KEYS[table], ["_seq"])
        return upsert(rows, newest.drop("_seq"), KEYS[table])

    # --------------------------------------------------------------- writes

    def write(self, df: DataFrame, path: str) -> int:
        """Write ``df`` to a new folder of this warehouse and return its row
        count, measured during the write."""
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        df.observe(obs, F.count(F.lit(1)).alias("n")).write.parquet(path, compression=COMPRESSION)
        self._made[path] = df.schema
        return int(obs.get.get("n", 0) or 0)

    def snapshot(self, table: str, df: DataFrame, read_at: int | None = None) -> Entry:
        """Write ``df`` as the whole new content of the table, to be committed."""
        path = self.new_folder(table, SNAPSHOT)
        return Entry(table, SNAPSHOT, path, self.write(df, path), read_at)

    def change(self, table: str, batch: DataFrame, read_at: int) -> Entry:
        """Write ``batch``, one row per key, as an upsert of the table, to be committed.

        Only the batch is written. Columns that the batch lacks keep their
        stored values for keys that the table holds.
        """
        key, columns = KEYS[table], self.schema(table).fieldNames()
        lacking = [c for c in columns if c not in batch.columns]
        if not self._live(table):
            return self.snapshot(table, batch, read_at)
        if lacking:
            batch = batch.join(self.read(table).select(key, *lacking), key, "left").select(*columns)
        path = self.new_folder(table, CHANGE)
        return Entry(table, CHANGE, path, self.write(batch, path), read_at)

    def fold(self, table: str) -> None:
        """Compact the table once many changes or batches have piled up."""
        if len(self._live(table)) > FOLD_AFTER:
            self.compact(table)

    def compact(self, table: str) -> int:
        """Rewrite the table's snapshot and all later folders as one snapshot.

        A reader lists every folder and merges every change; compacting keeps
        their number small. Returns the row count.
        """
        with self.working():
            state = self.state(table)
            if len(self.paths(table)) <= 1:
                return self.rows(table)
            entry = self.snapshot(table, self.read(table), state)
            self.commit([entry])
            return entry.rows

    def materialize(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` once to ``path`` and read it back, cutting its lineage."""
        df.write.parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_ids(self, ids: DataFrame, per_piece: int = IDS_PER_PIECE) -> Entry:
        """Write the ids of loads (columns ``load``, ``id``) as sorted pieces of text,
        to be committed with the log rows of these loads.

        Ids are ordered as numbers, repeats kept. Each piece holds ``per_piece``
        ids at most, so a load of any size is written by many tasks.
        """
        number = F.floor(F.monotonically_increasing_id() / per_piece)
        path = self.new_folder(UPDATE_LOG, "ids")
        pieces = (ids.repartitionByRange("load", "id").sortWithinPartitions("load", "id")
                  .withColumn("piece", number).groupBy("load", "piece").agg(joined_ids("id").alias("ids")))
        return Entry(UPDATE_LOG, BATCH, path, self.write(pieces, path))

    # -------------------------------------------------------------- cleanup

    def cleanup(self) -> DataFrame:
        """Free the storage of rows that no table returns any more.

        Tables with changes are compacted first. Then every folder that this
        object has made goes, unless a table is read from it or a load, cleanse or
        compaction that is still running made it. Folders of other processes are never
        removed, only counted.

        Returns ``table``, ``rows_before``, ``rows_after`` and ``unused_files``, the
        data files still stored for the table that none of its rows come from.
        Frames read before the cleanup can no longer be used.
        """
        names = [*self.schemas, UPDATE_LOG]

        def counted() -> dict[str, int]:
            return {t: (self.update_log() if t == UPDATE_LOG else self.read(t)).count() for t in names}

        before = counted()
        for table in self.schemas:
            if any(m.kind == CHANGE for m in self._live(table)):
                self.compact(table)
        used = {t: set(self.paths(t)) for t in names}
        finished = list(self._made)[:min(self._running.values(), default=None)]
        for path in set(finished) - set().union(*used.values()):
            folders.remove(self.spark, path)
            del self._made[path]
        after = counted()
        read = {urlsplit(path).path for paths in used.values() for path in paths}
        unused = {t: sum(urlsplit(file).path.rsplit("/", 1)[0] not in read
                         for file in folders.data_files(self.spark, self.path(t))) for t in names}
        return self.spark.createDataFrame(
            [(t, before[t], after[t], unused[t]) for t in names],
            "table string, rows_before long, rows_after long, unused_files long")
