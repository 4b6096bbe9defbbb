"""Prefix trie of conversations: which openings they share, and what sharing would save.

A node stands for a sequence of first turns, from the empty one at the root. The
trie is built as burst tries: every conversation starts in the container of its first
turn. A container with too many different conversations bursts at the turn where they first
differ, into one container for each next turn. What is left is sorted and swept
into nodes in one pass, container by container; the few burst nodes are then added up from
what lies below them.

Texts are read once. From then on a turn is the digest of its role and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark.llm.storage import stored

# Different conversations in a container that is swept by one task.
CONTAINER_ROWS = 5_000

# Copies of a conversation are listed in blocks of this many possible ids.
BLOCK_IDS = 100_000

_ROOT = hashlib.md5(b"").hexdigest()
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
# ``above`` names the burst node that a node hangs from. ``ends`` marks conversations that end at it.
_SWEPT = pa.schema([(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in _COLUMNS]
                   + [("above", pa.string()), ("ends", pa.bool_())])


_SQL = {pa.int64(): "long", pa.string(): "string", pa.bool_(): "boolean"}


def trie(turns: DataFrame, conversations: DataFrame | None = None,
         container_rows: int = CONTAINER_ROWS) -> DataFrame:
    """All nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first, then by role and text. A null role or text
    equals an empty one. ``conversations`` may list ``conv_id`` values that have no turns;
    they belong to the root. Rows without ``conv_id`` are left out, further columns are ignored,
    and an empty table gives no nodes.

    Per node: ``conv_id``, the least conversation that starts with it; ``depth``;
    ``parent_conv_id``, null for the root; ``n_convs``, how many start with it;
    ``n_children``; ``n_leaves``, the childless nodes from here down; ``saved_tokens``, the code points
    that need not be stored again from here down; ``ends_sha256``, digest of the ids of
    the conversations that end here, ascending and comma-joined.

    The turn digests of one conversation are held in one row.
    """
    following = F.get("ids", F.col("skip"))
    active = stored(_blocks(_sequences(turns, conversations)), "conversations").select(
        "*", F.lit(_ROOT).alias("above"), F.lit(0).alias("skip")).withColumn("next", following)
    bursts = [turns.sparkSession.createDataFrame(
        [(_ROOT, None, 0, 0, [])], "key string, over string, top int, depth int, chars array<int>")]
    while not (large := stored(_oversized(active, container_rows), "bursts")).isEmpty():
        bursts.append(large.drop("next"))
        large = large.select("key", "depth", F.col("over").alias("_over"), F.col("next").alias("_next"))
        active = (active.join(large, (F.col("above") == F.col("_over")) & (F.col("next") == F.col("_next")), "left")
                  .withColumns({"above": F.coalesce("key", "above"), "skip": F.coalesce("depth", "skip")})
                  .select(*active.columns).withColumn("next", following))
    swept = stored(active.select("above", "next", "skip", "ids", "block", "chars", "n", "least", "listed")
                   .repartition("above", "next").sortWithinPartitions("above", "next", "ids", "block")
                   .mapInArrow(_sweep, ", ".join(f"{f.name} {_SQL[f.type]}" for f in _SWEPT)), "nodes")
    nodes, hanging = [swept.where("NOT ends")], swept
    for level in reversed(bursts):
        nodes.append(stored(_burst_nodes(level, hanging), "burst-nodes"))
        hanging = hanging.unionByName(nodes[-1].drop("key"))
    above = reduce(DataFrame.unionByName, nodes[1:]).where("key IS NOT NULL").select(
        "key", F.col("conv_id").alias("_parent"))
    every = reduce(lambda a, b: a.unionByName(b.drop("key")), nodes)
    return every.join(above, F.col("above") == F.col("key"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_parent")).select(*_COLUMNS)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: digests and lengths of its turns in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").isNotNull(), "turn", role.alias("role"),
                    F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
                    F.length(text).alias("chars"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")),
                                allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("turn"))  # nulls are not collected
    return rows.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.col("turns.id").alias("ids"), F.col("turns.chars").alias("chars"))


def _blocks(sequences: DataFrame) -> DataFrame:
    """Equal conversations in one row for each block of ids, so that no row lists very many."""
    ids = F.sort_array(F.collect_list("conv_id"))
    return (sequences.groupBy("ids", "chars", F.floor(F.col("conv_id") / BLOCK_IDS).alias("block"))
            .agg(F.count("*").alias("n"), F.min("conv_id").alias("least"),
                 F.array_join(ids.cast("array<string>"), ",").alias("listed")))


def _oversized(active: DataFrame, limit: int) -> DataFrame:
    """Containers with more than ``limit`` rows, and the node at which each bursts.

    There are at most as many as there are conversations for each ``limit``. All
    sequences of a container share what its least and greatest share.
    """
    found = (active.where("next IS NOT NULL").groupBy("above", "next")
             .agg(F.count("*").alias("n"), F.min(F.struct("ids", "chars")).alias("low"), F.max("ids").alias("high"),
                  F.first("skip").alias("skip")).where(F.col("n") > limit))
    differs = F.array_position(F.zip_with("low.ids", "high", lambda a, b: a.eqNullSafe(b)), False).cast("int")
    depth = F.when(differs > 0, differs - 1).otherwise(F.size("high"))
    return found.withColumn("depth", depth).select(
        F.md5(F.array_join(F.slice("low.ids", 1, F.col("depth")), "")).alias("key"), F.col("above").alias("over"),
        "next", (F.col("skip") + 1).alias("top"), "depth", F.slice("low.chars", 1, F.col("depth")).alias("chars"))


class _Node:
    """An open node: what is known of its subtree so far, and its complete children."""

    def __init__(self, least: int, chars: int) -> None:
        self.least, self.chars = least, chars
        self.n = self.leaves = self.saved = 0
        self.ends = None
        self.children: list[tuple] = []

    def end(self, n: int, least: int, listed: str) -> None:
        """Adds conversations that end here; their ids follow those of earlier calls."""
        if self.ends is None:
            self.ends = hashlib.sha256()
        else:
            listed = "," + listed
        self.ends.update(listed.encode())
        self.n, self.least = self.n + n, min(self.least, least)

    def row(self, depth: int, above: str | None, ends: bool = False) -> tuple:
        digest = self.ends.hexdigest() if self.ends else _NO_ENDS
        return (self.least, depth, None, self.n, len(self.children), self.leaves, self.saved, digest, above, ends)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the sorted containers. A node is given out once its parent is complete."""
    done: list[tuple] = []
    path: list[_Node] = []  # open nodes below the burst node
    container, before = None, []

    def close(length: int) -> None:
        above, following, skip = container
        while len(path) > length:
            depth, node = skip + len(path), path.pop()
            done.extend((*row[:2], node.least, *row[3:]) for row in node.children)
            if following is None:  # these conversations end where their container burst
                done.append(node.row(skip, above, ends=True))
                continue
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * node.chars
            if not path:
                done.append(node.row(depth, above))
                continue
            parent = path[-1]
            parent.children.append(node.row(depth, None))
            parent.least, parent.n = min(parent.least, node.least), parent.n + node.n
            parent.leaves, parent.saved = parent.leaves + node.leaves, parent.saved + node.saved

    for batch in batches:
        for above, following, skip, ids, _, chars, n, least, listed in zip(*(c.to_pylist() for c in batch.columns)):
            if container != (above, following, skip):
                if container:
                    close(0)
                container, before = (above, following, skip), []
            ids, chars = (ids[skip:], chars[skip:]) if following else ([None], [0])
            shared = next((i for i, (a, b) in enumerate(zip(before, ids)) if a != b), min(len(before), len(ids)))
            close(shared)
            path.extend(_Node(least, length) for length in chars[shared:])
            path[-1].end(n, least, listed)
            before = ids
        if len(done) >= 10_000:
            yield _batch(done)
            done.clear()
    if container:
        close(0)
    yield _batch(done)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_SWEPT)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SWEPT)], schema=_SWEPT)


def _burst_nodes(level: DataFrame, hanging: DataFrame) -> DataFrame:
    """The burst nodes of one level from all that hangs from them, and the nodes
    above each that have no other child."""
    below = hanging.where("above IS NOT NULL").groupBy(F.col("above").alias("key")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.count_if(~F.col("ends")).alias("children"), F.sum("n_leaves").alias("leaves"),
        F.sum("saved_tokens").alias("below"), F.max(F.when(F.col("ends"), F.col("ends_sha256"))).alias("digest"))
    at, last = F.explode(F.sequence("top", "depth")), F.col("at") == F.col("depth")
    # Characters of the turns from this node down to the burst node; the root has none.
    chars = F.aggregate(F.slice("chars", F.greatest("at", F.lit(1)), F.greatest(F.size("chars"), F.lit(0))),
                        F.lit(0).cast("long"), lambda total, n: total + n)
    return level.join(below, "key").withColumn("at", at).select(
        "conv_id", F.col("at").cast("long").alias("depth"),
        F.when(F.col("at") > F.col("top"), F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("children")).otherwise(1).cast("long").alias("n_children"),
        F.greatest("leaves", F.lit(1)).cast("long").alias("n_leaves"),
        (F.col("below") + (F.col("n_convs") - 1) * chars).cast("long").alias("saved_tokens"),
        F.coalesce(F.when(last, F.col("digest")), F.lit(_NO_ENDS)).alias("ends_sha256"),
        F.when(F.col("at") == F.col("top"), F.col("over")).alias("above"), F.lit(False).alias("ends"),
        F.when(last, F.col("key")).alias("key"))
