"""Packs the token ids of documents into sequences of bounded length.

Only documents longer than a sequence are cut, into full sequences and one
shorter piece at their start. The pieces are packed best-fit decreasing: the
longest first, each into the fullest sequence that still has room.

Packing is hierarchical. Every task packs its own pieces and sends nearly full
sequences out. The rest, few for each task, are items of the next round, where
an eighth as many tasks pack them again, up to a last round.

Defined cases: a null text is empty and has only the end id; repeated rows are
packed as often as they stand there; an empty table gives an empty one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark.llm.arrays import blocks
from wavemark.llm.storage import stored
from wavemark.llm.tokens import Encoder

LENGTH = 1024

# A sequence leaves the rounds early if no more than this part of it is free.
FREE = 1 / 128

# So many tasks of one round feed one task of the next, as long as that gets no more items than this.
FAN_IN, TASK_ITEMS = 8, 500_000

_MEMBER = "struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>"


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: for each bin the positions of its items."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        need = lengths[item]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[own].append(item)
        else:
            room, own = capacity, len(bins)
            bins.append([item])
        if room > need:
            by_room[room - need].append(own)
            rooms |= 1 << (room - need)
    return bins


def cut(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """The pieces of each document: ``doc_id, piece, start, length, ids_crc32``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = Encoder(shared.value), np.array([end_id], "<u4").tobytes()
        for block in blocks(batches):
            rows = []
            for key, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % length or length, total + 1, length)]
                rows += [(key, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int32() if k == 1 else pa.int64()) for k, c in enumerate(columns)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        encode_all, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _packed(items: DataFrame, length: int, last: bool, level: int) -> DataFrame:
    """One round: packs the items of each task; ``done`` sequences are final."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.column("members").to_pylist()]
        sizes = [sum(m["length"] for m in row) for row in rows]
        first = (level << 56) + (TaskContext.get().partitionId() << 32)
        made = best_fit(sizes, length)
        for start in range(0, len(made), 10_000):
            out = []
            for number, own in enumerate(made[start:start + 10_000], first + start):
                members, offset = [], 0
                for member in (m for item in own for m in rows[item]):
                    members.append({**member, "offset": offset})
                    offset += member["length"]
                out.append({"sequence_id": number, "members": members,
                            "done": last or length - offset <= length * FREE})
            yield pa.RecordBatch.from_pylist(out, schema)

    member = pa.struct([(k, pa.int32() if k == "piece" else pa.int64())
                        for k in ("doc_id", "piece", "start", "length", "ids_crc32", "offset")])
    schema = pa.schema([("sequence_id", pa.int64()), ("members", pa.list_(member)), ("done", pa.bool_())])
    return stored(items.mapInArrow(pack, f"sequence_id long, members array<{_MEMBER}>, done boolean"), "packed")


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` (without gaps from 0) to each piece from :func:`cut`."""
    pieces = stored(pieces, "pieces")
    count = pieces.count()
    tasks = max(1, pieces.rdd.getNumPartitions(), -(-count // TASK_ITEMS))
    items = pieces.select(F.array(F.struct("*", F.lit(0).cast("long").alias("offset"))).alias("members"))
    sequences, level = [], 0
    while True:
        last = level > 0 and tasks <= max(1, -(-count // TASK_ITEMS))
        made = _packed(items.repartition(tasks), length, last, level)
        sequences.append(made.where("done").select("sequence_id", F.inline("members")))
        if last:
            return reduce(DataFrame.unionByName, sequences)
        items = made.where("NOT done").select("members")
        count = items.count()
        tasks, level = max(1, -(-tasks // FAN_IN), -(-count // TASK_ITEMS)), level + 1
