"""Token ids of documents in binary files, with constant-time access by key.

Documents are written in ascending order of their key, each range of keys as
one shard of two files:

``<shard>.ids``
    The ids of its documents one after another, as little-endian unsigned
    integers of 16 bits if the vocabulary allows it, else of 32.
``<shard>.index``
    A minimal perfect hash of the keys and, at each key's slot, a 32-bit
    fingerprint of the key, and the place and number of its ids.

A small directory table has the key range, size and name of each shard. To find
a document, choose the shard by range, hash the key to its slot, compare the
fingerprint, and read that part of the file: no search, and no keys stored.

Defined cases: a null text is empty and has only the end id; rows with a null
key cannot be found by it and are left out; rows with the same key are written
one after another in order of their texts and found together, as one document.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wavemark.llm.arrays import blocks, mix
from wavemark.llm.ordering import with_offsets
from wavemark.llm.storage import file_system, new_file, stored
from wavemark.llm.tokens import Encoder

_ENTRY = np.dtype([("fingerprint", "<u4"), ("length", "<u4"), ("start", "<u8")])
_SPACE = 2  # bits for each key of a level


class PerfectHash:
    """Maps each of n different keys to a number of its own below n.

    A level is a row of bits. Keys that hash to a bit alone set it, the others
    go on to the next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels  # booleans
        before = np.cumsum([0, *(level.sum() for level in levels)])
        self.ranks = [np.cumsum(level) - level + start for level, start in zip(levels, before)]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        step = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys + step) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            size = _SPACE * len(keys)
            place = cls._place(keys, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some keys that are not in the set."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for k, level in enumerate(self.levels):
            place = self._place(keys[left], k, len(level))
            here = level[place]
            found[left[here]] = self.ranks[k][place[here]]
            left = left[~here]
        return found

    def dump(self) -> bytes:
        sizes = struct.pack(f"<I{len(self.levels)}Q", len(self.levels), *map(len, self.levels))
        return sizes + b"".join(np.packbits(level).tobytes() for level in self.levels)

    @classmethod
    def load(cls, data: bytes) -> tuple[PerfectHash, int]:
        """The hash at the start of ``data``, and how many bytes it takes there."""
        count, = struct.unpack_from("<I", data)
        at, levels = 4 + 8 * count, []
        for size in struct.unpack_from(f"<{count}Q", data, 4):
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, -(-size // 8), at), count=size).astype(bool))
            at += -(-size // 8)
        return cls(levels), at


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def index_bytes(keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> bytes:
    """An index file for these keys. Rows with the same key must be neighbours."""
    first = np.flatnonzero(np.diff(keys.view(np.int64), prepend=keys[:1].view(np.int64) - 1))
    keys, starts, lengths = keys[first], starts[first], np.add.reduceat(lengths, first)
    slots = PerfectHash.build(keys)
    entries = np.zeros(len(keys), _ENTRY)
    at = slots(keys)
    entries["fingerprint"][at], entries["start"][at], entries["length"][at] = _fingerprint(keys), starts, lengths
    return slots.dump() + entries.tobytes()


def find(index: bytes, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each key's ids in the shard; -1 for keys it does not have."""
    slots, at = PerfectHash.load(index)
    entries = np.frombuffer(index, _ENTRY, offset=at)
    slot = slots(keys)
    known = slot >= 0
    known[known] = entries["fingerprint"][slot[known]] == _fingerprint(keys[known])
    found = entries[np.where(known, slot, 0)] if len(entries) else np.zeros(len(keys), _ENTRY)
    return (np.where(known, found["start"].astype(np.int64), -1),
            np.where(known, found["length"].astype(np.int64), -1))


def id_bytes(tokenizer: str, end_id: int) -> int:
    """Bytes that every id of a tokenizer fits in: 2 or 4."""
    greatest = max(Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=True).values(), default=0)
    return 2 if max(greatest, end_id) < 1 << 16 else 4


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id") -> DataFrame:
    """Writes the ids of all texts to ``folder`` and returns the directory of shards.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` follows each
    document. The directory has ``shard``, ``low`` and ``high`` (its least and largest
    key), ``n_ids``, ``before`` (ids of all lower shards) and ``width``, the bytes of
    an id: 2 if the whole vocabulary fits in them, else 4.
    """
    width = id_bytes(tokenizer, end_id)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = Encoder(shared.value), TaskContext.get().partitionId()
        keys, sizes = [], []
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        with new_file(folder, f"{shard:06d}.ids") as out:
            for block in blocks(chain([first], batches)):
                keys.append(block.column(0).to_numpy().astype(np.int64))
                for text in block.column("text").to_pylist():
                    ids = np.append(np.frombuffer(encode(text or ""), "<u4"), end_id)
                    out.write(ids.astype(f"<u{width}").tobytes())
                    sizes.append(len(ids))
        found, lengths = np.concatenate(keys).view(np.uint64), np.array(sizes)
        with new_file(folder, f"{shard:06d}.index") as out:
            out.write(index_bytes(found, np.cumsum(lengths) - lengths, lengths))
        keys = found.view(np.int64)
        yield pa.record_batch([[shard], [keys[0]], [keys[-1]], [int(lengths.sum())]], ["shard", "low", "high", "n_ids"])

    shards = stored(docs.select(F.col(key).cast("long").alias("key"), "text").where("key IS NOT NULL")
                    .repartitionByRange("key").sortWithinPartitions("key", "text").mapInArrow(write, "shard long, low long, high long, n_ids long"),
                    "directory")
    return with_offsets(shards, "shard", "n_ids", "before")[0].withColumn("width", F.lit(width))


def read_tokens(keys: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """``key``, ``start``, ``ids`` (32-bit, little-endian) for the given ``key`` column.

    ``start`` counts the ids of all documents before it. Keys that were not
    written are left out. Keys are sent to the shard with their range and
    looked up there in order, so each file is read once from front to back.
    """
    shards = sorted(tuple(r) for r in directory.select("low", "high", "shard", "before", "width").collect())
    lows, highs, names, before, widths = (np.array(c, np.int64) for c in (zip(*shards) if shards else [[]] * 5))

    @F.arrow_udf("long")
    def shard_of(column: pa.Array) -> pa.Array:
        values = column.to_numpy(zero_copy_only=False)
        at = np.searchsorted(lows, values, side="right") - 1
        known = (at >= 0) & (values <= highs[np.maximum(at, 0)]) if len(lows) else np.zeros(len(values), bool)
        return pa.array(np.where(known, at, -1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(folder)
        opened, index, ids = -1, b"", None
        for batch in batches:
            place, wanted = batch.column("place").to_numpy(), batch.column("key").to_numpy()
            for k in np.unique(place):
                if k != opened:
                    opened, name = k, f"{path}/{names[k]:06d}"
                    index, ids = fs.open_input_file(f"{name}.index").read(), fs.open_input_file(f"{name}.ids")
                own, width = wanted[place == k], int(widths[k])
                starts, lengths = find(index, own.astype(np.int64).view(np.uint64))
                found = np.flatnonzero(starts >= 0)
                for some in np.array_split(found, len(found) // 500 + 1):
                    data = []
                    for at in some:
                        ids.seek(int(starts[at]) * width)
                        data.append(np.frombuffer(ids.read(int(lengths[at]) * width), f"<u{width}")
                                    .astype("<u4").tobytes())
                    yield pa.record_batch([pa.array(own[some]), pa.array(starts[some] + before[k]),
                                           pa.array(data, pa.binary())], ["key", "start", "ids"])

    placed = keys.select(F.col("key").cast("long").alias("key")).withColumn("place", shard_of("key")).where("place >= 0")
    return (placed.repartitionByRange("place", "key").sortWithinPartitions("place", "key")
            .mapInArrow(read, "key long, start long, ids binary"))
