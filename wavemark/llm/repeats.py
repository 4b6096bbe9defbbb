"""Removes long byte strings that occur more than once in a corpus.

A byte goes if any ``length``-byte string that covers it also starts anywhere
else, in the same text or another. All strings are judged on the input.

Comparing the suffixes at every byte would move each byte through the cluster
many times over. Instead, suffixes are sampled, named, and only where names
repeat are the others looked at:

1. *Sample.* Every string of ``length`` bytes points to the quarter of its length inside
   it with the least hash. Equal strings point to the same place in them, and neighbours
   mostly share theirs, so of 400-byte strings one suffix in about 150 is sampled.
2. *Name.* Samples whose bytes occur once cannot lie in a repeated string.
3. *Longer names.* Around each other sample, strings are taken 32 starts at a
   time. If all bytes of such a cell repeat, so do its strings; if the bytes
   common to its strings do not, neither do they.
4. *Remaining suffixes.* Only cells at the edge of a repeat are left. Their
   strings are compared one by one.

Equal texts go through these steps once. Strings are compared by 64-bit hashes.

Defined cases: a null text is empty; texts shorter than ``length`` stay whole;
repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark.llm.arrays import RollingHash, blocks, mix, text_bytes
from wavemark.llm.storage import stored

LENGTH = 400
CELL = 32


def samples(text: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, place, first and last string start (all in ``text``), and name of every sampled suffix."""
    gram = length // 4
    width = length - gram + 1
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    starts = np.arange(len(text) - gram + 1)
    names = RollingHash(text).of(starts, starts + gram)
    low = np.uint64((1 << len(text).bit_length()) - 1)
    keys = np.full(-(-len(names) // width) * width, ~np.uint64(0))
    keys[:len(names)] = names & ~low | starts.astype(np.uint64)
    # Least key of every run of `width`: from inside one row of the table to inside the next.
    table = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(table, axis=1).ravel()
    least = (np.minimum(ahead[:len(text) - length + 1], behind[width - 1:len(text) - length + width]) & low).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    whole = np.flatnonzero(np.arange(len(least)) + length <= offsets[1:][row])
    first = np.flatnonzero(np.diff(least[whole], prepend=-1) | np.diff(row[whole], prepend=-1))
    last = np.append(first[1:], len(whole)) - 1
    place = least[whole[first]]
    return row[whole[first]], place, whole[first], whole[last], names[place]


def _lists(rows: np.ndarray, count: int, *columns: np.ndarray) -> list[pa.Array]:
    ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=count))]).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns]


def _sampled(texts: DataFrame, length: int) -> DataFrame:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, offsets = text_bytes(block.column("text"))
            row, place, first, last, names = samples(text, offsets, length)
            at = offsets[:-1][row]
            yield pa.record_batch(
                [block.column("doc_id"), block.column("text_id"),
                 *_lists(row, block.num_rows, *((x - at).astype(np.int32) for x in (place, first, last)),
                         names.view(np.int64))],
                ["doc_id", "text_id", "place", "first", "last", "name"])

    return texts.mapInArrow(sample, "doc_id long, text_id long, place array<int>, first array<int>, "
                                    "last array<int>, name array<long>")


def _cells(texts: DataFrame, length: int) -> DataFrame:
    """For every sample the cells of its strings: ``first`` to ``last`` start, ``core`` and ``around`` hashes."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, offsets = text_bytes(block.column("text"))
            found = block.column("found")
            row = np.repeat(np.arange(block.num_rows), found.value_lengths().to_numpy())
            place, low, high = (found.flatten().field(k).to_numpy() + offsets[:-1][row] for k in range(3))
            nearest, farthest = (place - high) // CELL, (place - low) // CELL
            count = farthest - nearest + 1
            each = np.repeat(np.arange(len(place)), count)
            cell = np.arange(len(each)) - (np.cumsum(count) - count)[each] + nearest[each]
            start = place[each] - CELL * cell - CELL + 1  # of the cell's first string
            end = start + length + CELL - 1
            row = row[each]
            hashes = RollingHash(text)
            core = mix(hashes.of(start + CELL - 1, start + length) + cell.astype(np.uint64))
            inside = (start >= offsets[:-1][row]) & (end <= offsets[1:][row])
            around = mix(hashes.of(np.where(inside, start, 0), np.where(inside, end, 0)) + cell.astype(np.uint64))
            ids = block.column("text_id").to_numpy()[row]
            alone = mix(mix(ids.view(np.uint64)) + (start - offsets[:-1][row]).astype(np.uint64))
            first, last = np.maximum(start, low[each]), np.minimum(start + CELL - 1, high[each])
            yield pa.record_batch(
                [pa.array(ids), *(pa.array((x - offsets[:-1][row]).astype(np.int32)) for x in (first, last)),
                 pa.array(core.view(np.int64)), pa.array(np.where(inside, around, alone).view(np.int64))],
                ["text_id", "first", "last", "core", "around"])

    return texts.mapInArrow(split, "text_id long, first int, last int, core long, around long")


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """Every single string of the cells in ``found``: its ``start`` and hash."""
    def list_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, offsets = text_bytes(block.column("text"))
            found = block.column("found")
            row = np.repeat(np.arange(block.num_rows), found.value_lengths().to_numpy())
            first, last = (found.flatten().field(k).to_numpy() + offsets[:-1][row] for k in range(2))
            count = last - first + 1
            start = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            row = np.repeat(row, count)
            yield pa.record_batch([pa.array(block.column("text_id").to_numpy()[row]),
                                   pa.array((start - offsets[:-1][row]).astype(np.int32)),
                                   pa.array(RollingHash(text).of(start, start + length).view(np.int64))],
                                  ["text_id", "start", "string"])

    return texts.mapInArrow(list_all, "text_id long, start int, string long")


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``text_id``, ``copies`` and ``found``: ranges of starts whose strings occur elsewhere.

    ``docs`` has ``doc_id``, ``text`` and ``text_id``, a hash of the text. Texts
    with several copies are repeated as a whole and have no ranges.
    """
    sampled = stored(_sampled(docs.where(F.octet_length("text") >= length), length), "samples")
    texts = stored(sampled.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "texts")
    places = (sampled.join(texts, ["text_id", "doc_id"], "left_semi")
              .select("text_id", F.inline(F.arrays_zip("place", "first", "last", "name"))))
    names = places.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    near = (places.join(names, "name").groupBy("text_id")
            .agg(F.collect_list(F.struct("place", "first", "last")).alias("found")))
    near = stored(docs.join(texts, ["text_id", "doc_id"], "left_semi").dropDuplicates(["text_id"])
                  .join(near, "text_id").select("text_id", "text", "found"), "near")

    cells = stored(_cells(near, length).withColumn("cell", F.monotonically_increasing_id()), "cells")
    cores = (cells.groupBy("core").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
             .where("n > 1"))
    kinds = cells.groupBy("around").agg(F.count("*").alias("same"), F.min("cell").alias("chosen"))
    cells = stored(cells.join(cores.select("core", (F.col("low") != F.col("high")).alias("mixed")), "core")
                   .join(kinds, "around").select("text_id", "first", "last", "mixed", "same",
                                                 (F.col("cell") == F.col("chosen")).alias("chosen")), "cells")
    edges = (cells.where("mixed AND chosen").groupBy("text_id")
             .agg(F.collect_list(F.struct("first", "last")).alias("found")))
    strings = stored(_strings(near.drop("found").join(edges, "text_id"), length), "strings")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    ranges = cells.where("same > 1").select("text_id", "first", "last").unionByName(
        strings.join(again, "string").select("text_id", F.col("start").alias("first"), F.col("start").alias("last")))
    ranges = ranges.groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    return texts.select("text_id", "copies").join(ranges, "text_id", "left").where("copies > 1 OR found IS NOT NULL")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Adds ``kept`` (the remaining bytes), ``n_removed`` and ``spans`` to each row.

    ``spans`` lists the removed runs as ``first`` byte and the one after the ``last``.
    They replace columns of the same names, and ``text`` is left out.
    """
    others = [c for c in docs.columns if c not in ("text", "kept", "n_removed", "spans")]
    named = docs.select(F.struct(*others).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                        "text", F.xxhash64(F.coalesce("text", F.lit("")), F.octet_length("text")).alias("text_id"))
    starts = repeated_starts(named.drop("row"), length)
    rows = named.join(starts, "text_id", "left").select("row", "text", "copies", "found")
    span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            kept, removed, spans = [], [], []
            for text, copies, found in zip(*(block.column(c) for c in ("text", "copies", "found"))):
                data = (text.as_py() or "").encode()
                runs = [(0, len(data))] if (copies.as_py() or 0) > 1 else []
                if not runs and found.is_valid:
                    first, last = (found.values.field(k).to_numpy().astype(np.int64) for k in range(2))
                    change = (np.bincount(first, minlength=len(data) + 1)
                              - np.bincount(last + length, minlength=len(data) + 1))
                    gone = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
                    edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
                    runs = list(zip(edges[::2], edges[1::2]))
                ends = [0, *(x for run in runs for x in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2])))
                removed.append(len(data) - len(kept[-1]))
                spans.append([{"first": a, "last": b} for a, b in runs])
            yield pa.record_batch([block.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                   pa.array(spans, span)], ["row", "kept", "n_removed", "spans"])

    row = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(cut, f"row {row}, kept binary, n_removed long, "
                                "spans array<struct<first:long,last:long>>").select("row.*", "kept", "n_removed", "spans")
