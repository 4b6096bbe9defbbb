"""Near-duplicate texts: an exact Jaccard join on word shingles.

Two texts link if the Jaccard similarity of their sets of ``n``-word shingles
reaches a threshold. Texts with equal sets form one *node*, so copies are never
compared with each other. Nodes are compared only if they can link:

* *rare-first prefix filter*: each node sorts its shingles by how frequent they
  are. Two nodes that link share a shingle among the first few.
* *length and positional filters*: set sizes and the places of the first shared
  shingle bound the overlap, for nothing before it is shared.
* *suffix filter*: each node has about one parity bit for each of its shingles. Bits that
  differ bound from below how many shingles two sets do not share.

What remains is verified once for each pair, on the full sets. A group of
thousands of similar texts would still give millions of pairs that all say the
same. So each node is first compared with only the least of all that it shares
a prefix shingle with, then with one more node of another component for each
shingle, which joins up large groups. At last those still in different
components are compared with each other, which finds every remaining connection.

Defined cases: words are runs without white space, A-Z in lower case; a text
with fewer words than ``n`` has its whole word sequence as one shingle; a null
text, or one without words, links with nothing and is its own component; a row
without ``doc_id`` only joins the group of its copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavemark.llm.arrays import blocks, mix, shingles, text_bytes
from wavemark.llm.components import components
from wavemark.llm.storage import stored

# Shingle frequencies are kept in so many counters, shared by hash, at any corpus size.
COUNTERS = 1 << 18
# Marks that pick the texts to read again: 4 MB in all.
MARKS = 1 << 25


def shingle_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """Over all rows, the texts with a shingle of each counter; 0 if no more than chance puts there."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(COUNTERS, np.uint32)
        for block in blocks(batches):
            hashes = shingles(*text_bytes(block.column("text")), n)[1]
            found += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
        yield pa.record_batch([pa.array([found.tobytes()], pa.binary())], ["counts"])

    def add(a: bytes, b: bytes) -> bytes:
        return (np.frombuffer(a, np.uint32) + np.frombuffer(b, np.uint32)).tobytes()

    parts = docs.select("text").mapInArrow(count, "counts binary").rdd.map(lambda r: bytes(r[0]))
    found = np.frombuffer(reduce(add, [parts.treeReduce(add)] if parts.getNumPartitions() else [],
                                 bytes(4 * COUNTERS)), np.uint32)
    return np.where(found > found.mean() + 6 * np.sqrt(found.mean()) + 6, found, 0)


def _set_ids(rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each row's set, whatever the order of its shingles."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(7)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _parities(rows: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """For each row, whether the number of its shingles at each of its bits is odd.

    A row has as many bits as shingles, rounded up to a power of two, 8 at least.
    """
    widths = np.maximum(8, 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(widths)])
    bits = ends[rows] + (hashes & (widths[rows] - 1).astype(np.uint64)).astype(np.int64)
    data = np.packbits((np.bincount(bits, minlength=ends[-1]) & 1).astype(bool), bitorder="little").tobytes()
    return [data[a:b] for a, b in zip(ends // 8, ends[1:] // 8)]


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many shingles are in only one of the two sets with these parities."""
    short, long = sorted((a, b), key=len)
    bits, rest = int.from_bytes(short, "little"), int.from_bytes(long, "little")
    for width in (4 * len(long) >> k for k in range((len(long) // len(short)).bit_length() - 1)):
        rest = rest >> width ^ rest & (1 << width) - 1  # folded to half its length
    return (bits ^ rest).bit_count()


def shingle_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """For each row ``doc_id``, ``n_shingles``, ``set_id``, the rare-first ``prefix``, and ``parities``."""
    shared = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, n))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows, hashes = shingles(*text_bytes(block.column("text")), n)
            sizes = np.bincount(rows, minlength=block.num_rows)
            ids = _set_ids(rows, hashes, sizes)
            parities = _parities(rows, hashes, sizes)
            frequency = shared.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
            for row in np.unique(rows[frequency > 0]):  # elsewhere the order by hash is the order
                own = slice(*np.searchsorted(rows, (row, row + 1)))
                hashes[own] = hashes[own][np.argsort(frequency[own], kind="stable")]
            place = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
            # A linked set shares at least percent % of this one, so one of the first sizes - that + 1.
            length = np.where(sizes > 0, sizes - -(-sizes * percent // 100) + 1, 0)
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            yield pa.record_batch([
                block.column("doc_id").cast(pa.int64()), pa.array(sizes), pa.array(ids),
                pa.ListArray.from_arrays(ends, hashes[place < length[rows]].view(np.int64)),
                pa.array(parities, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "prefix", "parities"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_id long, prefix array<long>, parities binary")


def _filter_of(ids: DataFrame) -> np.ndarray:
    """Marks for ids, shared by hash: an id without a mark is not among them. Of fixed size."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(MARKS, bool)
        for batch in batches:
            found[_mark(batch.column(0))] = True
        yield pa.record_batch([pa.array([np.packbits(found).tobytes()], pa.binary())], ["marks"])

    def unite(a: bytes, b: bytes) -> bytes:
        return (np.frombuffer(a, np.uint8) | np.frombuffer(b, np.uint8)).tobytes()

    parts = ids.mapInArrow(mark, "marks binary").rdd.map(lambda r: bytes(r[0]))
    return np.frombuffer(parts.treeReduce(unite) if parts.getNumPartitions() else bytes(MARKS // 8), np.uint8)


def _mark(ids: pa.Array) -> np.ndarray:
    return (mix(ids.fill_null(-1).to_numpy().astype(np.int64).view(np.uint64)) % np.uint64(MARKS)).astype(np.int64)


def _full_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``set_id`` and all shingle ``hashes`` of the wanted nodes, from one text of each.

    A filter of fixed size picks the texts where they are read, so only the sets move.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_filter_of(wanted.select("doc_id")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(shared.value).astype(bool)
        for block in blocks(batches):
            block = block.filter(pa.array(marks[_mark(block.column("doc_id"))]))
            rows, hashes = shingles(*text_bytes(block.column("text")), n)
            sizes = np.bincount(rows, minlength=block.num_rows)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.record_batch([pa.array(_set_ids(rows, hashes, sizes)),
                                   pa.ListArray.from_arrays(ends, hashes.view(np.int64))], ["set_id", "hashes"])

    return stored(docs.select("doc_id", "text").mapInArrow(hashed, "set_id long, hashes array<long>")
                  .join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")


def _can_link(percent: int) -> Column:
    """Length and positional filters, if the shingle at place ``pos`` of both sets is the first that they share."""
    overlap = F.least(F.col("a_n") - F.col("a_pos"), F.col("b_n") - F.col("b_pos"))
    return ((100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
            & ((100 + percent) * overlap >= percent * (F.col("a_n") + F.col("b_n"))))


def _of(table: DataFrame, side: str, *columns: str) -> DataFrame:
    return table.select(F.col("set_id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in columns))


def _suffix_filter(pairs: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets may differ in few enough shingles."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, total = (batch.column(c).to_pylist() for c in ("a_parities", "b_parities", "total"))
            yield batch.select(["a", "b"]).filter(pa.array(
                [(100 + percent) * least_difference(x, y) <= (100 - percent) * t for x, y, t in zip(a, b, total)],
                pa.bool_()))

    return (pairs.join(_of(parities, "a", "parities", "n_shingles"), "a")
            .join(_of(parities, "b", "parities", "n_shingles"), "b")
            .select("a", "b", "a_parities", "b_parities", (F.col("a_n_shingles") + F.col("b_n_shingles")).alias("total"))
            .mapInArrow(near, "a long, b long"))


def _linked(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that really link, by their full sets."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for a, b in zip(batch.column("a_hashes"), batch.column("b_hashes")):
                one, two = (x.values.to_numpy() for x in (a, b))
                common = len(one) + len(two) - len(np.union1d(one, two))
                same.append(100 * common >= percent * (len(one) + len(two) - common))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return stored(pairs.join(_of(full, "a", "hashes"), "a").join(_of(full, "b", "hashes"), "b")
                  .mapInArrow(verify, "a long, b long"), "links")


def _largest_components(labelled: DataFrame) -> DataFrame:
    """``shingle`` and its ``largest`` component, for shingles in several components.

    Of equally large ones the greatest counts, so every evaluation finds the same.
    """
    return (labelled.groupBy("shingle", "component").agg(F.count("*").alias("size")).groupBy("shingle")
            .agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("kinds"))
            .where("kinds > 1").drop("kinds"))


def _side(entries: DataFrame, name: str, *more: str | Column) -> DataFrame:
    return entries.select("shingle", F.col("set_id").alias(name), F.col("n").alias(f"{name}_n"),
                          F.col("pos").alias(f"{name}_pos"), *more)


def _open_entries(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Entries of shingles that stand in several components, with their own and the ``largest`` one."""
    labelled = stored(entries.join(labels, "set_id", "left")
                      .withColumn("component", F.coalesce("component", "set_id")), "labelled")
    return labelled.join(_largest_components(labelled), "shingle")


def _hubs(entries: DataFrame) -> DataFrame:
    """One entry of each shingle, drawn by hash, so that different shingles have different nodes."""
    entry = F.struct("set_id", "n", "pos", "component")
    return (entries.groupBy("shingle").agg(F.min(F.struct(F.xxhash64("set_id", "shingle"), entry.alias("entry"))).alias("hub"))
            .select("shingle", "hub.entry.*"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the least ``doc_id`` that can be reached over links of
    at least ``percent`` % similarity, the row's own included.
    """
    sets = stored(shingle_sets(docs, n, percent), "shingles")
    nodes = stored(sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "nodes")
    heads = sets.join(nodes, ["set_id", "doc_id"], "left_semi")
    entries = heads.select("set_id", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("pos", "shingle"))
    groups = (entries.groupBy("shingle").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
              .where("low != high").drop("high"))
    entries = stored(entries.join(groups, "shingle"), "entries")
    alive = entries.select("set_id").distinct()
    parities = stored(heads.join(alive, "set_id", "left_semi").select("set_id", "n_shingles", "parities")
                      .dropDuplicates(["set_id"]), "parities")

    first = (_side(entries, "a").join(_side(entries.where("set_id = low"), "b"), "shingle").where("a > b")
             .where(_can_link(percent)).select("a", "b").distinct())
    first = stored(_suffix_filter(first, parities, percent).groupBy("a").agg(F.min("b").alias("b")), "pairs")

    def linked(pairs: DataFrame) -> DataFrame:
        used = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        return _linked(pairs, _full_sets(docs, stored(nodes.join(used, "set_id", "left_semi"), "wanted"), n), percent)

    def still_open(links: DataFrame) -> DataFrame:
        return _open_entries(entries, components(links).withColumnRenamed("node", "set_id"))

    def tested(pairs: DataFrame, before: DataFrame) -> DataFrame:
        pairs = pairs.where(_can_link(percent)).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return stored(_suffix_filter(pairs.distinct().join(before, ["a", "b"], "left_anti"), parities, percent), "pairs")

    links = linked(first)
    lists = still_open(links)
    second = tested(_side(lists, "a", "component").join(_side(_hubs(lists), "b", F.col("component").alias("b_component")),
                                                        "shingle").where("component != b_component"), first)
    links = links.unionByName(linked(second))

    lists = still_open(links)
    rest = (_side(lists.where("component != largest"), "a", F.col("component").alias("a_component"))
            .join(_side(lists, "b", F.col("component").alias("b_component"), "largest"), "shingle")
            .where("a_component != b_component AND (a > b OR b_component = largest)"))
    links = links.unionByName(linked(tested(rest, first.select("a", "b").union(second))))

    labels = components(links).withColumnRenamed("node", "set_id")
    names = nodes.join(labels, "set_id")
    names = names.join(names.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component")
    known = nodes.join(names.select("set_id", "component_id"), "set_id", "left").select(
        "set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
            .join(known, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
