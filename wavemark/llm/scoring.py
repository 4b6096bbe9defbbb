"""Log-probability of texts under a context-mixing byte model, and under word frequencies.

*Context mixing.* Each byte is coded as a few yes-no decisions along a Huffman
tree. For every decision, three contexts (the last two, three and five bytes)
each give a probability, from how often the training texts took it either way
after the same bytes. Weights chosen by the decision's depth combine them in the logistic
domain, and a small table corrects the result where it is off. Weights and
corrections start from the same values for every text and learn from each
stretch of it before the next one is scored, so a text's score does not depend on other rows.

*Word frequencies.* The sum over a text's words and its end of
``log10((c + 0.5) / (N + 0.5 * (V + 1)))``: ``c`` counts the word, ``N`` all and
``V`` the different words and ends of the training texts.

The counts are exact and grow with the training texts, so no task holds them
all. They are dealt out by context. Texts are scored in chunks: each asks for
the decisions that its own bytes take, and only these come to it.

Defined cases: a null text is empty and has only its end; without training
texts all counts are 0 and every decision starts even.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark.llm.arrays import RollingHash, blocks, byte_table, mix, text_bytes, words
from wavemark.llm.storage import stored

CONTEXTS = (2, 3, 5)  # bytes
# Bytes of text that share one request for counts, and training bytes for each part of the counts.
CHUNK_BYTES = PART_BYTES = 32_000_000
STRETCH = 256  # bytes scored before the weights learn from them
DEPTHS, STEPS = 6, 24

# Words that make up at least this part of the training texts are looked up in
# each task; there can be at most a million. The others are joined.
FREQUENT = 1e-6


@dataclass
class Codes:
    """Decisions for each byte: flat arrays of tree nodes, answers (1 or -1) and depths."""

    start: np.ndarray
    length: np.ndarray
    node: np.ndarray
    sign: np.ndarray
    depth: np.ndarray

    @classmethod
    def of(cls, frequencies: np.ndarray) -> Codes:
        """A Huffman tree; every byte gets a code, frequent ones the shortest."""
        order = count()
        heap = [(int(n) + 1, next(order), [b]) for b, n in enumerate(frequencies)]
        heapq.heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        for node in range(1, 256):
            (n, _, left), (m, _, right) = heapq.heappop(heap), heapq.heappop(heap)
            for answer, side in enumerate((left, right)):
                for byte in side:
                    paths[byte].append((node, answer))
            heapq.heappush(heap, (n + m, next(order), left + right))
        steps = [step for path in paths for step in reversed(path)]
        length = np.array([len(path) for path in paths])
        node, answer = np.array(steps).T
        return cls(np.cumsum(length) - length, length, node, (2 * answer - 1).astype(np.float32),
                   np.concatenate([np.minimum(np.arange(n), DEPTHS - 1) for n in length]))


def _grams(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte and those before it that the longest context has, as one number; zeros precede a text."""
    found = text.astype(np.int64)
    for k in range(1, max(CONTEXTS) + 1):
        found[k:] |= text[:-k].astype(np.int64) << 8 * k
    for k in range(max(CONTEXTS)):
        at = offsets[:-1] + k
        found[at[at < offsets[1:]]] &= (1 << 8 * (k + 1)) - 1
    return found


def _added(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different grams in order, and the sum of each one's counts."""
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], np.add.reduceat(counts[order], first) if len(first) else counts


class _Tally:
    """Counts the grams of many blocks of text."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, text: np.ndarray, offsets: np.ndarray) -> None:
        grams = np.sort(_grams(text, offsets))
        first = np.flatnonzero(np.diff(grams, prepend=-1))
        self.parts.append((grams[first], np.diff(first, append=len(grams))))
        self.size += len(text)
        if len(self.parts) == 16:
            self.parts = [self.total()]

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        empty = np.zeros(0, np.int64)
        return _added(*(np.concatenate(x) for x in zip((empty, empty), *self.parts)))


def _keys(grams: np.ndarray) -> np.ndarray:
    """For each of the contexts, the grams cut to it and marked with its length."""
    return np.concatenate([grams & (1 << 8 * (k + 1)) - 1 | k << 48 for k in CONTEXTS])


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the keys by part, and where each part begins. A context is in one part."""
    part = (mix((keys >> 8).view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _steps(codes: Codes, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every decision of the text its byte's position and its position in ``codes``."""
    count = codes.length[text]
    each = np.repeat(np.arange(len(text)), count)
    return each, np.arange(len(each)) + np.repeat(codes.start[text] - np.cumsum(count) + count, count)


@dataclass
class Decisions:
    """How often training texts took each decision, as log-odds of the answer 'yes'."""

    codes: Codes
    places: np.ndarray
    odds: np.ndarray

    @classmethod
    def of(cls, codes: Codes, keys: np.ndarray, counts: np.ndarray) -> Decisions:
        keys, counts = _added(keys, counts)
        each, step = _steps(codes, keys & 255)
        places, at = np.unique(keys[each] & ~255 | codes.node[step], return_inverse=True)
        taken = np.bincount(2 * at + (codes.sign[step] > 0), counts[each], 2 * len(places)).reshape(-1, 2)
        return cls(codes, places, np.log(taken[:, 1] + 0.3) - np.log(taken[:, 0] + 0.3))

    def along(self, keys: np.ndarray) -> np.ndarray:
        """The log-odds of all decisions that lead to each key's last byte; 0 for unseen ones."""
        each, step = _steps(self.codes, keys & 255)
        wanted = keys[each] & ~255 | self.codes.node[step]
        if not len(self.places):
            return np.zeros(len(wanted), np.float16)
        at = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
        return np.where(self.places[at] == wanted, self.odds[at], 0).astype(np.float16)


class ByteModel:
    """Scores texts whose grams are all among the given ones.

    ``odds`` are those along ``_keys(grams)``, each different key once, in the order of ``_dealt``.
    """

    def __init__(self, codes: Codes, grams: np.ndarray, odds: np.ndarray, parts: int) -> None:
        keys, own = np.unique(_keys(grams), return_inverse=True)
        order = _dealt(keys, parts)[0]
        length = codes.length[keys[order] & 255]
        first = np.empty(len(keys), np.int64)
        first[order] = np.cumsum(length) - length
        self.codes, self.grams, self.odds = codes, pd.Index(grams), odds.astype(np.float32)
        self.first = first[own].reshape(len(CONTEXTS), -1)

    def log10(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log-probability of each text."""
        rows = len(offsets) - 1
        sizes = np.diff(offsets)
        row = np.repeat(np.arange(rows), sizes)
        stretch = (np.arange(len(text)) - np.repeat(offsets[:-1], sizes)) // STRETCH
        # The first stretches of all texts come first, then the second ones, and so on.
        order = np.argsort(stretch, kind="stable")
        gram = self.grams.get_indexer(_grams(text, offsets))[order]
        text, row = text[order], row[order]
        starts = [first[gram] - self.codes.start[text] for first in self.first]
        edges = np.searchsorted(stretch[order], np.arange(stretch.max(initial=-1) + 2))
        weights = np.full((len(CONTEXTS), rows * DEPTHS), 0.4, np.float32)
        fixes = np.zeros(rows * STEPS, np.float32)
        total = np.zeros(rows)
        for part in map(slice, edges, edges[1:]):
            each, step = _steps(self.codes, text[part])
            sign, own = self.codes.sign[step], row[part][each]
            odds = [self.odds[start[part][each] + step] for start in starts]
            gate = own * DEPTHS + self.codes.depth[step]
            mixed = sum(w[gate] * x for w, x in zip(weights, odds))
            cell = own * STEPS + np.clip(mixed * np.float32(2) + np.float32(STEPS / 2), 0, STEPS - 1).astype(np.int64)
            surprise = np.exp(-sign * (mixed + fixes[cell])) + np.float32(1)  # one over the probability
            first = np.flatnonzero(np.diff(own, prepend=-1))
            total[own[first]] -= np.add.reduceat(np.log(surprise), first, dtype=float)
            error = sign - sign / surprise
            seen = np.bincount(gate, minlength=len(weights[0])) + 50
            for w, x in zip(weights, odds):
                w += 0.3 * np.bincount(gate, error * x, len(w)) / seen
            fixes += np.bincount(cell, error, len(fixes)) / 40
        return total / np.log(10)


def byte_counts(docs: DataFrame) -> np.ndarray:
    """How often each byte occurs in all texts."""
    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(256, np.int64)
        for block in blocks(batches):
            found += np.bincount(text_bytes(block.column("text"))[0], minlength=256)
        yield pa.record_batch([pa.array(np.arange(256)), pa.array(found)], ["byte", "n"])

    counts = docs.select("text").mapInArrow(histogram, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n"))
    found = np.zeros(256, np.int64)
    for r in counts.collect():
        found[r["byte"]] = r["n"]
    return found


def _pieces(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())


def gram_counts(docs: DataFrame, parts: int) -> DataFrame:
    """``part``, ``keys`` and their ``counts`` in the texts, in one or more rows for each part."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt() -> pa.RecordBatch:
            grams, counts = found.total()
            keys, counts = _added(_keys(grams), np.tile(counts, len(CONTEXTS)))
            order, edges = _dealt(keys, parts)
            return pa.record_batch([pa.array(np.arange(parts)), _pieces(keys[order], edges),
                                    _pieces(counts[order], edges)], ["part", "keys", "counts"])

        found = _Tally()
        for block in blocks(batches):
            found.add(*text_bytes(block.column("text")))
            if found.size >= CHUNK_BYTES:
                yield dealt()
                found = _Tally()
        if found.size:
            yield dealt()

    return docs.select("text").mapInArrow(tally, "part long, keys binary, counts binary")


def _compressed(column: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([column.cast(pa.large_string())], ["text"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _restored(data: pa.Scalar) -> pa.Array:
    return pa.ipc.open_stream(data.as_buffer()).read_next_batch().column(0)


def byte_scores(texts: DataFrame, requests: DataFrame, training: DataFrame, codes: Codes, parts: int) -> DataFrame:
    """``_id`` and ``score`` of each text.

    ``texts`` has ``chunk``, the ``_id`` of the first of several texts and their ``data``, as made by
    ``_compressed``; ``requests`` has the keys of each chunk by ``part``, as ``data``.
    """
    def answer(rows: pa.Table) -> pa.Table:
        trained = rows.filter(rows["counts"].is_valid())
        asked = rows.filter(rows["counts"].is_null())
        model = Decisions.of(codes, *(np.frombuffer(b"".join(trained[c].to_pylist()), np.int64)
                                      for c in ("keys", "counts")))
        odds = [model.along(np.frombuffer(k.as_buffer(), np.int64)).tobytes() for k in asked["keys"]]
        return pa.table([asked["chunk"], asked["part"], pa.array(odds, pa.binary())], ["chunk", "part", "odds"])

    def measure(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = _Tally()
        for data in rows["data"]:
            found.add(*text_bytes(_restored(data)))
        odds = np.frombuffer(b"".join(answers.sort_by("part")["odds"].to_pylist()), np.float16)
        model = ByteModel(codes, found.total()[0], odds, parts)
        scores = [model.log10(*text_bytes(_restored(data))) for data in rows["data"]]
        ids = [first + np.arange(len(own)) for first, own in zip(rows["_id"].to_pylist(), scores)]
        return pa.table([pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))], ["_id", "score"])

    counts = gram_counts(training, parts).select("part", F.lit(None).cast("long").alias("chunk"), "keys", "counts")
    asked = requests.select("part", "chunk", F.col("data").alias("keys"), F.lit(None).cast("binary").alias("counts"))
    answers = counts.unionByName(asked).groupBy("part").applyInArrow(answer, "chunk long, part long, odds binary")
    return (texts.select("chunk", "_id", "data").groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInArrow(measure, "_id long, score double"))


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text, offsets = text_bytes(column)
    starts, ends, rows, lower = words(text, offsets, byte_table())
    return rows, RollingHash(lower).of(starts, ends)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash) and its count ``c`` over all rows."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, n = np.unique(_word_hashes(block.column("text"))[1], return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["word", "c"])

    return docs.select("text").mapInArrow(tally, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Adds ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to each row of ``docs``.

    They replace columns of the same names, and ``text`` is left out.
    """
    counts, texts = stored(word_counts(training), "words"), training.count()
    n_words, different = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    total = n_words + texts
    floor = np.log10(total + 0.5 * (different + (texts > 0) + 1))
    frequent = counts.where(F.col("c") >= FREQUENT * total).toArrow()
    known = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(known)
    frequencies = byte_counts(training)
    parts = 8 + int(frequencies.sum()) // PART_BYTES
    shared = docs.sparkSession.sparkContext.broadcast(
        (known[order], np.log10(frequent.column("c").to_numpy()[order] + 0.5)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def alone(**columns: pa.Array) -> pa.RecordBatch:
            """Rows that have only these columns."""
            n = len(columns["chunk"])
            return pa.record_batch([columns.get(f.name, pa.nulls(n, f.type)) for f in batch.schema], batch.schema)

        def request() -> pa.RecordBatch:
            keys = np.unique(_keys(grams.total()[0]))
            order, edges = _dealt(keys, parts)
            return alone(chunk=pa.array(np.full(parts, chunk)), part=pa.array(np.arange(parts)),
                         data=_pieces(keys[order], edges))

        known, logs = shared.value
        chunk = first = TaskContext.get().partitionId() << 40
        grams, batch = _Tally(), None
        for block in blocks(batches):
            if grams.size >= CHUNK_BYTES:
                yield request()
                chunk, grams = chunk + 1, _Tally()
            grams.add(*text_bytes(block.column("text")))
            rows, hashes = _word_hashes(block.column("text"))
            n = np.bincount(rows, minlength=block.num_rows)
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            found = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            ends = np.concatenate([[0], np.cumsum(np.bincount(rows[~found], minlength=block.num_rows))])
            batch = pa.record_batch([
                block.column("row"), pa.array(n + 1),
                pa.array(np.bincount(rows[found], minlength=block.num_rows) + (texts > 0)),
                pa.array(np.bincount(rows[found], logs[at[found]], block.num_rows) + np.log10(texts + 0.5)),
                pa.ListArray.from_arrays(ends.astype(np.int32), hashes[~found].view(np.int64)),
                pa.array(first + np.arange(block.num_rows)), pa.nulls(block.num_rows, pa.int64()),
                pa.nulls(block.num_rows, pa.int64()), pa.nulls(block.num_rows, pa.binary())],
                ["row", "n_tokens", "n_known", "logs", "rare", "_id", "chunk", "part", "data"])
            yield batch
            yield alone(chunk=pa.array([chunk]), _id=pa.array([first]),
                        data=pa.array([_compressed(block.column("text"))], pa.binary()))
            first += block.num_rows
        if batch is not None:
            yield request()

    names = [c for c in docs.columns
             if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    both = stored(docs.select(F.struct(*names).alias("row"), "text").mapInArrow(
        measure, f"row {docs.select(F.struct(*names).alias('row')).schema['row'].dataType.simpleString()}, "
                 "n_tokens long, n_known long, logs double, rare array<long>, _id long, chunk long, part long, data binary"), "texts")
    # Three kinds of rows: one for each text, the texts of a chunk in blocks, and what the chunk asks for.
    rows, chunks = both.where("chunk IS NULL").drop("chunk", "part", "data"), both.where("chunk IS NOT NULL")
    scores = byte_scores(chunks.where("part IS NULL"), chunks.where("part IS NOT NULL"), training, Codes.of(frequencies), parts)
    rare = (rows.select("_id", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("_id")
            .agg(F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("c").alias("rare_known")))
    return rows.drop("rare").join(scores, "_id").join(rare, "_id", "left").select(
        "row.*", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(floor))).alias("base_score"),
        "score")
