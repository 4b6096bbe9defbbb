"""I-Match fingerprints: hashes of a text's mid-frequency terms.

A *lexicon* holds the terms whose inverse document frequency over the whole
corpus lies in a band. A text's distinct lexicon terms are hashed once for each
of 64 randomised subsets of the lexicon. Large subsets tell any change of a
text; small ones survive edits, so the share of equal hashes measures how alike
two texts are.

Terms are words of letters, digits and non-ASCII characters in lower case, and
are held as 64-bit hashes.

Defined cases: null is the empty text; a text without words has the all-zero
fingerprint; a text whose words all lie outside the band is hashed over all of
its words, so different texts stay different.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark.llm.arrays import RollingHash, blocks, byte_table, mix, sort_within, text_bytes, words
from wavemark.llm.storage import stored

# A term is in the lexicon if ln(documents / documents with it) is in this band.
# The upper end bounds the lexicon: at most e**6 (about 400) terms for each
# distinct term of an average document, whatever the size of the corpus.
IDF_BAND = (0.7, 6.0)

# One term in so many of the lexicon belongs to each subset.
SUBSETS = np.array((2,) * 2 + (32,) * 14 + (128,) * 24 + (512,) * 24, np.uint64)

_WORDS = byte_table(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]))


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct term of the texts, sorted by both."""
    text, offsets = text_bytes(pc.utf8_lower(column.cast(pa.string())))
    starts, ends, rows, lower = words(text, offsets, _WORDS)
    hashes = RollingHash(lower).of(starts, ends)
    sort_within(hashes, rows)
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = IDF_BAND) -> np.ndarray:
    """Sorted hashes of the terms inside the band, counted over all rows of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            found, n = np.unique(terms(block.column(text))[1], return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["term", "df"])

    total = docs.count()
    low, high = (total * math.exp(-x) for x in reversed(band))
    found = (docs.select(text).mapInArrow(count, "term long, df long")
             .groupBy("term").agg(F.sum("df").alias("df"))
             .where((F.col("df") >= low) & (F.col("df") <= high)).select("term").toArrow())
    return np.sort(found.column("term").to_numpy().view(np.uint64))


def _members(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which subsets each term belongs to, and its random number there, as three columns."""
    drawn = mix(hashes[:, None] + np.arange(1, len(SUBSETS) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    term, subset = np.nonzero((drawn >> np.uint64(32)) % SUBSETS == 0)
    return term, subset, (drawn[term, subset] & np.uint64(0xFFFFFFFF)) + np.uint64(1)


class Fingerprinter:
    """Fingerprints columns of texts against one lexicon."""

    def __init__(self, lexicon: np.ndarray) -> None:
        self.lexicon = lexicon
        term, self.subset, self.value = _members(lexicon)
        self.start = np.searchsorted(term, np.arange(len(lexicon) + 1))

    def __call__(self, column: pa.Array) -> np.ndarray:
        """One row of 64 16-bit hashes for each text; 0 where a subset has no term of it."""
        rows, hashes = terms(column)
        at = np.minimum(np.searchsorted(self.lexicon, hashes), max(len(self.lexicon) - 1, 0))
        known = self.lexicon[at] == hashes if len(self.lexicon) else np.zeros(len(rows), bool)
        # Every pair of a text's term and a subset with it.
        start, count = self.start[at[known]], np.diff(self.start)[at[known]]
        pair = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        cells = [np.repeat(rows[known], count) * len(SUBSETS) + self.subset[pair]]
        values = [self.value[pair]]
        plain = ~np.isin(rows, rows[known])
        if plain.any():
            term, subset, value = _members(hashes[plain])
            cells.append(rows[plain][term] * len(SUBSETS) + subset)
            values.append(value)
        # The sum over distinct terms does not depend on their order, as if they were sorted first.
        total = np.bincount(np.concatenate(cells), np.concatenate(values), len(column) * len(SUBSETS))
        folded = (mix(total.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)
        return np.where(total > 0, np.maximum(folded, 1), 0).astype(np.uint16).reshape(-1, len(SUBSETS))


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, the share of equal hashes among the subsets with a term of either text."""
    used = (a != 0) | (b != 0)
    same = ((a == b) & used).sum(axis=1)
    return np.where(used.any(axis=1), same / np.maximum(used.sum(axis=1), 1), 1.0)


def _digits(prints: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in prints]


def fingerprints(docs: DataFrame, lexicon: np.ndarray, text: str = "text",
                 name: str = "fingerprint") -> DataFrame:
    """Adds the fingerprint of each row's text, as 256 hexadecimal digits."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def fingerprint(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = Fingerprinter(shared.value)
        for part in parts:
            yield pd.Series(_digits(of(pa.array(part, pa.string()))), dtype=object)

    return docs.withColumn(name, fingerprint(text))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How each document's fingerprint reacts to a heavy edit, and to the next document.

    The edit replaces the last half of a text (rounded down) by as many
    characters from the start of the next document by ``doc_id``; the last
    document is followed by the first. Gives ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints, and their likeness (``near_edited``,
    ``near_next``), one row for each row of ``docs``.

    Texts move once, into ranges of ``doc_id``. Each range leaves its first and
    last text over, and these few are paired across ranges afterwards.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon(docs))
    result = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    columns = [c.split()[0] for c in result.split(", ")]

    def compare(of: Fingerprinter, ids: list[int], own: list[str], following: list[str],
                prints: np.ndarray, next_prints: np.ndarray) -> list[pa.Array]:
        edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(own, following)]
        edited_prints = of(pa.array(edited, pa.string()))
        return [pa.array(ids, pa.int64()), pa.array(map(len, own), pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                pa.array(_digits(prints), pa.string()), pa.array(_digits(edited_prints), pa.string()),
                pa.array(likeness(prints, edited_prints)), pa.array(likeness(prints, next_prints))]

    def in_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, part, ids, texts = Fingerprinter(shared.value), TaskContext.get().partitionId(), [], []
        names = [*columns, "part", "first", "last"]

        def edge(first: str | None, last: str | None) -> pa.RecordBatch:
            row = [ids[-1:], *[[None]] * (len(columns) - 1), [part], [first], [last]]
            return pa.record_batch([pa.array(v, t) for v, t in zip(row, kinds)], names)

        for block in blocks(batches):
            fresh = not ids
            ids += block.column("doc_id").to_pylist()
            texts += block.column("text").fill_null("").to_pylist()
            if fresh:
                yield edge(texts[0], None)
            prints = of(pa.array(texts, pa.string()))
            made = compare(of, ids[:-1], texts[:-1], texts[1:], prints[:-1], prints[1:])
            yield pa.record_batch(made + [pa.nulls(len(ids) - 1, t) for t in kinds[-3:]], names)
            ids, texts = ids[-1:], texts[-1:]
        if ids:
            yield edge(None, texts[0])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Fingerprinter(shared.value)
        for block in blocks(batches, "last"):
            ids, own, following = (block.column(c) for c in ("doc_id", "last", "first"))
            yield pa.record_batch(compare(of, ids.to_pylist(), own.to_pylist(), following.to_pylist(),
                                          of(own), of(following)), columns)

    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(),
             pa.int64(), pa.string(), pa.string()]
    rows = stored(docs.select("doc_id", "text").repartitionByRange("doc_id")
                  .sortWithinPartitions("doc_id", "text")
                  .mapInArrow(in_range, f"{result}, part long, first string, last string"), "fingerprints")
    parts = sorted(r["part"] for r in rows.where("first IS NOT NULL").select("part").collect())
    follows = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part long, next long")
    firsts = rows.where("first IS NOT NULL").select(F.col("part").alias("next"), "first")
    lasts = rows.where("last IS NOT NULL").select("doc_id", "part", "last")
    edges = lasts.join(follows, "part").join(firsts, "next").select("doc_id", "last", "first")
    return rows.where("part IS NULL").select(columns).unionByName(edges.mapInArrow(across, result))
