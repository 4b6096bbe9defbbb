"""Language identification by the nearest of several centroids per language.

Texts become vectors of hashed n-grams of two and three bytes,
weighted by term frequency and inverse document frequency and scaled to length
one. Each language is described by a few centroids, found by clustering its
training texts, since one language holds several kinds of text. A text gets the
language of the centroid with the largest cosine. It is *rejected* if even that
centroid is farther away than almost any training text was from its own.

Defined cases: a text that is null or has no letter is ``und`` with score 0 and
is rejected; equal cosines go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark.llm.arrays import blocks, byte_table, text_bytes

UNKNOWN = "und"

# Training uses this many different texts at most, spread evenly over the languages.
TRAINING_TEXTS = 8_000

DIMENSIONS = 4096  # 2 to the power 12, the bits kept of each n-gram's hash
CENTROIDS = 4

# A text is rejected below this share of the lowest cosine that all but one in
# a thousand training texts reach with the centroids of their language.
REJECTION = 0.4

# A text takes a row of 4,096 cells while it is read, so the number of texts is bounded too.
_BLOCK = {"size": 500_000, "rows": 250}


# Lower-case ASCII letters and all bytes of other characters; the rest ends a word.
_LETTERS = byte_table(bytes([*range(97, 123), *range(128, 256)]))


def ngram_counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed n-grams of two and three bytes, one row for each text.

    Each run of other characters than letters counts as one space.
    """
    data, offsets = text_bytes(pc.utf8_lower(column.cast(pa.string())))
    data = _LETTERS[data]
    kept = data != 0
    before = kept[:-1].copy()
    ends = offsets[1:-1]
    before[ends[(ends > 0) & (ends < len(data))] - 1] = False  # the next text's first byte does not end this one
    kept[1:] |= before
    sizes = np.diff(np.concatenate([[0], np.cumsum(kept)])[offsets])
    data = data[kept].astype(np.uint32)
    cell = np.repeat(np.arange(len(sizes)) * DIMENSIONS, sizes)
    pairs = data[:-1] << np.uint32(8) | data[1:]
    triples = pairs[:-1] << np.uint32(8) | data[2:]
    cells = []
    for n, codes in ((2, pairs), (3, triples)):
        drawn = (codes + np.uint32(n)) * np.uint32(2654435761) >> np.uint32(32 - 12)
        within = cell[:len(codes)] == cell[n - 1:]
        cells.append((cell[:len(codes)] + drawn)[within])
    counts = np.bincount(np.concatenate(cells), minlength=len(sizes) * DIMENSIONS)
    return counts.astype(np.float32).reshape(len(sizes), DIMENSIONS)


@dataclass
class Centroids:
    """A fitted model: n-gram weights, centroids with their languages, and the rejection bound."""

    weights: np.ndarray
    centres: np.ndarray
    languages: np.ndarray
    least: float

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _scaled(np.log1p(counts) * self.weights)

    def predict(self, column: pa.Array) -> pd.DataFrame:
        """``lang_pred``, ``score`` (the cosine) and ``rejected`` for each text."""
        counts = ngram_counts(column.fill_null(""))
        known = pc.match_substring_regex(column.fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
        if len(self.centres):
            near = self.vectors(counts) @ self.centres.T
            best = near.argmax(axis=1)
            found, score = self.languages[best], near[np.arange(len(near)), best]
        else:
            found, score = np.full(len(counts), UNKNOWN, object), np.zeros(len(counts))
        score = np.where(known, np.clip(score, 0, 1), 0).astype(float)
        return pd.DataFrame({"lang_pred": np.where(known, found, UNKNOWN), "score": score,
                             "rejected": ~known | (score < self.least)})


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _clustered(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of unit vectors by cosine; the first ones are far from each other."""
    centres = _scaled(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        used = np.unique(nearest)
        centres = _scaled(np.stack([rows[nearest == c].mean(axis=0) for c in used]))
    return centres


def train(labelled: DataFrame, text: str = "text", language: str = "lang",
          most: int = TRAINING_TEXTS) -> Centroids:
    """Fits centroids on a bounded sample of the labelled texts.

    The sample is chosen by a hash of the text alone and holds no text twice,
    so the model does not depend on the order or number of copies of the rows.
    Rows with a null text or language are left out.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("lang"), F.xxhash64(text).alias("draw"))
    # Copies are drawn together, so only different texts count towards the share to draw.
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct("draw").alias("n")).collect()}
    each = most // max(len(sizes), 1)
    part = F.lit(1.0)
    for name, n in sizes.items():
        part = F.when(F.col("lang") == name, min(1.0, 1.2 * each / n)).otherwise(part)
    drawn = F.pmod("draw", F.lit(1_000_000)) < part * 1_000_000

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, **_BLOCK):
            counts = ngram_counts(block.column("text"))
            yield pa.record_batch([block.column("lang"), block.column("draw"),
                                   pa.array([np.minimum(c, 65535).astype(np.uint16).tobytes() for c in counts])],
                                  ["lang", "draw", "counts"])

    found = (rows.where(drawn).dropDuplicates(["draw"]).mapInArrow(features, "lang string, draw long, counts binary")
             .orderBy("draw").limit(most).select("lang", "counts").toArrow())
    spoken = np.array(found.column("lang").to_pylist(), object)
    if not len(spoken):
        return Centroids(np.ones(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS), np.float32),
                         np.zeros(0, object), 0.0)
    # The counts stay as small as they came; only the vectors of one language are held at a time.
    counts = np.empty((len(spoken), DIMENSIONS), np.uint16)
    for row, data in zip(counts, found.column("counts")):
        row[:] = np.frombuffer(data.as_buffer(), np.uint16)
    del found
    weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 0.1
    centres, names, own = [], [], []
    for name in sorted(set(spoken)):
        mine = np.log1p(counts[spoken == name], dtype=np.float32)
        mine *= weights
        mine /= np.maximum(np.sqrt(np.einsum("ij,ij->i", mine, mine)), 1e-9)[:, None]
        centres.append(_clustered(mine, CENTROIDS))
        names += [name] * len(centres[-1])
        own.append((mine @ centres[-1].T).max(axis=1))
    return Centroids(weights, np.vstack(centres).astype(np.float32), np.array(names, object),
                     REJECTION * float(np.quantile(np.concatenate(own), 0.001)))


def identify(docs: DataFrame, model: Centroids, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``rejected`` to each row, from its whole text.

    They replace columns of the same names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(column: pa.Array) -> pa.Array:
        batch = pa.record_batch([column], ["text"])
        found = [shared.value.predict(b.column("text")) for b in blocks(iter([batch]), **_BLOCK)]
        return pa.concat_arrays([pa.RecordBatch.from_pandas(f, preserve_index=False).to_struct_array() for f in found])

    rest = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return docs.select(F.struct(*rest).alias("row"), predict(text).alias("found")).select("row.*", "found.*")
