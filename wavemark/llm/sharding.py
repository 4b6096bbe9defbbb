"""Reproducible shuffle of rows into shards by a Feistel permutation.

Rows are numbered in order of their key. A keyed permutation of 0 .. n-1 then
gives each number a new place, from which shard and slot follow by division:
places 0, 1, 2, ... go to shards 0, 1, 2, ... in turn, so shard sizes differ by
one row at most. Anyone who knows the row number, the row count and the seed
can compute where a row is, and the inverse permutation finds the row of a place.

The permutation works on the next power of four and walks on along its cycle
until it meets a number below n (*cycle walking*), fewer than four steps on average.

Defined cases: rows with equal keys are numbered in any order, each once; null
keys come first; an empty table gives an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark.llm.arrays import mix
from wavemark.llm.ordering import numbered

ROUNDS = 6


class Permutation:
    """A permutation of the numbers below ``size``, fixed by ``seed``."""

    def __init__(self, size: int, seed: int = 0) -> None:
        self.size = size
        self.half = np.uint64(max((max(size - 1, 1).bit_length() + 1) // 2, 1))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                        + np.uint64(seed % (1 << 64)))

    def _once(self, x: np.ndarray, keys: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & self.mask)
        return right << self.half | left  # halves swapped, so the same rounds in reverse order undo it

    def _walk(self, numbers: np.ndarray, keys: np.ndarray) -> np.ndarray:
        x = self._once(numbers.astype(np.uint64), keys)
        while (out := x >= np.uint64(self.size)).any():
            x[out] = self._once(x[out], keys)
        return x.astype(np.int64)

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each row number."""
        return self._walk(numbers, self.keys)

    def inverse(self, places: np.ndarray) -> np.ndarray:
        """The row number at each place."""
        return self._walk(places, self.keys[::-1])


def sharded(rows: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """Adds ``shard`` and ``slot`` (from 0, without gaps in each shard) to each row."""
    rows, size = numbered(rows, order, "_number")
    permutation = Permutation(size, seed)

    @F.arrow_udf("long")
    def place(numbers: pa.Array) -> pa.Array:
        return pa.array(permutation(numbers.to_numpy()))

    return (rows.withColumn("_place", place("_number"))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
            .drop("_number", "_place"))
