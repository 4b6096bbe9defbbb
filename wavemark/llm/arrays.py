"""Text columns as byte arrays: vectorized words and hashes inside a task.

Tasks receive Arrow batches, whose text column already is one UTF-8 buffer with
offsets. The helpers here find words and hash them for a whole block of rows
with numpy, so no Python object is made for each word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Rows are handled in blocks of about this many text bytes, which bounds memory
# however long the texts of a batch are; a longer text is a block of its own.
BLOCK_BYTES = 500_000

_SPACES = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C13  # odd, and 3 modulo 8: powers differ in their low bits
_MASK = (1 << 64) - 1


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES,
           rows: int = 1 << 31) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in order, cut into blocks of about ``size`` text bytes and at most ``rows`` rows.

    Python workers outlive their tasks, so memory that is no longer needed is given back at the end.
    """
    batch = None
    for batch in batches:
        ends = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + rows, int(np.searchsorted(ends, done + size, side="right"))))
            yield batch.slice(start, stop - start)
            start = stop
    del batch
    release_memory()


def release_memory() -> None:
    """Gives free memory of Arrow and, with the GNU C library, of numpy back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows, and the offsets of the rows in them. Null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(ends):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text[ends[0]:ends[-1]], ends - ends[0]


def byte_table(kept: bytes | None = None) -> np.ndarray:
    """Maps each byte to itself in lower case (A-Z only), or to 0 outside words.

    Words are runs without white space; with ``kept``, runs of those bytes. A NUL
    inside words becomes 255, which no text holds.
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    if kept is None:
        table[0] = 255
        table[list(_SPACES)] = 0
    else:
        table[~np.isin(table, list(kept))] = 0
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class RollingHash:
    """64-bit hashes of any byte ranges of a buffer, from running sums."""

    _codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _kept: tuple[np.ndarray, np.ndarray] | None = None

    def __init__(self, text: np.ndarray) -> None:
        n = len(text) + 1
        up, self._down = self._powers(n)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(self._codes[text] * up[:n - 1], out=self.sums[1:])

    @classmethod
    def _powers(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the base and of its inverse. Those for a longer text than usual are not kept."""
        usual = BLOCK_BYTES * 2
        if n <= usual and cls._kept:
            return cls._kept
        found = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            powers = np.full(max(n, usual), base, np.uint64)
            powers[0] = 1
            found.append(np.multiply.accumulate(powers))
        if n <= usual:
            cls._kept = tuple(found)
        return tuple(found)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each range; equal bytes have equal hashes wherever they stand."""
        part = (self.sums[ends] - self.sums[starts]) * self._down[starts]
        return mix(part + (ends - starts).astype(np.uint64))


def words(text: np.ndarray, offsets: np.ndarray,
          table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word, and the text in lower case."""
    lower = table[text]
    inside = lower != 0
    first = offsets[:-1][np.diff(offsets) > 0]
    before = np.zeros(len(text), bool)
    before[1:] = inside[:-1]
    before[first] = False
    after = np.zeros(len(text), bool)
    after[:-1] = inside[1:]
    after[first[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return starts, ends, rows, lower


def sort_within(values: np.ndarray, rows: np.ndarray) -> None:
    """Sorts the values of each row in place; ``rows`` must be ascending."""
    edges = np.flatnonzero(np.diff(rows, prepend=-1, append=-1))
    for start, end in zip(edges, edges[1:]):
        values[start:end].sort()


def shingles(text: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct ``n``-word shingle, sorted by both.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    starts, ends, rows, lower = words(text, offsets, byte_table())
    hashes = RollingHash(lower).of(starts, ends)
    counts = np.bincount(rows, minlength=len(offsets) - 1)
    last = np.cumsum(counts)
    left = last[rows] - np.arange(len(rows))  # words from here to the row's end
    whole = left >= n
    short = (counts[rows] < n) & (left == counts[rows])
    at = np.flatnonzero(whole | short)
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        part = hashes[np.minimum(at + k, max(len(hashes) - 1, 0))] if len(at) else total
        part = np.where(left[at] > k, part, np.uint64(k + 1))
        total = mix(total * np.uint64(0x9FB21C651E98DF25) + part)
    rows = rows[at]
    sort_within(total, rows)
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (total[1:] != total[:-1])
    return rows[new], total[new]
