"""Periodic runs of words: passages that repeat the same words over and over.

A suffix automaton holds every word sequence of a passage as a node of the tree of its
suffix links. Reading the words in order, each word gives the path from its prefix to the root a new
colour: the place where these sequences ended last. A link-cut tree keeps paths of one
colour together, so a word meets only few of them. If a path ended p words before and its longest
sequence has at least p words, these stand there twice in a row: a square of
period p, which is then extended to the whole run.

Only passages in which every stretch of a few words has stood before can hold a run;
they are found first, for whole texts at once, and the automaton is built for them alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wavemark.llm.arrays import blocks

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def periodic_runs(docs: DataFrame, min_length: int = 24, min_periods: int = 3) -> DataFrame:
    """Adds the runs of each ``text``, and the text without their repetitions.

    Words are what stands between ASCII white space. A run is a stretch of at least ``min_length``
    words and ``min_periods`` times its smallest period that no neighbouring word continues.

    ``n_words``: words of the text; ``runs``: ``start`` (word number from 0), ``length`` and ``period``,
    sorted by start, then period; ``collapsed``: the words that no run contains after its first
    period, joined by single spaces. A null or empty text has no words. Rows keep
    all their columns; the three new names replace columns of the same name.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sizes, found, texts = [], [], []
            for text in block.column("text").cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                runs = word_runs(words, min_length, min_periods)
                sizes.append(len(words))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(_collapsed(words, runs)))
            yield pa.record_batch(
                [*block.columns, pa.array(sizes, pa.int64()), pa.array(found, pa.list_(_RUN)),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                [*block.schema.names, "n_words", "runs", "collapsed"])

    docs = docs.drop("n_words", "runs", "collapsed")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(
        find, f"{fields}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def word_runs(words: list[bytes], min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, sorted by start, then period."""
    if len(words) < min_length:
        return []
    numbers: dict[bytes, int] = {}
    ids = np.fromiter(map(numbers.setdefault, words, count()), np.int64, len(words))
    found = set()
    for start, end in _passages(ids, min_length, min_periods):
        for last, period in _squares(ids[start:end].tolist()):
            found.add(_extended(ids, start + last, period))
    return sorted((s, n, p) for s, n, p in found if n >= max(min_length, min_periods * p))


def _passages(ids: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int]]:
    """Stretches that contain every run.

    In a run of n words and period p, the n - p - (k - 1) last sequences of k words have all
    stood p words before. So a run ends in a stretch of m sequences seen before, with m at
    least that, and starts at most p + k words before it. As n >= ``min_periods`` * p, the
    period is at most (m + k - 1) / (``min_periods`` - 1).
    """
    k = max(1, min_length * (min_periods - 1) // (2 * min_periods))
    sums = np.zeros(len(ids) - k + 1, np.uint64)
    for i in range(k):
        sums = sums * _FACTOR + ids[i:len(ids) - k + 1 + i].astype(np.uint64)
    order = np.argsort(sums, kind="stable")
    seen = np.zeros(len(sums) + 2, np.int8)
    seen[1 + order[1:]] = sums[order[1:]] == sums[order[:-1]]
    edges = np.flatnonzero(np.diff(seen))
    merged: list[tuple[int, int]] = []
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        m = end - first
        if m < min_length * (min_periods - 1) / min_periods - k + 1:
            continue
        start = max(0, first - (m + k - 1) // (min_periods - 1) - 1)
        while merged and start <= merged[-1][1]:
            start = min(start, merged.pop()[0])
        merged.append((start, end + k - 1))
    return merged


def _extended(ids: np.ndarray, last: int, period: int) -> tuple[int, int, int]:
    """The whole run around a square that ends with word ``last``."""
    end = last + 1 + _agreeing(ids[last + 1:], ids[last + 1 - period:])
    start = last + 1 - period - _agreeing(ids[:last + 1 - period][::-1], ids[:last + 1][::-1])
    return start, end - start, period


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements agree from the start on."""
    done, step = 0, 64
    size = min(len(a), len(b))
    while done < size:
        stop = min(size, done + step)
        differ = a[done:stop] != b[done:stop]
        if differ.any():
            return done + int(differ.argmax())
        done, step = stop, step * 4
    return size


def _automaton(ids: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links, longest lengths, and the state of every prefix. State 1 is the root."""
    link, length, following, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in ids:
        new = len(link)
        link.append(1)
        length.append(length[last] + 1)
        following.append({})
        state = last
        while state and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state:
            target = following[state][word]
            if length[target] != length[state] + 1:
                clone = len(link)
                link.append(link[target])
                length.append(length[state] + 1)
                following.append(following[target].copy())
                link[target] = clone
                while state and following[state].get(word) == target:
                    following[state][word] = clone
                    state = link[state]
                target = clone
            link[new] = target
        prefixes.append(new)
        last = new
    return link, length, prefixes


def _squares(ids: list[int]) -> Iterator[tuple[int, int]]:
    """Last word and period of squares, at least one in every run of two periods or more.

    Each path of one colour is a splay tree ordered by depth, whose root holds the
    colour and a pointer to the path above.
    """
    link, length, prefixes = _automaton(ids)
    up, left, right = link, [0] * len(link), [0] * len(link)
    up[1] = 0
    colour = [-1] * len(link)
    reported: dict[int, int] = {}

    def splay(x: int) -> None:
        """Makes ``x`` the root of its path's tree."""
        while True:
            y = up[x]
            if not y or (left[y] != x and right[y] != x):
                return
            z = up[y]
            inner = z and (left[z] == y or right[z] == y)
            if inner and (left[z] == y) == (left[y] == x):
                rotate(y, z)
                rotate(x, y)
            else:
                rotate(x, y)
                if inner:
                    rotate(x, z)

    def rotate(x: int, y: int) -> None:
        z = up[y]
        if left[y] == x:
            left[y] = child = right[x]
            right[x] = y
        else:
            right[y] = child = left[x]
            left[x] = y
        if child:
            up[child] = y
        if z:
            if left[z] == y:
                left[z] = x
            elif right[z] == y:
                right[z] = x
        up[x], up[y] = z, x
        colour[x] = colour[y]

    for place, state in enumerate(prefixes):
        deeper, x = 0, state
        while x:
            splay(x)
            before = colour[x]
            if before >= 0:
                period = place - before
                # A square that ends right after the last one of its period belongs to the same run.
                if length[x] >= period:
                    if reported.get(period, -2) != place - 1:
                        yield place, period
                    reported[period] = place
            if right[x]:
                colour[right[x]] = before
            right[x] = deeper
            deeper, x = x, up[x]
        splay(state)
        colour[state] = place
