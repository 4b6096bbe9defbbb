"""Finds passages of benchmark items in documents.

Every window of 13 consecutive words of an item (a shorter item is one window)
becomes a pattern of one Aho-Corasick automaton, which finds all of them in one
pass over a document's normalised text. A word is *hit* if it lies in any
occurrence of a window; hits are mapped back to the original text.

Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z in
lower case, so punctuation and layout do not hide a passage.

Defined cases: null texts and texts without words have no words and no hits;
items without words match nothing; repeated items each count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavemark.llm.arrays import blocks

WINDOW = 13

# Largest benchmark, in bytes of text, that one automaton may hold: it takes
# about 100 times as much memory in each Python worker.
AUTOMATON_BYTES = 4_000_000

_KEPT = bytes([*range(48, 58), *range(97, 123), *range(128, 256)])
_PLAIN = bytes(b if b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

# One entry for each item with an occurring window; word positions are from 0, ends excluded.
SCHEMA = ("doc_id long, n_words long, n_hit long, items array<string>, "
          "spans array<struct<first_word:long,last_word:long,first_byte:long,last_byte:long>>")


def normalised(text: str) -> list[bytes]:
    """The words of a text in UTF-8."""
    return text.encode().translate(_PLAIN).split()


def automaton(items: list[tuple[str, str]], window: int = WINDOW) -> ahocorasick.Automaton | None:
    """All windows of ``(item_id, text)`` pairs; each leads to its length in words and its items."""
    patterns: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normalised(text or "")
        for k in range(max(len(words) - window, 0) + 1 if words else 0):
            part = words[k:k + window]
            # A space before and after each pattern keeps matches on whole words.
            patterns.setdefault(b" %b " % b" ".join(part), (len(part), set()))[1].add(item)
    if not patterns:
        return None
    found = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        found.add_word(pattern.decode("latin-1"), value)
    found.make_automaton()
    return found


def hits(found: ahocorasick.Automaton, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
    """Maximal runs of hit words, and the items with an occurring window."""
    text = (b" %b " % b" ".join(words)).decode("latin-1")
    runs: list[tuple[int, int]] = []
    items: set[str] = set()
    at, word = 0, 0
    covered = defaultdict(int)
    for end, (length, owners) in found.iter(text):
        word += text.count(" ", at, end)  # words that end before this place
        at = end
        covered[word] = max(covered[word], length)
        items |= owners
    for last in sorted(covered):
        first = last - covered[last]
        while runs and runs[-1][1] >= first:
            first = min(first, runs.pop()[0])
        runs.append((first, last))
    return runs, items


def scan(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Hit words, items and spans of each row of ``docs``; see :data:`SCHEMA`.

    The automaton is sent to all executors, so the benchmark's size is checked
    first. A larger one is scanned in parts of bounded size, whose hits are united.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // AUTOMATON_BYTES) or 1
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    texts = docs.select("doc_id", "text")
    if parts == 1:
        return _scan(texts, items, window)
    numbered = texts.select("*", F.monotonically_increasing_id().alias("doc_row"))
    found = [_scan(numbered, items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k), window)
             for k in range(parts)]
    return _united(found)


def contaminated(share: int = 20) -> Column:
    """Whether hit words make up at least one in ``share`` of a row of :func:`scan`, and there are any."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def _scan(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])
    extra = [c for c in docs.columns if c == "doc_row"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(shared.value, window)
        for block in blocks(batches):
            n_words, n_hit, items, spans = [], [], [], []
            for text in block.column("text").to_pylist():
                words = normalised(text or "")
                runs, owners = hits(found, words) if found and words else ([], set())
                places = [m.span() for m in _WORD.finditer(text.encode())] if runs else []
                n_words.append(len(words))
                n_hit.append(sum(b - a for a, b in runs))
                items.append(sorted(owners, key=lambda item: (item is None, item)))
                spans.append([{"first_word": a, "last_word": b, "first_byte": places[a][0],
                               "last_byte": places[b - 1][1]} for a, b in runs])
            kind = pa.struct([(k, pa.int64()) for k in ("first_word", "last_word", "first_byte", "last_byte")])
            yield pa.record_batch(
                [block.column("doc_id").cast(pa.int64()), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(kind)),
                 *[block.column(c) for c in extra]],
                ["doc_id", "n_words", "n_hit", "items", "spans", *extra])

    return docs.mapInArrow(search, SCHEMA + "".join(f", {c} long" for c in extra))


def _united(found: list[DataFrame]) -> DataFrame:
    """Hits of the same documents for several parts of a benchmark, as if scanned for all at once."""
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    rows = rows.groupBy("doc_row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("items"))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")).drop("doc_row")

    def merge(done, span):
        last = F.element_at(done, -1)
        longer = F.struct(last["first_word"].alias("first_word"),
                          F.greatest(last["last_word"], span["last_word"]).alias("last_word"),
                          last["first_byte"].alias("first_byte"),
                          F.greatest(last["last_byte"], span["last_byte"]).alias("last_byte"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last_word"] >= span["first_word"]),
                      joined).otherwise(F.concat(done, F.array(span)))

    none = F.slice("spans", 1, 0)
    rows = rows.withColumn("spans", F.aggregate("spans", none, merge))
    total = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"])
    return rows.select("doc_id", "n_words", total.alias("n_hit"), "items", "spans")
