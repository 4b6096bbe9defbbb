"""Secrets in texts, and who holds them.

A credential in a tutorial is copied everywhere; a live one stays with its owner. So
every candidate found in a text is looked up among all texts: by how many different
owners and repositories its value is held. Values that several owners hold are
examples, the others look live.

Candidates are passwords and keys assigned to a name, access keys, long hexadecimal
strings, and any long string that looks random. The last kind is so common that only
live ones count.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark.llm.arrays import blocks
from wavemark.llm.storage import stored

# Kinds of spans, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,200}(?![A-Za-z0-9+/_-])")

# A random-looking string has at least this many bits a character, and changes between
# upper case, lower case and digits at this share of its places. Names in camel case change less often.
RANDOM_BITS = 3.5
RANDOM_CHANGES = 0.5

_SPAN = "struct<kind:string,start:long,end:long,value:binary>"


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of every candidate, sorted by start and kind.

    Matches of one kind do not overlap, those of different kinds may. A random
    string counts only where no other kind has found anything.
    """
    found = [("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    taken = [(start, end) for _, start, end, _ in found]
    found += [("random", *m.span(), m[0]) for m in _RANDOM.finditer(text)
              if looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, b in taken)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def looks_random(value: str) -> bool:
    """Whether a string mixes upper case, lower case and digits without a pattern."""
    kinds = [(c.isupper(), c.isdigit()) for c in value if c.isalnum()]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    if len(set(kinds)) < 3 or changes < RANDOM_CHANGES * (len(kinds) - 1):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in shares) >= RANDOM_BITS


def find_secrets(docs: DataFrame, owner: str, repository: str, example_owners: int = 2) -> DataFrame:
    """The rows of ``docs`` without ``text`` but with ``secrets``: its spans, and what is known of their values.

    ``owner`` and ``repository`` name the columns that say who holds a text; rows where the
    owner is null have one unknown owner. A value that at least ``example_owners`` owners hold is an
    example. Each span has ``kind``, ``start``, ``end`` (code points), ``owners``, ``repositories`` and
    ``live``. Examples of kind ``random`` are left out. Values themselves are not returned.

    A null text has no secrets. Rows keep all other columns, also repeated rows and null
    ids; a column ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    found = stored(docs.mapInArrow(_scan, f"{fields}, _spans array<{_SPAN}>")
                   .withColumn("_row", F.monotonically_increasing_id()), "secrets")
    spans = found.where(F.size("_spans") > 0).select(
        "_row", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("_owner"),
        F.col(repository).cast("string").alias("_repository"), F.explode("_spans").alias("span"))
    # One row for each value and holder first, so that a value copied everywhere meets as few rows as it has holders.
    held = spans.select(F.col("span.value").alias("value"), "_owner", "_repository").distinct()
    owners = held.groupBy("value", "_owner").agg(F.count("*").alias("n"))
    known = owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    judged = spans.join(known, F.col("span.value") == F.col("value")).select(
        "_row", F.struct("span.start", "span.kind", "span.end", "owners", "repositories",
                         (F.col("owners") < example_owners).alias("live")).alias("span"))
    judged = judged.where("span.kind != 'random' OR span.live").groupBy("_row").agg(F.collect_list("span").alias("secrets"))
    place = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(F.transform("secrets", lambda s: F.struct(
        s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s.alias("span"))))
    judged = judged.select("_row", F.transform(ordered, lambda s: s["span"]).alias("secrets"))
    empty = F.array().cast(judged.schema["secrets"].dataType)
    return found.join(judged, "_row", "left").withColumn("secrets", F.coalesce("secrets", empty)).drop("_row", "_spans")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.binary())])
    for block in blocks(batches):
        spans = [[{"kind": k, "start": a, "end": b, "value": hashlib.sha256(v.encode()).digest()[:16]}
                  for k, a, b, v in candidates(text or "")] for text in block.column("text").to_pylist()]
        kept = [n for n in block.schema.names if n != "text"]
        yield pa.record_batch([*[block.column(n) for n in kept], pa.array(spans, pa.list_(kind))], [*kept, "_spans"])
