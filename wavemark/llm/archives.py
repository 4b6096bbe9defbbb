"""Web archives (WARC): writing, making them seekable, and reading by offset.

Crawlers often leave an archive as one gzip stream, which can only be read from
its start. :func:`normalise` inflates such a stream once, writes every record as
a gzip member of its own, and notes where each begins in an index file beside
the archive. Any record can then be read alone, and archives can be split.

:func:`write_pages` writes pages as such streams. A page whose payload equals
that of an earlier page becomes a *revisit* record, which refers to the first.

Defined cases: null html is an empty payload; payloads under 100 bytes are
always written in full; rows that repeat the first page's ``page_id`` are
written in full again; an archive with a truncated record raises ``ValueError``.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark.llm.arrays import blocks
from wavemark.llm.storage import file_system, new_file, stored

LEAST_REVISIT = 100
_LEVEL = 4
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str = "2000-01-01T00:00:00Z") -> bytes:
    """One WARC record with its HTTP response; a revisit has the response's headers only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "%20".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        **({} if refers_to is None else {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{_PAGE}{refers_to}>"}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_fields(stream: BinaryIO) -> dict[str, str] | None:
    """The named fields up to the next empty line, names in lower case; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    fields = {"": line.decode("utf-8", "replace").strip()}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("truncated record")
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of every record of an inflated archive."""
    while (fields := read_fields(stream)) is not None:
        size = int(fields.get("content-length", -1))
        block = stream.read(size) if size >= 0 else b""
        if len(block) != size:
            raise ValueError("truncated record")
        yield fields, block


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes all pages as archives of one gzip stream each, and returns their names (``archive``)."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha2("html", 256))
    long = rows.where(F.octet_length("html") >= LEAST_REVISIT).select("page_id", "digest")
    first = (long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    revisits = long.join(first, "digest").where("NOT page_id <=> refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        name = f"{TaskContext.get().partitionId():06d}"
        with new_file(folder, f"{name}.raw.gz") as out:
            press = zlib.compressobj(_LEVEL, zlib.DEFLATED, 31)
            for block in blocks(chain([first], batches), "html"):
                for page in block.to_pylist():
                    out.write(press.compress(record(page["page_id"], page["url"], page["html"].encode(),
                                                    page["digest"], page["refers_to"])))
            out.write(press.flush())
        yield pa.record_batch([[name]], ["archive"])

    return stored(rows.join(revisits, ["page_id", "digest"], "left").mapInArrow(write, "archive string"), "archives")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites ``<archive>.raw.gz`` as ``<archive>.warc.gz`` with one member for each record.

    ``<archive>.index`` gets a line ``offset length`` for each record. Returns
    the names again. A single gzip stream cannot be split, so each is one task.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with (fs.open_input_stream(f"{path}/{name}.raw.gz", compression=None) as raw,
                      new_file(folder, f"{name}.warc.gz") as out, new_file(folder, f"{name}.index") as index):
                    at = 0
                    for fields, block in records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)):
                        head = fields.pop("") + "\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
                        member = gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", _LEVEL, mtime=0)
                        out.write(member)
                        index.write(f"{at} {len(member)}\n".encode())
                        at += len(member)
            yield batch

    return stored(_spread(archives).mapInArrow(rewrite, "archive string"), "archives")


def read_pages(archives: DataFrame, folder: str) -> DataFrame:
    """Reads every record at its indexed offset.

    Gives ``page_id``, ``payload_bytes``, ``payload_digest`` (of the full payload;
    revisits carry both in their headers), ``record_type``, ``refers_to`` and ``html``
    (null for revisits). A payload that does not match its digest raises ``ValueError``.
    """
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64(), "html": pa.string()}

    def page(fields: dict[str, str], block: bytes) -> dict:
        stream = io.BytesIO(block)
        size = int(read_fields(stream)["content-length"])
        digest, full = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"] == "response"
        payload = stream.read()
        if full and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
        number = [x.strip("<>").removeprefix(_PAGE) for x in (fields["warc-record-id"], fields.get("warc-refers-to", ""))]
        return {"page_id": int(number[0]) if number[0] else None, "payload_bytes": size, "payload_digest": digest,
                "record_type": fields["warc-type"], "refers_to": int(number[1]) if number[1] else None,
                "html": payload.decode() if full else None}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(folder)
        for name in (n for batch in batches for n in batch.column("archive").to_pylist()):
            index = fs.open_input_file(f"{path}/{name}.index").read().decode().split()
            with fs.open_input_file(f"{path}/{name}.warc.gz") as archive:
                rows = []
                for at, size in zip(index[::2], index[1::2]):
                    archive.seek(int(at))
                    rows += [page(*r) for r in records(io.BytesIO(gzip.decompress(archive.read(int(size)))))]
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds.items()))
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds.items()))

    return _spread(archives).mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, "
                                              "record_type string, refers_to long, html string")


def _spread(archives: DataFrame) -> DataFrame:
    """One task for each archive or so."""
    return archives.repartition(max(archives.count(), 1))
