"""Ready-made jobs: each applies one operator to a folder of Parquet tables.

All take ``(spark, folder)``, read ``<folder>/<table>.parquet`` whole, and return
one row for each document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemark.llm import (
    archives,
    decontamination,
    fingerprints,
    languages,
    near_duplicates,
    packing,
    repeats,
    scoring,
    secrets,
    sharding,
    token_files,
)
from wavemark.llm.storage import new_folder
from wavemark.llm.tokens import tokenizer_text


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """I-Match fingerprints of all documents, and how they react to a heavy edit."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that a third of them had no part in."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = languages.train(docs.where(~held_out))
    return languages.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 % or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), n=3, percent=90)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items.

    A document is contaminated if at least a twentieth of its words lie in
    13-word passages of the benchmark.
    """
    found = decontamination.scan(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"))


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to indexed files and reads each document back by its key."""
    docs = _table(spark, folder, "documents")
    target = new_folder(spark, "tokens")
    directory = token_files.write_tokens(docs, target, tokenizer_text("word_bpe_49k.json"), end_id=1)
    found = token_files.read_tokens(docs.select(F.col("doc_id").alias("key")), directory, target)
    return found.select(F.col("key").alias("doc_id"), "start",
                        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deals all documents out to eight shards in a reproducible random order."""
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.sharded(rows, 8, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs the token ids of all documents into sequences of at most 1,024."""
    pieces = packing.cut(_table(spark, folder, "documents"), tokenizer_text("byte_bpe_50k.json"), end_id=2)
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def page_archives_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives, makes these seekable, and reads every record back."""
    target = new_folder(spark, "archives")
    written = archives.write_pages(_table(spark, folder, "pages"), target)
    return archives.read_pages(archives.normalise(written, target), target).drop("html")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, by models that a fifth of them had no part in."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = _table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return scoring.score(docs, docs.where("NOT held_out"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur more than once."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    rest = repeats.remove_repeats(docs)
    return rest.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents; a source is an owner, and each of its documents a repository.

    ``n_live`` counts those whose value no other source holds.
    """
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "source", "text"),
                                 owner="source", repository="doc_id")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
