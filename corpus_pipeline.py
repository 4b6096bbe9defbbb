"""A corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` with
all documents that the step before kept, and returns a DataFrame; all but the
last keep the columns of ``documents``. :func:`run` applies them to a folder.

``docs`` must be a stored table. Rows are told apart by their place in it, so rows with
a null or repeated ``doc_id`` are judged one by one like all others. Further columns
pass through, whatever their names.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemark.llm import decontamination, languages, near_duplicates, packing, repeats
from wavemark.llm.storage import stored
from wavemark.llm.tokens import tokenizer_text

# Bytes of a passage that may not occur twice. In texts of four languages, hardly any 51 words take less.
PASSAGE_BYTES = 150


def _with_rest(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns in ``rest``, where no operator's column can take their place."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))


def _by_place(docs: DataFrame) -> DataFrame:
    """``text`` with the row's place in the table as its id."""
    return docs.select(F.monotonically_increasing_id().alias("doc_id"), "text")


def _only(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose places are listed (``left_semi``) or not (``left_anti``)."""
    rows = docs.select(F.monotonically_increasing_id().alias("_place"), F.struct("*").alias("_doc"))
    return rows.join(places.select(F.col("doc_id").alias("_place")), "_place", how).select("_doc.*")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents without letters, or unlike every language of the labelled ones."""
    found = languages.identify(_with_rest(docs), languages.train(docs)).where("NOT rejected")
    return found.select("text", "rest.*").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the least id.

    A row without id stays only if none of its group has one. Texts without words are no duplicates.
    """
    groups = near_duplicates.near_duplicates(_by_place(docs))
    ids = docs.select(F.monotonically_increasing_id().alias("doc_id"), F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "doc_id"))["doc_id"]
    return _only(docs, groups.join(ids, "doc_id").groupBy("component_id").agg(first.alias("doc_id")), "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts long passages that occur more than once; a document with nothing else goes."""
    @F.arrow_udf("string")
    def whole_characters(column: pa.Array) -> pa.Array:
        # A cut may fall inside a character.
        return pa.array([data.as_py().decode("utf-8", "ignore") for data in column], pa.string())

    texts = _with_rest(docs).withColumn("doc_id", F.col("rest.doc_id"))
    found = repeats.remove_repeats(texts, PASSAGE_BYTES).select(
        "rest", "n_removed", whole_characters("kept").alias("text"))
    found = found.where("n_removed = 0 OR trim(text) != ''")
    chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("rest.n_chars"))
    given = {"text": F.col("text"), "n_chars": chars}
    return found.select(*[given.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents with a twentieth or more of their words in benchmark passages."""
    found = decontamination.scan(_by_place(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _only(docs, found.where(decontamination.contaminated()), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the token ids of all documents in sequences of at most 1,024."""
    return packing.pack(packing.cut(docs, tokenizer_text("byte_bpe_50k.json"), end_id=2))


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_repeated_passages", without_repeated_passages),
    ("without_benchmarks", without_benchmarks),
    ("packed", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
