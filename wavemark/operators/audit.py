"""Audit rows of the update log.

Each non-empty load appends one row: table, run start and end, type, the
batch row count (repeats and fan-out included) and the batch's first column
as decimal text in ascending numeric order, joined by ', '.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemark import settings
from wavemark.functions.columns import timestamp_literal


def joined_ids(id_column: str) -> Column:
    """Aggregate: the ids as decimal text, sorted as numbers (9 before 10), repeats kept."""
    ids = F.sort_array(F.collect_list(F.col(id_column)))
    return F.array_join(F.transform(ids, lambda x: x.cast("string")), settings.IDS_SEPARATOR)


def audit_row(spark: SparkSession, table: str, start: datetime, end: datetime, count: int,
              load: str) -> DataFrame:
    """The update_log row of one load.

    ``count`` is the batch size already measured during the data write;
    ``load`` names the id pieces written for it.
    """
    return spark.range(1).select(
        F.lit(table).alias("table"),
        timestamp_literal(start).alias("ingest_start_ts"),
        timestamp_literal(end).alias("ingest_end_ts"),
        F.lit(settings.LOG_TYPE).alias("type"),
        F.lit(count).cast("long").alias("count"),
        F.lit(None).cast("string").alias("ids"),
        F.lit(load).alias("load"))


def load_history(log: DataFrame, floor: datetime) -> DataFrame:
    """Per logged load: table, run start, the watermark it read (the previous
    logged start of that table, else ``floor``), rows loaded and seconds from
    start to end of its data write.

    The log holds one row per load, so the per-table window is small.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("table").orderBy("ingest_start_ts")
    previous = F.lag("ingest_start_ts").over(w)
    seconds = (F.unix_micros(F.col("ingest_end_ts").cast("timestamp"))
               - F.unix_micros(F.col("ingest_start_ts").cast("timestamp"))) / F.lit(1_000_000.0)
    return log.select(
        "table", "ingest_start_ts",
        F.coalesce(previous, timestamp_literal(floor)).alias("watermark"),
        F.col("count").alias("rows_loaded"),
        seconds.alias("seconds"))
