"""Watermarks read from the audit log.

A table's watermark is the start time of its latest logged load, not the
largest ``modified_ts`` it loaded, with a floor for a table never loaded.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark.functions.columns import timestamp_literal
from wavemark.settings import FLOOR


def watermarks(log: DataFrame, tables: Iterable[str], floor: datetime = FLOOR) -> DataFrame:
    """One row per table name: ``table``, ``watermark``.

    The greatest ``ingest_start_ts`` among log rows whose ``table`` equals the
    name exactly, else ``floor``. The log is reduced by a grouped max with
    map-side partial aggregation, so its size does not matter.
    """
    names = list(dict.fromkeys(tables))
    spark = log.sparkSession
    wanted = spark.createDataFrame([(n,) for n in names], "table string")
    latest = (log.filter(F.col("table").isin(names))
              .groupBy("table")
              .agg(F.max("ingest_start_ts").alias("latest")))
    return (wanted.join(latest, "table", "left")
            .select("table", F.coalesce("latest", timestamp_literal(floor)).alias("watermark")))
