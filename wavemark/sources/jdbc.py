"""Source tables read from a relational database over JDBC.

Reads are split into ``num_partitions`` range queries on a numeric column
(the table's id), so a large table is fetched by many tasks at once, and the
change filters of the extracts are pushed into each query's WHERE clause.
Timestamps without time zone are read as ``timestamp_ntz``, matching the
Parquet sources, and columns are cast to the fixed source schema.

Use the frames as overrides of :class:`wavemark.sources.files.Sources`::

    src = Sources(spark, overrides={n: read_jdbc(spark, url, n, ...) for n in names})
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemark.sources.schemas import SOURCE_SCHEMAS


def jdbc_options(url: str, table: str, partition_column: str | None = None,
                 lower_bound: int | None = None, upper_bound: int | None = None,
                 num_partitions: int | None = None, fetch_size: int = 10_000,
                 extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Reader options for one table; partitioning needs column, bounds and count."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size),
            "preferTimestampNTZ": "true", "pushDownPredicate": "true"}
    parts = (partition_column, lower_bound, upper_bound, num_partitions)
    if any(p is not None for p in parts):
        if any(p is None for p in parts):
            raise ValueError("partitioned reads need partition_column, lower_bound, "
                             "upper_bound and num_partitions")
        opts.update(partitionColumn=partition_column, lowerBound=str(lower_bound),
                    upperBound=str(upper_bound), numPartitions=str(num_partitions))
    opts.update(extra or {})
    return opts


def read_jdbc(spark: SparkSession, url: str, name: str, table: str | None = None,
              partition_column: str | None = "id", lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              extra: Mapping[str, str] | None = None) -> DataFrame:
    """Read source table ``name`` (stored as ``table``, e.g. ``schema.table``)
    with its fixed schema. Without bounds the read is a single query."""
    if lower_bound is None or upper_bound is None or num_partitions is None:
        partition_column = None
        lower_bound = upper_bound = num_partitions = None
    opts = jdbc_options(url, table or name, partition_column, lower_bound, upper_bound,
                        num_partitions, extra=extra)
    df = spark.read.format("jdbc").options(**opts).load()
    schema = SOURCE_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
