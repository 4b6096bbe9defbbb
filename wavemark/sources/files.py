"""Readers for the operational source tables.

``Sources`` is a lazy mapping from source table name to DataFrame. Tables are
read with their fixed schema from a folder of Parquet files (one
``<name>.parquet`` each), or taken from frames the caller supplies, for
instance a stand-in of an earlier source state or a JDBC read.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemark.operators.merge import collapse, settle_repeats
from wavemark.session import written_once
from wavemark.sources.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from ``folder`` with its fixed schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def last_exported(exports: Sequence[DataFrame], key: str = "id") -> DataFrame:
    """One row per key from a backlog of exports, oldest first: its state in the
    last export that holds it, even if its stamps are older.

    Of several different rows with one key in one export the greatest is taken, so the
    order of files and rows does not matter. Only rows whose key stands several times are
    shuffled whole, and the outcome is written once, since a refresh reads each source several times.
    """
    numbered = [e.withColumn("_export", F.lit(i)) for i, e in enumerate(exports)]
    rest = [c for c in exports[0].columns if c != key]
    last = settle_repeats(reduce(DataFrame.unionByName, numbered), key,
                          lambda rows: collapse(rows, key, ["_export", *rest]))
    return written_once(last.select(*exports[0].columns))


class Sources(Mapping[str, DataFrame]):
    """Source tables by name, read on first use.

    ``overrides`` replace individual tables, e.g. with a JDBC read or an
    earlier state of the same table.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 overrides: Mapping[str, DataFrame] | None = None) -> None:
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SOURCE_SCHEMAS:
                raise KeyError(name)
            if self.folder is None:
                raise KeyError(f"no frame given for {name} and no source folder set")
            self._frames[name] = read_source(self.spark, self.folder, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)

    def replace(self, **frames: DataFrame) -> "Sources":
        """A copy with some tables replaced by the given frames."""
        merged = {**self._frames, **frames}
        return Sources(self.spark, self.folder, merged)
