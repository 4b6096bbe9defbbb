"""Global row numbers without gathering rows in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark.llm.storage import stored


def with_offsets(df: DataFrame, part: str, size: str, name: str) -> tuple[DataFrame, int]:
    """Adds to each row the summed ``size`` of all lower values of ``part``, and returns the total.

    ``part`` numbers the tasks or files that made the rows, so there are as
    many sums as there were partitions, not more with more rows in each.
    """
    sums = {r[0]: r[1] for r in df.groupBy(part).agg(F.sum(size)).collect()}
    parts = sorted(sums)
    before = list(accumulate((sums[p] for p in parts), initial=0))
    table = df.sparkSession.createDataFrame(list(zip(parts, before)), f"{part} long, {name} long")
    return df.join(F.broadcast(table), part), before[-1]


def numbered(df: DataFrame, order: list[str], name: str = "row_number") -> tuple[DataFrame, int]:
    """Adds the gapless number of each row in the given order, from 0, and counts the rows.

    Rows are range-partitioned and sorted, and numbered inside partitions; the
    row counts of the partitions give the offsets. Rows equal in all of
    ``order`` get their numbers in any order. The added column must be new.
    """
    inner = F.monotonically_increasing_id()  # partition in the upper bits, row in the lower 33
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.select("*", F.shiftright(inner, 33).alias("_part"),
                              inner.bitwiseAND((1 << 33) - 1).alias("_row"),
                              F.lit(1).alias("_one")), "numbered")
    rows, total = with_offsets(rows, "_part", "_one", "_before")
    return rows.withColumn(name, F.col("_before") + F.col("_row")).drop(
        "_part", "_row", "_one", "_before"), total
