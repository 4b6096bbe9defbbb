"""Row numbers within groups that stay parallel when one group is huge.

``row_number() OVER (PARTITION BY g ORDER BY v NULLS LAST, id)`` puts a whole
group in one task, so a group holding a third of the rows holds a third of
the work. Here all rows are range-partitioned by group, order value and
tiebreak and sorted, so a large group spreads over many partitions. A row's
number is its place among the rows of its group in its partition, plus the
rows of that group in the partitions before. Only one row per group and
partition goes through the running sum that gives the latter.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranks(df: DataFrame, groups: Sequence[str], orders: Mapping[str, str], tiebreak: Sequence[str],
          materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add one column per ``orders`` item ``name -> order``: the 1-based row
    number within ``groups`` (NULL is a value of its own), ordered by ``order``
    ascending with NULL last, then ``tiebreak`` ascending.

    Rows equal in groups, order and tiebreak get their numbers in any order.
    ``materialize`` writes a frame once and reads it back: places in sorted
    partitions must not be computed twice. ``df`` is read twice, once to find
    the ranges, and every column is carried along, so pass narrow rows.
    """
    for name, order in orders.items():
        df = _ranked(df, groups, order, tiebreak, name, materialize)
    return df


def _ranked(df: DataFrame, groups: Sequence[str], order: str, tiebreak: Sequence[str], name: str,
            materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    keys = [*groups, F.col(order).asc_nulls_last(), *tiebreak]
    place = F.monotonically_increasing_id()  # partition in the upper bits, row in the lower 33
    rows = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                       .select("*", F.shiftright(place, 33).alias("_part"), place.alias("_place")))
    runs = rows.groupBy(*groups, "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1
    # Written, so that their size is known before the rows are joined: few runs are broadcast, and the rows stay put.
    runs = materialize(runs.select(*[F.col(g).alias(f"_in_{g}") for g in groups], F.col("_part").alias("_run"),
                                   shift.alias("_shift")))
    same = F.col("_part") == F.col("_run")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_in_{g}"))
    return rows.join(runs, same).select(*df.columns, (F.col("_place") + F.col("_shift")).alias(name))
