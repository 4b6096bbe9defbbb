"""Keyed upsert, plain append and per-key collapse of a batch.

Upsert keeps every target row whose key the batch does not hold and takes
each batch row whole, so NULLs and older values overwrite. Target columns the
batch lacks keep their stored value for matched keys. Only the key column of
the batch is shuffled against the target; adaptive execution broadcasts it
when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemark.operators.integrity import BROADCAST_ROWS, marked, packed
from wavemark.session import written_once


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Insert new keys and overwrite every batch column of existing keys.

    ``batch`` must hold at most one row per key (see :func:`collapse`).
    Columns are matched by name; the result has the target's columns in the
    target's order.
    """
    columns = target.columns
    extra = [c for c in columns if c not in batch.columns]
    unknown = [c for c in batch.columns if c not in columns]
    if unknown:
        raise ValueError(f"batch columns not in target: {unknown}")
    keys = batch.select(key)
    kept = target.join(keys, key, "left_anti")
    if extra:
        stored = target.select(key, *extra)
        fresh = batch.join(stored, key, "left")
    else:
        fresh = batch
    return kept.unionByName(fresh.select(*columns))


def append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Every target row plus every batch row, with no key check."""
    return target.unionByName(batch.select(*target.columns))


def newest(batch: DataFrame, key: str, changed: str = "modified_ts") -> DataFrame:
    """One row per key: the one changed last. Ties go to the greatest row, so
    the order in which rows are read does not matter."""
    greatest = [changed, *[c for c in batch.columns if c not in (key, changed)]]
    return settle_repeats(batch, key, lambda rows: collapse(rows, key, greatest))


def settle_repeats(df: DataFrame, key: str, settle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``settle`` applied to the rows whose ``key`` stands several times or is NULL."""
    return settle_listed(df, key, df.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1").select(key), settle)


def settle_listed(df: DataFrame, key: str, keys: DataFrame, settle: Callable[[DataFrame], DataFrame],
                  others: bool = True) -> DataFrame:
    """``settle`` applied to the rows whose ``key`` is one of ``keys`` or NULL.

    All other rows are passed on where they are, or dropped without ``others``, so only listed rows
    are shuffled whole. The keys are found when this function is called, and ``df`` is read again for the rows.
    """
    few = written_once(packed(keys))
    if few.count() > BROADCAST_ROWS:
        # Rows that are not listed must come out of ``settle`` as they would here.
        return settle(df)
    rows = marked(df, key, F.broadcast(few))
    listed = F.col("_ok").isNotNull() | F.col(key).isNull()
    settled = settle(rows.where(listed).select(*df.columns))
    return rows.where(~listed).select(*df.columns).unionByName(settled) if others else settled


def looked_up(table: DataFrame) -> DataFrame:
    """A lookup table written once, and broadcast unless it has very many rows.

    Rows joined with it then stay where they are, however wide or many they are.
    """
    table = written_once(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def collapse(batch: DataFrame, key: str, greatest: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``greatest`` values, whole.

    A grouped maximum aggregates map-side first, so a key repeated many
    times never gathers its rows in one task. NULL ranks lowest. If ``greatest``
    names all other columns, each row is shuffled once, not also as its own order.
    """
    rest = [c for c in batch.columns if c != key]
    order = F.struct(*greatest)
    best = F.max(order) if set(rest) <= set(greatest) else F.max_by(F.struct(*rest), order)
    picked = batch.groupBy(key).agg(best.alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in rest])
