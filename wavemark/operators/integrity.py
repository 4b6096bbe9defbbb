"""Key sets reachable from the validated-campaign allowlist, and cleanse
survivors.

The cleanse follows SQL ``NOT IN`` deletes guarded by an emptiness check:

* a table whose valid set is empty is left whole;
* a NULL in the campaign set stops every campaign delete (``NOT IN`` a list
  holding NULL is never true);
* a row whose tested key is NULL is never deleted.

A bare ``left_anti`` join would select NULL keys for deletion, so survivors
are computed with a left join against the distinct set and an explicit NULL
rule. The sets are distinct, so the join never multiplies rows.

A set can be :func:`packed`: 64 neighbouring ids share one row, so the ids of
a whole table fit into a broadcast and the tested rows stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def valid_campaigns(allowlist: DataFrame) -> DataFrame:
    """Distinct allowlist ids, NULL included as one value if listed."""
    return allowlist.select(F.col("id_campaign").cast("long").alias("id_campaign")).distinct()


def valid_tactics(tactic: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct ids of tactics whose campaign is in the set; NULL matches nothing."""
    keys = campaigns.filter(F.col("id_campaign").isNotNull())
    return tactic.join(keys, "id_campaign", "left_semi").select("id_tactic").distinct()


def versions_of(version: DataFrame, tactics: DataFrame) -> DataFrame:
    """Version rows whose tactic is in the set."""
    return version.join(tactics, "id_tactic", "left_semi")


def valid_versions(version: DataFrame, tactics: DataFrame) -> DataFrame:
    """Distinct ids of versions whose tactic is in the set."""
    return versions_of(version, tactics).select("id_version").distinct()


def valid_offers(version: DataFrame, tactics: DataFrame) -> DataFrame:
    """Distinct non-NULL offers referred to by versions of the given tactics,
    whether or not the offer row exists."""
    return (versions_of(version, tactics).filter(F.col("id_offer").isNotNull())
            .select("id_offer").distinct())


@dataclass(frozen=True)
class SetGuard:
    """Size and NULL check of one valid set."""

    name: str
    n_values: int
    has_null: bool

    @property
    def cleansed(self) -> bool:
        """Whether the set's tables get a delete: the set holds any value."""
        return self.n_values > 0 or self.has_null

    @property
    def keeps_all(self) -> bool:
        """True when no row can be deleted: an empty set, or a NULL in it."""
        return not self.cleansed or self.has_null


def guard_frame(spark: SparkSession, guards: list[SetGuard]) -> DataFrame:
    """The guards as rows: set_name, n_values, has_null, cleansed."""
    return spark.createDataFrame(
        [(g.name, g.n_values, g.has_null, g.cleansed) for g in guards],
        "set_name string, n_values long, has_null boolean, cleansed boolean")


# Rows of a packed set that are still broadcast: about 50 MB, or up to 128 million neighbouring ids.
BROADCAST_ROWS = 2_000_000


def packed(keys: DataFrame) -> DataFrame:
    """The non-NULL ids of ``keys`` as bits: ``_block`` is id / 64 rounded down, ``_ids``
    has one bit for each id of the block. Ids far apart take a row each."""
    ids = keys.select(F.col(keys.columns[0]).cast("long").alias("_id")).where("_id IS NOT NULL")
    return (ids.groupBy(F.shiftright("_id", 6).alias("_block"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(_id & 63 AS INT)))").alias("_ids")))


def marked(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``df`` with ``_ok``: true if the value of ``column`` is in the set, else NULL."""
    if keys.columns == ["_block", "_ids"]:
        value = df[column].cast("long")
        held = F.getbit("_ids", value.bitwiseAND(63).cast("int")) == 1
        return (df.join(keys, F.shiftright(value, 6) == keys["_block"], "left")
                .withColumn("_ok", F.when(held, True)))
    flagged = keys.select(F.col(keys.columns[0]).alias("_ck"), F.lit(True).alias("_ok"))
    return df.join(flagged, df[column] == flagged["_ck"], "left")


def survivors(df: DataFrame, column: str, keys: DataFrame, guard: SetGuard) -> DataFrame:
    """Rows a ``DELETE ... WHERE column NOT IN (keys)`` keeps, with the guard.

    ``keys`` are distinct ids, or what :func:`packed` makes of them.
    """
    if guard.keeps_all:
        return df
    kept = marked(df, column, keys).filter(F.col("_ok").isNotNull() | F.col(column).isNull())
    return kept.select(*df.columns)


def listed(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose key is in the set, whatever its guard says."""
    return marked(df, column, keys).filter(F.col("_ok").isNotNull()).select(*df.columns)


def removed(df: DataFrame, column: str, keys: DataFrame, guard: SetGuard) -> DataFrame:
    """The complement of :func:`survivors`: rows whose non-NULL key is not in the set."""
    if guard.keeps_all:
        return df.filter(F.lit(False))
    return marked(df, column, keys).filter(F.col("_ok").isNull() & F.col(column).isNotNull()).select(*df.columns)


# Foreign keys of the warehouse model: (child table, column, parent table, parent key).
REFERENCES = (
    ("tactic", "id_campaign", "campaign", "id_campaign"),
    ("version", "id_tactic", "tactic", "id_tactic"),
    ("version", "id_offer", "offer", "id_offer"),
    ("link", "id_version", "version", "id_version"),
    ("treatment", "id_version", "version", "id_version"),
)


def orphans(tables: dict[str, DataFrame], id_columns: dict[str, str]) -> DataFrame:
    """Rows whose non-NULL foreign key names no row of the parent table:
    ``table``, ``column``, ``row_id`` (the row's first column), ``missing``.

    Each check is an anti-join against the parent's distinct keys, so a hot
    key on the child side is split by adaptive execution like any join.
    """
    parts = []
    for child, column, parent, key in REFERENCES:
        keys = tables[parent].select(F.col(key).alias("_pk")).distinct()
        rows = tables[child].filter(F.col(column).isNotNull())
        missing = rows.join(keys, rows[column] == keys["_pk"], "left_anti")
        parts.append(missing.select(
            F.lit(child).alias("table"), F.lit(column).alias("column"),
            F.col(id_columns[child]).cast("long").alias("row_id"),
            F.col(column).cast("long").alias("missing")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
