"""Changes of the campaign allowlist on a warehouse that an earlier list has cleansed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavemark import settings
from wavemark.jobs.reports import refreshed
from wavemark.plans import cleanse as C
from wavemark.plans.reconcile import apply_allowlist


def apply_allowlist_change(spark: SparkSession, source_dir: str, proposed: str = "allowlist_next") -> DataFrame:
    """Puts the proposed allowlist into force: rows removed and restored, by table."""
    wh, src = refreshed(spark, source_dir, "allowlist-change")
    return apply_allowlist(wh, src, src[proposed])


def cleanse_preview(spark: SparkSession, source_dir: str, proposed: str = "allowlist_next") -> DataFrame:
    """The rows that a cleanse under the proposed allowlist would remove; none is removed."""
    wh, src = refreshed(spark, source_dir, "cleanse-preview")
    tables = {t: wh.read(t) for t in settings.TABLES}
    return C.removed_frame(tables, C.materialize_sets(wh, tables, src[proposed]))
