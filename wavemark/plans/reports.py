"""Reports over the warehouse tables, for analysis and for tracing rows.

Each function takes the tables by name and returns a lazy frame. Foreign keys are
followed from the small tables outwards, so the large ones (links, treatments) are
joined once, and adaptive execution splits the versions that hold very many of their rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavemark import settings
from wavemark.functions.columns import timestamp_literal
from wavemark.sources.schemas import ID_COLUMNS

Tables = Mapping[str, DataFrame]


def _per_campaign(pairs: DataFrame, item: str, name: str) -> DataFrame:
    """How many different ``item`` values each campaign has; NULL counts nowhere."""
    return (pairs.where(F.col(item).isNotNull()).select("id_campaign", item).distinct()
            .groupBy("id_campaign").agg(F.count("*").alias(name)))


def campaign_overview(tables: Tables) -> DataFrame:
    """Per campaign row: how many tactics, versions, offers, links and treatments it holds.

    An offer, link or treatment that serves several versions of a campaign counts
    once there. Campaigns that hold nothing show 0; rows that lead to no campaign count nowhere.
    """
    tactic = tables["tactic"].select("id_tactic", "id_campaign")
    version = tables["version"].select("id_version", "id_tactic", "id_offer").join(tactic, "id_tactic")
    of_version = version.select("id_version", "id_campaign")
    counts = [
        _per_campaign(tactic, "id_tactic", "tactics"),
        _per_campaign(version, "id_version", "versions"),
        _per_campaign(version, "id_offer", "offers"),
        _per_campaign(tables["link"].select("id_version", "id_link").join(of_version, "id_version"),
                      "id_link", "links"),
        _per_campaign(tables["treatment"].select("id_version", "id_treatment").join(of_version, "id_version"),
                      "id_treatment", "treatments")]
    out = reduce(lambda a, b: a.join(b, "id_campaign", "left"), counts,
                 tables["campaign"].select("id_campaign", "campaign_name"))
    return out.fillna(0, ["tactics", "versions", "offers", "links", "treatments"])


def treatment_detail(tables: Tables) -> DataFrame:
    """Every treatment row with its version, tactic, campaign and offer.

    No row is dropped or multiplied. Where a row is missing, the columns it would
    give are NULL, and so are those further along; the id that names it is kept.
    """
    tactic = tables["tactic"].select("id_tactic", "id_campaign", "tactic_name", "tactic_channel")
    campaign = tables["campaign"].select("id_campaign", "campaign_name")
    offer = tables["offer"].select("id_offer", "offer_name")
    version = (tables["version"]
               .select("id_version", "id_tactic", "id_offer", "version_name", "language_desc", "placement_type")
               .join(tactic.join(campaign, "id_campaign", "left"), "id_tactic", "left")
               .join(offer, "id_offer", "left"))
    treatment = tables["treatment"].select("id", "id_treatment", "id_version", "modified_ts")
    return treatment.join(version, "id_version", "left").select(
        "id", "id_treatment", "id_version", "modified_ts", "id_tactic", "id_offer", "version_name",
        "language_desc", "placement_type", "id_campaign", "tactic_name", "tactic_channel", "campaign_name",
        "offer_name")


def _events(spans: DataFrame, entity: str, name: str) -> DataFrame:
    """Where the number of different entities in market changes, per channel.

    ``spans`` has a ``tactic_channel``, ``first`` and ``last`` day per row. Spans of one entity
    that overlap or touch are joined first, so that it counts once a day.
    """
    spans = (spans.where(F.col(entity).isNotNull()).groupBy("tactic_channel", entity, "first")
             .agg(F.max("last").alias("last")))
    earlier = Window.partitionBy("tactic_channel", entity).orderBy("first")
    reached = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    # A span counts from the day after all earlier ones, if it reaches that far.
    spans = spans.select("tactic_channel", "last", F.greatest("first", F.date_add(reached, 1)).alias("first"))
    return _steps(spans.where("first <= last"), F.lit(1), name)


def _steps(spans: DataFrame, weight, name: str) -> DataFrame:
    step = F.explode(F.array(F.struct(F.col("first").alias("day"), weight.cast("long").alias("n")),
                             F.struct(F.date_add("last", 1).alias("day"), (-weight).cast("long").alias("n"))))
    return (spans.select("tactic_channel", step.alias("step")).groupBy("tactic_channel", "step.day")
            .agg(F.sum("step.n").alias(name)))


def in_market_calendar(tables: Tables, last_day: date) -> DataFrame:
    """Per day and channel: tactics, campaigns, versions and offers in market.

    A tactic is in market from its start to its end date, both included; without an
    end, up to ``last_day``; without a start, or with an end before it, never. Its
    versions and their offers count with it. NULL is a channel like any other.

    Only the days on which a number changes are added up, so the work grows with the
    tactics and not with their days in market.
    """
    tactic = tables["tactic"].select(
        "id_tactic", "id_campaign", "tactic_channel", F.col("tactic_start_dte").alias("first"),
        F.least(F.coalesce("tactic_end_dte", F.lit(last_day)), F.lit(last_day)).alias("last")).where("first <= last")
    version = tables["version"].select("id_tactic", "id_offer")
    held = version.groupBy("id_tactic").agg(F.count("*").alias("versions"))
    offers = tactic.join(version.distinct(), "id_tactic")
    numbers = ["tactics", "campaigns", "versions", "offers"]
    parts = [_steps(tactic, F.lit(1), "tactics"), _events(tactic, "id_campaign", "campaigns"),
             _steps(tactic.join(held, "id_tactic"), F.col("versions"), "versions"),
             _events(offers, "id_offer", "offers")]
    steps = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    steps = steps.groupBy("tactic_channel", "day").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in numbers])
    # One row per channel and day of change is left, however many tactics there are.
    channel = Window.partitionBy("tactic_channel").orderBy("day")
    levels = steps.select(
        "tactic_channel", "day", F.lead("day").over(channel).alias("next"),
        *[F.sum(n).over(channel).alias(n) for n in numbers]).where("tactics > 0")
    days = F.explode(F.sequence("day", F.date_sub("next", 1)))
    return levels.select(days.alias("day"), "tactic_channel", *numbers)


# Table -> source table and the stamps that its load tests.
_STAMPS = {
    "campaign": ("src_campaign", ("update_dt", "created_dt")), "tactic": ("src_tactic", ("update_dt", "created_dt")),
    "version": ("src_version", ("update_dt", "created_dt")), "offer": ("src_offer", ("update_dt", "created_dt")),
    "link": ("src_link", ("created_ts",)), "treatment": ("src_treatment", ("created_at",))}


def missing_row_reasons(tables: Tables, sources: Tables) -> DataFrame:
    """Why the warehouse lacks a source row: ``table``, ``row_id``, ``reason``.

    The first reason that applies: ``no_stamp`` or ``before_floor`` (its load never
    sees it), ``null_tactic`` or ``excluded`` (a version that no load takes), ``outdated`` or
    ``unmatched`` (a link marked outdated, or without a version), else ``not_validated``: it was
    loaded and a cleanse removed it.
    """
    parts = []
    for table, (source, stamps) in _STAMPS.items():
        stored = tables[table].select(F.col(ID_COLUMNS[table]).alias("id")).distinct()
        rows = sources[source].join(stored, "id", "left_anti")
        stamp = F.coalesce(*stamps)
        reason = F.when(stamp.isNull(), "no_stamp").when(stamp <= timestamp_literal(settings.FLOOR), "before_floor")
        if table == "version":
            reason = (reason.when(F.col("tactic_id").isNull(), "null_tactic")
                      .when(F.col("tactic_id").isin(list(settings.EXCLUDED_TACTICS)), "excluded"))
        if table == "link":
            matched = sources["src_version"].select(F.col("tactic_id").alias("_vt"), F.col("module_id").alias("_vm"),
                                                    F.lit(True).alias("_matched")).distinct()
            rows = rows.join(matched, (rows["tactic_id"] == matched["_vt"]) & (rows["module_id"] == matched["_vm"]),
                             "left")
            reason = (reason.when(~F.col("outdated_flag").eqNullSafe(False), "outdated")
                      .when(F.col("_matched").isNull(), "unmatched"))
        parts.append(rows.select(F.lit(table).alias("table"), F.col("id").alias("row_id"),
                                 reason.otherwise("not_validated").alias("reason")).distinct())
    return reduce(DataFrame.unionByName, parts)


def logged_row_trace(tables: Tables, log: DataFrame) -> DataFrame:
    """Every id that the update log lists: by which runs, how often, and whether it is still stored.

    Returns ``table``, ``row_id``, ``first_run``, ``last_run``, ``times_listed``, ``in_warehouse``.
    ``log`` has the columns ``table``, ``ingest_start_ts`` and ``ids``; a run may have several rows,
    each with a part of its ids.
    """
    listed = log.select("table", "ingest_start_ts",
                        F.explode(F.split("ids", settings.IDS_SEPARATOR).cast("array<bigint>")).alias("row_id"))
    traced = listed.groupBy("table", "row_id").agg(
        F.min("ingest_start_ts").alias("first_run"), F.max("ingest_start_ts").alias("last_run"),
        F.count("*").alias("times_listed"))
    stored = reduce(DataFrame.unionByName, [
        tables[t].select(F.lit(t).alias("table"), F.col(ID_COLUMNS[t]).alias("row_id")).distinct()
        for t in settings.TABLES])
    return traced.join(stored.withColumn("_held", F.lit(True)), ["table", "row_id"], "left").select(
        "table", "row_id", "first_run", "last_run", "times_listed", F.col("_held").isNotNull().alias("in_warehouse"))
