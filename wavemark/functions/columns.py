"""Column expressions shared by the entity extracts.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and the change filters reach the Parquet or JDBC scan.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavemark import settings


def timestamp_literal(value: datetime | date | str) -> Column:
    """A ``timestamp_ntz`` literal.

    Python ``datetime`` literals become zone-aware timestamps in Spark, so the
    value is rendered as ISO text and cast, which keeps it naive and lets the
    comparison be pushed down to the scan.
    """
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def changed_since(updated: str, created: str, since: datetime,
                  until: datetime | None = None) -> Column:
    """Rows whose ``coalesce(updated, created)`` lies in ``(since, until]``.

    Written as ``updated > w OR (updated IS NULL AND created > w)``: the same
    rows as the coalesce form, but each branch compares a bare column with a
    literal, so Parquet row groups and JDBC queries are filtered at the source.
    Rows with both stamps NULL never qualify.
    """
    u, c = F.col(updated), F.col(created)
    w = timestamp_literal(since)
    upd = u > w
    new = u.isNull() & (c > w)
    if until is not None:
        hi = timestamp_literal(until)
        upd = upd & (u <= hi)
        new = new & (c <= hi)
    return upd | new


def created_since(created: str, since: datetime, until: datetime | None = None) -> Column:
    """Rows whose creation stamp lies in ``(since, until]``; NULL never qualifies."""
    c = F.col(created)
    cond = c > timestamp_literal(since)
    if until is not None:
        cond = cond & (c <= timestamp_literal(until))
    return cond


def is_false(col: Column | str) -> Column:
    """SQL ``IS FALSE``: true only for false, so NULL and true are rejected."""
    c = F.col(col) if isinstance(col, str) else col
    return c.eqNullSafe(F.lit(False))


def url_domain(col: Column | str) -> Column:
    """Text before the first '/', the whole text without one, NULL for NULL.

    Nothing is parsed as a URL: ``https://host/x`` gives ``https:``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split_part(c, F.lit(settings.URL_SEPARATOR), F.lit(1))


def offer_name(name: Column | str, description: Column | str) -> Column:
    """``name-description``; NULL when either part is NULL, '' kept as text."""
    n = F.col(name) if isinstance(name, str) else name
    d = F.col(description) if isinstance(description, str) else description
    return F.concat(n, F.lit(settings.OFFER_NAME_SEPARATOR), d)


def audience_text(criteria: Column | str, brand: Column | str) -> Column:
    """The criteria when given ('' kept), else a sentence naming the brand."""
    c = F.col(criteria) if isinstance(criteria, str) else criteria
    b = F.col(brand) if isinstance(brand, str) else brand
    return F.when(c.isNull(), F.concat(F.lit(settings.AUDIENCE_PREFIX), b)).otherwise(c)
