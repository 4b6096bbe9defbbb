"""Column expressions of the warehouse model."""

from wavemark.functions.columns import (
    audience_text,
    changed_since,
    created_since,
    is_false,
    offer_name,
    timestamp_literal,
    url_domain,
)

__all__ = [
    "audience_text",
    "changed_since",
    "created_since",
    "is_false",
    "offer_name",
    "timestamp_literal",
    "url_domain",
]
