"""wavemark: incremental refresh of a marketing warehouse on Apache Spark.

The library reads operational tables (campaigns, tactics, placement versions,
offers, links, treatments), captures the rows changed since the last logged
run, reshapes them into warehouse rows, upserts or appends them, logs each load
in an audit table that also supplies the next watermark, and removes warehouse
rows that cannot be reached from an allowlist of validated campaigns.

Every step is a DataFrame transformation, so Catalyst prunes, pushes down and
plans the work and the cluster runs it in parallel.
"""

from wavemark.settings import FLOOR, EXCLUDED_TACTICS, TABLES

__all__ = ["FLOOR", "EXCLUDED_TACTICS", "TABLES"]
