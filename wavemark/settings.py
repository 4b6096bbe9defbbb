"""Fixed values of the warehouse model.

Values that the warehouse rows must carry exactly (text constants, the
default tactic exclusion list, the first-run floor) live here together so a
deployment can see and override them in one place.
"""

from __future__ import annotations

from datetime import datetime

# Watermark used when a table has never been loaded.
FLOOR = datetime(2000, 1, 1, 0, 0, 0)

# Warehouse tables in load order.
TABLES = ("campaign", "tactic", "version", "offer", "link", "treatment")

# Hand-kept list of tactic ids whose placement versions are never loaded:
# 1259 through 1286 inclusive (28 ids).
EXCLUDED_TACTICS = tuple(range(1259, 1287))

# Audience text generated for a tactic without audience criteria; the brand
# name follows directly after the final space.
AUDIENCE_PREFIX = "Members with upcoming arrivals at the "

# Language stored for a placement version with no language.
DEFAULT_LANGUAGE = "English Global Default"

# Fixed tactic metadata written on every tactic row.
TACTIC_STATUS = "In-Market"
TACTIC_SETUP_TYPE = "Batch"
TACTIC_TYPE = "Marketing"
TACTIC_PUBLISHER = "PCM"

# Separator between a link's domain and the rest of its URL.
URL_SEPARATOR = "/"

# Separator between an offer's name and its description.
OFFER_NAME_SEPARATOR = "-"

# Type written on every audit row, appends included.
LOG_TYPE = "upsert"

# Separator of the id list in an audit row.
IDS_SEPARATOR = ", "

# Changes or batches of a table after which a load also compacts it.
FOLD_AFTER = 20

# Compression of all Parquet files written: a third smaller than Spark's default for these tables.
COMPRESSION = "zstd"
