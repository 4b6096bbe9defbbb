"""Job entry points: each takes a SparkSession and the folder holding the
source tables (one ``<name>.parquet`` per table) and returns a DataFrame.

Jobs that build a warehouse of their own write it under the session's
checkpoint folder (``spark.checkpoint.dir``), which must be shared by the
cluster.
"""
