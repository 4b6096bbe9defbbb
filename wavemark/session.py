"""Session settings and the shared scratch folder.

Jobs that must write intermediate tables (a warehouse built for a one-off
report, materialized key sets) put them under the cluster's checkpoint
folder, ``spark.checkpoint.dir``, which is shared by all executors. It is
read from the session, never invented here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wavemark.settings import COMPRESSION

# Settings the jobs are planned for: adaptive execution re-plans joins from
# measured sizes (broadcasting only sides it measured as small), coalesces
# small shuffle partitions and splits skewed join partitions. Shuffles start
# with many partitions and are coalesced to about 128 MB each, so a large
# batch spreads over the cluster and a small one does not pay for empty
# tasks; scans are split into 256 MB pieces.
RECOMMENDED_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended(spark: SparkSession) -> None:
    """Set :data:`RECOMMENDED_CONF` on a session, except what it was started with.

    The state store provider only takes effect for streaming queries started afterwards.
    """
    given = dict(spark.sparkContext.getConf().getAll())
    for k, v in RECOMMENDED_CONF.items():
        if k not in given:
            spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A session in local mode (one machine) without one gets a new folder of
    its own; on a cluster the setting is required, since a machine-local
    folder would not be visible to the executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session has no SparkContext
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return folder.rstrip("/")
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                               "to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wavemark-"))
        folder = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint folder for one job's own tables."""
    return f"{checkpoint_root(spark)}/wavemark-{purpose}-{uuid.uuid4().hex}"


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder under the checkpoint folder and read back.

    Later steps all see the same rows, and a lost executor costs a new read
    of the files, not a new run of everything before.
    """
    folder = scratch_folder(df.sparkSession, "rows")
    df.write.parquet(folder, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
