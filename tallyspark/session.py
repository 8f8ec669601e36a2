"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest lookup side, in bytes, that is broadcast: rows times an estimated width.
#: Broadcasting a narrow per-file table this size is far cheaper than shuffling the
#: lines it is joined to; beyond it the planner's shuffled join takes over.
BROADCAST_LIMIT_BYTES = 256 << 20

#: Estimated bytes per row of the narrow lookup tables (a few longs per file).
NARROW_ROW_BYTES = 64

#: State store that keeps streaming state (one entry per word or user) on local
#: disk instead of the executor heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tallyspark") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    On a cluster, create the session with the cluster's own settings instead and
    make sure ``spark.checkpoint.dir`` names a shared folder.
    """
    spark = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.sql.maxConcurrentOutputFileWriters", "4")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` when the session names one, which is how a
    cluster points every executor at shared storage.  Only a local session may leave it
    unset; a fresh local folder is then created and registered.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tallyspark-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return it with its lineage cut.

    Used for small intermediate tables (one row per file or per split) that later
    steps read several times and whose row numbering must not change on a retry.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_bounded(small: DataFrame, max_rows: int | None,
                         row_bytes: int = NARROW_ROW_BYTES,
                         limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast of ``small`` only when its size is known to be bounded.

    ``max_rows`` is a proven upper bound of the rows of ``small`` (a count of the
    table itself or of the listing it was aggregated from), or None when unknown;
    ``row_bytes`` estimates the width of one row.  Beyond ``limit_bytes`` the side
    is left to the planner, which uses a shuffled join with adaptive skew handling.
    """
    if max_rows is not None and max_rows * row_bytes <= limit_bytes:
        return F.broadcast(small)
    return small
