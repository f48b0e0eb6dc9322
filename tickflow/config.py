"""Session settings and the shared working folder.

Jobs that must survive the loss of an executor cut their lineage by writing
intermediate tables, and streaming jobs keep their checkpoints, under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared
by every node; a machine-local temporary folder is never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Session settings the jobs rely on. Time zone UTC keeps displayed times and
#: date arithmetic in UTC; adaptive execution coalesces small shuffle
#: partitions and splits skewed ones at run time; streaming state (such as
#: every log position a deduplicating job has seen) lives in RocksDB, on
#: local disk with checkpointed snapshots, rather than in executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``). Raises when neither is set: there is
    no safe default on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all nodes"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tickflow/{name}-{uuid.uuid4().hex[:12]}"
