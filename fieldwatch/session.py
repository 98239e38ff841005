"""Session settings and the shared working folder.

Jobs that write (exports, message outboxes, stream checkpoints) place their
output under the folder the cluster names in ``spark.checkpoint.dir`` unless the
caller passes an explicit path.  On a cluster that folder is shared storage; in a
local session without the setting a fresh temporary folder is created once and
registered as the checkpoint folder; a cluster session without the setting is
an error, since executors cannot share a machine-local folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster (on the order of 1,000 executors reading 100 TB).
# Scans: 256 MB splits keep task count near input / 256 MB (about 400k tasks for
# 100 TB, some 50 waves on 8,000 cores) without oversized tasks.  Batch shuffles
# start from 20,000 partitions, which bounds the largest shuffle (whole submission
# rows, around 10 TB) to about 500 MB per partition before AQE merges small ones
# up to the 256 MB advisory size, so small jobs do not run 20,000 tiny tasks.
# Streaming stateful operators are not coalesced by AQE and keep the partition
# count they started with, so they use the plain shuffle setting (400 state
# partitions, plenty for a status feed).  Skewed join partitions above 5x the
# median and 512 MB are split.  Stream state lives in RocksDB with changelog
# checkpoints, so large keyed state (event ids) stays off the JVM heap and
# checkpoints stay incremental.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.shuffle.partitions": "400",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "fieldwatch", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    ``cluster=True`` adds ``CLUSTER_CONF``, the sizing for large inputs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fieldwatch-"))
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for job outputs without an explicit location, the same in every session.

    It lies in the folder that ``fieldwatch.work.dir`` or else ``spark.checkpoint.dir`` names.  (Spark's own
    checkpoints go to a new folder below the latter in each session.)  Without either setting, outputs
    of a local session last as long as its temporary folder.
    """
    root = (spark.conf.get("fieldwatch.work.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
            or shared_dir(spark))
    return "/".join([root.rstrip("/"), "fieldwatch", *[p.strip("/") for p in parts]])


def source_tag(path: str) -> str:
    """Short stable tag of an input location, to keep per-input state apart."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]
