"""Session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing of shuffle partitions, skew-join splitting and broadcast
# conversion from measured sizes), dynamic partition overwrite and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Let Spark remove the checkpoint files it wrote once they are unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (feed dedupe, windowed counts) in RocksDB on local
    # disk, checkpointed to the stream's checkpoint folder, rather than on
    # the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Upload only each micro-batch's state changes, not full snapshots.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tickwise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults applied.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` to the data (AQE coalesces small ones anyway).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and staged tables.

    Read from ``spark.checkpoint.dir``.  A cluster must name one on shared
    storage.  Only a local-mode session without one gets a fresh temporary
    folder, which is then registered as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = configured.get() if configured.isDefined() else None
    if configured:
        return str(configured).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="tickwise-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run of a job."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = f"{base}/{purpose}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


# Bytes of (compressed) input per initial shuffle partition.  Price cleaning
# shuffles about 1.6x its Parquet input, and adaptive execution merges small
# partitions at run time but never splits large ones, so start at 64 MB of
# input (about 100 MB shuffled) against a 128 MB target.
BYTES_PER_PARTITION = 64 * 1024 * 1024
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def input_bytes(spark: SparkSession, paths) -> int:
    """Total size of the files under ``paths`` (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            total += fs.getContentSummary(hpath).getLength()
    return total


def size_shuffles(spark: SparkSession, paths, minimum: int = 8, maximum: int = 100_000) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the input size and return it.

    About one partition per 64 MB of input, within [minimum, maximum], with
    a 128 MB adaptive target; read splits stay at
    ``spark.sql.files.maxPartitionBytes``.
    """
    n = max(minimum, min(maximum, -(-input_bytes(spark, paths) // BYTES_PER_PARTITION)))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TARGET_PARTITION_BYTES))
    return n
