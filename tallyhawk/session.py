"""Spark session helpers and the shared working folder.

Intermediate tables, streaming checkpoints and lineage cuts live in the folder
the cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local session without one gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", app_name: str = "tallyhawk",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time zone, AQE with partition coalescing and skew-join
    splitting (also where the split costs an extra shuffle after the join),
    streaming state on local disk, and the Spark UI off.  ``master=None`` leaves the master to
    ``spark-submit``.  (Results never depend on the session time zone; it
    only sets how timestamps print.)
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh private folder, which is then
    registered as the checkpoint folder; a cluster session without one is a
    configuration error, since executors cannot share a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tallyhawk-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one job under the shared root."""
    root = checkpoint_root(spark)
    return _join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def _join(root: str, leaf: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + leaf
    return os.path.join(root, leaf)
