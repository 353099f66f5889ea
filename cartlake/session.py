"""Session settings and the shared working folder.

Every job pins the session time zone to UTC, because hours and dates in the
payloads are defined in UTC. Jobs that cut lineage or keep streaming state write
under the checkpoint folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cartlake") -> SparkSession:
    """Create a session with the settings the jobs assume (for local runs and tests)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_rules(spark: SparkSession) -> None:
    """Set what the payload rules rely on: UTC for hours and dates, and JSON that may repeat a key."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session. Only in local mode with nothing configured (a
    local run or a test) a private folder is created and registered; on a
    cluster a missing setting is an error, since a machine-local folder would
    not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage; "
                               "checkpoints and stream state must survive a lost executor")
        configured = tempfile.mkdtemp(prefix="cartlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "cartlake", f"{name}-{uuid.uuid4().hex}")


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out to as many partitions as ``spark.cartlake.parsePartitions`` says.

    Payloads are parsed where their rows are read. The setting helps when a table is
    stored as very few row groups, which few tasks would parse; it costs a shuffle of the
    payloads, so without it rows stay where they are.
    """
    partitions = df.sparkSession.conf.get("spark.cartlake.parsePartitions", None)
    return df.repartition(int(partitions)) if partitions else df
