"""Session settings every job relies on, and where jobs keep their files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


#: Most bytes of files that one task reads. Readings take four bytes each in a file and over
#: a hundred in the table of a distinct, which a task holds in memory.
SPLIT_BYTES = 4 << 20
#: Least number of parts of a shuffle, from which adaptive execution makes tasks of up to PART_BYTES.
SHUFFLE_PARTS = 400
PART_BYTES = 8 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on.

    Days are UTC calendar days, so the session time zone must be UTC. Adaptive
    execution re-plans joins and shuffle sizes from the sizes seen at run time.
    Tasks get small parts of the files and shuffles, so that their memory does
    not grow with the tables.
    """
    split = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(min(split, SPLIT_BYTES)))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), SHUFFLE_PARTS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))
    part = spark._jsparkSession.sessionState().conf().getConfString("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB")
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(part)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(min(size, PART_BYTES)))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their intermediate tables, feeds and stream checkpoints below it.
    When the setting is missing on a local session (tests, a laptop), a fresh
    folder is created and registered; a cluster session without it is refused,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="sitewatch-")
    sc.setCheckpointDir(base)
    return (sc.getCheckpointDir() or base).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, below the shared folder."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
