"""Session helpers: sensible defaults for batch analytics and shared folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ANALYTICS_CONF = {
    # Re-plan at runtime: coalesce small shuffles, split skewed join partitions,
    # and turn joins into broadcasts once a side's real size is known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# A stored row of a few bytes takes hundreds in a join or a grouping, so tasks get far fewer bytes than Spark's defaults give them.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
#: Shuffles begin with a partition for every so many stored bytes of the largest table; adaptive execution joins small ones.
BYTES_PER_PARTITION = 2 << 20
_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(master: str | None = None, app_name: str = "cadenza", **conf: str) -> SparkSession:
    """Return a session with the analytics defaults; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**ANALYTICS_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def fit_tasks(spark: SparkSession, table_bytes: int) -> None:
    """Let a table of ``table_bytes`` bring more tasks instead of larger ones.

    By default Spark joins shuffle partitions until there is about one per core,
    so the memory of a task grows with the data.  Sizes that the session sets
    itself are kept, and the number of partitions is only ever raised.
    """
    for key, value in SMALL_TASKS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    partitions = table_bytes // BYTES_PER_PARTITION
    if partitions > int(spark.conf.get(_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(_PARTITIONS, partitions)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the cluster's shared ``spark.checkpoint.dir``.

    Checkpoints, stream progress and intermediate tables must live on storage
    that every executor sees, so the location comes from the session and is
    never a machine-local temporary folder.
    """
    return f"{shared_base(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def shared_base(spark: SparkSession) -> str:
    """The cluster's shared folder, ``spark.checkpoint.dir``, also registered for ``checkpoint()``.

    On a cluster the setting must name storage every executor sees.  Only a
    local-mode session, where driver and executors share one machine, falls
    back to a fresh temporary folder when nothing is set.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="cadenza-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def default_table_path(spark: SparkSession, name: str) -> str:
    """Stable location of a stored table below the shared folder: ``{base}/tables/{name}``."""
    return f"{shared_base(spark)}/tables/{name}"
