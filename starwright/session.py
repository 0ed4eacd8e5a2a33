"""Spark session settings the warehouse jobs rely on, and where the warehouse lives."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

#: Settings every job expects: UTC wall clock, ANSI arithmetic (integer overflow raises), adaptive query
#: execution with skew-join splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
}

#: The run date used when a job is not given one explicitly, so that reruns are reproducible.
DEFAULT_AS_OF = _dt.datetime(2025, 4, 1, 0, 0, 0)

#: Bytes of a table's files that one task reads. A sales line takes ten of them, but 200 in memory while lines are
#: grouped, and a task holds all the different lines it has read.
READ_BYTES = "16m"
#: Bytes of shuffled rows up to which adaptive execution merges small partitions into one task. Sorting, joining and
#: grouping take many times that in memory.
SHUFFLED_BYTES = "8m"


def limit_tasks(spark: SparkSession) -> None:
    """Let no task read more than :data:`READ_BYTES`, and merge no partitions beyond :data:`SHUFFLED_BYTES`, unless the
    session was started with limits of its own."""
    for setting, limit in (
        ("spark.sql.files.maxPartitionBytes", READ_BYTES),
        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLED_BYTES),
    ):
        if not spark.sparkContext.getConf().contains(setting):
            spark.conf.set(setting, limit)


def build_session(master: str | None = None, app_name: str = "starwright", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides.

    Keyword names use ``__`` for dots, e.g. ``spark__sql__shuffle__partitions="8"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Falls back to the directory set with ``SparkContext.setCheckpointDir``. Raises if neither is set: the
    warehouse must live on storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, a cluster file system)"
        )
    ensure_checkpoint_dir(spark, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    """Make ``DataFrame.checkpoint`` use ``root`` when the context has no checkpoint folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder holding the warehouse layers: ``root`` if given, else ``<spark.checkpoint.dir>/warehouse``."""
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/warehouse"
