"""Session helpers: a local session for scripts and tests, and the shared work folder.

Intermediate tables (the materialised wide table, streaming checkpoints, merge snapshots) live
under the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that setting must
point at shared storage; only a local session without it gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "salesflow") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, UTC time zone."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a scratch one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage visible to all executors"
            )
        configured = tempfile.mkdtemp(prefix="salesflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]] | None:
    """(name, size, modification time) of a file or of a folder's entries, on any file system; None if absent."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(at):
        return None
    return sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(at))


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work root (next to the session's checkpoints)."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = os.path.dirname(ensure_checkpoint_dir(spark).rstrip("/"))
    return "/".join([root.rstrip("/"), "salesflow", *parts])


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made in this run and no longer needs."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(at, True)
