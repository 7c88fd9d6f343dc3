"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Settings the jobs are designed for. Adaptive execution re-plans joins and
#: coalesces shuffle partitions at run time, and splits skewed join partitions
#: (a single product can hold a large share of all order lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Post-shuffle partitions of about 256 MB: large enough to keep task
    # counts sane on a big cluster, small enough to fit executor memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cartlane",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder that jobs write tables and streaming progress to.

    It is the one named by ``spark.checkpoint.dir``, or the one given to
    ``setCheckpointDir``; both stay the same for later sessions. Without either, a
    cluster has no folder that all machines see, which is an error. A session
    that runs in one process uses a folder beside its catalog's tables.
    """
    context = spark.sparkContext
    path = shared_root(context.master, spark.conf.get("spark.checkpoint.dir", None), context.getCheckpointDir(), spark.conf.get("spark.sql.warehouse.dir", None))
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


def shared_root(master: str, setting: str | None, checkpoint_dir: str | None, warehouse_dir: str | None) -> str:
    """Choose the shared folder from a session's settings."""
    if setting:
        return setting.rstrip("/")
    if checkpoint_dir:  # Spark adds a new folder for each session
        return checkpoint_dir.rstrip("/").rsplit("/", 1)[0]
    if warehouse_dir and (master == "local" or master.startswith("local[")):
        return f"{warehouse_dir.rstrip('/')}/_cartlane_shared"
    raise RuntimeError("spark.checkpoint.dir is not set: name a folder that all machines can reach")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store its path names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def source_name(source_dir: str) -> str:
    """A delivery folder's full name; one with a scheme (``s3a://``) is taken as it is."""
    return source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)


def warehouse_root(spark: SparkSession, source_dir: str, name: str = "warehouse") -> str:
    """Folder for the tables built from the raw files in ``source_dir``.

    Distinct inputs get distinct folders, so builds over different data never
    overwrite each other.
    """
    tag = hashlib.sha1(source_name(source_dir).encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/cartlane/{name}-{tag}"
