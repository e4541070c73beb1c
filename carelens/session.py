"""Session helpers: building a session and locating shared storage.

Jobs that write tables or checkpoints need a folder every executor can reach.
The cluster names it in ``spark.checkpoint.dir``; these helpers read that
setting from the running session and only invent a folder when the session
runs in local mode without one.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.carelens.output.dir"


def build_session(app_name: str = "carelens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings the reports rely on.

    Adaptive execution re-plans joins from measured sizes (broadcast only when
    the runtime size is under the threshold), coalesces small shuffle
    partitions and splits skewed join partitions.  Time stays wall-clock:
    the tables hold zone-less timestamps, and the session zone is pinned to
    UTC so any conversion is stable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only in local mode.

    On a cluster the folder must be shared storage named by the cluster in
    ``spark.checkpoint.dir``; a missing setting is an error there.  In local
    mode (tests, laptops) a fresh private folder is created.  The configured
    folder is returned (Spark itself checkpoints into a per-application
    subfolder of it), so locations derived from it are stable across runs.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        # Spark made a subfolder for this application in the folder it was given.
        return current.rstrip("/").rpartition("/")[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="carelens-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.carelens.output.dir`` wins when set; otherwise a ``carelens``
    folder beside the checkpoints on the same shared storage is used.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/carelens-tables"


def table_location(spark: SparkSession, data_dir: str, table: str) -> str:
    """Stable location of a written table for one input folder.

    The same input folder always maps to the same location, so a rerun
    replaces or merges into what the previous run wrote.  URIs are taken as
    they are; a plain path means the same folder from any working directory.
    """
    is_uri = "://" in data_dir or data_dir.startswith(("file:", "catalog:"))
    folder = data_dir.rstrip("/") if is_uri else os.path.abspath(data_dir)
    tag = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{tag}/{table}"
