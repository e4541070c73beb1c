"""Small filesystem helpers for the tables that jobs keep between runs.

They go through Hadoop's FileSystem API, so the same calls work for local
folders, HDFS and object stores configured on the cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty folder used as a completion marker."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (none when it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())
