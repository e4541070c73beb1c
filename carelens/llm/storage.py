"""Files that Spark tasks write to, and map from, the shared folder.

The shared folder is the one named by ``spark.checkpoint.dir``.  Tasks reach
it through Arrow's file systems, so local mounts, HDFS and object stores work
alike.  A file appears under its final name only when it is complete, so a
task that runs twice leaves one whole file.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from carelens.session import checkpoint_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name below the shared folder; nothing is created yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/carelens-llm/{purpose}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, cutting its lineage."""
    path = scratch_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_file(uri: str, parts: Iterable[bytes]) -> None:
    """Write a file in one piece: under a name of its own first, then renamed."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    partial = f"{path}.{uuid.uuid4().hex}.partial"
    with store.open_output_stream(partial) as out:
        for part in parts:
            out.write(part)
    store.move(partial, path)


def open_file(uri: str):
    """Open a file for reading at any position."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def map_array(uri: str, dtype: str) -> np.ndarray:
    """Memory-map an array file; one in a remote store is first copied to a
    temporary file that vanishes when it is no longer mapped."""
    store, path = fs.FileSystem.from_uri(uri)
    if not store.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryFile() as local, store.open_input_stream(path) as remote:
        while block := remote.read(1 << 24):
            local.write(block)
        local.flush()
        return np.memmap(local, dtype, "r")
