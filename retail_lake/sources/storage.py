"""File utilities for any Hadoop-compatible file system accessible to the cluster."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCOPE_PROPERTY = "retail_lake.scratchScope"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or Zstandard if unset, since Spark's default compresses IDs and hashes poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the files and folders under ``folder`` that match a glob pattern."""
    return [
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    ]


def count_paths(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths that ``find_paths`` would return, without fetching each one from the JVM."""
    return len(_glob_status(spark, folder, pattern))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. All metadata is encoded in the file name, so it cannot be partially written."""
    file_system, marker_path = _resolve_hadoop_path(spark, path)
    file_system.create(marker_path, True).close()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is readable by all executors and survives executor loss.

    Local mode falls back to a temporary folder. On a cluster, the folder must be configured explicitly.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="retail-lake-")
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared folder that is deleted when the application or its ``scratch_scope`` exits."""
    scope_folder = spark.sparkContext.getLocalProperty(SCOPE_PROPERTY)
    folder = f"{scope_folder or shared_folder(spark)}/retail-lake-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    if not scope_folder:
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Group the scratch folders of a block and its concurrent jobs under one folder that is deleted on exit."""
    sc = spark.sparkContext
    folder = scratch_folder(spark)
    outer_scope = sc.getLocalProperty(SCOPE_PROPERTY)
    sc.setLocalProperty(SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(SCOPE_PROPERTY, outer_scope)
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return file_system.globStatus(path) or []


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
