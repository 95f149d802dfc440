"""Helpers for shared cluster storage and for small files on any file system that Spark can access.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
Nothing in this module overwrites existing files.
"""

from __future__ import annotations

import json
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.session import session_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Without this setting, Spark does not coalesce small shuffle partitions when the result is cached.
_CACHE_PARTITIONING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_SHARED_FOLDER_LOCK = threading.Lock()
_CACHE_PLANNING_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
                )
            shared_dir = tempfile.mkdtemp(prefix="tabwright-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for one run's files."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a reliable checkpoint so that downstream steps do not recompute it."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame on executor disks for the duration of the block, and unpersist it on exit."""
    with _CACHE_PLANNING_LOCK, session_settings(
        rows.sparkSession, _CACHE_PARTITIONING_CONF
    ):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def read_parquet(
    spark: SparkSession, table_dir: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table that a job appends to. Return an empty DataFrame if the directory does not exist yet."""
    paths = [table_dir] if HadoopFiles(spark).exists(table_dir) else []
    return spark.read.schema(schema).parquet(*paths)


class HadoopFiles:
    """A wrapper around the Hadoop FileSystem API for directory operations and small JSON files."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._to_path = self._jvm.org.apache.hadoop.fs.Path

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._to_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def require_absent(self, path: str) -> None:
        """Raise if the path exists. Long-running jobs call this first to fail fast rather than after training."""
        if self.exists(path):
            raise FileExistsError(f"{path} already exists and will not be overwritten.")

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller created in this run."""
        fs, hadoop_path = self._locate(directory)
        fs.delete(hadoop_path, True)

    def publish(self, staging_path: str, path: str) -> None:
        """Atomically rename a staged file or directory to its final path, so readers never see partial output."""
        self.require_absent(path)
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._to_path(staging_path), hadoop_path):
            raise OSError(f"Could not rename {staging_path} to {path}.")

    def write_json(self, path: str, document: Any) -> None:
        """Create a JSON file atomically."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def read_json(self, path: str) -> Any:
        """Read a JSON file written by ``write_json``."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(
                self._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
            )
        finally:
            stream.close()
