"""Working storage in the shared folder named by `spark.checkpoint.dir`.

Whatever a job reads twice, or must not compute twice, is kept there and not on executors, so
losing an executor never loses it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridtally.session import settings_applied

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_local_default: str | None = None


def set_local_default_root(folder: str) -> None:
    """Set the default scratch root for local-mode sessions created outside the application."""
    global _local_default
    _local_default = folder


def get_shared_root(spark: SparkSession) -> str:
    """Return the scratch root, falling back to a folder in the warehouse, which is also shared."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", sc.master):
        root = _local_default
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir')}/gridtally-scratch"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root.

    The path is fully qualified so that a Python task cannot mistake it for a local path.
    """
    fs, path = _resolve_hadoop_path(
        spark, f"{get_shared_root(spark)}/{prefix}-{uuid4().hex}"
    )
    return fs.makeQualified(path).toString()


def pin(df: DataFrame) -> DataFrame:
    """Materialize `df` eagerly and truncate its lineage with a reliable checkpoint."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action ends instead of at garbage collection.

    Use this for DataFrames that are built and written within the block and not reused afterwards.
    """
    with settings_applied(spark, _SHUFFLE_CLEANUP_CONF):
        yield


class Staging:
    """Intermediate Parquet tables, which unlike checkpoints support column pruning."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def write(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and return a DataFrame backed by the written files."""
        path = f"{self.folder}/{uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Staging]:
    """Yield a temporary staging area that is deleted on exit."""
    folder = make_scratch_path(spark, "staging")
    try:
        yield Staging(folder)
    finally:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder on shared storage if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders on shared storage that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def list_partition_folders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """List the `column=value/...` partition paths under `folder`, relative to it."""
    paths = list_paths(spark, folder + "/*=*" * depth)
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
