"""Intermediate tables in the shared folder that the cluster names in spark.checkpoint.dir.

A written table outlives any executor, cuts the lineage, and lets later steps read only the
columns that they need.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wardpost.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# No _SUCCESS marker is needed when readers only receive the path after the write completes.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


class _IntermediateFolder(Folder):
    """A temporary directory owned by this run, and therefore safe to delete."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, new_temp_path(spark, prefix))

    def discard(self) -> None:
        self._files.delete(self._path, True)


_pending_cleanup: ContextVar[list[_IntermediateFolder]] = ContextVar(
    "intermediate tables"
)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's directory on shared storage."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_root(spark).rstrip('/')}/wardpost-{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def write_and_read(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as Parquet to `folder`, which must not exist yet, and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_intermediate(
    df: DataFrame, prefix: str, options: Mapping[str, int] | None = None
) -> str:
    """Write `df` as Parquet to a new directory that `discarding_intermediates` may delete, and return its path."""
    folder = _IntermediateFolder(df.sparkSession, prefix)
    df.write.options(**NO_SUCCESS_FILE_OPTIONS, **(options or {})).parquet(
        folder.location
    )
    _pending_cleanup.get([]).append(folder)
    return folder.location


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Eagerly write `df` to an intermediate table and return a DataFrame that reads it."""
    return df.sparkSession.read.schema(df.schema).parquet(
        write_intermediate(df, prefix)
    )


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete the intermediate tables written inside the block or decorated call.

    Use for jobs that commit their results to a store. A lazy result would still depend on the deleted tables.
    """
    temp_folders: list[_IntermediateFolder] = []
    token = _pending_cleanup.set(temp_folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in temp_folders:
            folder.discard()


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    """Return a temporary directory for local-mode sessions, deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="wardpost-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
