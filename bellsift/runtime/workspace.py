"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from bellsift.runtime.folders import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch scope", default=None
)
_scratch_dirs_by_app: dict[tuple[str, str], TemporaryFolder] = {}


@cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Create a local temporary directory, cached for the lifetime of the process."""
    return tempfile.TemporaryDirectory(prefix="bellsift-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local mode falls back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _create_local_temp_dir().name


def resolve_output_dir(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return `output_dir` if set, or a unique scratch path for callers that don't need to keep the files."""
    return output_dir or f"{_get_scratch_dir(spark).path}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files `materialize` wrote within the block, so they don't accumulate in long jobs."""
    scratch_dir = TemporaryFolder(spark, shared_folder(spark))
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scratch_dir.remove()


def _get_scratch_dir(spark: SparkSession) -> TemporaryFolder:
    if scoped_dir := _scratch_scope.get():
        return scoped_dir
    key = (spark.sparkContext.applicationId, shared_folder(spark))
    if key not in _scratch_dirs_by_app:
        _scratch_dirs_by_app[key] = TemporaryFolder(spark, shared_folder(spark))
    return _scratch_dirs_by_app[key]


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet in shared scratch storage and return a DataFrame that reads it back.

    This truncates lineage in a way that survives executor loss. Unlike `checkpoint()`, it gives
    downstream steps column pruning and actual size statistics for join planning. The data is read
    through `spark`, which defaults to the input's session, and is kept until the enclosing
    `scratch_scope` exits or, if there is none, until the application ends.
    """
    spark = spark or rows.sparkSession
    path = f"{_get_scratch_dir(spark).path}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
