"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from carryover.runtime.files import FileSystem

_SCOPE_DIR: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path that all executors can access, cleaned up when the application exits."""
    return f"{_application_dir(spark.sparkContext, _get_checkpoint_dir(spark))}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage, survives executor loss, and allows column pruning in downstream
    reads.
    """
    return _write_and_read_back(rows, _new_table_dir(rows.sparkSession))


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete the intermediate scratch tables it created."""
    path = _new_table_dir(spark)
    with scratch_scope(spark):
        return _write_and_read_back(build_df(), path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in the block on exit. They must not be read afterwards."""
    app_dir = _application_dir(spark.sparkContext, _get_checkpoint_dir(spark))
    with FileSystem(spark, app_dir).working_folder(app_dir) as scope_dir:
        token = _SCOPE_DIR.set(scope_dir)
        try:
            yield
        finally:
            _SCOPE_DIR.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _new_table_dir(spark: SparkSession) -> str:
    scope_dir = _SCOPE_DIR.get()
    return f"{scope_dir}/{uuid4().hex}" if scope_dir else new_scratch_dir(spark)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="carryover-"))
    return context.getCheckpointDir()


@cache
def _application_dir(context: SparkContext, shared_dir: str) -> str:
    path = f"{shared_dir}/carryover-{uuid4().hex}"
    FileSystem(context, path).make_temporary_folder(path)
    return path
