"""Session configs that tune how work is distributed. They never affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.carryover.hotKeyRows"
BROADCAST_ROWS = "spark.carryover.broadcastRows"
TASK_ROWS = "spark.carryover.taskRows"
STATE_PARTITIONS = "spark.carryover.statePartitions"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never treated as skewed."""
    return _get_int_conf(spark, HOT_KEY_ROWS, 100_000)


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a DataFrame."""
    return _get_int_conf(spark, BROADCAST_ROWS, 100_000)


def task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum rows per task when checking all keys of a table."""
    return _get_int_conf(spark, TASK_ROWS, 250_000)


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new stream.

    Each partition adds overhead to every micro-batch, so the default is one per core.
    """
    return _get_int_conf(spark, STATE_PARTITIONS, spark.sparkContext.defaultParallelism)


@contextmanager
def overridden(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session configs, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_int_conf(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, str(default)))
