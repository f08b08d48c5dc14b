"""Skew-safe row numbers and running aggregates that never sort a hot group in a single task.

Regular groups use a plain window. Hot groups are range-partitioned into ordered slices, and each
slice is windowed independently, seeded with the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from carryover.operators.skew import HotKeys, broadcast_if_small, find_hot_keys
from carryover.runtime.scratch import materialize

SortOrder = Sequence[Column | str]


def with_row_number(
    rows: DataFrame,
    name: str,
    *,
    per: Sequence[str],
    order: SortOrder,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 64-bit row number, starting at 1 in each group. Null keys form their own group."""
    row_number = count("*").over(_cumulative_window(per, order, before=False))
    return (hot or find_hot_keys(rows, per)).split(
        rows,
        lambda regular_df: regular_df.withColumn(name, row_number),
        lambda hot_df: with_sliced_row_number(hot_df, name, per=per, order=order),
    )


def with_sliced_row_number(
    rows: DataFrame, name: str, *, per: Sequence[str] = (), order: SortOrder
) -> DataFrame:
    """Like `with_row_number`, for when all groups are large. Omit `per` to number the whole table.

    Each row number is a position in a sorted slice plus an offset, so rows are shuffled only once.
    """
    sorted_df = _with_slice_id(rows, [*per, *order]).sortWithinPartitions(*per, *order)
    sliced_df = materialize(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )
    keyed_df = sliced_df.withColumn("_group", struct(lit(0), *per))
    cumulative_count = F.sum("n").over(
        _cumulative_window(["_group"], ["_slice"], before=False)
    )
    offsets = (
        keyed_df.groupBy("_group", "_slice")
        .agg(count("*").alias("n"), F.max("_position").alias("last"))
        .select("_group", "_slice", (cumulative_count - col("last")).alias("_shift"))
    )
    return (
        keyed_df.join(broadcast_if_small(offsets), ["_group", "_slice"])
        .withColumn(name, col("_position") + col("_shift"))
        .drop("_group", "_slice", "_position", "_shift")
    )


def with_running(
    rows: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    value: Column,
    *,
    per: Sequence[str],
    order: SortOrder,
    before: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a running `aggregate(value)` per group, excluding the current row if `before` is set.

    `aggregate` must give the same result on partial aggregates as on raw rows, as `F.sum`, `F.min`
    and `F.max` do. Pass `hot` if the hot keys are already known for some or all `per` columns.
    """
    hot = hot or find_hot_keys(rows, per)

    def aggregate_regular_groups(regular_df: DataFrame) -> DataFrame:
        running_agg = aggregate("_value").over(_cumulative_window(per, order, before))
        return (
            regular_df.withColumn("_value", value)
            .withColumn(name, running_agg)
            .drop("_value")
        )

    def aggregate_hot_groups(hot_df: DataFrame) -> DataFrame:
        return with_sliced_running_aggregate(
            hot_df, name, aggregate, value, per=per, order=order, before=before
        )

    return hot.split(rows, aggregate_regular_groups, aggregate_hot_groups)


def with_sliced_running_aggregate(
    rows: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    value: Column,
    *,
    per: Sequence[str],
    order: SortOrder,
    before: bool = False,
) -> DataFrame:
    """Like `with_running`, for when all groups are large."""
    sliced_df = materialize(
        _with_slice_id(rows.withColumn("_value", value), [*per, *order])
    )
    seed_rows = (
        sliced_df.groupBy(*per, "_slice")
        .agg(aggregate("_value").alias("_value"))
        .withColumn(
            "_value",
            aggregate("_value").over(_cumulative_window(per, ["_slice"], True)),
        )
        .withColumn("_opener", lit(True))
    )
    slice_window = _cumulative_window(
        [*per, "_slice"], [asc_nulls_last("_opener"), *order], before
    )
    return (
        sliced_df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(name, aggregate("_value").over(slice_window))
        .filter(isnull("_opener"))
        .drop("_value", "_slice", "_opener")
    )


def _cumulative_window(
    per: Sequence[str], order: SortOrder, before: bool
) -> WindowSpec:
    frame_end = -1 if before else Window.currentRow
    return (
        Window.partitionBy(*per)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _with_slice_id(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition the rows and add a `_slice` ID that is non-decreasing in sort order.

    The source partition ID breaks ties, which distributes even identical rows and is stable across
    task retries. Range bounds are sampled, so the result must be materialized to keep the IDs fixed.
    """
    partitioned_df = rows.withColumn("_slice", spark_partition_id()).repartitionByRange(
        *order, "_slice"
    )
    return partitioned_df.withColumn("_slice", spark_partition_id())
