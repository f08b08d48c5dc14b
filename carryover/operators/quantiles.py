"""Approximate percentiles from a mergeable sketch that preserves the value type.

Spark's built-in sketch casts decimals to doubles. This one is a sorted sample of the original
values, each weighted by the number of values it represents. Merged sketches are downsampled the
same way as raw values, and each pass adds a rank error of at most 1 / `sketch_size`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from carryover.operators.running import with_running
from carryover.operators.skew import find_hot_keys, skew_join
from carryover.runtime.scratch import materialize

_ROWS_PER_BATCH = 2_000_000
_SPLITS_PER_MERGE = 500


def approx_percentiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    percentiles: Sequence[int],
    sketch_size: int = 2_500,
) -> DataFrame:
    """Return `n_values` and the approximate percentile value for each integer key and `pct`.

    The rank error is at most 2 / `sketch_size`. Neither input column may contain nulls.
    """
    weighted_df = df.select(key_col, value_col, expr("1L AS weight"))
    batch_id = expr(f"spark_partition_id() div {_SPLITS_PER_MERGE}")
    partial_sketches = _downsample_by_weight(
        weighted_df, key_col, value_col, sketch_size
    ).withColumn("batch", batch_id)
    sketch = materialize(
        _downsample_by_weight(
            partial_sketches.repartition(key_col, "batch").drop("batch"),
            key_col,
            value_col,
            sketch_size,
        )
    )
    hot_keys = find_hot_keys(sketch, [key_col])
    ranked_df = with_running(
        sketch,
        "up_to",
        F.sum,
        col("weight"),
        per=[key_col],
        order=[value_col],
        hot=hot_keys,
    )
    totals = sketch.groupBy(key_col).agg(F.sum("weight").alias("n_values"))
    return (
        skew_join(ranked_df, totals, [key_col], hot=hot_keys)
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter(
            "100 * (up_to - weight) < pct * n_values AND pct * n_values <= 100 * up_to"
        )
        .select(key_col, "pct", "n_values", value_col)
    )


def _downsample_by_weight(
    weighted_df: DataFrame, key_col: str, value_col: str, sketch_size: int
) -> DataFrame:
    """Downsample each key within a partition to values at evenly spaced cumulative weights."""
    max_buffered_rows = _ROWS_PER_BATCH

    # Nested so that they are pickled by value and executors don't need this package installed.
    def downsample_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by(
            [(key_col, "ascending"), (value_col, "ascending")]
        )
        _, group_starts, group_sizes = np.unique(
            table[key_col].to_numpy(), return_index=True, return_counts=True
        )
        weights = table["weight"].to_numpy()
        cumsum = np.cumsum(weights)
        group_cumsum = cumsum - np.repeat((cumsum - weights)[group_starts], group_sizes)
        group_total = np.repeat(np.add.reduceat(weights, group_starts), group_sizes)
        keep_mask = (
            group_cumsum * sketch_size // group_total
            > (group_cumsum - weights) * sketch_size // group_total
        )
        merged_weights = pa.array(np.diff(cumsum[keep_mask], prepend=0))
        return (
            table.filter(keep_mask).set_column(2, "weight", merged_weights).to_batches()
        )

    def downsample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_buffered_rows:
                yield from downsample_batches(buffer)
                buffer = []
        if buffer:
            yield from downsample_batches(buffer)

    return weighted_df.mapInArrow(downsample_partition, weighted_df.schema)
