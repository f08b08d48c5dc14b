"""Skew-resistant joins for data in which a few keys account for a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
and nothing downstream relies on the join's partitioning. A join to an aggregate fails the first
condition and a join followed by a window fails the second, so these detect their hot keys and
process them separately. The choice of hot keys affects only work distribution, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from carryover.runtime.settings import (
    SHUFFLE_PARTITIONS,
    broadcast_rows,
    hot_key_rows,
    task_rows,
)

_BROADCAST_THRESHOLD_BYTES = 32 << 20
# Expected number of sampled rows for a key that is right at the hot-key threshold.
_MIN_HOT_KEY_SAMPLES = 50


@dataclass(frozen=True)
class HotKeys:
    """Key values that have too many rows for a single task.

    Keys are identified by hash, which handles null and composite keys uniformly.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...]

    @property
    def matches(self) -> Column:
        """Whether a row has a hot key. Never null."""
        return xxhash64(*self.columns).isin(*self.hashes)

    def split(
        self,
        df: DataFrame,
        transform_regular: Callable[[DataFrame], DataFrame],
        transform_hot: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `transform_hot` to hot-key rows and `transform_regular` to the rest, then union."""
        if not self.hashes:
            return transform_regular(df)
        is_hot = self.matches
        return transform_regular(df.filter(~is_hot)).unionByName(
            transform_hot(df.filter(is_hot))
        )


# For inputs that are known to be small, such as configuration tables.
NO_HOT_KEYS = HotKeys((), ())


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], n_rows: int | None = None
) -> HotKeys:
    """Estimate the hot keys from a sample. Runs one job, unless `n_rows` is too low for any.

    A key is hot if its row count exceeds both `hot_key_rows` and the average shuffle partition
    size, so there are fewer hot keys than partitions.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    row_threshold = hot_key_rows(spark)
    if n_rows is not None and n_rows <= row_threshold:
        return NO_HOT_KEYS
    fraction = min(1.0, _MIN_HOT_KEY_SAMPLES / row_threshold)
    sample_counts = dict(
        df.select(*columns)
        .sample(fraction=fraction, seed=0)
        .rollup(xxhash64(*columns))
        .count()
        .orderBy(desc("count"))
        .take(n_partitions + 1)
    )
    sample_threshold = max(
        row_threshold * fraction, sample_counts.pop(None, 0) / n_partitions
    )
    return HotKeys(
        tuple(columns),
        tuple(
            key_hash
            for key_hash, count in sample_counts.items()
            if count > sample_threshold
        ),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a DataFrame for broadcast if it is small enough; otherwise return it unchanged.

    The size check collects at most `broadcast_rows` + 1 rows, omitting their values if they exceed
    the byte limit. If everything fits, the result is built from the collected rows, so the input is
    computed only once no matter how many actions use it.
    """
    return _try_broadcast(df) or df


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join without shuffling a hot key of `df` to a single task.

    Hot-key rows stay in their input partitions and the matching lookup rows are broadcast. If those
    are too large to broadcast, the hot keys use a salted join instead. Pass `hot` if the hot keys
    are already known for some or all of the join columns.
    """
    on = list(on)
    for column in on:
        if df.schema[column].dataType != lookup_df.schema[column].dataType:
            raise TypeError(f"{column} must have one type on both sides, to hash alike")
    hot = hot or find_hot_keys(df, on)

    def join_hot_keys(hot_df: DataFrame) -> DataFrame:
        hot_lookup_df = lookup_df.filter(hot.matches)
        if how in ("semi", "anti"):
            hot_lookup_df = hot_lookup_df.select(*on).distinct()
        if (broadcast_df := _try_broadcast(hot_lookup_df)) is not None:
            return hot_df.join(broadcast_df, on, how)
        return _salted_join(hot_df, hot_lookup_df, on, how)

    return hot.split(
        df, lambda regular_df: regular_df.join(lookup_df, on, how), join_hot_keys
    )


def partitioned_distinct(df: DataFrame) -> DataFrame:
    """Deduplicate in partitions of up to about `task_rows`, which a join on all columns can reuse.

    AQE sizes partitions by compressed bytes, and keys compress so well that one task would hash and
    sort millions of them. The partition count is derived from the row count instead, so `df` should
    be cheap to read. Only hot keys are deduplicated before the shuffle.
    """
    spark, n_rows = df.sparkSession, df.count()
    min_partitions = math.ceil(n_rows / task_rows(spark))
    if min_partitions <= 1:
        return df.distinct()
    hot_keys = find_hot_keys(df, df.columns, n_rows)
    reduced_df = hot_keys.split(
        df, lambda regular_df: regular_df, lambda hot_df: hot_df.distinct()
    )
    # The other side of the join may be larger, so never go below the configured partition count.
    n_partitions = max(min_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    return reduced_df.repartition(n_partitions, *df.columns).distinct()


def _try_broadcast(df: DataFrame) -> DataFrame | None:
    spark = df.sparkSession
    max_rows = broadcast_rows(spark)
    limited_df = df.limit(max_rows + 1).select(struct("*").alias("row"))
    # Measure the rows in the task that applies the limit, and collect nulls if they are too large.
    row_bytes = octet_length(col("row").cast("string"))
    within_limit = (
        F.sum(row_bytes).over(Window.partitionBy(spark_partition_id()))
        <= _BROADCAST_THRESHOLD_BYTES
    )
    capped_df = limited_df.select(when(within_limit, col("row")).alias("row"))
    collected = capped_df.select(when(isnotnull("row"), True), "row.*").toArrow()
    if (
        collected.num_rows > max_rows
        or collected.column(0).null_count
        or collected.nbytes > _BROADCAST_THRESHOLD_BYTES
    ):
        return None
    return broadcast(spark.createDataFrame(collected.remove_column(0), df.schema))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join on a 2D salt grid, salting each side on one axis and replicating it along the other.

    The lookup side is salted only for inner joins, as other join types need all of a row's matches
    in one task. The salt comes from the source partition ID, which distributes even identical rows.
    """
    n_salts = math.isqrt(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))) + 1
    salt = spark_partition_id() % n_salts
    all_salts = explode(lit(list(range(n_salts))))
    df = df.withColumn("_row", salt)
    lookup_df = lookup_df.withColumn("_row", all_salts)
    salt_cols = ["_row"]
    if how == "inner":
        df = df.withColumn("_column", all_salts)
        lookup_df = lookup_df.withColumn("_column", salt)
        salt_cols.append("_column")
    return df.join(lookup_df, [*on, *salt_cols], how).drop(*salt_cols)
