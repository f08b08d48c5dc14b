"""Small helpers for combining, filtering and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from carryover.model import FEEDS, Feed, TargetTable
from carryover.schemas import OTHER_COLUMNS


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def append_rows(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append rows to a table, filling missing columns with null."""
    return table.unionByName(new_rows, allowMissingColumns=True)


def select_with_extra_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns`, also keeping the table's undeclared columns (`OTHER_COLUMNS`) if present."""
    return df.select(*columns, *(name for name in df.columns if name == OTHER_COLUMNS))


def union_feeds(build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union one DataFrame per feed, adding a leading `feed` column that identifies the source."""
    return union_all(
        build_df(feed).select(lit(feed.name).alias("feed"), "*") for feed in FEEDS
    )


def filter_by_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows of one feed from a DataFrame that contains both."""
    return df.filter(col("feed") == feed.name)


def filter_by_targets(lines: DataFrame, targets: Iterable[TargetTable]) -> DataFrame:
    """Return the chunk lines for the given billing tables."""
    return lines.filter(col("kind").isin(*(target.kind for target in targets)))


def filter_by_shards(df: DataFrame, shards: Sequence[int] | None) -> DataFrame:
    """Return the rows of the given shards, or all rows if `shards` is None."""
    return df if shards is None else df.filter(col("shard").isin(*shards))


def max_per_key(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return `columns` of the maximum row per key, ordering by those columns with nulls lowest.

    Uses an aggregate, so partial aggregation reduces hot keys before the shuffle.
    """
    return _extreme_per_key(df, key, columns, F.max)


def min_per_key(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Like `max_per_key`, but return the minimum row per key."""
    return _extreme_per_key(df, key, columns, F.min)


def with_columns_computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Like `withColumns`, for expensive expressions that are later used in filters or joins.

    Catalyst would inline such an expression into every predicate that it pushes down. Predicates
    on a generator's output aren't pushed past it, so the values go through a single-row generator.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(*other_cols, inline(array(struct(*columns))))


def _extreme_per_key(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    return (
        df.groupBy(*key)
        .agg(agg_func(struct(*columns)).alias("row"))
        .select(*key, "row.*")
    )
