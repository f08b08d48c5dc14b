"""Approximate distinct counts, quantiles, heavy hitters and membership tests using sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    to_date,
)

from carryover.model import SUB_BALANCES, Feed
from carryover.operators.bloom import (
    required_block_count,
    build_bloom_filter,
    probe_bloom_filter,
)
from carryover.operators.frames import union_feeds
from carryover.operators.quantiles import approx_percentiles
from carryover.operators.records import get_valid_chunk_records
from carryover.sources.warehouse import Warehouse

OWNER_SKETCHES_TABLE = "summaries/owners"
LOADED_KEY_FILTER_TABLE = "summaries/loaded_keys"

PERCENTILES = (1, 25, 50, 75, 99)

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14
# Minimum share of a feed's records for a key to be a heavy hitter. Keys are reported from 75% of
# this threshold to allow for sketch error, which is under 0.04% of the feed with this many counters.
_HEAVY_HITTER_SHARE = 0.005
_MAX_TRACKED_KEYS = 10_000
# Number of input splits whose sketches are merged in a single task.
_SPLITS_PER_MERGE = 1_000


def approx_distinct_owners(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct account and subscriber counts per shard and overall (null shard).

    Stores a HyperLogLog sketch per feed, shard and staging day, then merges them for the estimates.
    Use `merge_owner_sketches` to do the same for any date range.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    sketches_df = union_feeds(
        lambda feed: warehouse[feed.table]
        .groupBy("shard", to_date("staged_at").alias("staged_day"))
        .agg(
            count("*").alias("n_records"),
            hll_sketch_agg(feed.owner_key, _HLL_BITS).alias("owners"),
        )
    )
    stored_df = warehouse.rewrite(
        OWNER_SKETCHES_TABLE, sketches_df, "approx_distinct_owners"
    )
    return merge_owner_sketches(stored_df)


def merge_owner_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge stored daily sketches into distinct owner estimates per (feed, shard) and per feed."""
    return sketches_df.groupingSets([["feed", "shard"], ["feed"]], "feed", "shard").agg(
        F.sum("n_records").alias("n_records"),
        hll_sketch_estimate(hll_union_agg("owners")).alias("approx_owners"),
    )


def approx_balance_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate five percentiles of sub-balance amounts per resource, within 0.1% rank error.

    Each percentile is an actual amount from the data, at full decimal precision.
    """
    sub_balances_df = Warehouse(spark, data_dir, store_dir)[SUB_BALANCES.table]
    amounts_df = sub_balances_df.selectExpr(
        "rec_id2 AS resource_id", "current_bal AS amount"
    ).dropna()
    return approx_percentiles(amounts_df, "resource_id", "amount", PERCENTILES)


def heavy_feed_owners(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find heavy hitters: accounts and subscribers with about 0.5% or more of their feed's records.

    Uses a frequent-items sketch, which takes one scan and avoids shuffling the keys. The per-split
    sketches are merged in a two-level aggregation.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    min_reported_share = 0.75 * _HEAVY_HITTER_SHARE
    top_k = int(2 / _HEAVY_HITTER_SHARE)

    def find_heavy_hitters(feed: Feed) -> DataFrame:
        accumulate_sql = (
            f"approx_top_k_accumulate({feed.owner_key}, {_MAX_TRACKED_KEYS}) AS sketch"
        )
        combine_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS})"
        return (
            warehouse[feed.table]
            .filter(isnotnull(feed.owner_key))
            .withColumn("batch", expr(f"spark_partition_id() div {_SPLITS_PER_MERGE}"))
            .groupBy("batch")
            .agg(count("*").alias("n"), expr(accumulate_sql))
            .groupBy(lit(feed.name))
            .agg(F.sum("n").alias("n"), expr(f"{combine_sql} AS sketch"))
            .selectExpr("n", f"approx_top_k_estimate(sketch, {top_k}) AS leaders")
            .selectExpr("n", "inline(leaders) AS (legacy_key, approx_records)")
            .filter(f"approx_records >= n * {min_reported_share}")
            .drop("n")
        )

    return union_feeds(find_heavy_hitters)


def screen_loaded_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flag incoming sub-balance keys that may already be loaded.

    Stores a Bloom filter of under two bytes per loaded row and checks keys against the filter only.
    There are no false negatives, and the false positive rate is about 0.3%.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    key_cols = SUB_BALANCES.key
    loaded_keys_df = warehouse[SUB_BALANCES.table].select(*key_cols)
    n_blocks = required_block_count(loaded_keys_df.count())
    with warehouse.release("screen_loaded_keys") as release:
        release.replace(
            LOADED_KEY_FILTER_TABLE,
            build_bloom_filter(loaded_keys_df.dropna(), key_cols, n_blocks),
        )
        release.mark(LOADED_KEY_FILTER_TABLE, n_blocks)

    incoming_keys_df = (
        get_valid_chunk_records(warehouse["file_lines"], SUB_BALANCES)
        .select(*key_cols)
        .distinct()
    )
    bloom_filter_df = warehouse[LOADED_KEY_FILTER_TABLE]
    return probe_bloom_filter(
        incoming_keys_df,
        key_cols,
        bloom_filter_df,
        warehouse.marks[LOADED_KEY_FILTER_TABLE],
        "maybe_loaded",
    )
