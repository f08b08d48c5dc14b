"""A Bloom filter stored as a DataFrame, so that both building and probing it are distributed.

Each key sets two bits in each of the four 64-bit words of one block (a blocked Bloom filter, after
Putze, Sanders and Singler). Each block is a row: building is an aggregation and probing is a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, lit, pmod, xxhash64

from carryover.runtime.settings import broadcast_rows

# Gives a false positive rate of about 0.3%.
BITS_PER_KEY = 14

_WORD_INDICES = range(4)
_BLOCK_BITS = 64 * len(_WORD_INDICES)


def required_block_count(n_keys: int) -> int:
    """Return the number of blocks that a filter needs for up to `n_keys` distinct keys."""
    return max(1, math.ceil(n_keys * BITS_PER_KEY / _BLOCK_BITS))


def build_bloom_filter(df: DataFrame, key: Sequence[str], n_blocks: int) -> DataFrame:
    """Build a Bloom filter over the key columns, with one row per non-empty block."""
    word_aggs = (bit_or(f"bits{i}").alias(f"word{i}") for i in _WORD_INDICES)
    return _with_bit_masks(df, key, n_blocks).groupBy("block").agg(*word_aggs)


def probe_bloom_filter(
    df: DataFrame,
    key: Sequence[str],
    bloom_filter: DataFrame,
    n_blocks: int,
    output_col: str,
) -> DataFrame:
    """Add a column that is true for every key in the filter, with occasional false positives."""
    match_expr = " AND ".join(f"(word{i} & bits{i}) <=> bits{i}" for i in _WORD_INDICES)
    joined_df = _with_bit_masks(df, key, n_blocks).join(bloom_filter, "block", "left")
    return joined_df.selectExpr(*df.columns, f"{match_expr} AS {output_col}")


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, key: Sequence[str], n_keys: int
) -> DataFrame:
    """Drop nearly all rows of `table` whose key is not in `keys_df`, during the table scan.

    This avoids shuffling a huge table to join it with a small delivery. If a filter for `n_keys`
    keys would be too large to broadcast, the table is returned unchanged.
    """
    n_blocks = required_block_count(n_keys)
    if n_blocks > broadcast_rows(table.sparkSession):
        return table
    bloom_filter = broadcast(build_bloom_filter(keys_df, key, n_blocks))
    return (
        probe_bloom_filter(table, key, bloom_filter, n_blocks, "_wanted")
        .filter("_wanted")
        .drop("_wanted")
    )


def _with_bit_masks(df: DataFrame, key: Sequence[str], n_blocks: int) -> DataFrame:
    def bit_expr(hash_index: int) -> str:
        return f"shiftleft(1L, int(shiftright(draws, {6 * hash_index}) & 63))"

    hashed_df = df.withColumns(
        {
            "block": pmod(xxhash64(*key), lit(n_blocks)),
            "draws": xxhash64(*key, lit("draws")),
        }
    )
    return hashed_df.selectExpr(
        "*",
        *(
            f"{bit_expr(2 * i)} | {bit_expr(2 * i + 1)} AS bits{i}"
            for i in _WORD_INDICES
        ),
    )
