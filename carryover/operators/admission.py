"""Enforce the billing tables' unique key constraints on incoming rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from carryover.model import (
    ARRIVAL_ORDER_COLUMNS,
    FEEDS,
    TARGETS,
    Feed,
    Tables,
    TargetTable,
)
from carryover.operators.bloom import prefilter_by_keys
from carryover.operators.frames import min_per_key, union_all
from carryover.operators.records import (
    is_accepted,
    parse_chunks,
    clear_accepted_line_text,
)
from carryover.operators.running import with_row_number
from carryover.operators.skew import find_hot_keys, partitioned_distinct, skew_join
from carryover.runtime.scratch import cached, materialize
from carryover.runtime.threads import run_concurrently

ALREADY_LOADED = "already_loaded"
REPEATED_KEY = "repeated_key"


def folded_keys_table_name(target: TargetTable) -> str:
    """Return the name of the table of original keys of rows that a resource merge moved or deleted."""
    return f"folded_keys/{target.table}"


def pending_table_name(feed: Feed, target: TargetTable) -> str:
    """Return the name of the table that stages a feed's accepted rows until a per-shard load ends."""
    return f"pending/{feed.name}/{target.table}"


def get_reserved_keys(tables: Tables, target: TargetTable) -> DataFrame:
    """Return a billing table's current keys, its pre-merge keys and the keys of pending loads."""
    table_names = (
        target.table,
        folded_keys_table_name(target),
        *(pending_table_name(f, target) for f in FEEDS),
    )
    return union_all(
        tables[name].select(*target.key) for name in table_names if name in tables
    )


def flag_duplicate_keys(
    incoming: DataFrame,
    table: DataFrame,
    target: TargetTable,
    precedence: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
    *,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Set a reject `reason` on incoming rows that have a duplicate key and no reason yet.

    The reason is `already_loaded` if the key exists in the table, and `repeated_key` for all but
    the first row of a new key, ordered by `precedence`. Rows that differ in the `apart` columns are
    not duplicates of each other. No rows are added or dropped. `incoming` is scanned more than
    once, so it should be cheap to read.
    """
    key = target.key
    valid_df = incoming.filter(is_accepted())
    n_valid = valid_df.count()
    hot_keys = find_hot_keys(valid_df, key, n_valid)
    existing_keys = _get_candidate_keys(table, valid_df, key, n_valid)
    joined_df = skew_join(
        valid_df, existing_keys.withColumn("_taken", lit(True)), key, "left", hot_keys
    )
    ranked_df = with_row_number(
        joined_df, "_turn", per=[*key, *apart], order=precedence, hot=hot_keys
    )
    reason = when(col("_taken"), ALREADY_LOADED).when(col("_turn") > 1, REPEATED_KEY)
    flagged_df = ranked_df.withColumn("reason", reason).select(*incoming.columns)
    return flagged_df.unionByName(incoming.filter(~is_accepted()))


def validate_chunks(
    tables: Tables,
    lines: DataFrame,
    targets: Sequence[TargetTable] = TARGETS,
    *,
    apart: Sequence[str] = (),
) -> dict[TargetTable, DataFrame]:
    """Parse each table's chunk lines, flag duplicate keys and materialize the result for reuse."""

    def validate_target(target: TargetTable) -> DataFrame:
        with cached(parse_chunks(lines, target)) as parsed_df:
            flagged_df = flag_duplicate_keys(
                parsed_df, get_reserved_keys(tables, target), target, apart=apart
            )
            return materialize(clear_accepted_line_text(flagged_df))

    return run_concurrently(lines.sparkSession, validate_target, targets)


def admitted_only(
    sound: DataFrame,
    table: DataFrame,
    target: TargetTable,
    precedence: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
) -> DataFrame:
    """Return the rows that `flag_duplicate_keys` would accept; cheaper if rejects aren't needed."""
    other_cols = [
        name for name in sound.columns if name not in (*target.key, *precedence)
    ]
    deduplicated_df = min_per_key(sound, target.key, [*precedence, *other_cols])
    return deduplicated_df.join(
        partitioned_distinct(table.select(*target.key)), target.key, "anti"
    )


def without_taken_keys(
    incoming: DataFrame, table: DataFrame, target: TargetTable
) -> DataFrame:
    """Drop rows whose key is in the table. `incoming` must be unique by key and cheap to read."""
    existing_keys = _get_candidate_keys(table, incoming, target.key, incoming.count())
    return incoming.join(existing_keys, target.key, "anti")


def select_accepted_rows(
    validated_df: DataFrame, target: TargetTable, *extra_exprs: str
) -> DataFrame:
    """Project the accepted rows to the target table's schema, followed by `extra_exprs`."""
    accepted_df = validated_df.filter(is_accepted())
    return accepted_df.selectExpr(
        *target.fields, f"0L AS {target.zero_column}", *extra_exprs
    )


def _get_candidate_keys(
    table: DataFrame, incoming: DataFrame, key: Sequence[str], n_incoming: int
) -> DataFrame:
    """Return the distinct table keys that may occur in `incoming`, or all of them if it is large."""
    keys = table.select(*key)
    filtered_keys = prefilter_by_keys(keys, incoming, key, n_incoming)
    return (
        partitioned_distinct(keys)
        if filtered_keys is keys
        else filtered_keys.distinct()
    )
