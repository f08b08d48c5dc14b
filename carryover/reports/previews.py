"""Dry-run reports that detect problems before a load or correction runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)

from carryover.functions.amounts import effective_amount, total
from carryover.functions.times import SECONDS_PER_DAY, has_unparseable_validity
from carryover.model import BALANCE, FEEDS, SUB_BALANCES, Feed
from carryover.operators.corrections import (
    correct_balances,
    fold_resource,
    negate_counters,
)
from carryover.operators.extracts import Extracts
from carryover.operators.frames import union_all
from carryover.operators.lookups import (
    get_feed_owners,
    get_balance_group_ids,
    get_owner_routes,
    get_usable_mappings,
)
from carryover.operators.skew import broadcast_if_small, skew_join
from carryover.rules import DEFAULT_RULES, MigrationRules
from carryover.schemas import MONEY
from carryover.sources.warehouse import Warehouse


def forecast_sequence_clashes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """List the groups and resources where the current extracts' sequence numbers can collide.

    Each combination of feed, shard and legacy key is a source whose sequence starts at 1, so a
    (group, resource) pair is at risk if it has multiple sources, or one source and existing rows.
    Records are aggregated to counts before they are joined to groups.
    """
    tables = Warehouse(spark, data_dir, store_dir)
    extracts = Extracts.find(tables["file_lines"])

    def count_sources(feed: Feed) -> DataFrame:
        # Aggregate before the join so that Spark can still split the join's skewed partitions.
        owner_counts = (
            get_feed_owners(tables, feed).groupBy(feed.owner_key, "obj_id0").count()
        )
        routes = owner_counts.join(get_balance_group_ids(tables), "obj_id0")
        count_exprs = ("1 AS sources", "n * count AS incoming", "0 AS existing")
        return (
            extracts.records(feed, rules)
            .join(broadcast_if_small(get_usable_mappings(tables, feed)), feed.code)
            .groupBy(feed.owner_key, "shard", "rec_id2")
            .agg(count("*").alias("n"))
            .join(routes, feed.owner_key)
            .selectExpr("obj_id0", "rec_id2", *count_exprs)
        )

    existing = tables[SUB_BALANCES.table].selectExpr(
        "obj_id0", "rec_id2", "0 AS sources", "0 AS incoming", "1 AS existing"
    )
    return (
        union_all([existing, *map(count_sources, FEEDS)])
        .filter("rec_id2 IS NOT NULL")
        .groupBy("obj_id0", col("rec_id2").alias("resource_id"))
        .agg(
            *(
                F.sum(name).alias(f"n_{name}")
                for name in ("sources", "incoming", "existing")
            )
        )
        .filter("n_sources > 1 OR (n_sources = 1 AND n_existing > 0)")
    )


def valueless_balances(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the staged balances that would be loaded with a null amount, by type and cause.

    The cause is `unknown_flag`, `missing_amount` or `missing_rounding` (in the mapping). Both raw
    amounts are totaled to show the impact. Records that the conversion drops are excluded.
    """
    tables = Warehouse(spark, data_dir, store_dir)
    lacks_rounding = expr("bool_or(rounding IS NULL) AS lacks_rounding")
    mapped_types = (
        get_usable_mappings(tables, BALANCE).groupBy(BALANCE.code).agg(lacks_rounding)
    )
    cause = (
        when(expr("interflagset IS NULL OR interflagset NOT IN (0, 1)"), "unknown_flag")
        .when(effective_amount(BALANCE).isNull(), "missing_amount")
        .when(col("lacks_rounding"), "missing_rounding")
    )
    null_balances = (
        tables[BALANCE.table]
        .join(broadcast_if_small(mapped_types), BALANCE.code)
        .filter(cause.isNotNull() & ~has_unparseable_validity())
    )
    routed_keys = get_owner_routes(tables, BALANCE).select(BALANCE.owner_key).distinct()
    return (
        skew_join(null_balances, routed_keys, [BALANCE.owner_key], "semi")
        .groupBy(BALANCE.code, cause.alias("cause"))
        .agg(
            count("*").alias("n_records"),
            total("amount0", 4).alias("total_amount0"),
            total("amount1", 4).alias("total_amount1"),
        )
    )


def missed_endless_expiries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """List far-future expiry dates that likely mean "never expires" but would not be corrected.

    The correction matches only the exact sentinel timestamp. This lists every other value from one
    day before the sentinel onward, which includes dates shifted by a time zone offset.
    """
    valid_to = col("valid_to")
    sentinel = rules.endless_valid_to
    return (
        Warehouse(spark, data_dir, store_dir)[SUB_BALANCES.table]
        .filter((valid_to >= sentinel - SECONDS_PER_DAY) & (valid_to != sentinel))
        .groupBy(col("rec_id2").alias("resource_id"), valid_to)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("obj_id0").alias("n_groups"),
            total("current_bal").alias("total_bal"),
        )
    )


def fold_collisions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """List the key collisions from merging the retired resource into the surviving resource."""
    sub_balances = Warehouse(spark, data_dir, store_dir)[SUB_BALANCES.table]
    candidates = (
        sub_balances.filter(
            col("rec_id2").isin(rules.retired_resource, rules.surviving_resource)
        )
        .filter("obj_id0 IS NOT NULL AND rec_id IS NOT NULL")
        .withColumn("moves", col("rec_id2") == rules.retired_resource)
    )
    is_moved = col("moves")
    return (
        fold_resource(candidates, rules)
        .groupBy("obj_id0", col("rec_id").alias("new_rec_id"))
        .agg(
            count_if(is_moved).alias("n_moving"),
            count_if(~is_moved).alias("n_staying"),
            total(when(is_moved, col("current_bal"))).alias("moving_total"),
        )
        .filter("n_moving > 0 AND n_staying > 0")
    )


def correction_change_log(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """List the old and new value of each sub-balance field the table-wide corrections would change.

    The report applies the actual corrections and diffs the result, so it cannot drift from them.
    """
    sub_balances = Warehouse(spark, data_dir, store_dir)[SUB_BALANCES.table]
    with_old_values = sub_balances.withColumn("old", struct(*sub_balances.columns))
    corrected = negate_counters(correct_balances(with_old_values, rules), rules)
    tracked_cols = ("valid_to", "subtype", "rec_id", "rec_id2", "current_bal")
    stack_args = ", ".join(
        f"'{c}', cast(old.{c} AS {MONEY}), cast({c} AS {MONEY})" for c in tracked_cols
    )
    return (
        corrected.filter(
            " OR ".join(f"old.{c} IS DISTINCT FROM {c}" for c in tracked_cols)
        )
        .selectExpr(
            "old.obj_id0",
            "old.rec_id",
            "old.rec_id2",
            f"stack({len(tracked_cols)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
