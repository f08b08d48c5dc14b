"""Control totals that reconcile legacy amounts with the amounts loaded into billing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from carryover.functions.amounts import effective_amount, difference, has_type_in, total
from carryover.model import BALANCE, SUB_BALANCES
from carryover.operators.admission import admitted_only
from carryover.operators.conversion import clash_precedence, convert, with_balance
from carryover.operators.corrections import fold_resource
from carryover.operators.extracts import Extracts, scale_amounts, to_staged_records
from carryover.operators.frames import filter_by_feed
from carryover.operators.lookups import get_crosswalk
from carryover.operators.records import get_valid_chunk_records
from carryover.operators.skew import broadcast_if_small
from carryover.rules import DEFAULT_RULES, MONEY_TYPES, MigrationRules
from carryover.runtime.scratch import materialize
from carryover.sources.warehouse import Warehouse


def conversion_control_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Sum the staged balances per resource before and after rounding.

    Each resource has one row per shard, plus a rollup row with a null shard.
    """
    tables = Warehouse(spark, data_dir, store_dir)
    mappings = broadcast_if_small(
        get_crosswalk(tables, BALANCE).filter("brm_id IS NOT NULL")
    )
    mapped = scale_amounts(tables[BALANCE.table], rules.scaled_types).join(
        mappings, BALANCE.code
    )
    shard_totals = (
        with_balance(mapped, BALANCE)
        .groupBy(col("brm_id").alias("resource_id"), "shard")
        .agg(
            count("*").alias("n_records"),
            count_if(isnull("current_bal")).alias("n_valueless"),
            total("exact_bal").alias("exact_total"),
            total("current_bal").alias("rounded_total"),
        )
    )
    metric_cols = shard_totals.columns[2:]
    return (
        shard_totals.groupingSets(
            [["resource_id", "shard"], ["resource_id"]], "resource_id", "shard"
        )
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .withColumn(
            "rounding_change", difference(col("rounded_total"), col("exact_total"))
        )
    )


def reconcile_source_to_target(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each legacy account's extracted monetary balances with what a migration would load.

    `verdict` is `short` or `multiplied` if the row counts differ. Otherwise it is `differs` or
    `equal`, depending on the totals.
    """
    tables = Warehouse(spark, data_dir, store_dir)
    records = Extracts.find(tables["file_lines"]).records(BALANCE, rules)
    staged = materialize(
        to_staged_records(records, BALANCE, rules)
        .filter("accountkey IS NOT NULL")
        .withColumn("is_money", has_type_in(MONEY_TYPES))
    )
    converted = convert(staged, tables, BALANCE, keep=["is_money"]).drop(
        "valid_from", "valid_to"
    )
    loaded = admitted_only(
        converted, tables[SUB_BALANCES.table], SUB_BALANCES, clash_precedence(BALANCE)
    )
    combined = loaded.selectExpr(
        "accountkey", "is_money", "true AS is_loaded", "current_bal"
    ).union(
        staged.select("accountkey", "is_money", lit(False), -effective_amount(BALANCE))
    )
    is_loaded = col("is_loaded")
    amount = col("current_bal")
    return (
        combined.filter("is_money")
        .groupBy("accountkey")
        .agg(
            count_if(~is_loaded).alias("n_records"),
            total(when(~is_loaded, amount)).alias("legacy_total"),
            count_if(is_loaded).alias("n_loaded"),
            total(when(is_loaded, amount)).alias("loaded_total"),
        )
        .withColumn("difference", difference(col("loaded_total"), col("legacy_total")))
        .selectExpr(
            "*",
            """CASE WHEN n_loaded < n_records THEN 'short'
                    WHEN n_loaded > n_records THEN 'multiplied'
                    WHEN difference != 0 THEN 'differs'
                    ELSE 'equal' END AS verdict""",
        )
    )


def load_roll_forward(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Build a per-resource roll-forward of row counts and totals: opening + loaded + moved = closing.

    Closing values come from applying the resource merge to the existing and loaded rows, not from
    summing the other columns.
    """
    tables = Warehouse(spark, data_dir, store_dir)
    opening = tables[SUB_BALANCES.table]
    incoming = get_valid_chunk_records(
        filter_by_feed(tables["file_lines"], BALANCE), SUB_BALANCES
    )
    loaded = admitted_only(
        incoming.drop("valid_from", "valid_to"), opening, SUB_BALANCES
    )

    def tag_origin(df: DataFrame, origin: str) -> DataFrame:
        return df.selectExpr(
            f"'{origin}' AS origin",
            "rec_id2 AS before",
            "rec_id",
            "rec_id2",
            "current_bal",
        )

    movements = (
        fold_resource(
            tag_origin(opening, "opening").union(tag_origin(loaded, "loaded")), rules
        )
        .groupBy("origin", "before", col("rec_id2").alias("after"))
        .agg(count("*").alias("n"), total("current_bal").alias("amount"))
    )
    # When the resource is unchanged, the two `moved` entries net to zero.
    entries = movements.selectExpr("""stack(4, origin, before, n, amount,
                    'moved', before, -n, -amount,
                    'moved', after, n, amount,
                    'closing', after, n, amount) AS (figure, resource_id, n, amount)""")

    def build_aggs(category: str) -> list[Column]:
        in_category = col("figure") == category
        return [
            F.sum(when(in_category, col("n")).otherwise(0)).alias(f"{category}_rows"),
            total(when(in_category, col("amount"))).alias(f"{category}_total"),
        ]

    return entries.groupBy("resource_id").agg(
        *build_aggs("opening"),
        *build_aggs("loaded"),
        *build_aggs("moved"),
        *build_aggs("closing"),
    )
