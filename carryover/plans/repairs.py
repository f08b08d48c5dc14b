"""Jobs that each apply one repair to a whole billing table and publish the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, expr, isnull, lit

from carryover.model import HEADERS, SUB_BALANCES
from carryover.operators.corrections import (
    correct_balances,
    fold_header_resource,
    negate_counters,
    update,
)
from carryover.operators.lookups import get_balance_group_ids
from carryover.operators.running import with_row_number
from carryover.plans.ledger import record_merged_keys
from carryover.rules import DEFAULT_RULES, MigrationRules
from carryover.sources.warehouse import Warehouse

RENUMBERED_SUB_BALANCES = "renumbered/sub_balances"


def correct_sub_balances(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Normalize open-ended validity, tag subtypes and merge the retired resource in `sub_balances`.

    Applies to the whole table. Unlike a load, it also resets the subtype of previously merged rows.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    with warehouse.release("correct_sub_balances") as release:
        sub_balances = release[SUB_BALANCES.table]
        record_merged_keys(release, sub_balances, SUB_BALANCES, rules)
        release.replace(SUB_BALANCES.table, correct_balances(sub_balances, rules))
    return warehouse[SUB_BALANCES.table]


def fold_headers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Remap retired-resource headers to the surviving resource, or drop them if the group has it."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    with warehouse.release("fold_headers") as release:
        headers = release[HEADERS.table]
        record_merged_keys(release, headers, HEADERS, rules)
        release.replace(HEADERS.table, fold_header_resource(headers, rules))
    return warehouse[HEADERS.table]


def negate_counter_balances(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Negate positive usage-counter balances to match the billing system's sign convention."""
    warehouse = Warehouse(spark, data_dir, store_dir)
    negated = negate_counters(warehouse.read_whole(SUB_BALANCES.table), rules)
    return warehouse.rewrite(SUB_BALANCES.table, negated, "negate_counter_balances")


def renumber_sub_balances(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Renumber sub-balances from 1 to n within each group and resource, preserving their order.

    Rows with a null group or resource keep their number. Each row's previous number is returned as
    `old_rec_id`, and changed numbers are appended to the `renumbered/sub_balances` table.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    sort_columns = ("old_rec_id", "valid_from", "valid_to", "current_bal", "subtype")
    numbered = with_row_number(
        warehouse.read_whole(SUB_BALANCES.table).withColumnRenamed(
            "rec_id", "old_rec_id"
        ),
        "rec_id",
        per=["obj_id0", "rec_id2"],
        order=[asc_nulls_last(name) for name in sort_columns],
    )
    has_null_key = isnull("obj_id0") | isnull("rec_id2")
    renumbered = update(numbered, has_null_key, rec_id=col("old_rec_id"))
    with warehouse.release("renumber_sub_balances") as release:
        release.replace(SUB_BALANCES.table, renumbered)
        id_changes = (
            release.read_added(SUB_BALANCES.table, "old_rec_id bigint")
            .filter("NOT rec_id <=> old_rec_id")
            .select(
                *SUB_BALANCES.key, "old_rec_id", lit(release.number).alias("release")
            )
        )
        release.append(RENUMBERED_SUB_BALANCES, id_changes)
    return warehouse.read(SUB_BALANCES.table, "old_rec_id bigint")


def backfill_missing_headers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append a header for each existing group and resource that has sub-balances but no header.

    Returns the new headers with their sub-balance counts.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    missing_headers = (
        warehouse[SUB_BALANCES.table]
        .filter("rec_id2 IS NOT NULL")
        .groupBy("obj_id0", col("rec_id2").alias("rec_id"))
        .agg(expr("0L AS credit_profile"), count("*").alias("n_subs"))
        .join(
            warehouse[HEADERS.table].select(*HEADERS.key).distinct(),
            HEADERS.key,
            "anti",
        )
        .join(get_balance_group_ids(warehouse), "obj_id0")
    )
    with warehouse.release("backfill_missing_headers") as release:
        release.append(HEADERS.table, missing_headers)
    return warehouse.read_added(HEADERS.table, "n_subs bigint")
