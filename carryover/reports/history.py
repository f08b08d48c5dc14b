"""History reports for legacy balances and accumulators across nightly deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, expr, struct

from carryover.model import ACCUMULATOR, BALANCE
from carryover.operators.cycles import get_dated_cycles
from carryover.operators.running import with_running
from carryover.operators.skew import find_hot_keys
from carryover.operators.versions import newest_records
from carryover.sources.warehouse import Warehouse


def latest_balance_versions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest staged record per legacy balance, breaking ties by the greatest values."""
    return newest_records(Warehouse(spark, data_dir, store_dir)[BALANCE.table], BALANCE)


def balance_version_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each legacy balance.

    Consecutive deliveries with equal amounts form one version, which is effective from its first
    delivery until the first delivery of the next version.
    """
    tables = Warehouse(spark, data_dir, store_dir)
    balances = tables[BALANCE.table].filter("acctbalanceid IS NOT NULL")
    key_cols = ["acctbalanceid"]
    running_agg = partial(
        with_running, per=key_cols, hot=find_hot_keys(balances, key_cols)
    )

    deliveries = balances.groupBy(*key_cols, "staged_at").agg(
        F.max(struct("amount0", "amount1")).alias("amounts")
    )
    delivery = struct("staged_at", "amounts")
    change_flag = expr("if(amounts <=> previous.amounts, 0L, 1L)")
    newest_first = [desc("version_no")]
    return (
        deliveries.transform(
            running_agg, "previous", F.max, delivery, order=["staged_at"], before=True
        )
        .transform(running_agg, "version_no", F.sum, change_flag, order=["staged_at"])
        .groupBy(*key_cols, "version_no", "amounts.amount0", "amounts.amount1")
        .agg(F.min("staged_at").alias("known_from"), count("*").alias("n_deliveries"))
        .transform(
            running_agg,
            "known_to",
            F.min,
            col("known_from"),
            order=newest_first,
            before=True,
        )
        .select(
            *key_cols,
            "version_no",
            "amount0",
            "amount1",
            "known_from",
            "known_to",
            "n_deliveries",
        )
    )


def accumulator_cycle_breaks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the usage cycles whose `preamount` differs from the previous cycle's amount.

    A cycle with multiple readings is deduplicated to the latest one, with ties broken by the
    highest amounts. That reading sorts first within its cycle, so a single running maximum both
    identifies it and finds the corresponding reading of the previous cycle.
    """
    readings = Warehouse(spark, data_dir, store_dir)[ACCUMULATOR.table]
    key_cols = ["subskey", "cumulateid"]
    ranking_cols = ["staged_at", "amount", "preamount"]
    with_previous = with_running(
        get_dated_cycles(readings).select(*key_cols, "valid_from", *ranking_cols),
        "previous",
        F.max,
        struct("valid_from", *ranking_cols),
        per=key_cols,
        order=["valid_from", *map(desc_nulls_last, ranking_cols)],
        before=True,
        hot=find_hot_keys(readings, key_cols),
    )
    mismatches = with_previous.filter(
        "previous.valid_from < valid_from AND previous.amount != preamount"
    )
    return mismatches.selectExpr(
        *key_cols,
        "valid_from",
        "previous.valid_from AS previous_from",
        "previous.amount AS previous_amount",
        "preamount",
    )
