"""Reports that select accounts and sub-balances for manual audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, floor, lit, row_number

from carryover.functions.amounts import difference
from carryover.model import SUB_BALANCES
from carryover.operators.running import with_running
from carryover.sources.warehouse import Warehouse


def top_accounts_by_resource(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    places: int = 20,
) -> DataFrame:
    """Return the top `places` billing accounts per resource, ranked by absolute balance.

    Spark pushes the rank limit below the shuffle, so the final task for a resource receives only
    the top rows of each upstream partition.
    """
    tables = Warehouse(spark, data_dir, store_dir)
    account_groups = tables["balance_groups"].filter("account_obj_id0 IS NOT NULL")
    rank_window = Window.partitionBy("resource_id").orderBy(
        F.abs("total_bal").desc(), "account_obj_id0"
    )
    return (
        tables[SUB_BALANCES.table]
        .filter("rec_id2 IS NOT NULL AND current_bal IS NOT NULL")
        .groupBy(col("obj_id0").alias("poid_id0"), col("rec_id2").alias("resource_id"))
        .agg(F.sum("current_bal").alias("total_bal"))
        .join(account_groups, "poid_id0")
        .groupBy("resource_id", "account_obj_id0")
        .agg(F.sum("total_bal").alias("total_bal"), count("*").alias("n_groups"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("resource_id", "place", "account_obj_id0", "total_bal", "n_groups")
    )


def monetary_unit_sample(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    interval_digits: int = 4,
) -> DataFrame:
    """Draw a deterministic sample of sub-balances, weighted by absolute amount.

    Absolute amounts are accumulated per resource in key order. A row is selected when the running
    total crosses a multiple of `10 ** interval_digits`, and `n_hits` counts the multiples crossed.
    """
    nonzero_balances = (
        Warehouse(spark, data_dir, store_dir)[SUB_BALANCES.table]
        .filter("rec_id2 IS NOT NULL AND current_bal != 0")
        .selectExpr("rec_id2 AS resource_id", "obj_id0", "rec_id", "current_bal")
    )
    sort_cols = ["obj_id0", "rec_id", "current_bal"]
    abs_amount = F.abs("current_bal")
    running_total = col("running_total")
    with_totals = with_running(
        nonzero_balances,
        "running_total",
        F.sum,
        abs_amount,
        per=["resource_id"],
        order=sort_cols,
    )
    previous_total = difference(running_total, abs_amount)
    boundary_delta = floor(running_total, -interval_digits) - floor(
        previous_total, -interval_digits
    )
    n_hits = call_function("div", boundary_delta, lit(10**interval_digits))
    return with_totals.filter(boundary_delta > 0).select(
        "resource_id", running_total, *sort_cols, n_hits.alias("n_hits")
    )
