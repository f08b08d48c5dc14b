"""Statistical models of amounts, for imputing missing values and detecting scaling errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    expr,
    lit,
    ln,
    log1p,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from carryover.functions.amounts import effective_amount
from carryover.model import ACCUMULATOR, BALANCE
from carryover.operators.skew import broadcast_if_small
from carryover.sources.warehouse import Warehouse


def impute_accumulator_amounts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Impute missing usage amounts from the previous cycle's amount.

    Fits a log-log least-squares regression per code. The estimate is null if the code has no
    fitted model or the previous amount is null or negative.
    """
    accumulators_df = Warehouse(spark, data_dir, store_dir)[ACCUMULATOR.table]
    x, y = log1p("preamount"), log1p("amount")
    coefficients_df = (
        accumulators_df.filter("amount >= 0 AND preamount >= 0")
        .groupBy("cumulateid")
        .agg(
            count("*").alias("n_training"),
            (F.min("preamount") < F.max("preamount")).alias("is_fitted"),
            regr_intercept(y, x).alias("intercept"),
            regr_slope(y, x).alias("slope"),
        )
    )
    estimate = expm1(col("intercept") + col("slope") * x)
    return (
        accumulators_df.filter("amount IS NULL")
        .join(broadcast_if_small(coefficients_df), "cumulateid", "left")
        .select(
            "subskey",
            "cumulateid",
            "applytime",
            "preamount",
            coalesce("n_training", lit(0)).alias("n_training"),
            when(expr("is_fitted AND preamount >= 0"), estimate).alias("estimate"),
        )
    )


def flag_amount_outliers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    deviations: float = 4.0,
    fewest_rows: int = 30,
) -> DataFrame:
    """Return balances that are outliers for their type, by z-score of the log absolute amount.

    A scaling error shifts the logarithm by a constant, regardless of the amount's magnitude.
    """
    balances_df = Warehouse(spark, data_dir, store_dir)[BALANCE.table]
    nonzero_df = balances_df.select(
        "acctbalanceid",
        "accountkey",
        "acctbalancetype",
        effective_amount(BALANCE).alias("amount"),
    ).filter("amount != 0")
    abs_amount = F.abs("amount")
    type_stats_df = (
        nonzero_df.groupBy("acctbalancetype")
        .agg(
            avg(ln(abs_amount)).alias("mean"),
            stddev_pop(ln(abs_amount)).alias("spread"),
            (
                (count("*") >= fewest_rows) & (F.min(abs_amount) < F.max(abs_amount))
            ).alias("is_fitted"),
        )
        .filter("is_fitted")
    )
    z_score = try_divide(ln(abs_amount) - col("mean"), "spread")
    return (
        nonzero_df.join(broadcast_if_small(type_stats_df), "acctbalancetype")
        .select(*nonzero_df.columns, z_score.alias("z_score"))
        .filter(F.abs("z_score") > deviations)
    )
