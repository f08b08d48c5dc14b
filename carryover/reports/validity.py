"""Sub-balance totals at cutover, per day, and per contiguous validity interval."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    nullif,
    sequence,
    when,
)

from carryover.functions.amounts import difference, total
from carryover.functions.times import SECONDS_PER_DAY, expiry_time
from carryover.model import HEADERS, SUB_BALANCES
from carryover.operators.running import with_running
from carryover.operators.skew import broadcast_if_small, find_hot_keys
from carryover.rules import DEFAULT_RULES, MigrationRules
from carryover.sources.warehouse import Warehouse

_HEADER_KEY = ["obj_id0", "resource_id"]
_MAX_EPOCH = 2**63 - 1


def balances_at_cutover(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the live, expired and future balance totals per group and resource at cutover."""
    sub_balances = _get_keyed_sub_balances(
        Warehouse(spark, data_dir, store_dir)
    ).withColumn("state", _state(rules.cutover))
    state = col("state")
    finite_expiry = nullif(expiry_time(), lit(rules.endless_valid_to))
    return sub_balances.groupBy(*_HEADER_KEY).agg(
        count_if(state == "live").alias("n_live"),
        *(
            total(when(state == name, col("current_bal"))).alias(f"{name}_total")
            for name in ("live", "expired", "future")
        ),
        F.min(when(state == "live", finite_expiry)).alias("next_expiry"),
    )


def credit_limit_breaches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """List the live balances that are over their profile's limit or under its floor at cutover."""
    tables = Warehouse(spark, data_dir, store_dir)
    live_totals = (
        _get_keyed_sub_balances(tables)
        .filter(_state(rules.cutover) == "live")
        .groupBy(*_HEADER_KEY)
        .agg(F.sum("current_bal").alias("live_total"))
    )
    profiles = tables["credit_profiles"].selectExpr(
        "rec_id AS credit_profile", "credit_floor", "credit_limit"
    )
    headers = (
        tables[HEADERS.table].withColumnRenamed("rec_id", "resource_id").distinct()
    )
    is_over_limit = expr("live_total > credit_limit")
    threshold = when(is_over_limit, col("credit_limit")).otherwise(col("credit_floor"))
    return (
        live_totals.join(headers, _HEADER_KEY)
        .join(broadcast_if_small(profiles), "credit_profile")
        .filter(is_over_limit | expr("live_total < credit_floor"))
        .select(
            *_HEADER_KEY,
            "credit_profile",
            "live_total",
            when(is_over_limit, "over_limit").otherwise("under_floor").alias("breach"),
            F.abs(difference(col("live_total"), threshold)).alias("excess"),
        )
    )


def daily_outstanding_balance(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    year: int = 2024,
) -> DataFrame:
    """Count and sum each resource's sub-balances that are valid at the start of each day of a year.

    To avoid exploding sub-balances by day, each one contributes a positive delta on its first valid
    day and a negative delta after its last. A running sum over at most one year of daily deltas
    then gives the totals.
    """
    start_date = date(year, 1, 1)
    n_days = (date(year + 1, 1, 1) - start_date).days
    start_epoch = (start_date - date(1970, 1, 1)).days * SECONDS_PER_DAY
    end_epoch = start_epoch + n_days * SECONDS_PER_DAY

    def ceil_to_day_index(epoch_seconds: Column) -> Column:
        offset_seconds = (
            least(greatest(epoch_seconds, lit(start_epoch)), lit(end_epoch))
            - start_epoch
        )
        return ceil(offset_seconds / SECONDS_PER_DAY).cast("int")

    start_day = ceil_to_day_index(coalesce("valid_from", lit(start_epoch)))
    end_day = greatest(
        start_day, ceil_to_day_index(coalesce(expiry_time(), lit(end_epoch)))
    )
    deltas = (
        Warehouse(spark, data_dir, store_dir)[SUB_BALANCES.table]
        .filter("rec_id2 IS NOT NULL")
        .groupBy(
            col("rec_id2").alias("resource_id"),
            start_day.alias("up"),
            end_day.alias("down"),
        )
        .agg(count("*").alias("n"), total("current_bal").alias("amount"))
        .selectExpr(
            "resource_id",
            # A zero delta on day 0 makes every resource's series start on 1 January.
            "stack(3, 0, 0L, NULL, up, n, amount, down, -n, -amount) AS (day, n, amount)",
        )
        .filter(f"day < {n_days}")
        .groupBy("resource_id", "day")
        .agg(F.sum("n").alias("n"), total("amount").alias("amount"))
    )
    day_window = Window.partitionBy("resource_id").orderBy("day")
    running_totals = deltas.select(
        "resource_id",
        sequence("day", lead("day", 1, n_days).over(day_window) - 1).alias("days"),
        F.sum("n").over(day_window).alias("n_valid"),
        F.sum("amount").over(day_window).alias("total_bal"),
    )
    return (
        running_totals.withColumn("day", explode("days"))
        .withColumn("balance_day", date_add(lit(start_date), "day"))
        .select("resource_id", "balance_day", "n_valid", "total_bal")
    )


def merge_validity_spans(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge overlapping or adjacent validity intervals per group and resource (gaps and islands).

    A row starts a new span if all earlier rows end before it starts. `span_to` is 0 for an
    open-ended span.
    """
    intervals = (
        _get_keyed_sub_balances(Warehouse(spark, data_dir, store_dir))
        .select(*_HEADER_KEY, "valid_from", expiry_time().alias("ends"), "current_bal")
        .filter("valid_from IS NOT NULL AND (ends IS NULL OR ends > valid_from)")
    )
    running_agg = partial(
        with_running, per=_HEADER_KEY, hot=find_hot_keys(intervals, _HEADER_KEY)
    )
    interval_end = coalesce("ends", lit(_MAX_EPOCH))
    span_start = expr("if(reach >= valid_from, NULL, valid_from)")
    return (
        intervals.transform(
            running_agg, "reach", F.max, interval_end, order=["valid_from"], before=True
        )
        .transform(
            running_agg, "span_from", F.max, span_start, order=["valid_from", "reach"]
        )
        .groupBy(*_HEADER_KEY, "span_from")
        .agg(
            expr("if(count(ends) < count(*), 0, max(ends)) AS span_to"),
            count("*").alias("n_rows"),
            total("current_bal").alias("total_bal"),
        )
    )


def _get_keyed_sub_balances(tables: Warehouse) -> DataFrame:
    """Return the sub-balances with a non-null group id and `resource_id`."""
    sub_balances = tables[SUB_BALANCES.table].withColumnRenamed(
        "rec_id2", "resource_id"
    )
    return sub_balances.filter("obj_id0 IS NOT NULL AND resource_id IS NOT NULL")


def _state(as_of: int) -> Column:
    return (
        when(expiry_time() <= as_of, "expired")
        .when(col("valid_from") > as_of, "future")
        .otherwise("live")
    )
