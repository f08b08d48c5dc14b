"""Reports on delivered data: column profiles, volume checks and diffs between extracts."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sequence,
    to_date,
    when,
)

from carryover.functions.fields import strip_carriage_return
from carryover.model import BALANCE, RAW_EXTRACT, VALID_EXTRACT, Feed
from carryover.operators.bloom import prefilter_by_keys
from carryover.operators.extracts import Extracts
from carryover.operators.frames import (
    union_feeds,
    filter_by_shards,
    filter_by_feed,
    union_all,
)
from carryover.runtime.scratch import materialize
from carryover.sources.warehouse import Warehouse

_DAYS_PER_WEEK = 7
# A day is a spike if its record count exceeds this multiple of the prior week's daily mean.
_SPIKE_FACTOR = 3
# Columns compared for change detection. Timestamps and the shard are excluded.
_VERSION_COLUMNS = (
    "acctbalanceid",
    "accountkey",
    "acctbalancetype",
    "amount0",
    "amount1",
    "interflagset",
)


def profile_feed_columns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the exact null count, distinct count and top-value frequency of every staged column.

    Columns of the same type share one scan and one shuffle of their distinct values.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)

    def profile_feed(feed: Feed) -> DataFrame:
        df = warehouse[feed.table]
        columns_by_type = defaultdict(list)
        for name, sql_type in df.dtypes:
            columns_by_type[sql_type].append(name)
        frequencies = (
            df.unpivot([], column_names, "column_name", "value")
            .groupBy("column_name", "value")
            .count()
            .selectExpr("column_name", "value IS NULL AS is_null", "count")
            for column_names in columns_by_type.values()
        )
        # Add a zero-count row per column so that an empty table's columns are still listed.
        zero_counts = spark.tvf.explode(lit(df.columns)).selectExpr("col", "true", "0")
        return (
            union_all(frequencies)
            .union(zero_counts)
            .groupBy("column_name")
            .agg(
                F.sum("count").alias("n_rows"),
                expr("sum(if(is_null, count, 0)) AS n_null"),
                expr("count_if(NOT is_null) AS n_distinct"),
                expr("max(if(is_null, 0, count)) AS top_count"),
            )
        )

    return union_feeds(profile_feed)


def delivery_volume_check(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify each shard's daily volume over its feed's date range as `missing`, `spike` or `ok`.

    Date gaps are filled in a single scan: each day with records is exploded to cover the empty days
    up to the next one, and a shard's first day also covers the days before it.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    daily_counts = union_feeds(
        lambda feed: warehouse[feed.table]
        .groupBy("shard", to_date("staged_at").alias("day"))
        .agg(count("*").alias("n"))
    )
    feed_window = Window.partitionBy("feed")
    shard_window = Window.partitionBy("feed", "shard")
    first_day = F.min("day").over(feed_window)
    day = col("day")
    range_start = when(
        row_number().over(shard_window.orderBy(day)) == 1, first_day
    ).otherwise(day)
    range_end = coalesce(
        lead(day).over(shard_window.orderBy(day)) - 1, F.max(day).over(feed_window)
    )
    calendar = (
        daily_counts.withColumns(
            {"first_day": first_day, "since": range_start, "until": range_end}
        )
        .withColumn("staged_day", explode(sequence("since", "until")))
        .withColumn("n_records", expr("if(staged_day = day, n, 0)"))
    )

    prior_week_total = F.sum("n_records").over(
        shard_window.orderBy("staged_day").rowsBetween(-_DAYS_PER_WEEK, -1)
    )
    verdict_expr = f"""
        CASE WHEN n_records = 0 THEN 'missing'
             WHEN datediff(staged_day, first_day) >= {_DAYS_PER_WEEK}
                  AND {_DAYS_PER_WEEK} * n_records > {_SPIKE_FACTOR} * prior_week_records THEN 'spike'
             ELSE 'ok' END AS verdict"""
    return calendar.withColumn(
        "prior_week_records", coalesce(prior_week_total, lit(0))
    ).selectExpr(
        "feed", "shard", "staged_day", "n_records", "prior_week_records", verdict_expr
    )


def diff_extract_copies(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the lines whose occurrence count differs between a shard's raw and valid extracts."""
    extracts = Extracts.find(Warehouse(spark, data_dir, store_dir)["file_lines"])

    def get_comparable_lines(feed: Feed) -> DataFrame:
        raw_shards, valid_shards = (
            extracts.shards(feed, kind) for kind in (RAW_EXTRACT, VALID_EXTRACT)
        )
        lines = filter_by_shards(
            filter_by_feed(extracts.lines, feed),
            sorted(set(raw_shards) & set(valid_shards)),
        )
        return lines.filter("line_no > 1").drop("feed")

    return (
        union_feeds(get_comparable_lines)
        .groupBy("feed", "shard", strip_carriage_return("line_text").alias("content"))
        .agg(
            count_if(col("kind") == RAW_EXTRACT).alias("n_raw"),
            count_if(col("kind") == VALID_EXTRACT).alias("n_valid"),
        )
        .filter("n_raw != n_valid")
    )


def extract_delta(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify each balance in the current extracts as `new`, `changed` or `unchanged`.

    A balance is unchanged if all its extracted versions were also in its latest staged delivery.
    Uses a union and aggregation instead of a join, so nulls compare equal and there is no join skew.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    extracted = materialize(
        Extracts.find(warehouse["file_lines"])
        .records(BALANCE)
        .select(*_VERSION_COLUMNS)
    )
    staged = prefilter_by_keys(
        warehouse[BALANCE.table], extracted, ["acctbalanceid"], extracted.count()
    )
    combined = extracted.selectExpr(
        *_VERSION_COLUMNS, "NULL AS staged_at", "1 AS n"
    ).union(staged.selectExpr(*_VERSION_COLUMNS, "staged_at", "0 AS n"))
    return (
        combined.filter("acctbalanceid IS NOT NULL")
        .groupBy(*_VERSION_COLUMNS)
        .agg(F.sum("n").alias("n"), F.max("staged_at").alias("staged_at"))
        .groupBy("acctbalanceid")
        .agg(
            F.sum("n").alias("n_records"),
            F.max("staged_at").alias("last_staged_at"),
            expr("bool_and(n = 0 OR staged_at IS NOT NULL) AS all_seen"),
            expr("min(if(n > 0, staged_at, NULL)) AS least_recently_seen"),
        )
        .filter("n_records > 0")
        .selectExpr(
            "acctbalanceid",
            """CASE WHEN last_staged_at IS NULL THEN 'new'
                    WHEN all_seen AND least_recently_seen = last_staged_at THEN 'unchanged'
                    ELSE 'changed' END AS change""",
            "n_records",
            "last_staged_at",
        )
    )
