"""Pre-flight data quality checks for the assumptions that the jobs make about their input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from carryover.model import FEEDS, RAW_EXTRACT, TARGETS, VALID_EXTRACT
from carryover.operators.frames import union_all
from carryover.rules import DEFAULT_RULES, MigrationRules
from carryover.sources.warehouse import Warehouse

# Unique key columns for the tables that have a unique key.
_UNIQUE_KEYS = {
    "file_lines": ("file_path", "line_no"),
    "balance_groups": ("poid_id0",),
    "credit_profiles": ("rec_id",),
}


def check_input_assumptions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rules: MigrationRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the input rows that violate the jobs' assumptions; there should be none.

    A duplicate group would fan out balances in joins, and a line with an unknown feed or kind would
    be silently skipped. Other data quality issues are expected and are covered by the other reports.
    """
    warehouse = Warehouse(spark, data_dir, store_dir)
    is_known_feed = col("feed").isin(*(feed.name for feed in FEEDS))
    is_known_shard = col("shard").isin(*rules.shards)
    file_kinds = (RAW_EXTRACT, VALID_EXTRACT, *(target.kind for target in TARGETS))
    staging_conditions = {
        "known_shard": is_known_shard,
        "has_staging_time": isnotnull("staged_at"),
    }
    row_conditions = {
        "file_lines": {
            "known_feed": is_known_feed,
            "known_kind": col("kind").isin(*file_kinds),
            "known_shard": is_known_shard,
            "has_text": isnotnull("line_text"),
        },
        **{feed.table: staging_conditions for feed in FEEDS},
        "balance_owners": {
            "known_kind": col("kind").isin(*(feed.owner_kind for feed in FEEDS))
        },
        "resource_map": {"known_feed": is_known_feed},
    }
    check_results = [
        *(
            (name, _check_row_conditions(warehouse[name], conditions))
            for name, conditions in row_conditions.items()
        ),
        *(
            (name, _check_unique_key(warehouse[name], key))
            for name, key in _UNIQUE_KEYS.items()
        ),
    ]
    return (
        union_all(
            result.withColumn("table_name", lit(name)) for name, result in check_results
        )
        .groupBy("table_name", "assumption")
        .agg(
            F.sum("count").alias("n_rows"),
            expr("sum(if(holds, 0, count)) AS n_offending"),
        )
    )


def _check_row_conditions(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    outcome_counts = df.groupBy(
        *(condition.alias(name) for name, condition in conditions.items())
    ).count()
    return outcome_counts.unpivot("count", None, "assumption", "holds")


def _check_unique_key(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    condition = " AND ".join(
        ["count = 1", *(f"{name} IS NOT NULL" for name in key_columns)]
    )
    key_counts = df.groupBy(*key_columns).count()
    return key_counts.selectExpr(
        "count", "'unique_key' AS assumption", f"{condition} AS holds"
    )
