"""Key constraint and referential integrity checks for the billing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from carryover.model import HEADERS, SUB_BALANCES, Tables
from carryover.operators.lookups import get_balance_group_ids
from carryover.operators.skew import broadcast_if_small
from carryover.sources.warehouse import Warehouse

_HEADER_KEY = ("obj_id0", "resource_id")

# Maps each violation type to a SQL expression for its row count per group and resource.
_VIOLATION_COUNT_EXPRS = {
    "null_header_key": "keyless_headers",
    "null_sub_key": "keyless_subs",
    "repeated_header": "if(headers > 1, headers, 0)",
    "repeated_sub": "repeated_subs",
    "sub_without_header": "if(headers = 0, subs, 0)",
    "header_without_sub": "if(subs = 0, headers, 0)",
    "unknown_group": "if(group_exists, 0, headers)",
    "unknown_profile": "if(headers > 0, unknown_profiles, 0)",
}


def check_target_integrity(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List primary and foreign key violations in headers and sub-balances, per group and resource.

    Rows with a null key column count only as null-key violations. Each table is scanned once.
    """
    tables = Warehouse(spark, data_dir, store_dir)
    counts = _header_counts(tables).unionByName(
        _sub_counts(tables), allowMissingColumns=True
    )
    count_cols = [name for name in counts.columns if name not in _HEADER_KEY]
    counts_by_key = (
        counts.groupBy(*_HEADER_KEY)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .join(
            get_balance_group_ids(tables).withColumn("group_exists", lit(True)),
            "obj_id0",
            "left",
        )
    )
    violation_cols = [
        F.expr(f"{expr} AS {name}") for name, expr in _VIOLATION_COUNT_EXPRS.items()
    ]
    violations = counts_by_key.unpivot(
        list(_HEADER_KEY), violation_cols, "problem", "n_rows"
    ).filter("n_rows > 0")
    return violations.select("problem", *_HEADER_KEY, "n_rows")


def _header_counts(tables: Tables) -> DataFrame:
    profiles = tables["credit_profiles"].selectExpr(
        "rec_id AS credit_profile", "true AS is_known"
    )
    return (
        tables[HEADERS.table]
        .join(broadcast_if_small(profiles), "credit_profile", "left")
        .withColumn("has_key", F.expr("obj_id0 IS NOT NULL AND rec_id IS NOT NULL"))
        .selectExpr(
            "obj_id0",
            "rec_id AS resource_id",
            "int(has_key) AS headers",
            "int(NOT has_key) AS keyless_headers",
            "int(credit_profile != 0 AND is_known IS NULL) AS unknown_profiles",
        )
    )


def _sub_counts(tables: Tables) -> DataFrame:
    return (
        tables[SUB_BALANCES.table]
        .groupBy(*SUB_BALANCES.key)
        .agg(count("*").alias("n"))
        .withColumn(
            "has_key",
            F.expr(" AND ".join(f"{c} IS NOT NULL" for c in SUB_BALANCES.key)),
        )
        .selectExpr(
            "obj_id0",
            "rec_id2 AS resource_id",
            "if(has_key, n, 0) AS subs",
            "if(has_key, 0, n) AS keyless_subs",
            "if(has_key AND n > 1, n, 0) AS repeated_subs",
        )
    )
