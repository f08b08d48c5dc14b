"""Tests that key checks of a large batch against a large table stay correct when split into small tasks."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from carryover.model import SUB_BALANCES
from carryover.operators.admission import (
    flag_duplicate_keys,
    admitted_only,
    without_taken_keys,
)
from carryover.operators.records import is_accepted
from carryover.operators.skew import partitioned_distinct
from carryover.runtime.settings import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    TASK_ROWS,
    overridden,
)
from tests.support import to_multiset
from tests.test_against_sql import LARGE_SCALE_SETTINGS, assert_agrees

ROWS_PER_TASK = 250


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with overridden(
        spark,
        {
            TASK_ROWS: ROWS_PER_TASK,
            BROADCAST_ROWS: 10,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


def keys(spark, start, stop):
    return spark.range(start, stop).selectExpr(
        "id obj_id0", "id % 5 rec_id2", "id % 3 rec_id"
    )


def admitted(incoming, table, target):
    unvalidated_df = incoming.withColumn("reason", lit(None).cast("string"))
    return flag_duplicate_keys(unvalidated_df, table, target).filter(is_accepted())


@pytest.mark.parametrize("n_rows", [3_000, 9_000])
@pytest.mark.parametrize("check", [without_taken_keys, admitted_only, admitted])
def test_partition_count_scales_with_table_size(spark, check, n_rows):
    incoming = keys(spark, n_rows - 1_000, n_rows + 1_000).selectExpr(
        "*", "1 AS shard", "'chunk' AS file_path", "obj_id0 AS line_no"
    )
    accepted_df = check(incoming, keys(spark, 0, n_rows), SUB_BALANCES)
    rows = accepted_df.select(*SUB_BALANCES.key, spark_partition_id()).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        keys(spark, n_rows, n_rows + 1_000)
    )
    assert len({row[-1] for row in rows}) == n_rows / ROWS_PER_TASK


def test_partitioned_distinct_matches_distinct_with_hot_duplicate_and_null_keys(spark):
    df = spark.range(6_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS a",
        "if(id % 3 = 0, 5, nullif(id % 2, 0)) AS b",
    )
    with overridden(spark, {HOT_KEY_ROWS: 200}):
        assert to_multiset(partitioned_distinct(df)) == to_multiset(df.distinct())


def test_upsert_with_full_key_check_matches_reference_sql(spark, awkward_dir):
    with overridden(spark, LARGE_SCALE_SETTINGS | {BROADCAST_ROWS: 0, TASK_ROWS: 10}):
        assert_agrees(spark, awkward_dir, "upsert_sub_balances")
