"""Tests that skew-aware operators match standard Spark results and spread hot keys across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_first,
    row_number,
    rpad,
    sort_array,
    spark_partition_id,
)

from carryover.operators.bloom import prefilter_by_keys
from carryover.operators.components import connected_components
from carryover.operators.running import with_row_number, with_running
from carryover.operators.skew import broadcast_if_small, find_hot_keys, skew_join
from carryover.runtime.settings import BROADCAST_ROWS, HOT_KEY_ROWS, overridden
from tests.support import to_multiset, get_query_plan

N_ROWS = 6_000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with overridden(
        spark,
        {
            HOT_KEY_ROWS: 200,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 16,
        },
    ):
        yield


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third are exact duplicates with key 7, and a third have a null key."""
    return spark.range(0, N_ROWS, 1, 16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key",
        "if(id % 3 = 0, 5, nullif(hash(id) % 50, 0)) AS value",
    )


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_hot_keys_include_null(rows):
    assert to_multiset(
        rows.filter(find_hot_keys(rows, ["key"]).matches).select("key").distinct()
    ) == to_multiset([(7,), (None,)])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_standard_join(spark, rows, how):
    lookup_df = spark.range(400).selectExpr("nullif(id % 300, 1) AS key", "id AS found")
    assert to_multiset(skew_join(rows, lookup_df, ["key"], how)) == to_multiset(
        rows.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, rows):
    lookup_df = (
        spark.range(400).groupBy(col("id").alias("key")).agg(F.max("id").alias("found"))
    )
    joined_df = skew_join(rows, lookup_df, ["key"], "left").filter("NOT found <=> -1")
    assert max_partition_rows(joined_df) < N_ROWS / 10


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_salts_lookup_too_large_to_broadcast(spark, rows, how):
    lookup_df = spark.range(0, 12, 1, 4).selectExpr(
        "if(id < 8, 7, id) AS key", "id AS found"
    )
    with overridden(spark, {BROADCAST_ROWS: 3, "spark.sql.shuffle.partitions": 100}):
        joined_df = skew_join(rows, lookup_df, ["key"], how)
        assert "Broadcast" not in get_query_plan(joined_df)
        assert to_multiset(joined_df) == to_multiset(rows.join(lookup_df, "key", how))
        assert max_partition_rows(joined_df) < joined_df.count() / 4


def test_skew_join_rejects_mismatched_join_key_types(spark, rows):
    with pytest.raises(TypeError):
        skew_join(rows, spark.range(9).selectExpr("int(id) AS key"), ["key"])


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
@pytest.mark.parametrize("before", [False, True])
def test_running_aggregates_match_standard_window(rows, aggregate, before):
    order = [desc_nulls_first("value")]
    window = Window.partitionBy("key").orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    running_df = with_running(
        rows, "x", aggregate, rows.value, per=["key"], order=order, before=before
    )
    assert to_multiset(running_df) == to_multiset(
        rows.withColumn("x", aggregate("value").over(window))
    )


def test_row_numbering_distributes_duplicate_rows_across_partitions(rows):
    numbered_df = with_row_number(rows, "n", per=["key"], order=["value"])
    expected_row_number = row_number().over(Window.partitionBy("key").orderBy("value"))
    assert to_multiset(numbered_df) == to_multiset(
        rows.withColumn("n", expected_row_number)
    )
    assert max_partition_rows(numbered_df.filter("n > 0")) < N_ROWS / 5


def test_only_small_dataframes_are_broadcast(spark, rows):
    def join_to_lookup(n_rows):
        return rows.join(broadcast_if_small(spark.range(n_rows).toDF("key")), "key")

    with overridden(spark, {BROADCAST_ROWS: 100}):
        assert "BroadcastHashJoin" in get_query_plan(join_to_lookup(100))
        assert "BroadcastHashJoin" not in get_query_plan(join_to_lookup(101))
        assert join_to_lookup(500).count() == rows.dropna(subset="key").count()


def test_few_wide_rows_are_neither_broadcast_nor_collected(spark, monkeypatch):
    wide_df = spark.range(0, 50, 1, 1).select(
        "id", rpad(col("id"), 1 << 20, "x").alias("text")
    )
    collected_bytes = []
    original_to_arrow = type(wide_df).toArrow

    def spy_to_arrow(df):
        collected_bytes.append((table := original_to_arrow(df)).nbytes)
        return table

    monkeypatch.setattr(type(wide_df), "toArrow", spy_to_arrow)
    assert broadcast_if_small(wide_df) is wide_df
    assert 0 < sum(collected_bytes) < 10_000


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 25)
    filtered_df = prefilter_by_keys(df, keys_df, ["id"], 2_000)
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() < 2_000 + 0.005 * 50_000
    with overridden(spark, {BROADCAST_ROWS: 100}):
        assert prefilter_by_keys(df, keys_df, ["id"], 2_000) is df


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *((i, i + 1) for i in range(-300, 300)),
        *((1_000, i) for i in range(1_001, 1_300)),
        *(
            (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400))
            for _ in range(220)
        ),
        (2**63 - 1, -(2**63)),
    ]
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    labels_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), 200
    )
    components_df = (
        labels_df.groupBy("label").agg(sort_array(collect_list("node"))).drop("label")
    )
    assert to_multiset(components_df) == to_multiset(
        {(tuple(sorted(nodes)),) for nodes in expected.values()}
    )
