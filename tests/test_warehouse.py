"""Tests that warehouse releases are atomic and never overwrite existing data files."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from carryover.plans.housekeeping import list_folders, release_history, restore_release
from carryover.runtime.scratch import materialize, materialize_result
from carryover.runtime.threads import run_concurrently
from carryover.sources.manifest import ConcurrentReleaseError
from carryover.sources.warehouse import Warehouse
from tests.support import to_multiset, local_path, write_tables

HEADERS = [(1, 764, 0), (2, 765, 3)]


@pytest.fixture
def warehouse(spark, tmp_path, store_dir):
    return Warehouse(
        spark, write_tables(tmp_path / "data", balance_headers=HEADERS), store_dir
    )


def test_published_tables_shadow_inputs_without_modifying_them(spark, warehouse):
    warehouse.rewrite(
        "balance_headers", warehouse["balance_headers"].filter("obj_id0 = 1"), "trim"
    )
    assert to_multiset(warehouse.reopen()["balance_headers"]) == to_multiset(
        HEADERS[:1]
    )
    assert to_multiset(
        Warehouse(spark, warehouse.data_dir)["balance_headers"]
    ) == to_multiset(HEADERS)


def test_uncommitted_changes_are_visible_only_within_release(warehouse):
    with warehouse.release("grow") as release:
        release.revise(
            "balance_headers", release["balance_headers"].filter("obj_id0 = 2")
        )
        release.append("balance_headers", warehouse["balance_headers"])
        assert release["balance_headers"].count() == 3
        assert warehouse.reopen()["balance_headers"].count() == 2
    assert to_multiset(warehouse["balance_headers"]) == to_multiset(
        HEADERS + HEADERS[1:]
    )


def test_failed_write_aborts_entire_release(spark, warehouse):
    with pytest.raises(PySparkException), warehouse.release("doomed") as release:
        release.replace("balance_headers", warehouse["balance_headers"].limit(0))
        release.replace(
            "other", spark.range(3).filter(assert_true(col("id") < 2).isNull())
        )
        release.mark("progress", 1)
    reopened = warehouse.reopen()
    assert to_multiset(reopened["balance_headers"]) == to_multiset(HEADERS)
    assert "other" not in reopened and not reopened.marks


def test_replace_shards_clears_shards_with_no_new_rows(spark, warehouse):
    df = spark.range(6).selectExpr("int(id % 3 + 1) AS shard", "id")
    with warehouse.release("fill") as release:
        release.replace_shards("staged", df, None)
    with warehouse.release("refresh") as release:
        release.replace_shards("staged", df.filter("id = 0"), [1, 2])
    assert to_multiset(warehouse["staged"]) == to_multiset([(1, 0), (3, 2), (3, 5)])
    with warehouse.release("clear") as release:
        release.replace_shards("staged", df.limit(0), None)
    assert (
        warehouse["staged"].columns == ["shard", "id"] and warehouse["staged"].isEmpty()
    )


def test_second_concurrent_writer_fails(spark, warehouse):
    concurrent_writer = warehouse.reopen()
    warehouse.rewrite("numbers", spark.range(1), "first")
    with pytest.raises(ConcurrentReleaseError):
        concurrent_writer.rewrite("numbers", spark.range(2), "second")
    assert warehouse.reopen()["numbers"].count() == 1


def test_earlier_release_can_be_restored(spark, warehouse):
    job_args = (spark, warehouse.data_dir, warehouse.store_dir)
    warehouse.rewrite("numbers", spark.range(1), "first")
    warehouse.rewrite(
        "balance_headers", warehouse["balance_headers"].limit(0), "mistake"
    )
    restore_release(*job_args, release=1)

    assert to_multiset(warehouse.reopen()["balance_headers"]) == to_multiset(HEADERS)
    assert [tuple(row) for row in release_history(*job_args).collect()] == [
        (1, "first", ["numbers"]),
        (2, "mistake", ["balance_headers"]),
        (3, "restore release 1", ["balance_headers"]),
    ]
    folders = list_folders(*job_args).collect()
    assert {f.table_name: f.is_current for f in folders} == {
        "numbers": True,
        "balance_headers": False,
    }
    assert all(local_path(folder.path).is_dir() for folder in folders)


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    file_path, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert local_path(file_path).is_relative_to(local_path(checkpoint_dir))


def test_materialized_result_is_readable_after_scratch_cleanup(spark):
    scratch_dfs = {}

    def build_result():
        scratch_dfs.update(
            run_concurrently(spark, lambda n: materialize(spark.range(n)), [1, 2])
        )
        return scratch_dfs[1].union(scratch_dfs[2])

    assert materialize_result(spark, build_result).count() == 3
    assert not any(
        local_path(df.inputFiles()[0]).exists() for df in scratch_dfs.values()
    )
