"""Tests that repair jobs publish the rows they return and are idempotent."""

from __future__ import annotations

import pytest

from carryover.jobs import JOBS
from carryover.model import SUB_BALANCES
from carryover.plans import repairs
from carryover.plans.incremental import append_with_continued_numbers
from carryover.plans.profiles import (
    consolidate_credit_profiles,
    insert_missing_profiles,
    repair_credit_profiles,
)
from carryover.sources.warehouse import Warehouse
from tests.support import to_multiset, write_tables
from tests.worked_example import LOOKUPS


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("fold_headers", "balance_headers"),
        ("backfill_missing_headers", "balance_headers"),
        ("repair_credit_profiles", "balance_headers"),
        ("consolidate_credit_profiles", "credit_profiles"),
        ("negate_counter_balances", "sub_balances"),
        ("renumber_sub_balances", "sub_balances"),
        ("upsert_sub_balances", "sub_balances"),
        ("enrich_resource_ids", "balance_feed"),
    ],
)
def test_job_is_idempotent(spark, sample_dir, store_dir, job, table):
    def run_and_read_table():
        JOBS[job](spark, sample_dir, store_dir)
        return to_multiset(Warehouse(spark, sample_dir, store_dir)[table])

    first_result = run_and_read_table()
    assert first_result != to_multiset(Warehouse(spark, sample_dir)[table])
    assert run_and_read_table() == first_result


def test_append_with_continued_numbers_avoids_key_collisions(
    spark, awkward_dir, store_dir
):
    before_df = Warehouse(spark, awkward_dir)["sub_balances"].select(*SUB_BALANCES.key)
    added_df = append_with_continued_numbers(spark, awkward_dir, store_dir).select(
        *SUB_BALANCES.key
    )
    after_df = Warehouse(spark, awkward_dir, store_dir)["sub_balances"].select(
        *SUB_BALANCES.key
    )
    assert to_multiset(after_df) == to_multiset(before_df) + to_multiset(added_df)
    assert set(to_multiset(added_df).values()) == {1} and not to_multiset(
        added_df
    ) & to_multiset(before_df)
    assert append_with_continued_numbers(spark, awkward_dir, store_dir).isEmpty()


def test_inserts_missing_profiles_and_assigns_profiles_to_headers(
    spark, tmp_path, store_dir
):
    expected = [
        (9101, 1000002, 0, 6, "package"),
        (9002, 1000002, 0, 5, "package"),
        (9101, 20000002, 0, 0, "none"),
        (9003, 1000002, 0, 2, "default"),
        (9001, 764, 0, 4, "forced"),
        (9002, 764, None, None, "none"),
        (9001, 840, 0, 0, "none"),
    ]
    data_dir = write_tables(
        tmp_path / "data", balance_headers=[r[:3] for r in expected], **LOOKUPS
    )
    inserted_df = (
        insert_missing_profiles(spark, data_dir, store_dir)
        .filter("is_new")
        .drop("is_new")
    )
    assert to_multiset(inserted_df) == to_multiset(
        [(7, 201, None, 10, 0, None), (8, 201, -5, 70, 0, "9")]
    )
    assert (
        insert_missing_profiles(spark, data_dir, store_dir).filter("is_new").isEmpty()
    )
    assert to_multiset(
        repair_credit_profiles(spark, data_dir, store_dir)
    ) == to_multiset(expected)


def test_null_limit_profiles_are_duplicated_on_rerun_until_consolidated(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        catalog_entries=[(1, "package", "Gold")],
        credit_limits=[(764, 1, 0, None, 0, None)],
    )
    assert to_multiset(
        insert_missing_profiles(spark, data_dir, store_dir).select("rec_id")
    ) == to_multiset([(1,)])
    assert insert_missing_profiles(spark, data_dir, store_dir).count() == 2
    consolidate_credit_profiles(spark, data_dir, store_dir)
    profiles_df = Warehouse(spark, data_dir, store_dir)["credit_profiles"]
    assert to_multiset(profiles_df.select("rec_id")) == to_multiset([(1,)])


def test_renumbering_map_is_retained_after_table_rewrite(spark, tmp_path, store_dir):
    subs = [(1, rec_id, 764, 0, None, None, 0) for rec_id in (1, 5, None)]
    job_args = (spark, write_tables(tmp_path / "data", sub_balances=subs), store_dir)
    repairs.renumber_sub_balances(*job_args)
    repairs.negate_counter_balances(*job_args)
    id_mapping_df = Warehouse(*job_args)[repairs.RENUMBERED_SUB_BALANCES].select(
        "old_rec_id", "rec_id"
    )
    assert to_multiset(id_mapping_df) == to_multiset([(5, 2), (None, 3)])
