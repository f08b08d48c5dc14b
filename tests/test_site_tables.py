"""Tests that jobs support site-specific extra columns and read input tables from a catalog."""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carryover.jobs import JOBS
from carryover.schemas import OTHER_COLUMNS
from carryover.sources.inputs import build_catalog_address
from carryover.sources.warehouse import Warehouse
from tests.by_hand import DAY2, balance, make_accumulator_row, sub
from tests.support import to_multiset, make_file_rows, write_tables
from tests.worked_example import EXTRACTS, LOOKUPS

TABLES = LOOKUPS | {
    "file_lines": [
        *EXTRACTS,
        *make_file_rows("balance", "sub_chunk", 1, "7|1|765|9||", "8|1|764|1||"),
        *make_file_rows("accumulator", "sub_chunk", 1, "8|1|20000001|1||"),
    ],
    "balance_headers": [(7, 765, 0)],
    "sub_balances": [sub(7, 1, 765, 3)],
    "balance_feed": [
        balance(a0=10000, shard=2),
        balance(100, 2200, 20000, shard=2, at=DAY2),
        balance(id=2, end="never", shard=2),
        balance(id=None, shard=2),
    ],
    "accumulator_feed": [
        make_accumulator_row(500, 2, 1),
        make_accumulator_row(500, 2, 4, at=DAY2),
    ],
}
TABLES_WITH_EXTRA_COLUMNS = (
    "balance_headers",
    "sub_balances",
    "credit_profiles",
    "balance_feed",
)
STAGING_TABLES = ("balance_feed", "accumulator_feed", "resource_map")


@pytest.fixture
def data_dir(tmp_path):
    """Write the test tables, adding a `reason` column of row indexes to four of them.

    The name deliberately collides with a column that the jobs use internally.
    """
    input_dir = write_tables(tmp_path / "data", **TABLES)
    for name in TABLES_WITH_EXTRA_COLUMNS:
        table = pq.read_table(path := f"{input_dir}/{name}.parquet")
        pq.write_table(table.append_column("reason", pa.array(range(len(table)))), path)
    return input_dir


@pytest.fixture
def namespaces(spark, tmp_path, data_dir):
    staging, target = (f"{role}_{uuid4().hex}" for role in ("staging", "target"))
    for namespace in (staging, target):
        spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{tmp_path / namespace}'")
    for name in TABLES.keys() - {"file_lines"}:
        writer = spark.read.parquet(f"{data_dir}/{name}.parquet").write.format("orc")
        partition_cols = ["rec_id2"] if name == "sub_balances" else []
        writer.saveAsTable(
            f"{staging if name in STAGING_TABLES else target}.{name}",
            partitionBy=partition_cols,
        )
    return staging, target


def test_extra_columns_are_preserved_on_rewrite_and_null_on_new_rows(
    spark, data_dir, store_dir
):
    for job in (
        "upsert_sub_balances migrate_all_shards append_with_continued_numbers load_balances "
        "correct_sub_balances fold_headers backfill_missing_headers negate_counter_balances "
        "renumber_sub_balances insert_missing_profiles repair_credit_profiles "
        "consolidate_credit_profiles load_shard_by_shard enrich_resource_ids refresh_staging_shard"
    ).split():
        assert not {"reason", OTHER_COLUMNS} & set(
            JOBS[job](spark, data_dir, store_dir).columns
        )
    store = Warehouse(spark, data_dir, store_dir)
    for name in TABLES_WITH_EXTRA_COLUMNS:
        extra_cols_df = store.read_whole(name).select(f"{OTHER_COLUMNS}.*")
        values, n_input_rows = [row.reason for row in extra_cols_df.collect()], len(
            TABLES[name]
        )
        assert extra_cols_df.columns == ["reason"] and len(values) > n_input_rows
        assert sorted(value for value in values if value is not None) == list(
            range(n_input_rows)
        )


def test_job_reads_inputs_from_catalog_namespaces(spark, data_dir, namespaces):
    job = JOBS["feed_drop_funnel"]
    assert to_multiset(job(spark, build_catalog_address(*namespaces))) == to_multiset(
        job(spark, data_dir)
    )
