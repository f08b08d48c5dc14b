"""Tests that streams recover from simulated failures before or after a manifest publish."""

from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from carryover.model import BALANCE
from carryover.plans.audit import quarantine_table
from carryover.sources.manifest import Manifest
from carryover.sources.warehouse import Warehouse
from carryover.streaming.chunks import stream_load_chunks, stream_unpaired_chunk_rows
from carryover.streaming.feeds import (
    stream_daily_feed_totals,
    stream_latest_accumulators,
    stream_new_headers,
    stream_prepare_balances,
)
from carryover.streaming.tables import KeyedTable
from tests.support import to_multiset, make_file_rows, write_tables
from tests.worked_example import FEB, LOOKUPS

STAGED_AT = datetime(2024, 1, 2)


@pytest.fixture
def deliver(spark, tmp_path, store_dir):
    """Return a helper that writes any given rows to the inbox and runs a streaming job on it."""
    data_dir = write_tables(tmp_path / "data", **LOOKUPS)
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_stream(job, **tables):
        for name in tables:
            parquet_path = (
                Path(write_tables(tmp_path / "packing", **tables)) / f"{name}.parquet"
            )
            shutil.copy(parquet_path, inbox / f"{len(list(inbox.iterdir()))}.parquet")
        return job(spark, data_dir, store_dir, inbox_dir=str(inbox))

    return run_stream


@pytest.fixture(params=["before", "after"])
def crash(request, monkeypatch):
    """Return a helper that runs a callable, injecting a failure before or after its first publish."""
    original_publish = Manifest.publish

    def failing_publish(*args):
        if request.param == "after":
            original_publish(*args)
        raise OSError("made-up outage")

    def run_with_failure(func):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="outage"
        ):
            patch.setattr(Manifest, "publish", failing_publish)
            func()

    return run_with_failure


def balance(balance_id):
    return (balance_id, None, None, 100, 0, 0, 2000, 1, 0, 0, 1, STAGED_AT)


def make_accumulator_reading(start_date, amount):
    return (
        500,
        1,
        f"{start_date}T00:00:00Z",
        None,
        amount,
        0,
        0,
        1,
        None,
        1,
        STAGED_AT,
    )


def test_rec_id_sequence_continues_across_batches_and_crash(deliver, crash):
    deliver(stream_prepare_balances, balance_feed=[balance(8), balance(9)])
    crash(lambda: deliver(stream_prepare_balances, balance_feed=[balance(1)]))
    sub_balances_df = deliver(stream_prepare_balances, balance_feed=[balance(5)])
    assert to_multiset(
        sub_balances_df.select("acctbalanceid", "rec_id")
    ) == to_multiset([(8, 1), (9, 2), (1, 3), (5, 4)])


def test_state_counts_records_once_and_late_cycles_do_not_overwrite_latest(
    deliver, crash
):
    job = stream_latest_accumulators
    deliver(job, accumulator_feed=[make_accumulator_reading("2020-01-01", 1)])
    crash(
        lambda: deliver(
            job, accumulator_feed=[make_accumulator_reading("2020-02-01", 2)] * 2
        )
    )
    latest_df = deliver(
        job, accumulator_feed=[make_accumulator_reading("2019-12-01", 3)]
    )
    assert to_multiset(latest_df) == to_multiset([(500, 1, FEB, STAGED_AT, 2, 4)])


def test_loads_each_key_once_and_quarantines_duplicate_and_malformed_rows(
    spark, deliver, crash, store_dir
):
    deliver(
        stream_load_chunks,
        file_lines=make_file_rows("balance", "header_chunk", 1, "1|764", "bad"),
    )
    second_batch = make_file_rows(
        "balance", "header_chunk", 2, "1|764", "2|764", "2|764"
    )
    crash(lambda: deliver(stream_load_chunks, file_lines=second_batch))
    assert to_multiset(deliver(stream_load_chunks)) == to_multiset(
        [("header_chunk", 764, 4, 2, 2)]
    )

    warehouse = Warehouse(spark, store_dir, store_dir)
    assert to_multiset(warehouse["balance_headers"]) == to_multiset(
        [(1, 764, 0), (2, 764, 0)]
    )
    reasons_df = warehouse[quarantine_table(BALANCE)].select("reason")
    assert to_multiset(reasons_df) == to_multiset(
        [("field_count",), ("already_loaded",), ("repeated_key",)]
    )


def test_unpaired_key_is_retracted_when_matching_row_arrives(deliver, crash, store_dir):
    job = stream_unpaired_chunk_rows
    sub_balance_lines = make_file_rows(
        "balance", "sub_chunk", 1, "1|1|764|||", "1|2|764|||"
    )
    assert to_multiset(deliver(job, file_lines=sub_balance_lines)) == to_multiset(
        [("balance", 1, 764, "header", 2)]
    )
    header_lines = make_file_rows("balance", "header_chunk", 4, "1|764", "2|764")
    crash(lambda: deliver(job, file_lines=header_lines))
    assert to_multiset(deliver(job)) == to_multiset(
        [("balance", 2, 764, "sub_balance", 1)]
    )
    assert (
        "RocksDBStateStoreProvider"
        in next(Path(store_dir).rglob("offsets/0")).read_text()
    )


def test_header_is_created_once_after_crash(deliver, crash):
    readings = [make_accumulator_reading("2020-01-01", 1)]
    crash(lambda: deliver(stream_new_headers, accumulator_feed=readings))
    assert to_multiset(
        deliver(stream_new_headers, accumulator_feed=readings)
    ) == to_multiset([(9101, 1000002, 0)])


def test_daily_totals_count_replayed_batch_once(deliver, crash):
    dated_rows = [(1, "2024-01-01T00:00:00Z", *balance(1)[2:])]
    crash(lambda: deliver(stream_daily_feed_totals, balance_feed=dated_rows * 2))
    assert (
        deliver(stream_daily_feed_totals, balance_feed=dated_rows).first().n_records
        == 3
    )


def test_missing_checkpoint_fails_stream_instead_of_skipping_batches(
    spark, deliver, store_dir
):
    with Warehouse(spark, store_dir, store_dir).release("earlier batches") as release:
        release.mark("streams/prepare_balances", 5)
    with pytest.raises(StreamingQueryException, match="behind the store"):
        deliver(stream_prepare_balances, balance_feed=[balance(1)])


@pytest.mark.parametrize("job", [stream_prepare_balances, stream_latest_accumulators])
def test_stream_starts_with_empty_inbox(deliver, job):
    assert deliver(job).isEmpty()


def test_keyed_table_compacts_layers_on_upsert(spark, store_dir):
    warehouse = Warehouse(spark, store_dir, store_dir)
    table = KeyedTable("counters", ("key",), 3)
    for value in range(9, 2, -1):
        update_df = spark.range(1).selectExpr(
            f"{value % 4} AS key", f"{value} AS value"
        )
        with warehouse.release("upsert") as release:
            table.upsert(release, update_df)
        assert len(warehouse.describe(table.name).parts) <= 3
    assert to_multiset(table.read(warehouse)) == to_multiset(
        [(0, 4), (1, 5), (2, 6), (3, 3)]
    )
