"""Tests for the results and persisted outputs of the staging and prepare jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from carryover.model import ACCUMULATOR, BALANCE, SUB_BALANCES
from carryover.operators.extracts import MissingExtractError
from carryover.plans.audit import quarantine_table
from carryover.plans.prepare import (
    SUB_BALANCE_EXPORT,
    export_sub_balance_chunks,
    hand_off_load_files,
    prepare_accumulators,
    prepare_balances,
    prepare_from_enriched,
)
from carryover.plans.staging import refresh_staging_shard, staging_table
from carryover.rules import MigrationRules
from carryover.runtime.settings import overridden
from carryover.sources.warehouse import Warehouse
from tests.by_hand import balance, make_extract_rows
from tests.support import to_multiset, make_file_rows, write_tables
from tests.worked_example import (
    BALANCE_EXTRACT,
    EXTRACTS,
    FEB,
    JAN,
    LOOKUPS,
    PREPARED_ACCUMULATORS,
    PREPARED_BALANCES,
)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "data", file_lines=EXTRACTS, **LOOKUPS)


def read_text_files(directory, pattern):
    """Return the lines of each matching file, searching recursively as a loader would."""
    return [
        file.read_text().splitlines() for file in sorted(Path(directory).rglob(pattern))
    ]


def test_prepare_balances_limits_chunk_size_and_quarantines_rejects(
    spark, data_dir, store_dir
):
    prepared_df = prepare_balances(
        spark, data_dir, store_dir, rules=MigrationRules(chunk_lines=2)
    )
    assert to_multiset(prepared_df.select(*SUB_BALANCES.fields)) == to_multiset(
        PREPARED_BALANCES
    )

    store = Warehouse(spark, data_dir, store_dir)
    header_chunks = read_text_files(store_dir, "bal_grp_bals*.dat")
    sub_chunks = read_text_files(store_dir, "bal_grp_sub_bals*.dat")
    assert max(map(len, header_chunks + sub_chunks)) == 2
    assert sorted(sum(header_chunks, [])) == [
        "9001|764",
        "9001|765",
        "9002|1000001",
        "9002|20000001",
        "9002|765",
    ]
    assert f"9002|1|20000001|-130.00000000|{JAN}|" in sum(sub_chunks, [])
    assert f"9002|1|1000001||{JAN}|{FEB}" in sum(sub_chunks, [])
    assert store[staging_table(BALANCE)].count() == 9
    rejects_df = store[quarantine_table(BALANCE)].select(
        "line_no", "line_text", "reason"
    )
    assert to_multiset(rejects_df) == to_multiset(
        [(11, BALANCE_EXTRACT[-1], "bad_number")]
    )


def test_prepare_accumulators_preserves_amounts_and_applies_master_mappings(
    spark, data_dir
):
    prepared_df = prepare_accumulators(spark, data_dir).select(*SUB_BALANCES.fields)
    assert to_multiset(prepared_df) == to_multiset(PREPARED_ACCUMULATORS)


def test_null_tokens_are_parsed_as_zero_when_enabled(spark, data_dir, store_dir):
    rules = MigrationRules(null_token_is_zero=True)
    prepared_df = prepare_accumulators(spark, data_dir, store_dir, rules=rules)
    null_token_row = (9101, 2, 20000000, 7, JAN, FEB)
    assert to_multiset(prepared_df.select(*SUB_BALANCES.fields)) == to_multiset(
        [*PREPARED_ACCUMULATORS, null_token_row]
    )
    assert Warehouse(spark, data_dir, store_dir)[
        quarantine_table(ACCUMULATOR)
    ].isEmpty()


@pytest.mark.parametrize("job", [prepare_balances, prepare_accumulators])
def test_invalid_shards_and_missing_extracts_raise(spark, data_dir, job):
    for shards in ([], [0], [1, 5]):
        with pytest.raises(ValueError, match="shards"):
            job(spark, data_dir, shards=shards)
    with pytest.raises(MissingExtractError, match=r"\[3\]"):
        job(spark, data_dir, shards=[1, 3])


def test_rerun_overwrites_only_selected_shards(spark, tmp_path, store_dir):
    initial_lines = [
        row
        for n in (1, 2, 3)
        for row in make_file_rows("balance", "extract", n, *BALANCE_EXTRACT)
    ]
    prepare_balances(
        spark,
        write_tables(tmp_path / "first", file_lines=initial_lines, **LOOKUPS),
        store_dir,
    )

    rerun_lines = [
        *make_file_rows("balance", "extract", 1, *BALANCE_EXTRACT[:2]),
        *make_file_rows("balance", "extract", 2, BALANCE_EXTRACT[0]),
    ]
    data_dir = write_tables(tmp_path / "second", file_lines=rerun_lines, **LOOKUPS)
    assert prepare_balances(spark, data_dir, store_dir, shards=[1, 2]).count() == 1

    store = Warehouse(spark, data_dir, store_dir)
    assert to_multiset(
        store[staging_table(BALANCE)].groupBy("shard").count()
    ) == to_multiset([(1, 1), (3, 9)])
    assert sum(map(len, read_text_files(store_dir, "bal_grp_sub_bals*.dat"))) == 1 + 6
    assert sum(map(len, read_text_files(store_dir, "bal_grp_bals*.dat"))) == 1 + 5


def test_shard_split_across_tasks_writes_full_chunks_in_order(
    spark, tmp_path, store_dir
):
    lines = make_extract_rows(
        "balance", *(f"{n}|||{100 + n % 2 * 100}|0|0|2000|1|0" for n in range(305))
    )
    data_dir = write_tables(tmp_path / "large", file_lines=lines, **LOOKUPS)
    with overridden(spark, {"spark.sql.adaptive.enabled": False}):
        prepare_balances(
            spark, data_dir, store_dir, rules=MigrationRules(chunk_lines=3)
        )
    chunks = read_text_files(store_dir, "bal_grp_sub_bals*.dat")
    assert list(map(len, chunks)) == [3] * 101 + [2]
    assert sum(chunks, []) == sorted(sum(chunks, []))


def test_export_leaves_no_stale_files(spark, tmp_path, store_dir):
    rules = MigrationRules(chunk_lines=10)
    for n_rows, expected_sizes in ((25, [5, 10, 10]), (3, [3]), (0, [])):
        rows = [(None, i, 764, 0, None, None, 0) for i in range(n_rows)]
        data_dir = write_tables(tmp_path / str(n_rows), sub_balances=rows)
        exported_df = export_sub_balance_chunks(spark, data_dir, store_dir, rules=rules)
        assert to_multiset(exported_df) == to_multiset(row[:6] for row in rows)
        chunks = read_text_files(f"{store_dir}/{SUB_BALANCE_EXPORT}", "[!.]*")
        assert sorted(map(len, chunks)) == expected_sizes


def test_staging_refresh_is_idempotent_and_rewrites_only_its_shard(
    spark, awkward_dir, store_dir
):
    first_result = to_multiset(refresh_staging_shard(spark, awkward_dir, store_dir))
    assert (
        to_multiset(refresh_staging_shard(spark, awkward_dir, store_dir))
        == first_result
    )
    parts = Warehouse(spark, awkward_dir, store_dir).describe(BALANCE.table).parts
    assert {part.shard: part.release for part in parts} == {1: 3, 2: 1, 3: 1, 4: 1}
