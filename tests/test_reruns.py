"""Tests that reprocessing a delivery never loads an amount twice. Malformed lines are synthetic."""

from __future__ import annotations

import pytest
from carryover.plans.audit import LOAD_LOG
from carryover.plans.prepare import prepare_balances
from carryover.plans.recovery import (
    load_mended_rejects,
    load_revertibly,
    load_shard_by_shard,
    resume_accumulator_load,
)
from carryover.plans.repairs import correct_sub_balances
from carryover.schemas import INPUT_SCHEMAS
from carryover.sources.warehouse import Warehouse
from tests.by_hand import assert_result, sub
from tests.support import to_multiset, make_file_rows, write_tables
from tests.worked_example import ENDLESS


def test_reloading_repaired_file_adds_only_repaired_lines(spark, tmp_path, store_dir):
    sub_lines = [
        "1|1|765|5||",
        '"2"|1|765|1,000||',
        "3|1|764|7|||\r",
        '"1"|1000|764|8||',
        "4|1|764||||| ",
    ]
    lines = make_file_rows("balance", "sub_chunk", 1, *sub_lines, '"9"|1|765|9||')
    lines += make_file_rows("balance", "header_chunk", 1, "1|765", "2|765|")
    data_dir = write_tables(
        tmp_path / "data", file_lines=lines, sub_balances=[sub(9, 1, 765, 1)]
    )
    assert_result(
        load_mended_rejects(spark, data_dir, store_dir),
        f"{INPUT_SCHEMAS['sub_balances']}, loaded_in int",
        (*sub(9, 1000, 764, 1, subtype=1), 0),
        (*sub(1, 1000, 764, 5, subtype=1), 1),
        (*sub(2, 1000, 764, 1000, subtype=1), 2),
        (*sub(3, 1, 764, 7), 2),
    )
    store = Warehouse(spark, data_dir, store_dir)
    assert to_multiset(store["balance_headers"]) == to_multiset(
        [(1, 764, 0), (2, 764, 0)]
    )
    assert to_multiset(
        store[LOAD_LOG].select("kind", "loaded", "failed")
    ) == to_multiset(
        [("sub_chunk", 1, 5), ("sub_chunk", 2, 4), *[("header_chunk", 1, 1)] * 2]
    )
    assert [part.release for part in store.describe("sub_balances").parts] == [1, 3]


def test_interrupted_load_does_not_expose_uncorrected_shards(
    spark, tmp_path, store_dir
):
    lines = make_file_rows(
        "accumulator", "sub_chunk", 1, "1|1|20000001|5||", f"1|1|765|6||{ENDLESS}"
    )
    lines += make_file_rows("accumulator", "header_chunk", 2, "1|20000001")
    lines += make_file_rows(
        "accumulator", "sub_chunk", 2, "1|1|20000001|9||", "2|1|20000000|7||"
    )
    existing_rows = [sub(3, 1, 20000001, 2)]
    data_dir = write_tables(
        tmp_path / "data", file_lines=lines, sub_balances=existing_rows
    )
    assert to_multiset(
        load_shard_by_shard(spark, data_dir, store_dir, stop_after_headers_of=2)
    ) == to_multiset(existing_rows)
    assert_result(
        resume_accumulator_load(spark, data_dir, store_dir),
        INPUT_SCHEMAS["sub_balances"],
        sub(1, 1, 20000001, -5),
        sub(1, 1, 765, 6, end=ENDLESS),
        sub(2, 1, 20000000, 7),
        sub(3, 1, 20000001, -2),
    )
