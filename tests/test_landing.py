"""Tests that landing files are ingested as the same lines regardless of Spark's input splits."""

from __future__ import annotations

from itertools import groupby

import pytest

from carryover.plans.intake import extract_intake_report, ingest_landing_files
from carryover.plans.prepare import prepare_balances
from carryover.runtime.settings import overridden
from carryover.sources.warehouse import Warehouse
from tests.support import to_multiset, write_tables
from tests.worked_example import BALANCE_EXTRACT, LOOKUPS, PREPARED_BALANCES


def write_landing_file(landing_dir, path, text):
    (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / path).write_bytes(text.encode())


def test_sample_files_round_trip_with_small_input_splits(spark, sample_dir, tmp_path):
    lines = (
        Warehouse(spark, sample_dir)["file_lines"]
        .orderBy("file_path", "line_no")
        .collect()
    )
    landing_dir = tmp_path / "landing zone"
    for path, rows in groupby(lines, lambda row: row.file_path):
        write_landing_file(
            landing_dir, path, "".join(f"{row.line_text}\n" for row in rows)
        )

    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 9_000}):
        ingested_df = ingest_landing_files(
            spark, sample_dir, landing_dir=str(landing_dir)
        )
    assert to_multiset(ingested_df) == to_multiset(lines)


def test_ingest_preserves_special_file_names_and_line_endings(spark, tmp_path):
    write_landing_file(
        tmp_path, "legacy3/balance a+b%20é.unl", "title\r\n\na\rb\nno line feed"
    )
    ingested_df = ingest_landing_files(spark, str(tmp_path), landing_dir=str(tmp_path))
    expected_lines = enumerate(["title\r", "", "a\rb", "no line feed"], 1)
    assert to_multiset(ingested_df) == to_multiset(
        ("legacy3/balance a+b%20é.unl", line_no, "balance", "extract", 3, text)
        for line_no, text in expected_lines
    )


def test_missing_landing_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        prepare_balances(spark, str(tmp_path), landing_dir=str(tmp_path / "missing"))


def test_empty_valid_copy_supersedes_raw_extract(spark, tmp_path, store_dir):
    data_dir = write_tables(tmp_path / "data", **LOOKUPS)
    landing_dir = tmp_path / "landing"
    for shard in (1, 2):
        write_landing_file(
            landing_dir, f"legacy{shard}/balance.unl", "\r\n".join(BALANCE_EXTRACT)
        )
    write_landing_file(landing_dir, "legacy2/valid/balance.unl", "")

    prepared_df = prepare_balances(
        spark, data_dir, shards=[1, 2], landing_dir=str(landing_dir)
    )
    assert to_multiset(prepared_df.drop("accountkey")) == to_multiset(
        (1, *row) for row in PREPARED_BALANCES
    )

    ingest_landing_files(spark, data_dir, store_dir, landing_dir=str(landing_dir))
    report_df = extract_intake_report(spark, data_dir, store_dir)
    assert to_multiset(
        report_df.select("file_path", "is_current", "n_records")
    ) == to_multiset(
        [
            ("legacy1/balance.unl", True, 10),
            ("legacy2/balance.unl", False, 10),
            ("legacy2/valid/balance.unl", True, 0),
        ]
    )
