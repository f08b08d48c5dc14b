"""Tests for staging, its variants and quarantine, using synthetic and malformed input lines."""

from __future__ import annotations

from carryover.plans import intake, prepare, staging
from tests.by_hand import (
    JAN_TEXT,
    MONEY,
    RAW,
    assert_result,
    balance,
    make_extract_rows,
)
from tests.support import make_file_rows
from tests.worked_example import JAN, LOOKUPS

CLEANED_TIMESTAMP = "2020-01-0100:00:00"


def test_balances_are_scaled_decoded_and_cleaned(run):
    records = [
        f"1| {JAN_TEXT} ||007|.0001|-5|2520|1|010000000000000\r",
        "2||||7||2521||10",
    ]
    lines = make_extract_rows(
        "balance", *records, kind="valid_extract"
    ) + make_extract_rows("balance", "3||||||||")
    assert_result(
        run(staging.stage_balance_extract, file_lines=lines),
        "shard int, acctbalanceid long, applytime string, expiretime string, accountkey long, "
        f"amount0 {MONEY}, amount1 {MONEY}, acctbalancetype long, homecbp long, "
        "interflagset long, brm_res_id long",
        (1, 1, CLEANED_TIMESTAMP, None, 7, 0.00000001, -0.0005, 2520, 1, 1, 0),
        (1, 2, None, None, None, 7, None, 2521, None, 10, None),
    )


def test_first_accumulator_line_is_skipped_even_if_it_contains_data(run):
    record = f"010000000000000|2000|{JAN_TEXT}||1.5||010000000000000|3"
    lines = make_file_rows(
        "accumulator", "extract", 4, record, record, record, "1|null||||||"
    )
    assert_result(
        run(staging.stage_accumulator_extract, file_lines=lines),
        "shard int, subskey long, cumulateid long, applytime string, expiretime string, "
        f"amount {RAW}, preamount {RAW}, interflagset long, homecpb long",
        *[(4, 10**13, 2000, CLEANED_TIMESTAMP, None, 1.5, None, 1, 3)] * 2,
    )


def test_headers_are_deduplicated_including_null_resource_ids(run):
    lines = make_extract_rows(
        "balance", *(f"1|||100|||{code}||" for code in (2000, 2500, 6001))
    )
    lines += make_extract_rows(
        "accumulator", *(f"500|{code}||||||" for code in (3, 4, 9, 9)), shard=2
    )
    resource_map = [*LOOKUPS["resource_map"], (9, "accumulator", None, None, None)]
    assert_result(
        run(
            prepare.prepare_headers,
            file_lines=lines,
            **LOOKUPS | {"resource_map": resource_map},
        ),
        "feed string, shard int, obj_id0 long, rec_id long",
        ("balance", 1, 9001, 764),
        ("accumulator", 2, 9101, 20000000),
        ("accumulator", 2, 9101, None),
    )


def test_enriched_balances_are_not_rounded_and_keep_unmapped_ids(run):
    feed = [
        balance(a0=10050, start=JAN_TEXT),
        balance(100, 6001, 2),
        balance(100, 5001, 3, res=None),
    ]
    feed += [balance(100, 1, 4), balance(end="never"), balance(400)]
    resource_map = [*LOOKUPS["resource_map"] * 2, (5001, "balance", None, 0, None)]
    tables = LOOKUPS | {"resource_map": resource_map, "balance_feed": feed}
    assert_result(
        run(prepare.prepare_from_enriched, **tables),
        "shard int, accountkey long, obj_id0 long, rec_id long, rec_id2 long, "
        f"current_bal {MONEY}, valid_from long, valid_to long",
        (1, 100, 9001, 1, 764, -1.005, JAN, None),
        (1, 100, 9001, 1, 999, -2, None, None),
        (1, 100, 9001, 1, None, -3, None, None),
        (1, 100, 9001, 1, 0, -4, None, None),
    )


def test_wide_scaling_includes_allowance_types(run):
    feed = [balance(1, code, -0.0001, None) for code in (8180, 5203, None)]
    assert_result(
        run(staging.scale_amounts_wide, balance_feed=feed),
        "acctbalanceid long, accountkey long, acctbalancetype long, "
        f"amount0 {MONEY}, amount1 {MONEY}, scaled boolean",
        (1, 1, 8180, -0.00000001, None, True),
        (1, 1, 5203, -0.0001, None, False),
        (1, 1, None, -0.0001, None, False),
    )


def test_only_exact_inner_null_tokens_are_recovered(run):
    unrecoverable = [
        "null|1||||||",
        "1|1||||||null",
        "1|NULL||||||",
        "1| null||||||",
        "1|1|null|||||",
    ]
    lines = make_extract_rows(
        "accumulator", "5||||null|null||", "5|1||||||", *unrecoverable
    )
    assert_result(
        run(intake.recover_null_token_records, file_lines=lines),
        "file_path string, line_no long, n_replaced int, subskey long, cumulateid long, "
        f"amount {RAW}, preamount {RAW}",
        ("accumulator/extract1_0", 2, 2, 5, None, 0, 0),
    )


def test_rejected_extract_lines_report_first_matching_reason(run):
    reason_by_line = {
        "x|y\r": "field_count",
        "1|x|||1.00001||||": "bad_number",
        "1|x|||||||": "bad_time",
    }
    lines = make_extract_rows("balance", *reason_by_line, "  ", "1||||||||")
    assert_result(
        run(intake.quarantine_extract_rejects, file_lines=lines),
        "file_path string, line_no long, feed string, shard int, line_text string, reason string",
        *(
            ("balance/extract1_0", line_no, "balance", 1, *reject)
            for line_no, reject in enumerate(reason_by_line.items(), 2)
        ),
    )
