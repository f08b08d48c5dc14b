"""Tests for the reports, models and streaming jobs over the staged feeds, with hand-computed results."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from carryover.estimates import amounts
from carryover.reports import coverage, deliveries, history, previews
from carryover.schemas import INPUT_SCHEMAS
from carryover.streaming import feeds
from tests.by_hand import (
    DAY1,
    DAY2,
    FEB_TEXT,
    RAW,
    assert_result,
    balance,
    make_accumulator_row,
    make_extract_rows,
    sub,
)
from tests.worked_example import FEB, JAN, LOOKUPS


def test_drop_funnel_reports_first_matching_reason(run):
    owners = [*LOOKUPS["balance_owners"], (" 100", "account", 9002)]
    feed = [balance(7, end="x"), balance(None, 1), balance(400, 1), balance(100, None)]
    feed += [balance(100, 6001), balance(), balance(), balance(200)]
    tables = LOOKUPS | {
        "balance_owners": owners,
        "accumulator_feed": [make_accumulator_row(code=4, shard=2)],
    }
    assert_result(
        run(coverage.feed_drop_funnel, balance_feed=feed, **tables),
        "feed string, shard int, outcome string, n_records long, n_keys long, n_output long",
        ("balance", 1, "bad_time", 1, 1, 0),
        ("balance", 1, "no_owner", 1, 0, 0),
        ("balance", 1, "no_group", 1, 1, 0),
        ("balance", 1, "unmapped", 1, 1, 0),
        ("balance", 1, "filtered", 1, 1, 0),
        ("balance", 1, "kept", 3, 2, 5),
        ("accumulator", 2, "filtered", 1, 1, 0),
    )


def test_orphan_keys_do_not_match_owners_of_another_kind(run):
    feed = [
        balance(200),
        balance(400),
        balance(400, at=DAY2),
        balance(500),
        balance(None),
    ]
    tables = LOOKUPS | {
        "balance_feed": feed,
        "accumulator_feed": [make_accumulator_row(500), make_accumulator_row(100)],
    }
    assert_result(
        run(coverage.orphan_legacy_keys, **tables),
        "feed string, legacy_key long, reason string, n_records long, last_staged_at timestamp_ntz",
        ("balance", 400, "no_group", 2, DAY2),
        ("balance", 500, "no_owner", 1, DAY1),
        ("accumulator", 100, "no_owner", 1, DAY1),
    )


def test_access_codes_parsing_to_same_integer_form_one_ambiguous_key(run):
    code_group_pairs = [
        ("7", 3),
        ("007", 1),
        (" 7", 3),
        ("7", None),
        ("7.0", 9),
        ("8", None),
        ("8", None),
    ]
    owners = [
        *((code, "account", group) for code, group in code_group_pairs),
        ("7", "service", 5),
    ]
    assert_result(
        run(coverage.ambiguous_access_codes, balance_owners=owners),
        "kind string, legacy_key long, n_owners long, n_spellings long, group_ids array<long>",
        ("account", 7, 4, 3, [1, 3]),
        ("account", 8, 2, 1, []),
    )


def test_forecasts_sequence_collisions_across_shards_and_with_loaded_rows(run):
    format_line = "1|||{}|0|0|{}|1|0".format
    lines = make_extract_rows(
        "balance",
        *[format_line(100, 2000), format_line(100, 2200), format_line(200, 2000)] * 2,
    )
    lines += make_extract_rows("balance", format_line(100, 2500), shard=2)
    tables = LOOKUPS | {"file_lines": lines, "sub_balances": [sub(9002), sub(9003)]}
    assert_result(
        run(previews.forecast_sequence_clashes, **tables),
        "obj_id0 long, resource_id long, n_sources long, n_incoming long, n_existing long",
        (9001, 764, 2, 3, 0),
        (9002, 764, 1, 2, 1),
    )


def test_profile_counts_nulls_separately_from_values(run):
    feed = [balance(1), balance(1), balance(2), *[balance(None)] * 3]
    profile_df = run(deliveries.profile_feed_columns, balance_feed=feed)
    assert profile_df.count() == 12 + 11
    assert_result(
        profile_df.filter("column_name IN ('accountkey', 'expiretime')"),
        "feed string, column_name string, n_rows long, n_null long, "
        "n_distinct long, top_count long",
        ("balance", "accountkey", 6, 3, 2, 2),
        ("balance", "expiretime", 6, 6, 0, 0),
        ("accumulator", "expiretime", 0, 0, 0, 0),
    )


def test_cycle_breaks_use_latest_then_largest_reading_per_cycle(run):
    feed = [
        make_accumulator_row(amount=9),
        make_accumulator_row(amount=5, at=DAY2),
        make_accumulator_row(amount=None, at=DAY2),
    ]
    feed += [make_accumulator_row(amount=None, before=9, start=FEB_TEXT)]
    feed += [
        make_accumulator_row(before=1, start="2020-03-01 00:00:00"),
        make_accumulator_row(before=3, start="x"),
    ]
    assert_result(
        run(history.accumulator_cycle_breaks, accumulator_feed=feed),
        "subskey long, cumulateid long, valid_from long, previous_from long, "
        f"previous_amount {RAW}, preamount {RAW}",
        (500, 1, FEB, JAN, 5, 9),
    )


def test_latest_version_takes_all_columns_from_one_row(run):
    latest = balance(a0=1, start="a", shard=2, at=DAY2)
    superseded = [
        balance(a0=9, start="z"),
        balance(a0=9, at=DAY2),
        balance(a0=9, start="Z", at=DAY2),
    ]
    result_df = run(
        history.latest_balance_versions,
        balance_feed=[*superseded, latest, balance(id=None)],
    )
    assert_result(result_df, INPUT_SCHEMAS["balance_feed"], latest)


def test_delta_compares_against_latest_delivery_only(run):
    feed = [
        balance(a0=5, a1=None, id=1),
        balance(a0=5, id=2),
        balance(a0=6, id=2, at=DAY2),
    ]
    lines = ["1|||100|5.00||2000|9|0"] * 2 + [
        f"{n}|||100|5|0|2000|1|0" for n in (2, 3, "")
    ]
    assert_result(
        run(
            deliveries.extract_delta,
            balance_feed=feed,
            file_lines=make_extract_rows("balance", *lines),
        ),
        "acctbalanceid long, change string, n_records long, last_staged_at timestamp_ntz",
        (1, "unchanged", 2, DAY1),
        (2, "changed", 1, DAY2),
        (3, "new", 1, None),
    )


def test_extract_diff_compares_counts_and_ignores_carriage_returns(run):
    lines = make_extract_rows("balance", "a\r", "b", "b", "") + make_extract_rows(
        "balance", "alone", shard=2
    )
    lines += make_extract_rows("balance", "b", "a", "c ", kind="valid_extract")
    assert_result(
        run(deliveries.diff_extract_copies, file_lines=lines),
        "feed string, shard int, content string, n_raw long, n_valid long",
        ("balance", 1, "b", 2, 1),
        ("balance", 1, "", 1, 0),
        ("balance", 1, "c ", 0, 1),
    )


def test_stream_creates_only_missing_headers(run):
    feed = [
        make_accumulator_row(code=code, at=staged_at)
        for code in (1, 2, 4)
        for staged_at in (DAY1, DAY2)
    ]
    tables = LOOKUPS | {
        "accumulator_feed": feed,
        "balance_headers": [(9101, 20000002, 5)],
    }
    result_df = run(feeds.stream_new_headers, **tables)
    assert_result(result_df, INPUT_SCHEMAS["balance_headers"], (9101, 1000002, 0))


def test_record_is_late_only_after_more_than_seven_days(run):
    start = "2024-01-01T23:59:59Z"
    feed = [
        balance(a0=1.5, start=start, at=datetime(2024, 1, 8, 23, 59, 59)),
        balance(a0=9, a1=2, flag=1, start=start, at=datetime(2024, 1, 9)),
        balance(a0=9, flag=3, start="2024-01-02T00:00:00Z"),
        balance(a0=9),
    ]
    assert_result(
        run(feeds.stream_daily_feed_totals, balance_feed=feed),
        "shard int, apply_day date, n_records long, n_late long, total_amount decimal(38,4)",
        (1, date(2024, 1, 1), 2, 1, 3.5),
        (1, date(2024, 1, 2), 1, 0, 0),
    )


def test_imputation_fits_exact_power_law(run):
    # For code 1, amount + 1 == (previous amount + 1) ** 2.
    training_rows = [
        make_accumulator_row(amount=3, before=1),
        make_accumulator_row(amount=8, before=2),
        make_accumulator_row(amount=-1, before=5),
    ]
    training_rows += [
        make_accumulator_row(code=2, amount=amount, before=1) for amount in (1, 2)
    ]
    rows_to_impute = [
        make_accumulator_row(1, 1, None, 4),
        make_accumulator_row(2, 1, None, -1),
        make_accumulator_row(3, 2, None, 1),
    ]
    result_df = run(
        amounts.impute_accumulator_amounts,
        accumulator_feed=training_rows + rows_to_impute,
    )
    assert result_df.dtypes[-2:] == [("n_training", "bigint"), ("estimate", "double")]
    actual = [
        (row.n_training, row.estimate) for row in result_df.orderBy("subskey").collect()
    ]
    assert actual == [(2, pytest.approx(24)), (2, None), (2, None)]


def test_outlier_detection_requires_at_least_thirty_amounts(run):
    feed = [*[balance(a0=1)] * 29, balance(a0=-100, id=7), balance(a0=0)]
    feed += [*[balance(code=5, a0=1)] * 28, balance(code=5, a0=100)]
    result_df = run(amounts.flag_amount_outliers, balance_feed=feed)
    assert result_df.dtypes[-2:] == [("amount", RAW), ("z_score", "double")]
    assert result_df.collect() == [(7, 100, 2000, -100, pytest.approx(math.sqrt(29)))]
