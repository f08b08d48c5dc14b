"""Edge case tests for the reports, checked against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from carryover.reports.assumptions import check_input_assumptions
from carryover.reports.deliveries import delivery_volume_check
from carryover.reports.history import balance_version_history
from carryover.reports.spot_checks import monetary_unit_sample
from carryover.reports.validity import daily_outstanding_balance, merge_validity_spans
from carryover.reports.waves import migration_units
from tests.support import to_multiset, write_tables


def nightly_timestamp(day):
    return datetime(2024, 1, day, 2)


def balance(amount, day, shard=1):
    return (
        1,
        None,
        None,
        100,
        amount,
        None,
        2000,
        1,
        0,
        0,
        shard,
        nightly_timestamp(day),
    )


def sub_balance(amount, valid_from=None, valid_to=None, number=1):
    return (1, number, 764, amount, valid_from, valid_to, 0)


def test_input_assumption_violations_are_counted(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        file_lines=[
            ("a", 1, "balance", "extract", 5, ""),
            ("a", 1, None, "extract", 1, "x"),
        ],
        balance_groups=[(1, 1, 1), (2, 1, 1), (2, 2, 1), (None, 1, 1)],
    )
    assert to_multiset(
        check_input_assumptions(spark, data_dir).filter("n_offending > 0")
    ) == to_multiset(
        [
            ("file_lines", "known_feed", 2, 1),
            ("file_lines", "known_shard", 2, 1),
            ("file_lines", "unique_key", 2, 2),
            ("balance_groups", "unique_key", 4, 3),
        ]
    )


def test_reverting_to_earlier_amount_starts_new_version(spark, tmp_path):
    rows = [
        balance(None, 1),
        balance(None, 2),
        balance(None, 3),
        balance(5, 3),
        balance(None, 4),
    ]
    history_df = balance_version_history(
        spark, write_tables(tmp_path, balance_feed=rows)
    )
    assert to_multiset(history_df.drop("acctbalanceid", "amount1")) == to_multiset(
        [
            (1, None, nightly_timestamp(1), nightly_timestamp(3), 2),
            (2, 5, nightly_timestamp(3), nightly_timestamp(4), 1),
            (3, None, nightly_timestamp(4), None, 1),
        ]
    )


def test_volume_check_covers_full_feed_date_range_for_each_shard(spark, tmp_path):
    rows = [
        balance(0, 1),
        balance(0, 9),
        *[balance(0, day, shard=2) for day in (7, 7, 8)],
    ]
    volume_df = delivery_volume_check(spark, write_tables(tmp_path, balance_feed=rows))
    verdicts = [
        row.verdict
        for row in volume_df.filter("shard = 2").orderBy("staged_day").collect()
    ]
    assert verdicts == [*["missing"] * 6, "ok", "spike", "missing"]


def test_merges_nested_overlapping_and_adjacent_validity_spans(spark, tmp_path):
    periods = [
        (10, 50),
        (20, 21),
        (50, 60),
        (61, 70),
        (65, None),
        (900, 901),
        (5, 5),
        (None, 99),
    ]
    data_dir = write_tables(
        tmp_path, sub_balances=[sub_balance(1, *period) for period in periods]
    )
    spans_df = merge_validity_spans(spark, data_dir).select(
        "span_from", "span_to", "n_rows"
    )
    assert to_multiset(spans_df) == to_multiset([(10, 60, 3), (61, 0, 3)])


def test_daily_balance_at_midnight_is_start_inclusive_and_end_exclusive(
    spark, tmp_path
):
    jan_1, jan_2 = 1672531200, 1672617600
    rows = [sub_balance(1, jan_1, jan_2), sub_balance(2, jan_1 + 1, jan_2 + 1)]
    daily_df = daily_outstanding_balance(
        spark, write_tables(tmp_path, sub_balances=rows), year=2023
    )
    assert daily_df.count() == 365
    assert to_multiset(
        daily_df.filter("n_valid > 0").select("balance_day", "total_bal")
    ) == to_multiset([(date(2023, 1, 1), 1), (date(2023, 1, 2), 2)])


def test_sample_selects_row_whose_running_total_reaches_sampling_point(spark, tmp_path):
    amounts = ["9999.99999999", "-0.00000001", "0", "0.00000001", "29999.99999999"]
    rows = [
        sub_balance(Decimal(amount), number=rec_id)
        for rec_id, amount in enumerate(amounts)
    ]
    sample_df = monetary_unit_sample(spark, write_tables(tmp_path, sub_balances=rows))
    hits_df = sample_df.select("rec_id", "running_total", "n_hits")
    assert to_multiset(hits_df) == to_multiset([(1, 10_000, 1), (4, 40_000, 3)])


def test_migration_units_connect_via_accounts_and_keys_but_not_missing_groups(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        balance_groups=[(1, None, 1), (2, 7, 1), (3, 7, 0), (4, None, 1), (5, None, 1)],
        balance_owners=[
            *(("10", "account", 1), (" 010", "account", 3)),
            ("10", "service", 4),
            *(("20", "account", 4), ("20", "account", 99), ("30", "account", 99)),
            ("30", "account", 5),
        ],
    )
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    assert to_multiset(migration_units(spark, data_dir)) == to_multiset(expected)
