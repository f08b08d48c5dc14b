"""Tests for the monetary reports, checked against hand-computed results."""

from __future__ import annotations

from carryover.reports import integrity, previews, reconciliation, validity
from tests.by_hand import MONEY, TOTAL, assert_result, balance, make_extract_rows, sub
from tests.support import make_file_rows
from tests.worked_example import ENDLESS, LOOKUPS

CUTOVER = 1719792000


def test_control_totals_round_half_away_from_zero(run):
    feed = [
        balance(a0=10050),
        balance(a0=7, a1=-50, flag=1, shard=2),
        balance(a0=9, flag=5, shard=2),
        balance(code=7, a0=3),
        balance(code=8, a0=3),
    ]
    resource_map = [(2000, "balance", 764, 2, None), (7, "balance", 9, None, None)]
    resource_map += [(8, "balance", None, 0, None), (8, "accumulator", 9, 0, None)]
    assert_result(
        run(
            reconciliation.conversion_control_totals,
            balance_feed=feed,
            resource_map=resource_map,
        ),
        "resource_id long, shard int, n_records long, n_valueless long, "
        f"exact_total {TOTAL}, rounded_total {TOTAL}, rounding_change {TOTAL}",
        (764, 1, 1, 0, -1.005, -1.01, -0.005),
        (764, 2, 2, 1, 0.005, 0.01, 0.005),
        (764, None, 3, 1, -1, -1, 0),
        (9, 1, 1, 1, -3, 0, 3),
        (9, None, 1, 1, -3, 0, 3),
    )


def test_reconciliation_assigns_one_of_four_verdicts_per_account(run):
    amounts = {1: 10000, 2: 10050, 3: 10000, 4: 10000, "": 10000}
    lines = [f"1|||{key}|{amount}|0|2000|1|0" for key, amount in amounts.items()]
    owners = [(key, "account", group_id) for group_id, key in enumerate("1233")]
    tables = LOOKUPS | {
        "balance_owners": owners,
        "balance_groups": [(g, 1, 1) for g in range(4)],
    }
    file_lines = make_extract_rows("balance", *lines, "1|||1|5|0|5001|1|0")
    assert_result(
        run(reconciliation.reconcile_source_to_target, file_lines=file_lines, **tables),
        f"accountkey long, n_records long, legacy_total {TOTAL}, n_loaded long, "
        f"loaded_total {TOTAL}, difference {TOTAL}, verdict string",
        (1, 1, -1, 1, -1, 0, "equal"),
        (2, 1, -1.005, 1, -1.01, -0.005, "differs"),
        (3, 1, -1, 2, -2, -1, "multiplied"),
        (4, 1, -1, 0, 0, 1, "short"),
    )


def test_roll_forward_closing_equals_opening_plus_loaded_plus_moved(run):
    subs = [sub(1, 1, 765, 10), sub(1, 1, 764, None), sub(1, 1, None, 4)]
    lines = make_file_rows(
        "balance", "sub_chunk", 1, "1|1|765|99||", "2|1|765|5||", "2|1|765|77||", "x"
    )
    step_columns = (
        f"{step}_rows long, {step}_total {TOTAL}"
        for step in ("opening", "loaded", "moved")
    )
    assert_result(
        run(reconciliation.load_roll_forward, sub_balances=subs, file_lines=lines),
        f"resource_id long, {', '.join(step_columns)}, closing_rows long, closing_total {TOTAL}",
        (765, 1, 10, 1, 5, -2, -15, 0, 0),
        (764, 1, 0, 0, 0, 2, 15, 3, 15),
        (None, 1, 4, 0, 0, 0, 0, 1, 4),
    )


def test_validity_at_cutover_is_start_inclusive_and_end_exclusive(run):
    subs = [
        sub(amount=1, end=CUTOVER),
        sub(amount=2, start=CUTOVER + 1, end=5),
        sub(amount=4, start=CUTOVER, end=CUTOVER + 1),
        sub(amount=8, end=0),
        sub(amount=16, start=CUTOVER + 1),
        sub(2, amount=None, end=ENDLESS),
        sub(None, amount=32),
    ]
    assert_result(
        run(validity.balances_at_cutover, sub_balances=subs),
        f"obj_id0 long, resource_id long, n_live long, live_total {TOTAL}, "
        f"expired_total {TOTAL}, future_total {TOTAL}, next_expiry long",
        (1, 764, 2, 12, 3, 16, CUTOVER + 1),
        (2, 764, 1, 0, 0, 0, None),
    )


def test_credit_breach_requires_total_strictly_outside_bounds(run):
    amounts = {1: 10, 2: 10.5, 3: -7, 4: 99, 5: None}
    result = run(
        validity.credit_limit_breaches,
        sub_balances=[
            *(sub(g, amount=a) for g, a in amounts.items()),
            sub(1, 2, 764, 5, end=1),
        ],
        balance_headers=[
            (1, 764, 1),
            (2, 764, 1),
            (2, 764, 1),
            (3, 764, 1),
            (4, 764, 2),
            (5, 764, 2),
        ],
        credit_profiles=[(1, 201, -5, 10, 0, "|"), (2, 201, 1, None, 0, "|")],
    )
    assert_result(
        result,
        f"obj_id0 long, resource_id long, credit_profile long, live_total {TOTAL}, "
        f"breach string, excess {TOTAL}",
        (2, 764, 1, 10.5, "over_limit", 0.5),
        (3, 764, 1, -7, "under_floor", 2),
    )


def test_change_log_lists_only_changed_values(run):
    subs = [
        sub(1, 1, 765, end=ENDLESS),
        sub(None, None, 765),
        sub(1, None, 20000001, 3),
        sub(1, 1, 20000000, 3, end=ENDLESS + 1),
    ]
    assert_result(
        run(previews.correction_change_log, sub_balances=subs),
        "obj_id0 long, rec_id long, rec_id2 long, column_name string, "
        f"old_value {MONEY}, new_value {MONEY}",
        (1, 1, 765, "valid_to", ENDLESS, 0),
        (1, 1, 765, "subtype", 0, 1),
        (1, 1, 765, "rec_id", 1, 1000),
        (1, 1, 765, "rec_id2", 765, 764),
        (None, None, 765, "rec_id2", 765, 764),
        (1, None, 20000001, "subtype", 0, None),
        (1, None, 20000001, "current_bal", 3, -3),
    )


def test_valueless_balances_reports_only_loadable_records(run):
    loadable = [
        balance(a0=1, a1=2, flag=None),
        balance(a0=4, flag=7),
        balance(a0=None, a1=3),
    ]
    dropped = [balance(400, flag=7), balance(7, flag=7), balance(flag=7, end="soon")]
    assert_result(
        run(
            previews.valueless_balances,
            balance_feed=[*loadable, *dropped, balance()],
            **LOOKUPS,
        ),
        "acctbalancetype long, cause string, n_records long, "
        "total_amount0 decimal(38,4), total_amount1 decimal(38,4)",
        (2000, "unknown_flag", 2, 5, 2),
        (2000, "missing_amount", 1, 0, 3),
    )


def test_missed_endless_expiries_start_one_day_before_sentinel(run):
    expiries = [
        ENDLESS,
        ENDLESS - 86401,
        ENDLESS - 86400,
        ENDLESS + 1,
        ENDLESS + 1,
        None,
    ]
    assert_result(
        run(
            previews.missed_endless_expiries,
            sub_balances=[sub(amount=2, end=e) for e in expiries],
        ),
        f"resource_id long, valid_to long, n_rows long, n_groups long, total_bal {TOTAL}",
        (764, ENDLESS - 86400, 1, 1, 2),
        (764, ENDLESS + 1, 2, 1, 4),
    )


def test_fold_collisions_ignore_duplicates_within_one_resource(run):
    subs = [sub(1, 1, 765, 2), sub(1, 1, 765, None), sub(1, 1000, 764, 9)]
    subs += [
        sub(2, 1, 765),
        sub(2, 1, 765),
        sub(2, 999),
        sub(None, 1, 765),
        sub(None, 1000),
    ]
    assert_result(
        run(previews.fold_collisions, sub_balances=subs),
        f"obj_id0 long, new_rec_id long, n_moving long, n_staying long, moving_total {TOTAL}",
        (1, 1000, 2, 1, 2),
    )


def test_null_key_rows_are_excluded_from_other_integrity_checks(run):
    result = run(
        integrity.check_target_integrity,
        balance_groups=[(1, 1, 1), (2, 1, 1)],
        balance_headers=[
            (1, 764, 0),
            (1, 764, 9),
            (2, 764, None),
            (3, 764, 0),
            (None, 764, 9),
        ],
        sub_balances=[sub(1), sub(1), sub(1, 2), sub(2, None), sub(3), sub(4)],
    )
    assert_result(
        result,
        "problem string, obj_id0 long, resource_id long, n_rows long",
        ("null_header_key", None, 764, 1),
        ("null_sub_key", 2, 764, 1),
        ("repeated_header", 1, 764, 2),
        ("repeated_sub", 1, 764, 2),
        ("unknown_profile", 1, 764, 1),
        ("header_without_sub", 2, 764, 1),
        ("unknown_group", 3, 764, 1),
        ("sub_without_header", 4, 764, 1),
    )
