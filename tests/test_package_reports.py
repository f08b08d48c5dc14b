"""Tests for the deal, package and credit profile reports, checked against hand-computed results."""

from __future__ import annotations

from carryover.reports import packages
from tests.by_hand import MONEY, assert_result

TABLES = {
    "balance_groups": [(1, 10, 1), (2, 20, 2), (3, 10, 0), (4, None, 1), (5, 10, None)],
    "purchases": [
        (10, 1, 1),
        (10, 1, 1),
        (10, 2, 1),
        (20, 3, 1),
        (20, 4, 1),
        (20, 1, 2),
        (None, 1, 1),
    ],
    "catalog_entries": [
        (1, "deal", "Gold"),
        (2, "deal", "Gold"),
        (3, "deal", "gold"),
        (4, "deal", None),
        (1, "package", "Gold"),
        (2, "package", None),
    ],
    "credit_limits": [
        (7, 1, 5, 100, 0, "a"),
        (7, 1, None, 10, 0, None),
        (8, 1, 5, 100, 0, "a"),
        (8, 1, 5, 100, 0, "b"),
        (8, 1, 5, 100, 0, "b"),
        (9, 2, None, None, 0, None),
        (9, 3, 1, 1, 1, "no package"),
    ],
    "credit_profiles": [
        (4, 201, 5, 100, 0, "|a"),
        (3, 201, 5, 100, 0, "|a"),
        (6, 201, None, None, 0, "|"),
    ],
}


def test_deals_are_deduplicated_by_exact_name_including_null(run):
    assert_result(
        run(packages.active_group_deals, **TABLES),
        "obj_id0 long, deal_name string",
        (1, "Gold"),
        (2, "gold"),
        (2, None),
    )


def test_best_profile_prefers_null_floor_and_breaks_ties_by_lowest_id(run):
    assert_result(
        run(packages.best_credit_profiles, **TABLES),
        f"obj_id0 long, resource_id long, credit_profile long, credit_floor {MONEY}, "
        "n_profiles long",
        (1, 7, 6, None, 3),
        (1, 8, 3, 5, 2),
    )


def test_unmatched_limits_are_deduplicated_and_flag_apparent_coverage(run):
    assert_result(
        run(packages.unmatched_package_limits, **TABLES),
        f"package_id long, resource_id long, credit_floor {MONEY}, credit_limit {MONEY}, "
        "credit_thresholds long, credit_thresholds_fixed string, looks_covered boolean, "
        "n_accounts long",
        (1, 8, 5, 100, 0, "b", True, 1),
        (2, 9, None, None, 0, None, False, 0),
    )
