"""Regression tests for the physical plan properties that the jobs need to scale."""

from __future__ import annotations

import re

import pytest

from carryover.jobs import JOBS
from carryover.model import BALANCE
from carryover.operators.corrections import correct_balances, negate_counters
from carryover.operators.extracts import Extracts, to_staged_records
from carryover.runtime.settings import overridden
from carryover.sources.warehouse import Warehouse
from tests.support import get_query_plan

REPORTS = [
    name for name, job in JOBS.items() if job.__module__.startswith("carryover.reports")
]

# The JVM doesn't JIT-compile methods above this size, so they run many times slower.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture(autouse=True)
def as_if_no_table_were_small(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def tables(spark, sample_dir):
    return Warehouse(spark, sample_dir)


def test_sub_balance_corrections_use_one_scan_and_no_shuffle(tables):
    plan = get_query_plan(negate_counters(correct_balances(tables["sub_balances"])))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_staging_pushes_down_filters_and_evaluates_regex_once(tables):
    staged_df = to_staged_records(
        Extracts.find(tables["file_lines"]).records(BALANCE), BALANCE
    )
    plan = get_query_plan(staged_df, "formatted")
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    assert (
        "EqualTo(feed,balance)" in pushed_filters
        and "GreaterThan(line_no,1)" in pushed_filters
    )
    assert plan.count(BALANCE.layout.usual) == 1

    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(staged_df, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_top_accounts_are_limited_before_shuffle(spark, sample_dir):
    plan = get_query_plan(JOBS["top_accounts_by_resource"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)
