"""Tests that every job expressible in SQL returns the same result as its reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from carryover import crosscheck
from carryover.jobs import JOBS
from carryover.runtime.settings import BROADCAST_ROWS, HOT_KEY_ROWS, overridden
from tests.support import to_multiset, run_sql

JOBS_WITH_SQL = [name for name in JOBS if name in crosscheck.list_statement_names()]

# Force the large-table and skew code paths on tiny inputs, in a time zone with daylight saving time.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS: 6,
    BROADCAST_ROWS: 12,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_dir):
    return compare_selected(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    with overridden(spark, LARGE_SCALE_SETTINGS):
        return compare_selected(request, spark, awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_hot_keys(on_awkward_tables, name):
    on_awkward_tables[name].result()


def compare_selected(request, spark, data_dir):
    """Run the selected tests' comparisons concurrently and return their futures by job name.

    Each test re-raises its own failure by calling `result()` on its future.
    """
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_agrees, spark, data_dir, name)
            for name in job_names
        }


def assert_agrees(spark, data_dir, name):
    columns, expected = run_sql(data_dir, crosscheck.render_statement(name))
    result_df = JOBS[name](spark, data_dir)
    actual = result_df.collect()
    assert result_df.columns == columns
    assert value_types(actual) == value_types(expected)
    assert expected, "the tables should give the job something to find"

    if name == "stream_prepare_balances":
        # Sequence numbers depend on arrival order, so compare them separately from the other columns.
        key_indices = [
            columns.index(column) for column in ("accountkey", "rec_id2", "rec_id")
        ]
        other_indices = [i for i, column in enumerate(columns) if column != "rec_id"]
        for indices in (key_indices, other_indices):
            assert to_multiset(project(actual, indices)) == to_multiset(
                project(expected, indices)
            )
    elif result_df.dtypes[-1][1] == "double":
        for rows in (actual, expected):
            rows.sort(key=lambda row: repr(row[:-1]))
        assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
        estimates = (
            np.array([row[-1] for row in rows], float) for rows in (actual, expected)
        )
        np.testing.assert_allclose(*estimates, rtol=1e-9, equal_nan=True)
    else:
        assert to_multiset(actual) == to_multiset(expected)


def value_types(rows):
    """Return the Python types in each column, since ints, decimals and floats can compare equal."""
    return [set(map(type, column)) for column in zip(*rows)]


def project(rows, indices):
    return [[row[i] for i in indices] for row in rows]
