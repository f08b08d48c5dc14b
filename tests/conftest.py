"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os

import pytest

from carryover.runtime.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables

pytest.register_assert_rewrite("tests.by_hand")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "carryover tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables. Omitted tables are empty."""
    return lambda job, **tables: job(spark, write_tables(tmp_path / "given", **tables))


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
