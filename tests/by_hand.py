"""Row builders and assertions for tests with hand-computed expected results."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tests.support import to_multiset, make_file_rows

DAY1 = datetime(2024, 1, 1)
DAY2 = datetime(2024, 1, 2)
JAN_TEXT = "2020-01-01T00:00:00Z"
FEB_TEXT = "2020-02-01T00:00:00Z"
RAW = "decimal(24,4)"
MONEY = "decimal(30,8)"
TOTAL = "decimal(38,8)"


def exact(value):
    """Convert a float to a Decimal via its string form. Other values are returned unchanged."""
    return Decimal(str(value)) if isinstance(value, float) else value


def balance(
    key=100,
    code=2000,
    a0=0,
    a1=0,
    flag=0,
    *,
    id=1,
    start=None,
    end=None,
    res=0,
    shard=1,
    at=DAY1,
):
    """Build a `balance_feed` row."""
    return (id, start, end, key, exact(a0), exact(a1), code, 1, flag, res, shard, at)


def make_accumulator_row(
    key=500, code=1, amount=0, before=0, *, start=JAN_TEXT, shard=1, at=DAY1
):
    """Build an `accumulator_feed` row."""
    return (key, code, start, None, exact(amount), exact(before), 0, 1, None, shard, at)


def sub(
    group_id=1, sub_id=1, resource_id=764, amount=0, start=None, end=None, subtype=0
):
    """Build a `sub_balances` row."""
    return (group_id, sub_id, resource_id, exact(amount), start, end, subtype)


def make_extract_rows(feed, *records, shard=1, kind="extract"):
    """Build the `file_lines` rows for an extract file with a header line."""
    return make_file_rows(feed, kind, shard, "TITLE", *records)


def assert_result(actual_df: DataFrame, schema_ddl: str, *expected_rows: tuple) -> None:
    """Assert that a DataFrame has the expected column names, types and rows, ignoring row order."""
    expected_dtypes = [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema_ddl)
    ]
    assert actual_df.dtypes == expected_dtypes
    assert to_multiset(actual_df) == to_multiset(
        map(exact, row) for row in expected_rows
    )
