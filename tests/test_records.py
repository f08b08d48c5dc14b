"""Tests for line parsing and reject reasons. The malformed lines are synthetic."""

from __future__ import annotations

from decimal import Decimal

from carryover.model import ACCUMULATOR, SUB_BALANCES
from carryover.operators.records import parse_lines


def parse(spark, layout, lines):
    lines_df = spark.createDataFrame([(line,) for line in lines], "line_text string")
    return {row.line_text: row for row in parse_lines(lines_df, layout).collect()}


def test_chunk_lines_get_first_matching_reject_reason(spark):
    expected = {
        "1|2|3|4|5|6": None,
        "1|2|3|||\r": None,
        f"1|2|3|{'9' * 22}.{'9' * 8}|5|6": None,
        "": "blank",
        "  \r": "blank",
        "\t": "field_count",
        "1|2|3|4|5": "field_count",
        "x|2|3|4|5|6|": "field_count",
        "1|2|3|4|5|6\r\r": "bad_number",
        "1.0|2|3|4|5|6": "bad_number",
        "1|2|3|.|5|6": "bad_number",
        "1|2|3|1e-999999999|5|6": "bad_number",
        f"1|2|3|0{'9' * 22}|5|6": "bad_number",
        f"1|2|3|1.{'0' * 9}|5|6": "bad_number",
        f"|2|3|4|{2**63}|6": "bad_number",
        "1| |3|4|5|6": "missing_key",
    }
    parsed = parse(spark, SUB_BALANCES.layout, expected)
    assert {line: row.reason for line, row in parsed.items()} == expected


def test_bad_number_takes_precedence_over_bad_time(spark):
    expected = {
        "1|2|2024-02-29T00:00:00Z||3|4|0|5": None,
        "1|2|2023-02-29T00:00:00Z||3|4|0|5": "bad_time",
        "1|2|2023-02-29T00:00:00Z||3|null|0|5": "bad_number",
        f"1|2|soon||3|4|{2**63}|5": "bad_number",
    }
    parsed = parse(spark, ACCUMULATOR.layout, expected)
    assert {line: row.reason for line, row in parsed.items()} == expected


def test_fields_are_trimmed_and_cast(spark):
    (row,) = parse(spark, SUB_BALANCES.layout, [" 007 |+2|-3|-.5|  |6\r"]).values()
    assert [row[name] for name in SUB_BALANCES.fields] == [
        7,
        2,
        -3,
        Decimal("-0.5"),
        None,
        6,
    ]


def test_long_lines_are_validated_without_truncation(spark):
    padding = " " * 200_000
    expected = {
        f"1|2|3|4|5|{padding}6": None,
        f"{padding}|{padding}|3|4|5|{padding}x": "bad_number",
        "1|" * 200_000: "field_count",
    }
    parsed = parse(spark, SUB_BALANCES.layout, expected)
    assert [parsed[line].reason for line in expected] == list(expected.values())
