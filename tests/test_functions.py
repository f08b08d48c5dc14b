"""Tests for the column expressions, using Python's calendar and decimal modules as references."""

from __future__ import annotations

import calendar
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, lit

from carryover.functions.amounts import difference, to_whole_units, round_to_places
from carryover.functions.fields import (
    as_integer,
    decode_flag,
    format_record,
    zero_null_tokens,
)
from carryover.functions.times import epoch_seconds
from carryover.model import TIME
from carryover.runtime.settings import overridden
from tests.awkward_tables import INVALID_TIMESTAMPS, VALID_TIMESTAMPS, MAX_BIGINT


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def evaluate_on_text(spark, function, texts):
    return evaluate(spark, function("text"), "text string", [(text,) for text in texts])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_epoch_seconds_ignores_session_time_zone(spark, zone):
    digits = (re.sub(r"\D", "", text) for text in VALID_TIMESTAMPS)
    expected = [
        calendar.timegm([int(d[:4]), *map(int, re.findall("..", d[4:]))])
        for d in digits
    ]
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_on_text(spark, epoch_seconds, VALID_TIMESTAMPS) == expected


def test_unparseable_timestamps_return_null(spark):
    texts = [
        *INVALID_TIMESTAMPS,
        "",
        None,
        "2024-03-01T08:00:00Z\n",
        " 2024-03-01T08:00:00Z",
    ]
    assert set(evaluate_on_text(spark, epoch_seconds, texts)) == {None}


def test_common_timestamp_pattern_matches_exactly_the_days_of_a_non_leap_year():
    matched_days = {
        (month, day)
        for month in range(20)
        for day in range(40)
        if re.fullmatch(TIME.usual, f"2023-{month:02}-{day:02}T23:59:59Z")
    }
    calendar_days = map(
        date.fromordinal,
        range(date(2023, 1, 1).toordinal(), date(2024, 1, 1).toordinal()),
    )
    assert matched_days == {(day.month, day.day) for day in calendar_days}


def test_as_integer(spark):
    valid = {
        "007": 7,
        " +7 ": 7,
        "-0": 0,
        str(MAX_BIGINT): MAX_BIGINT,
        str(-MAX_BIGINT - 1): -MAX_BIGINT - 1,
    }
    invalid = ["7.0", "", "\t7", "7\n", "７", "1e3", str(MAX_BIGINT + 1), "+", None]
    assert evaluate_on_text(spark, as_integer, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_decode_flag_requires_exact_mask_match(spark):
    flags = ["010000000000000", "10000000000000", "000000000000000", "1", None]
    assert evaluate_on_text(spark, decode_flag, flags) == [1, 10**13, 0, 1, None]


def test_only_inner_null_tokens_become_zero(spark):
    line = "null|null|null| null|NULL|nulls|null"
    assert evaluate_on_text(spark, zero_null_tokens, [line]) == [
        "null|0|0| null|NULL|nulls|null"
    ]


def test_rounds_half_away_from_zero_at_any_scale(spark):
    amounts = [
        "1.005",
        "-1.005",
        "125",
        "-0.00000005",
        "0.49999999",
        "99999999999999999999.9999",
    ]
    rows = [
        (Decimal(amount), places) for amount in amounts for places in range(-25, 12)
    ]
    with localcontext(prec=60):
        expected = [
            a.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP) for a, places in rows
        ]
    rows += [(None, 2), (None, -30), (Decimal(1), None)]
    rounded = evaluate(spark, round_to_places("a", "n"), "a decimal(30,8), n int", rows)
    assert rounded == [*expected, None, None, None]


def test_scaling_and_subtraction_preserve_decimal_precision(spark):
    max_amount = Decimal("99999999999999999999.9999")
    scaled = to_whole_units(col("a"), lit(True))
    assert evaluate(spark, scaled, "a decimal(24,4)", [(max_amount,)]) == [
        max_amount / 10_000
    ]
    totals = [(Decimal("0.00000003"), Decimal("0.00000002"))]
    differences = evaluate(
        spark, difference(col("a"), col("b")), "a dec(38,8), b dec(38,8)", totals
    )
    assert differences == [Decimal("0.00000001")]


@pytest.mark.parametrize("ansi", [True, False])
def test_format_record_avoids_scientific_notation_and_keeps_empty_fields(spark, ansi):
    schema = "a long, b dec(30,8), c dec(30,8), d long"
    row = (None, Decimal(0), Decimal("-0.00000001"), None)
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        lines = evaluate(spark, format_record("abcd"), schema, [row])
    assert lines == ["|0.00000000|-0.00000001|"]
