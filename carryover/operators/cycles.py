"""Derive dated usage cycles from usage counter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carryover.functions.times import epoch_seconds
from carryover.operators.frames import with_columns_computed_once


def get_dated_cycles(readings: DataFrame) -> DataFrame:
    """Add the start time as `valid_from` and drop readings with a null subscriber, code or start."""
    dated_df = with_columns_computed_once(
        readings, {"valid_from": epoch_seconds("applytime")}
    )
    return dated_df.filter(
        "subskey IS NOT NULL AND cumulateid IS NOT NULL AND valid_from IS NOT NULL"
    )
