"""Expressions for legacy timestamps and validity periods, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull, lit, nullif, timestamp_add, when

from carryover.model import TIME

SECONDS_PER_DAY = 86_400

_CLEAN_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ?(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _strip_iso_markers(text: str) -> str:
    return f"replace(replace({text}, 'T'), 'Z')"


def clean_time(text: str) -> Column:
    """Remove every `T` and `Z` from a timestamp string, without inserting a separator."""
    return expr(_strip_iso_markers(text))


def epoch_seconds(text: str) -> Column:
    """Parse a raw or cleaned UTC timestamp string to epoch seconds, or null if it is unparseable.

    The string must contain a valid date (year 1 or later) and a complete time of day.
    """
    cleaned = _strip_iso_markers(text)
    separator = f"if({cleaned} RLIKE r'{_CLEAN_TIME_PATTERN}', 'T', NULL)"
    iso_utc = (
        f"concat(substr({cleaned}, 1, 10), {separator}, substr({cleaned}, -8), 'Z')"
    )
    return expr(f"unix_seconds(try_cast({iso_utc} AS timestamp_ltz))")


def is_unparseable_time(text: str) -> Column:
    """Return whether a timestamp string cannot be parsed; false for null."""
    is_nonstandard = expr(rf"{text} NOT RLIKE r'\A{TIME.usual}\z'")
    return when(is_nonstandard, isnull(epoch_seconds(text))).otherwise(False)


def has_unparseable_validity() -> Column:
    """Return whether a legacy record's `applytime` or `expiretime` is unparseable."""
    return is_unparseable_time("applytime") | is_unparseable_time("expiretime")


def epoch_to_utc(seconds: Column) -> Column:
    """Convert epoch seconds to a `TIMESTAMP_NTZ` in UTC."""
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def expiry_time() -> Column:
    """Return a sub-balance's expiry time, or null if it never expires (`valid_to` is null or 0)."""
    return nullif("valid_to", lit(0))
