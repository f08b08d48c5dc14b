"""Column expressions for parsing and formatting pipe-delimited lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, regexp_count, regexp_replace

from carryover.model import INTEGER

# The two legacy flag masks, which select the first or second amount as the effective amount.
FIRST_AMOUNT_MASK = "000000000000000"
SECOND_AMOUNT_MASK = "010000000000000"

_INNER_NULL_TOKEN = r"(?<=\|)null(?=\|)"


def strip_carriage_return(text: str) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return expr(
        rf"if(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"
    )


def as_integer(text: str) -> Column:
    """Parse text as a 64-bit integer, returning null if it is invalid.

    Accepts leading zeros and surrounding spaces; rejects tabs, decimal points and non-ASCII digits.
    """
    pattern = rf"\A *+{INTEGER.pattern} *+\z"
    return expr(f"if({text} RLIKE r'{pattern}', try_cast({text} AS bigint), NULL)")


def is_known_mask(text: str) -> Column:
    """Return whether a flag exactly matches one of the two known masks."""
    return expr(text).isin(FIRST_AMOUNT_MASK, SECOND_AMOUNT_MASK)


def decode_flag(text: str) -> Column:
    """Decode the two known masks to 0 and 1. Any other integer keeps its value."""
    return expr(f"if({text} = '{SECOND_AMOUNT_MASK}', 1, try_cast({text} AS bigint))")


def count_null_tokens(text: str) -> Column:
    """Count the fields equal to the literal `null`, excluding a line's first and last fields."""
    return regexp_count(expr(text), lit(_INNER_NULL_TOKEN))


def zero_null_tokens(text: str) -> Column:
    """Replace literal `null` fields with 0, excluding a line's first and last fields."""
    return regexp_replace(expr(text), _INNER_NULL_TOKEN, "0")


def format_record(columns: Iterable[str]) -> Column:
    """Concatenate columns into a pipe-delimited line, writing nulls as empty fields.

    `try_cast` formats decimals without scientific notation, regardless of the session's ANSI mode.
    """
    return concat_ws(
        "|", *(expr(f"coalesce(try_cast({c} as string), '')") for c in columns)
    )
