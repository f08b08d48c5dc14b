"""Exact decimal arithmetic on amounts. Monetary values are never converted to floating point."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from carryover.model import BALANCE, Feed
from carryover.schemas import MONEY

# Legacy amounts have at most 8 decimal places after scaling and 20 integer digits, so rounding to
# a larger scale is a no-op and rounding to a smaller scale always gives zero.
_MAX_ROUNDING_SCALE = 8
_MIN_ROUNDING_SCALE = -21


def has_type_in(types: Iterable[int]) -> Column:
    """Return whether a balance record has one of the given legacy types; false for a null type."""
    return coalesce(col(BALANCE.code).isin(*types), lit(False))


def to_whole_units(amount: Column, in_ten_thousandths: Column) -> Column:
    """Cast an amount to `MONEY`, dividing it by 10,000 where `in_ten_thousandths` is true.

    Multiplies by 0.0001 because decimal division would lose precision.
    """
    return (
        when(in_ten_thousandths, amount * Decimal("0.0001"))
        .otherwise(amount)
        .cast(MONEY)
    )


def effective_amount(feed: Feed) -> Column:
    """Return a record's effective amount.

    For balances, the flag selects `amount0` or `amount1`; any other flag value gives null.
    """
    if feed is BALANCE:
        return expr("CASE interflagset WHEN 0 THEN amount0 WHEN 1 THEN amount1 END")
    return col("amount")


def round_to_places(amount: str, scale: str) -> Column:
    """Round an amount to a per-row scale, half away from zero. Null inputs give null.

    Spark only rounds decimals to a constant scale, so this builds one CASE branch per scale.
    """
    branches = " ".join(
        f"WHEN {scale} >= {n} THEN cast(round({amount}, {n}) AS {MONEY})"
        for n in range(_MAX_ROUNDING_SCALE, _MIN_ROUNDING_SCALE, -1)
    )
    return expr(
        f"CASE {branches} WHEN {scale} IS NOT NULL THEN cast({amount} * 0 AS {MONEY}) END"
    )


def total(amount: Column | str, scale: int = 8) -> Column:
    """Aggregate function: return the sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(f"decimal(38,{scale})")


def difference(left: Column, right: Column) -> Column:
    """Return `left - right` for two totals, preserving all eight decimal places.

    Spark reduces the scale by one when subtracting decimals of precision 38, so the operands are
    cast to precision 37, at the cost of one integer digit.
    """
    return left.cast("decimal(37,8)") - right.cast("decimal(37,8)")
