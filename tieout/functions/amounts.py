"""Exact arithmetic on monetary amounts and counts, with no floating-point operations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.schema import MONEY, MONEY_TOTAL


def signed_amount() -> Column:
    """Return a transaction's cash effect: `amount` for IN, `-amount` for OUT and zero for any other direction."""
    return F.expr(
        "CASE direction WHEN 'IN' THEN amount WHEN 'OUT' THEN -amount ELSE 0 END"
    )


def total(amount: Column | str) -> Column:
    """Aggregate function: return the sum of the amounts, or zero if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def mean_amount(amount: Column | str, count: Column | str | None = None) -> Column:
    """Aggregate function: return the mean, rounded to the cent.

    Avoids `avg`, which keeps only six decimal places and can cause double-rounding errors near half a cent.
    If `count` is given, each amount is a subtotal of that many values.
    """
    return _divide_to_two_decimals(
        F.sum(amount), F.count(amount) if count is None else F.sum(count)
    ).cast(MONEY)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage with two decimal places, or null if the denominator is zero."""
    return _divide_to_two_decimals(numerator * 100, denominator).cast("decimal(5,2)")


def _divide_to_two_decimals(dividend: Column, divisor: Column) -> Column:
    """Divide to two decimal places using integer division, rounding half away from zero. Assumes a positive divisor."""
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    hundredths = F.call_function(
        "div", dividend * 200 + rounding_offset, F.nullif(divisor * 2, F.lit(0))
    )
    return hundredths.cast("decimal(19,0)") / 100
