"""Exact arithmetic that keeps results independent of the order in which partitions are aggregated."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, when

MONEY_TYPE = "decimal(38,2)"
WIDE_INTEGER_TYPE = "decimal(38,0)"


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Uses a range comparison to allow predicate pushdown."""
    return (number > float("-inf")) & (number < float("inf"))


def to_money(amount: Column) -> Column:
    """Cast an amount to a decimal with two places, rounding half away from zero."""
    return amount.cast(MONEY_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning zero if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def floor_div(number: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity with full 64-bit precision."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Round the exact quotient to two decimal places, half away from zero. The denominator must be positive."""
    numerator = numerator.cast(MONEY_TYPE)
    denominator = denominator.cast(MONEY_TYPE)
    hundredths = call_function(
        "div", F.abs(numerator) * 200 + denominator, denominator * 2
    )
    return when(numerator < 0, -hundredths).otherwise(hundredths) / 100
