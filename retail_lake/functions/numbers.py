"""Numeric parsing and arithmetic helpers shared by all jobs."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, call_function, coalesce, lit, nullif, when

from retail_lake.functions.text import WHITE_SPACE, padded_pattern

# Fast path: nearly all values are short unpadded decimals, which need neither trimming nor an overflow check.
PLAIN_NUMBER = r"\A-?\d{1,18}+\.?+\d{0,18}+\z"
ANY_NUMBER = padded_pattern(r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?")

MAX_LONG = 2**63 - 1
COMPARISON_DECIMALS = 6

# A range bound: a number, a timestamp string, or None if unbounded.
Bound = float | str | None


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent, returning null for any other input.

    A plain cast would also accept ``1d``, ``0x1p3``, ``inf`` and ``nan``.
    """
    value = btrim(text, lit(WHITE_SPACE)).cast("double")
    return when(text.rlike(PLAIN_NUMBER), text.cast("double")).when(
        text.rlike(ANY_NUMBER), when(F.abs(value) < math.inf, value)
    )


def parse_integer(text: Column) -> Column:
    """Parse a number and truncate toward zero (``3.9`` to 3, ``-0.5`` to 0), returning null on 64-bit overflow."""
    # The cast clamps 2 ** 63 to MAX_LONG. No double equals MAX_LONG exactly, so that result indicates overflow.
    return nullif(parse_double(text).try_cast("long"), lit(MAX_LONG))


def is_within(value: Column, low: Bound = None, high: Bound = None) -> Column:
    """Check whether the value is within the inclusive bounds. Never true for null."""
    if low is None:
        return value.isNotNull() if high is None else value <= high
    return value >= low if high is None else value.between(low, high)


def null_if_out_of_range(
    value: Column, low: Bound = None, high: Bound = None
) -> Column:
    """Replace values outside the inclusive bounds with null."""
    return (
        value
        if low is None and high is None
        else when(is_within(value, low, high), value)
    )


def round_for_comparison(amount: Column | str) -> Column:
    """Round an amount to six decimals for ranking, so floating-point summation order cannot break a tie."""
    return F.round(amount, COMPARISON_DECIMALS)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return or_zero(F.sum(value))


def ceil_fraction(count: Column, numerator: int, denominator: int) -> Column:
    """Compute ``ceil(count * numerator / denominator)`` with integer arithmetic to avoid floating-point error."""
    return call_function("div", count * numerator + (denominator - 1), lit(denominator))
