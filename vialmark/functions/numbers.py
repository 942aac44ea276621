"""Exact decimal arithmetic on prices.

Rounding is half away from zero. These functions never raise: unparseable text, division by zero
and overflow all return null, whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftright, try_divide, try_mod, when
from pyspark.sql.types import DecimalType

PRICE = DecimalType(18, 4)
CENTS = DecimalType(18, 2)
MEDIAN = DecimalType(19, 5)
RATIO = DecimalType(10, 4)
FRACTION = DecimalType(22, 8)

NOT_AVAILABLE = "NA"

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = rf"\A *+{_DECIMAL_PATTERN} *+\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"\A *+{_DECIMAL_PATTERN}[eE][+-]?[0-9]++ *+\z"

# Below this divisor, Spark's quotient has enough decimal places to avoid double-rounding errors.
_SMALL_DIVISOR = 10_000


def read_number(text: Column) -> Column:
    """Parse text such as ``' 12.5 '`` or ``'1.2E+03'`` as a ``PRICE`` decimal; null if invalid."""
    value = text.try_cast(PRICE)
    # The decimal cast would expand an exponent such as E-999999999 digit by digit.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-5
    scientific = when(is_near_zero, 0).otherwise(value)
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), value).when(
        text.rlike(_SCIENTIFIC_NUMBER_PATTERN), scientific
    )


def null_if_zero(number: Column) -> Column:
    """Replace zero with null."""
    return when(number != 0, number)


def divide_half_up(
    dividend: Column, divisor: Column, result_type: DecimalType
) -> Column:
    """Return the exact quotient, rounded once to ``result_type``.

    Spark rounds a decimal quotient to fit 38 digits, which can cause a double-rounding error when
    the divisor is large. In that case, subtract the remainder beyond one extra decimal place
    first, so that the division itself is exact.
    """
    guard_digit_unit = Decimal(1).scaleb(-result_type.scale - 1)
    truncated_dividend = dividend - try_mod(dividend, divisor * guard_digit_unit)
    dividend = when(F.abs(divisor) < _SMALL_DIVISOR, dividend).otherwise(
        truncated_dividend
    )
    return try_divide(dividend, divisor).try_cast(result_type)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the ratio of two prices, rounded to four decimal places."""
    return divide_half_up(dividend, divisor, RATIO)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``, rounded to four decimal places."""
    return divide_half_up((current - previous) * 100, previous, RATIO)


def fractional_change(current: Column, previous: Column) -> Column:
    """Return the fractional change from ``previous``, rounded to eight decimal places."""
    return divide_half_up(current - previous, previous, FRACTION)


def mean(values: Column, result_type: DecimalType) -> Column:
    """Aggregate non-null values to their mean. Unlike ``avg`` plus a cast, this rounds once."""
    return divide_half_up(F.sum(values), F.count(values), result_type)


def midpoint(lower: Column, upper: Column) -> Column:
    """Return the unrounded midpoint of two prices."""
    return ((lower + upper) * Decimal("0.5")).cast(MEDIAN)


def median_positions(count: Column) -> tuple[Column, Column]:
    """Return the two 1-based middle positions of ``count`` values; equal if the count is odd."""
    return shiftright(count + 1, 1), shiftright(count + 2, 1)


def format_price(price: Column) -> Column:
    """Format a price for history: two decimal places, or ``NA``. Parseable by `read_number`."""
    return coalesce(price.try_cast(CENTS).cast("string"), lit(NOT_AVAILABLE))
