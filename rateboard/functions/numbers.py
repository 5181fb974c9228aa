"""Numeric parsing and exact decimal division."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, signum, try_divide, when

AMOUNT_TYPE = "decimal(20,6)"

# Plain or scientific notation in ASCII digits, with optional surrounding spaces.
NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d{1,3})? *+\z"
# Zero with an exponent, such as 0e99, which the cast incorrectly treats as an overflow.
SCALED_ZERO_PATTERN = r"\A[ +\-0.]++[eE]"

# For smaller divisors, a quotient is either an exact rounding tie or more than 5e-16 from one.
LARGE_DIVISOR = 10**7


def to_number(text: Column) -> Column:
    """Parse a price or markup, rounded to six decimal places.

    Return null for invalid input, including NaN, separators, percent signs, non-ASCII digits and
    magnitudes of 10^14 or more.
    """
    number = coalesce(
        text.try_cast(AMOUNT_TYPE), when(text.rlike(SCALED_ZERO_PATTERN), 0)
    )
    return when(text.rlike(NUMBER_PATTERN), number)


def or_zero(amount: Column) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def divide_to_hundredths(dividend: Column, divisor: Column) -> Column:
    """Divide by a price and round to two decimals, ties away from zero; null if the price is 0.

    Spark first rounds the quotient to 15 decimals. With a large divisor, a value just below a tie
    can round up to it, so those results are multiplied back to detect double rounding.
    """
    dividend = dividend.cast("decimal(23,6)")
    divisor = divisor.cast(AMOUNT_TYPE)
    rounded = F.round(try_divide(dividend, divisor), 2)
    scaled_lower_bound = (F.abs(rounded) * 200 - 1).cast("decimal(26,0)")
    is_overestimate = scaled_lower_bound * F.abs(divisor) > F.abs(dividend) * 200
    adjusted = when(
        is_overestimate, rounded - signum(rounded).cast("int") * Decimal("0.01")
    )
    corrected = when(F.abs(divisor) >= LARGE_DIVISOR, adjusted)
    return coalesce(corrected, rounded).cast("decimal(25,2)")
