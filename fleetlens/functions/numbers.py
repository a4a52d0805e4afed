"""Safe division, exact rounding, and storage unit conversions."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, greatest, least, lit, try_divide, when
from pyspark.sql.types import DecimalType

from fleetlens.functions.columns import Operand, as_column

KB_PER_PAGE = 8
PAGES_PER_MB = 128
BYTES_PER_KB = 1024
BYTES_PER_MB = 1024 * 1024
KB_PER_GB = 1024 * 1024


def wide(whole_number: Operand) -> Column:
    """Cast an integer to a wide decimal so that sums and products of counters cannot overflow."""
    return as_column(whole_number).cast("decimal(24,0)")


def safe_divide(
    numerator: Operand, denominator: Operand, if_zero: float | None = None
) -> Column:
    """Divide as doubles, returning ``if_zero`` when the denominator is 0."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    quotient = numerator.cast("double") / denominator.cast("double")
    return when(denominator == 0, if_zero).otherwise(quotient)


def percent(part: Operand, total: Operand) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null when ``total`` is 0."""
    return safe_divide(as_column(part) * 100.0, total)


def safe_int_divide(
    numerator: Operand, denominator: Operand, if_zero: int | None = None
) -> Column:
    """Return the truncated integer quotient, or ``if_zero`` when the denominator is 0."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    quotient = call_function("div", numerator, denominator)
    return when(denominator == 0, if_zero).otherwise(quotient)


def rounded_ratio(
    numerator: Operand, denominator: Operand, places: int, digits: int = 20
) -> Column:
    """Divide two integers and round half up; null when the denominator is 0.

    Decimal division also rounds, and double rounding can give the wrong result near a tie. Spark
    divides maximum-precision decimals at a scale of 6, so the last requested digit is shifted to
    the sixth decimal place, making the division the only rounding step.
    """
    scale_factor = 10 ** (6 - places)
    quotient = try_divide(
        as_column(numerator).cast("decimal(38,0)"), wide(denominator) * scale_factor
    )
    return (quotient * scale_factor).cast(DecimalType(digits, places))


def rounded_percent(
    part: Operand, total: Operand, places: int, digits: int = 20
) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up; null when ``total`` is 0."""
    return rounded_ratio(wide(part) * 100, total, places, digits)


def pages_to_mb(pages: Operand, digits: int = 20) -> Column:
    """Convert a page count to MB, rounded half up to two decimal places."""
    return (wide(pages) / PAGES_PER_MB).cast(DecimalType(digits, 2))


def amount_in_bracket(value: Operand, low: int, high: int | None = None) -> Column:
    """Return the portion of ``value`` between ``low`` and ``high``, as in a tax bracket."""
    value = as_column(value)
    capped = value if high is None else least(value, lit(high))
    return greatest(capped - low, lit(0))
