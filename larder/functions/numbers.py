"""Numeric expressions. Quantities and money use exact decimals so results do not depend on summation order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import contains_only, trim_whitespace

QUANTITY_TYPE = "decimal(18,6)"

_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})?\z"
# Matches zero with any exponent, and negative exponents so large that expanding them would stall a task.
_ROUNDS_TO_ZERO_PATTERN = (
    r"^[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d+|(?:\d++\.?\d*+|\.\d++)[eE]-0*+\d{5,})\z"
)


def parse_number(text: Column) -> Column:
    """Parse a number such as ``+3``, ``.5`` or ``1e1`` to six decimal places, returning null if invalid.

    Thousands separators, units and values of 10^12 or more are treated as invalid rather than coerced.
    """
    trimmed = trim_whitespace(text)
    regex_fallback = F.when(trimmed.rlike(_ROUNDS_TO_ZERO_PATTERN), "0").when(
        trimmed.rlike(_NUMBER_PATTERN), trimmed
    )
    return (
        F.when(contains_only(text, "0123456789.-"), text)
        .otherwise(regex_fallback)
        .try_cast(QUANTITY_TYPE)
    )


def parse_currency(text: Column) -> Column:
    """Parse an amount such as ``$1,030.50`` or ``-$5.00``. Accounting-style parentheses yield null."""
    return parse_number(F.replace(F.replace(text, F.lit("$")), F.lit(",")))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(quantity: Column | str) -> Column:
    """Aggregate to an exact ``QUANTITY_TYPE`` sum, ignoring nulls. Return 0 if there are no values."""
    return zero_if_null(F.sum(quantity)).cast(QUANTITY_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(_to_double(numerator), _to_double(denominator))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to the given bounds."""
    return F.greatest(F.least(value, F.lit(upper_bound)), F.lit(lower_bound))


def array_sum(values: Column | str, sum_type: str = "double") -> Column:
    """Sum the elements of an array, returning 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(sum_type), lambda acc, value: acc + value)


def median_of_sorted(values: Column) -> Column:
    """Return the exact median of a sorted decimal array, averaging the middle two values for even lengths."""
    size = F.size(values)
    lower = F.get(values, F.shiftright(size - 1, 1))
    upper = F.get(values, F.shiftright(size, 1))
    return (lower + upper) * F.lit(Decimal("0.5"))


def percentile_of_sorted(values: Column, percent: int) -> Column:
    """Return the nearest-rank percentile of a sorted array, e.g. ``percent=90`` for p90."""
    return F.get(values, (F.ceil(F.size(values) * percent / 100) - 1).cast("int"))


def _to_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
