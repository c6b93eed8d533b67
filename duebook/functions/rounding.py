"""Rounding for reports: use exact decimal arithmetic and cast only the final result to double."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_DECIMAL = "decimal(38,2)"
_MAX_PLACES = 5


def round_half_up(amount: Column, places: int) -> Column:
    """Round a decimal amount, with ties away from zero, and cast it to double."""
    return F.round(amount, places).cast("double")


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the exactly rounded quotient of two counts or amounts; null if the denominator is zero.

    Decimal division rounds its last digit, which can turn 0.0499999996 into 0.05. Subtracting the
    remainder first truncates the quotient to ``places + 1`` decimals and avoids double rounding.
    """
    if places > _MAX_PLACES:
        raise ValueError(
            f"a wide decimal quotient is exact to at most {_MAX_PLACES} places"
        )
    factor = 10 ** (places + 1)
    dividend = numerator.cast(_WIDE_DECIMAL) * factor
    divisor = denominator.cast(_WIDE_DECIMAL)
    return round_half_up(
        F.try_divide(dividend - F.try_mod(dividend, divisor), divisor * factor), places
    )


def percent(part: Column, total: Column, places: int) -> Column:
    """Return ``part`` as an exactly rounded percentage of ``total``; null if ``total`` is zero."""
    return rounded_ratio(part.cast(_WIDE_DECIMAL) * 100, total, places)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double; null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
