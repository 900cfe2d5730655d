"""Expressions for parsing numeric strings and for summing and rounding monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    least,
    lit,
    nanvl,
    nullif,
    rint,
    signum,
    when,
)

_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"

# Doubles this large lack cent precision, so rounding is skipped.
_CENTS_PRECISION_LIMIT = 1e15


def finite_or_null(number: Column) -> Column:
    """Cast to double, returning null for NaN or infinity."""
    value = number.cast("double")
    return when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal as a double. Input like ``NaN``, ``$5`` or ``12,50`` returns null."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts to eight decimal places, independent of row order.

    Whole cents and the remainder, in millionths of a cent, are summed separately. Both are
    integers, so double addition is exact for totals up to 90 trillion currency units. Larger
    totals lose precision instead of overflowing.
    """
    cents = (col(amount) if isinstance(amount, str) else amount) * 100
    remainder = nanvl(rint((cents - rint(cents)) * 1e6), lit(0.0))
    return (F.sum(rint(cents)) + F.sum(remainder) / 1e6) / 100


def round_money(value: Column) -> Column:
    """Round to cents, half away from zero, matching decimal arithmetic.

    ``3 * 0.335`` is exactly 1.005 in decimal but may be slightly less in floating point. Before
    rounding, the value is shifted away from zero by an epsilon slightly larger than that error.
    """
    cents = value * 100
    epsilon = least(1e-7 + F.abs(cents) * 1e-13, lit(1e-3))
    rounded = rint(cents + signum(cents) * epsilon) / 100
    return when(
        F.abs(value) < _CENTS_PRECISION_LIMIT, normalize_negative_zero(rounded)
    ).otherwise(value)


def normalize_negative_zero(value: Column) -> Column:
    """Convert ``-0.0`` to ``0.0``, leaving all other doubles unchanged."""
    return value + 0.0


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def rounded_ratio(total: Column, count: Column) -> Column:
    """Divide an integer total by a count exactly, rounding half away from zero to two decimals."""
    divisor = nullif(count, lit(0))
    doubled_hundredths = F.abs(total).cast("decimal(30,0)") * 200
    hundredths = call_function("div", doubled_hundredths + divisor, divisor * 2)
    return normalize_negative_zero(signum(total) * hundredths / 100)


def rounded_mean(whole_numbers: Column | str) -> Column:
    """Aggregate the non-null integers to their mean, rounded as in ``rounded_ratio``."""
    return rounded_ratio(F.sum(whole_numbers), F.count(whole_numbers))
