"""Strict number parsing and exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    covar_pop,
    isnan,
    length,
    lit,
    nullif,
    regexp_extract,
    rtrim,
    stddev_pop,
    try_divide,
    when,
)

# Capture groups: integer digits, fractional digits, exponent. Possessive quantifiers keep matching linear-time.
_DECIMAL = r"^ *+[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"


def parse_double(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and surrounding spaces; otherwise return null.

    A plain cast would also accept `Infinity`, `1d` or `0x1p3`.
    """
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse an integral value that fits `integer_type`, such as `0540`, `4.0` or `1e3`; otherwise return null.

    The fractional part is checked on the digit string, because a double can't tell 4 from 4.00000000000000001.
    """
    integer_digits, fraction_digits, exponent = (
        regexp_extract(text, _DECIMAL, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = length(rtrim(concat(integer_digits, fraction_digits), lit("0")))
    decimal_point_pos = length(integer_digits) + when(exponent == "", 0).otherwise(
        exponent.try_cast("double")
    )
    return (
        when(~text.rlike(_DECIMAL), None)
        .when(last_nonzero_pos == 0, lit(0).cast(integer_type))
        .when(
            last_nonzero_pos <= decimal_point_pos,
            text.try_cast("decimal(19,0)").try_cast(integer_type),
        )
    )


def percent_of(part: Column, total: Column) -> Column:
    """Return 100 * part / total for two counts, rounded half to even to two decimals, or null if total is 0.

    Ties are detected with integer arithmetic, so floating-point error can't affect the rounding.
    """
    scaled = part.cast("bigint") * 10_000
    divisor = nullif(total.cast("bigint"), lit(0))
    basis_points = call_function("div", scaled, divisor)
    twice_remainder = scaled % divisor * 2
    should_round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (basis_points % 2 == 1)
    )
    return (basis_points + should_round_up.cast("int")) / 100


def has_multiple_values(value: Column) -> Column:
    """Aggregate: return whether a group has multiple distinct values. Unlike variance, this has no rounding error."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: return the Pearson correlation of non-null pairs. Null if x or y is constant, where `corr` raises."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y) & ~isnan(coefficient),
        clamp(coefficient, -1.0, 1.0),
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
