"""Row-level numeric expressions: lenient parsing, rounding and bucketing into tiers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

# Accepted numeric formats. Spark's cast would also accept "1d", "NaN" and "0x1p3".
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(value: Column) -> Column:
    """Check whether a double is finite, using a predicate that can be pushed down to Parquet scans."""
    # Spark orders NaN above infinity, so the second comparison also excludes NaN.
    return (value > -math.inf) & (value < math.inf)


def finite(value: Column) -> Column:
    """Convert the value to a double, replacing NaN and infinities with null."""
    # x % inf is x when x is finite and NaN otherwise. Unlike a CASE, it evaluates x only once.
    return F.nanvl(value % math.inf, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, returning null for any other string."""
    return finite(F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))


def to_number(value: Column, data_type: DataType) -> Column:
    """Convert a string or numeric column to finite doubles, returning null for invalid values."""
    if isinstance(data_type, StringType):
        return parse_number(value)
    if isinstance(data_type, IntegralType):
        return value.cast("double")
    return finite(value)


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, with ties to even: 7.5 and 8.5 both round to 8."""
    # Adding zero normalises -0.0 to 0.0.
    return F.rint(value) + 0.0


def ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` in integer arithmetic to avoid floating-point off-by-one errors."""
    scaled = count * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", scaled, F.lit(fraction.denominator))


def tier(value: Column, lower_bounds: Sequence[float]) -> Column:
    """Return the 1-based tier: one plus the number of ascending ``lower_bounds`` <= the value. Nulls stay null."""
    tier_expr = F.when(value.isNull(), None)
    for tier_number, bound in enumerate(lower_bounds, start=1):
        tier_expr = tier_expr.when(value < bound, tier_number)
    return tier_expr.otherwise(len(lower_bounds) + 1)
