"""String formatting for factor levels, tier labels and scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from effectframe.functions.literals import constant


def format_level(value: Column, data_type: DataType) -> Column:
    """Format a factor level as a string that casts back to the same value; 2011.0 becomes ``2011``."""
    text = value.cast("string")
    if not isinstance(data_type, (DoubleType, FloatType)):
        return text
    integer_text = F.coalesce(
        value.try_cast("bigint").cast("string"), F.format_string("%.0f", value)
    )
    return F.when(value == F.rint(value), integer_text).otherwise(text)


def tier_label(tier_number: Column, labels: Sequence[str]) -> Column:
    """Look up the label for a 1-based tier number, returning null for a null tier."""
    return F.try_element_at(constant(labels, "array<string>"), tier_number)


def format_significant(value: Column, digits: int) -> Column:
    """Format a finite number in decimal notation to ``digits`` significant digits, without trailing fractional zeros."""
    scientific = F.format_string(f"%.{digits - 1}e", F.abs(value))
    mantissa_digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    exponent = F.substring_index(scientific, "e", -1).try_cast("int")
    zero = F.lit("0")
    padded = F.concat(
        F.repeat(zero, -exponent), mantissa_digits, F.repeat(zero, exponent)
    )
    decimal_text = F.overlay(padded, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, 0)
    sign = F.when(value < 0, "-").otherwise("")
    return F.concat(sign, F.regexp_replace(decimal_text, r"\.?0*$", ""))
