"""Tests for column expressions and aggregate functions."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from effectframe.functions.aggregates import (
    min_by_error,
    min_by_score,
    pearson_corr,
    rmse,
    strict_mean,
)
from effectframe.functions.dates import utc_date
from effectframe.functions.literals import double_sql
from effectframe.functions.numeric import (
    ceil_fraction,
    finite,
    is_finite,
    parse_number,
    round_half_even,
    tier,
)
from effectframe.functions.text import format_significant, format_level, tier_label
from tests.made_up import frame


def assert_maps(spark, func, data_type, expected):
    df = frame(spark, [(value,) for value in expected], f"value {data_type}")
    results = [row[0] for row in df.select(func(F.col("value"))).collect()]
    assert dict(zip(expected, results, strict=True)) == expected


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    valid = {
        " 7.5 ": 7.5,
        "1e3": 1000,
        "+9": 9,
        ".5": 0.5,
        "6.": 6,
        "65E-1": 6.5,
        "-2": -2,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e5",
        "1e",
        "tbd",
        "7,5",
        "1d",
        "8f",
        "NaN",
        "Infinity",
        "1e999",
    ]
    invalid += ["0x8", "７", "7\n", "\t7", "1" * 50_000 + "x"]
    assert_maps(spark, parse_number, "string", valid | dict.fromkeys(invalid))


def test_non_finite_values_become_null(spark):
    finite_values = [0.0, -1.25, 1.7976931348623157e308, 5e-324]
    non_finite = [math.nan, math.inf, -math.inf]
    assert_maps(
        spark,
        finite,
        "double",
        {value: value for value in finite_values} | dict.fromkeys([*non_finite, None]),
    )
    assert_maps(
        spark,
        is_finite,
        "double",
        dict.fromkeys(finite_values, True) | dict.fromkeys(non_finite, False),
    )


def test_rounds_half_to_even(spark):
    assert_maps(
        spark,
        round_half_even,
        "double",
        {7.5: 8, 8.5: 8, 0.5: 0, -2.5: -2, 8.51: 9, None: None},
    )
    assert_maps(
        spark,
        lambda value: round_half_even(value).cast("string"),
        "double",
        {-0.2: "0.0"},
    )


def test_tier_includes_lower_bound_and_propagates_null(spark):
    assert_maps(
        spark,
        lambda value: tier(value, [0.1, 1.0]),
        "double",
        {-1.0: 1, 0.1: 2, 0.99: 2, 1.0: 3, None: None},
    )
    assert_maps(
        spark,
        lambda number: tier_label(number, ["low", "high"]),
        "int",
        {2: "high", None: None},
    )


def test_ceil_fraction_avoids_floating_point_error(spark):
    expected = {0: 0, 1: 1, 100: 7, 101: 8, 10**17 + 1: 7 * 10**15 + 1}
    assert_maps(
        spark, lambda count: ceil_fraction(count, Fraction(7, 100)), "bigint", expected
    )


def test_format_level_omits_decimal_point_for_whole_numbers(spark):
    expected = {
        2011.0: "2011",
        -0.0: "0",
        2003.5: "2003.5",
        1e10: "10000000000",
        1e20: "1" + "0" * 20,
        None: None,
    }
    assert_maps(
        spark, lambda value: format_level(value, DoubleType()), "double", expected
    )


def test_format_significant_rounds_to_six_digits_without_scientific_notation(spark):
    expected = {
        0.625: "0.625",
        0.78712349: "0.787123",
        0.99999951: "1",
        0.0: "0",
        120.0: "120",
        1234567.0: "1234570",
        -12.3456789: "-12.3457",
        1.2345678e-9: "0.00000000123457",
        None: None,
    }
    assert_maps(spark, lambda value: format_significant(value, 6), "double", expected)


def test_utc_date_truncates_timestamps_in_utc(spark):
    expected = {
        datetime(2021, 3, 1, 23, 59, 59, 999_999, UTC): date(2021, 3, 1),
        datetime(2021, 3, 2, tzinfo=UTC): date(2021, 3, 2),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC): date(1969, 12, 31),
    }
    assert_maps(spark, utc_date, "timestamp", expected)


def test_doubles_round_trip_through_sql_literals(spark):
    values = (0.1 + 0.2, -1e-300, math.inf, None)
    assert tuple(spark.range(1).selectExpr(*map(double_sql, values)).first()) == values


def test_mean_and_rmse_propagate_nulls_unless_skipped(spark):
    value = F.col("value")
    df = frame(spark, [(3.0,), (-4.0,), (None,)], "value double")
    assert df.agg(
        strict_mean(value), rmse(value), rmse(value, skip_nulls=True)
    ).first() == (None, None, 12.5**0.5)
    assert df.dropna().agg(strict_mean(value), rmse(value)).first() == (-0.5, 12.5**0.5)


def test_min_by_skips_nulls_and_treats_near_equal_errors_as_ties(spark):
    df = frame(
        spark,
        [(1, None), (4, 0.5), (3, 0.5), (2, 0.5 + 1e-15)],
        "position int, score double",
    )
    position = F.col("position")
    score = F.col("score")
    assert df.agg(
        min_by_score(position, score, position), min_by_error(position, score, position)
    ).first() == (3, 2)
    assert df.filter("score IS NULL").agg(
        min_by_error(position, score, position)
    ).first() == (None,)


def test_correlation_is_null_when_column_is_constant_over_complete_pairs(spark):
    rows = [(0.1, float(step), 1e9 + step) for step in range(21)] + [(7.0, None, 0.0)]
    df = frame(spark, rows, "constant double, steps double, offset double").repartition(
        7
    )
    constant_corr, offset_corr = df.agg(
        *(pearson_corr(F.col(name), F.col("steps")) for name in ("constant", "offset"))
    ).first()
    assert constant_corr is None
    assert offset_corr == pytest.approx(1.0)
