"""Exact quantiles that scale to any number of rows, groups and distinct values.

Spark's ``percentile`` collects every distinct value of a group in one task. This module instead
aggregates to one count per distinct value and derives quantiles from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import double_sql
from effectframe.operators.ordering import add_running_totals
from effectframe.operators.snapshot import create_snapshot


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows per group and distinct ``value`` of the column, including null.

    ``n_rows`` is the row count. ``n`` is the same, except that it is 0 for the null value.
    """
    values_df = df.select(*by, F.col(column).alias("value"))
    counts_df = values_df.groupBy(*by, "value").agg(F.expr("count(*) AS n_rows"))
    return counts_df.withColumn("n", F.expr("IF(value IS NULL, 0, n_rows)"))


def cumulative_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``value_counts`` with the ascending cumulative count ``n_upto`` and the group's ``n_total``."""
    return add_running_totals(
        create_snapshot(value_counts(df, column, by)), by, ["value"], ["n"]
    )


def quantile(p: float) -> Column:
    """Return the ``p`` quantile as an aggregate expression over ``cumulative_counts``.

    Interpolates linearly at the 0-based position ``(n - 1) * p`` of the sorted values.
    """
    lower, upper = _quantile_bounds_sql("value", p)
    return F.expr(
        f"{lower} + max({_quantile_position_sql(p)} % 1) * ({upper} - {lower})"
    )


def count_upto_quantile(p: float) -> Column:
    """Count the values at or below the ``p`` quantile, as an aggregate expression over ``cumulative_counts``."""
    _, upper = _quantile_bounds_sql("value", p)
    lower_count, upper_count = _quantile_bounds_sql("n_upto", p)
    return F.when(quantile(p) < F.expr(upper), F.expr(lower_count)).otherwise(
        F.expr(upper_count)
    )


def _quantile_position_sql(p: float) -> str:
    return f"((n_total - 1) * {double_sql(p)})"


def _quantile_bounds_sql(column: str, p: float) -> tuple[str, str]:
    """Return SQL for ``column`` at the floor and ceiling of the quantile's position in the sorted values."""
    return (
        f"min({column}) FILTER (WHERE n_upto > floor({_quantile_position_sql(p)}))",
        f"min({column}) FILTER (WHERE n_upto > ceil({_quantile_position_sql(p)}))",
    )


def compute_summary_stats(
    df: DataFrame, column: str, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``n_values``, ``n_missing``, and the minimum, quartiles, mean and maximum per group.

    ``extra`` holds additional aggregates over each distinct ``value`` in the group and its count ``n``.
    """
    return (
        cumulative_counts(df, column, by)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_values"),
            F.expr("coalesce(sum(n_rows - n), 0) AS n_missing"),
            *extra,
            F.expr("double(min(value)) AS min_value"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            F.expr("try_divide(sum(double(value) * n), sum(n)) AS mean"),
            quantile(0.75).alias("q3"),
            F.expr("double(max(value)) AS max_value"),
        )
    )


def exact_quantile(df: DataFrame, column: str, p: float) -> float | None:
    """Return the ``p`` quantile of a column, or ``None`` if it has no non-null values."""
    return cumulative_counts(df, column).agg(quantile(p)).first()[0]
