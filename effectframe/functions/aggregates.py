"""Aggregates that handle nulls, ties or constant input differently from Spark's built-ins."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Round scores to this many decimals before comparing, so floating-point summation order cannot break ties.
SCORE_DECIMALS = 12


def strict_mean(value: Column) -> Column:
    """Return the mean, or null if any value is null."""
    return F.when(F.count(value) == F.count("*"), F.avg(value))


def rmse(error: Column, skip_nulls: bool = False) -> Column:
    """Return the root mean square of ``error``. Nulls propagate unless ``skip_nulls`` is set."""
    mean_fn = F.avg if skip_nulls else strict_mean
    return F.sqrt(mean_fn(error * error))


def min_by_score(value: Column, score: Column, tiebreaker: Column) -> Column:
    """Return the ``value`` with the lowest non-null ``score``, breaking ties by the lowest ``tiebreaker``."""
    return F.min_by(value, F.when(score.isNotNull(), F.struct(score, tiebreaker)))


def min_by_error(value: Column, error: Column, tiebreaker: Column) -> Column:
    """Return the ``value`` with the lowest model error, ignoring floating-point noise when detecting ties."""
    return min_by_score(value, F.round(error, SCORE_DECIMALS), tiebreaker)


def value_where(column: str, **keys: object) -> Column:
    """Return ``column`` from the single row in the group that matches ``keys``, or null if none matches."""
    condition = reduce(and_, (F.col(key) == value for key, value in keys.items()))
    return F.max(F.when(condition, F.col(column)))


def pearson_corr(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant.

    Spark's ``corr`` raises on a constant column in ANSI mode. Constant columns are detected by comparing
    min and max, because their variance is not always exactly zero after partial aggregates are merged.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def pooled_comoment_sql(n: str, mean_x: str, mean_y: str, comoment: str) -> str:
    """Build SQL that pools per-group co-moments (sums of products of deviations) around the overall means.

    Groups with null means are skipped. The between-group term uses covariances, which centre the
    values before multiplying, to avoid catastrophic cancellation when the means are large.
    """
    overall_mean_x = (
        f"try_divide(sum({n} * {mean_x}), sum(IF({mean_x} IS NULL, 0, {n})))"
    )
    between_groups = f"covar_pop({n} * {mean_x}, {mean_y}) - {overall_mean_x} * covar_pop({n}, {mean_y})"
    return f"zeroifnull(sum(IF({mean_x} IS NULL, 0, {comoment})) + count({mean_x}) * ({between_groups}))"
