"""Ranking, top-N selection and concentration.

Ranks are computed on distinct values and joined back to the rows. This avoids skew: a very
frequent value is sorted as a single row, and its tied rows are never collected in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectframe.functions.aggregates import min_by_error
from effectframe.functions.numeric import ceil_fraction
from effectframe.operators.joins import join_lookup
from effectframe.operators.ordering import SortOrder, add_running_totals
from effectframe.operators.quantiles import value_counts
from effectframe.operators.snapshot import create_snapshot

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def rank_descending(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Add the descending rank ``place`` (with gaps after ties) and ``n_tied``. Both are null for null values."""
    counts = create_snapshot(value_counts(df, column, by))
    ranks_df = add_running_totals(counts, by, [F.desc("value")], ["n"]).select(
        *by,
        F.col("value").alias(column),
        F.expr("IF(n > 0, n_upto - n + 1, NULL) AS place"),
        F.expr("nullif(n, 0) AS n_tied"),
        F.expr("n_rows AS _n_rows"),
    )
    return join_lookup(
        df, counts.derive(ranks_df), [*by, column], weight="_n_rows"
    ).drop("_n_rows")


def top_n_per_group(
    df: DataFrame, order_by: SortOrder, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows per group, numbered from 1 in ``place``. ``order_by`` must be unique."""
    if n < int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        # Spark's window group limit keeps only n rows per group in each task before the shuffle.
        numbered_df = df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
        return numbered_df.filter(F.col("place") <= n)
    numbered_df = add_running_totals(
        create_snapshot(df.withColumn("_rows", F.lit(1))), by, order_by, ["_rows"]
    )
    return numbered_df.filter(F.col("_rows_upto") <= n).select(
        *df.columns, F.expr("int(_rows_upto) AS place")
    )


def top_n_with_ties(
    df: DataFrame, column: str, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose descending rank within their group is at most ``n``, with the rank as ``place``.

    All ties at the cutoff are kept. Null values are excluded.
    """
    counts_df = value_counts(df.filter(F.col(column).isNotNull()), column, by)
    descending_order = [F.desc("value")]
    running_count = F.sum("n").over(Window.partitionBy(*by).orderBy(*descending_order))
    ranks_df = top_n_per_group(counts_df, descending_order, n, by).select(
        *by,
        F.col("value").alias(column),
        (running_count - F.col("n") + 1).alias("place"),
    )
    top_values = create_snapshot(
        ranks_df.filter(F.col("place") <= n), lowest=F.min(column)
    )
    # A literal lower bound can be pushed down to the scan to skip files with no top values.
    candidates_df = df.filter(F.col(column) >= F.lit(top_values.totals["lowest"]))
    return join_lookup(candidates_df, top_values, [*by, column], "inner")


def mark_best(
    grid_df: DataFrame, error_col: str, position_col: str, by: Sequence[str]
) -> DataFrame:
    """Add ``is_best`` for the lowest ``error_col`` per group, breaking ties by the lowest ``position_col``.

    Intended for hyperparameter grids, where group size depends on the grid rather than the data volume.
    """
    best_position = min_by_error(
        F.col(position_col), F.col(error_col), F.col(position_col)
    ).over(Window.partitionBy(*by))
    return grid_df.withColumn("is_best", F.col(position_col).eqNullSafe(best_position))


def compute_concentration(df: DataFrame, column: str) -> DataFrame:
    """Compute the share of a column's sum held by its largest values, for each ``top_percent`` from 1 to 100.

    ``n_rows`` is that percentage of the non-null values, rounded up. ``total`` is their sum,
    ``min_value`` their minimum and ``share`` their fraction of the overall sum.
    """
    counts_df = value_counts(df.filter(F.col(column).isNotNull()), column).withColumn(
        "sum", F.expr("value * n")
    )
    totals_df = add_running_totals(
        create_snapshot(counts_df), [], [F.desc("value")], ["n", "sum"]
    )
    # Map each distinct value to the range of percentages whose cutoff row has that value.
    first_percent = F.expr("(n_upto - n) * 100 div n_total + 1")
    last_percent = F.expr("n_upto * 100 div n_total")
    return (
        totals_df.filter(first_percent <= last_percent)
        .withColumn("top_percent", F.explode(F.sequence(first_percent, last_percent)))
        .withColumn(
            "n_rows", ceil_fraction(F.expr("n_total * top_percent"), Fraction(1, 100))
        )
        .withColumn("total", F.expr("sum_upto - (n_upto - n_rows) * value"))
        .selectExpr(
            "int(top_percent) AS top_percent",
            "n_rows",
            "value AS min_value",
            "total",
            "try_divide(total, sum_total) AS share",
        )
    )
