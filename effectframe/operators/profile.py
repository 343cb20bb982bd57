"""Column profiling: summary statistics, means and missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.aggregates import strict_mean
from effectframe.functions.literals import constant, quoted
from effectframe.operators.columns import (
    explode_labelled_rows,
    get_numeric_columns,
    unpivot_numeric_columns,
)
from effectframe.operators.joins import fill_missing_groups
from effectframe.operators.quantiles import compute_summary_stats
from effectframe.operators.snapshot import with_share

SUMMARY_STATS = ("min_value", "q1", "median", "mean", "q3", "max_value")

_TEXT_PLACEHOLDER = "_any_text_column"


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, kind and row count, plus null count and ``SUMMARY_STATS`` if numeric."""
    numeric_cols = get_numeric_columns(df)
    # Non-numeric columns only need the row count, so they share a single all-null placeholder column.
    unpivoted_df = unpivot_numeric_columns(
        df.withColumn(_TEXT_PLACEHOLDER, F.expr("double(NULL)")),
        [*numeric_cols, _TEXT_PLACEHOLDER],
    )
    stats_df = compute_summary_stats(
        unpivoted_df, "value", ["column_name"]
    ).withColumnRenamed("column_name", "source")
    column_metadata = [
        {
            "column_name": name,
            "column_no": position,
            "kind": "numeric" if name in numeric_cols else "text",
            "source": name if name in numeric_cols else _TEXT_PLACEHOLDER,
        }
        for position, name in enumerate(df.columns, start=1)
    ]
    schema = "column_name string, column_no int, kind string, source string"
    return fill_missing_groups(
        stats_df, ["source"], column_metadata, schema
    ).selectExpr(
        "column_name",
        "column_no",
        "kind",
        "coalesce(n_values + n_missing, 0) AS n_rows",
        "IF(kind = 'numeric', coalesce(n_missing, 0), NULL) AS n_missing",
        *SUMMARY_STATS,
    )


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``mean``, which propagates nulls, and ``mean_present``, which ignores them."""
    n_rows = F.count("*")
    aggs_by_column = {
        name: [
            n_rows.alias("n_rows"),
            (n_rows - F.count(name)).alias("n_missing"),
            strict_mean(F.col(name)).alias("mean"),
            F.avg(name).alias("mean_present"),
        ]
        for name in columns
    }
    return df.agg(explode_labelled_rows("column_name", aggs_by_column))


def missing_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count and share. ``sort_order`` ranks by descending null count."""
    return _rank_by_missing_count(_count_missing(df, columns, by=[]), columns)


def missing_by_column_from_map(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``missing_by_column`` from the output of ``missing_map`` to avoid rescanning the table."""

    def sum_for_column(count_col: str, column: str) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("column_name") == column, F.col(count_col)))
        )

    null_counts = F.array(*(sum_for_column("n_missing", column) for column in columns))
    counts_df = blocks.agg(
        sum_for_column("n_rows", columns[0]).alias("n_rows"),
        null_counts.alias("missing"),
    )
    return _rank_by_missing_count(counts_df, columns)


def _rank_by_missing_count(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    sorted_counts = F.array_sort(
        F.transform(
            "missing",
            lambda n, index: F.struct((-n).alias("rank"), index.alias("slot")),
        )
    )
    return counts_df.select(
        "*", F.posexplode(sorted_counts["slot"]).alias("place", "slot")
    ).select(
        _column_name(columns),
        "n_rows",
        F.expr("missing[slot] AS n_missing"),
        F.expr("try_divide(missing[slot], n_rows) AS share_missing"),
        F.expr("place + 1 AS sort_order"),
    )


def missing_map(
    df: DataFrame, columns: Sequence[str], position_col: str, block_size: int
) -> DataFrame:
    """Count nulls per column in each ``row_block`` of ``block_size`` positions. Use 1 for per-row results."""
    if block_size < 1:
        raise ValueError(f"The block size must be at least 1, got {block_size}.")
    # Use integer floor division because doubles lose precision for large positions.
    position_sql = quoted(position_col)
    row_block = F.expr(
        f"{position_sql} div {block_size} - int({position_sql} % {block_size} < 0) AS row_block"
    )
    return (
        _count_missing(df, columns, by=[row_block])
        .select(
            "row_block", "n_rows", F.posexplode("missing").alias("slot", "n_missing")
        )
        .select("row_block", _column_name(columns), "n_rows", "n_missing")
    )


def _count_missing(
    df: DataFrame, columns: Sequence[str], by: Sequence[Column]
) -> DataFrame:
    null_counts_sql = ", ".join(f"count(*) - count({quoted(name)})" for name in columns)
    return df.groupBy(*by).agg(
        F.expr("count(*) AS n_rows"), F.expr(f"array({null_counts_sql}) AS missing")
    )


def _column_name(columns: Sequence[str]) -> Column:
    return constant(columns, "array<string>")[F.col("slot")].alias("column_name")


def count_missing_patterns(
    df: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row count, share and ``aggregates`` per null ``pattern`` in ``columns`` (``1`` means null)."""
    null_flags_sql = ", ".join(
        f"IF({quoted(name)} IS NULL, '1', '0')" for name in columns
    )
    patterns_df = df.groupBy(F.expr(f"concat({null_flags_sql}) AS pattern")).agg(
        F.expr("count(*) AS n_rows"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return with_share(patterns_df, "n_rows", "share").select(
        "pattern", "n_rows", "share", *aggregates
    )
