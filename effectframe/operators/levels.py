"""Counts and aggregates per level of categorical columns. Null is treated as its own level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import double_sql, quoted
from effectframe.functions.text import format_level
from effectframe.operators.joins import join_lookup
from effectframe.operators.snapshot import Snapshot, create_snapshot, with_share


def aggregate_levels(
    df: DataFrame, factors: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per ``factor`` and ``level`` (as a string) in a single pass."""
    factor_name = F.coalesce(
        *(F.when(F.grouping(factor) == 0, factor) for factor in factors)
    ).alias("_factor")
    grouped_df = df.groupingSets([[factor] for factor in factors], *factors).agg(
        factor_name, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    level = F.coalesce(
        *(format_level(F.col(factor), df.schema[factor].dataType) for factor in factors)
    )
    return grouped_df.select(
        F.expr("_factor AS factor"), level.alias("level"), *aggregates
    )


def join_level_column(
    df: DataFrame,
    levels: Snapshot,
    factor: str,
    column: str,
    output_col: str,
    counted: bool = False,
) -> DataFrame:
    """Add ``column`` from ``levels``, a lookup table keyed by ``factor`` and ``level``, as ``output_col``.

    If ``counted`` is set, the lookup table's ``n_rows`` is trusted for detecting skewed levels.
    """
    lookup_df = levels.frame.filter(F.col("factor") == factor).selectExpr(
        f"TRY_CAST(level AS {df.schema[factor].dataType.simpleString()}) AS {quoted(factor)}",
        f"{quoted(column)} AS {quoted(output_col)}",
        "n_rows AS _n_rows",
    )
    return join_lookup(
        df, levels.derive(lookup_df), [factor], weight="_n_rows" if counted else None
    ).drop("_n_rows")


def count_levels(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Return each level's ``n_rows`` and its ``share`` of all rows."""
    return with_share(
        aggregate_levels(df, factors, n_rows=F.count("*")),
        "n_rows",
        "share",
        copies=len(factors),
    )


def find_unseen_levels(
    new_df: DataFrame, history_df: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Return the levels absent from ``history_df``, with their ``n_rows`` and ``share`` in ``new_df``."""
    unseen_df = _compare_level_shares(new_df, history_df, factors).filter(
        "n_history = 0"
    )
    return unseen_df.selectExpr(
        "factor", "level", "n_new AS n_rows", "new_share AS share"
    )


def compute_level_drift(
    new_df: DataFrame, history_df: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Measure the drift in each ``factor``'s level distribution from ``history_df`` to ``new_df``.

    ``distance`` is the total variation distance: the share of new rows that would have to change level
    for the distributions to match. ``unseen_share`` is the share whose level is absent from the history.
    """
    return (
        _compare_level_shares(new_df, history_df, factors)
        .groupBy("factor")
        .agg(
            F.expr("count_if(n_history = 0) AS n_unseen_levels"),
            F.expr("sum(new_share * int(n_history = 0)) AS unseen_share"),
            F.expr("sum(abs(new_share - history_share)) / 2 AS distance"),
        )
    )


def _compare_level_shares(
    new_df: DataFrame, history_df: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Return each level's row count and share in both tables, in a single pass and without a join."""
    union_df = new_df.select(*factors, F.lit(True).alias("_is_new")).unionByName(
        history_df.select(*factors, F.lit(False).alias("_is_new"))
    )
    level_counts = create_snapshot(
        aggregate_levels(
            union_df,
            factors,
            n_new=F.count_if("_is_new"),
            n_history=F.expr("count_if(NOT _is_new)"),
        ),
        **{
            source: F.expr(f"sum(n_{source}) / {len(factors)}")
            for source in ("new", "history")
        },
    )
    share_exprs = (
        f"try_divide(n_{source}, {double_sql(n_rows)}) AS {source}_share"
        for source, n_rows in level_counts.totals.items()
    )
    return level_counts.frame.selectExpr("*", *share_exprs)
