"""Pearson and Spearman correlations between many columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectframe.functions.aggregates import pooled_comoment_sql
from effectframe.functions.literals import (
    constant,
    create_literal_df,
    double_sql,
    quoted,
)
from effectframe.operators.columns import unpivot_numeric_columns
from effectframe.operators.joins import fill_missing_groups, join_lookup
from effectframe.operators.ordering import add_running_totals
from effectframe.operators.snapshot import create_snapshot


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair ``col_a < col_b`` over the ``n_pairs`` rows where both are non-null.

    A single scan aggregates each column's moments per null pattern, along with its covariances with
    half of the other columns. Aggregating all pairs in one group would be too wide for Spark's code
    generation. Each pair's moments are then pooled over the patterns where both columns are non-null.
    """
    names, n_columns = sorted(columns), len(columns)
    null_bits = [
        f"shiftleft(bigint(x{index} IS NULL), {index % 64})"
        for index in range(n_columns)
    ]
    null_masks = {
        f"nulls_{offset}": F.expr(" | ".join(null_bits[offset : offset + 64]))
        for offset in range(0, n_columns, 64)
    }
    values_df = (
        _select_as_doubles(df, names)
        .selectExpr("*", "array(*) AS row")
        .withColumns(null_masks)
    )
    paired_columns = (
        F.expr(f"get(row, (slot + {offset}) % {n_columns})")
        for offset in range(1, max(n_columns // 2, 1) + 1)
    )
    moments = F.struct(
        F.count("*").alias("n"),
        *(
            F.expr(moment)
            for moment in (
                "avg(x) AS mean",
                "var_pop(x) AS var",
                "min(x) AS min",
                "max(x) AS max",
            )
        ),
        F.array(*(F.covar_pop("x", paired_col) for paired_col in paired_columns)).alias(
            "covariances"
        ),
    )
    pattern_moments_df = (
        values_df.selectExpr("*", "posexplode(row) AS (slot, x)")
        .filter("x IS NOT NULL")
        .groupBy(*null_masks, "slot")
        .agg(moments.alias("moments"))
        .groupBy(*null_masks)
        .agg(F.expr("map_from_entries(collect_list(struct(slot, moments))) AS moments"))
    )

    pairs = []
    for pair_id, (a, b) in enumerate(combinations(range(n_columns), 2)):
        base_index, other_index = (a, b) if b - a <= n_columns // 2 else (b, a)
        pairs.append(
            {
                "pair": pair_id,
                "own": base_index,
                "other": other_index,
                "col_a": names[a],
                "col_b": names[b],
            }
        )
    pair_moments_df = pattern_moments_df.select(
        "*", F.inline(constant(pairs, "array<struct<pair int, own int, other int>>"))
    )
    covariance = (
        f"moments[own].covariances[pmod(other - own, {n_columns}) - 1] AS covariance"
    )
    pair_moments_df = pair_moments_df.selectExpr(
        "pair",
        "moments[own].n AS n",
        "moments[own] AS x",
        "moments[other] AS y",
        covariance,
    )

    norms = (
        f"sqrt({pooled_comoment_sql('n', f'{x}.mean', f'{x}.mean', f'n * {x}.var')})"
        for x in "xy"
    )
    correlation = f"try_divide({pooled_comoment_sql('n', 'x.mean', 'y.mean', 'n * covariance')}, {' * '.join(norms)})"
    pooled_df = (
        pair_moments_df.filter("x.mean IS NOT NULL AND y.mean IS NOT NULL")
        .groupBy("pair")
        .agg(
            F.expr("sum(n) AS n_pairs"),
            F.expr(
                f"IF(min(x.min) < max(x.max) AND min(y.min) < max(y.max), {correlation}, NULL) AS correlation"
            ),
        )
    )
    return fill_missing_groups(
        pooled_df, ["pair"], pairs, "pair int, col_a string, col_b string"
    ).selectExpr("col_a", "col_b", "coalesce(n_pairs, 0) AS n_pairs", "correlation")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the full symmetric Pearson matrix. Off-diagonal cells are null if a column is constant or has nulls.

    The first scan finds the non-constant columns without nulls and computes their means. The second
    reads only those columns and sums the products of deviations for each pair.
    """
    values_df = _select_as_doubles(df, columns)
    is_valid_sql = "count({0}) = count(*) AND min({0}) < max({0})".format
    means = values_df.selectExpr(
        *(f"IF({is_valid_sql(x)}, avg({x}), NULL)" for x in values_df.columns)
    ).first()
    deviations = {
        index: f"(x{index} - {double_sql(mean)})"
        for index, mean in enumerate(means)
        if mean is not None
    }
    pairs = list(combinations_with_replacement(deviations, 2))
    sums = (
        values_df.selectExpr(
            *(f"sum({deviations[a]} * {deviations[b]})" for a, b in pairs)
        ).first()
        if pairs
        else ()
    )
    comoments = dict(zip(pairs, sums, strict=True))

    def compute_correlation(a: int, b: int) -> float | None:
        denominator = math.sqrt(comoments.get((a, a), 0)) * math.sqrt(
            comoments.get((b, b), 0)
        )
        return (
            1.0
            if a == b
            else comoments[min(a, b), max(a, b)] / denominator if denominator else None
        )

    index_pairs = product(range(len(columns)), repeat=2)
    cells = [
        {
            "col_a": columns[a],
            "col_b": columns[b],
            "correlation": compute_correlation(a, b),
        }
        for a, b in index_pairs
    ]
    return create_literal_df(
        df.sparkSession, cells, "col_a string, col_b string, correlation double"
    )


def _select_as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns as doubles aliased ``x0``, ``x1`` and so on."""
    return df.selectExpr(
        *(f"double({quoted(name)}) AS x{index}" for index, name in enumerate(columns))
    )


def rank_correlations(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute the Spearman correlation of each column with ``target`` over the rows where both are non-null.

    Ties receive their average rank. The rows are aggregated once into counts per value pair;
    ranks and correlations are then computed from those counts.
    """
    unpivoted_df = unpivot_numeric_columns(
        df.withColumn("_target", F.col(target).cast("double")), columns, ["_target"]
    )
    joint_counts = create_snapshot(
        unpivoted_df.selectExpr("column_name", "value AS x", "_target AS y")
        .groupBy("column_name", "x", "y")
        .agg(F.expr("count(x, y) AS n_pairs"))
        .filter("n_pairs > 0")
    )
    sides_df = joint_counts.frame.unpivot(
        ["column_name", "n_pairs"], ["x", "y"], "side", "value"
    )
    marginal_counts = create_snapshot(
        sides_df.groupBy("column_name", "side", "value").agg(
            F.expr("sum(n_pairs) AS n")
        )
    )
    cumulative_counts_df = add_running_totals(
        marginal_counts, ["column_name", "side"], ["value"], ["n"]
    )

    ranked_df = joint_counts.frame
    for side in ("x", "y"):
        # A value's average rank minus the overall mean rank; exactly 0 for a constant variable.
        centred_ranks_df = cumulative_counts_df.filter(
            F.col("side") == side
        ).selectExpr(
            "column_name",
            f"value AS {side}",
            f"n_upto - (n + n_total) / 2 AS {side}_rank",
        )
        ranked_df = join_lookup(
            ranked_df, marginal_counts.derive(centred_ranks_df), ["column_name", side]
        )

    correlations_df = ranked_df.groupBy("column_name").agg(
        F.expr("sum(n_pairs) AS n_pairs"),
        F.try_divide(
            F.expr("sum(n_pairs * x_rank * y_rank)"),
            F.expr(
                "sqrt(sum(n_pairs * x_rank * x_rank) * sum(n_pairs * y_rank * y_rank))"
            ),
        ).alias("correlation"),
    )
    expected_groups = [{"column_name": name} for name in columns]
    return fill_missing_groups(
        correlations_df, ["column_name"], expected_groups, "column_name string"
    ).fillna({"n_pairs": 0})
