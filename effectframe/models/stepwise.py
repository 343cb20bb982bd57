"""Add factors stepwise by scanning the rows, which suits high-cardinality factors.

A factor such as the publisher has nearly as many level pairs as there are rows, so its sufficient
statistics would not be much smaller than the table. Instead, previously fitted effects are joined
to the rows, and only per-level residual sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.aggregates import SCORE_DECIMALS
from effectframe.functions.literals import create_literal_df, double_sql
from effectframe.functions.text import format_level
from effectframe.models.solver import (
    ModelGrid,
    check_penalty,
    effect_sql,
    error_sql,
    penalty_sql,
)
from effectframe.models.tally import HOLDOUT, MEAN_FACTOR, tally_combinations
from effectframe.operators.levels import aggregate_levels, join_level_column
from effectframe.operators.snapshot import checkpoint, create_snapshot
from effectframe.sources.store import TableStore

_SPLIT_CONDITIONS = {"train": HOLDOUT.train, "test": HOLDOUT.test}


def append_factor(grid: ModelGrid, df: DataFrame, factor: str) -> ModelGrid:
    """Append a factor to every model in a penalty grid, using a single pass for all penalties.

    ``df`` must contain the rows that the grid was fitted on as a ``HOLDOUT`` sample.
    """
    if (
        grid.by
        or [fit["sample"] for fit in grid.fits] != [HOLDOUT.name]
        or len(grid.orders) != 1
    ):
        raise ValueError(
            "Only a grid of one holdout fit and one order of factors can be extended."
        )
    (order,), (fit,) = grid.orders, grid.fits
    fitted_levels = create_snapshot(
        grid.levels, mean=F.expr(f"max(IF(factor = {MEAN_FACTOR}, effect, NULL))")
    )
    grid = replace(grid, levels=fitted_levels.frame)

    centred_df = _update_residuals(
        _init_residuals(df, fit["target"]), double_sql(fitted_levels.totals["mean"])
    )
    new_levels_df = _residual_sums_per_penalty(grid, centred_df, factor).selectExpr(
        "*",
        f"{effect_sql(penalty_sql(grid.penalties))} AS effect",
        "0 AS fit",
        "0 AS order_no",
        f"{len(grid.factors) + 1} AS factor",
        f"{len(order) + 1} AS turn",
    )
    return replace(
        grid,
        levels=grid.levels.unionByName(new_levels_df, allowMissingColumns=True),
        factors=(*grid.factors, factor),
        orders=[(*order, factor)],
        rescan=partial(
            tally_combinations, df, [fit["target"]], (*grid.factors, factor), [HOLDOUT]
        ),
    )


def _residual_sums_per_penalty(
    grid: ModelGrid, df: DataFrame, factor: str
) -> DataFrame:
    """Compute train and test row counts and residual sums per factor ``level`` and ``penalty_step``.

    Per-penalty values stay in arrays until after aggregation to avoid exploding the input rows.
    """
    penalty_steps = range(len(grid.penalties))
    effect_vectors = create_snapshot(
        grid.effects()
        .groupBy("factor", "level", "n_rows")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(penalty_step, effect))).effect AS effects"
            )
        )
    )
    effect_columns = {
        f"_effects_{turn}": fitted_factor
        for turn, fitted_factor in enumerate(grid.orders[0])
    }
    for name, fitted_factor in effect_columns.items():
        df = join_level_column(df, effect_vectors, fitted_factor, "effects", name)
    df = df.withColumns(
        {
            name: F.expr(f"coalesce({name}, array_repeat(0D, {len(penalty_steps)}))")
            for name in effect_columns
        }
    )

    residuals = (
        " - ".join(["_residual", *(f"get({name}, {step})" for name in effect_columns)])
        for step in penalty_steps
    )
    sums = ", ".join(f"sum({residual})" for residual in residuals)
    per_split_df = df.groupBy(factor, "is_test").agg(
        F.expr("count(*) AS n"), F.expr(f"array({sums}) AS sums")
    )
    per_level_df = per_split_df.groupBy(factor).agg(
        *_sum_by_split("n", "n"),
        *(
            F.expr(f"max(IF({condition}, sums, NULL)) AS sums_{split}")
            for split, condition in _SPLIT_CONDITIONS.items()
        ),
    )
    return per_level_df.withColumn(
        "penalty_step", F.expr(f"explode(sequence(0, {penalty_steps[-1]}))")
    ).select(
        format_level(F.col(factor), df.schema[factor].dataType).alias("level"),
        "penalty_step",
        "n_train",
        "n_test",
        *(
            F.expr(f"zeroifnull(sums_{split}[penalty_step]) AS sum_{split}")
            for split in _SPLIT_CONDITIONS
        ),
    )


def forward_selection(
    df: DataFrame, target: str, candidates: Sequence[str], penalty: float
) -> DataFrame:
    """Build a model by greedily adding the candidate with the lowest error on the ``is_test`` rows.

    Returns each ``step``, the selected ``factor`` (ties go to the earliest candidate) and the resulting
    ``test_rmse``. Earlier effects never change, so one pass evaluates all candidates of a step.
    The input is materialized for those passes, so include only the row id and the required columns.
    """
    effect = F.expr(effect_sql(double_sql(check_penalty(penalty))))
    stored_df = TableStore.scratch(df.sparkSession, "selection").write(
        "rows", _init_residuals(df, target)
    )
    residuals_df = _update_residuals(
        stored_df,
        double_sql(stored_df.filter(HOLDOUT.train).agg(F.avg("_residual")).first()[0]),
    )
    moments = F.struct(
        *_sum_by_split("1", "n"),
        *_sum_by_split("_residual", "sum"),
        F.expr(
            f"var_pop(IF({HOLDOUT.test}, _residual, NULL)) * count_if({HOLDOUT.test}) AS squares_test"
        ),
    )

    remaining, steps = list(candidates), []
    while remaining:
        levels_df = aggregate_levels(
            residuals_df, remaining, n_rows=F.count("*"), moments=moments
        )
        levels_df = levels_df.select(
            "factor", "level", "n_rows", "moments.*"
        ).withColumn("effect", effect)
        candidate_levels = create_snapshot(
            levels_df, scores=F.array(*map(_test_rmse_with, remaining))
        )
        scores = candidate_levels.totals["scores"]
        _, best_index = min(
            (round(score or 0.0, SCORE_DECIMALS), index)
            for index, score in enumerate(scores)
        )
        best_factor = remaining.pop(best_index)
        steps.append(
            {
                "step": len(steps) + 1,
                "factor": best_factor,
                "test_rmse": scores[best_index],
            }
        )
        if remaining:
            effects = candidate_levels.derive(
                candidate_levels.frame.filter(F.col("factor") == best_factor)
            )
            residuals_df = join_level_column(
                residuals_df, effects, best_factor, "effect", "_effect", counted=True
            )
            residuals_df = _update_residuals(residuals_df, "_effect").drop(
                best_factor, "_effect"
            )
            if not effects.is_small:
                # The lookup join shuffled the rows; checkpoint so later passes do not repeat the shuffle.
                residuals_df = checkpoint(residuals_df)
    return create_literal_df(
        df.sparkSession, steps, "step int, factor string, test_rmse double"
    )


def _test_rmse_with(candidate: str) -> Column:
    """Return the test RMSE after adding a candidate, as an aggregate over the evaluated levels."""
    is_candidate = F.col("factor") == candidate
    squared_error = F.sum(F.when(is_candidate, F.expr(error_sql("test"))))
    return F.sqrt(
        F.try_divide(squared_error, F.sum(F.when(is_candidate, F.col("n_test"))))
    )


def _init_residuals(df: DataFrame, target: str) -> DataFrame:
    """Drop rows with a null target and convert the target into the initial ``_residual`` column."""
    return (
        df.filter(F.col(target).isNotNull())
        .withColumn("_residual", F.col(target).cast("double"))
        .drop(target)
    )


def _update_residuals(df: DataFrame, effect_expr: str) -> DataFrame:
    return df.withColumn("_residual", F.expr(f"_residual - {effect_expr}"))


def _sum_by_split(expr: str, prefix: str) -> list[Column]:
    return [
        F.expr(f"sum(IF({condition}, {expr}, 0))").alias(f"{prefix}_{split}")
        for split, condition in _SPLIT_CONDITIONS.items()
    ]
