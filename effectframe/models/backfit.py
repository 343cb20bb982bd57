"""Fit all effects jointly, so that the result does not depend on factor order.

Cyclic coordinate descent converges slowly for correlated factors, such as platform and year. The loss
is instead minimised by the preconditioned conjugate gradient variant of Chronopoulos and Gear (1989), which
needs one aggregation job per iteration. It runs on the sufficient statistics without rescanning the input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import constant, double_sql
from effectframe.models.levelgraph import LevelGraph
from effectframe.models.solver import check_penalty
from effectframe.models.tally import MEAN_FACTOR, SufficientStats
from effectframe.operators.snapshot import Snapshot, create_snapshot


def backfit(
    stats: SufficientStats,
    penalty: float,
    tolerance: float = 1e-4,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit the effects that minimise the sum of squared errors plus ``penalty`` times the sum of squared effects.

    The mean is held fixed. Returns ``factor``, ``level``, ``n_rows`` and ``effect``, with a loss
    that is guaranteed to be at most ``1 + tolerance`` times the optimum.
    """
    if stats.by or len(stats.fits) != 1:
        raise ValueError("Backfitting needs a tally of exactly one fit.")
    if check_penalty(penalty) == 0:
        raise ValueError(
            "Backfitting needs a positive penalty; without one the effects are not unique."
        )
    graph = LevelGraph(stats, both_ways=True)
    factor_ids = stats.numbers(stats.factors)
    n_rows, target_sum, sum_squares, n_levels = graph.levels.agg(
        *(
            _sum_over_levels(f"{moment}_train", MEAN_FACTOR)
            for moment in ("n", "sum", "squares")
        ),
        F.array(
            *(_sum_over_levels("sign(n_train)", factor_id) for factor_id in factor_ids)
        ),
    ).first()
    mean = target_sum / max(n_rows, 1)

    # `slope` is the CG residual (minus half the loss gradient), and `first_slope` is its initial value.
    # A unit step along the search `direction` reduces the residual by `response`.
    state = graph.levels.filter(f"factor != {MEAN_FACTOR} AND n_train > 0").selectExpr(
        "fit",
        "factor",
        "level",
        "n_train AS n_rows",
        *(
            f"sum_train - n_train * {double_sql(mean)} AS {name}"
            for name in ("first_slope", "slope")
        ),
        *(f"0D AS {name}" for name in ("effect", "direction", "response")),
    )
    factor_residuals = factor_responses = np.zeros(len(factor_ids))
    descent = step_size = None
    for _ in range(max_iterations):
        shifts = _compute_factor_shifts(
            factor_residuals, n_rows, penalty * np.maximum(n_levels, 1)
        )
        preconditioned = _compute_search_direction(
            graph, state, factor_ids, penalty, shifts
        )
        totals = preconditioned.totals

        # The penalty makes the loss strongly convex, which bounds the optimality gap.
        gap_bound = totals["squared_slope"] / penalty
        loss = max(sum_squares - totals["gain"], penalty * totals["squared_effect"])
        if gap_bound <= tolerance * (loss - gap_bound):
            factor_name = constant([None, *stats.factors], "array<string>")[
                F.col("factor")
            ]
            return preconditioned.frame.select(
                factor_name.alias("factor"), "level", "n_rows", "effect"
            )

        momentum = totals["descent"] / descent if descent else 0.0
        descent = totals["descent"]
        step_size = descent / (
            totals["curvature"] - (momentum * descent / step_size if step_size else 0.0)
        )
        state = _take_step(preconditioned.frame, momentum, step_size)
        factor_responses = momentum * factor_responses - np.array(
            totals["factor_changes"]
        )
        factor_residuals = (
            np.array(totals["factor_slopes"]) - step_size * factor_responses
        )
    raise RuntimeError(
        f"The effects did not settle within {max_iterations} iterations."
    )


def _compute_factor_shifts(
    factor_residuals: np.ndarray, n_rows: float, factor_penalties: np.ndarray
) -> np.ndarray:
    """Return the optimal constant to add to all effects of each factor, given its summed CG residual.

    Shifting one factor up and another down leaves the predictions unchanged. Only the penalty
    constrains that direction, so per-level updates alone would converge slowly.
    """
    common_term = (
        (factor_residuals / factor_penalties).sum()
        * n_rows
        / (1 + n_rows * (1 / factor_penalties).sum())
    )
    return (factor_residuals - common_term) / factor_penalties


def _compute_search_direction(
    graph: LevelGraph,
    state: DataFrame,
    factor_ids: list[int],
    penalty: float,
    shifts: np.ndarray,
) -> Snapshot:
    """Add the preconditioned residual, ``probe``, and the ``change`` in ``slope`` from applying it to all levels."""
    diagonal_sql = f"(n_rows + {double_sql(penalty)})"
    shift_sql = f"element_at(array({', '.join(map(double_sql, shifts))}), factor)"
    updates = graph.spread(state).selectExpr(
        "*",
        f"slope / {diagonal_sql} + {shift_sql} AS probe",
        f"-{diagonal_sql} * probe AS change",
    )
    return create_snapshot(
        graph.subtract(
            updates, amount="probe", senders=factor_ids, balances={"change": "train"}
        ),
        descent=_sum_over_levels("slope * probe"),
        curvature=_sum_over_levels("-change * probe"),
        gain=_sum_over_levels("effect * (first_slope + slope)"),
        squared_slope=_sum_over_levels("slope * slope"),
        squared_effect=_sum_over_levels("effect * effect"),
        factor_slopes=F.array(
            *(_sum_over_levels("slope", factor_id) for factor_id in factor_ids)
        ),
        factor_changes=F.array(
            *(_sum_over_levels("change", factor_id) for factor_id in factor_ids)
        ),
    )


def _take_step(state: DataFrame, momentum: float, step_size: float) -> DataFrame:
    direction_sql = f"(probe + {double_sql(momentum)} * direction)"
    response_sql = f"({double_sql(momentum)} * response - change)"
    return state.selectExpr(
        "fit",
        "factor",
        "level",
        "n_rows",
        "first_slope",
        f"slope - {double_sql(step_size)} * {response_sql} AS slope",
        f"effect + {double_sql(step_size)} * {direction_sql} AS effect",
        f"{direction_sql} AS direction",
        f"{response_sql} AS response",
    )


def _sum_over_levels(term: str, factor_id: int | None = None) -> Column:
    """Sum the SQL expression ``term`` over all levels, or over the levels of one factor."""
    condition = "true" if factor_id is None else f"factor = {factor_id}"
    return F.expr(f"coalesce(sum(IF({condition}, {term}, NULL)), 0D)")
