"""Tune a penalty for each factor by cross-validation, using a single scan of the rows.

Train error favours the weakest penalty, and no single penalty suits all factors: a platform with a
strong effect needs little shrinkage, while a score that is mostly noise needs much more. Factors
are fitted sequentially and later ones never change earlier effects, so their penalties can be tuned
sequentially too. This takes one grid search per factor instead of one over all combinations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectframe.functions.aggregates import value_where
from effectframe.functions.literals import quoted
from effectframe.models.solver import ModelGrid, fit_grid
from effectframe.models.tally import SampleSpec, compute_sufficient_stats
from effectframe.operators.ranking import mark_best
from effectframe.operators.snapshot import create_snapshot

# The optimal penalty is roughly the ratio of noise variance to effect variance. It does not grow
# with table size, but it can be of any order of magnitude.
DEFAULT_PENALTY_GRID = (0.0, *(2.0**power for power in range(17)))


@dataclass(frozen=True)
class GroupKFold:
    """Assigns rows to ``count`` folds by the MD5 hash of ``seed:key``. Equal keys, including nulls, share a fold."""

    key: str
    count: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError(
                f"Cross-validation needs at least two folds, got {self.count}."
            )

    def samples(self) -> list[SampleSpec]:
        """Return one sample per fold, which tests on that fold and trains on all others."""
        digest = f"md5(concat_ws(':', '{self.seed}', string({quoted(self.key)})))"
        fold_expr = f"bigint(conv(left({digest}, 8), 16, 10)) % {self.count}"
        return [
            SampleSpec(str(fold), f"{fold_expr} != {fold}", f"{fold_expr} = {fold}")
            for fold in range(self.count)
        ]


@dataclass(frozen=True)
class TuningResult:
    """The selected ``penalties`` by factor, and the validation ``curves`` used to select them.

    ``curves`` has one row per ``turn``, ``factor`` and candidate ``penalty``, with the ``cv_rmse`` of
    the model that ends with that factor and an ``is_best`` flag.
    """

    penalties: Mapping[str, float]
    curves: DataFrame


def compute_cv_curve(grid: ModelGrid) -> DataFrame:
    """Compute each penalty's ``cv_rmse`` over all samples' test rows, and flag the best per ``target`` as ``is_best``."""
    pooled_rmse = F.expr(
        "sqrt(try_divide(sum(n_test * test_rmse * test_rmse), sum(n_test))) AS cv_rmse"
    )
    curve_df = (
        grid.errors().groupBy("target", "penalty_step", "penalty").agg(pooled_rmse)
    )
    return mark_best(curve_df, "cv_rmse", "penalty_step", by=["target"])


def tune_penalties(
    df: DataFrame,
    target: str,
    factors: Sequence[str],
    folds: GroupKFold,
    candidates: Sequence[float] = DEFAULT_PENALTY_GRID,
) -> TuningResult:
    """Select the penalty with the lowest cross-validated error for each factor in order; ties go to the earliest.

    Rows with a null target are excluded. If fewer than two folds have rows, nothing can be scored:
    the errors are null, no penalty is flagged, and every factor gets the first candidate. The input is
    scanned once, plus once per factor whose errors cannot be computed precisely from the sufficient statistics.
    """
    stats = compute_sufficient_stats(df, [target], factors, folds.samples()).stored()
    penalties, curves = {}, []
    for turn, factor in enumerate(factors, start=1):
        curve_df = compute_cv_curve(
            fit_grid(stats, candidates, [factors[:turn]], penalties)
        )
        labels = F.lit(turn).alias("turn"), F.lit(factor).alias("factor")
        best_penalty = F.coalesce(
            value_where("penalty", is_best=True), F.lit(float(candidates[0]))
        )
        curve_snapshot = create_snapshot(
            curve_df.select(*labels, "penalty", "cv_rmse", "is_best"),
            winner=best_penalty,
        )
        penalties[factor] = curve_snapshot.totals["winner"]
        curves.append(curve_snapshot.frame)
    return TuningResult(penalties, reduce(DataFrame.union, curves))
