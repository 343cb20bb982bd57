"""Specifications, penalty tuning and the two evaluation protocols for the seven sales models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.aggregates import SCORE_DECIMALS, min_by_error, value_where
from effectframe.functions.literals import constant
from effectframe.functions.text import format_significant
from effectframe.models.effects import EffectsModel
from effectframe.models.solver import fit_grid
from effectframe.models.tally import HOLDOUT, SampleSpec, compute_sufficient_stats
from effectframe.models.tuning import GroupKFold
from effectframe.sales.staging import TARGET

# Factor columns, in fitting order.
FACTORS = ("platform", "genre", "critic_score", "user_score", "year_of_release")

# The penalty search grid (0 to 10 in steps of 0.25) and the default penalty used without tuning.
PENALTY_GRID = tuple(step / 4 for step in range(41))
PENALTY = 5.0

# Group folds by title so that a listing scraped twice cannot leak between training and validation folds.
TITLE_FOLDS = GroupKFold("name")

_TEST_ONLY = SampleSpec("refit", train=HOLDOUT.test)


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a model on the first ``n_factors`` factors, with a tuned penalty or no regularization."""

    model_id: int
    method: str
    n_factors: int
    is_tuned: bool = False
    adds_mean_twice: bool = False


_SPEC_SCHEMA = "model_id int, method string, n_factors int, is_tuned boolean, adds_mean_twice boolean"

# Candidate models, with the display names used in the report.
MODELS = (
    ModelSpec(1, "Just the average", 0),
    ModelSpec(2, "Platform Effect Model", 1),
    ModelSpec(3, "Platform + Genre Effect Model", 2, adds_mean_twice=True),
    ModelSpec(4, "Regularized Platform Effect Model", 1, is_tuned=True),
    ModelSpec(5, "Regularized Platform + Genre Effect Model", 2, is_tuned=True),
    ModelSpec(
        6,
        "Regularized Platform + Genre + Critic Score + User Score Effect Model",
        4,
        is_tuned=True,
    ),
    ModelSpec(
        7,
        "Regularized Platform + Genre + Critic Score + User Score + Year of Release Effect Model",
        5,
        is_tuned=True,
    ),
)
TUNED_MODELS = tuple(model for model in MODELS if model.is_tuned)


class Protocol(Enum):
    """Method used to evaluate a model on the test set.

    ``HOLDOUT`` evaluates the model fitted on the training set. Use it to estimate generalization error.

    ``ORIGINAL`` keeps results comparable with earlier reports, including their flaws: every model except
    the mean baseline is refitted on the test set (data leakage), and one model adds its mean twice.
    """

    HOLDOUT = "holdout"
    ORIGINAL = "original"

    def rmse(self) -> Column:
        """Return this protocol's RMSE expression for the output of ``evaluate_models``."""
        holdout_rmse = F.col("holdout_rmse")
        refit_rmse = F.col("refit_rmse")
        if self is Protocol.HOLDOUT:
            return holdout_rmse.alias("rmse")
        # Unregularized residuals have zero mean, so adding the mean twice increases the MSE by the squared mean.
        original_rmse = F.when(
            F.col("adds_mean_twice"), F.hypot(refit_rmse, "test_mean")
        ).otherwise(refit_rmse)
        return (
            F.when(F.col("n_factors") == 0, holdout_rmse)
            .otherwise(original_rmse)
            .alias("rmse")
        )


def fit_sales_model(listings: DataFrame) -> EffectsModel:
    """Fit the five-factor sales model with the default penalty."""
    return EffectsModel.fit(listings, TARGET, FACTORS, PENALTY)


def evaluate_models(
    split: DataFrame, models: Sequence[ModelSpec] = MODELS
) -> DataFrame:
    """Tune and evaluate ``models`` in a single scan of a DataFrame with an ``is_test`` column.

    Each output row contains the ``ModelSpec`` fields, ``n_train``, ``n_test``, the ``penalty`` (for tuned
    models, the one with the lowest training error), the ``train_rmse`` and ``holdout_rmse`` of the fit on
    the training set, and the ``refit_rmse`` and ``test_mean`` of a refit on the test set alone.
    """
    factors = FACTORS[: max(1, *(model.n_factors for model in models))]
    penalties = PENALTY_GRID if any(model.is_tuned for model in models) else [0.0]
    model_specs = constant(
        [asdict(model) for model in models], f"array<struct<{_SPEC_SCHEMA}>>"
    )
    candidates_df = (
        _compute_penalty_curves(split, factors, penalties)
        .withColumn("model", F.explode(model_specs))
        .filter("n_factors = model.n_factors AND (model.is_tuned OR penalty = 0)")
    )
    reported_penalty = F.expr("IF(n_factors > 0, penalty, NULL) AS penalty")
    metrics = F.struct(
        reported_penalty, "train_rmse", "holdout_rmse", "refit_rmse", "test_mean"
    )
    return (
        candidates_df.groupBy("n_factors", "model", "n_train", "n_test")
        .agg(
            min_by_error(
                metrics, F.expr("IF(model.is_tuned, train_rmse, 0)"), F.col("penalty")
            ).alias("scores")
        )
        .select("model.*", "n_train", "n_test", "scores.*")
    )


def _compute_penalty_curves(
    split: DataFrame, factors: Sequence[str], penalties: Sequence[float]
) -> DataFrame:
    """Compute metrics for the training fit and the test refit, with one row per ``n_factors`` and ``penalty``."""
    errors_df = fit_grid(
        compute_sufficient_stats(split, [TARGET], factors, [HOLDOUT, _TEST_ONLY]),
        penalties,
    ).errors(prefixes=True)
    train_metric = partial(value_where, sample=HOLDOUT.name)
    refit_metric = partial(value_where, sample=_TEST_ONLY.name)
    # The row count depends on the grid, not the input size, so select penalties in one partition to avoid a shuffle.
    return (
        errors_df.coalesce(1)
        .groupBy("n_factors", "penalty")
        .agg(
            *(
                train_metric(name).alias(name)
                for name in ("n_train", "n_test", "train_rmse")
            ),
            train_metric("test_rmse").alias("holdout_rmse"),
            refit_metric("train_rmse").alias("refit_rmse"),
            refit_metric("mean").alias("test_mean"),
        )
    )


def leaderboard(
    split: DataFrame, protocol: Protocol, models: Sequence[ModelSpec] = MODELS
) -> DataFrame:
    """Return each model's ``method``, ``penalty`` and ``rmse`` under the given evaluation protocol."""
    return evaluate_models(split, models).select(
        "model_id", "method", "penalty", protocol.rmse()
    )


def sort_by_rmse(board: DataFrame) -> DataFrame:
    """Sort models with a non-null ``rmse`` in ascending order, breaking ties by model ID."""
    return board.filter("rmse IS NOT NULL").orderBy(
        F.round("rmse", SCORE_DECIMALS), "model_id"
    )


def winner(board: DataFrame) -> DataFrame:
    """Return the lowest-RMSE model and its caption, breaking ties by ID, or no rows if every RMSE is null."""
    return sort_by_rmse(board).limit(1).select("model_id", "method", "rmse", caption())


def caption() -> Column:
    """Format a model's ``rmse`` as a report caption with six significant digits."""
    return F.concat(
        F.lit("It has an RMSE score of: "), format_significant(F.col("rmse"), 6)
    ).alias("caption")
