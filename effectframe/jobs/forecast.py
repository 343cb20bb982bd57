"""Jobs that train and save the sales model, and generate forecasts from the saved model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import constant
from effectframe.models.effects import EffectsModel
from effectframe.models.tuning import GroupKFold, tune_penalties
from effectframe.sales.leaderboard import (
    FACTORS,
    PENALTY,
    TITLE_FOLDS,
    evaluate_models,
    sort_by_rmse,
)
from effectframe.sales.splitting import STANDARD_SPLIT, SplitRule, split_listings
from effectframe.sales.staging import TARGET, stage, filter_with_sales
from effectframe.sources.store import TableStore
from effectframe.sources.tables import require_columns

MODEL_TABLE = "sales_model"


def train_model(
    raw_df: DataFrame,
    output: TableStore,
    factors: Sequence[str] = FACTORS,
    penalty: float = PENALTY,
) -> EffectsModel:
    """Fit an effects model to the raw sales history and save it as ``sales_model``."""
    model = EffectsModel.fit(stage(filter_with_sales(raw_df)), TARGET, factors, penalty)
    model.save(output, MODEL_TABLE)
    return model


def train_tuned_model(
    raw_df: DataFrame,
    output: TableStore,
    factors: Sequence[str] = FACTORS,
    folds: GroupKFold = TITLE_FOLDS,
) -> EffectsModel:
    """Cross-validate a penalty per factor, write ``penalty_curves`` and save the refitted model as ``sales_model``."""
    history_df = stage(filter_with_sales(raw_df))
    tuning_result = tune_penalties(history_df, TARGET, factors, folds)
    output.write("penalty_curves", tuning_result.curves)
    model = EffectsModel.fit(
        history_df, TARGET, factors, PENALTY, tuning_result.penalties
    )
    model.save(output, MODEL_TABLE)
    return model


def forecast_sales(announced_df: DataFrame, store: TableStore) -> DataFrame:
    """Score raw announced games with the saved ``sales_model``; write and return ``forecasts``."""
    return store.write(
        "forecasts",
        _predict_sales(announced_df, store).select("game_id", "prediction", "n_unseen"),
    )


def forecast_with_best_model(
    raw_df: DataFrame,
    announced_df: DataFrame,
    output: TableStore,
    split_config: SplitRule = STANDARD_SPLIT,
) -> DataFrame:
    """Write the holdout ``leaderboard``, refit the best model on all history as ``sales_model`` and write ``forecasts``.

    Each forecast includes the best model's ``model_id``, ``penalty`` and ``holdout_rmse``. If no model
    has a score, the global mean baseline is saved and ``forecasts`` is empty.
    """
    split_df = split_listings(
        stage(filter_with_sales(require_columns(raw_df, "game_releases"))), split_config
    )
    leaderboard_df = evaluate_models(split_df).selectExpr(
        "model_id", "method", "n_factors", "penalty", "holdout_rmse AS rmse"
    )
    best_rows = sort_by_rmse(output.write("leaderboard", leaderboard_df)).take(1)
    n_factors, penalty = next(
        ((row.n_factors, row.penalty) for row in best_rows), (0, None)
    )
    train_model(raw_df, output, FACTORS[:n_factors], penalty or 0.0)

    model_metadata = constant(
        [row.asDict() for row in best_rows],
        "array<struct<model_id int, penalty double, rmse double>>",
    )
    forecasts_df = _predict_sales(
        require_columns(announced_df, "announced_games"), output
    ).select("*", F.inline(model_metadata))
    columns = ["game_id", "model_id", "penalty", "rmse AS holdout_rmse", "prediction"]
    return output.write("forecasts", forecasts_df.selectExpr(*columns))


def _predict_sales(announced_df: DataFrame, store: TableStore) -> DataFrame:
    model = EffectsModel.load(store, MODEL_TABLE)
    return model.explain(stage(announced_df).select("game_id", *model.factor_types))
