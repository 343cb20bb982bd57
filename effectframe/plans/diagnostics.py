"""Diagnostics for validating the five-factor model and its forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectframe.functions.aggregates import value_where
from effectframe.functions.numeric import tier
from effectframe.models import overlap
from effectframe.models.effects import EffectsModel
from effectframe.models.solver import fit_grid
from effectframe.models.tally import HOLDOUT, SPLIT_NAMES, compute_sufficient_stats
from effectframe.operators.columns import explode_labelled_rows
from effectframe.operators.joins import join_lookup
from effectframe.operators.levels import compute_level_drift
from effectframe.operators.quantiles import cumulative_counts, quantile
from effectframe.operators.snapshot import create_snapshot
from effectframe.plans.inputs import (
    announced_games,
    holdout_history,
    holdout_sets,
    sales_history,
)
from effectframe.sales.leaderboard import FACTORS, PENALTY, fit_sales_model
from effectframe.sales.staging import CATEGORY_COLUMNS, TARGET, TIER, TIER_BOUNDS

PREDICTED_TIER = "predicted_rank"

# Quantiles of actual sales reported with each forecast. The outer two form an 80% prediction interval.
FORECAST_QUANTILES = {"sales_low": 0.1, "sales_median": 0.5, "sales_high": 0.9}


def variance_explained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the share of the mean baseline's squared error that each successive factor explains.

    A factor that reduces the train error but increases the holdout error is overfitting.
    """

    def explained_share(split: str, step: int) -> Column:
        baseline_mse, prev_mse, mse = (
            value_where(f"{split}_rmse", n_factors=n) ** 2 for n in (0, step - 1, step)
        )
        return F.try_divide(prev_mse - mse, baseline_mse).alias(f"{split}_share")

    stats = compute_sufficient_stats(
        holdout_history(spark, tables_dir), [TARGET], FACTORS, [HOLDOUT]
    )
    metrics = {
        factor: [
            F.lit(step).alias("turn"),
            *(explained_share(split, step) for split in SPLIT_NAMES),
        ]
        for step, factor in enumerate(FACTORS, start=1)
    }
    return (
        fit_grid(stats, [PENALTY])
        .errors(prefixes=True)
        .agg(explode_labelled_rows("factor", metrics))
    )


def factor_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the pairwise association between factors, which makes the fitted effects depend on factor order."""
    return overlap.factor_overlap(
        compute_sufficient_stats(sales_history(spark, tables_dir), [TARGET], FACTORS)
    )


def factor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each factor's distribution drift between the sales history and the announced games."""
    return compute_level_drift(
        announced_games(spark, tables_dir),
        sales_history(spark, tables_dir),
        CATEGORY_COLUMNS,
    )


def tier_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual and predicted tiers on the holdout set."""
    train, test = holdout_sets(spark, tables_dir, TIER, *FACTORS)
    return (
        _predict_tiers(fit_sales_model(train), test)
        .groupBy(TIER, PREDICTED_TIER)
        .agg(F.expr("count(*) AS n_rows"))
    )


def forecast_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each announced game's sales with an empirical prediction interval from the holdout set.

    Sales are so skewed that most games sell less than their forecast, and an interval of plus or
    minus one RMSE would extend below zero. The interval therefore uses the actual sales quantiles of
    the ``n_similar`` holdout listings with the same predicted tier; it is null if there are none.
    """
    train, test = holdout_sets(spark, tables_dir, *FACTORS)
    model = fit_sales_model(train)
    intervals = (
        cumulative_counts(_predict_tiers(model, test), TARGET, [PREDICTED_TIER])
        .groupBy(PREDICTED_TIER)
        .agg(
            F.expr("sum(n) AS n_similar"),
            *(quantile(p).alias(name) for name, p in FORECAST_QUANTILES.items()),
        )
    )
    forecasts = _predict_tiers(
        model, announced_games(spark, tables_dir).select("game_id", *FACTORS)
    )
    return join_lookup(
        forecasts, create_snapshot(intervals), [PREDICTED_TIER]
    ).selectExpr(
        "game_id",
        "prediction",
        PREDICTED_TIER,
        "zeroifnull(n_similar) AS n_similar",
        *FORECAST_QUANTILES,
    )


def _predict_tiers(model: EffectsModel, listings: DataFrame) -> DataFrame:
    return model.predict(listings).withColumn(
        PREDICTED_TIER, tier(F.col("prediction"), TIER_BOUNDS)
    )
