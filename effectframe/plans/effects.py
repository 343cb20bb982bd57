"""Queries for fitted effects and per-listing predictions and residuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectframe.functions.aggregates import value_where
from effectframe.jobs.forecast import forecast_sales, train_model
from effectframe.models.backfit import backfit
from effectframe.models.effects import EffectsModel, fit_single_factor_effects
from effectframe.models.solver import fit_grid
from effectframe.models.tally import SampleSpec, compute_sufficient_stats
from effectframe.operators import levels
from effectframe.operators.joins import join_lookup
from effectframe.operators.ranking import top_n_per_group
from effectframe.operators.scoring import score_predictors
from effectframe.plans.inputs import announced_games, raw_releases, sales_history
from effectframe.sales.leaderboard import FACTORS, PENALTY, fit_sales_model
from effectframe.sales.report import TOP_N
from effectframe.sales.rescrapes import combine_before_and_after
from effectframe.sales.staging import CATEGORY_COLUMNS, ROW_ID, TARGET
from effectframe.sources.store import TableStore
from effectframe.sources.tables import read_table

# Residuals are compared to this many decimal places; smaller magnitudes are treated as zero.
RESIDUAL_DECIMALS = 9

_BASELINE_FACTORS = FACTORS[:2]


def centred_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtract the global mean from each listing's sales, giving the values that the effects are fitted to."""
    history = sales_history(spark, tables_dir)
    mean = history.agg(F.avg(TARGET)).scalar()
    return history.select(ROW_ID, TARGET, (F.col(TARGET) - mean).alias("centred"))


def simple_predictor_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate baseline predictors: the mean, EU sales, JP sales and global sales minus the other regions."""
    history = sales_history(spark, tables_dir)
    predictors = {
        "mean": F.lit(history.agg(F.avg(TARGET)).first()[0]).cast("double"),
        "eu_sales": F.col("eu_sales"),
        "jp_sales": F.col("jp_sales"),
        "global_remainder": F.expr("global_sales - eu_sales - jp_sales - other_sales"),
    }
    return score_predictors(history, TARGET, predictors)


def publisher_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each publisher's effect on sales, with and without shrinkage towards zero for small samples."""
    effects = fit_single_factor_effects(
        sales_history(spark, tables_dir), TARGET, "publisher", PENALTY
    )
    return effects.frame.selectExpr(
        "publisher", "n_rows", "mean_residual", "effect AS shrunk_effect"
    )


def publisher_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each listing's publisher effect and its residual after subtracting the mean and that effect."""
    return _compute_factor_residuals(sales_history(spark, tables_dir), "publisher")


def critic_score_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each listing's critic score effect and residual, treating null scores (half the rows) as one level."""
    return _compute_factor_residuals(sales_history(spark, tables_dir), "critic_score")


def _compute_factor_residuals(history: DataFrame, factor: str) -> DataFrame:
    listings = history.select(ROW_ID, factor, TARGET)
    effects = fit_single_factor_effects(listings, TARGET, factor, PENALTY)
    return join_lookup(listings, effects, [factor], weight="n_rows").selectExpr(
        ROW_ID,
        factor,
        f"{TARGET} - mean AS centred",
        "effect",
        f"{TARGET} - mean - effect AS residual",
    )


def plain_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit unpenalised effects: the mean residual of each platform, then of each genre."""
    return EffectsModel.fit(
        sales_history(spark, tables_dir), TARGET, _BASELINE_FACTORS, 0.0
    ).effects.frame


def plain_effects_per_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each listing with its unpenalised platform and genre effects."""
    explained = _explain_unpenalised(sales_history(spark, tables_dir))
    return explained.select(
        ROW_ID, "platform", "genre", "platform_effect", "genre_effect"
    )


def listings_with_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sales history with a prediction column based on platform and genre only."""
    history = sales_history(spark, tables_dir)
    return _explain_unpenalised(history).select(*history.columns, "prediction")


def _explain_unpenalised(history: DataFrame) -> DataFrame:
    return EffectsModel.fit(history, TARGET, _BASELINE_FACTORS, 0.0).explain(history)


def effects_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the five-factor model, and return its mean and the effect of every level."""
    return train_model(
        raw_releases(spark, tables_dir), TableStore.scratch(spark, "fit")
    ).to_frame()


def effects_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each listing's sales and decompose the prediction into the mean and five effects."""
    history = sales_history(spark, tables_dir).select(ROW_ID, TARGET, *FACTORS)
    model = fit_sales_model(history)
    return model.explain(history).select(
        ROW_ID,
        model.mean_column().alias("mean_sales"),
        "platform_effect",
        "genre_effect",
        F.expr("critic_score_effect AS critic_effect"),
        F.expr("user_score_effect AS user_effect"),
        F.expr("year_of_release_effect AS year_effect"),
        "prediction",
    )


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each listing's five-factor prediction, with the row id as a join key."""
    return prediction_errors(spark, tables_dir).select(ROW_ID, "prediction")


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each listing's five-factor prediction, residual and squared error."""
    history = sales_history(spark, tables_dir).select(ROW_ID, TARGET, *FACTORS)
    return _with_residuals(history).selectExpr(
        ROW_ID, TARGET, "prediction", "residual", "residual * residual AS squared_error"
    )


def largest_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the ten largest positive and ten largest negative residuals in each genre."""
    history = sales_history(spark, tables_dir).select(ROW_ID, "name", TARGET, *FACTORS)
    abs_residual = F.abs("residual")
    nonzero_residuals = (
        _with_residuals(history)
        .filter(abs_residual > 10**-RESIDUAL_DECIMALS)
        .withColumn("side", F.expr("IF(residual > 0, 'over', 'under')"))
    )
    order_by = [F.rint(abs_residual * 10**RESIDUAL_DECIMALS).desc(), ROW_ID]
    top_residuals = top_n_per_group(
        nonzero_residuals, order_by, TOP_N, by=["genre", "side"]
    )
    return top_residuals.select(
        ROW_ID, "genre", "side", "place", "name", TARGET, "residual"
    )


def _with_residuals(history: DataFrame) -> DataFrame:
    return (
        fit_sales_model(history)
        .predict(history)
        .withColumn("residual", F.expr(f"{TARGET} - prediction"))
    )


def score_announced_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast sales for announced games with the saved model, counting the levels not seen in training."""
    store = TableStore.scratch(spark, "forecast")
    train_model(raw_releases(spark, tables_dir), store)
    return forecast_sales(read_table(spark, tables_dir, "announced_games"), store)


def unseen_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the factor levels that occur in the announced games but not in the sales history."""
    return levels.find_unseen_levels(
        announced_games(spark, tables_dir),
        sales_history(spark, tables_dir),
        CATEGORY_COLUMNS,
    )


def refit_after_rescrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the five-factor model before and after applying the rescrapes, and compare each effect."""
    feed = read_table(spark, tables_dir, "release_feed")
    combined = combine_before_and_after(
        raw_releases(spark, tables_dir), feed, [TARGET, *FACTORS]
    )
    versions = ("before", "after")
    samples = [SampleSpec(version, train=f"is_{version}") for version in versions]
    effects = fit_grid(
        compute_sufficient_stats(combined, [TARGET], FACTORS, samples), [PENALTY]
    ).effects()
    return (
        effects.filter("factor IS NOT NULL")
        .groupBy("factor", "level")
        .agg(
            *(
                F.zeroifnull(value_where("n_rows", sample=version)).alias(
                    f"n_{version}"
                )
                for version in versions
            ),
            *(
                value_where("effect", sample=version).alias(f"effect_{version}")
                for version in versions
            ),
        )
    )


def backfit_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfit the five effect tables until convergence, so that the result is independent of factor order."""
    return backfit(
        compute_sufficient_stats(sales_history(spark, tables_dir), [TARGET], FACTORS),
        PENALTY,
    )
