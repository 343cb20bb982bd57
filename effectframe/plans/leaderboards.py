"""Queries that tune and compare the seven sales models, and run the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectframe.jobs.analysis import run_analysis, write_report, write_report_from_csv
from effectframe.jobs.forecast import forecast_with_best_model
from effectframe.models.solver import fit_grid
from effectframe.models.tally import compute_sufficient_stats
from effectframe.operators.columns import explode_labelled_rows
from effectframe.operators.ordering import slice_rows
from effectframe.operators.ranking import mark_best
from effectframe.plans.inputs import (
    holdout_history,
    raw_releases,
    scraped_csv_dir,
    stratified_history,
    stratified_train,
)
from effectframe.sales.leaderboard import (
    FACTORS,
    MODELS,
    PENALTY_GRID,
    TUNED_MODELS,
    Protocol,
    caption,
    evaluate_models,
    leaderboard,
    winner,
)
from effectframe.sales.staging import TARGET
from effectframe.sources.store import TableStore
from effectframe.sources.tables import read_table


def analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the end-to-end analysis, from CSV ingestion to the comparison of the seven models."""
    return run_analysis(
        scraped_csv_dir(spark, tables_dir), TableStore.scratch(spark, "analysis")
    )


def report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all report tables and return their row counts."""
    return write_report(
        raw_releases(spark, tables_dir), TableStore.scratch(spark, "report")
    )


def csv_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report from the scraped CSV files, parsed by header, and return each table's size and total."""
    return write_report_from_csv(
        scraped_csv_dir(spark, tables_dir), TableStore.scratch(spark, "csv-report")
    )


def forecast_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the model with the lowest holdout error, refit it on all history and forecast the announced games."""
    announced_df = read_table(spark, tables_dir, "announced_games")
    return forecast_with_best_model(
        raw_releases(spark, tables_dir),
        announced_df,
        TableStore.scratch(spark, "winner"),
    )


def penalty_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute training RMSE over the penalty grid for each regularized model and flag the best penalty."""
    grid = fit_grid(
        compute_sufficient_stats(
            stratified_train(spark, tables_dir), [TARGET], FACTORS
        ),
        PENALTY_GRID,
    )
    curves_df = grid.errors(prefixes=True).filter(
        F.col("n_factors").isin([model.n_factors for model in TUNED_MODELS])
    )
    curves_df = curves_df.selectExpr(
        "n_factors", "penalty_step", "penalty", "train_rmse AS rmse"
    )
    return mark_best(curves_df, "rmse", "penalty_step", by=["n_factors"])


def chosen_penalties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the best penalty and its training RMSE for each regularized model."""
    return (
        penalty_sweep(spark, tables_dir)
        .filter("is_best")
        .select("n_factors", "penalty", "rmse")
    )


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the seven models under the original protocol, which refits on the test set, and write the results."""
    return TableStore.scratch(spark, "leaderboard").write(
        "leaderboard", _build_original_leaderboard(spark, tables_dir)
    )


def holdout_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the seven models without leakage: fit on train only, score on test and add the mean once."""
    metrics_df = evaluate_models(stratified_history(spark, tables_dir))
    return metrics_df.select(
        "model_id", "n_factors", "penalty", Protocol.HOLDOUT.rmse()
    )


def scores_by_protocol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the RMSE under both evaluation protocols, with one row per model and protocol."""
    rmse_by_protocol = {protocol.value: [protocol.rmse()] for protocol in Protocol}
    metrics_df = evaluate_models(stratified_history(spark, tables_dir))
    return metrics_df.select(
        "model_id", "method", explode_labelled_rows("protocol", rmse_by_protocol)
    )


def refit_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show how much refitting on the holdout set understates each tuned model's error."""
    metrics_df = evaluate_models(holdout_history(spark, tables_dir), TUNED_MODELS)
    return metrics_df.select(
        "n_factors", "penalty", "train_rmse", "holdout_rmse", "refit_rmse"
    )


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the model with the lowest RMSE under the original protocol, with its report caption."""
    return winner(_build_original_leaderboard(spark, tables_dir))


def lowest_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the minimum RMSE on the leaderboard as a single row."""
    return _build_original_leaderboard(spark, tables_dir).agg(
        F.min("rmse").alias("rmse")
    )


def captioned_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each model's RMSE formatted as a report caption."""
    return _build_original_leaderboard(spark, tables_dir).select(
        "model_id", "method", caption()
    )


def unregularised_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first three leaderboard rows: the mean baseline and the two unregularized models."""
    return slice_rows(
        _build_original_leaderboard(spark, tables_dir), ["model_id"], 1, 3
    )


def average_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the leaderboard row for the mean baseline."""
    return _build_original_leaderboard(spark, tables_dir, model_id=1)


def platform_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the leaderboard row for the unregularized platform model."""
    return _build_original_leaderboard(spark, tables_dir, model_id=2)


def platform_genre_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the leaderboard row for the unregularized platform and genre model."""
    return _build_original_leaderboard(spark, tables_dir, model_id=3)


def tuned_platform_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the leaderboard row for the regularized platform model."""
    return _build_original_leaderboard(spark, tables_dir, model_id=4)


def tuned_platform_genre_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the leaderboard row for the regularized platform and genre model."""
    return _build_original_leaderboard(spark, tables_dir, model_id=5)


def tuned_four_factor_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the leaderboard row for the regularized model on platform, genre and both review scores."""
    return _build_original_leaderboard(spark, tables_dir, model_id=6)


def tuned_five_factor_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the leaderboard row for the regularized model on all five factors, including release year."""
    return _build_original_leaderboard(spark, tables_dir, model_id=7)


def _build_original_leaderboard(
    spark: SparkSession, tables_dir: str, model_id: int | None = None
) -> DataFrame:
    """Build the full leaderboard, or only the row for ``model_id``, aggregating just that model's factors."""
    models = [model for model in MODELS if model_id in (None, model.model_id)]
    return leaderboard(stratified_history(spark, tables_dir), Protocol.ORIGINAL, models)
