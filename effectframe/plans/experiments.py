"""Evaluation and tuning experiments for the effects model.

Most experiments fit dozens or hundreds of models. These differ only in sample, penalty and
factor order and share one set of sufficient statistics, so the listings are read once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectframe.functions.aggregates import min_by_error, rmse, value_where
from effectframe.functions.literals import constant, double_sql
from effectframe.models.effects import EffectsModel
from effectframe.models.solver import fit_grid
from effectframe.models.stepwise import append_factor, forward_selection
from effectframe.models.tally import (
    HOLDOUT,
    SampleSpec,
    compute_sufficient_stats,
    build_expanding_window_stats,
)
from effectframe.models.tuning import compute_cv_curve, tune_penalties
from effectframe.operators.columns import explode_labelled_rows
from effectframe.operators.joins import join_null_safe
from effectframe.operators.quantiles import exact_quantile
from effectframe.operators.ranking import mark_best
from effectframe.operators.scoring import bootstrap_rmse
from effectframe.operators.snapshot import with_share
from effectframe.operators.split import plan_split
from effectframe.plans.inputs import (
    holdout_history,
    holdout_ids,
    holdout_sets,
    reusable_history,
    sales_history,
    staged_releases,
)
from effectframe.sales.leaderboard import (
    FACTORS,
    PENALTY,
    PENALTY_GRID,
    TITLE_FOLDS,
    fit_sales_model,
)
from effectframe.sales.splitting import (
    IS_TEST,
    STANDARD_SPLIT,
    filter_test,
    filter_train,
)
from effectframe.sales.staging import CATEGORY_COLUMNS, ROW_ID, TARGET, TIER
from effectframe.sources.tables import SALES_COLUMNS

N_FOLDS = 5
SPLIT_SEEDS = (1, 2, 3, 4, 5)

# Listings above this quantile of training set sales are classified as hits.
HIT_QUANTILE = 0.75


def cross_validated_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the five-factor model's penalty by pooled five-fold cross-validation error instead of train error."""
    fold_expr = f"pmod({ROW_ID}, {N_FOLDS})"
    folds = [
        SampleSpec(str(fold), f"{fold_expr} != {fold}", f"{fold_expr} = {fold}")
        for fold in range(N_FOLDS)
    ]
    grid = fit_grid(
        compute_sufficient_stats(
            sales_history(spark, tables_dir), [TARGET], FACTORS, folds
        ),
        PENALTY_GRID,
    )
    return compute_cv_curve(grid).drop("target")


def factor_penalty_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validate each factor over doubling penalties, with earlier factors fixed at their best penalty."""
    return tune_penalties(
        filter_train(holdout_history(spark, tables_dir)), TARGET, FACTORS, TITLE_FOLDS
    ).curves


def factor_penalties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune a penalty per factor, and compare the holdout error after each factor with that of the standard penalty.

    The holdout set is not used for tuning.
    """
    history = reusable_history(spark, tables_dir, TITLE_FOLDS.key, *FACTORS)
    tuned_penalties = tune_penalties(
        filter_train(history), TARGET, FACTORS, TITLE_FOLDS
    ).penalties
    stats = compute_sufficient_stats(history, [TARGET], FACTORS, [HOLDOUT]).stored()

    def compute_errors(alias: str, penalty_overrides: Mapping[str, float]) -> DataFrame:
        prefix_errors = fit_grid(
            stats, [PENALTY], own_penalties=penalty_overrides
        ).errors(prefixes=True)
        return prefix_errors.filter("n_factors > 0").selectExpr(
            "n_factors AS turn", f"test_rmse AS {alias}"
        )

    penalty_rows = [
        {"factor": factor, "penalty": penalty}
        for factor, penalty in tuned_penalties.items()
    ]
    step_penalty = F.element_at(
        constant(penalty_rows, "array<struct<factor string, penalty double>>"),
        F.col("turn"),
    )
    comparison = compute_errors("tuned_rmse", tuned_penalties).join(
        compute_errors("standard_rmse", {}), "turn"
    )
    return comparison.withColumn("choice", step_penalty).select(
        "turn", "choice.*", "tuned_rmse", "standard_rmse"
    )


def publisher_penalty_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the high-cardinality publisher factor and compute train and holdout error over the penalty grid."""
    history = reusable_history(spark, tables_dir, *FACTORS, "publisher")
    grid = fit_grid(
        compute_sufficient_stats(history, [TARGET], FACTORS, [HOLDOUT]), PENALTY_GRID
    )
    errors = append_factor(grid, history, "publisher").errors()
    curve = mark_best(errors, "test_rmse", "penalty_step", by=["target"])
    return curve.select("penalty_step", "penalty", "train_rmse", "test_rmse", "is_best")


def repeated_split_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat the stratified split with five seeds to measure how much the test error varies between splits."""
    history = sales_history(spark, tables_dir)
    plan = plan_split(history, TARGET, ROW_ID, STANDARD_SPLIT.test_share, SPLIT_SEEDS)
    flagged = history.withColumns(
        {f"test_{seed}": plan.is_test(seed) for seed in SPLIT_SEEDS}
    )
    samples = [
        SampleSpec(str(seed), f"NOT test_{seed}", f"test_{seed}")
        for seed in SPLIT_SEEDS
    ]
    errors = fit_grid(
        compute_sufficient_stats(flagged, [TARGET], FACTORS, samples), [PENALTY]
    ).errors()
    return errors.selectExpr(
        "int(sample) AS seed", "n_test", "baseline_rmse", "test_rmse AS model_rmse"
    )


def bootstrap_rmse_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the holdout RMSE of the mean baseline and the five-factor model."""
    train, test = holdout_sets(spark, tables_dir, *FACTORS)
    model = fit_sales_model(train)
    sales = F.col(TARGET)
    errors = {
        "mean": sales - model.mean_column(),
        "effects": sales - F.col("prediction"),
    }
    return bootstrap_rmse(model.predict(test), errors, ROW_ID).withColumnRenamed(
        "n_rows", "n_test"
    )


def error_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down the holdout error by actual sales tier to show where the model over- and underpredicts."""
    train, test = holdout_sets(spark, tables_dir, TIER, *FACTORS)
    error = F.col(TARGET) - F.col("prediction")
    tier_metrics = (
        fit_sales_model(train)
        .predict(test)
        .groupBy(TIER)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(TARGET).alias("mean_actual"),
            F.avg("prediction").alias("mean_prediction"),
            rmse(error).alias("rmse"),
            F.sum(error * error).alias("squares"),
        )
    )
    return with_share(tier_metrics, "squares", "error_share").drop("squares")


def log_sales_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test whether fitting on log sales prevents outliers from inflating the predictions for typical games."""
    train, test = holdout_sets(spark, tables_dir, *FACTORS)
    train = train.withColumn("log_sales", F.expr(f"log1p(greatest({TARGET}, 0))"))
    models = EffectsModel.fit_each(train, [TARGET, "log_sales"], FACTORS, PENALTY)
    predicted = models["log_sales"].predict(models[TARGET].predict(test, "raw"), "log")

    metrics = {}
    for scale, prediction in {"raw": F.col("raw"), "log": F.expm1("log")}.items():
        error = prediction - F.col(TARGET)
        metrics[scale] = [
            rmse(error).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg((error > 0).cast("int")).alias("share_over"),
        ]
    return predicted.agg(explode_labelled_rows("target_scale", metrics))


def segment_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit separate models for hits and low sellers, split at the 75th percentile, and compare with a pooled model."""
    history = reusable_history(spark, tables_dir, *FACTORS)
    threshold = double_sql(exact_quantile(filter_train(history), TARGET, HIT_QUANTILE))
    samples, metrics = [], {}
    for segment, predicate in {
        "hit": f"{TARGET} > {threshold}",
        "low": f"{TARGET} <= {threshold}",
    }.items():
        segmented = SampleSpec(
            segment,
            f"{HOLDOUT.train} AND {predicate}",
            f"{HOLDOUT.test} AND {predicate}",
        )
        pooled = SampleSpec(f"pooled for {segment}", HOLDOUT.train, segmented.test)
        samples += [segmented, pooled]
        metrics[segment] = [
            F.expr(threshold).alias("cut"),
            *(
                value_where(name, sample=segmented.name).alias(name)
                for name in ("n_train", "n_test", "baseline_rmse")
            ),
            value_where("test_rmse", sample=segmented.name).alias("segment_rmse"),
            value_where("test_rmse", sample=pooled.name).alias("pooled_rmse"),
        ]
    errors = fit_grid(
        compute_sufficient_stats(history, [TARGET], FACTORS, samples), [PENALTY]
    ).errors()
    return errors.agg(explode_labelled_rows("segment", metrics)).filter("n_train > 0")


def per_platform_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a separate effects model per platform and compare each with the pooled model."""
    history = reusable_history(spark, tables_dir, *FACTORS)
    platform_errors = fit_grid(
        compute_sufficient_stats(
            history, [TARGET], FACTORS[1:], [HOLDOUT], by=["platform"]
        ),
        [PENALTY],
    ).errors()
    pooled_errors = (
        fit_sales_model(filter_train(history))
        .predict(filter_test(history))
        .groupBy("platform")
        .agg(rmse(F.col(TARGET) - F.col("prediction")).alias("pooled_rmse"))
    )
    return join_null_safe(
        platform_errors.filter("n_train > 0"), pooled_errors, ["platform"]
    ).selectExpr(
        "platform",
        "n_train",
        "n_test",
        "mean AS mean_sales",
        "test_rmse AS own_rmse",
        "pooled_rmse",
    )


def regional_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune and evaluate the five-factor model for each sales region and for global sales."""
    listings = holdout_ids(spark, tables_dir).flag(
        staged_releases(spark, tables_dir), IS_TEST
    )
    errors = fit_grid(
        compute_sufficient_stats(listings, SALES_COLUMNS, FACTORS, [HOLDOUT]),
        PENALTY_GRID,
    ).errors()
    metrics = F.expr("struct(penalty, baseline_rmse, test_rmse AS model_rmse)")
    return (
        errors.groupBy("target", "n_train", "n_test")
        .agg(
            min_by_error(metrics, F.col("train_rmse"), F.col("penalty")).alias("tuned")
        )
        .select("target", "n_train", "n_test", "tuned.*")
    )


def yearly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run an expanding-window backtest that predicts each release year's sales from earlier years only."""
    year = "year_of_release"
    history = sales_history(spark, tables_dir).filter(f"{year} IS NOT NULL")
    yearly_stats = compute_sufficient_stats(
        history, [TARGET], [factor for factor in FACTORS if factor != year], by=[year]
    )
    errors = reduce(
        DataFrame.union,
        (
            fit_grid(batch, [PENALTY]).errors()
            for batch in build_expanding_window_stats(yearly_stats)
        ),
    )
    return errors.filter("n_train > 0").selectExpr(
        year, "n_train", "n_test", "baseline_rmse", "test_rmse AS model_rmse"
    )


def factor_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each factor's importance by the holdout error when it is used alone and when it is left out."""
    ablations = {
        factor: {
            "rmse_alone": (factor,),
            "rmse_without": tuple(other for other in FACTORS if other != factor),
            "rmse_full": FACTORS,
        }
        for factor in FACTORS
    }
    orders = sorted(
        {order for variants in ablations.values() for order in variants.values()}
    )
    stats = compute_sufficient_stats(
        holdout_history(spark, tables_dir), [TARGET], FACTORS, [HOLDOUT]
    )
    errors = fit_grid(stats, [PENALTY], orders).errors()
    metrics = {
        factor: [
            value_where("test_rmse", factor_order=",".join(order)).alias(name)
            for name, order in variants.items()
        ]
        for factor, variants in ablations.items()
    }
    return errors.agg(explode_labelled_rows("factor", metrics))


def factor_order_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate all 120 permutations of the five factors, since the single-pass fit depends on their order."""
    stats = compute_sufficient_stats(
        sales_history(spark, tables_dir), [TARGET], FACTORS
    )
    errors = fit_grid(stats, [PENALTY], list(permutations(FACTORS))).errors()
    flagged = mark_best(errors, "train_rmse", "factor_order", by=["target"])
    return flagged.selectExpr("factor_order", "train_rmse AS rmse", "is_best")


def forward_factor_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run greedy forward selection, adding the factor that gives the lowest holdout error at each step."""
    history = holdout_history(spark, tables_dir).select(
        ROW_ID, TARGET, IS_TEST, *CATEGORY_COLUMNS
    )
    return forward_selection(history, TARGET, CATEGORY_COLUMNS, PENALTY)
