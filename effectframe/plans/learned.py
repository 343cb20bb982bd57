"""Challenger models that use review scores and counts as numeric features, evaluated on the holdout set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectframe.functions.numeric import parse_number
from effectframe.models.learned import FeatureSpec, OrdinalClassifier, Regressor
from effectframe.plans.inputs import with_reusable_test_flag, raw_releases
from effectframe.sales.splitting import IS_TEST, filter_test, filter_train
from effectframe.sales.staging import (
    REVIEW_COLUMNS,
    ROW_ID,
    TARGET,
    TEXT_NUMBER_COLUMNS,
    TIER,
    TIER_LABELS,
    filter_named,
    sales_tier,
    filter_with_sales,
)

CATEGORICAL_FEATURES = ("platform", "genre", "publisher", "year_of_release")

# Maximum valid value of each score. Out-of-range scores are treated as missing.
MAX_SCORES = {"critic_score": 100, "user_score": 10}


def learned_sales_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict sales for the holdout listings from categorical features, review scores and review counts."""
    examples_df = _prepare_examples(
        filter_with_sales(raw_releases(spark, tables_dir)), tables_dir
    )
    model = Regressor.fit(
        filter_train(examples_df), TARGET, _build_features(*REVIEW_COLUMNS)
    )
    return model.predict(filter_test(examples_df)).select(ROW_ID, TARGET, "prediction")


def learned_tier_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the most likely sales tier and the probabilities of all six tiers for each holdout listing."""
    examples_df = _prepare_examples(
        filter_with_sales(raw_releases(spark, tables_dir)), tables_dir
    ).withColumn(TIER, sales_tier())
    model = OrdinalClassifier.fit(
        filter_train(examples_df),
        TIER,
        len(TIER_LABELS),
        _build_features(*REVIEW_COLUMNS),
    )
    predictions_df = model.predict(filter_test(examples_df))
    return predictions_df.selectExpr(
        ROW_ID, TIER, "prediction AS predicted_rank", "probabilities"
    )


def learned_score_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing or held-out critic scores from categorical features and user reviews."""
    examples_df = _prepare_examples(raw_releases(spark, tables_dir), tables_dir)
    is_train = F.expr(f"critic_score IS NOT NULL AND NOT {IS_TEST}")
    model = Regressor.fit(
        examples_df.filter(is_train),
        "critic_score",
        _build_features("user_score", "user_count"),
    )
    estimate_expr = (
        f"least(greatest(prediction, 0), {MAX_SCORES['critic_score']}) AS estimate"
    )
    return model.predict(examples_df.filter(~is_train)).selectExpr(
        ROW_ID, "critic_score", estimate_expr
    )


def _prepare_examples(raw: DataFrame, tables_dir: str) -> DataFrame:
    """Return listings with a non-null name, with unrounded numeric values and an ``is_test`` flag."""
    listings_df = filter_named(raw).select(
        ROW_ID, TARGET, *CATEGORICAL_FEATURES, *REVIEW_COLUMNS
    )
    parsed_df = listings_df.withColumns(
        {name: parse_number(F.col(name)) for name in TEXT_NUMBER_COLUMNS}
    )
    return with_reusable_test_flag(parsed_df, tables_dir)


def _build_features(*review_columns: str) -> FeatureSpec:
    return FeatureSpec(
        CATEGORICAL_FEATURES, [_review_feature(name) for name in review_columns]
    )


def _review_feature(name: str) -> Column:
    """Scale a score to [0, 1], or log-transform a heavy-tailed count."""
    value = F.col(name)
    if name in MAX_SCORES:
        return F.when(value.between(0, MAX_SCORES[name]), value / MAX_SCORES[name])
    return F.when(value >= 0, F.log1p(value))
