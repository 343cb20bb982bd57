"""Queries that create and validate train/test splits of the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectframe.jobs.prepare import split_releases
from effectframe.operators.columns import nullify_non_finite, unpivot_numeric_columns
from effectframe.operators.levels import aggregate_levels
from effectframe.operators.split import in_deterministic_sample, compute_quantile_strata
from effectframe.plans.inputs import (
    holdout_ids,
    loaded_releases,
    raw_releases,
    sales_history,
    staged_releases,
    stratified_history,
)
from effectframe.sales.splitting import IS_TEST, STANDARD_SPLIT
from effectframe.sales.staging import ROW_ID, TARGET, TIER, filter_named
from effectframe.sources.store import TableStore
from effectframe.sources.tables import SALES_COLUMNS


def sales_strata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute quartile strata for each sales column, with their bounds, row counts and test sample sizes."""
    unpivoted_df = unpivot_numeric_columns(
        loaded_releases(spark, tables_dir), SALES_COLUMNS
    ).withColumnRenamed("column_name", "target")
    return compute_quantile_strata(
        unpivoted_df, "value", STANDARD_SPLIT.test_share, by=["target"]
    )


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a reproducible 80/20 split with exact counts per sales quartile and return each listing's assignment."""
    split_df = split_releases(
        staged_releases(spark, tables_dir), TableStore.scratch(spark, "split")
    )
    return split_df.select(ROW_ID, "stratum", IS_TEST)


def stable_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign about 20% of each tier to the test set, keeping assignments stable as the table grows."""
    is_test = in_deterministic_sample(
        F.col(ROW_ID), STANDARD_SPLIT.test_share, STANDARD_SPLIT.seed
    )
    return sales_history(spark, tables_dir).select(ROW_ID, TIER, is_test.alias(IS_TEST))


def split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare train and test row counts and mean sales by platform, genre and tier for the stratified split."""
    is_test, sales = F.col(IS_TEST), F.col(TARGET)
    return aggregate_levels(
        stratified_history(spark, tables_dir),
        ["platform", "genre", TIER],
        n_train=F.count_if(~is_test),
        n_test=F.count_if(is_test),
        test_share=F.count_if(is_test) / F.count("*"),
        train_mean=F.avg(F.when(~is_test, sales)),
        test_mean=F.avg(F.when(is_test, sales)),
    )


def listed_test_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return listings with a non-null name that are on a holdout list, once each (a semi join)."""
    return nullify_non_finite(
        holdout_ids(spark, tables_dir).listed(
            filter_named(raw_releases(spark, tables_dir))
        )
    )


def unlisted_train_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return listings with a non-null name that are not on any holdout list (an anti join)."""
    return nullify_non_finite(
        holdout_ids(spark, tables_dir).unlisted(
            filter_named(raw_releases(spark, tables_dir))
        )
    )
