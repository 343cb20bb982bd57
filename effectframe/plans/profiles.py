"""Data profiling queries for the listings: summary statistics, missing values, histograms and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectframe.functions.aggregates import pearson_corr
from effectframe.operators import profile
from effectframe.operators.correlation import pairwise_correlations, rank_correlations
from effectframe.operators.histogram import HistogramSpec, compute_histograms
from effectframe.operators.levels import count_levels
from effectframe.operators.sketches import approx_distinct_counts, approx_percentiles
from effectframe.plans.inputs import (
    loaded_releases,
    raw_releases,
    sales_history,
    staged_releases,
    stratified_train,
)
from effectframe.sales import report
from effectframe.sales.staging import (
    CATEGORY_COLUMNS,
    NUMERIC_COLUMNS,
    REVIEW_COLUMNS,
    TARGET,
    TIER,
    filter_named,
)

# Columns that are often null even when sales are present.
SPARSE_COLUMNS = ("year_of_release", *REVIEW_COLUMNS)

SKETCHED_PERCENTS = (25, 50, 75, 99)


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the first six listings that have a user score, before cleaning."""
    return report.preview(loaded_releases(spark, tables_dir))


def table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every column before cleaning: position, type, missing count and summary statistics."""
    return report.column_summary(loaded_releases(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the minimum, exact quartiles, mean and maximum of North American sales."""
    return report.summarize_sales(loaded_releases(spark, tables_dir))


def approx_table_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of every numeric column using quantile sketches."""
    return approx_percentiles(
        staged_releases(spark, tables_dir), NUMERIC_COLUMNS, SKETCHED_PERCENTS
    )


def column_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean of each numeric column in the sales history, both propagating and ignoring nulls."""
    return profile.column_means(sales_history(spark, tables_dir), NUMERIC_COLUMNS)


def level_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the listings per level of each categorical column to show skew and rare levels."""
    return count_levels(staged_releases(spark, tables_dir), CATEGORY_COLUMNS)


def approx_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate distinct counts of titles and publishers, per platform and overall."""
    columns_by_alias = {"n_titles": "name", "n_publishers": "publisher"}
    return approx_distinct_counts(
        filter_named(raw_releases(spark, tables_dir)), "platform", columns_by_alias
    )


def missing_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the training set's columns by their fraction of missing values."""
    return report.rank_missing_shares(stratified_train(spark, tables_dir))


def missing_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the training set's missing values by column and block of 100 row IDs."""
    return report.missing_blocks(stratified_train(spark, tables_dir))


def missing_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count missing-value patterns across the year and review columns, with mean sales per pattern."""
    return profile.count_missing_patterns(
        staged_releases(spark, tables_dir), SPARSE_COLUMNS, mean_sales=F.avg(TARGET)
    )


def train_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the report's three training set histograms: all sales, tiers, and sales up to 500,000 units."""
    return report.sales_histograms(stratified_train(spark, tables_dir))


def sales_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of training set sales."""
    return report.sales_histograms(stratified_train(spark, tables_dir), ["sales"]).drop(
        "chart"
    )


def tier_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a histogram of training set sales tiers with a bin width of one."""
    return report.sales_histograms(stratified_train(spark, tables_dir), ["tier"]).drop(
        "chart"
    )


def low_sales_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of training set sales up to 500,000 units, over the filtered range."""
    return report.sales_histograms(
        stratified_train(spark, tables_dir), ["low_sales"]
    ).drop("chart")


def column_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a ten-bin histogram for every numeric column of the staged listings."""
    specs = {name: HistogramSpec(F.col(name)) for name in NUMERIC_COLUMNS}
    return compute_histograms(
        staged_releases(spark, tables_dir), specs
    ).withColumnRenamed("chart", "column_name")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the training set's correlation matrix. A cell is undefined if either column has missing values."""
    return report.correlations(stratified_train(spark, tables_dir))


def correlation_pairwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate all numeric columns using pairwise-complete rows, so that sparse score columns are included."""
    return pairwise_correlations(
        staged_releases(spark, tables_dir), [*NUMERIC_COLUMNS, TIER]
    )


def rank_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute rank correlations of sales with the year and review columns, so that outliers do not dominate."""
    return rank_correlations(sales_history(spark, tables_dir), SPARSE_COLUMNS, TARGET)


def score_correlation_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count non-null review scores and correlate them with sales for each platform and genre."""
    sales = F.col(TARGET)
    return (
        sales_history(spark, tables_dir)
        .groupBy("platform", "genre")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(critic_score) AS n_critic"),
            F.expr("count(user_score) AS n_user"),
            pearson_corr(F.col("critic_score"), sales).alias("critic_correlation"),
            pearson_corr(F.col("user_score"), sales).alias("user_correlation"),
        )
    )
