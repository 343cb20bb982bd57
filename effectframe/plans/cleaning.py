"""Staging queries: the staged listings, views of individual staging steps, and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectframe.functions.numeric import parse_number, round_half_even
from effectframe.functions.text import tier_label
from effectframe.jobs.prepare import stage_releases
from effectframe.operators.columns import get_numeric_columns
from effectframe.operators.levels import aggregate_levels
from effectframe.plans.inputs import loaded_releases, raw_releases, staged_releases
from effectframe.sales.report import CHART_COLUMNS, LOW_SALES_THRESHOLD
from effectframe.sales.staging import (
    ROW_ID,
    SCORE_COLUMNS,
    TARGET,
    TEXT_NUMBER_COLUMNS,
    TIER,
    TIER_LABELS,
    filter_named,
    stage,
    filter_with_sales,
)
from effectframe.sources.store import TableStore
from effectframe.sources.tables import table_path

# Maximum rounding error between a total and the sum of its four parts when all five are rounded to two decimals.
ROUNDING_TOLERANCE = 0.025


def stage_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the listings: drop rows without a name, parse numeric strings, round scores and add the tier."""
    # Infer the schema from the files so that the job validates the columns that are actually present.
    raw = spark.read.parquet(table_path(tables_dir, "game_releases"))
    return stage_releases(raw, TableStore.scratch(spark, "stage"))


def coercion_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show the staged value of each distinct raw year and user score, flagging non-blank values that fail to parse."""
    counts = aggregate_levels(
        filter_named(raw_releases(spark, tables_dir)),
        TEXT_NUMBER_COLUMNS,
        n_rows=F.count("*"),
    )
    parsed = F.col("parsed")
    is_score = F.col("column_name").isin(*SCORE_COLUMNS)
    return (
        counts.toDF("column_name", "raw_text", "n_rows")
        .filter("raw_text IS NOT NULL")
        .withColumn("parsed", parse_number(F.col("raw_text")))
        .withColumn(
            "staged", F.when(is_score, round_half_even(parsed)).otherwise(parsed)
        )
        .withColumn("is_lost", F.expr("parsed IS NULL AND trim(raw_text) != ''"))
    )


def global_sales_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find listings whose global sales do not match the sum of the four regions, or that have a null sales value."""
    difference = F.col("gap")
    issue_type = F.when(difference.isNull(), "incomplete").when(
        F.abs(difference) > ROUNDING_TOLERANCE, "mismatch"
    )
    return (
        loaded_releases(spark, tables_dir)
        .withColumn(
            "region_sum", F.expr("na_sales + eu_sales + jp_sales + other_sales")
        )
        .withColumn("gap", F.expr("global_sales - region_sum"))
        .select(
            ROW_ID, issue_type.alias("problem"), "global_sales", "region_sum", "gap"
        )
        .filter("problem IS NOT NULL")
    )


def user_scored_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the loaded listings with a non-null user score, including blank strings."""
    return loaded_releases(spark, tables_dir).filter("user_score IS NOT NULL")


def low_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the staged listings that sold at most half a million units."""
    return stage(
        filter_with_sales(raw_releases(spark, tables_dir)).filter(
            F.col(TARGET) <= LOW_SALES_THRESHOLD
        )
    )


def chart_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select each listing's sales chart columns: name, platform, year and sales."""
    return loaded_releases(spark, tables_dir).select(*CHART_COLUMNS)


def numeric_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select each listing's id and all columns that are numeric after staging."""
    staged = staged_releases(spark, tables_dir)
    return staged.select(*get_numeric_columns(staged))


def rounded_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each listing's scores, rounded half to even for use as categorical features."""
    return staged_releases(spark, tables_dir).select(ROW_ID, *SCORE_COLUMNS)


def sales_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each listing's sales and tier (1 to 6, or null if sales are missing)."""
    return loaded_releases(spark, tables_dir).select(ROW_ID, TARGET, TIER)


def labelled_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each listing's tier with the display label used in reports."""
    return loaded_releases(spark, tables_dir).select(
        ROW_ID, TIER, tier_label(F.col(TIER), TIER_LABELS).alias("label")
    )
