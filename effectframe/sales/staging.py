"""Column definitions for sales chart listings and the cleaning rules used to stage raw listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.numeric import is_finite, tier
from effectframe.operators.columns import coerce_numeric, nullify_non_finite
from effectframe.sources.csv_lines import CsvLayout
from effectframe.sources.tables import LISTING_COLUMNS, SALES_COLUMNS

ROW_ID = "row_id"

# Prediction target: North American sales in millions of units.
TARGET = "na_sales"

TIER = "sales_rank"

# Lower bounds of tiers 2 to 6, in millions of units, and labels of tiers 1 to 6.
TIER_BOUNDS = (0.05, 0.1, 0.25, 0.5, 1.0)
TIER_LABELS = (
    "Below 50,000",
    "50,000 - 100,000",
    "100,000 - 250,000",
    "250,000 - 500,000",
    "500,000 - 1 million",
    "Above 1 million units sold",
)

REVIEW_COLUMNS = ("critic_score", "critic_count", "user_score", "user_count")
NUMERIC_COLUMNS = ("year_of_release", *SALES_COLUMNS, *REVIEW_COLUMNS)

# Numeric columns that are loaded as strings because they contain malformed values.
TEXT_NUMBER_COLUMNS = ("year_of_release", "user_score")

# Scores are rounded to whole numbers so that they can be used as categorical features.
SCORE_COLUMNS = ("critic_score", "user_score")
CATEGORY_COLUMNS = ("platform", "genre", "publisher", *SCORE_COLUMNS, "year_of_release")

CHART_CSV = CsvLayout(fields=LISTING_COLUMNS, header_prefix="Name,Platform,")


def filter_named(listings: DataFrame) -> DataFrame:
    """Return listings with a non-null name. Blank names are kept."""
    return listings.filter("name IS NOT NULL")


def filter_with_sales(listings: DataFrame) -> DataFrame:
    """Return listings with a finite target, as required for splitting, fitting and evaluation."""
    return listings.filter(is_finite(F.col(TARGET)))


def sales_tier() -> Column:
    """Bucket the target into a sales tier. The target must be finite or null."""
    return tier(F.col(TARGET), TIER_BOUNDS)


def load(raw_df: DataFrame) -> DataFrame:
    """Drop listings with a null name, set non-finite numbers to null and add the tier. Strings are not parsed."""
    return nullify_non_finite(filter_named(raw_df)).withColumn(TIER, sales_tier())


def stage(raw_df: DataFrame) -> DataFrame:
    """Drop listings with a null name, coerce numeric columns to finite doubles, round scores and add the tier.

    Numeric columns may have string or numeric types. Any subset of the columns can be staged,
    as long as it includes ``name``.
    """
    return clean(filter_named(raw_df))


def clean(raw_df: DataFrame) -> DataFrame:
    """Apply the column transformations of ``stage`` without dropping any rows."""
    numeric_columns = [name for name in NUMERIC_COLUMNS if name in raw_df.columns]
    staged_df = coerce_numeric(raw_df, numeric_columns, rounded=SCORE_COLUMNS)
    return (
        staged_df.withColumn(TIER, sales_tier())
        if TARGET in numeric_columns
        else staged_df
    )
