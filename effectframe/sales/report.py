"""Descriptive tables for the sales report. Charts are represented by their underlying data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectframe.functions.text import tier_label
from effectframe.operators import correlation, profile
from effectframe.operators.columns import get_numeric_columns
from effectframe.operators.histogram import HistogramSpec, compute_histograms
from effectframe.operators.ordering import slice_rows
from effectframe.operators.quantiles import compute_summary_stats
from effectframe.operators.ranking import top_n_with_ties
from effectframe.sales.staging import ROW_ID, TARGET, TIER, TIER_LABELS

PREVIEW_ROWS = 6
TOP_N = 10
MAP_BLOCK_SIZE = 100

# Inclusive upper bound of the low-sales histogram, in millions of units.
LOW_SALES_THRESHOLD = 0.5

CHART_COLUMNS = (ROW_ID, "name", "platform", "year_of_release", TARGET)
HISTOGRAMS = ("sales", "tier", "low_sales")


def get_report_columns(listings: DataFrame) -> list[str]:
    """Return the columns profiled in the report: all except the row ID."""
    return [name for name in listings.columns if name != ROW_ID]


def column_summary(listings: DataFrame) -> DataFrame:
    """Return each column's position, type, missing count and summary statistics."""
    return profile.summarize_columns(listings.drop(ROW_ID))


def preview(listings: DataFrame) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` listings with a non-null user score."""
    scored_df = listings.filter("user_score IS NOT NULL")
    # Find the cutoff ID first so that the other columns are read only from files with matching rows.
    max_id = (
        slice_rows(scored_df.select(ROW_ID), [ROW_ID], 1, PREVIEW_ROWS)
        .agg(F.max(ROW_ID))
        .scalar()
    )
    return scored_df.filter(F.col(ROW_ID) <= max_id)


def tier_counts(listings: DataFrame) -> DataFrame:
    """Count listings per labeled tier. ``sort_order`` ranks tiers in descending order, with nulls last."""
    counts_df = listings.groupBy(TIER).agg(F.expr("count(*) AS n_rows"))
    sorted_tiers = F.sort_array(F.collect_list(F.struct(TIER, "n_rows")), asc=False)
    return counts_df.agg(F.posexplode(sorted_tiers).alias("slot", "tier")).select(
        f"tier.{TIER}",
        tier_label(F.col(f"tier.{TIER}"), TIER_LABELS).alias("label"),
        "tier.n_rows",
        F.expr("slot + 1 AS sort_order"),
    )


def best_sellers(listings: DataFrame) -> DataFrame:
    """Return the top ten listings by sales, including ties at the cutoff, with their rank in ``place``."""
    return top_n_with_ties(listings.select(*CHART_COLUMNS), TARGET, TOP_N)


def summarize_sales(listings: DataFrame) -> DataFrame:
    """Compute the minimum, quartiles, mean and maximum of the target."""
    return compute_summary_stats(listings, TARGET)


def sales_summary_from(columns: DataFrame) -> DataFrame:
    """Derive the ``summarize_sales`` result from ``column_summary`` output to avoid rescanning the listings."""
    target_stats_df = columns.filter(F.col("column_name") == TARGET)
    return target_stats_df.selectExpr(
        "n_rows - n_missing AS n_values", "n_missing", *profile.SUMMARY_STATS
    )


def rank_missing_shares(listings: DataFrame) -> DataFrame:
    """Rank the columns by their fraction of missing values."""
    return profile.missing_by_column(listings, get_report_columns(listings))


def missing_blocks(listings: DataFrame) -> DataFrame:
    """Summarize missing values by column and block of consecutive row IDs."""
    return profile.missing_map(
        listings, get_report_columns(listings), ROW_ID, MAP_BLOCK_SIZE
    )


def sales_histograms(
    listings: DataFrame, names: Sequence[str] = HISTOGRAMS
) -> DataFrame:
    """Compute histograms of ``sales``, ``tier`` and ``low_sales``, the range that outliers would obscure."""
    sales = F.col(TARGET)
    specs = {
        "sales": HistogramSpec(sales),
        "tier": HistogramSpec(F.col(TIER), width=1.0),
        "low_sales": HistogramSpec(F.when(sales <= LOW_SALES_THRESHOLD, sales)),
    }
    return compute_histograms(
        listings, {name: specs[name] for name in names}, values_repeat=True
    )


def correlations(listings: DataFrame) -> DataFrame:
    """Compute the correlation matrix of numeric, non-identifier columns. Missing values make a cell undefined."""
    excluded_columns = [ROW_ID, "name", "platform", "genre", "publisher"]
    return correlation.correlation_matrix(
        listings, get_numeric_columns(listings, exclude=excluded_columns)
    )
