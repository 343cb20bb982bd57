"""Sales chart queries: tiers, best sellers, rankings and sales concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectframe.functions.aggregates import min_by_score
from effectframe.operators.ordering import add_row_numbers
from effectframe.operators.quantiles import compute_summary_stats
from effectframe.operators.ranking import (
    compute_concentration,
    rank_descending,
    top_n_with_ties,
)
from effectframe.plans.inputs import (
    loaded_releases,
    raw_releases,
    sales_history,
    staged_releases,
)
from effectframe.sales import report
from effectframe.sales.staging import (
    ROW_ID,
    TARGET,
    TIER,
    TIER_BOUNDS,
    filter_named,
    filter_with_sales,
)
from effectframe.sources.tables import SALES_COLUMNS


def tier_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the listings in each labelled tier of North American sales, highest tier first."""
    return report.tier_counts(loaded_releases(spark, tables_dir))


def best_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the ten best sellers in North America, keeping all ties at the cut."""
    return report.best_sellers(
        filter_with_sales(filter_named(raw_releases(spark, tables_dir)))
    )


def top_sellers_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the ten best sellers of every platform in every sales region, keeping ties."""
    listings = loaded_releases(spark, tables_dir)
    regional_sales = listings.unpivot(
        ["platform", ROW_ID, "name"], SALES_COLUMNS, "region", "units"
    )
    top_sellers = top_n_with_ties(
        regional_sales, "units", report.TOP_N, by=["region", "platform"]
    )
    return top_sellers.select("region", "platform", ROW_ID, "name", "units", "place")


def chart_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank listings by North American sales and count the listings tied at each rank."""
    return rank_descending(
        loaded_releases(spark, tables_dir).select(ROW_ID, TARGET), TARGET
    )


def listings_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign row numbers to listings by descending tier with nulls last, breaking ties by load order."""
    listings = loaded_releases(spark, tables_dir).select(ROW_ID, "name", TIER)
    return add_row_numbers(listings, [F.desc_nulls_last(TIER), ROW_ID], "sort_order")


def worst_reviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each publisher's listing with the lowest critic score, breaking ties by load order."""
    listing = F.expr(f"struct(critic_score AS min_score, {ROW_ID}, name)")
    return (
        filter_named(raw_releases(spark, tables_dir))
        .groupBy("publisher")
        .agg(
            F.expr("count(critic_score) AS n_scored"),
            min_by_score(listing, F.col("critic_score"), F.col(ROW_ID)).alias("worst"),
        )
        .select("publisher", "n_scored", "worst.*")
    )


def publisher_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each publisher's exact six-number sales summary and its count of million sellers."""
    n_top_tier = F.sum(
        F.when(F.col("value") >= TIER_BOUNDS[-1], F.col("n")).otherwise(0)
    ).alias("n_top_tier")
    summary = compute_summary_stats(
        sales_history(spark, tables_dir), TARGET, ["publisher"], extra=[n_top_tier]
    )
    return summary.withColumnRenamed("n_values", "n_rows").drop("n_missing")


def sales_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure sales concentration as the share of total sales from each top percentage of listings."""
    shares = compute_concentration(sales_history(spark, tables_dir), TARGET)
    return shares.withColumnsRenamed({"min_value": "min_sales", "total": "units"})


def market_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each region's sales in a cube over platform, genre, publisher and year, with all subtotals."""
    dimensions = ["platform", "genre", "publisher", "year_of_release"]
    measures = ["n_rows", "n_top_tier", *SALES_COLUMNS]
    # Pre-aggregate to the finest grain, because the cube expands each input row into sixteen grouping sets.
    pre_agg = staged_releases(spark, tables_dir).groupBy(*dimensions)
    pre_agg = pre_agg.agg(
        F.count("*"),
        F.count_if(F.col(TARGET) >= TIER_BOUNDS[-1]),
        *map(F.sum, SALES_COLUMNS),
    )
    grouping_label = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    cube = pre_agg.toDF(*dimensions, *measures).cube(*dimensions)
    totals = cube.agg(
        grouping_label.alias("names"), *(F.sum(name).alias(name) for name in measures)
    )
    return totals.selectExpr(
        "IF(names = '', 'all', names) AS grouped_by", *dimensions, *measures
    )
