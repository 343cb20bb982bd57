"""Queries that run a streaming job over all available data and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effectframe.plans.inputs import sales_history, scraped_csv_dir
from effectframe.sales.leaderboard import fit_sales_model
from effectframe.sources.csv_files import stream_lines
from effectframe.sources.store import TableStore
from effectframe.sources.tables import stream_table
from effectframe.streaming import feed, landing


def stream_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the scraped CSV files as a stream and return the per-file load report."""
    store = TableStore.scratch(spark, "landing")
    landing.load_landing_files(
        stream_lines(spark, scraped_csv_dir(spark, tables_dir)), store
    ).awaitTermination()
    return landing.read_load_report(store)


def stream_upsert_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert each listing's latest scrape from the feed into a staged table."""
    store = TableStore.scratch(spark, "upsert")
    feed.upsert_releases(
        _read_scrape_stream(spark, tables_dir), store
    ).awaitTermination()
    return feed.latest_releases(store).read()


def stream_platform_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the regularized platform model as listings are inserted and updated."""
    store = TableStore.scratch(spark, "platforms")
    feed.track_platform_effects(
        _read_scrape_stream(spark, tables_dir), store
    ).awaitTermination()
    return store.read(feed.PLATFORM_EFFECTS)


def stream_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count scrapes per day and sales tier, including how many are missing scores or a release year."""
    store = TableStore.scratch(spark, "tiers")
    feed.count_tiers(_read_scrape_stream(spark, tables_dir), store).awaitTermination()
    return store.read(feed.TIER_COUNTS)


def stream_score_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each incoming scrape once, using the model fitted on the sales history."""
    store = TableStore.scratch(spark, "scores")
    model = fit_sales_model(sales_history(spark, tables_dir))
    feed.score_scrapes(
        _read_scrape_stream(spark, tables_dir), store, model
    ).awaitTermination()
    return store.read(feed.SCORES)


def stream_error_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor the fitted model's error on the feed against the mean baseline in sliding seven-day windows."""
    store = TableStore.scratch(spark, "errors")
    model = fit_sales_model(sales_history(spark, tables_dir))
    feed.monitor_error(
        _read_scrape_stream(spark, tables_dir), store, model
    ).awaitTermination()
    return store.read(feed.ERRORS)


def _read_scrape_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "release_feed")
