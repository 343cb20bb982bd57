"""Queries that ingest scraped CSV files, merge rescrapes and export listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectframe.jobs.ingest import ingest_csv, load_by_header
from effectframe.jobs.prepare import export_table, merge_feed, refresh
from effectframe.operators.columns import coerce_numeric, group_columns_by_type
from effectframe.operators.profile import summarize_columns
from effectframe.plans.inputs import raw_releases, scraped_csv_dir
from effectframe.sales.staging import (
    CHART_CSV,
    NUMERIC_COLUMNS,
    ROW_ID,
    TEXT_NUMBER_COLUMNS,
    TIER,
    filter_named,
)
from effectframe.sources.csv_files import read_lines
from effectframe.sources.csv_lines import LINE
from effectframe.sources.store import TableStore
from effectframe.sources.tables import LISTING_COLUMNS, read_validated_table, read_table


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the scraped CSV records without cleaning, distinguishing empty strings from nulls.

    Records with a null name are kept, nothing is rounded, and the year and user score remain strings.
    """
    lines_df = read_lines(spark, scraped_csv_dir(spark, tables_dir)).select(
        "file_name", LINE
    )
    numeric_columns = [
        name for name in NUMERIC_COLUMNS if name not in TEXT_NUMBER_COLUMNS
    ]
    return coerce_numeric(CHART_CSV.records(lines_df), numeric_columns)


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the scraped files into a staged table, assigning row IDs and quarantining malformed lines."""
    return ingest_csv(
        scraped_csv_dir(spark, tables_dir), TableStore.scratch(spark, "ingest")
    )


def csv_header_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the scraped files by header and return each record's numeric and string values by column name."""
    records_df = load_by_header(
        scraped_csv_dir(spark, tables_dir), TableStore.scratch(spark, "headers")
    )
    return group_columns_by_type(records_df, ROW_ID)


def csv_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each scraped column's type from all of its values and return it with the supporting counts."""
    return CHART_CSV.infer_types(read_table(spark, tables_dir, "scrape_lines"))


def csv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile records with a non-null name under the inferred schema to find columns that need cleaning."""
    records_df = CHART_CSV.typed_records(
        read_table(spark, tables_dir, "scrape_lines").select(LINE)
    )
    return summarize_columns(filter_named(records_df))


def csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the scraped lines that cannot be loaded, each with its rejection reason."""
    rejects_df = CHART_CSV.rejects(read_table(spark, tables_dir, "scrape_lines"))
    return TableStore.scratch(spark, "rejects").write("quarantine", rejects_df)


def merge_rescrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the latest scrapes into the raw listings, marking each row as kept, updated or inserted."""
    feed_df = read_table(spark, tables_dir, "release_feed")
    merged_df = merge_feed(
        raw_releases(spark, tables_dir), feed_df, TableStore.scratch(spark, "merge")
    )
    return merged_df.select(ROW_ID, "status", "scrape_id", *LISTING_COLUMNS)


def refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge rescrapes, then stage, split and export the listings with their source scrape metadata."""
    raw_df, feed_df = (
        read_validated_table(spark, tables_dir, name)
        for name in ("game_releases", "release_feed")
    )
    exported_df = refresh(raw_df, feed_df, TableStore.scratch(spark, "refresh"))
    split_col = F.col(exported_df.columns[-1]).alias("split_set")
    return exported_df.select(
        ROW_ID, *LISTING_COLUMNS, TIER, "scrape_id", "scraped_at", "sent_at", split_col
    )


def result_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all raw listings as Parquet and CSV, and return the rows read back from the CSV files."""
    return export_table(
        raw_releases(spark, tables_dir), "releases", TableStore.scratch(spark, "export")
    )
