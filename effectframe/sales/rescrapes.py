"""Upsert logic for applying rescrapes to listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from effectframe.operators.columns import nullify_non_finite
from effectframe.operators.joins import IdBitmap
from effectframe.operators.merge import latest_per_key, upsert
from effectframe.sales.staging import ROW_ID, filter_named, stage
from effectframe.sources.tables import LISTING_COLUMNS

# Version columns for deduplication: a listing's latest scrape is the one that sorts highest on these.
SCRAPE_VERSION = ("scraped_at", "scrape_id")


def apply_rescrapes(
    raw_df: DataFrame, feed_df: DataFrame, status_col: str = "status"
) -> DataFrame:
    """Upsert each listing's latest scrape with a non-null name, returning ``status_col`` and all input columns."""
    latest_df = latest_per_key(filter_named(feed_df), ROW_ID, SCRAPE_VERSION)
    return nullify_non_finite(
        upsert(raw_df, latest_df, ROW_ID, status_col), LISTING_COLUMNS
    )


def combine_before_and_after(
    raw_df: DataFrame, feed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the staged ``columns`` before and after the upsert, flagged with ``is_before`` and ``is_after``.

    A listing that was never rescraped has a single row with both flags set, so it is read only once.
    """
    scrapes_df = stage(feed_df)
    existing_df = IdBitmap(scrapes_df, ROW_ID).flag(stage(raw_df), "is_replaced")
    updates_df = latest_per_key(
        scrapes_df.select(ROW_ID, *SCRAPE_VERSION, *columns), ROW_ID, SCRAPE_VERSION
    )
    return existing_df.selectExpr(
        *columns, "true AS is_before", "NOT is_replaced AS is_after"
    ).unionByName(
        updates_df.selectExpr(*columns, "false AS is_before", "true AS is_after")
    )
