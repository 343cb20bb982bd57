"""Shared views of the input tables, used as sources by the queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from effectframe.operators.joins import IdBitmap
from effectframe.operators.snapshot import checkpoint
from effectframe.sales.splitting import (
    IS_TEST,
    filter_test,
    split_listings,
    filter_train,
)
from effectframe.sales.staging import ROW_ID, TARGET, load, stage, filter_with_sales
from effectframe.sources.csv_files import restore_files
from effectframe.sources.store import TableStore
from effectframe.sources.tables import read_table


def raw_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all raw scraped listings."""
    return read_table(spark, tables_dir, "game_releases")


def loaded_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the listings that have a name, with the tier added and numeric strings not yet parsed."""
    return load(raw_releases(spark, tables_dir))


def staged_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cleaned listings, excluding rows without a name."""
    return stage(raw_releases(spark, tables_dir))


def sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the staged listings that have sales."""
    return stage(filter_with_sales(raw_releases(spark, tables_dir)))


def announced_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the announced games (no sales yet) that have a name, staged the same way as the sales history."""
    return stage(read_table(spark, tables_dir, "announced_games"))


def stratified_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sales history with ``is_test`` from the stratified split."""
    return split_listings(sales_history(spark, tables_dir))


def stratified_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the training set of the stratified split."""
    return filter_train(stratified_history(spark, tables_dir))


def holdout_ids(spark: SparkSession, tables_dir: str) -> IdBitmap:
    """Return a bitmap of the listing ids that appear in any of the analysts' holdout lists."""
    return IdBitmap(read_table(spark, tables_dir, "holdout_rows"), ROW_ID)


def holdout_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sales history with ``is_test`` from the holdout list."""
    return holdout_ids(spark, tables_dir).flag(
        sales_history(spark, tables_dir), IS_TEST
    )


def with_reusable_test_flag(listings: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``is_test`` from the holdout list. If the join needs a shuffle, checkpoint the result to run it only once."""
    holdout = holdout_ids(listings.sparkSession, tables_dir)
    flagged = holdout.flag(listings, IS_TEST)
    return flagged if holdout.is_small else checkpoint(flagged)


def reusable_history(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Return the id, target, ``columns`` and ``is_test`` of ``holdout_history``, for queries that reuse it."""
    return with_reusable_test_flag(
        sales_history(spark, tables_dir).select(ROW_ID, TARGET, *columns), tables_dir
    )


def holdout_sets(
    spark: SparkSession, tables_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``reusable_history`` into train and test DataFrames."""
    history = reusable_history(spark, tables_dir, *columns)
    return filter_train(history), filter_test(history)


def scraped_csv_dir(spark: SparkSession, tables_dir: str) -> str:
    """Restore the archived scrape as CSV files under the session's shared directory and return their location."""
    archive = read_table(spark, tables_dir, "scrape_lines")
    return TableStore.scratch(spark, "restore").replace(
        "csv", partial(restore_files, archive)
    )
