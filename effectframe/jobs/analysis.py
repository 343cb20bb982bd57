"""Jobs that run the end-to-end analysis of scraped files and write the sales report tables."""

from __future__ import annotations

from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectframe.jobs.ingest import ingest_csv, load_by_header
from effectframe.jobs.prepare import split_releases
from effectframe.operators.columns import (
    coerce_numeric,
    make_unique_name,
    nullify_non_finite,
)
from effectframe.operators.ordering import slice_rows
from effectframe.operators.profile import missing_by_column_from_map
from effectframe.operators.ranking import mark_best
from effectframe.sales import report
from effectframe.sales.leaderboard import Protocol, evaluate_models, leaderboard, winner
from effectframe.sales.splitting import (
    IS_TEST,
    STANDARD_SPLIT,
    SplitRule,
    split_listings,
    filter_train,
)
from effectframe.sales.staging import CHART_CSV, TIER, load, stage
from effectframe.sources.csv_lines import CsvLayout
from effectframe.sources.store import DerivedTable, TableRecipe, TableStore
from effectframe.sources.tables import SALES_COLUMNS, SCHEMAS, require_columns

# Column summed to get each report table's control total. Tables not listed here use ``rmse``.
_REPORT_CHECKSUM_COLUMNS = {
    "table_summary": "mean",
    "numeric_summary": "mean",
    "head_rows": "row_id",
    "top_n_with_ties": "na_sales",
    "tier_frequency": "n_rows",
    "train_histograms": "n_rows",
    "missing_by_column": "n_missing",
    "missing_map": "n_missing",
    "correlation_matrix": "correlation",
}


def run_analysis(
    csv_dir: str,
    output: TableStore,
    layout: CsvLayout = CHART_CSV,
    split_config: SplitRule = STANDARD_SPLIT,
    protocol: Protocol = Protocol.ORIGINAL,
) -> DataFrame:
    """Load, split, profile and model a directory of scraped CSV files; return the ``leaderboard``."""
    staged_df = ingest_csv(csv_dir, output, layout)
    split_df = split_releases(staged_df, output, split_config).drop("stratum")

    def compare_models() -> DataFrame:
        size_columns = ["n_train", "n_test"]
        board = evaluate_models(split_df).select(
            "model_id", "method", "penalty", protocol.rmse(), *size_columns
        )
        return mark_best(board, "rmse", "model_id", by=size_columns)

    recipes = {
        "leaderboard": compare_models,
        **_build_chart_recipes(staged_df),
        **_build_train_profile_recipes(split_df),
    }
    return output.write_all(recipes)["leaderboard"]


def write_report(
    raw_df: DataFrame,
    output: TableStore,
    split_config: SplitRule = STANDARD_SPLIT,
    protocol: Protocol = Protocol.ORIGINAL,
) -> DataFrame:
    """Write the thirteen report tables; return each ``table_name`` with ``n_rows`` counted from the written data.

    The preview and summaries use the listings as loaded, before strings are parsed as numbers. All
    tables derived from the train and test sets use the same split.
    """
    written_tables = _write_report_tables(
        require_columns(raw_df, "game_releases"), output, split_config, protocol
    )
    row_counts = (
        df.agg(F.lit(name), F.count("*")) for name, df in written_tables.items()
    )
    return reduce(DataFrame.union, row_counts).toDF("table_name", "n_rows")


def write_report_from_csv(
    csv_dir: str,
    output: TableStore,
    split_config: SplitRule = STANDARD_SPLIT,
    protocol: Protocol = Protocol.ORIGINAL,
    multiline: bool = False,
) -> DataFrame:
    """Load CSV files with ``load_by_header`` and write the full report, covering all of their columns.

    Standard columns missing from every file are filled with null. Returns one row per written table with
    its ``table_name``, ``n_rows`` and a control ``total`` of its main column, plus the best model's ``caption``.
    """
    records_df = load_by_header(csv_dir, output, multiline)
    schema = SCHEMAS["game_releases"]
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in records_df.columns
    }
    written_tables = _write_report_tables(
        coerce_numeric(records_df.withColumns(missing_columns), SALES_COLUMNS),
        output,
        split_config,
        protocol,
    )

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        total = F.sum(F.col(_REPORT_CHECKSUM_COLUMNS.get(name, "rmse")).cast("double"))
        caption = (
            F.max("caption") if name == "best_model" else F.lit(None).cast("string")
        )
        return df.agg(F.lit(name), F.count("*"), total, caption).toDF(
            "table_name", "n_rows", "total", "caption"
        )

    return reduce(DataFrame.union, starmap(summarize_table, written_tables.items()))


def _write_report_tables(
    raw_df: DataFrame, output: TableStore, split_config: SplitRule, protocol: Protocol
) -> dict[str, DataFrame]:
    raw_df = raw_df.withColumnsRenamed(
        {name: make_unique_name(name, raw_df.columns) for name in (TIER, IS_TEST)}
    )
    loaded_df = load(raw_df)
    split_df = split_listings(stage(nullify_non_finite(raw_df)), split_config)
    return output.write_all(
        {
            "model_leaderboard": partial(leaderboard, split_df, protocol),
            **_build_train_profile_recipes(split_df),
            **_build_chart_recipes(loaded_df),
            "table_summary": partial(report.column_summary, loaded_df),
            "head_rows": partial(report.preview, loaded_df),
            "numeric_summary": DerivedTable("table_summary", report.sales_summary_from),
            "best_model": DerivedTable("model_leaderboard", winner),
            "leaderboard_baseline": DerivedTable(
                "model_leaderboard", partial(_get_first_models, n=1)
            ),
            "leaderboard_plain": DerivedTable(
                "model_leaderboard", partial(_get_first_models, n=3)
            ),
        }
    )


def _get_first_models(board: DataFrame, n: int) -> DataFrame:
    return slice_rows(board, ["model_id"], 1, n)


def _build_chart_recipes(listings_df: DataFrame) -> dict[str, TableRecipe]:
    return {
        "tier_frequency": partial(report.tier_counts, listings_df),
        "top_n_with_ties": partial(report.best_sellers, listings_df),
    }


def _build_train_profile_recipes(split_df: DataFrame) -> dict[str, TableRecipe]:
    train_df = filter_train(split_df)
    aggregate_missing_map = partial(
        missing_by_column_from_map, columns=report.get_report_columns(train_df)
    )
    return {
        "correlation_matrix": partial(report.correlations, train_df),
        "train_histograms": partial(report.sales_histograms, train_df),
        "missing_map": partial(report.missing_blocks, train_df),
        "missing_by_column": DerivedTable("missing_map", aggregate_missing_map),
    }
