"""Check named queries against their reference SQL on typical and edge-case tables, and run them on empty input."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from effectframe import plans
from effectframe.plans import sql
from effectframe.plans.catalogue import named_queries, describe_query
from tests.compare import assert_matches_sql

QUERIES = {
    name: function
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    if not module_info.ispkg
    and not module_info.name.endswith((".inputs", ".catalogue"))
    for name, function in inspect.getmembers(
        importlib.import_module(module_info.name), inspect.isfunction
    )
    if function.__module__ == module_info.name and not name.startswith("_")
}

# Approximations, ML models, searches and queries with data-dependent schemas are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_level_counts",
    "backfit_effects",
    "bootstrap_rmse_interval",
    "csv_header_load",
    "csv_report_run",
    "forward_factor_selection",
    "learned_sales_regression",
    "learned_score_imputation",
    "learned_tier_classifier",
    "stable_split",
}

# Together, these queries cover every code path used when a table is too large to broadcast.
LARGE_TABLE_QUERIES = [
    "chart_places",
    "csv_ingest",
    "factor_ablation",
    "factor_overlap",
    "forecast_ranges",
    "holdout_leaderboard",
    "listed_test_set",
    "merge_rescrapes",
    "per_platform_models",
    "publisher_penalty_curve",
    "publisher_residuals",
    "publisher_summary",
    "rank_correlation",
    "sales_concentration",
    "sales_strata",
    "score_announced_games",
    "stream_error_monitor",
    "top_sellers_per_group",
    "yearly_backtest",
]

CASES = [
    *(
        ("spark", tables, name)
        for tables in ("small_tables", "odd_tables")
        for name in sql.names()
    ),
    *(("large_spark", "odd_tables", name) for name in LARGE_TABLE_QUERIES),
    *(("spark", "empty_tables", name) for name in QUERIES),
]

# These queries return rows even for empty input, because each row represents a column, model or parameter value.
EMPTY_INPUT_ROW_COUNTS = {
    **dict.fromkeys(
        [
            "average_score",
            "platform_score",
            "platform_genre_score",
            "tuned_platform_score",
        ],
        1,
    ),
    **dict.fromkeys(
        [
            "tuned_platform_genre_score",
            "tuned_four_factor_score",
            "tuned_five_factor_score",
        ],
        1,
    ),
    **dict.fromkeys(
        ["approx_level_counts", "effects_fit", "lowest_error", "numeric_summary"], 1
    ),
    **dict.fromkeys(["bootstrap_rmse_interval", "log_sales_model"], 2),
    **dict.fromkeys(
        [
            "factor_ablation",
            "rank_correlation",
            "regional_models",
            "repeated_split_rmse",
        ],
        5,
    ),
    **dict.fromkeys(
        [
            "analysis_run",
            "captioned_scores",
            "holdout_leaderboard",
            "model_leaderboard",
        ],
        7,
    ),
    **dict.fromkeys(["csv_report_run", "report_tables"], 13),
    **dict.fromkeys(["csv_summary", "csv_type_inference", "scores_by_protocol"], 14),
    **dict.fromkeys(["missing_by_column", "table_summary"], 15),
    **dict.fromkeys(["cross_validated_penalty", "publisher_penalty_curve"], 41),
    "column_means": 10,
    "correlation_matrix": 121,
    "correlation_pairwise": 55,
    "factor_order_search": 120,
    "factor_penalties": 5,
    "factor_penalty_sweep": 90,
    "forward_factor_selection": 6,
    "penalty_sweep": 164,
    "refit_evaluate": 4,
    "simple_predictor_errors": 4,
    "unregularised_scores": 3,
    "variance_explained": 5,
}

# Double columns that hold parameters. All other double columns are metrics and must be null for empty input.
PARAMETER_COLUMNS = {"penalty", "probability"}


def check_empty_input_result(result_df, name):
    rows = result_df.collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0), rows[:1]
    if name in ("report_tables", "csv_report_run"):
        nonzero_counts = {row.table_name: row.n_rows for row in rows if row.n_rows}
        profile_counts = {
            "table_summary": 15,
            "missing_by_column": 15,
            "correlation_matrix": 121,
            "numeric_summary": 1,
        }
        assert nonzero_counts == profile_counts | {
            "model_leaderboard": 7,
            "leaderboard_plain": 3,
            "leaderboard_baseline": 1,
        }
    elif name == "correlation_matrix":
        assert all(
            row.correlation == (1 if row.col_a == row.col_b else None) for row in rows
        )
    else:
        metric_cols = [
            column
            for column, dtype in result_df.dtypes
            if dtype == "double" and column not in PARAMETER_COLUMNS
        ]
        count_cols = [column for column, dtype in result_df.dtypes if dtype == "bigint"]
        assert all(row[column] is None for row in rows for column in metric_cols), rows[
            :1
        ]
        assert not any(row[column] for row in rows for column in count_cols), rows[:1]


def check(spark, tables_dir, name, is_empty):
    result_df = QUERIES[name](spark, tables_dir)
    if is_empty:
        check_empty_input_result(result_df, name)
    else:
        assert_matches_sql(result_df, sql.statement(name), tables_dir)


@pytest.fixture(scope="module")
def outcomes(request):
    """Run the selected cases concurrently, since query planning dominates runtime on tables this small."""
    selected_cases = [
        item.callspec.params.values()
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (session, tables, name): pool.submit(
            check,
            request.getfixturevalue(session),
            request.getfixturevalue(tables),
            name,
            tables == "empty_tables",
        )
        for session, tables, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_catalogue_lists_every_query_with_description():
    assert set(named_queries().values()) == set(QUERIES.values())
    assert all(describe_query(query).endswith(".") for query in QUERIES.values())
