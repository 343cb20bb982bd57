"""Test the sales analysis on a small dataset whose expected results were computed with exact fractions."""

import pytest
from pyspark.sql import functions as F

from effectframe.jobs.ingest import ingest_csv
from effectframe.models.solver import fit_grid
from effectframe.models.tally import compute_sufficient_stats
from effectframe.operators.ranking import top_n_with_ties
from effectframe.sales import report
from effectframe.sales.leaderboard import FACTORS, Protocol, leaderboard, winner
from effectframe.sales.staging import TARGET
from effectframe.sources.store import TableStore
from tests.made_up import WORKED_EXAMPLE


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("chart")
    (source_dir / "chart.csv").write_text(WORKED_EXAMPLE)
    return ingest_csv(str(source_dir), TableStore.scratch(spark, "example"))


def collect_column(df, column, order_by):
    return [row[column] for row in df.orderBy(order_by).collect()]


def close_to(expected):
    return pytest.approx(expected, abs=1e-6)


def test_staging_keeps_blank_name_and_rounds_half_to_even(staged):
    assert collect_column(staged, "user_score", "row_id") == [
        8,
        8,
        None,
        None,
        6,
        6,
        None,
        8,
        None,
        2,
        None,
        8,
        None,
        6,
        9,
        8,
    ]
    assert staged.filter("row_id = 11").first().name == ""


def test_tiers_top_sellers_and_summary(staged):
    assert collect_column(report.tier_counts(staged), "n_rows", "sort_order") == [
        4,
        2,
        3,
        2,
        2,
        3,
    ]
    assert collect_column(
        report.tier_counts(staged.filter("sales_rank = 3")), "label", "sort_order"
    ) == ["100,000 - 250,000"]
    assert collect_column(top_n_with_ties(staged, TARGET, 3), "row_id", "row_id") == [
        1,
        2,
        3,
        16,
    ]
    assert tuple(report.summarize_sales(staged).first()) == close_to(
        (16, 0, 0, 0.08, 0.275, 0.940625, 0.9925, 8)
    )


def test_histograms_and_correlations(staged):
    histograms_df = report.sales_histograms(staged)
    assert collect_column(histograms_df.filter("chart = 'sales'"), "n_rows", "bin") == [
        9,
        5,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    assert collect_column(
        histograms_df.filter("chart = 'low_sales'"), "n_rows", "bin"
    ) == [2, 2, 2, 0, 2, 1, 0, 0, 0, 2]
    target_corr = {
        row.col_b: row.correlation
        for row in report.correlations(staged).collect()
        if row.col_a == TARGET
    }
    assert (
        target_corr["eu_sales"],
        target_corr["critic_score"],
        target_corr["jp_sales"],
    ) == (close_to(0.998023), None, None)


def test_in_sample_errors(staged):
    errors_df = fit_grid(
        compute_sufficient_stats(staged, [TARGET], FACTORS), [0, 1, 10]
    ).errors(prefixes=True)
    expected = [
        *(1.730823, 1.736971, 1.805993),
        *(1.632443, 1.630328, 1.732991),
        *(1.253162, 1.294369, 1.568000),
        *(1.164138, 1.204612, 1.486249),
    ]
    tuned_errors_df = errors_df.filter("n_factors IN (1, 2, 4, 5)")
    assert collect_column(
        tuned_errors_df, "train_rmse", ["n_factors", "penalty"]
    ) == close_to(expected)


@pytest.mark.parametrize(
    ("protocol", "scores", "best_id"),
    [
        (
            Protocol.ORIGINAL,
            [2.645463, 2.240210, 1.654665, 2.240210, 1.045183, 0.393071, 0.758569],
            6,
        ),
        (
            Protocol.HOLDOUT,
            [2.645463, 2.519519, 2.523306, 2.519519, 2.530458, 2.560109, 2.521082],
            2,
        ),
    ],
)
def test_leaderboards_on_fixed_split(staged, protocol, scores, best_id):
    leaderboard_df = leaderboard(
        staged.withColumn("is_test", F.expr("row_id % 2 = 1")), protocol
    )
    assert collect_column(leaderboard_df, "penalty", "model_id") == [
        None,
        0,
        0,
        0,
        0.25,
        0.25,
        1.5,
    ]
    assert collect_column(leaderboard_df, "rmse", "model_id") == close_to(scores)
    assert winner(leaderboard_df).first().model_id == best_id
