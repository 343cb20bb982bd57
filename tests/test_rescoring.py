"""Compare grid fits with a brute-force reference when a later factor explains nearly all of the variance."""

import hashlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from effectframe.models.solver import fit_grid
from effectframe.models.tally import (
    HOLDOUT,
    compute_sufficient_stats,
    build_expanding_window_stats,
)
from effectframe.plans import experiments, inputs, leaderboards
from effectframe.sources.tables import table_path
from tests import brute_force, made_up
from tests.brute_force import FACTORS, PENALTIES, holdout_rmse, train_rmse, tune_penalty
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def outlier_tables(small_tables, tmp_path_factory):
    """Copy the small listings table and inject a training-set outlier that only the second factor can explain."""
    listings = {
        row["row_id"]: row
        for row in pq.read_table(table_path(small_tables, "game_releases")).to_pylist()
    }
    valid_ids = brute_force.sales_history(small_tables).row_id
    outlier_id, peer_id = sorted(
        valid_ids, key=lambda row_id: hashlib.md5(f"1:{row_id}".encode()).digest()
    )[-2:]
    listings[outlier_id].update(platform="Own", genre="First", na_sales=41_600_000.0)
    listings[peer_id].update(platform="Own", genre="Second")
    return made_up.write_tables(
        tmp_path_factory.mktemp("outlier"), {"game_releases": listings.values()}
    )


def make_listings_with_dominant_factor(factor, output_dir):
    """Write synthetic listings where `factor` shifts sales by millions and the remaining noise is below 0.01."""
    rng, listings = np.random.default_rng(0), []
    for n in range(720):
        row = {
            "platform": [None, "Cube"][n % 2],
            "year_of_release": str(2000 + n // 120),
            factor: str(n % 3),
        }
        listings.append(
            row
            | {
                "row_id": n,
                "name": "Made up",
                "na_sales": n % 3 * 1e6 + rng.random() / 100,
            }
        )
    holdout_rows = [{"row_id": n} for n in range(0, 720, 5)]
    return made_up.write_tables(
        output_dir, {"game_releases": listings, "holdout_rows": holdout_rows}
    )


def test_penalty_sweep_and_chosen_penalties_match_brute_force_with_outlier(
    spark, outlier_tables
):
    pdf = brute_force.stratified_split(brute_force.sales_history(outlier_tables))
    curves = []
    for n_factors in (1, 2, 4, 5):
        best_penalty = tune_penalty(pdf, FACTORS[:n_factors])
        for step, penalty in enumerate(PENALTIES):
            curves.append(
                (
                    n_factors,
                    step,
                    penalty,
                    train_rmse(pdf, FACTORS[:n_factors], penalty),
                    penalty == best_penalty,
                )
            )
    assert_same_rows(leaderboards.penalty_sweep(spark, outlier_tables), curves)
    expected_best = [
        (n_factors, penalty, score)
        for n_factors, _, penalty, score, is_best in curves
        if is_best
    ]
    assert_same_rows(
        leaderboards.chosen_penalties(spark, outlier_tables), expected_best
    )


def test_rescores_each_factor_order_prefix_and_group_independently(
    either_spark, tmp_path
):
    tables_dir = make_listings_with_dominant_factor("genre", tmp_path)
    year_col = "year_of_release"
    orders = [FACTORS[:3], ["critic_score", "genre"], ["genre", "platform"], []]
    penalties = [0.0, 1e-7, 30.0]
    expected = [
        (
            year,
            ",".join(order),
            n,
            penalty,
            train_rmse(pdf, order[:n], penalty),
            holdout_rmse(pdf, order[:n], penalty),
        )
        for year, pdf in brute_force.sales_history(tables_dir).groupby(year_col)
        for order in orders
        for n in range(len(order) + 1)
        for penalty in penalties
    ]
    stats = compute_sufficient_stats(
        inputs.holdout_history(either_spark, tables_dir),
        ["na_sales"],
        FACTORS[:4],
        [HOLDOUT],
        by=[year_col],
    )
    errors_df = fit_grid(stats, penalties, orders).errors(prefixes=True)
    assert_same_rows(
        errors_df.select(
            year_col, "factor_order", "n_factors", "penalty", "train_rmse", "test_rmse"
        ),
        expected,
    )


def test_rescores_appended_factor(spark, tmp_path):
    tables_dir = make_listings_with_dominant_factor("publisher", tmp_path)
    factors = [*FACTORS, "publisher"]
    pdf = brute_force.sales_history(tables_dir)
    expected = [
        (step, train_rmse(pdf, factors, step / 4), holdout_rmse(pdf, factors, step / 4))
        for step in range(41)
    ]
    actual_df = experiments.publisher_penalty_curve(spark, tables_dir)
    assert_same_rows(
        actual_df.select("penalty_step", "train_rmse", "test_rmse"), expected
    )


def test_batched_backtest_matches_brute_force_for_every_year(spark, tmp_path):
    tables_dir = make_listings_with_dominant_factor("genre", tmp_path)
    year_col = "year_of_release"
    pdf = brute_force.sales_history(tables_dir)
    expected = []
    for test_year in range(2001, 2006):
        window_pdf = pdf.assign(is_test=pdf[year_col] == test_year)[
            pdf[year_col] <= test_year
        ]
        expected.append(
            (
                float(test_year),
                train_rmse(window_pdf, FACTORS[:2], 0),
                holdout_rmse(window_pdf, FACTORS[:2], 0),
            )
        )

    yearly_stats = compute_sufficient_stats(
        inputs.sales_history(spark, tables_dir),
        ["na_sales"],
        FACTORS[:2],
        by=[year_col],
    )
    batches = list(build_expanding_window_stats(yearly_stats, cells_per_run=54))
    assert [batch.table.count() for batch in batches] == [48, 24]
    first_df, second_df = (fit_grid(batch, [0.0]).errors() for batch in batches)
    assert_same_rows(
        first_df.union(second_df)
        .filter("n_train > 0")
        .select(year_col, "train_rmse", "test_rmse"),
        expected,
    )
