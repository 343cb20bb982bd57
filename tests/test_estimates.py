"""Test that sketches, samples, confidence intervals and trained models stay within their error bounds."""

import math

import numpy as np
import pytest

from effectframe.plans import experiments, learned, profiles, splits
from effectframe.sales.leaderboard import FACTORS, PENALTY
from tests import brute_force, made_up
from tests.compare import assert_same_rows


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_within_rank_error_bound(spark, tables_dir):
    listings = brute_force.staged_listings(tables_dir)
    estimates = profiles.approx_table_quartiles(spark, tables_dir).collect()
    assert len(estimates) == 40
    for column, percent, n_values, estimate in estimates:
        values = np.sort(listings[column].dropna())
        ranks = np.flatnonzero(values == estimate) + 1
        assert n_values == len(values)
        assert np.abs(ranks - n_values * percent / 100).min() <= 0.001 * n_values + 1


def test_approx_distinct_counts_are_within_five_percent(spark, tables_dir):
    listings = brute_force.staged_listings(tables_dir)
    estimates = profiles.approx_level_counts(spark, tables_dir).collect()
    assert len(estimates) == listings.platform.nunique(dropna=False) + 1
    for row in estimates:
        platform_mask = (
            listings.platform.isna()
            if row.platform is None
            else listings.platform == row.platform
        )
        group = listings if row.scope == "all" else listings[platform_mask]
        assert row.n_rows == len(group)
        assert row.n_titles == pytest.approx(group.name.nunique(), rel=0.05)
        assert row.n_publishers == pytest.approx(group.publisher.nunique(), rel=0.05)


def test_stable_split_holds_out_about_20_percent_of_each_group(spark, tables_dir):
    history = brute_force.sales_history(tables_dir).drop(columns="is_test")
    assignments = history.merge(
        splits.stable_split(spark, tables_dir).toPandas(), on=["row_id", "sales_rank"]
    )
    assert len(assignments) == len(history)
    for key in (
        assignments.sales_rank,
        assignments.platform,
        assignments.row_id > assignments.row_id.median(),
        assignments.row_id * 0,
    ):
        for _, group in assignments.groupby(key, dropna=False):
            assert (
                abs(group.is_test.sum() - len(group) / 5)
                <= 2 * math.sqrt(len(group)) + 2
            )


def test_split_assignment_is_unchanged_when_other_rows_are_removed(
    spark, odd_tables, tmp_path
):
    subset_dir = made_up.write_tables(
        tmp_path, {"game_releases": made_up.odd_tables()["game_releases"][::-3]}
    )
    assert set(splits.stable_split(spark, subset_dir).collect()) < set(
        splits.stable_split(spark, odd_tables).collect()
    )


def test_rmse_interval_matches_row_level_bootstrap(spark, tables_dir):
    history = brute_force.sales_history(tables_dir)
    rng = np.random.default_rng(1)
    intervals = experiments.bootstrap_rmse_interval(spark, tables_dir).collect()
    for interval, factors in zip(intervals, [(), FACTORS], strict=True):
        residuals = brute_force.compute_residuals(history, factors, PENALTY)[
            history.is_test
        ].to_numpy()
        bootstrap_rmses = [
            brute_force.rmse(rng.choice(residuals, len(residuals))) for _ in range(4000)
        ]
        assert (interval.n_test, interval.rmse) == (
            len(residuals),
            pytest.approx(brute_force.rmse(residuals)),
        )
        assert (
            np.quantile(bootstrap_rmses, 0.005)
            <= interval.rmse_low
            <= np.quantile(bootstrap_rmses, 0.06)
        )
        assert (
            np.quantile(bootstrap_rmses, 0.94)
            <= interval.rmse_high
            <= np.quantile(bootstrap_rmses, 0.995)
        )
    assert_same_rows(experiments.bootstrap_rmse_interval(spark, tables_dir), intervals)


def test_regressor_beats_mean_baseline_on_held_out_sales(spark, medium_tables):
    history = brute_force.sales_history(medium_tables)
    scored = learned.learned_sales_regression(spark, medium_tables).toPandas()
    assert sorted(scored.row_id) == sorted(history.row_id[history.is_test])
    baseline_rmse = brute_force.rmse(
        scored.na_sales - history.na_sales[~history.is_test].mean()
    )
    assert brute_force.rmse(scored.na_sales - scored.prediction) <= 0.92 * baseline_rmse


def test_classifier_beats_class_prior_baseline_on_held_out_tiers(spark, medium_tables):
    history = brute_force.sales_history(medium_tables)
    scored = learned.learned_tier_classifier(spark, medium_tables).toPandas()
    probabilities = np.stack(scored.probabilities)
    assert sorted(scored.row_id) == sorted(history.row_id[history.is_test])
    assert probabilities.min() > 0 and np.allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) + 1 == scored.predicted_rank).all()

    class_priors = history.sales_rank[~history.is_test].value_counts(normalize=True)
    log_loss = -np.log(probabilities[scored.index, scored.sales_rank - 1]).mean()
    assert log_loss <= 0.93 * -np.log(class_priors[scored.sales_rank]).mean()


def test_imputation_beats_mean_baseline_on_held_out_scores(spark, medium_tables):
    listings = brute_force.staged_listings(medium_tables)
    is_train = listings.critic_score.notna() & ~listings.is_test
    scored = learned.learned_score_imputation(spark, medium_tables).toPandas()
    assert sorted(scored.row_id) == sorted(listings.row_id[~is_train])
    assert scored.estimate.between(0, 100).all()

    labelled = scored.dropna()
    baseline_rmse = brute_force.rmse(
        labelled.critic_score - listings.critic_score[is_train].mean()
    )
    assert (
        brute_force.rmse(labelled.critic_score - labelled.estimate)
        <= 0.82 * baseline_rmse
    )


@pytest.mark.parametrize(
    ("query", "label", "output"),
    [
        (learned.learned_sales_regression, "na_sales", "prediction"),
        (learned.learned_tier_classifier, "na_sales", "probabilities[0]"),
        (learned.learned_score_imputation, "critic_score", "estimate"),
    ],
)
def test_predictions_are_finite_and_free_of_label_leakage(
    spark, odd_tables, tmp_path, query, label, output
):
    tables = made_up.odd_tables()
    held_out_ids = {row["row_id"] for row in tables["holdout_rows"]}
    for listing in tables["game_releases"]:
        if listing["row_id"] in held_out_ids and listing[label] is not None:
            listing[label] += 17
    predictions = query(spark, odd_tables).selectExpr("row_id", output).collect()
    assert all(math.isfinite(prediction) for _, prediction in predictions)
    assert_same_rows(
        query(spark, made_up.write_tables(tmp_path, tables)).selectExpr(
            "row_id", output
        ),
        predictions,
    )


def test_regressor_fits_single_training_row(spark, tmp_path):
    releases = [
        {"row_id": row_id, "name": "Only", "na_sales": 0.3} for row_id in (1, 2)
    ]
    tables_dir = made_up.write_tables(
        tmp_path, {"game_releases": releases, "holdout_rows": [{"row_id": 2}]}
    )
    assert_same_rows(
        learned.learned_sales_regression(spark, tables_dir), [(2, 0.3, 0.3)]
    )
