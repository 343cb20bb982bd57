"""Test leaderboards, experiments and diagnostics against brute-force references that use neither Spark nor SQL."""

import math
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from effectframe.plans import charts, diagnostics, experiments, leaderboards, profiles
from effectframe.sources.tables import SALES_COLUMNS, table_path
from tests import brute_force, made_up
from tests.brute_force import (
    FACTORS,
    PENALTIES,
    holdout_rmse,
    compute_residuals,
    rmse,
    tiers,
    train_rmse,
    tune_penalty,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def history(small_tables):
    return brute_force.sales_history(small_tables)


@pytest.fixture(scope="module", params=["sales typed in units", "a huge mean"])
def harsh_tables(request, small_tables, history, tmp_path_factory):
    """Copy the small tables with extreme sales values whose squares far exceed every model's error."""
    table_names = ("game_releases", "holdout_rows")
    tables = {
        name: pq.read_table(table_path(small_tables, name)).to_pylist()
        for name in table_names
    }
    split_rows = brute_force.stratified_split(history)
    outlier_id = (
        split_rows[split_rows.is_test & history.is_test]
        .nlargest(1, "na_sales")
        .row_id.item()
    )
    for row in tables["game_releases"]:
        if request.param == "a huge mean" and row["na_sales"] is not None:
            row["na_sales"] += 1e5
        elif row["row_id"] == outlier_id:
            row.update(platform="Own", na_sales=41_600_000.0)
    return made_up.write_tables(tmp_path_factory.mktemp("harsh"), tables)


def sizes(rows):
    return (~rows.is_test).sum(), rows.is_test.sum()


def refit_rmse(rows, factors, penalty):
    return train_rmse(rows[rows.is_test].assign(is_test=False), factors, penalty)


def reference_scores(rows):
    """Return the expected (model_id, protocol, RMSE) tuples for every model."""
    scores = []
    for model_id, n_factors in enumerate([0, 1, 2, 1, 2, 4, 5], start=1):
        factors = FACTORS[:n_factors]
        penalty = tune_penalty(rows, factors) if model_id > 3 else 0
        holdout = holdout_rmse(rows, factors, penalty)
        original = refit_rmse(rows, factors, penalty)
        if model_id == 3:
            test_rows = rows[rows.is_test].assign(is_test=False)
            original = rmse(
                compute_residuals(test_rows, factors, 0) - test_rows.na_sales.mean()
            )
        scores += [
            (model_id, "holdout", holdout),
            (model_id, "original", original if factors else holdout),
        ]
    return scores


def test_leaderboards_are_numerically_stable(spark, harsh_tables):
    expected = reference_scores(
        brute_force.stratified_split(brute_force.sales_history(harsh_tables))
    )
    assert_same_rows(
        leaderboards.scores_by_protocol(spark, harsh_tables).drop("method"), expected
    )
    score, model_id = min(
        (score, model_id)
        for model_id, protocol, score in expected
        if protocol == "original"
    )
    assert_same_rows(
        leaderboards.best_model(spark, harsh_tables).select("model_id", "rmse"),
        [(model_id, score)],
    )


def test_penalty_sweep_and_refit_are_numerically_stable(spark, harsh_tables):
    rows = brute_force.sales_history(harsh_tables)
    split_rows = brute_force.stratified_split(rows)
    orders = [FACTORS[:n] for n in (1, 2, 4, 5)]
    curves = [
        (len(order), penalty, train_rmse(split_rows, order, penalty))
        for order in orders
        for penalty in PENALTIES
    ]
    assert_same_rows(
        leaderboards.penalty_sweep(spark, harsh_tables).select(
            "n_factors", "penalty", "rmse"
        ),
        curves,
    )

    tuned = [(factors, tune_penalty(rows, factors)) for factors in orders]
    scores = [
        (
            len(factors),
            penalty,
            *(
                metric(rows, factors, penalty)
                for metric in (train_rmse, holdout_rmse, refit_rmse)
            ),
        )
        for factors, penalty in tuned
    ]
    assert_same_rows(leaderboards.refit_evaluate(spark, harsh_tables), scores)


def test_scores_are_accurate_when_later_factor_explains_nearly_all_variance(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    listings = [
        {
            "row_id": n,
            "name": "Made up",
            "genre": str(n % 3),
            "na_sales": n % 3 * 1e6 + rng.random() / 100,
        }
        for n in range(300)
    ]
    tables_dir = made_up.write_tables(tmp_path, {"game_releases": listings})
    expected = reference_scores(
        brute_force.stratified_split(brute_force.sales_history(tables_dir))
    )
    assert_same_rows(
        leaderboards.scores_by_protocol(spark, tables_dir).drop("method"), expected
    )


def test_cross_validation_pools_residuals_across_folds(spark, small_tables, history):
    folds = [history.assign(is_test=history.row_id % 5 == fold) for fold in range(5)]
    errors = (
        pd.concat(
            [compute_residuals(fold, penalty=penalty)[fold.is_test] for fold in folds]
        )
        for penalty in PENALTIES
    )
    curve = list(map(rmse, errors))
    expected = [
        (step, step / 4, score, step == np.argmin(curve))
        for step, score in enumerate(curve)
    ]
    assert_same_rows(experiments.cross_validated_penalty(spark, small_tables), expected)


def test_backtest_trains_on_prior_years_only(spark, harsh_tables):
    dated_rows = brute_force.sales_history(harsh_tables).dropna(
        subset="year_of_release"
    )
    expected = []
    for year in sorted(set(dated_rows.year_of_release))[1:]:
        fold = dated_rows.assign(is_test=dated_rows.year_of_release == year)[
            dated_rows.year_of_release <= year
        ]
        expected.append(
            (
                year,
                *sizes(fold),
                holdout_rmse(fold, []),
                holdout_rmse(fold, FACTORS[:4]),
            )
        )
    assert_same_rows(experiments.yearly_backtest(spark, harsh_tables), expected)


def test_ablation_scores_single_factor_and_leave_one_out_models(
    spark, small_tables, history
):
    ablated = {
        factor: holdout_rmse(history, [other for other in FACTORS if other != factor])
        for factor in FACTORS
    }
    expected = [
        (
            factor,
            holdout_rmse(history, [factor]),
            ablated[factor],
            holdout_rmse(history),
        )
        for factor in FACTORS
    ]
    assert_same_rows(experiments.factor_ablation(spark, small_tables), expected)


def test_factor_order_search_scores_every_permutation_on_all_rows(
    spark, small_tables, history
):
    scores = {
        ",".join(order): train_rmse(history.assign(is_test=False), order)
        for order in permutations(FACTORS)
    }
    best_order = min(scores, key=lambda order: (round(scores[order], 12), order))
    expected = [(order, score, order == best_order) for order, score in scores.items()]
    assert_same_rows(experiments.factor_order_search(spark, small_tables), expected)


def test_repeated_split_uses_separate_split_per_seed(spark, small_tables, history):
    splits = {seed: brute_force.stratified_split(history, seed) for seed in range(1, 6)}
    expected = [
        (seed, rows.is_test.sum(), holdout_rmse(rows, []), holdout_rmse(rows))
        for seed, rows in splits.items()
    ]
    assert_same_rows(experiments.repeated_split_rmse(spark, small_tables), expected)


def test_holdout_error_is_broken_down_by_actual_tier(spark, small_tables, history):
    holdout = history.assign(error=compute_residuals(history)).query("is_test")
    expected = []
    for tier, rows in holdout.groupby("sales_rank"):
        means = rows.na_sales.mean(), (rows.na_sales - rows.error).mean()
        expected.append(
            (
                tier,
                len(rows),
                *means,
                rmse(rows.error),
                (rows.error**2).sum() / (holdout.error**2).sum(),
            )
        )
    assert_same_rows(experiments.error_by_tier(spark, small_tables), expected)


def test_forecast_refits_best_holdout_model_on_full_history(
    spark, small_tables, history
):
    split_rows = brute_force.stratified_split(history)
    scores = {
        model_id: score
        for model_id, protocol, score in reference_scores(split_rows)
        if protocol == "holdout"
    }
    best_id = min(scores, key=lambda model_id: round(scores[model_id], 12))
    factors = FACTORS[: [0, 1, 2, 1, 2, 4, 5][best_id - 1]]
    penalty = tune_penalty(split_rows, factors) if best_id > 3 else 0.0

    games = brute_force.staged(small_tables, "announced_games").assign(
        na_sales=0.0, is_test=True
    )
    rows = pd.concat([history.assign(is_test=False), games], ignore_index=True)
    forecasts = zip(
        games.game_id,
        -compute_residuals(rows, factors, penalty)[len(history) :],
        strict=True,
    )
    expected = [
        (game_id, best_id, penalty if factors else None, scores[best_id], sales)
        for game_id, sales in forecasts
    ]
    assert_same_rows(leaderboards.forecast_run(spark, small_tables), expected)


def test_market_breakdown_aggregates_every_grouping_set(spark, small_tables):
    dimensions = ["platform", "genre", "publisher", "year_of_release"]
    groups = {}
    grouping_sets = [
        subset for size in range(5) for subset in combinations(dimensions, size)
    ]
    for row in (
        brute_force.staged_listings(small_tables)
        .replace(np.nan, None)
        .to_dict("records")
    ):
        for subset in grouping_sets:
            key = (
                ",".join(subset) or "all",
                *(row[name] if name in subset else None for name in dimensions),
            )
            groups.setdefault(key, []).append(row)
    expected = []
    for key, rows in groups.items():
        sales = [
            [row[name] for row in rows if row[name] is not None]
            for name in SALES_COLUMNS
        ]
        totals = (math.fsum(values) if values else None for values in sales)
        expected.append(
            (*key, len(rows), sum(value >= 1 for value in sales[0]), *totals)
        )
    assert_same_rows(charts.market_breakdown(spark, small_tables), expected)


def test_segment_models_score_separate_and_pooled_fits(spark, small_tables, history):
    cutoff = history.na_sales[~history.is_test].quantile(0.75)
    pooled = compute_residuals(history)
    expected = [
        (
            segment,
            cutoff,
            *sizes(rows),
            holdout_rmse(rows, []),
            holdout_rmse(rows),
            rmse(pooled[rows.index[rows.is_test]]),
        )
        for segment, rows in history.groupby(
            np.where(history.na_sales > cutoff, "hit", "low")
        )
    ]
    assert_same_rows(experiments.segment_models(spark, small_tables), expected)


def test_fits_one_model_per_platform(spark, small_tables, history):
    expected, pooled = [], compute_residuals(history)
    for _, rows in history.groupby("platform", dropna=False):
        if not rows.is_test.all():
            scores = holdout_rmse(rows, FACTORS[1:]), rmse(
                pooled[rows.index[rows.is_test]]
            )
            expected.append(
                (
                    rows.platform.iloc[0],
                    *sizes(rows),
                    rows.na_sales[~rows.is_test].mean(),
                    *scores,
                )
            )
    assert_same_rows(experiments.per_platform_models(spark, small_tables), expected)


def test_regional_models_tune_penalty_per_region(spark, small_tables):
    listings = brute_force.staged_listings(small_tables)
    expected = []
    for region in SALES_COLUMNS:
        rows = listings.assign(na_sales=listings[region]).dropna(subset="na_sales")
        penalty = tune_penalty(rows)
        expected.append(
            (
                region,
                *sizes(rows),
                penalty,
                holdout_rmse(rows, []),
                holdout_rmse(rows, penalty=penalty),
            )
        )
    assert_same_rows(experiments.regional_models(spark, small_tables), expected)


def test_log_predictions_are_back_transformed_before_scoring(
    spark, small_tables, history
):
    log_sales = np.log1p(history.na_sales.clip(0))
    expected = []
    back_transformed = np.expm1(
        log_sales - compute_residuals(history.assign(na_sales=log_sales))
    )
    errors_by_scale = {
        "raw": -compute_residuals(history),
        "log": back_transformed - history.na_sales,
    }
    for scale, errors in errors_by_scale.items():
        errors = errors[history.is_test]
        expected.append((scale, rmse(errors), errors.abs().mean(), (errors > 0).mean()))
    assert_same_rows(experiments.log_sales_model(spark, small_tables), expected)


def test_rank_correlation_matches_spearman(spark, small_tables, history):
    columns = [
        "year_of_release",
        "critic_score",
        "critic_count",
        "user_score",
        "user_count",
    ]
    spearman = history[[*columns, "na_sales"]].corr("spearman").na_sales
    expected = [(name, history[name].count(), spearman[name]) for name in columns]
    assert_same_rows(profiles.rank_correlation(spark, small_tables), expected)


def test_pairwise_correlations_are_numerically_stable(spark, harsh_tables):
    numeric = brute_force.staged_listings(harsh_tables).select_dtypes(float)
    pearson = numeric.corr().replace(np.nan, None)
    expected = [
        (a, b, len(numeric[[a, b]].dropna()), pearson[a][b])
        for a in numeric
        for b in numeric
        if a < b
    ]
    assert_same_rows(profiles.correlation_pairwise(spark, harsh_tables), expected)


def test_sales_concentration_sums_top_percentiles(spark, small_tables, history):
    sales = np.sort(history.na_sales)[::-1]
    top_sales = {
        percent: sales[: math.ceil(len(sales) * percent / 100)]
        for percent in range(1, 101)
    }
    expected = [
        (percent, len(top), top[-1], top.sum(), top.sum() / sales.sum())
        for percent, top in top_sales.items()
    ]
    assert_same_rows(charts.sales_concentration(spark, small_tables), expected)


def test_confusion_matrix_and_forecast_ranges_use_predicted_tiers(
    spark, small_tables, history
):
    games = brute_force.staged(small_tables, "announced_games").assign(
        na_sales=0.0, is_test=True
    )
    rows = pd.concat([history, games], ignore_index=True)
    rows["prediction"] = rows.na_sales - compute_residuals(rows)
    rows["predicted"] = tiers(rows.prediction)
    holdout = rows[: len(history)].query("is_test")
    forecasts = rows[len(history) :]

    counts = holdout.groupby(["sales_rank", "predicted"]).size()
    confusion = [(*map(int, key), n) for key, n in counts.items()]
    assert_same_rows(diagnostics.tier_confusion(spark, small_tables), confusion)
    expected = []
    for game_id, prediction, tier in zip(
        games.game_id, forecasts.prediction, forecasts.predicted, strict=True
    ):
        tier_sales = holdout.na_sales[holdout.predicted == tier]
        bounds = tier_sales.quantile([0.1, 0.5, 0.9]) if len(tier_sales) else [None] * 3
        expected.append((game_id, prediction, tier, len(tier_sales), *bounds))
    assert_same_rows(diagnostics.forecast_ranges(spark, small_tables), expected)
