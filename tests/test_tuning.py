"""Compare per-factor penalty tuning with brute-force cross-validation."""

import hashlib
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from effectframe.cli import main
from effectframe.jobs.forecast import MODEL_TABLE
from effectframe.models.effects import EffectsModel
from effectframe.models.solver import fit_grid
from effectframe.models.tally import compute_sufficient_stats
from effectframe.models.tuning import DEFAULT_PENALTY_GRID, GroupKFold, tune_penalties
from effectframe.plans import inputs
from tests import brute_force
from tests.compare import assert_same_rows

SCHEMA = "name string, platform string, genre string, na_sales double"
FACTORS = ["platform", "genre"]


def fold_of(folds, key):
    hash_input = str(folds.seed) if pd.isna(key) else f"{folds.seed}:{key}"
    return int(hashlib.md5(hash_input.encode()).hexdigest()[:8], 16) % folds.count


def tune_by_brute_force(pdf, factors, folds, candidates=DEFAULT_PENALTY_GRID):
    """Return the best penalties and validation curve points, refitting for every fold and candidate."""
    pdf = pdf.dropna(subset="na_sales")
    fold_ids = pdf[folds.key].map(partial(fold_of, folds))
    best_penalties = {}
    curve_points = []

    def cv_rmse(penalties):
        splits = (
            pdf.assign(is_test=fold_ids == fold_id) for fold_id in range(folds.count)
        )
        residuals = [
            brute_force.compute_residuals(split, list(penalties), penalties)[
                split.is_test
            ]
            for split in splits
        ]
        return brute_force.rmse(pd.concat(residuals))

    for step, factor in enumerate(factors, start=1):
        errors = {
            penalty: cv_rmse(best_penalties | {factor: penalty})
            for penalty in candidates
        }
        best_penalties[factor] = min(
            candidates, key=lambda penalty: round(errors[penalty], 12)
        )
        curve_points += [
            (step, factor, penalty, error, penalty == best_penalties[factor])
            for penalty, error in errors.items()
        ]
    return best_penalties, curve_points


def make_synthetic_listings(platform_effect, genre_effect):
    """Yield listings with some null platforms, sales and titles. A third share one title to skew the folds."""
    rng = np.random.default_rng(0)
    for n in range(900):
        platform, genre = rng.integers([4, 60]).tolist()
        sales = platform * platform_effect + genre * genre_effect + rng.normal()
        title = "Crowded" if n % 3 == 0 else None if n % 50 == 1 else f"Title {n // 2}"
        yield title, str(platform) if platform else None, str(genre), (
            None if n % 100 == 7 else sales
        )


def test_noise_factor_gets_larger_penalty_than_informative_factor(either_spark):
    df = either_spark.createDataFrame(
        list(make_synthetic_listings(platform_effect=3, genre_effect=0)), SCHEMA
    )
    folds = GroupKFold("name", count=3, seed=4)
    result = tune_penalties(df, "na_sales", FACTORS, folds)
    best_penalties, curve_points = tune_by_brute_force(df.toPandas(), FACTORS, folds)
    assert_same_rows(result.curves, curve_points)
    assert (
        result.penalties == best_penalties
        and best_penalties["platform"] <= 2
        and best_penalties["genre"] >= 32
    )


def test_tuning_uses_accurate_errors_when_later_factor_dominates(spark):
    listings = [
        (name, "One", *rest)
        for name, _, *rest in make_synthetic_listings(
            platform_effect=0, genre_effect=1e6
        )
    ]
    df = spark.createDataFrame(listings, SCHEMA)
    candidates = [1e-6, 0.0, 1.0]
    result = tune_penalties(df, "na_sales", FACTORS, GroupKFold("name"), candidates)
    _, curve_points = tune_by_brute_force(
        df.toPandas(), FACTORS, GroupKFold("name"), candidates
    )
    assert_same_rows(result.curves.where("turn = 2"), curve_points[len(candidates) :])
    assert result.penalties["genre"] == 0


@pytest.mark.parametrize(
    "listings",
    [[], [("Only title", "Cube", None, 1.0), ("Only title", None, "Puzzle", 2.0)]],
)
def test_falls_back_to_first_candidate_with_fewer_than_two_nonempty_folds(
    spark, listings
):
    result = tune_penalties(
        spark.createDataFrame(listings, SCHEMA),
        "na_sales",
        FACTORS,
        GroupKFold("name"),
        [5, 0],
    )
    assert result.penalties == {"platform": 5, "genre": 5}
    assert result.curves.select("cv_rmse", "is_best").collect() == [(None, False)] * 4


def test_rejects_invalid_parameters(spark):
    stats = compute_sufficient_stats(
        spark.createDataFrame([], SCHEMA), ["na_sales"], FACTORS
    )
    with pytest.raises(ValueError, match="two folds"):
        GroupKFold("name", count=1)
    with pytest.raises(ValueError, match="publisher"):
        fit_grid(stats, [1], own_penalties={"publisher": 1})
    with pytest.raises(ValueError, match="not negative"):
        fit_grid(stats, [1], own_penalties={"genre": -1})


def test_loads_model_saved_without_per_factor_penalties(spark, store):
    EffectsModel.fit(
        spark.createDataFrame([("A", "Cube", None, 1.0)], SCHEMA),
        "na_sales",
        FACTORS,
        3,
    ).save(store, "m")
    store.write(
        "m",
        store.read("m").withColumn(
            "settings", F.col("settings").dropFields("own_penalties")
        ),
    )
    model = EffectsModel.load(store, "m")
    assert (model.penalty, model.own_penalties, model.mean) == (3, {}, 1)


def test_tune_command_saves_curves_and_tuned_model(small_tables, store):
    factors = ["genre", "publisher"]
    pdf = brute_force.sales_history(small_tables).assign(is_test=False)
    main(["tune", small_tables, store.root, "--factors", *factors, "--folds", "3"])
    best_penalties, curve_points = tune_by_brute_force(
        pdf, factors, GroupKFold("name", count=3)
    )
    assert_same_rows(store.read("penalty_curves"), curve_points)

    model = EffectsModel.load(store, MODEL_TABLE)
    assert model.own_penalties == best_penalties
    predictions_df = model.predict(
        inputs.sales_history(store.spark, small_tables)
    ).select("row_id", "prediction")
    assert_same_rows(
        predictions_df,
        zip(
            pdf.row_id,
            pdf.na_sales - brute_force.compute_residuals(pdf, factors, best_penalties),
        ),
    )
