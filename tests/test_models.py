"""Test effects models against brute-force fits and closed-form solutions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from effectframe.models.backfit import backfit
from effectframe.models.effects import EffectsModel
from effectframe.models.overlap import factor_overlap
from effectframe.models.solver import fit_grid
from effectframe.models.tally import HOLDOUT, SampleSpec, compute_sufficient_stats
from effectframe.plans import effects, experiments, inputs
from effectframe.sales.leaderboard import FACTORS, PENALTY
from effectframe.sales.staging import CATEGORY_COLUMNS, TARGET
from tests import brute_force
from tests.compare import assert_same_rows
from tests.made_up import frame

SHOPS_SCHEMA = "shop string, size int, y double"


def test_fit_grid_matches_brute_force_for_every_prefix_order_and_penalty(
    either_spark, odd_tables
):
    orders = [FACTORS, FACTORS[::-1], ("user_score", "platform"), ()]
    penalties = [0.0, 0.3, 50.0]
    rows = brute_force.sales_history(odd_tables)
    expected = []
    for order in orders:
        for n_factors in range(len(order) + 1):
            for penalty in penalties:
                residuals = brute_force.compute_residuals(
                    rows, order[:n_factors], penalty
                )
                scores = brute_force.rmse(residuals[~rows.is_test]), brute_force.rmse(
                    residuals[rows.is_test]
                )
                expected.append((",".join(order), n_factors, penalty, *scores))

    stats = compute_sufficient_stats(
        inputs.holdout_history(either_spark, odd_tables).repartition(3),
        [TARGET],
        FACTORS,
        [HOLDOUT],
    )
    errors_df = fit_grid(stats, penalties, orders).errors(prefixes=True)
    assert_same_rows(
        errors_df.select(
            "factor_order", "n_factors", "penalty", "train_rmse", "test_rmse"
        ),
        expected,
    )


def test_rmse_is_zero_for_perfect_fit_and_null_for_empty_train_or_test_set(spark):
    df = frame(
        spark,
        [("a", 1, 0.1)] * 7 + [("b", 1, 1234.7)] * 3 + [("c", 1, None)],
        SHOPS_SCHEMA,
    )
    samples = [
        SampleSpec("no test"),
        SampleSpec("no train", train="false", test="true"),
    ]
    errors_df = fit_grid(
        compute_sufficient_stats(df, ["y"], ["shop"], samples), [0.0]
    ).errors()
    scores = {
        row["sample"]: (row.n_train, row.n_test, row.train_rmse, row.test_rmse)
        for row in errors_df.collect()
    }
    assert scores == {
        "no test": (10, 0, pytest.approx(0, abs=1e-12), None),
        "no train": (0, 10, None, None),
    }


def test_small_rmse_retains_precision_with_perfectly_fitted_outliers(spark):
    df = frame(
        spark,
        [("a", 1, 0.499), ("a", 2, 0.501), ("b", 1, 4e7), ("b", 2, 4e7)],
        SHOPS_SCHEMA,
    ).repartition(3)
    errors_df = fit_grid(
        compute_sufficient_stats(df, ["y"], ["shop", "size"]), [0.0], [["shop"]]
    ).errors()
    assert errors_df.first().train_rmse == pytest.approx(0.001 / 2**0.5, rel=1e-9)


@pytest.mark.parametrize("constant", [0.0, 0.1, 1e9 / 7])
def test_backfit_returns_zero_effects_for_constant_target(spark, constant):
    df = frame(
        spark, [("abc"[n % 3], n % 4, constant) for n in range(23)], SHOPS_SCHEMA
    )
    fitted = backfit(
        compute_sufficient_stats(df, ["y"], ["shop", "size"]), PENALTY
    ).collect()
    assert all(abs(row.effect) <= 1e-14 * constant for row in fitted)


def test_null_is_distinct_level_and_unseen_levels_have_zero_effect(either_spark, store):
    train_df = frame(
        either_spark, [(None, 1, 4.0), ("", 1, 0.0), ("", 1, 2.0)], SHOPS_SCHEMA
    )
    EffectsModel.fit(train_df, "y", ["shop", "size"], 1.0).save(store, "model")
    model = EffectsModel.load(store, "model")
    assert (model.mean, model.penalty, model.n_rows, list(model.factor_types)) == (
        2.0,
        1.0,
        3,
        ["shop", "size"],
    )

    new_df = frame(
        either_spark,
        [(None, None, None), ("", 1, None), ("new", 2, None)],
        SHOPS_SCHEMA,
    )
    explained_df = model.explain(new_df).select(
        "shop", "shop_effect", "size_effect", "n_unseen", "prediction"
    )
    expected = [
        (None, 1.0, 0.0, 1, 3.0),
        ("", -2 / 3, 1 / 12, 0, 2 - 2 / 3 + 1 / 12),
        ("new", 0.0, 0.0, 2, 2.0),
    ]
    assert_same_rows(explained_df, expected)


def test_predict_rejects_mismatched_factor_types(spark):
    train_df = frame(spark, [("a", 1, 4.0)], SHOPS_SCHEMA)
    model = EffectsModel.fit(train_df, "y", ["size"], 1.0)
    with pytest.raises(TypeError, match="size"):
        model.predict(train_df.withColumn("size", F.col("size").cast("string")))


def test_overlap_is_one_for_duplicate_zero_for_independent_and_null_for_constant_factors(
    spark,
):
    df = spark.range(8).selectExpr(
        "nullif(id % 2, 0) AS a",
        "id % 2 AS copy",
        "id div 2 AS b",
        "1 AS one",
        "0D AS y",
    )
    overlap_df = factor_overlap(
        compute_sufficient_stats(df, ["y"], ["a", "copy", "b", "one"])
    ).where("factor_a = 'a'")
    assert_same_rows(
        overlap_df, [("a", "copy", 2, 1.0), ("a", "b", 8, 0.0), ("a", "one", 2, None)]
    )


def test_invalid_arguments_raise_value_error(spark):
    df = frame(spark, [("a", 1, 4.0)], SHOPS_SCHEMA)
    stats = compute_sufficient_stats(df, ["y"], ["shop"])
    with pytest.raises(ValueError, match="different factors"):
        compute_sufficient_stats(df, ["y"], ["shop", "shop"])
    with pytest.raises(ValueError, match="penalty"):
        fit_grid(stats, [-1.0])
    with pytest.raises(ValueError, match="not an order"):
        fit_grid(stats, [1.0], [["size"]])
    with pytest.raises(ValueError, match="positive penalty"):
        backfit(stats, 0.0)


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "small_tables"), ("large_spark", "odd_tables")]
)
def test_backfit_converges_to_minimum_ridge_loss(request, session, tables):
    tables_dir = request.getfixturevalue(tables)
    fitted = effects.backfit_effects(
        request.getfixturevalue(session), tables_dir
    ).collect()
    rows = brute_force.sales_history(tables_dir)

    def has_level(factor, level):
        if level is None:
            return rows[factor].isna()
        return rows[factor] == (
            float(level) if pd.api.types.is_numeric_dtype(rows[factor]) else level
        )

    design = np.column_stack(
        [has_level(row.factor, row.level) for row in fitted]
    ).astype(float)
    assert (design.sum(axis=1) == len(FACTORS)).all()
    assert list(design.sum(axis=0)) == [row.n_rows for row in fitted]

    centred = (rows.na_sales - rows.na_sales.mean()).to_numpy()
    exact_solution = np.linalg.solve(
        design.T @ design + PENALTY * np.eye(len(fitted)), design.T @ centred
    )

    def ridge_loss(coefficients):
        return ((centred - design @ coefficients) ** 2).sum() + PENALTY * (
            coefficients**2
        ).sum()

    assert ridge_loss(np.array([row.effect for row in fitted])) <= 1.0001 * ridge_loss(
        exact_solution
    )


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "small_tables"), ("large_spark", "odd_tables")]
)
def test_forward_selection_matches_refitting_every_candidate(request, session, tables):
    tables_dir = request.getfixturevalue(tables)
    rows = brute_force.sales_history(tables_dir)
    selected = []
    expected = []
    for step in range(1, len(CATEGORY_COLUMNS) + 1):
        scores = {
            factor: brute_force.rmse(
                brute_force.compute_residuals(rows, [*selected, factor], PENALTY)[
                    rows.is_test
                ]
            )
            for factor in CATEGORY_COLUMNS
            if factor not in selected
        }
        selected.append(min(scores, key=scores.get))
        expected.append((step, selected[-1], scores[selected[-1]]))
    assert_same_rows(
        experiments.forward_factor_selection(
            request.getfixturevalue(session), tables_dir
        ),
        expected,
    )
