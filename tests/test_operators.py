"""Test the generic operators against brute force, using skewed data and both the small- and large-input code paths."""

import hashlib
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from effectframe.operators.histogram import HistogramSpec, compute_histograms
from effectframe.operators.joins import SALT, IdBitmap, Salting, join_lookup
from effectframe.operators.levels import compute_level_drift
from effectframe.operators.merge import latest_per_key, upsert
from effectframe.operators.ordering import (
    add_row_numbers,
    add_row_numbers_from_runs,
    add_running_totals,
    slice_rows,
)
from effectframe.operators.profile import (
    missing_by_column,
    missing_by_column_from_map,
    missing_map,
)
from effectframe.operators.quantiles import exact_quantile, compute_summary_stats
from effectframe.operators.ranking import (
    top_n_per_group,
    rank_descending,
    top_n_with_ties,
)
from effectframe.operators.snapshot import create_snapshot
from effectframe.operators.split import plan_split, compute_quantile_strata
from tests.compare import assert_same_rows
from tests.made_up import frame

TEST_SHARE = Fraction(1, 5)


def skewed_rows():
    """Generate skewed rows where most group keys are null and about a third of the values are zero."""
    rng = random.Random(3)
    groups = [None] * 6 + ["", "a", "b", "c"]
    return [
        (
            row_id,
            rng.choice(groups),
            rng.choice([0.0, 0.0, None, *(rng.gauss(0, 9) for _ in range(3))]),
        )
        for row_id in range(900)
    ]


@pytest.fixture
def skewed(either_spark):
    return frame(
        either_spark, skewed_rows(), "id bigint, grp string, x double"
    ).repartition(5)


def digest(row_id, seed=1):
    return hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()


def test_snapshot_reports_row_count_size_and_totals(spark, large_spark):
    rows = [("abc", 1), (None, 2)]
    snapshot = create_snapshot(frame(spark, rows, "text string, n int"), n=F.sum("n"))
    assert (snapshot.n_rows, snapshot.n_bytes, snapshot.totals, snapshot.is_small) == (
        2,
        2 * 24 + 3,
        {"n": 3},
        True,
    )
    assert not create_snapshot(frame(large_spark, rows, "text string, n int")).is_small


@pytest.mark.parametrize(
    "nested",
    ["struct(text)", "array(NULL, text)", "map(1, text)", "array(array(struct(text)))"],
)
def test_snapshot_size_includes_strings_in_nested_columns(spark, nested):
    df = spark.range(3).selectExpr("id", "repeat('x', 5000) AS text")
    assert (
        10_000
        < create_snapshot(
            df.selectExpr(f"IF(id > 0, {nested}, NULL) AS nested")
        ).n_bytes
        < 10_500
    )


def test_id_bitmap_distinguishes_adjacent_ids_across_bigint_range(either_spark):
    ids = [
        *range(-130, 130),
        -(2**63),
        -(2**63) + 1,
        2**32,
        2**32 + 5,
        2**63 - 2,
        2**63 - 1,
        None,
    ]
    member_ids = {*range(-128, 130, 3), -64, -1, 0, 63, -(2**63), 2**32 + 5, 2**63 - 1}
    df = frame(either_spark, zip(ids), "id bigint")
    bitmap = IdBitmap(
        frame(either_spark, zip([*member_ids, *[0] * 200, 999, None]), "id bigint"),
        "id",
    )
    assert_same_rows(
        bitmap.flag(df, "is_listed"), [(row_id, row_id in member_ids) for row_id in ids]
    )
    assert_same_rows(bitmap.listed(df), zip(member_ids))
    assert_same_rows(bitmap.unlisted(df), zip(set(ids) - member_ids))
    with pytest.raises(TypeError, match="integers"):
        IdBitmap(df.selectExpr("string(id) AS id"), "id")


@pytest.mark.parametrize("weight", [None, "size"])
def test_join_lookup_is_null_safe_and_preserves_each_row_once(skewed, weight):
    lookup = create_snapshot(
        skewed.filter("NOT grp <=> 'c'").groupBy("grp").agg(F.count("*").alias("size"))
    )
    counts = Counter(group for _, group, _ in skewed_rows() if group != "c")
    expected = [(*row, counts.get(row[1])) for row in skewed_rows()]
    assert_same_rows(join_lookup(skewed, lookup, ["grp"], weight=weight), expected)


def test_salting_splits_only_hot_keys(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS key")
    salting = Salting(df, ["key"])
    max_bucket_size = (
        salting.scatter(df).groupBy("key", SALT).count().agg(F.max("count")).first()[0]
    )
    assert max_bucket_size < 30_000 / 16
    assert salting.replicate(df.filter("key IS NOT NULL")).count() == 20_000


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_running_totals_match_window_function(skewed, by):
    window = Window.partitionBy(*by)
    expected = skewed.select(
        "*", F.sum("id").over(window.orderBy(F.desc("id"))), F.sum("id").over(window)
    )
    assert_same_rows(
        add_running_totals(create_snapshot(skewed), by, [F.desc("id")], ["id"]),
        expected,
    )


def test_row_numbers_match_window_function(skewed):
    order = [F.desc_nulls_last("x"), "id"]
    assert_same_rows(
        add_row_numbers(skewed, order, "n"),
        skewed.select(F.row_number().over(Window.orderBy(*order)), "*"),
    )


@pytest.mark.parametrize("n", [3, 5000])
def test_top_n_per_group_matches_window_function(skewed, n):
    expected = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("grp").orderBy("id"))
    )
    assert_same_rows(
        top_n_per_group(skewed, ["id"], n, ["grp"]),
        expected.filter(F.col("place") <= n),
    )


def test_rank_and_top_n_preserve_ties(skewed):
    def expected_rank(group, x):
        return 1 + sum(
            other_x is not None and other_x > x
            for _, other_group, other_x in rows
            if other_group == group
        )

    rows = [(row_id, group, x and min(x, 0.0)) for row_id, group, x in skewed_rows()]
    tied_df = frame(skewed.sparkSession, rows, skewed.schema)
    ranked = [
        (row_id, group, x, None if x is None else expected_rank(group, x))
        for row_id, group, x in rows
    ]
    assert_same_rows(rank_descending(tied_df, "x", ["grp"]).drop("n_tied"), ranked)
    assert_same_rows(
        top_n_with_ties(tied_df, "x", 60, ["grp"]),
        [row for row in ranked if row[3] and row[3] <= 60],
    )


def test_slice_rows_uses_one_based_indexing(spark):
    assert_same_rows(
        slice_rows(spark.range(10), [F.desc("id")], 2, 4), [(8,), (7,), (6,)]
    )
    with pytest.raises(ValueError, match="first"):
        slice_rows(spark.range(10), ["id"], 0, 4)


def test_quantiles_match_numpy(skewed):
    expected = []
    for group in {row[1] for row in skewed_rows()}:
        column = [x for _, row_group, x in skewed_rows() if row_group == group]
        values = [x for x in column if x is not None]
        low, q1, median, q3, high = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        expected.append(
            (
                group,
                len(values),
                len(column) - len(values),
                low,
                q1,
                median,
                np.mean(values),
                q3,
                high,
            )
        )
    assert_same_rows(compute_summary_stats(skewed, "x", ["grp"]), expected)
    assert exact_quantile(skewed, "id", 0.123) == pytest.approx(0.123 * 899)
    assert exact_quantile(skewed.filter("x IS NULL"), "x", 0.5) is None


def test_quantile_strata_merge_equal_quartiles_and_allow_empty_strata(spark):
    groups = {
        "constant": [2.0] * 6,
        "zeros": [0.0] * 8 + [5.0],
        "pair": [0.0, 4.0],
        "none": [None],
    }
    df = frame(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    expected = [
        ("constant", 1, 2.0, 2.0, 6, 2),
        ("zeros", 1, 0.0, 5.0, 9, 2),
        *(
            ("pair", stratum, stratum - 1.0, float(stratum), n, n)
            for stratum, n in enumerate([1, 0, 0, 1], start=1)
        ),
    ]
    assert_same_rows(compute_quantile_strata(df, "x", TEST_SHARE, ["name"]), expected)


def test_split_samples_test_share_of_each_stratum_in_hash_order(skewed):
    values = {row_id: x for row_id, _, x in skewed_rows() if x is not None}
    breaks = np.unique(np.quantile(list(values.values()), [0, 0.25, 0.5, 0.75, 1]))
    strata = {row_id: max(1, int((breaks < x).sum())) for row_id, x in values.items()}
    plan = plan_split(skewed, "x", "id", TEST_SHARE, seeds=[1, 2])
    for seed in (1, 2):
        expected = []
        for stratum in set(strata.values()):
            members = sorted(
                (digest(row_id, seed), row_id)
                for row_id in strata
                if strata[row_id] == stratum
            )
            expected += [
                (row_id, stratum)
                for _, row_id in members[: math.ceil(len(members) / 5)]
            ]
        assert_same_rows(
            skewed.filter(plan.is_test(seed)).select("id", plan.stratum()), expected
        )


def test_split_is_exact_with_skewed_hash_distribution(spark):
    row_ids = [row_id for row_id in range(30_000) if digest(row_id) >= "f"]
    df = frame(spark, [(row_id, 1.0) for row_id in row_ids], "id bigint, x double")
    is_test = plan_split(df, "x", "id", TEST_SHARE, seeds=[1]).is_test(1)
    expected = sorted(row_ids, key=digest)[: math.ceil(len(row_ids) / 5)]
    assert_same_rows(
        df.filter(is_test).select("id"), [(row_id,) for row_id in expected]
    )


@pytest.mark.parametrize("values_repeat", [False, True])
def test_histogram_bins_are_centred_right_closed_and_contiguous(spark, values_repeat):
    df = frame(spark, [(1.0,), (1.5,), (4.0,), (None,)], "x double")
    specs = {
        "wide": HistogramSpec(F.col("x"), width=1.0),
        "constant": HistogramSpec(F.lit(3.0)),
        "empty": HistogramSpec(F.lit(None)),
    }
    expected = [
        *(
            ("wide", number, number - 0.5, number + 0.5, n)
            for number, n in enumerate([2, 0, 0, 1], start=1)
        ),
        ("constant", 1, 2.95, 3.05, 4),
    ]
    assert_same_rows(compute_histograms(df, specs, values_repeat), expected)


def test_missing_map_blocks_are_exact_for_negative_and_large_positions(spark):
    positions = [-101, -100, -1, 0, 2**62 - 5, 2**62 - 4]
    df = frame(
        spark, [(position, None) for position in positions], "position bigint, x int"
    )
    blocks = Counter(position // 100 for position in positions)
    assert_same_rows(
        missing_map(df, ["x"], "position", 100),
        [(block, "x", n, n) for block, n in blocks.items()],
    )


@pytest.mark.parametrize("n_rows", [0, 900])
def test_missing_map_aggregates_to_per_column_null_counts(spark, n_rows):
    df = frame(spark, skewed_rows()[:n_rows], "id bigint, grp string, x double")
    columns = ["x", "grp"]
    aggregated_df = missing_by_column_from_map(
        missing_map(df, columns, "id", 100), columns
    )
    assert_same_rows(aggregated_df, missing_by_column(df, columns))


def test_level_drift_equals_total_variation_distance(spark):
    schema = "same int, shifted string, disjoint string"
    history_df = frame(spark, [(1, "a", "old"), (None, None, "old")] * 3, schema)
    new_df = frame(
        spark, [(1, "a", None), (1, "a", ""), (None, "a", ""), (None, "b", "")], schema
    )
    expected = [
        ("same", 0, 0.0, 0.0),
        ("shifted", 1, 0.25, 0.5),
        ("disjoint", 2, 1.0, 1.0),
    ]
    assert_same_rows(
        compute_level_drift(new_df, history_df, history_df.columns), expected
    )


def test_row_numbers_from_runs_rejects_gaps(spark):
    with pytest.raises(ValueError, match="not consecutive"):
        add_row_numbers_from_runs(
            frame(
                spark, [("a", 5), ("a", 6), ("b", 1), ("b", 3)], "run string, n bigint"
            ),
            ["run"],
            "n",
        )


def test_upsert_replaces_entire_row_with_latest_version(spark):
    target_df = frame(spark, [(1, "old"), (2, "old")], "key int, text string")
    versions = [(2, 2, None), (2, 1, "stale"), (3, 1, "new"), (3, 1, "new")]
    changes_df = frame(spark, versions, "key int, version int, text string")
    merged_df = upsert(target_df, latest_per_key(changes_df, "key", ["version"]), "key")
    assert_same_rows(
        merged_df,
        [(1, "kept", None, "old"), (2, "updated", 2, None), (3, "inserted", 1, "new")],
    )
