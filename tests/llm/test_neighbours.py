"""Test k-means tree search against brute-force nearest neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from effectframe.llm import queries
from effectframe.llm.kmeans_tree import KMeansTree
from effectframe.llm.neighbours import build_index, calibrate, find_nearest_neighbours
from effectframe.llm.tables import read
from tests.llm.corpus import table, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows, query_ids, k):
    vectors, nearest = dict(rows), {}
    for query in query_ids:
        candidates = (
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query and len(vector) == len(vectors[query])
        )
        nearest[query] = sorted(
            (math.dist(vectors[query], vector), vec_id) for vec_id, vector in candidates
        )[:k]
    return nearest


def collect_neighbours(result):
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, distance in result.orderBy(
        "query_id", "rank"
    ).collect():
        neighbours[query_id].append((pytest.approx(distance, rel=1e-12), vec_id))
        assert rank == len(neighbours[query_id])
    return neighbours


def recall(actual, expected):
    return np.mean(
        [
            neighbour in actual[query]
            for query, neighbours in expected.items()
            for neighbour in neighbours
        ]
    )


def test_best_bin_first_starts_at_assigned_leaf_and_visits_all_leaves():
    points = np.random.default_rng(0).normal(size=(600, 5))
    tree = KMeansTree.fit(points, branching=3, leaf_rows=10, seed=0)
    visit_orders = [
        [leaf for _, leaf in tree.best_bins(point)] for point in points[:50]
    ]
    assert [order[0] for order in visit_orders] == tree.file(points[:50]).tolist()
    assert all(sorted(order) == tree.leaves for order in visit_orders)
    assert np.bincount(tree.file(points)).max() <= 10


def make_clustered_vectors(n_rows, n_clusters):
    rng = np.random.default_rng(1)
    return rng.normal(size=(n_clusters, 8))[
        rng.integers(n_clusters, size=n_rows)
    ] * 10 + rng.normal(size=(n_rows, 8))


def leaf_sizes(index):
    return [
        row[-1]
        for row in index.rows.groupBy("page", "leaf")
        .agg(F.count_distinct("vector"))
        .collect()
    ]


def test_clustered_vectors_need_few_leaf_visits_despite_duplicate_skew(spark):
    points = make_clustered_vectors(2400, 40)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors = table(spark, rows, SCHEMA)
    index = build_index(vectors, branching=4, leaf_rows=8, page_values=8 * 300)
    assert index.rows.count() == 2400 and len(index.tiers) > 1

    query_vectors = vectors.filter("vec_id % 7 = 0")
    calibration = calibrate(index, query_vectors)
    assert (
        calibration.recall >= 0.95 and calibration.n_visits < len(leaf_sizes(index)) / 5
    )
    actual = collect_neighbours(find_nearest_neighbours(index, query_vectors))
    expected = brute_force(rows, range(0, 2400, 7), 10)
    assert recall(actual, expected) >= 0.9 and all(
        actual[query] == expected[query] for query in range(0, 2400, 21)
    )


def test_comparisons_grow_sublinearly_and_held_out_queries_meet_recall_target(spark):
    comparison_counts = []
    for n_rows in (2000, 16_000):
        rows = list(enumerate(make_clustered_vectors(n_rows, n_rows // 50).tolist()))
        vectors = table(spark, rows, SCHEMA)
        index = build_index(vectors, branching=8, leaf_rows=16, page_values=8 * 1000)
        n_visits = calibrate(
            index, vectors.filter("vec_id BETWEEN 1000 AND 1255")
        ).n_visits
        assert max(leaf_sizes(index)) <= 16
        comparison_counts.append(16 * max(n_visits, 11))
    actual = collect_neighbours(
        find_nearest_neighbours(
            index, vectors.filter("vec_id < 100"), n_visits=n_visits
        )
    )
    assert (
        comparison_counts[1] < 2 * comparison_counts[0]
        and recall(actual, brute_force(rows, range(100), 10)) >= 0.9
    )


def test_searches_each_dimensionality_separately(either_spark):
    rng = np.random.default_rng(2)
    rows = [(n, rng.normal(size=4 if n < 150 else 6).tolist()) for n in range(250)]
    vectors = table(either_spark, rows, SCHEMA)
    actual = collect_neighbours(
        find_nearest_neighbours(
            build_index(vectors), vectors.filter("vec_id % 100 = 0")
        )
    )
    assert actual == brute_force(rows, [0, 100, 200], 10)


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1e8, 1.0]),
        (5, [1e8, 1.001]),
        (4, [1e8, 1.001]),
        (3, [1e8, 1.002]),
        *[(2, [0.0, -1.0])] * 2,
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [*valid_rows, *enumerate(edge_case_vectors, 10), (None, [1.0, 1.0])]
    vectors = with_clashing_columns(table(spark, rows, SCHEMA), "id", "leaf")
    index = build_index(vectors, leaf_rows=1)
    for k in (1, 10):
        assert collect_neighbours(
            find_nearest_neighbours(index, vectors, k, 1.0)
        ) == brute_force(valid_rows, range(1, 6), k)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors = table(spark, rows, SCHEMA)
    assert find_nearest_neighbours(build_index(vectors), vectors).collect() == []


def test_query_meets_recall_target(spark, medium_tables):
    rows = (
        read(spark, medium_tables, "embeddings").select("vec_id", "embedding").collect()
    )
    expected = brute_force(
        rows, [row.vec_id for row in rows if row.vec_id % 100 == 0], 10
    )
    actual = collect_neighbours(queries.embedding_neighbours(spark, medium_tables))
    assert (
        all(len(actual[query]) == 10 for query in expected)
        and recall(actual, expected) >= 0.9
    )
