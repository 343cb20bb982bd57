"""Test integer k-means against a pure-Python reference implementation."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from effectframe.llm import queries
from effectframe.llm.clustering import assign_clusters, describe_clusters, fit_clusters
from effectframe.llm.tables import read
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    assert_no_python_udfs,
    table,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(rows, n_clusters, seed, n_iterations=5):
    """Return the final centroids and each row's ID, squared distance and cluster."""
    points = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    sorted_points = sorted(
        points, key=lambda row: (row[0] is None, digest(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [point for _, point in sorted_points[:n_clusters]]

    def find_nearest(point):
        return min(
            (sum((x - c) ** 2 for x, c in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(n_iterations):
        clusters = [find_nearest(point)[1] for _, point in points]
        for cluster_id in set(clusters):
            members = [
                point
                for (_, point), cluster in zip(points, clusters)
                if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids, [(vec_id, *find_nearest(point)) for vec_id, point in points]


def collect_assignments(assigned):
    return Counter(
        (row.vec_id, row.distance, row.cluster) for row in assigned.collect()
    )


def test_handles_ties_empty_clusters_and_negative_means_under_any_partitioning(spark):
    points = np.random.default_rng(0).integers(-4, 3, size=(300, 3)) / 256
    points[::2] = points[0]
    rows = list(enumerate(points.tolist()))
    centroids, expected = brute_force(rows, 12, seed=7)
    for vectors in (
        table(spark, rows, SCHEMA),
        table(spark, rows, SCHEMA).repartition(5),
    ):
        model = fit_clusters(vectors, 12, 3, seed=7)
        assert model.centroids == centroids and collect_assignments(
            assign_clusters(vectors, model)
        ) == Counter(expected)
    assert_no_python_udfs(assign_clusters(vectors, model))


def test_invalid_vectors_are_unassigned_and_large_values_stay_exact(spark):
    valid_rows = [
        (1, [0.0, 0.0]),
        (2, [1.0, -0.001]),
        (2, [1.0, -0.001]),
        (None, [5.0, 5.0]),
        (3, [3e16, -3e16]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e300, 0.0],
    ]
    vectors = with_clashing_columns(
        table(spark, [*valid_rows, *enumerate(invalid_vectors, 10)], SCHEMA),
        "cluster",
        "point",
    )
    model = fit_clusters(vectors, 40, 2)
    centroids, expected = brute_force(valid_rows, 40, seed=0)
    assigned = assign_clusters(vectors, model)
    assert model.centroids == centroids
    assert collect_assignments(assigned) == Counter(
        [*expected, *((vec_id, None, None) for vec_id in range(10, 18))]
    )
    assert_clashing_columns_survive(assigned)


def test_sums_are_null_on_int64_overflow(spark):
    model = fit_clusters(table(spark, [(0, [0.0])], SCHEMA), 1, 1)
    assigned = assign_clusters(
        table(spark, [(1, [1e7]), (2, [-1e7]), (3, [1e9])], SCHEMA), model
    )
    assert collect_assignments(assigned) == Counter(
        [(1, 256**2 * 10**14, 0), (2, 256**2 * 10**14, 0), (3, None, None)]
    )
    assert describe_clusters(assigned, model).collect() == [(0, 2, [0], None, None)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_clusters_without_valid_vectors(spark, rows):
    vectors = table(spark, rows, SCHEMA)
    model = fit_clusters(vectors, 3, 2)
    assert (
        model.centroids == []
        and describe_clusters(assign_clusters(vectors, model), model).collect() == []
    )


def test_query_matches_brute_force(spark, medium_tables):
    rows = (
        read(spark, medium_tables, "embeddings").select("vec_id", "embedding").collect()
    )
    centroids, assigned = brute_force(rows, 40, seed=2)
    inertia = Counter()
    for _, distance, cluster in assigned:
        inertia[cluster] += distance
    assert sorted(queries.embedding_clusters(spark, medium_tables).collect()) == sorted(
        (
            vec_id,
            cluster,
            distance,
            inertia[cluster],
            inertia.total(),
            digest(",".join(map(str, centroids[cluster]))),
        )
        for vec_id, distance, cluster in assigned
    )
