"""Cluster embeddings with k-means in integer arithmetic, so that results do not depend on partitioning.

Centroids are embedded in the query plan as literals. Each iteration is one scan inside the JVM:
``zip_with`` and ``aggregate`` compute the distances, ``array_min`` selects the nearest centroid, and
one generated sum per component updates it. Each task shuffles one row per cluster, so large
clusters do not cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import constant
from effectframe.llm.support.rows import quoted_col, pack_columns, unpack_columns
from effectframe.llm.support.workspace import Workspace
from effectframe.operators.columns import once


@dataclass(frozen=True)
class KMeansModel:
    """Integer ``centroids`` of dimension ``length``, where a component x is quantized as ``floor(scale * x)``."""

    centroids: list[list[int]]
    length: int
    scale: float

    def literal(self) -> Column:
        """Return the centroids as an array literal indexed by cluster id."""
        return constant(self.centroids, "array<array<long>>")

    def on_grid(self, vector: Column) -> Column:
        """Quantize a vector. Return null if its length is wrong or any component does not fit in a 64-bit integer."""
        scaled = F.transform(vector, lambda x: x.cast("double") * self.scale)
        # Spark orders NaN above all numbers, and a null component makes the condition null.
        is_valid = (F.size(vector) == self.length) & F.forall(
            scaled, lambda x: F.abs(x) < 2.0**63
        )
        return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))

    def nearest(self, point: Column) -> Column:
        """Return the nearest ``cluster`` and its squared ``distance``, or null if no distance fits in 64 bits."""

        def compute_distance(centroid: Column, cluster_id: Column) -> Column:
            diffs = F.zip_with(point, centroid, F.try_subtract)
            distance = F.aggregate(
                diffs,
                F.expr("0L"),
                lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
            )
            return F.struct(distance.alias("distance"), cluster_id.alias("cluster"))

        return F.array_min(
            F.filter(
                F.transform(self.literal(), compute_distance),
                lambda candidate: candidate["distance"].isNotNull(),
            )
        )


def fit_clusters(
    vectors: DataFrame,
    n_clusters: int,
    length: int,
    n_rounds: int = 5,
    scale: float = 256.0,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> KMeansModel:
    """Run up to ``n_rounds`` k-means iterations over all vectors of the given ``length``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``seed:id``, in hash order;
    null ids sort last, and ties are broken by vector. Each iteration sets a centroid to the floor of
    its cluster's mean and leaves the centroids of empty clusters unchanged. Training stops early on
    convergence.

    Vectors that ``assign_clusters`` cannot assign are ignored. Duplicate rows count once per
    occurrence. With fewer vectors than ``n_clusters``, each becomes a centroid; empty input yields none.
    """
    if min(n_clusters, length) < 1 or n_rounds < 0 or not scale > 0:
        raise ValueError(
            "Clusters, length and scale must be positive, and the rounds not negative."
        )
    model = KMeansModel([], length, scale)
    points = vectors.select(
        quoted_col(id_column).alias("id"),
        once(model.on_grid(quoted_col(vector_column))).alias("point"),
    )
    with Workspace(vectors.sparkSession, "clustering") as workspace:
        points = workspace.store(points.filter("point IS NOT NULL"))
        id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
        initial_rows = points.orderBy(id_hash.asc_nulls_last(), "point").take(
            n_clusters
        )
        model = replace(model, centroids=[row.point for row in initial_rows])
        for _ in range(n_rounds):
            model, previous_model = _update_centroids(model, points), model
            if model == previous_model:
                break
    return model


def assign_clusters(
    vectors: DataFrame, model: KMeansModel, vector_column: str = "embedding"
) -> DataFrame:
    """Add each row's nearest ``cluster`` and squared ``distance`` in quantized space, without a shuffle.

    Ties go to the lowest cluster id. Both columns are null if the vector is null, has the wrong
    length, contains a null or non-finite component, or all of its distances overflow 64 bits.
    Duplicate rows get the same result. Output columns overwrite input columns of the same name,
    other columns pass through, and empty input produces empty output.
    """
    packed_df = pack_columns(
        vectors, point=once(model.on_grid(quoted_col(vector_column)))
    )
    packed_df = packed_df.withColumn("nearest", once(model.nearest(F.col("point"))))
    return unpack_columns(
        packed_df, cluster=F.col("nearest.cluster"), distance=F.col("nearest.distance")
    )


def describe_clusters(assigned: DataFrame, model: KMeansModel) -> DataFrame:
    """Summarize the output of ``assign_clusters`` with one row per non-empty ``cluster``.

    Each row has ``n_vectors``, the ``centroid``, and the sum of squared distances within the cluster
    (``cluster_inertia``) and across all clusters (``inertia``). A sum that overflows 64 bits is null.
    """
    aggregations = F.count("*").alias("n_vectors"), F.sum(
        F.col("distance").cast("decimal(38, 0)")
    ).alias("summed")
    cluster_stats = (
        assigned.filter("cluster IS NOT NULL").groupBy("cluster").agg(*aggregations)
    )
    summary = cluster_stats.agg(
        F.collect_list(F.struct("*")).alias("clusters"),
        F.sum("summed").alias("overall"),
    )
    return summary.select(F.inline("clusters"), "overall").select(
        "cluster",
        "n_vectors",
        model.literal()[F.col("cluster")].alias("centroid"),
        F.col("summed").try_cast("long").alias("cluster_inertia"),
        F.col("overall").try_cast("long").alias("inertia"),
    )


def _update_centroids(model: KMeansModel, points: DataFrame) -> KMeansModel:
    """Run one k-means iteration, summing offsets from the centroids because they stay small even for large values."""
    assigned = points.select(
        "point", once(model.nearest(F.col("point"))["cluster"]).alias("cluster")
    )
    offset = F.zip_with(
        "point", model.literal()[F.col("cluster")], lambda x, centre: x - centre
    )
    offsets = assigned.filter("cluster IS NOT NULL").select(
        "cluster", once(offset).alias("offset")
    )
    sums = offsets.groupBy("cluster").agg(
        F.count("*"), *(F.expr(f"sum(offset[{i}])") for i in range(model.length))
    )
    centroids = list(model.centroids)
    for cluster, size, *totals in sums.collect():
        centroids[cluster] = [
            centre + total // size
            for centre, total in zip(centroids[cluster], totals, strict=True)
        ]
    return replace(model, centroids=centroids)
