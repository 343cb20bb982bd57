"""Approximate nearest neighbour search using a hierarchical k-means tree and best-bin-first traversal.

See Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data" (2014). The tree
is stored as a table of *pages*: subtrees small enough to fit and traverse in a single task. There is
one root page per vector dimension. A page with too many vectors is fitted on a sample, and each of its
leaves becomes a page in the next tier. Bottom pages are fitted on all of their vectors, so leaf size
stays bounded regardless of table size.

Queries traverse the tree one tier at a time. Each page yields candidate leaves from a priority queue,
and the closest leaves across all pages are retained. The number of leaves to visit is calibrated against
the exact neighbours of a sample of the queries. Only the sampled queries are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import FloatType, StructType

from effectframe.llm.kmeans_tree import KMeansTree
from effectframe.llm.support.arrays import sizes_to_group_ids, ranges
from effectframe.llm.support.rows import quoted_col
from effectframe.llm.support.workspace import Workspace
from effectframe.operators.joins import join_lookup
from effectframe.operators.snapshot import Snapshot, create_snapshot

_MIN_PAGE_ROWS = 64
_INITIAL_SEARCH_WIDTH = 1024
_VECTOR_COLUMNS = ["id", "vector", "length", "point"]
_PAGE_SCHEMA = "page long, is_bottom boolean, centres array<double>, parents array<int>"
_BIN_SCHEMA = "id long, width long, page long, leaf int, is_bottom boolean, gap double, needed long"
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, distance double, page long, leaf int"


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree index: one DataFrame of pages per tier in ``tiers``, and the indexed vectors in ``rows``.

    Each row holds an ``id``, a ``vector``, its dimension (``length``), its hash (``point``), its
    occurrence count (``copies``), and the bottom ``page`` and ``leaf`` it is assigned to.
    """

    rows: DataFrame
    tiers: list[DataFrame]
    page_values: int


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to visit per query, and the resulting recall on the calibration queries."""

    n_visits: int
    recall: float


def build_index(
    vectors: DataFrame,
    branching: int = 32,
    leaf_rows: int = 64,
    page_values: int = 1 << 20,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Build an index with one tree per vector dimension and at most ``leaf_rows`` distinct vectors per leaf.

    Each page is fitted on at most roughly ``page_values`` vector components, and a task holds a few
    times that many in memory. Rows are skipped if the id is null, or if the vector is null, empty,
    all zeros, or contains a null or non-finite value. Duplicate rows count once per occurrence.
    Other columns are ignored, and empty input produces an empty index.
    """
    if branching < 2 or min(leaf_rows, page_values) < 1:
        raise ValueError(
            "A node needs two branches, and leaves and pages must not be empty."
        )
    rows = (
        _filter_valid_vectors(vectors, id_column, vector_column)
        .groupBy("id", "vector")
        .agg(F.count("*").alias("copies"))
    )
    capacity = _max_page_rows(page_values)
    tiers, indexed_dfs = [], []
    with Workspace(vectors.sparkSession, "neighbours") as workspace:
        rows = workspace.store(
            _add_vector_keys(rows).withColumn("page", _root_page_id())
        )
        schema = (
            StructType([*rows.schema])
            .add("leaf", "integer")
            .add("is_bottom", "boolean")
        )
        while not tiers or not rows.isEmpty():
            n_points = F.count_distinct("point").alias("n_points")
            page_stats = create_snapshot(
                rows.groupBy("page").agg(n_points, *_page_load_aggregates(page_values))
            )
            is_sampled = F.pmod(F.xxhash64("page", "point"), "n_points") < capacity
            sample = join_lookup(rows, page_stats, ["page"], weight="n_visitors").where(
                is_sampled
            )
            sample = sample.select(
                "page", "point", "n_points", capacity.alias("capacity"), "vector"
            )
            sample = sample.dropDuplicates(["page", "point"]).groupBy("page")
            tiers.append(
                workspace.keep(
                    sample.applyInArrow(
                        lambda group: _fit_page(branching, leaf_rows, seed, group),
                        _PAGE_SCHEMA,
                    )
                )
            )

            rows = workspace.store(
                _cogroup_by_page(tiers[-1], rows, page_stats, _assign_leaves, schema)
            )
            indexed_dfs.append(rows.where("is_bottom").drop("is_bottom"))
            rows = (
                rows.where("NOT is_bottom")
                .withColumn("page", _child_page_id())
                .drop("leaf", "is_bottom")
            )
        return VectorIndex(
            workspace.keep(reduce(DataFrame.union, indexed_dfs)), tiers, page_values
        )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.95,
    n_visits: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's ``k`` nearest vectors of the same dimension by searching ``n_visits`` leaves.

    ``n_visits`` defaults to the value found by ``calibrate``. The output columns are ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``distance`` (Euclidean, in double precision). Ties are broken
    by the smaller id. Rows with the same id as the query are excluded, and a query returns fewer than
    ``k`` neighbours only if no more exist. Queries that fail the validation in ``build_index`` return
    no rows. If several queries share an id, only the one whose vector sorts first is searched.
    """
    with Workspace(queries.sparkSession, "neighbours") as workspace:
        search = _KnnSearch(
            index,
            _filter_valid_vectors(queries, id_column, vector_column),
            k,
            workspace,
        )
        return workspace.keep(
            search.neighbours(n_visits or search.calibrate(target_recall).n_visits)
        )


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    target_recall: float = 0.95,
    n_queries: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Calibration:
    """Find the fewest leaf visits that achieve ``target_recall`` on a sample of up to ``n_queries`` queries."""
    with Workspace(queries.sparkSession, "neighbours") as workspace:
        return _KnnSearch(
            index,
            _filter_valid_vectors(queries, id_column, vector_column),
            k,
            workspace,
        ).calibrate(target_recall, n_queries)


class _KnnSearch:
    """A k-nearest-neighbour search over one index for a set of validated queries."""

    def __init__(
        self, index: VectorIndex, queries: DataFrame, k: int, workspace: Workspace
    ) -> None:
        if k < 1:
            raise ValueError("k must be positive.")
        self._index = index
        self._k = k
        self._work = workspace
        # Leaves are never empty, so visiting k leaves plus one per row with the query's id guarantees k other rows.
        min_widths = index.rows.groupBy("id").agg((F.count("*") + k).alias("width"))
        queries = _add_vector_keys(
            queries.groupBy("id").agg(F.min("vector").alias("vector"))
        ).join(min_widths, "id", "left")
        self._queries = workspace.store(queries.fillna(k, "width"))
        self._may_crowd = (
            self._queries.agg(*_page_load_aggregates(index.page_values)).first().n_salts
            or 0
        ) > 1
        # Among identical vectors only the smallest ids can reach the top k. Keep one extra in case it is the query's id.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("point", "page", "leaf").orderBy("id")
        )
        candidates = index.rows.withColumn("place", duplicate_rank).where(
            F.col("place") <= k + 1
        )
        copy_number = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k))))
        self._candidates = workspace.store(
            candidates.withColumn("copy", copy_number).select(
                "id", "vector", "page", "leaf"
            )
        )

    def calibrate(self, target_recall: float, n_queries: int = 256) -> Calibration:
        """Find the fewest leaf visits that cover ``target_recall`` of the exact neighbours of a query sample."""
        if not 0 < target_recall <= 1:
            raise ValueError("The target recall must be above 0 and at most 1.")
        spark = self._queries.sparkSession
        probes = self._queries.orderBy(F.xxhash64("id")).limit(n_queries).toArrow()
        exact_neighbours = self._ranked(
            self._candidates.mapInArrow(
                partial(_brute_force_search, self._k, probes), _NEIGHBOUR_SCHEMA
            )
        )
        ground_truth = exact_neighbours.selectExpr(
            "query_id AS id", "page", "leaf"
        ).toArrow()
        if not len(ground_truth):
            return Calibration(1, 1.0)

        min_hits = math.ceil(target_recall * len(ground_truth))
        width = _INITIAL_SEARCH_WIDTH
        required_widths = []
        while len(required_widths) < min_hits:
            leaves = self._descend(spark.createDataFrame(probes), width)
            hits = leaves.join(
                F.broadcast(spark.createDataFrame(ground_truth)),
                ground_truth.column_names,
            )
            width = 8 * width
            required_widths = np.sort(hits.select("needed").toArrow()[0].to_numpy())
        n_visits = int(required_widths[min_hits - 1])
        return Calibration(
            n_visits, float((required_widths <= n_visits).sum() / len(ground_truth))
        )

    def neighbours(self, n_visits: int) -> DataFrame:
        """Return the top ``k`` rows from each query's closest leaves, shuffling the query once per page it searches."""
        leaves_by_page = self._descend(self._queries, n_visits).groupBy("id", "page")
        visitors = leaves_by_page.agg(F.collect_list("leaf").alias("leaves")).join(
            self._queries.select(*_VECTOR_COLUMNS), "id"
        )
        matches = self._visit(
            self._candidates,
            visitors,
            partial(_search_leaves, self._k),
            _NEIGHBOUR_SCHEMA,
        )
        return self._ranked(matches).select("query_id", "rank", "vec_id", "distance")

    def _descend(self, queries: DataFrame, width: int) -> DataFrame:
        """Return each query's top ``width`` bottom leaves, with the minimum width that reaches each in ``needed``."""
        visitors = queries.withColumns(
            {
                "width": F.greatest("width", F.lit(width)),
                "page": _root_page_id(),
                "needed": F.lit(0).cast("long"),
            }
        )
        leaf_rank = F.row_number().over(
            Window.partitionBy("id").orderBy("gap", "page", "leaf")
        )
        bottom_bins = []
        for pages in self._index.tiers:
            bins = reduce(
                DataFrame.unionByName,
                bottom_bins,
                self._visit(pages, visitors, _find_candidate_leaves, _BIN_SCHEMA),
            )
            bins = bins.withColumn("needed", F.greatest("needed", leaf_rank)).where(
                "needed <= width"
            )
            if pages is not self._index.tiers[-1]:
                bins = self._work.store(bins)
                bottom_bins = [bins.where("is_bottom")]
                child_pages = bins.where("NOT is_bottom").select(
                    "id", "width", _child_page_id().alias("page"), "needed"
                )
                visitors = child_pages.join(queries.select(*_VECTOR_COLUMNS), "id")
        return bins

    def _visit(
        self,
        page_df: DataFrame,
        visitors: DataFrame,
        func: Callable[..., dict],
        schema: str,
    ) -> DataFrame:
        page_stats = None
        if self._may_crowd:
            visitors = self._work.store(visitors)
            page_stats = create_snapshot(
                visitors.groupBy("page").agg(
                    *_page_load_aggregates(self._index.page_values)
                )
            )
        return _cogroup_by_page(
            page_df, visitors, page_stats, func, StructType.fromDDL(schema)
        )

    def _ranked(self, matches: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "vec_id")
        )
        return matches.withColumn("rank", rank).where(F.col("rank") <= self._k)


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = vectors.select(
        quoted_col(id_column).cast("long").alias("id"),
        quoted_col(vector_column).alias("vector"),
    )
    if rows.schema["vector"].dataType.elementType != FloatType():
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    # This also drops NaN, which Spark orders above infinity, and null components, which make forall return null.
    return rows.where(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )


def _add_vector_keys(rows: DataFrame) -> DataFrame:
    """Add the vector's dimension and hash for use as keys. Spark would renormalise a float array key on every comparison."""
    return rows.withColumns({"length": F.size("vector"), "point": F.xxhash64("vector")})


def _root_page_id() -> Column:
    return F.col("length").cast("long")


def _child_page_id() -> Column:
    return F.xxhash64("page", "leaf")


def _max_page_rows(page_values: int) -> Column:
    return F.greatest(F.expr(f"{page_values} div length"), F.lit(_MIN_PAGE_ROWS))


def _page_load_aggregates(page_values: int) -> list[Column]:
    """Return aggregates for the number of vectors routed to a page and the number of salts needed to split them."""
    return [
        F.count("*").alias("n_visitors"),
        F.ceil(F.count("*") / F.min(_max_page_rows(page_values))).alias("n_salts"),
    ]


def _cogroup_by_page(
    page_df: DataFrame,
    visitors: DataFrame,
    page_stats: Snapshot | None,
    func: Callable[..., dict],
    schema: StructType,
) -> DataFrame:
    """Cogroup ``page_df`` and ``visitors`` by page, salted per ``page_stats``, and build the output columns with ``func``."""
    arrow_schema = to_arrow_schema(schema)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        if page_stats is None:
            return df.withColumn("salt", F.lit(0))
        return join_lookup(df, page_stats, ["page"], "inner", "n_visitors").selectExpr(
            *df.columns, f"{salt_expr} AS salt"
        )

    def process_group(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            pa.table(func(left, right), arrow_schema)
            if len(left) and len(right)
            else arrow_schema.empty_table()
        )

    page_df = add_salt(page_df, "explode(sequence(0L, n_salts - 1))")
    visitors = add_salt(visitors, "pmod(xxhash64(id, point), n_salts)")
    return (
        page_df.groupBy("page", "salt")
        .cogroup(visitors.groupBy("page", "salt"))
        .applyInArrow(process_group, schema)
    )


def _fit_page(branching: int, leaf_rows: int, seed: int, sample: pa.Table) -> pa.Table:
    """Fit one page's tree. Leaves of non-bottom pages are sized from the sample so child pages are about half full."""
    page, n_points, capacity = (
        sample[name][0].as_py() for name in ("page", "n_points", "capacity")
    )
    if n_points > capacity:
        leaf_rows = max(
            len(sample) * capacity // (2 * n_points), min(leaf_rows, capacity // 8)
        )
    tree = KMeansTree.fit(_to_matrix(sample), branching, leaf_rows, seed)
    is_bottom = n_points <= capacity or len(tree.leaves) == 1
    parents = pa.array([tree.parents], pa.list_(pa.int32()))
    return pa.table(
        {
            "page": [page],
            "is_bottom": [is_bottom],
            "centres": [tree.centres.ravel()],
            "parents": parents,
        }
    )


def _deserialize_tree(page: pa.Table) -> KMeansTree:
    parents = page["parents"][0].as_py()
    return KMeansTree(
        page["centres"][0].values.to_numpy().reshape(len(parents), -1), parents
    )


def _assign_leaves(page: pa.Table, rows: pa.Table) -> dict:
    assignments = {
        "leaf": _deserialize_tree(page).file(_to_matrix(rows)),
        "is_bottom": pa.repeat(page["is_bottom"][0], len(rows)),
    }
    return dict(zip(rows.column_names, rows.columns)) | assignments


def _find_candidate_leaves(page: pa.Table, visitors: pa.Table) -> dict:
    """Return the first ``width`` leaves of a page for each query, in best-bin-first order."""
    tree = _deserialize_tree(page)
    widths = visitors["width"].to_pylist()
    traversals = [
        np.array(list(islice(tree.best_bins(query), width)))
        for query, width in zip(_to_matrix(visitors), widths)
    ]
    leaf_counts, (gaps, leaves) = (
        np.array([len(traversal) for traversal in traversals]),
        np.concatenate(traversals).T,
    )
    bins = visitors.drop_columns("vector").take(sizes_to_group_ids(leaf_counts))
    return {name: bins[name] for name in ("id", "width", "page")} | {
        "leaf": leaves.astype(np.int32),
        "is_bottom": pa.repeat(page["is_bottom"][0], len(bins)),
        "gap": gaps,
        "needed": np.maximum(bins["needed"].to_numpy(), ranges(1, leaf_counts)),
    }


def _search_leaves(k: int, rows: pa.Table, visitors: pa.Table) -> dict:
    """Return each query's ``k`` nearest rows from its candidate leaves within one page."""
    rows = rows.sort_by("leaf")
    leaves = rows["leaf"].to_numpy()

    def get_row_indices(leaf_ids: pa.ListScalar) -> np.ndarray:
        starts, ends = (
            np.searchsorted(leaves, leaf_ids.values.to_numpy(), side)
            for side in ("left", "right")
        )
        return ranges(starts, ends - starts)

    return _select_top_k(k, rows, visitors, map(get_row_indices, visitors["leaves"]))


def _brute_force_search(
    k: int, probes: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each probe query's exact ``k`` nearest rows of the same dimension within each batch."""
    dim_expr = pc.list_value_length(pc.field("vector"))
    probes_by_dim = {
        n: probes.filter(dim_expr == n)
        for n in pc.list_value_length(probes["vector"]).unique().to_pylist()
    }
    for batch in batches:
        for dim, dim_probes in probes_by_dim.items():
            if not len(rows := pa.table(batch).filter(dim_expr == dim)):
                continue
            vectors = _to_matrix(rows)
            queries = _to_matrix(dim_probes)
            squared_norms = np.square(vectors).sum(axis=1)
            approx_scores = squared_norms - 2 * queries @ vectors.T
            approx_scores[
                dim_probes["id"].to_numpy()[:, None] == rows["id"].to_numpy()
            ] = np.inf
            # Dot products lose precision, so rerank every row up to the k-th score plus the error bound by exact distance.
            tolerance = (
                1e-15 * dim * (squared_norms.max() + np.square(queries).sum(axis=1))
            )
            kth = min(k, len(rows)) - 1
            is_pruned = (
                approx_scores
                > (np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance)[
                    :, None
                ]
            )
            yield from pa.table(
                _select_top_k(k, rows, dim_probes, map(np.flatnonzero, ~is_pruned))
            ).to_batches()


def _select_top_k(
    k: int, rows: pa.Table, queries: pa.Table, candidate_indices: Iterator[np.ndarray]
) -> dict:
    """Select each query's ``k`` nearest candidate rows, excluding rows with the query's id."""
    vectors = _to_matrix(rows)
    ids = rows["id"].to_numpy()
    neighbour_indices = []
    distances = []
    for query_id, query, candidates in zip(
        queries["id"].to_pylist(), _to_matrix(queries), candidate_indices
    ):
        candidates = candidates[ids[candidates] != query_id]
        exact_distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        top_k = np.lexsort([ids[candidates], exact_distances])[:k]
        neighbour_indices.append(candidates[top_k])
        distances.append(exact_distances[top_k])
    neighbours = rows.drop_columns("vector").take(np.concatenate(neighbour_indices))
    return {
        "query_id": queries["id"].take(
            sizes_to_group_ids([len(indices) for indices in neighbour_indices])
        ),
        "vec_id": neighbours["id"],
        "distance": np.concatenate(distances),
        "page": neighbours["page"],
        "leaf": neighbours["leaf"],
    }


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
