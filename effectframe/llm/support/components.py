"""Distributed connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectframe.llm.support.skew import salted_join
from effectframe.llm.support.workspace import Workspace
from effectframe.settings import get_small_table_bytes

# Estimated memory per edge when components are computed in a single task.
_BYTES_PER_EDGE = 128


def connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edge_list`` has two integer columns. Root nodes are omitted from the result. Each iteration links
    every node to its smallest neighbour and contracts the resulting trees, which at least halves a
    component's node count every two iterations. Once the remaining edges fit within the small-table
    threshold, a single task runs the remaining iterations in memory.
    """
    edges = workspace.store(_canonicalize_edges(edge_list))
    roots = None
    while edges.count() * _BYTES_PER_EDGE > get_small_table_bytes(
        edge_list.sparkSession
    ):
        roots = _compress_paths(
            edges.groupBy("high").agg(F.min("low")).toDF("node", "root"),
            roots,
            workspace,
        )
        edges = workspace.store(
            _canonicalize_edges(relabel(relabel(edges, "high", roots), "low", roots))
        )
    remaining_roots = edges.coalesce(1).mapInArrow(
        _find_roots_in_memory, "node long, root long"
    )
    return (
        workspace.store(remaining_roots)
        if roots is None
        else _compress_paths(remaining_roots, roots, workspace)
    )


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    joined = salted_join(df, roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _canonicalize_edges(edge_list: DataFrame) -> DataFrame:
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    return edges.filter("high != low").distinct()


def _compress_paths(
    new_parents: DataFrame, roots: DataFrame | None, workspace: Workspace
) -> DataFrame:
    """Add parent pointers to a forest and resolve each node to its root. Each pointer-jumping step halves the depth."""
    parents = workspace.store(
        new_parents if roots is None else new_parents.union(roots)
    )
    while not parents.join(
        parents.select(F.col("root").alias("node")).distinct(), "node", "semi"
    ).isEmpty():
        parents = workspace.store(relabel(parents, "root", parents))
    return parents


def _find_roots_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(np.array([batch["high"], batch["low"]]) for batch in batches),
        ]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        edges = parents[edges]
    yield pa.record_batch({"node": nodes, "root": nodes[parents]}).filter(
        nodes != nodes[parents]
    )
