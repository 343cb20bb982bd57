"""Assign rows to a hierarchy of regions, racks and shards using weighted rendezvous hashing.

At each level, the row key is hashed with each child's path to give an exponentially distributed score
whose rate is the child's weight, and the child with the lowest score is selected. Children are therefore
selected in proportion to their weights, and reweighting only moves rows into or out of the affected
subtrees. See Weil et al., "CRUSH: controlled, scalable, decentralized placement of replicated data" (2006).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, product
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectframe.functions.literals import constant
from effectframe.llm.support.rows import (
    ROW_COLUMN,
    quoted_col,
    pack_columns,
    unpack_columns,
)
from effectframe.llm.support.skew import hash_range_bucket, with_prefix_sum

_TOPOLOGY_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology. Rack names are scoped to their region; shard numbers are globally unique."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_topology(
    n_regions: int, racks_per_region: int, shards_per_rack: int
) -> list[Shard]:
    """Build a topology of equally weighted shards, numbered from 0."""
    locations = product(
        range(n_regions), range(racks_per_region), range(shards_per_rack)
    )
    return [
        Shard(f"region-{region}", f"rack-{rack}", number)
        for number, (region, rack, _) in enumerate(locations)
    ]


def add_shard(shards: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the topology with a new shard in its own region, so that rows move only to the new shard.

    Adding a shard to an existing rack would increase the weight of that rack and its region, which
    would also move some rows to the other shards there.
    """
    number = max(shard.number for shard in shards) + 1
    return [*shards, Shard(f"region-of-shard-{number}", "rack-0", number, weight)]


def place(key: Column, shards: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for each key. Keys are hashed as strings, and null is a valid key."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("Every shard needs a number of its own.")
    if not all(0 <= shard.weight < math.inf for shard in shards) or not any(
        shard.weight for shard in shards
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(key.cast("string"), F.lit(seed), child["path"]), 12
            )
            + 0.5
        ) / 2.0**52
        return F.struct(
            (-F.log(uniform) / child["weight"]).alias("wait"), child.alias("child")
        )

    node_type = "int"
    for _ in _TOPOLOGY_LEVELS:
        node_type = (
            f"array<struct<path: array<string>, weight: double, below: {node_type}>>"
        )
    node = constant(
        _build_subtrees([shard for shard in shards if shard.weight], []), node_type
    )
    for _ in _TOPOLOGY_LEVELS:
        node = F.array_min(F.transform(node, score_child))["child"]["below"]
    return node


def assign_shards(
    df: DataFrame,
    shards: Sequence[Shard],
    key_column: str = "doc_id",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns, and ``slot``, a contiguous 0-based index within the shard.

    For a given seed, the shard depends only on the key and the topology, so rows with the same key are
    co-located: use a text digest or a class id as the key to keep duplicates in one shard. Slots are
    ordered by a seeded hash of the id, which randomises each shard's row order, and are computed in parallel.

    No rows are dropped, regardless of their other columns. Rows with a null key share a shard. Rows
    with duplicate or null ids get adjacent slots within a shard, ordered by a hash of their content.
    Null, empty and very long texts need no special handling. Output columns overwrite input columns
    of the same name, other columns pass through, and empty input produces empty output.
    """
    rows = pack_columns(
        df,
        shard=place(quoted_col(key_column), shards, seed),
        draw=F.xxhash64(quoted_col(id_column), F.lit(seed)),
    )
    sort_keys = ["draw", F.xxhash64(F.col(ROW_COLUMN).cast("string"))]
    with_slots = with_prefix_sum(
        rows, "slot", F.lit(1), ["shard"], hash_range_bucket(rows, "draw"), sort_keys
    )
    locations = {
        shard.number: {"region": shard.region, "rack": shard.rack} for shard in shards
    }
    location = constant(locations, "map<string, struct<region: string, rack: string>>")[
        F.col("shard").cast("string")
    ]
    return unpack_columns(
        with_slots,
        region=location["region"],
        rack=location["rack"],
        shard=F.col("shard"),
        slot=F.col("slot"),
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of ``assign_shards`` to a new path as Parquet, partitioned by shard with files sorted by slot."""
    partition_columns = ["region", "rack", "shard"]
    repartitioned = sharded.repartition(
        "shard", F.expr(f"slot div {rows_per_file}")
    ).sortWithinPartitions(*partition_columns, "slot")
    repartitioned.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        *partition_columns
    ).parquet(path)


def _build_subtrees(shards: Sequence[Shard], path: list[str]) -> list[dict] | int:
    """Return the children of the node at ``path`` as nested lists, or the shard number if the node is a leaf."""
    if len(path) == len(_TOPOLOGY_LEVELS):
        return shards[0].number
    level_key = attrgetter(_TOPOLOGY_LEVELS[len(path)])
    children = [
        ([*path, str(name)], list(leaves))
        for name, leaves in groupby(sorted(shards, key=level_key), level_key)
    ]
    return [
        {
            "path": child_path,
            "weight": math.fsum(leaf.weight for leaf in leaves),
            "below": _build_subtrees(leaves, child_path),
        }
        for child_path, leaves in children
    ]
