"""Test shard placement in a weighted topology: key distribution, rebalancing and slot assignment."""

import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from effectframe.functions.literals import quoted
from effectframe.llm import presets, queries
from effectframe.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_topology,
    add_shard,
    place,
    write_shards,
)
from effectframe.llm.tables import read
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    with_clashing_columns,
)

TREE = build_uniform_topology(3, 2, 2)
N_KEYS = 60_000


def count_shard_moves(spark, before, after):
    """Count the keys for each ``(old shard, new shard)`` pair when the topology changes from ``before`` to ``after``."""
    placements = spark.range(N_KEYS).select(
        place(F.col("id"), before).alias("a"), place(F.col("id"), after).alias("b")
    )
    return {
        (row.a, row.b): row["count"]
        for row in placements.groupBy("a", "b").count().collect()
    }


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def chained_hash(*parts):
    """Compute Spark's ``xxhash64`` as an unsigned integer. The initial seed is 42, and each part's hash seeds the next."""
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return state


def reference_shard(key, shards):
    path = []
    for level in ("region", "rack", "number"):
        weights = Counter()
        for shard in shards:
            weights[str(getattr(shard, level)).encode()] += shard.weight
        hashes = {
            name: chained_hash(str(key).encode(), bytes(4), *path, name)
            for name in +weights
        }
        path.append(
            min(
                hashes,
                key=lambda name: -math.log(((hashes[name] >> 12) + 0.5) / 2**52)
                / weights[name],
            )
        )
        shards = [
            shard for shard in shards if str(getattr(shard, level)).encode() == path[-1]
        ]
    return shards[0].number


def test_placement_with_uneven_weights_matches_reference(spark):
    tree = [replace(shard, weight=shard.number % 5 / 2) for shard in TREE]
    placements = dict(
        spark.range(-500, 500).select("id", place(F.col("id"), tree)).collect()
    )
    assert placements == {key: reference_shard(key, tree) for key in range(-500, 500)}


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [replace(shard, weight=shard.number % 5) for shard in TREE]
    total = sum(shard.weight for shard in tree)
    expected = {
        (shard.number, shard.number): N_KEYS * shard.weight / total
        for shard in tree
        if shard.weight
    }
    assert count_shard_moves(spark, tree, tree[::-1]) == pytest.approx(
        expected, rel=0.07
    )


@pytest.mark.parametrize("tree", [TREE, add_shard(TREE)])
def test_adding_shard_moves_proportional_share_of_keys_only_to_new_shard(spark, tree):
    moved = {
        pair: n
        for pair, n in count_shard_moves(spark, tree, add_shard(tree)).items()
        if pair[0] != pair[1]
    }
    assert {after for _, after in moved} == {len(tree)}
    assert sum(moved.values()) == pytest.approx(N_KEYS / (len(tree) + 1), rel=0.07)


@pytest.mark.parametrize(("other", "subtree"), [(1, {0, 1}), (2, {0, 1, 2, 3})])
def test_reweighting_moves_rows_only_within_common_subtree(spark, other, subtree):
    reweighted = [
        replace(shard, weight={0: 1.5, other: 0.5}.get(shard.number, 1))
        for shard in TREE
    ]
    assert {
        shard
        for pair in count_shard_moves(spark, TREE, reweighted)
        if pair[0] != pair[1]
        for shard in pair
    } <= subtree


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    rows = [(n, "same") for n in range(500)]
    rows += [
        (1, "same"),
        (1, "other"),
        (None, "a"),
        (None, None),
        (-3, "x" * 3_000_000),
    ]
    sharded = assign_shards(
        with_clashing_columns(documents(spark, rows), "shard", "slot"), TREE
    )
    actual = sharded.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(Shard(row.region, row.rack, row.shard) in TREE for row in actual)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert_contiguous_slots(actual)
    assert_clashing_columns_survive(sharded)

    write_shards(sharded, str(tmp_path / "shards"), rows_per_file=30)
    written = spark.read.parquet(str(tmp_path / "shards")).select(
        *map(quoted, sharded.columns)
    )
    assert Counter(written.collect()) == Counter(actual)


def test_hot_key_maps_to_one_shard_with_slots_independent_of_partitioning(spark):
    docs = documents(spark, [(n, "same") for n in range(500)])
    actual = assign_shards(docs, TREE, key_column="text").collect()
    assert len({row.shard for row in actual}) == 1
    assert_contiguous_slots(actual)
    assert sorted(actual) == sorted(
        assign_shards(docs.repartition(3), TREE, key_column="text").collect()
    )


def test_empty_input_returns_no_rows_and_invalid_topology_raises(spark):
    assert assign_shards(documents(spark, []), TREE).collect() == []
    for tree in ([], TREE + TREE[:1], [replace(TREE[0], weight=-1)]):
        with pytest.raises(ValueError):
            place(F.col("id"), tree)


def test_query_satisfies_sharding_invariants(spark, medium_tables):
    rows = queries.shard_slots(spark, medium_tables).collect()
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots(rows)


def test_query_matches_reference(spark, medium_tables):
    def signed_hash_sort_key(row):
        return (
            chained_hash(row.doc_id.to_bytes(8, "little", signed=True), bytes(4))
            ^ 1 << 63
        )

    expected, next_slot = [], Counter()
    for row in sorted(
        read(spark, medium_tables, "documents").collect(), key=signed_hash_sort_key
    ):
        shard, grown_shard = (
            reference_shard(row.doc_id, tree)
            for tree in (presets.SHARDS, add_shard(presets.SHARDS))
        )
        data = (row.text or "").encode()
        expected.append(
            (
                row.doc_id,
                len(data) + 16,
                zlib.crc32(data),
                "key",
                shard,
                next_slot[shard],
                grown_shard,
            )
        )
        next_slot[shard] += 1
    assert sorted(
        row[:7] for row in queries.shard_slots(spark, medium_tables).collect()
    ) == sorted(expected)
