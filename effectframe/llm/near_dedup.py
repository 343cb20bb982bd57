"""Cluster near-duplicate documents by the similarity of their word shingle multisets (bags).

1. Compute a BagMinHash signature for each text and split it into LSH bands. Identical bags are
   collapsed into one *node*, and nodes that match in a band share a *bucket*.
2. Assign each node to a *hub*: the node that is most central in the largest number of its buckets.
   Each hub's nodes are partitioned into *tiles*, groups of bounded size in which overlaps are computed
   exactly. This links nearly all duplicates, regardless of their number, while shuffling each text once.
3. A bucket that still spans several duplicate classes and several tiles may contain a missed link.
   Prune its nodes that share too few shingles with other classes, which rules out matches caused
   only by boilerplate.
4. Group the remaining candidates into connected components (*families*) and compare them block by
   block, so that no candidate is dropped. In a large family, small buckets are checked individually instead.
5. Re-bucket the nodes of its oversized buckets, such as pages from one template, by their rarest
   shingles, using the length and prefix filters of Xiao et al., "Efficient similarity joins for
   near duplicate detection" (2008). Both filters are exact, so no link is lost.

Pairs are never materialized: each tile emits only enough edges to connect each of its classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from effectframe.llm.bag_minhash import Multisets, compute_signatures
from effectframe.llm.support.arrays import (
    sizes_to_offsets,
    find_run_boundaries,
    sizes_to_group_ids,
    mix64,
)
from effectframe.llm.support.components import connected_components, relabel
from effectframe.llm.support.rows import (
    DOC_KEY_COLUMNS,
    MAX_DOC_ID,
    left_join_on_doc_key,
    quoted_col,
    pack_documents,
    select_texts_for_join,
    unpack_columns,
)
from effectframe.llm.support.skew import salted_join
from effectframe.llm.support.texts import (
    CHUNK_BYTES,
    byte_lengths,
    iter_chunk_slices,
    rebatch_by_key,
)
from effectframe.llm.support.workspace import Workspace
from effectframe.settings import get_shuffle_partitions

# Fixed cost added to each document's shingle count, to limit the number of tiny documents per tile.
_PER_DOCUMENT_OVERHEAD = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are linked if the weighted Jaccard similarity of their bags of ``shingle_words``-word
    shingles is at least ``threshold``. A pair with similarity s shares no band with probability
    ``(1 - s ** band_size) ** n_bands``, which by default is below 5 in 100 million at the threshold.
    A task compares up to about ``tile_shingles`` shingles at a time.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 4
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_size, self.tile_shingles)
            < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes positive."
            )

    @property
    def miss_rate(self) -> float:
        """The LSH false negative rate: the probability that a pair exactly at the threshold shares no band."""
        return (1 - self.threshold**self.band_size) ** self.n_bands

    def with_bands_for(self, miss_rate: float, n_values: int = 128) -> SimilarityConfig:
        """Return a copy with the largest band size that meets ``miss_rate``, minimizing false positive candidates.

        Use this with lower thresholds: at 0.5, the default bands miss one pair in eight. The signature
        has at most ``n_values`` values, unless even a band size of 1 requires more.
        """
        if not 0 < miss_rate < 1 or n_values < 1:
            raise ValueError(
                "The miss rate must lie between 0 and 1, and a signature needs a value."
            )
        for band_size in range(n_values, 0, -1):
            if (
                config := replace(
                    self, band_size=band_size, n_bands=n_values // band_size
                )
            ).miss_rate <= miss_rate:
                return config
        return replace(
            self,
            band_size=1,
            n_bands=math.ceil(math.log(miss_rate) / math.log1p(-self.threshold)),
        )

    def is_reached(self, overlap, weight, other_weight):
        """Check whether bags with this overlap and these sizes meet the threshold. Accepts NumPy arrays or Spark columns."""
        return overlap + 1e-7 >= self.threshold * (weight + other_weight - overlap)


def classify_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``class_id``, the minimum ID in each connected component of near duplicates, and ``class_size``.

    Words are delimited by ASCII whitespace and compared without normalization. A text shorter than one
    shingle only matches texts with the same words, so all texts without words form one class. Each null
    text is its own class. Repeated rows count as duplicates, and all are returned. IDs are integers,
    with nulls sorted last. Dissimilar texts that share an ID stay in separate classes. Texts are compared
    in full, regardless of length. Output columns overwrite input columns of the same name, other columns
    pass through, and empty input produces empty output.
    """
    rows = _assign_duplicate_classes(docs, similarity, id_column, text_column)
    class_id = F.coalesce(F.nullif("leader.doc", F.lit(MAX_DOC_ID)), "id")
    return unpack_columns(
        rows, class_id=class_id, class_size=F.coalesce("class_size", F.lit(1))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the minimum ID, from each class found by ``classify_near_duplicates``."""
    rows = _assign_duplicate_classes(docs, similarity, id_column, text_column)
    representatives = rows.filter(
        F.col("leader") == F.struct(*DOC_KEY_COLUMNS)
    ).dropDuplicates(DOC_KEY_COLUMNS)
    return unpack_columns(rows.filter("leader IS NULL").unionByName(representatives))


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return the packed documents with ``leader`` and ``class_size``, both null for documents without duplicates.

    ``leader`` holds the ``DOC_KEY_COLUMNS`` of the class representative.
    """
    rows = pack_documents(
        docs, id_column, text_column, id=quoted_col(id_column).cast("long")
    )
    texts = rows.select(*DOC_KEY_COLUMNS, "text").filter("text IS NOT NULL")
    with Workspace(docs.sparkSession, "near-dedup") as workspace:
        schema = "doc long, variant long, bag binary, weight long, bands array<long>"
        sketches = workspace.store(
            texts.mapInArrow(partial(_compute_minhash_sketches, similarity), schema)
        )
        workspace.expect_rows(_compute_total_load(sketches))
        nodes = sketches.groupBy("bag", "weight").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
        nodes = workspace.store(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )

        roots = _SimilarityJoin(similarity, workspace).roots(nodes, texts)
        linked_nodes = roots.selectExpr(
            "explode(array(node, root)) AS node", "root"
        ).distinct()
        duplicates = nodes.join(linked_nodes, "node", "left").filter(
            "copies > 1 OR root IS NOT NULL"
        )
        duplicates = workspace.store(
            duplicates.selectExpr(
                "bag", "first", "copies", "coalesce(root, node) AS class"
            )
        )
        classes = duplicates.groupBy("class").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("class_size")
        )
        doc_classes = salted_join(
            sketches.select(*DOC_KEY_COLUMNS, "bag"),
            duplicates.drop("first"),
            "bag",
            size="copies",
        )
        doc_classes = salted_join(
            doc_classes.select(*DOC_KEY_COLUMNS, "class"),
            classes,
            "class",
            size="class_size",
        )
        return left_join_on_doc_key(
            rows,
            workspace.keep(
                doc_classes.select(*DOC_KEY_COLUMNS, "leader", "class_size").distinct()
            ),
        )


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity self-join over the nodes, implementing steps 2 to 5 of the module docstring."""

    similarity: SimilarityConfig
    work: Workspace

    def roots(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the connected components of the similarity graph."""
        store = self.work.store
        members = nodes.select("node", "weight", F.explode("bands").alias("bucket"))
        buckets = store(
            members.groupBy("bucket")
            .agg(F.count("*").alias("n_members"))
            .filter("n_members > 1")
        )
        members = salted_join(members, buckets, "bucket", size="n_members")
        members = store(
            members.withColumn(
                "centrality", F.sum("n_members").over(Window.partitionBy("node"))
            )
        )

        node_tiles = self._deal_to_hubs(members)
        candidates = node_tiles.join(nodes.select("node", "first.*"), "node")
        candidates = store(
            select_texts_for_join(texts, candidates)
            .join(candidates, DOC_KEY_COLUMNS)
            .drop(*DOC_KEY_COLUMNS)
        )
        roots = connected_components(self._verify(candidates), self.work)

        assignments = node_tiles.join(roots, "node", "left")
        assignments = assignments.selectExpr(
            "node", "tiles[0] AS home", "coalesce(root, node) AS class"
        )
        unresolved = self._unsettled(
            members.select("bucket", "node", "weight").join(assignments, "node")
        )
        if unresolved.isEmpty():
            return roots
        shared_shingles = self._shared_shingles(unresolved, candidates)
        unresolved = self._unsettled(self._viable(unresolved, shared_shingles))
        if unresolved.isEmpty():
            return roots
        additional_edges = self._verify(
            self._meetings(unresolved, shared_shingles).join(
                candidates.drop("tiles"), "node"
            )
        )
        return connected_components(additional_edges.union(roots), self.work)

    def _deal_to_hubs(self, members: DataFrame) -> DataFrame:
        """Assign each node its ``tiles``: one of its hub's tiles first, then all of its own if it is a hub."""
        bucket_hubs = members.groupBy("bucket", "n_members").agg(
            F.expr("max(struct(centrality, node)).node AS hub")
        )
        hub_votes = salted_join(
            members.drop("n_members"), bucket_hubs, "bucket", size="n_members"
        )
        node_hubs = self.work.store(
            hub_votes.groupBy("node", "weight").agg(F.mode("hub", True).alias("hub"))
        )
        # Each extra tile only replicates its hub once more, so tiles can be small enough to balance load across tasks.
        n_tiles = _count_blocks(
            F.lit(True), self._tile_load(node_hubs, tiles_per_task=4, least_share=0.01)
        )
        hubs = node_hubs.groupBy("hub").agg(
            n_tiles.alias("n_tiles"), F.count("*").alias("size")
        )

        assignments = salted_join(node_hubs, hubs, "hub", size="size")
        assignments = assignments.join(
            hubs.selectExpr("hub AS node", "n_tiles AS n_own"), "node", "left"
        )
        primary_tile_sql = "array(xxhash64(hub, pmod(xxhash64(node), n_tiles)))"
        own_tiles_sql = "coalesce(transform(sequence(0L, n_own - 1), tile -> xxhash64(node, tile)), array())"
        return self.work.store(
            assignments.selectExpr(
                "node", f"array_union({primary_tile_sql}, {own_tiles_sql}) AS tiles"
            )
        )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple classes and were not verified within a single tile."""
        members = self.work.store(
            members.select("bucket", "node", "weight", "home", "class")
        )
        buckets = members.groupBy("bucket").agg(
            F.expr("min(class) != max(class) AND min(home) != max(home) AS is_open"),
            F.min("class").alias("least_class"),
            F.min("weight").alias("least_weight"),
            F.count("*").alias("n_members"),
            (F.sum(_load()) <= self.similarity.tile_shingles).alias("fits_tile"),
            F.bit_xor(F.xxhash64("node")).alias("membership"),
        )
        return self.work.store(
            salted_join(members, buckets.filter("is_open"), "bucket", size="n_members")
        )

    def _shared_shingles(
        self, unresolved: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return each unresolved node's shingles that also occur in another class.

        ``n`` is the count of the ``shingle`` within the node, and ``n_nodes`` is the number of nodes containing it.
        """
        texts = self.work.store(
            candidates.join(unresolved.select("node", "class").distinct(), "node").drop(
                "tiles"
            )
        )
        shingles = texts.mapInArrow(
            partial(_extract_shingles, self.similarity),
            "shingle long, node long, class long, n long",
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            F.count("*").alias("n_nodes"),
            F.expr("min(class) != max(class) AS is_shared"),
        )
        shared_shingles = self.work.store(shingle_stats.filter("is_shared"))
        return salted_join(
            shingles.drop("class"), shared_shingles, "shingle", size="n_nodes"
        )

    def _viable(self, unresolved: DataFrame, shared_shingles: DataFrame) -> DataFrame:
        """Keep the nodes that share enough shingles with other classes to possibly meet the threshold in their bucket."""
        return unresolved.join(
            shared_shingles.groupBy("node").agg(F.sum("n").alias("overlap")), "node"
        ).filter(self._may_link())

    def _may_link(self) -> Column:
        """Check whether a node sharing at most ``overlap`` shingles could match one of size ``least_weight`` or more."""
        return self.similarity.is_reached(
            F.col("overlap"), F.col("weight"), F.greatest("overlap", "least_weight")
        )

    def _meetings(self, unresolved: DataFrame, shared_shingles: DataFrame) -> DataFrame:
        """Assign ``tiles`` that co-locate any two nodes of different classes that share a bucket and could match.

        Block pairing replicates a text once per block in its family, and a chain of overlapping texts or
        the pages of a template can form an arbitrarily large family. When replication exceeds one copy per
        band, each small bucket becomes its own tile instead, and the nodes of large buckets are re-bucketed.
        Only nodes whose rarest shingles still fall in oversized buckets are grouped into families again.
        """
        nodes, family_sizes = self._families(unresolved)
        is_large_family = F.col("n_stray") > self.similarity.n_bands
        if family_sizes.filter(is_large_family).isEmpty():
            return _build_block_pairs(nodes, family_sizes)
        large_family_members = salted_join(
            nodes, family_sizes.filter(is_large_family), "family", size="n_nodes"
        )
        large_family_members = self.work.store(
            unresolved.join(large_family_members, "node", "semi")
        )
        node_tiles = _build_block_pairs(nodes, family_sizes.filter(~is_large_family))
        if not (oversized := large_family_members.filter("NOT fits_tile")).isEmpty():
            rebucketed = self._unsettled(
                self._by_rare_shingles(oversized, shared_shingles)
            )
            large_family_members = large_family_members.filter("fits_tile").unionByName(
                rebucketed
            )
        if not (oversized := large_family_members.filter("NOT fits_tile")).isEmpty():
            node_tiles = node_tiles.union(
                _build_block_pairs(*self._families(oversized))
            )
        return node_tiles.union(
            large_family_members.filter("fits_tile")
            .groupBy("node")
            .agg(F.collect_set("membership"))
        )

    def _by_rare_shingles(
        self, unresolved: DataFrame, shared_shingles: DataFrame
    ) -> DataFrame:
        """Assign each node a ``bucket`` for every shingle that could be the rarest it shares with a near duplicate.

        The overlap of two nodes is bounded by each node's suffix, starting at their rarest common shingle.
        A node is therefore kept only if its suffix is long enough to match the bucket's smallest node,
        and some node's suffix is long enough to match it.
        """
        nodes = unresolved.select("node", "weight", "home", "class").distinct()
        frequency_desc_window = Window.partitionBy("node").orderBy(
            F.desc("n_nodes"), F.desc("shingle")
        )
        members = shared_shingles.join(nodes, "node").withColumn(
            "overlap", F.sum("n").over(frequency_desc_window)
        )
        in_prefix = self.similarity.is_reached(
            F.col("overlap"), F.col("weight"), F.col("overlap")
        )
        members = self.work.store(
            members.filter(in_prefix).withColumnRenamed("shingle", "bucket")
        )

        max_match_weight = (F.col("overlap") + 1e-6) * (
            1 + 1 / self.similarity.threshold
        ) - F.col("weight")
        buckets = members.groupBy("bucket").agg(
            F.min("weight").alias("least_weight"),
            F.max(max_match_weight).alias("most_weight"),
            F.count("*").alias("n_members"),
        )
        members = salted_join(
            members,
            buckets.filter("least_weight <= most_weight"),
            "bucket",
            size="n_members",
        )
        return members.filter(
            self._may_link() & (F.col("weight") <= F.col("most_weight"))
        )

    def _families(self, unresolved: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the nodes labeled by ``family`` (classes connected through buckets) and the block counts per family."""
        families = connected_components(
            unresolved.select("class", "least_class"), self.work
        )
        nodes = unresolved.selectExpr(
            "node", "weight", "class", "class AS family"
        ).distinct()
        nodes = self.work.store(relabel(nodes, "family", families))
        class_counts_by_family = (
            nodes.groupBy("family", "class").count().groupBy("family")
        )
        nodes = salted_join(
            nodes,
            class_counts_by_family.agg(
                F.expr("max(struct(count, class)).class AS main")
            ),
            "family",
        )
        nodes = self.work.store(nodes.withColumn("is_stray", F.expr("class != main")))
        outside_main_class = F.col("is_stray")
        block_load = self._tile_load(nodes, tiles_per_task=1, least_share=0.1) / 2
        return nodes, nodes.groupBy("family").agg(
            _count_blocks(outside_main_class, block_load).alias("n_stray"),
            _count_blocks(~outside_main_class, block_load).alias("n_main"),
            F.count("*").alias("n_nodes"),
        )

    def _tile_load(
        self, nodes: DataFrame, tiles_per_task: int, least_share: float
    ) -> float:
        """Return the target load per tile: the maximum, or as little as ``least_share`` of it if tasks need more tiles."""
        max_load = self.similarity.tile_shingles
        n_tiles = tiles_per_task * get_shuffle_partitions(nodes.sparkSession)
        return min(
            max(_compute_total_load(nodes) / n_tiles, least_share * max_load), max_load
        )

    def _verify(self, texts: DataFrame) -> DataFrame:
        tiled = texts.select(F.explode("tiles").alias("tile"), "node", "text")
        tiled = tiled.repartition(
            get_shuffle_partitions(texts.sparkSession), "tile"
        ).sortWithinPartitions("tile")
        return tiled.mapInArrow(
            partial(_links, self.similarity), "node long, other long"
        )


def _build_block_pairs(nodes: DataFrame, family_sizes: DataFrame) -> DataFrame:
    """Assign ``tiles`` that co-locate any two nodes of a family in ``family_sizes``, unless both are in its main class."""
    block_sql = "if(is_stray, pmod(xxhash64(node), n_stray), n_stray + pmod(xxhash64(node), n_main))"
    other_blocks_sql = (
        "array_remove(sequence(0L, n_stray + if(is_stray, n_main, 0) - 1), block)"
    )
    tiles_sql = f"transform({other_blocks_sql}, other -> xxhash64(family, least(block, other), greatest(block, other)))"
    node_blocks = salted_join(nodes, family_sizes, "family", size="n_nodes").withColumn(
        "block", F.expr(block_sql)
    )
    return node_blocks.selectExpr("node", f"{tiles_sql} AS tiles")


def _load() -> Column:
    return F.col("weight") + _PER_DOCUMENT_OVERHEAD


def _compute_total_load(nodes: DataFrame) -> int:
    return nodes.agg(F.sum(_load())).first()[0] or 0


def _count_blocks(condition: Column, block_load: float) -> Column:
    return F.least(
        F.ceil(F.sum(F.when(condition, _load())) / block_load), F.count_if(condition)
    )


def _compute_minhash_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    signature_size = similarity.n_bands * similarity.band_size
    for batch in batches:
        # Add a per-row overhead, since even the shortest text samples several points per signature component.
        for chunk in iter_chunk_slices(
            byte_lengths(batch["text"]) + 8 * signature_size, CHUNK_BYTES // 2
        ):
            bags = Multisets.of_shingles(batch["text"][chunk], similarity.shingle_words)
            tokens = bags.tokens()
            digests = [
                xxh3_128_digest(tokens[start:end])
                for start, end in pairwise(sizes_to_offsets(bags.weights))
            ]
            bands = (
                mix64(compute_signatures(bags, signature_size))
                .reshape(-1, similarity.band_size)
                .sum(axis=1)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    **{name: batch[name][chunk] for name in DOC_KEY_COLUMNS},
                    "bag": pa.array(digests, pa.binary()),
                    "weight": bags.weights,
                    "bands": pa.ListArray.from_arrays(
                        np.arange(0, len(bands) + 1, similarity.n_bands), bands
                    ),
                }
            )


def _extract_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(byte_lengths(batch["text"])):
            bags = Multisets.of_shingles(batch["text"][chunk], similarity.shingle_words)
            node_columns = {
                name: batch[name][chunk].take(bags.rows) for name in ("node", "class")
            }
            yield pa.record_batch(
                {
                    "shingle": bags.elements.view(np.int64),
                    **node_columns,
                    "n": bags.counts,
                }
            )


def _links(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        bags = Multisets.of_shingles(batch["text"], similarity.shingle_words)
        tokens, weights = bags.tokens(), bags.weights
        offsets = sizes_to_offsets(weights)
        labels = [
            start
            + _find_tile_components(
                tokens[offsets[start] : offsets[end]], weights[start:end], similarity
            )
            for start, end in pairwise(find_run_boundaries(batch["tile"].to_numpy()))
        ]
        yield pa.record_batch(
            {"node": batch["node"], "other": batch["node"].take(np.concatenate(labels))}
        )


def _find_tile_components(
    tokens: np.ndarray, weights: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Label each set in a tile with the lowest index in its connected component, using bitsets for exact overlaps."""
    _, first_seen, token_ids, counts = np.unique(
        tokens, return_index=True, return_inverse=True, return_counts=True
    )
    is_shared = counts[token_ids] > 1
    # Number shared tokens by first occurrence so that each set's bits are packed into few 64-bit words.
    set_ids = sizes_to_group_ids(weights)[is_shared]
    bit_positions = np.unique(first_seen[token_ids[is_shared]], return_inverse=True)[1]
    bitsets = np.zeros(
        (bit_positions.max(initial=0) // 64 + 1, len(weights)), np.uint64
    )
    np.add.at(
        bitsets.ravel(),
        bit_positions // 64 * len(weights) + set_ids,
        np.uint64(1) << (bit_positions % 64).astype(np.uint64),
    )

    labels = np.arange(len(weights))
    n_shared = np.bincount(set_ids, minlength=len(weights))
    for i in np.flatnonzero(similarity.is_reached(n_shared, weights, n_shared))[:-1]:
        bit_words = bitsets[np.flatnonzero(bitsets[:, i]), i:]
        overlaps = np.bitwise_count(bit_words & bit_words[:, :1]).sum(
            axis=0, dtype=np.int64
        )
        linked_labels = np.append(
            labels[i:][similarity.is_reached(overlaps, weights[i], weights[i:])],
            labels[i],
        )
        labels[np.isin(labels, linked_labels)] = linked_labels.min()
    return labels
