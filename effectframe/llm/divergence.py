"""Measure term distribution divergence between the sources of a language and find each source's distinctive terms.

A *group* is the set of documents with the same language and source. A term's smoothed relative
frequency in a group is an integer p in parts per billion, and the divergence of two frequencies is
``floor((p - q) ** 2 / (p + q))``. Summing over the vocabulary gives the triangular discrimination,
which ranges from 0 for identical distributions to about two billion.

Texts are scanned once. Term ids are assigned in descending frequency order, which makes the long tail
of a group's counts repetitive, and each group's counts are stored as a segment tree with shared nodes.
The trees are partitioned into *segments* and the sources into *panels*. Each task processes one segment
of two panels, so its size is bounded regardless of vocabulary size, source size or number of sources.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectframe.llm.count_trees import CountForest
from effectframe.llm.support.arrays import (
    sizes_to_offsets,
    find_run_boundaries,
    sizes_to_group_ids,
)
from effectframe.llm.support.rows import quoted_col, utf8_bytes
from effectframe.llm.support.texts import (
    TextBuffer,
    byte_lengths,
    iter_chunk_slices,
    split_words,
)
from effectframe.llm.support.workspace import Workspace
from effectframe.operators.joins import join_lookup
from effectframe.operators.ordering import add_running_totals
from effectframe.operators.snapshot import Snapshot, create_snapshot
from effectframe.settings import get_shuffle_partitions

# Fixed-point scale for relative frequencies, and the pseudo-count added to every term for smoothing.
SHARE_UNITS, PSEUDO_COUNT = 1_000_000_000, 2

_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "segment", "low", "high"]
_TEXT_CHUNK_BYTES = 4 << 20
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class TermCounts:
    """The output of ``count_terms``, used as the input to both reports.

    ``counts`` has one row per group and retained ``term`` that occurs in it, with the ``term_id`` and
    the term's count in the group (``n``) and in the language (``lang_n``). ``groups`` has one row per
    group, with the sum of those counts for the group (``total``) and for its language (``lang_total``),
    and the language's number of retained terms (``n_terms``).
    """

    counts: DataFrame
    groups: Snapshot


def count_terms(
    docs: DataFrame,
    min_documents: int = 10,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> TermCounts:
    """Count terms per language and source, keeping those in at least ``min_documents`` documents of the language.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. A null text,
    language or source is treated as empty. Texts are never truncated, and every row counts as a
    document, including duplicates. Groups with no retained terms are still included. Other columns
    are ignored, and empty input produces empty reports.
    """
    group_cols = (
        F.coalesce(quoted_col(name).cast("string"), F.lit(""))
        for name in (lang_column, source_column)
    )
    texts_df = docs.select(*group_cols, utf8_bytes(text_column)).toDF(
        *_GROUP_KEYS, "text"
    )
    with Workspace(docs.sparkSession, "divergence") as workspace:
        raw_counts = texts_df.mapInArrow(
            _count_partition_terms,
            "lang string, source string, term binary, n long, n_documents long",
        )
        doc_frequency = F.sum("n_documents").alias("n_documents")
        raw_counts = workspace.store(
            raw_counts.groupBy(*_GROUP_KEYS, "term").agg(
                F.sum("n").alias("n"), doc_frequency
            )
        )
        terms = raw_counts.groupBy("lang", "term").agg(
            F.sum("n").alias("lang_n"), doc_frequency
        )
        terms = create_snapshot(
            terms.filter(F.col("n_documents") >= min_documents).withColumn(
                "place", F.lit(1)
            )
        )
        term_ids = add_running_totals(
            terms, ["lang"], [F.desc("lang_n"), "term"], ["place"]
        )
        term_ids = term_ids.selectExpr(
            "lang", "term", "lang_n", "place_upto - 1 AS term_id"
        )
        counts = workspace.keep(
            raw_counts.drop("n_documents").join(
                term_ids.hint("shuffle_hash"), ["lang", "term"]
            )
        )

    group_counts = texts_df.select(*_GROUP_KEYS, F.lit(0).alias("n")).union(
        counts.select(*_GROUP_KEYS, "n")
    )
    lang_totals = terms.frame.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total")
    )
    groups = (
        group_counts.groupBy(*_GROUP_KEYS)
        .agg(F.sum("n").alias("total"))
        .join(lang_totals, "lang", "left")
    )
    return TermCounts(counts, create_snapshot(groups.fillna(0)))


def source_divergences(
    found: TermCounts, segment_terms: int = 1 << 14, panel_sources: int = 64
) -> DataFrame:
    """Compute the ``divergence`` over all retained terms between each ``source`` and ``other`` source of a ``lang``.

    ``rank`` starts at 1 for the most divergent source, with ties broken by source name in byte order.
    A language with one source produces no rows, and one with no retained terms produces zeros. Each task
    holds the counts of ``segment_terms`` terms for twice ``panel_sources`` sources; neither affects the result.
    """
    if min(segment_terms, panel_sources) < 1:
        raise ValueError("Segments and panels must not be empty.")
    groups = found.groups.derive(found.groups.frame.withColumn("place", F.lit(1)))
    segments = add_running_totals(groups, ["lang"], ["source"], ["place"]).selectExpr(
        *_GROUP_KEYS,
        "total",
        "n_terms",
        f"(place_upto - 1) div {panel_sources} AS panel",
        f"(place_total - 1) div {panel_sources} AS last_panel",
        f"explode(sequence(0L, greatest(n_terms - 1, 0) div {segment_terms})) AS segment",
    )
    leaves = found.counts.groupBy(
        *_GROUP_KEYS, F.expr(f"term_id div {segment_terms} AS segment")
    ).agg(
        F.expr(
            f"collect_list(struct(int(term_id % {segment_terms}) AS position, n)) AS leaves"
        )
    )
    panel_pairs_expr = "inline(transform(sequence(0L, last_panel), p -> struct(least(p, panel) low, greatest(p, panel) high)))"
    tiles = segments.join(
        leaves.hint("merge"), [*_GROUP_KEYS, "segment"], "left"
    ).selectExpr("*", panel_pairs_expr)
    tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)
    schema = "lang string, one string, other string, price long"
    partial_sums = tiles.applyInArrow(
        lambda tile: _compute_tile_divergence(segment_terms, tile), schema
    )
    pair_totals = partial_sums.groupBy("lang", "one", "other").agg(
        F.sum("price").alias("divergence")
    )
    symmetric_pairs = pair_totals.selectExpr(
        "lang", "stack(2, one, other, other, one) AS (source, other)", "divergence"
    )
    return symmetric_pairs.withColumn("rank", _rank("other"))


def distinctive_terms(found: TermCounts, n_best: int = 10) -> DataFrame:
    """Return the ``n_best`` most overrepresented terms of each ``source``, relative to its ``lang`` as a whole.

    A ``term`` qualifies if it occurs in the group and has a higher relative frequency there. ``rank``
    starts at 1 for the highest ``divergence``, with ties broken by term in byte order.
    """

    def build_frequency_expr(count_column: str, total_column: str) -> str:
        # Use decimal because the scaled count of a frequent term in a large corpus overflows 64 bits.
        scaled = (
            f"CAST({count_column} + {PSEUDO_COUNT} AS decimal(20, 0)) * {SHARE_UNITS}"
        )
        return f"1 + {scaled} div ({total_column} + {PSEUDO_COUNT} * n_terms)"

    frequencies = join_lookup(found.counts, found.groups, _GROUP_KEYS).selectExpr(
        *_GROUP_KEYS,
        "string(term) AS term",
        f"{build_frequency_expr('n', 'total')} AS p",
        f"{build_frequency_expr('lang_n', 'lang_total')} AS q",
    )
    overrepresented = frequencies.filter("p > q").selectExpr(
        *_GROUP_KEYS, "term", "(p - q) * (p - q) div (p + q) AS divergence"
    )
    return overrepresented.withColumn("rank", _rank("term")).filter(
        F.col("rank") <= n_best
    )


def _rank(tiebreak_column: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("divergence"), tiebreak_column)
    )


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial term and document frequencies per group, aggregating one bounded chunk of rows at a time."""
    for batch in batches:
        batch = batch.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        for chunk in iter_chunk_slices(byte_lengths(batch["text"]), _TEXT_CHUNK_BYTES):
            docs, texts = batch[chunk], TextBuffer.of(batch["text"][chunk])
            words = split_words(
                TextBuffer(_LOWERCASE_TABLE[texts.data], texts.offsets), _IS_TERM_BYTE
            )
            group_ids = sizes_to_group_ids(
                np.diff(
                    find_run_boundaries(
                        *(
                            docs[name].dictionary_encode().indices.to_numpy()
                            for name in _GROUP_KEYS
                        )
                    )
                )
            )
            term_doc_keys = np.sort(
                words.codes.astype(np.int64) * len(docs)
                + sizes_to_group_ids(np.diff(words.bounds))
            )
            codes, row_indices = np.divmod(term_doc_keys, len(docs))
            bounds = find_run_boundaries(codes, group_ids[row_indices])
            yield pa.record_batch(
                {
                    **{
                        name: docs[name].take(row_indices[bounds[:-1]])
                        for name in _GROUP_KEYS
                    },
                    "term": words.vocabulary.take(codes[bounds[:-1]]),
                    "n": np.diff(bounds),
                    "n_documents": np.diff(
                        sizes_to_offsets(np.diff(term_doc_keys, prepend=-1) > 0)[bounds]
                    ),
                }
            )


def _compute_tile_divergence(segment_terms: int, tile: pa.Table) -> pa.Table:
    """Compute one segment's contribution to the divergence of each source pair in a tile."""
    lang, segment, low_panel, high_panel, n_terms = (
        tile[name][0].as_py() for name in (*_TILE_KEYS, "n_terms")
    )
    leaves = tile["leaves"].combine_chunks()
    positions, counts = (field.to_numpy() for field in leaves.flatten().flatten())
    count_matrix = np.zeros(
        (len(tile), min(segment_terms, n_terms - segment * segment_terms)), np.int64
    )
    count_matrix[
        sizes_to_group_ids(pc.list_value_length(leaves).fill_null(0).to_numpy()),
        positions,
    ] = counts
    forest = CountForest.of(count_matrix)

    scaled = (forest.counts.astype(object) + PSEUDO_COUNT) * SHARE_UNITS
    denominators = (
        max(total + PSEUDO_COUNT * n_terms, 1) for total in tile["total"].to_pylist()
    )
    frequencies = [
        (1 + scaled // denominator).astype(np.int64) for denominator in denominators
    ]
    low_rows, high_rows = (
        np.flatnonzero(tile["panel"].to_numpy() == panel)
        for panel in (low_panel, high_panel)
    )
    sources, records = tile["source"].to_pylist(), []
    for left, right in (
        combinations(low_rows, 2)
        if low_panel == high_panel
        else product(low_rows, high_rows)
    ):
        divergence = forest.price(
            left,
            right,
            partial(_leaf_divergence, frequencies[left], frequencies[right]),
        )
        first, second = sorted([sources[left], sources[right]])
        records.append(
            {"lang": lang, "one": first, "other": second, "price": divergence}
        )
    schema = pa.schema(
        {
            "lang": pa.string(),
            "one": pa.string(),
            "other": pa.string(),
            "price": pa.int64(),
        }
    )
    return pa.Table.from_pylist(records, schema)


def _leaf_divergence(
    shares: np.ndarray, other_shares: np.ndarray, ones: np.ndarray, others: np.ndarray
) -> np.ndarray:
    p, q = shares[ones], other_shares[others]
    return (p - q) ** 2 // (p + q)
