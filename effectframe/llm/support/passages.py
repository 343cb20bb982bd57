"""Find duplicate spans by partitioning a corpus into blocks small enough to index in memory.

A window is a fixed number of consecutive tokens (bytes or words). Its *anchor* is its minimizer, the
smallest hash of the shorter n-grams inside it, so identical windows have the same anchor. Consecutive
windows usually share an anchor and are grouped into a *passage*. All passages with the same anchor form
a *block*, so every duplicate of a window falls in the same block. See Roberts et al., "Reducing storage
requirements for biological sequence comparison" (2004).

Most anchors occur only once, and their text is never shuffled. Identical passages are deduplicated so
that only the first and last copies are indexed. Skewed passages, whose anchor is too frequent for one
block, are split again using longer anchors. The longest anchor is the whole window, whose block contains
a single distinct passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from effectframe.llm.support.arrays import (
    find_run_boundaries,
    hash_ngrams,
    merge_spans,
    sizes_to_group_ids,
    ranges,
    sliding_min,
)
from effectframe.llm.support.rows import (
    DOC_KEY_COLUMNS,
    left_join_on_doc_key,
    select_texts_for_join,
)
from effectframe.llm.support.skew import get_num_salt_buckets, salted_join
from effectframe.llm.support.texts import (
    CHUNK_BYTES,
    SPANS_SCHEMA,
    TextBuffer,
    TokenizedTexts,
    byte_lengths,
    iter_chunk_slices,
    rebatch_by_key,
)
from effectframe.llm.support.workspace import Workspace
from effectframe.settings import get_shuffle_partitions

BLOCK_PASSAGES, _TINY_BLOCK = 4096, 128

_PASSAGE_LOCATION_SCHEMA = "doc long, variant long, anchor long, digest long, start int, size int, anchor_recurs boolean"
_MATCH_SCHEMA = f"anchor long, digest long, first_doc long, copies long, in_first {SPANS_SCHEMA}, in_later {SPANS_SCHEMA}"


@dataclass(frozen=True)
class Matcher:
    """Strategy for tokenizing texts and finding duplicates among the passages in a batch of blocks.

    ``find`` takes the tokenized passages, each passage's document id and the window size. It returns
    the start and end token offsets of the duplicate spans.
    """

    split: Callable[[TextBuffer], TokenizedTexts]
    find: Callable[[TokenizedTexts, np.ndarray, int], tuple[np.ndarray, np.ndarray]]
    window: int
    block_passages: int

    def __post_init__(self) -> None:
        if self.window < 1 or self.block_passages < 1:
            raise ValueError("The window and the block size must be positive.")


def with_duplicate_spans(documents: DataFrame, matcher: Matcher, job: str) -> DataFrame:
    """Add a ``spans`` column to packed documents with the sorted, maximal byte ranges found by the matcher."""
    anchor_sizes = sorted(
        {max(matcher.window * tenths // 10, 1) for tenths in (3, 9, 10)}
    )
    with Workspace(documents.sparkSession, job) as workspace:
        spans = workspace.keep(
            _merge_overlapping_spans(
                _find_spans(
                    documents.select(*DOC_KEY_COLUMNS, "text"),
                    matcher,
                    anchor_sizes,
                    workspace,
                )
            )
        )
    return left_join_on_doc_key(documents, spans).withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_SCHEMA))
    )


def _find_spans(
    texts: DataFrame,
    matcher: Matcher,
    anchor_sizes: list[int],
    workspace: Workspace,
    are_crowded: bool = False,
) -> DataFrame:
    """Return the ``DOC_KEY_COLUMNS``, ``start`` and ``end`` of each duplicate span. Spans may overlap."""
    anchor_size, *longer_sizes = anchor_sizes
    locations = workspace.store(
        texts.mapInArrow(
            partial(_split_into_passages, matcher, anchor_size),
            _PASSAGE_LOCATION_SCHEMA,
        )
    )
    anchor_stats = locations.groupBy("anchor").agg(
        F.expr("count(*) AS n_places"), F.expr("any(anchor_recurs) AS recurs")
    )
    repeated_anchors = workspace.store(
        anchor_stats.filter("n_places > 1 OR recurs").drop("recurs")
    )
    locations = workspace.store(
        salted_join(
            locations.drop("anchor_recurs"), repeated_anchors, "anchor", size="n_places"
        )
    )
    # Nearly all skewed passages also share a longer anchor, so filtering them before the join is not worth the cost.
    source_texts = (
        texts.dropDuplicates(DOC_KEY_COLUMNS)
        if are_crowded
        else select_texts_for_join(texts, locations)
    )
    passages = workspace.store(_deduplicate_passages(source_texts, locations))

    # A block must fit in memory and, unless it is tiny, be only a fraction of one task's workload.
    max_block_size = min(
        max(locations.count() // get_num_salt_buckets(locations), _TINY_BLOCK),
        matcher.block_passages,
    )
    is_skewed = (F.col("n_places") > max_block_size) & F.lit(bool(longer_sizes))
    blocks = passages.filter(~is_skewed).repartition(
        get_shuffle_partitions(texts.sparkSession), "anchor"
    )
    matches = blocks.sortWithinPartitions("anchor").mapInArrow(
        partial(_match_passages, matcher), _MATCH_SCHEMA
    )
    if not passages.filter(is_skewed).isEmpty():
        matches = matches.unionByName(
            _match_skewed_passages(
                passages.filter(is_skewed), matcher, longer_sizes, workspace
            )
        )

    passage_key = F.struct("anchor", "digest").alias("passage")
    matches = workspace.store(matches.filter("size(in_first) + size(in_later) > 0"))
    matches = matches.select(passage_key, "first_doc", "copies", "in_first", "in_later")
    matched = salted_join(
        locations.select(passage_key, *DOC_KEY_COLUMNS, "start"),
        matches,
        "passage",
        size="copies",
    )
    spans = matched.selectExpr(
        *DOC_KEY_COLUMNS,
        "start",
        "explode(if(doc = first_doc, in_first, in_later)) AS span",
    )
    return spans.selectExpr(
        *DOC_KEY_COLUMNS, "start + span.start AS start", "start + span.end AS end"
    )


def _deduplicate_passages(source_texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per distinct passage with its ``text``, number of ``copies`` and first and last document ids."""
    distinct_passages = locations.groupBy("anchor", "digest", "n_places").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS, "start", "size")).alias("first"),
        F.max("doc").alias("last_doc"),
        F.count("*").alias("copies"),
    )
    metadata_columns = ["anchor", "digest", "n_places", "last_doc", "copies"]
    passages_by_doc = distinct_passages.groupBy("first.doc", "first.variant").agg(
        F.collect_list(F.struct(*metadata_columns, "first.start", "first.size")).alias(
            "wanted"
        )
    )
    joined = source_texts.join(passages_by_doc, DOC_KEY_COLUMNS).selectExpr(
        "doc", "text", "inline(wanted)"
    )
    return joined.selectExpr(
        *metadata_columns,
        "doc AS first_doc",
        "substring(text, start + 1, size) AS text",
    )


def _match_skewed_passages(
    passages: DataFrame, matcher: Matcher, anchor_sizes: list[int], workspace: Workspace
) -> DataFrame:
    """Match skewed passages recursively with longer anchors, treating their first and last copies as a new corpus."""
    passages = passages.withColumn("variant", F.col("digest"))
    representative_docs_expr = (
        "explode(if(copies > 1, array(first_doc, last_doc), array(first_doc))) AS doc"
    )
    texts = passages.selectExpr(representative_docs_expr, "variant", "text")
    # Each variant is one short passage, so both aggregations and the join can share a single shuffle.
    spans = _merge_overlapping_spans(
        _find_spans(
            texts, matcher, anchor_sizes, workspace, are_crowded=True
        ).repartition("variant")
    )
    spans_by_variant = spans.groupBy("variant").agg(
        F.expr("map_from_entries(collect_list(struct(doc, spans))) AS by_doc")
    )
    span_columns = (
        F.coalesce(
            F.try_element_at("by_doc", F.col(doc_column)), F.array().cast(SPANS_SCHEMA)
        ).alias(name)
        for doc_column, name in {
            "first_doc": "in_first",
            "last_doc": "in_later",
        }.items()
    )
    return passages.join(spans_by_variant, "variant", "left").select(
        "anchor", "digest", "first_doc", "copies", *span_columns
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per text."""
    grouped = spans.groupBy(*DOC_KEY_COLUMNS).agg(
        F.expr("collect_set(struct(start, end)) AS spans")
    )
    endpoints = grouped.selectExpr(
        *DOC_KEY_COLUMNS,
        "sort_array(spans.start) AS starts",
        "sort_array(spans.end) AS ends",
    )
    starts_expr = "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])"
    ends_expr = "filter(ends, (end, i) -> i + 1 = size(ends) OR starts[i + 1] > end)"
    return endpoints.select(
        *DOC_KEY_COLUMNS,
        F.expr(f"arrays_zip({starts_expr}, {ends_expr})")
        .cast(SPANS_SCHEMA)
        .alias("spans"),
    )


def _split_into_passages(
    matcher: Matcher, anchor_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each text into passages and yield their locations."""
    for batch in batches:
        for row_slice in iter_chunk_slices(byte_lengths(batch["text"]), CHUNK_BYTES):
            for offset, texts in _iter_overlapping_segments(
                TextBuffer.of(batch["text"][row_slice]), matcher
            ):
                locations = _locate_passages(
                    matcher.split(texts), matcher.window, anchor_size, offset
                )
                text_indices = locations.pop("text_number")
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name][row_slice].take(text_indices)
                            for name in DOC_KEY_COLUMNS
                        },
                        **locations,
                    }
                )


def _iter_overlapping_segments(
    texts: TextBuffer, matcher: Matcher
) -> Iterator[tuple[int, TextBuffer]]:
    """Yield a chunk as is, or split a single oversized text into overlapping segments that cover each window once."""
    offset, segment_bytes = 0, CHUNK_BYTES
    while len(texts.data) > segment_bytes:
        # The last token of a segment may be truncated, so defer it to the next segment.
        tokens = matcher.split(
            TextBuffer(texts.data[:segment_bytes], np.array([0, segment_bytes]))
        )
        if len(tokens.codes) <= 2 * matcher.window:
            segment_bytes *= 2
            continue
        end = tokens.ends[-2]
        next_start = tokens.starts[-matcher.window]
        yield offset, TextBuffer(texts.data[:end], np.array([0, end]))
        offset = offset + next_start
        texts = TextBuffer(
            texts.data[next_start:], np.array([0, len(texts.data) - next_start])
        )
    yield offset, texts


def _locate_passages(
    tokens: TokenizedTexts, window: int, anchor_size: int, offset: int
) -> dict[str, np.ndarray]:
    """Locate the passages in a chunk of texts, or in a segment of one text that starts at byte ``offset``."""
    ngrams_per_window = window - anchor_size + 1
    ngram_hashes = hash_ngrams(tokens.hashes(), anchor_size)
    anchors = sliding_min(ngram_hashes, ngrams_per_window)
    n_windows = tokens.count_windows(window)
    window_starts = ranges(tokens.bounds[:-1], n_windows)
    text_indices = sizes_to_group_ids(n_windows)

    # In periodic text the same anchor can repeat indefinitely, so split long runs into passages of bounded length.
    run_bounds = find_run_boundaries(anchors[window_starts], text_indices)
    n_passages = -(np.diff(run_bounds) // -ngrams_per_window)
    split_points = np.repeat(run_bounds[:-1], n_passages) + ngrams_per_window * ranges(
        0, n_passages
    )
    first = window_starts[split_points]
    last = window_starts[
        np.minimum(
            split_points + ngrams_per_window, np.repeat(run_bounds[1:], n_passages)
        )
        - 1
    ]
    # A passage can contain a duplicate window only if the anchor stays the same after its n-gram leaves the window.
    anchor_exits = np.flatnonzero(ngram_hashes[: len(anchors)] == anchors)

    data = tokens.texts.data.tobytes()
    starts = tokens.starts[first]
    ends = tokens.ends[last + window - 1]
    digests = [
        xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return {
        "text_number": text_indices[split_points],
        "anchor": anchors[first].view(np.int64),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "start": (
            offset + starts - tokens.texts.offsets[text_indices[split_points]]
        ).astype(np.int32),
        "size": (ends - starts).astype(np.int32),
        "anchor_recurs": np.searchsorted(anchor_exits, first)
        < np.searchsorted(anchor_exits, last),
    }


def _match_passages(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans of each distinct passage, separately for its first document and for later ones."""
    for blocks in rebatch_by_key(batches, "anchor", CHUNK_BYTES // 4):
        first_indices = np.arange(len(blocks))
        has_copies = blocks["copies"].to_numpy() > 1
        last_indices = np.where(
            has_copies, len(blocks) + np.cumsum(has_copies) - 1, first_indices
        )
        texts = TextBuffer.of(
            blocks["text"].take(
                np.concatenate([first_indices, first_indices[has_copies]])
            )
        )
        doc_ids = np.concatenate(
            [blocks["first_doc"].to_numpy(), blocks["last_doc"].to_numpy()[has_copies]]
        )

        tokens = matcher.split(texts)
        starts, ends = merge_spans(*matcher.find(tokens, doc_ids, matcher.window))
        spans = texts.spans_to_arrow(tokens.starts[starts], tokens.ends[ends - 1])
        metadata = {
            name: blocks[name] for name in ("anchor", "digest", "first_doc", "copies")
        }
        yield pa.record_batch(
            {
                **metadata,
                "in_first": spans.take(first_indices),
                "in_later": spans.take(last_indices),
            }
        )
