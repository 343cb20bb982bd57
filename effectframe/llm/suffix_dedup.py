"""Exact substring deduplication: remove long repeated byte strings from a corpus using suffix arrays.

Spark groups passages that may share a substring into blocks (see ``support.passages``). Each block's
suffix array is built with the two-stage sort of Itoh and Tanaka, "An efficient method for in memory
construction of suffix arrays" (1999). Duplicates then appear as adjacent suffixes with a long common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectframe.llm.support.arrays import find_run_boundaries, spans_to_mask, ranges
from effectframe.llm.support.passages import (
    BLOCK_PASSAGES,
    Matcher,
    with_duplicate_spans,
)
from effectframe.llm.support.rows import pack_documents, unpack_columns
from effectframe.llm.support.texts import (
    TokenizedTexts,
    cut_out,
    make_chunked,
    split_bytes,
)

_COMPARISON_BATCH_SIZE = 4096


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including those that overlap or lie within one document. Matches are
    computed on the original text and never cross document boundaries. ``block_passages`` limits the
    size of each suffix array and does not affect the result. The following columns are added:

    * ``removed_spans``: the maximal removed spans, as sorted half-open byte ranges.
    * ``n_bytes`` and ``n_removed``: the size of the text and of the removed spans, in bytes.
    * ``kept_bytes``: the exact remaining bytes.
    * ``kept_text``: the remaining bytes as a string, omitting partially removed multi-byte characters.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. A duplicate row
    counts as another occurrence of its text. Ids must be integers; null or duplicate ids do not affect
    the result. Texts are searched in full regardless of length. Output columns overwrite input columns
    of the same name, other columns pass through, and empty input produces empty output.
    """
    matcher = Matcher(split_bytes, repeated_windows, min_bytes, block_passages)
    with_spans = with_duplicate_spans(
        pack_documents(docs, id_column, text_column), matcher, "suffix-dedup"
    )
    return unpack_columns(
        with_spans,
        removed_spans=F.col("spans"),
        n_bytes=F.expr("bigint(coalesce(octet_length(text), 0))"),
        n_removed=F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ),
        kept_bytes=F.arrow_udf(make_chunked(cut_out), "binary")("text", "spans"),
        kept_text=F.arrow_udf(make_chunked(_remove_byte_spans), "binary")(
            "text", "spans"
        ).cast("string"),
    )


def repeated_windows(
    units: TokenizedTexts, docs: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of every ``size``-byte window that occurs more than once. ``docs`` is ignored."""
    suffixes = sort_suffixes(
        units.codes, units.bounds[:-1], units.count_windows(size), size
    )
    is_duplicate = compute_lcp_array(units.codes, suffixes, size) == size
    starts = suffixes[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    return starts, starts + size


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the offsets of the suffixes starting in the given ranges of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted by byte comparison. They
    occupy the end of their first-byte bucket. The order of the remaining L-type suffixes is induced
    from their successors during a left-to-right scan of the buckets.
    """
    # Pad so that every L-type suffix is followed by an S-type suffix and has enough bytes to compare.
    data = np.concatenate(
        [data, np.array([0, 255], np.uint8), np.zeros(depth, np.uint8)]
    )
    run_bounds = find_run_boundaries(data)
    run_bytes = data[run_bounds[:-1]]
    run_sizes = np.diff(run_bounds)
    is_s_type = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_sizes)
    run_starts = np.repeat(run_bounds[:-1], run_sizes)

    # Extend each range to the next S-type suffix, from which the range's trailing suffixes are induced.
    s_suffixes = np.flatnonzero(is_s_type)
    is_needed = spans_to_mask(
        starts,
        s_suffixes[np.searchsorted(s_suffixes, starts + counts - 1)] + 1,
        len(data),
    )
    s_buckets = dict(_group_by_first_byte(data, s_suffixes[is_needed[s_suffixes]]))

    empty = s_suffixes[:0]
    induced = [[empty] for _ in range(256)]
    buckets = []
    for byte in np.flatnonzero(np.bincount(run_bytes)):
        # Suffixes inside a run of this byte are induced from the same bucket, one scan step per repeated byte.
        run_ends = np.concatenate(induced[byte])
        n_repeats = run_ends - run_starts[run_ends] + 1
        steps = ranges(0, n_repeats)
        l_suffixes = (np.repeat(run_ends, n_repeats) - steps)[
            np.argsort(steps, kind="stable")
        ]
        bucket = np.concatenate(
            [l_suffixes, _sort_by_prefix(data, s_buckets.get(byte, empty), depth)]
        )
        buckets.append(bucket)
        predecessors = bucket[bucket > 0] - 1
        for first_byte, suffixes in _group_by_first_byte(
            data, predecessors[(data[predecessors] > byte) & is_needed[predecessors]]
        ):
            induced[first_byte].append(suffixes)

    suffix_array = np.concatenate(buckets)
    return suffix_array[spans_to_mask(starts, starts + counts, len(data))[suffix_array]]


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of each pair of adjacent suffixes, capped at ``depth``.

    Every suffix must be at least ``depth`` bytes long.
    """
    prefixes = sliding_window_view(data, depth)
    lcp = np.empty(len(suffixes) - 1, np.int64)
    for start in range(0, len(lcp), _COMPARISON_BATCH_SIZE):
        batch = prefixes[suffixes[start : start + _COMPARISON_BATCH_SIZE + 1]]
        mismatches = np.ones((len(batch) - 1, depth + 1), bool)
        np.not_equal(batch[:-1], batch[1:], out=mismatches[:, :depth])
        lcp[start : start + _COMPARISON_BATCH_SIZE] = mismatches.argmax(axis=1)
    return lcp


def _group_by_first_byte(
    data: np.ndarray, suffixes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    suffixes = suffixes[np.argsort(data[suffixes], kind="stable")]
    for start, stop in pairwise(find_run_boundaries(data[suffixes]).tolist()):
        yield int(data[suffixes[start]]), suffixes[start:stop]


def _sort_by_prefix(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    prefixes = sliding_window_view(data, depth)[suffixes]
    return suffixes[np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")]


def _remove_byte_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = []
    for text, removed_spans in zip(
        column.fill_null(b"").to_pylist(), spans.to_pylist()
    ):
        offsets = [
            0,
            *(
                offset
                for span in removed_spans
                for offset in (span["start"], span["end"])
            ),
            len(text),
        ]
        cleaned_texts.append(
            "".join(
                text[start:end].decode(errors="ignore")
                for start, end in zip(offsets[::2], offsets[1::2])
            )
        )
    return pa.array(cleaned_texts, pa.binary())
