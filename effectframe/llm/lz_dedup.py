"""Deduplicate passages that occur in an earlier document, using relative Lempel-Ziv parsing.

Each passage of a document is shuffled to the single reference block that can contain its long factors
(see ``support.passages``). It is then factorised greedily against the text of earlier documents, as
in Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes" (2010).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectframe.llm.support.arrays import ranges
from effectframe.llm.support.passages import (
    BLOCK_PASSAGES,
    Matcher,
    with_duplicate_spans,
)
from effectframe.llm.support.rows import pack_documents, unpack_columns
from effectframe.llm.support.texts import (
    TextBuffer,
    TokenizedTexts,
    make_chunked,
    split_words,
    find_word_boundaries,
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Remove every run of at least ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation, always against the original
    input. ``block_passages`` limits the size of a reference block and does not affect the result.
    Adds these columns:

    * ``removed_spans``: the removed passages, as sorted half-open byte ranges.
    * ``n_words`` and ``n_removed``: the word counts of the original text and of the removed passages.
    * ``kept_text``: the remaining text, with its whitespace unchanged.

    A null text is treated as empty, and texts shorter than ``min_words`` words are unchanged. Rows with
    the same id, identical or not, are never deduplicated against each other. Ids are integers, with nulls
    sorted last. Texts are never truncated. Output columns overwrite input columns of the same name, other
    columns pass through, and empty input gives empty output.
    """
    matcher = Matcher(split_words, duplicate_spans, min_words, block_passages)
    docs_with_spans = with_duplicate_spans(
        pack_documents(docs, id_column, text_column), matcher, "lz-dedup"
    )
    deduplicated = F.arrow_udf(
        make_chunked(_remove_spans), "n_words long, n_removed long, kept binary"
    )("text", "spans")
    return unpack_columns(
        docs_with_spans,
        removed_spans=F.col("spans"),
        n_words=deduplicated["n_words"],
        n_removed=deduplicated["n_removed"],
        kept_text=deduplicated["kept"].cast("string"),
    )


class PassageIndex:
    """A suffix array over passages that finds, for any position, the longest match in an earlier document."""

    def __init__(self, units: TokenizedTexts, docs: np.ndarray) -> None:
        sizes = np.diff(units.bounds)
        self.remaining = np.repeat(units.bounds[1:], sizes) - np.arange(
            len(units.codes)
        )
        self._following = sliding_window_view(
            np.pad(units.codes, (0, sizes.max())), sizes.max()
        )

        suffix_array = _build_suffix_array(units.codes, self.remaining)
        doc_ranks = np.repeat(
            np.unique(docs, return_inverse=True)[1].astype(np.int32), sizes
        )[suffix_array]
        # Among suffixes of earlier documents, the longest common prefix is with the nearest one on either side.
        self._neighbours = np.empty((2, len(suffix_array)), np.int64)
        for neighbours, direction in zip(self._neighbours, (1, -1)):
            nearest = _find_previous_smaller(doc_ranks[::direction])
            neighbours[suffix_array[::direction]] = np.where(
                nearest < 0, -1, suffix_array[::direction][nearest]
            )

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return the word count of each position's longest match in an earlier document, within passage boundaries."""
        candidates = self._neighbours[:, positions]
        is_mismatch = self._following[candidates] != self._following[positions]
        prefix_lengths = np.where(
            is_mismatch.any(axis=2), is_mismatch.argmax(axis=2), is_mismatch.shape[2]
        )
        max_lengths = np.where(
            candidates < 0,
            0,
            np.minimum(self.remaining[candidates], self.remaining[positions]),
        )
        return np.minimum(prefix_lengths, max_lengths).max(axis=0)


def factorise(
    reference: PassageIndex, passage_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily parse the passages at ``passage_starts`` in parallel and return factor starts and lengths, sorted by start.

    A word that occurs in no earlier document is a literal, represented as a factor of length 0.
    """
    starts = []
    lengths = []
    positions = passage_starts
    while len(positions):
        match_lengths = reference.longest_matches(positions)
        starts.append(positions)
        lengths.append(match_lengths)
        steps = np.maximum(match_lengths, 1)
        positions = (positions + steps)[steps < reference.remaining[positions]]
    order = np.argsort(np.concatenate(starts))
    return np.concatenate(starts)[order], np.concatenate(lengths)[order]


def duplicate_spans(
    units: TokenizedTexts, docs: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find spans of at least ``min_words`` words that also occur in a passage with a smaller id in ``docs``.

    These are the long factors, plus matches that the greedy parse split across two factors. A factor that
    starts inside a match extends at least to the end of that match, so only adjacent factors need checking.
    """
    reference = PassageIndex(units, docs)
    starts, lengths = factorise(reference, units.bounds[:-1])

    ends = starts + lengths
    next_lengths = np.where(
        lengths < reference.remaining[starts], np.append(lengths[1:], 0), 0
    )
    min_starts = np.maximum(starts + 1, ends - min_words + 1)
    max_starts = np.minimum(ends - 1, ends + next_lengths - min_words)
    candidate_starts = ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0))

    starts = np.append(starts, candidate_starts)
    lengths = np.append(lengths, reference.longest_matches(candidate_starts))
    is_long = lengths >= min_words
    return starts[is_long], (starts + lengths)[is_long]


def _build_suffix_array(codes: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, limiting each suffix to its word count in ``suffix_lengths``."""
    ranks = codes.astype(np.int64) + 1
    prefix_length = 1
    while True:
        rank_pairs = ranks << 32 | np.where(
            prefix_length < suffix_lengths, np.roll(ranks, -prefix_length), 0
        )
        order = np.argsort(rank_pairs)
        prefix_length = 2 * prefix_length
        if prefix_length >= suffix_lengths.max():
            return order
        ranks[order] = np.cumsum(np.diff(rank_pairs[order], prepend=0) != 0)


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1, by binary descent over a range-minimum sparse table."""
    sparse_table = [np.append(values.dtype.type(-1), values)]
    while sparse_table[-1].max() > values.min():
        step = 1 << (len(sparse_table) - 1)
        sparse_table.append(
            np.append(
                sparse_table[-1][:step],
                np.minimum(sparse_table[-1][step:], sparse_table[-1][:-step]),
            )
        )
    nearest = np.where(values > values.min(), np.arange(len(values)), 0)
    for level in reversed(range(len(sparse_table))):
        nearest -= (sparse_table[level][nearest] >= values).astype(np.int64) << level
    return nearest - 1


def _remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = TextBuffer.of(column)
    kept_texts = texts.without(*texts.spans_from_arrow(spans))
    n_words, n_kept = (
        np.diff(np.searchsorted(find_word_boundaries(buffer)[0], buffer.offsets))
        for buffer in (texts, kept_texts)
    )
    return pa.StructArray.from_arrays(
        [n_words, n_words - n_kept, kept_texts.to_arrow()],
        ["n_words", "n_removed", "kept"],
    )
