"""Convert Arrow text columns to NumPy buffers, process them in bounded chunks and tokenize them into bytes or words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from effectframe.llm.support.arrays import (
    sizes_to_offsets,
    find_run_boundaries,
    spans_to_mask,
    mix64,
)

# Intermediate arrays take tens of times a chunk's size, so chunks are much smaller than Arrow batches.
CHUNK_BYTES = 1 << 20

SPANS_SCHEMA = "array<struct<start: int, end: int>>"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]"
_IS_NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class TextBuffer:
    """Texts stored in a contiguous byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a buffer from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Return a copy without the given spans of ``data``. Spans must be sorted, disjoint and each within one text."""
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return TextBuffer(
            self.data[~spans_to_mask(starts, ends, len(self.data))],
            self.offsets - removed_before,
        )

    def spans_to_arrow(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Convert sorted spans of ``data`` to a ``SPANS_SCHEMA`` column with offsets relative to each text."""
        list_offsets = np.searchsorted(starts, self.offsets)
        text_offsets = np.repeat(self.offsets[:-1], np.diff(list_offsets))
        endpoints = [
            (positions - text_offsets).astype(np.int32) for positions in (starts, ends)
        ]
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32),
            pa.StructArray.from_arrays(endpoints, ["start", "end"]),
        )

    def spans_from_arrow(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert a ``SPANS_SCHEMA`` column to start and end offsets in ``data``. Inverse of ``spans_to_arrow``."""
        text_offsets = np.repeat(
            self.offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        return (
            spans.flatten().field("start").to_numpy() + text_offsets,
            spans.flatten().field("end").to_numpy() + text_offsets,
        )


def cut_out(column: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the byte ranges in ``spans``, a ``SPANS_SCHEMA`` column, from each text."""
    texts = TextBuffer.of(column)
    return texts.without(*texts.spans_from_arrow(spans)).to_arrow()


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts tokenized into bytes or words, where each token is a span of ``texts.data``.

    Tokens are dictionary-encoded: ``codes`` are indices into ``vocabulary``, so equal tokens have equal codes.
    """

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def bounds(self) -> np.ndarray:
        """Token offsets of the texts: text ``i`` covers tokens ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.texts.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token. Unlike codes, hashes are consistent across tasks."""
        unique_tokens = self.vocabulary.to_numpy(zero_copy_only=False)
        return mix64(
            np.fromiter(
                map(xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
            )
        )[self.codes]

    def count_windows(self, size: int) -> np.ndarray:
        """Count the sliding windows of ``size`` tokens in each text."""
        return np.maximum(np.diff(self.bounds) - size + 1, 0)


def split_bytes(texts: TextBuffer) -> TokenizedTexts:
    """Tokenize texts into individual bytes."""
    offsets = np.arange(len(texts.data) + 1)
    vocabulary = TextBuffer(np.arange(256, dtype=np.uint8), np.arange(257))
    return TokenizedTexts(
        texts, offsets[:-1], offsets[1:], texts.data, vocabulary.to_arrow()
    )


def split_words(
    texts: TextBuffer, is_word_byte: np.ndarray = _IS_NOT_SPACE
) -> TokenizedTexts:
    """Tokenize into maximal runs of bytes allowed by a 256-entry lookup table. The default matches ``WORD_PATTERN``."""
    starts, ends = find_word_boundaries(texts, is_word_byte)
    words_and_gaps = TextBuffer(
        texts.data, np.append(np.column_stack([starts, ends]), len(texts.data))
    ).to_arrow()
    words = words_and_gaps.take(
        np.arange(0, len(words_and_gaps), 2)
    ).dictionary_encode()
    return TokenizedTexts(
        texts, starts, ends, words.indices.to_numpy(), words.dictionary
    )


def find_word_boundaries(
    texts: TextBuffer, is_word_byte: np.ndarray = _IS_NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word, as defined by ``split_words``."""
    in_word = is_word_byte[texts.data]
    is_boundary = np.empty(len(in_word) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[texts.offsets] = True
    return (
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, treating nulls as empty."""
    return pc.binary_length(column).fill_null(0).to_numpy()


def iter_chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of total size at most ``limit``. Empty rows count as 1; oversized rows get their own slice."""
    offsets = sizes_to_offsets(np.maximum(sizes, 1))
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def make_chunked(
    func: Callable[..., pa.Array], limit: int = CHUNK_BYTES
) -> Callable[..., pa.Array]:
    """Wrap a function of Arrow columns to process rows in chunks, sized by the text bytes in its first column."""

    def wrapper(*columns):
        slices = list(iter_chunk_slices(byte_lengths(columns[0]), limit)) or [slice(0)]
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return wrapper


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` into chunks of about ``limit`` bytes of ``text`` without splitting any group."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = find_run_boundaries(rows[key].to_numpy())
        group_sizes = np.diff(sizes_to_offsets(byte_lengths(rows["text"]))[bounds])
        chunks = [
            rows[bounds[group_slice.start] : bounds[group_slice.stop]]
            for group_slice in iter_chunk_slices(group_sizes, limit)
        ]
        pending = chunks.pop() if chunks else None
        yield from chunks
    if pending is not None:
        yield pending
