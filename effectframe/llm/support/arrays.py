"""Vectorized NumPy helpers for processing batches of concatenated texts."""

from __future__ import annotations

import numpy as np

# SplitMix64 constants: the odd increment and the two finalizer multipliers.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with pseudorandom, uniform output."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the polynomial rolling hash of each n-gram of length ``size``. The cost is independent of ``size``."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA, np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    ngram_sums = prefix_sums[size:] - prefix_sums[:-size]
    return ngram_sums * np.cumprod(
        np.full(len(ngram_sums), pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
    )


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``size`` values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to the group index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary indices of the runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans into sorted, disjoint spans. Adjacent spans are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true at positions covered by any half-open span."""
    boundaries = np.concatenate(
        [[0], np.column_stack(merge_spans(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))
