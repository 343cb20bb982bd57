"""Word shingle multisets and MinHash signatures whose collision probability is the weighted Jaccard similarity.

Implements Ertl, "BagMinHash: minwise hashing algorithm for weighted sets" (2018). Each element has
one Poisson process per weight level, whose points are assigned to random signature components.
Each component keeps the earliest point across all levels covered by the bag's weights.
Weights are counts, so the levels are integers and discretisation adds no bias.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from effectframe.llm.support.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    find_run_boundaries,
    hash_ngrams,
    sizes_to_group_ids,
    ranges,
    mix64,
)
from effectframe.llm.support.texts import TextBuffer, split_words

_SEED_INCREMENT = np.uint64(GOLDEN_GAMMA)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Multisets:
    """Flattened multisets, sorted by row and element: bag ``rows[i]`` has ``counts[i]`` copies of ``elements[i]``."""

    n_bags: int
    rows: np.ndarray
    elements: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_shingles(cls, column: pa.Array, shingle_size: int) -> Multisets:
        """Build a bag of hashed word shingles per text. A text with 1 to ``shingle_size`` words yields one shingle."""
        words = split_words(TextBuffer.of(column))
        n_words = np.diff(words.bounds)
        n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
        offsets = sizes_to_offsets(np.maximum(n_words, shingle_size))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[ranges(offsets[:-1], n_words)] = words.hashes()

        rows = sizes_to_group_ids(n_shingles)
        shingles = mix64(
            hash_ngrams(padded, shingle_size)[ranges(offsets[:-1], n_shingles)]
        )
        for start, end in pairwise(sizes_to_offsets(n_shingles).tolist()):
            shingles[start:end].sort()
        run_bounds = find_run_boundaries(shingles, rows)
        return cls(
            len(column),
            rows[run_bounds[:-1]],
            shingles[run_bounds[:-1]],
            np.diff(run_bounds),
        )

    @property
    def weights(self) -> np.ndarray:
        """The size of each bag, including duplicates."""
        return np.bincount(self.rows, self.counts, self.n_bags).astype(np.int64)

    def tokens(self) -> np.ndarray:
        """Return a distinct token per occurrence, in bag order, so that set overlap equals multiset overlap."""
        return (
            np.repeat(self.elements, self.counts)
            + ranges(0, self.counts).astype(np.uint64) * _SEED_INCREMENT
        )


def compute_signatures(bags: Multisets, signature_size: int) -> np.ndarray:
    """Return a signature of ``signature_size`` values per bag. All empty bags get the same signature.

    Points are only sampled up to a time horizon, chosen to fill every component for about 90% of
    bags. The rest are retried with double the horizon, so it affects the cost but not the result.
    """
    # Each point packs its arrival time into the high 32 bits and a random id into the low 32 bits.
    min_arrivals = np.full((bags.n_bags, signature_size), np.iinfo(np.uint64).max)
    horizons = (
        signature_size * (math.log(signature_size) + 2.3) / np.maximum(bags.weights, 1)
    )
    pending = np.arange(len(bags.rows))
    while len(pending):
        rows = bags.rows[pending]
        indices, seeds, times = _sample_first_arrivals(
            bags.elements[pending], bags.counts[pending], horizons[rows]
        )
        _update_min_arrivals(min_arrivals, rows[indices], seeds, times, horizons)
        pending = pending[
            (min_arrivals.max(axis=1) >= _encode_time_bits(horizons))[rows]
        ]
        horizons = 2 * horizons
    return min_arrivals & _LOW_32_BITS_MASK


def _sample_first_arrivals(
    elements: np.ndarray, counts: np.ndarray, horizons: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, seed and first arrival time of each level within the element's count and horizon.

    The levels in each power-of-two range start as a single process, which is repeatedly bisected.
    A random half inherits the first point, and the other adds an exponential delay. Halves above
    the count or beyond the horizon are pruned, so the cost is logarithmic in the count.
    """
    n_ranges = np.frexp(counts - 1)[1] + 1
    indices = sizes_to_group_ids(n_ranges)
    high = 1 << ranges(0, n_ranges)
    low = high >> 1
    times = np.zeros(len(indices))
    needs_delay = True
    levels = []
    while len(indices):
        seeds = mix64(
            elements[indices] + (low + high).astype(np.uint64) * _SEED_INCREMENT
        )
        times = times + needs_delay * _to_exponential(seeds) / (high - low)
        is_active = (times <= horizons[indices]) & (low < counts[indices])
        is_leaf = is_active & (high - low == 1)
        levels.append((indices[is_leaf], seeds[is_leaf], times[is_leaf]))

        to_split = np.flatnonzero(is_active & ~is_leaf)
        middle = (low[to_split] + high[to_split]) >> 1
        in_lower_half = seeds[to_split] & 1 == 0
        low = np.append(low[to_split], middle)
        high = np.append(middle, high[to_split])
        indices = np.tile(indices[to_split], 2)
        times = np.tile(times[to_split], 2)
        needs_delay = np.append(~in_lower_half, in_lower_half)
    return tuple(map(np.concatenate, zip(*levels)))


def _update_min_arrivals(
    min_arrivals: np.ndarray,
    rows: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
    horizons: np.ndarray,
):
    """Update ``min_arrivals`` in place, sampling each process in growing batches until it passes its bag's horizon."""
    signature_size, n_drawn = min_arrivals.shape[1], 0
    while len(rows):
        counters = np.arange(n_drawn + 1, n_drawn + 2 + n_drawn // 2, dtype=np.uint64)
        draws = mix64(seeds + counters[:, None] * _SEED_INCREMENT)
        arrivals = np.cumsum(np.vstack([times, _to_exponential(draws)]), axis=0)
        point_ids = draws & _LOW_32_BITS_MASK
        components = rows * signature_size + (
            point_ids * np.uint64(signature_size) >> 32
        ).view(np.int64)
        np.minimum.at(
            min_arrivals.ravel(),
            components.ravel(),
            (_encode_time_bits(arrivals[:-1]) | point_ids).ravel(),
        )
        active = np.flatnonzero(arrivals[-1] <= horizons[rows])
        rows = rows[active]
        seeds = seeds[active]
        times = arrivals[-1, active]
        n_drawn = n_drawn + len(counters)


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert the high 32 bits of random integers to exponential samples with mean 1."""
    return -np.log(((draws >> 32) + 0.5) / 2**32)


def _encode_time_bits(times: np.ndarray) -> np.ndarray:
    return times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
