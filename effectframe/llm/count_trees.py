"""Segment trees over rows of counts, with identical subtrees deduplicated into a single node."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Sentinel count for the leaves that pad a tree to a power of two. Padding leaves have zero cost.
_PADDING = -1


@dataclass(frozen=True)
class CountForest:
    """Segment trees for equal-length rows of counts. Nodes are numbered per level, from the leaves up.

    Leaf ``i`` holds ``counts[i]``, node ``i`` of level ``n`` has the two ``children[n - 1][i]``, and
    ``roots[row]`` is a node in the top level. Nodes are unique within each level.
    """

    counts: np.ndarray
    children: list[np.ndarray]
    roots: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> CountForest:
        """Build the forest bottom-up, interning leaves by count and internal nodes by their pair of children."""
        width = 1 << max(rows.shape[1] - 1, 0).bit_length()
        padded = np.pad(
            rows, ((0, 0), (0, width - rows.shape[1])), constant_values=_PADDING
        )
        counts, nodes = np.unique(padded, return_inverse=True)
        children = []
        while nodes.shape[1] > 1:
            left, right, nodes = _intern_pairs(nodes[:, 0::2], nodes[:, 1::2])
            children.append(np.column_stack([left, right]))
        return cls(counts, children, nodes[:, 0])

    def price(
        self,
        row: int,
        other_row: int,
        leaf_cost_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> int:
        """Return the sum of ``leaf_cost_fn`` over the two rows' leaves at each position.

        Both trees are traversed together, one level at a time. The cost of each distinct node pair
        is computed once per level and reused wherever that pair occurs.
        """

        def compute_costs(
            level: int, nodes: np.ndarray, other_nodes: np.ndarray
        ) -> np.ndarray:
            nodes, other_nodes, inverse = _intern_pairs(nodes, other_nodes)
            if level:
                children = self.children[level - 1]
                child_costs = compute_costs(
                    level - 1, children[nodes].ravel(), children[other_nodes].ravel()
                )
                pair_costs = child_costs[0::2] + child_costs[1::2]
            else:
                pair_costs = np.where(
                    self.counts[nodes] == _PADDING, 0, leaf_cost_fn(nodes, other_nodes)
                )
            return pair_costs[inverse]

        return int(
            compute_costs(
                len(self.children), self.roots[[row]], self.roots[[other_row]]
            )[0]
        )


def _intern_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate node id pairs. Return the left and right ids of the unique pairs, and the inverse indices."""
    unique_pairs, inverse = np.unique(left << 32 | right, return_inverse=True)
    return unique_pairs >> 32, unique_pairs & 0xFFFFFFFF, inverse
