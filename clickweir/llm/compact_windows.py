"""Compact windows: all long subsequences of a text, grouped by their min-hash.

Based on Feng and Deng, "Allign" (2021). In the Cartesian tree of a text's token hashes, each node holds the minimum
hash of its subtree's span. Every subsequence within that span that contains the node therefore has the same
min-hash, so one (left, center, right) triple represents quadratically many subsequences. Of the n nodes, only about
2n / width span at least `width` tokens.
"""

import numpy as np

from clickweir.llm.arrays import (
    HIGH_32_MASK,
    LOW_32_MASK,
    RaggedArray,
    run_start_mask,
    sliding_minimum,
)


def compact_windows(
    hashes: RaggedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left, center and right (inclusive) positions of nodes spanning at least `width` tokens in each row.

    On hash ties, the leftmost node is the ancestor. Qualifying nodes form the top of the Cartesian tree, so the tree
    is built from those nodes only.
    """
    ranks = hashes.values & HIGH_32_MASK | np.arange(
        len(hashes.values), dtype=np.uint64
    )
    minima = sliding_minimum(ranks, width)[hashes.window_starts(width)]
    nodes = minima[run_start_mask(minima)]
    centers = (nodes & LOW_32_MASK).view(np.int64)
    left_ancestors, right_ancestors = _enclosing_ancestors(nodes.tolist())
    boundaries = np.concatenate((centers, [len(ranks), -1]))
    row_indices = hashes.owners_at(centers)
    left_bounds = np.maximum(
        boundaries[left_ancestors] + 1, hashes.offsets[row_indices]
    )
    return (
        left_bounds,
        centers,
        np.minimum(boundaries[right_ancestors], hashes.offsets[row_indices + 1]) - 1,
    )


def _enclosing_ancestors(ranks: list[int]) -> tuple[list[int], list[int]]:
    """Find each node's nearest left and right ancestors in the Cartesian tree, using a monotonic stack."""
    left_ancestors = []
    right_ancestors = [len(ranks)] * len(ranks)
    stack = []
    for node, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            right_ancestors[stack.pop()] = node
        left_ancestors.append(stack[-1] if stack else -1)
        stack.append(node)
    return left_ancestors, right_ancestors


def similar_windows(
    tokens: np.ndarray, other_tokens: np.ndarray, width: int, threshold: float
) -> np.ndarray:
    """Return a mask of the start positions where two equal-length token arrays have near-duplicate windows.

    Aligned windows of `width` tokens match if the Jaccard similarity of their token sets is at least `threshold` and
    the first and last tokens of the `tokens` window occur in both.
    """
    position_bits = (len(tokens) + width).bit_length()
    positions = np.arange(len(tokens), dtype=np.uint64)
    keys, other_keys = (
        np.sort((side << position_bits | positions).view(np.int64))
        for side in (tokens, other_tokens)
    )
    mask = (1 << position_bits) - 1

    def count_distinct(sorted_keys: np.ndarray) -> np.ndarray:
        """Count distinct tokens per window by counting only each token's first occurrence in the window."""
        indices = sorted_keys & mask
        prev_indices = np.where(
            run_start_mask(sorted_keys >> position_bits), -1, np.roll(indices, 1)
        )
        increments = np.bincount(
            np.maximum(prev_indices, indices - width) + 1, minlength=len(tokens) + 1
        )
        return np.cumsum(
            increments - np.bincount(indices + 1, minlength=len(tokens) + 1)
        )[:-1]

    union_sizes = count_distinct(np.sort(np.concatenate((keys, other_keys))))
    is_similar = (
        count_distinct(keys) + count_distinct(other_keys) - union_sizes
        >= threshold * union_sizes - 1e-9
    )

    first_shared, last_shared = np.zeros((2, len(tokens) + width), bool)
    first_shared[keys & mask] = np.searchsorted(
        other_keys, keys + width
    ) > np.searchsorted(other_keys, keys)
    last_shared[keys & mask] = np.searchsorted(
        other_keys, keys, "right"
    ) > np.searchsorted(other_keys, keys - width, "right")
    return (
        is_similar
        & first_shared[: len(tokens)]
        & last_shared[width - 1 : len(tokens) + width - 1]
    )
