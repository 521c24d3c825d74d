"""Hash-based suffix sorting, and repeat detection on the resulting suffix array.

Polynomial prefix hashes test two substrings for equality in constant time, so a binary search finds the longest
common prefix (LCP) of two suffixes, and the next byte determines their order. A mergesort uses this logarithmic-time
comparison. Adjacent suffixes in the result are then compared byte by byte to detect hash collisions.
"""

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clickweir.llm.arrays import GOLDEN_GAMMA, run_start_mask, slice_by_size

COMPARED_BYTES = 4 << 20

Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Suffixes:
    """Selected suffixes of `data`, each truncated to a given length. Methods take arrays of suffix indices."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = int(GOLDEN_GAMMA),
    ):
        self._starts, self._lengths = starts, lengths
        self._longest = int(lengths.max(initial=0))
        self._data = np.concatenate((data, np.zeros(self._longest + 1, np.uint8)))
        self._powers = _powers(base, 1 << len(data).bit_length())
        self._prefix_hashes = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data, self._powers[: len(data)], out=self._prefix_hashes[1:])
        np.cumsum(self._prefix_hashes, out=self._prefix_hashes)

    def hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair using hashes. A collision can only cause an overestimate."""
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        hashes = self._prefix_hashes
        left_scale = self._powers[right_starts]
        right_scale = self._powers[left_starts]
        offset = hashes[left_starts] * left_scale - hashes[right_starts] * right_scale
        low = np.zeros(len(left), np.int64)
        high = np.minimum(self._lengths[left], self._lengths[right])
        for _ in range(self._longest.bit_length()):
            mid = (low + high + 1) >> 1
            equal = (
                hashes[left_starts + mid] * left_scale
                - hashes[right_starts + mid] * right_scale
                == offset
            )
            low = np.where(equal, mid, low)
            high = np.where(equal, high, mid - 1)
        return low

    def exact_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact LCP length of each suffix pair by comparing bytes."""
        windows = sliding_window_view(self._data, self._longest + 1)
        lcp = np.minimum(self._lengths[left], self._lengths[right])
        for chunk in slice_by_size(
            np.full(len(left), self._longest + 1), COMPARED_BYTES
        ):
            mismatches = (
                windows[self._starts[left[chunk]]]
                != windows[self._starts[right[chunk]]]
            )
            mismatches[:, -1] = True
            lcp[chunk] = np.minimum(lcp[chunk], mismatches.argmax(axis=1))
        return lcp

    def sort(self, is_bucket_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort each bucket of consecutive suffixes. Return the suffix array and each entry's LCP with its predecessor.

        The LCP is -1 for the first entry of a bucket. Falls back to byte comparison if the hash-based order is wrong.
        """
        non_first = np.flatnonzero(~is_bucket_start)
        lcp = np.full(len(is_bucket_start), -1)
        for lcp_fn in (self.hashed_extension, self.exact_extension):
            order = self._mergesort(is_bucket_start, lcp_fn)
            if order is not None:
                lcp[non_first] = self.exact_extension(
                    order[non_first - 1], order[non_first]
                )
                if self._precedes(
                    order[non_first - 1], order[non_first], lcp[non_first]
                ).all():
                    break
        return order, lcp

    def _precedes(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return whether `left` sorts before `right`. A proper prefix sorts first; equal suffixes keep their order."""
        left_byte, right_byte = (
            np.where(
                lcp < self._lengths[side],
                self._data[self._starts[side] + lcp].astype(np.int16),
                -1,
            )
            for side in (left, right)
        )
        return (left_byte < right_byte) | ((left_byte == right_byte) & (left < right))

    def _mergesort(
        self, is_bucket_start: np.ndarray, lcp_fn: Extension
    ) -> np.ndarray | None:
        """Merge all pairs of sorted runs at once, using binary search to rank each suffix in the other run.

        Returns None if inconsistent comparisons assign two suffixes to the same position.
        """
        order = np.arange(len(is_bucket_start))
        bounds = np.append(np.flatnonzero(is_bucket_start), len(order))
        bucket_starts = np.repeat(bounds[:-1], np.diff(bounds))
        bucket_sizes = np.repeat(np.diff(bounds), np.diff(bounds))
        width = 1
        while len(positions := np.flatnonzero(bucket_sizes > width)):
            start = bucket_starts[positions]
            size = bucket_sizes[positions]
            run, run_offset = np.divmod(positions - start, width)
            other_run_start = start + np.minimum((run ^ 1) * width, size)
            low = other_run_start.copy()
            high = np.minimum(other_run_start + width, start + size)
            while len(active := np.flatnonzero(low < high)):
                mid = (low[active] + high[active]) >> 1
                pivot = order[mid]
                current = order[positions[active]]
                is_after = self._precedes(pivot, current, lcp_fn(pivot, current))
                low[active[is_after]] = mid[is_after] + 1
                high[active[~is_after]] = mid[~is_after]
            merged_positions = (
                start + (run & ~1) * width + run_offset + low - other_run_start
            )
            if np.bincount(merged_positions).max() > 1:
                return None
            order[merged_positions] = order[positions]
            width *= 2
        return order


def find_repeat_extents(
    forward: Suffixes, backward: Suffixes, is_bucket_start: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's maximum backward and forward extent over matches of at least `min_length` in its bucket.

    `forward` and `backward` read from the anchors in each direction. Both extents are 0 if there is no such match.
    """
    order, lcp = forward.sort(is_bucket_start)
    backward_rank = np.argsort(backward.sort(is_bucket_start)[0])
    backward_extents, forward_extents = np.zeros((2, len(order)), np.int64)
    for left, right, forward_lcp in _candidate_pairs(order, lcp, backward_rank):
        is_candidate = (
            backward.hashed_extension(left, right) + forward_lcp >= min_length
        )
        left = left[is_candidate]
        right = right[is_candidate]
        forward_lcp = forward_lcp[is_candidate]
        backward_lcp = backward.exact_extension(left, right)
        is_match = backward_lcp + forward_lcp >= min_length
        for anchors in (left[is_match], right[is_match]):
            np.maximum.at(backward_extents, anchors, backward_lcp[is_match])
            np.maximum.at(forward_extents, anchors, forward_lcp[is_match])
    return backward_extents, forward_extents


def _candidate_pairs(
    order: np.ndarray, lcp: np.ndarray, backward_rank: np.ndarray
) -> Iterator[tuple]:
    """Yield anchor pairs with a lower bound on their forward LCP. The pairs include all the longest matches.

    Suffixes with a common prefix of a given length form an LCP interval of the suffix array. Within it, an anchor's
    longest backward match is with a neighbour in the backward sort order. Intervals are traversed top-down.
    """
    while True:
        has_neighbour = (lcp >= 0) | np.append(lcp[1:] >= 0, False)
        order = order[has_neighbour]
        lcp = lcp[has_neighbour]
        if not len(order):
            return
        is_start = lcp < 0
        interval_ids = np.cumsum(is_start) - 1
        depth = np.minimum.reduceat(
            np.where(is_start, lcp.max(), lcp), np.flatnonzero(is_start)
        )[interval_ids]
        backward_order = order[np.lexsort((backward_rank[order], interval_ids))]
        non_first = np.flatnonzero(~run_start_mask(interval_ids))
        yield backward_order[non_first - 1], backward_order[non_first], depth[non_first]
        lcp = np.where(lcp == depth, -1, lcp)


@cache
def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)
