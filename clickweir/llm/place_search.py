"""Exact Jaccard similarity search over windows of `width` consecutive tokens in text excerpts.

A matching source must contain a probe window's first and last tokens and can lack only a few of the others. Candidates
therefore come from the posting list of the rarer endpoint token, or from those of the rarest tokens (prefix filtering)
if that yields fewer. A probe's search stops once it finds a match.
Source windows are deduplicated by token set, keeping the earliest.
"""

import numpy as np

from clickweir.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_32_MASK,
    RaggedArray,
    run_start_mask,
    mix64,
    find_overlaps,
    slice_by_size,
    concat_ranges,
)

VERIFIED_TOKENS = 1 << 17


class ExcerptSearch:
    """Match probe excerpts against source excerpts. `excerpts` must be sorted by `groups`, then by `ids`."""

    def __init__(
        self,
        excerpts: RaggedArray,
        groups: np.ndarray,
        ids: np.ndarray,
        is_source: np.ndarray,
        width: int,
        threshold: float,
    ):
        rows = excerpts.owners()
        token_ids = np.unique(
            excerpts.values + mix64(groups.astype(np.uint64))[rows], return_inverse=True
        )[1]
        self._names = token_ids
        self._offsets = excerpts.offsets
        self._width = width
        self._threshold = threshold
        self._occurrences = np.sort(token_ids << 32 | np.arange(len(token_ids)))
        self._positions = self._occurrences & LOW_32_MASK
        self._sizes, set_hashes = _sets(self._occurrences, width)

        starts = excerpts.window_starts(width)
        source_starts = starts[is_source[rows[starts]]]
        self._places = starts[~is_source[rows[starts]]]
        self._sources = np.sort(
            source_starts[np.unique(set_hashes[source_starts], return_index=True)[1]]
        )
        min_sizes = np.full(groups.max() + 1, width)
        np.minimum.at(
            min_sizes, groups[rows[self._sources]], self._sizes[self._sources]
        )
        self._least_sizes = min_sizes[groups[rows]]

        # Probes with the same token set, endpoints and id have the same result, so they share a deduplication key.
        ends = (
            token_ids[self._places] << 32 | token_ids[self._places + width - 1]
        ).view(np.uint64)
        self._questions = mix64(set_hashes[self._places] + ends) + ids[
            rows[self._places]
        ].view(np.uint64)

        # Build an inverted index and find each token's range of postings from sources with a smaller id.
        range_starts, ends = find_overlaps(self._sources, self._sources + width)
        source_positions = concat_ranges(range_starts, ends - range_starts)
        postings = np.sort(token_ids[source_positions] << 32 | rows[source_positions])
        postings = postings[run_start_mask(postings)]
        row_limits = np.maximum.accumulate(
            np.where(run_start_mask(groups, ids), np.arange(len(ids)), 0)
        )
        self._holders = postings & LOW_32_MASK
        self._firsts = np.searchsorted(postings, token_ids << 32)
        self._counts = (
            np.searchsorted(postings, token_ids << 32 | row_limits[rows]) - self._firsts
        )

    def repeats(self) -> np.ndarray:
        """Return the start positions of probe windows that are near-duplicates of an earlier source in their group."""
        _, unique_indices, inverse_indices = np.unique(
            self._questions, return_index=True, return_inverse=True
        )
        unique_starts = np.sort(self._places[unique_indices])
        is_duplicate = np.zeros(len(self._names), bool)
        for probe_chunk in slice_by_size(
            np.full(len(unique_starts), self._width), VERIFIED_TOKENS
        ):
            starts, keys = self._keys(unique_starts[probe_chunk])
            num_checked = 0
            while (
                is_pending := ~is_duplicate[starts] & (self._counts[keys] > num_checked)
            ).any():
                starts = starts[is_pending]
                keys = keys[is_pending]
                counts = np.minimum(self._counts[keys] - num_checked, num_checked + 1)
                for chunk in slice_by_size(counts * self._width, VERIFIED_TOKENS):
                    source_rows = self._holders[
                        concat_ranges(
                            self._firsts[keys[chunk]] + num_checked, counts[chunk]
                        )
                    ]
                    is_duplicate[
                        self._confirmed(
                            np.repeat(starts[chunk], counts[chunk]), source_rows
                        )
                    ] = True
                num_checked = 2 * num_checked + 1
        return self._places[is_duplicate[self._places[unique_indices]][inverse_indices]]

    def _keys(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return paired probe starts and lookup token positions. Any match must contain one of its probe's lookup tokens."""
        sizes = self._sizes[starts]
        min_sizes = np.maximum(self._least_sizes[starts], self._threshold * sizes)
        max_missing = np.floor(
            (sizes - self._threshold * min_sizes) / (1 + self._threshold) + 1e-9
        )
        positions = starts[:, None] + np.arange(self._width)
        frequency_keys = self._counts[positions] << 32 | self._names[positions]
        endpoint_key = np.minimum(frequency_keys[:, :1], frequency_keys[:, -1:])
        order = frequency_keys.argsort(axis=1)
        frequency_keys = np.take_along_axis(frequency_keys, order, axis=1)
        is_first = np.diff(frequency_keys, axis=1, prepend=-1) > 0
        in_prefix = is_first & (is_first.cumsum(axis=1) <= max_missing[:, None] + 1)
        use_prefix = ((frequency_keys >> 32) * in_prefix).sum(
            axis=1, keepdims=True
        ) < endpoint_key >> 32
        rows, columns = np.nonzero(
            np.where(use_prefix, in_prefix, is_first & (frequency_keys == endpoint_key))
        )
        return starts[rows], starts[rows] + order[rows, columns]

    def _confirmed(self, starts: np.ndarray, source_rows: np.ndarray) -> np.ndarray:
        """Return the starts of probes whose paired source has a similar window containing both their endpoint tokens."""
        token_ids, offsets = self._names, self._offsets
        lower_bounds = offsets[source_rows]
        upper_bounds = offsets[source_rows + 1] - self._width
        for endpoint in (token_ids[starts], token_ids[starts + self._width - 1]):
            low, high = (
                np.searchsorted(
                    self._occurrences, endpoint << 32 | offsets[source_rows + step]
                )
                for step in (0, 1)
            )
            lower_bounds = np.maximum(
                lower_bounds, self._positions.take(low, mode="clip") - self._width + 1
            )
            upper_bounds = np.where(
                low < high, np.minimum(upper_bounds, self._positions[high - 1]), -1
            )
        lower_bounds = np.searchsorted(self._sources, lower_bounds)
        counts = np.maximum(
            np.searchsorted(self._sources, upper_bounds, side="right") - lower_bounds, 0
        )
        pairs = np.stack(
            (
                np.repeat(starts, counts),
                self._sources[concat_ranges(lower_bounds, counts)],
            )
        )
        sizes = self._sizes[pairs]
        pairs = pairs[
            :, sizes.min(axis=0) >= self._threshold * sizes.max(axis=0) - 1e-9
        ]
        probes, sources = token_ids[pairs[..., None] + np.arange(self._width)]
        union_sizes = (
            np.count_nonzero(np.diff(np.sort(np.hstack((probes, sources)))), axis=1) + 1
        )
        is_similar = (
            self._sizes[pairs].sum(axis=0) - union_sizes
            >= self._threshold * union_sizes - 1e-9
        )
        return pairs[
            0,
            is_similar
            & (sources == probes[:, :1]).any(axis=1)
            & (sources == probes[:, -1:]).any(axis=1),
        ]


def _sets(occurrences: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the size and hash of each window's token set.

    To avoid double counting, a token only contributes to windows that start after its previous occurrence.
    """
    token_ids = occurrences >> 32
    positions = occurrences & LOW_32_MASK
    first_starts = (
        np.maximum(
            np.where(run_start_mask(token_ids), -1, np.roll(positions, 1)),
            positions - width,
        )
        + 1
    )

    def sum_per_window(weights: np.ndarray) -> np.ndarray:
        deltas = np.zeros(len(positions) + 1, weights.dtype)
        np.add.at(deltas, first_starts, weights)
        deltas[positions + 1] -= weights
        return np.cumsum(deltas)

    return sum_per_window(np.ones_like(positions)), sum_per_window(
        mix64(token_ids.view(np.uint64) + GOLDEN_GAMMA)
    )
