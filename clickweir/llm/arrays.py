"""Vectorized NumPy utilities for batches of variable-length rows."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
LOW_32_MASK = 0xFFFFFFFF
HIGH_32_MASK = np.uint64(LOW_32_MASK << 32)


class RaggedArray(NamedTuple):
    """Variable-length rows stored in a flat array. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> Self:
        """Return a view of a string or binary column, treating nulls as empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def rows(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def where(self, mask: np.ndarray) -> Self:
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> Self:
        """Return a new ragged array whose rows are the given slices of `values`."""
        return RaggedArray.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def distinct(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_rows.rows():
            row.sort()
        is_run_start = run_start_mask(sorted_rows.values)
        is_run_start[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_run_start)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of `width` values that fits within a row."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.sizes - width + 1, 0))

    def to_lists(self) -> pa.Array:
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.tobytes()),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudo-random odd multipliers, each of which permutes the order of well-mixed hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each window of `width` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def sliding_sum(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.insert(np.cumsum(values), 0, 0)
    return prefix_sums[starts + width] - prefix_sums[starts]


def find_overlaps(
    starts: np.ndarray, ends: np.ndarray, min_depth: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges covered by at least `min_depth` of the half-open intervals, in sorted order."""
    starts = np.sort(starts)[min_depth - 1 :]
    ends = np.sort(ends)[: len(starts)]
    starts, ends = starts[starts < ends], ends[starts < ends]
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def find_overlaps_by_group(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_depth: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply `find_overlaps` within each group and return the group id, start and end of every range."""
    group_offsets = group_ids.astype(np.int64) << 32
    starts, ends = find_overlaps(
        group_offsets + starts, group_offsets + ends, min_depth
    )
    return starts >> 32, starts & LOW_32_MASK, ends & LOW_32_MASK


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds `limit` by at most one item."""
    bounds = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // limit)
    ).tolist()
    return (slice(start, end) for start, end in zip(bounds, [*bounds[1:], len(sizes)]))
