"""Utilities for merging half-open spans and removing them from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickweir.llm.arrays import RaggedArray, find_overlaps_by_group
from clickweir.llm.documents import KEY_COLUMNS

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join documents to their `spans` and drop the join keys."""
    return texts.join(spans, KEY_COLUMNS, "left").drop(*KEY_COLUMNS)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the row index of each list element, and the flattened elements."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()


def merge_spans(span_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's spans into maximal intervals and return their row indices, starts and ends."""
    row_indices, spans = flatten_lists(span_lists)
    return find_overlaps_by_group(
        row_indices, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )


def build_span_lists(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.ListArray:
    offsets = pa.array(np.searchsorted(row_indices, np.arange(n_rows + 1)), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )


def remove_byte_ranges(
    texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges, given as offsets into the concatenated texts. Ranges must be sorted and not cross texts."""
    bounds = np.concatenate(
        ([0], np.column_stack((starts, ends)).ravel(), [len(texts.values)])
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    removed_sizes = np.bincount(
        texts.owners_at(starts), ends - starts, len(texts.sizes)
    ).astype(np.int64)
    return RaggedArray.of_sizes(
        texts.values[keep_mask], texts.sizes - removed_sizes
    ).to_binary()
