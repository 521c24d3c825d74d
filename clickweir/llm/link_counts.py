"""Count links within connected components of similar sets, without materializing a row per pair.

Each component is hash-partitioned into blocks of bounded size. A task compares one pair of blocks (a cell) at a time
and keeps only a sum per set. Most components fit in one block. In larger ones, a set is replicated only to blocks
that share one of its prefix shingles, so the cost of a long chain stays linear. In a dense cluster all block pairs
are compared: the cost is quadratic, but each comparison is a few bitwise operations and the cells are distributed
across all tasks.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.tasks import prepare_executors, materialize

# Per-set overhead and block capacity, in shingles. Together they limit a block to about 2,000 sets or 2 MB.
SET_ROOM = 128
BLOCK_ROOM = 1 << 18
# Enumerating one pair of sets that share a shingle costs about as much as testing its bit in this many pairs.
BITS_PER_PAIR = 512


def count_links(
    members_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `n_links` per `label` and `kind`: the number of other documents linked to each document of that kind.

    A row of `members_df` represents `weight` documents in component `label` with the same size and the same `n_shared`
    non-singleton shingles. `set_key` is the join key to `sets_df`, which provides `size`, `shared` and `prefix`.
    """

    def count_cell_links(cell_key: tuple, rows: pa.Table) -> pa.Table:
        return _count_links_in_cell(
            rows, cell_key[1].as_py(), cell_key[2].as_py(), threshold
        )

    prepare_executors(members_df.sparkSession)
    block_counts_df = members_df.groupBy("label").agg(
        F.ceil(F.sum(F.col("n_shared") + SET_ROOM) / BLOCK_ROOM).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("set_key"), F.coalesce("blocks", F.lit(1)))
    assigned_df = materialize(
        members_df.join(
            materialize(block_counts_df.where("blocks > 1")), "label", "left"
        ).withColumn("block", block_id)
    )

    candidates_df = assigned_df.join(
        _find_candidate_blocks(assigned_df.where("blocks > 1"), sets_df),
        "set_key",
        "left",
    )
    replicated_df = candidates_df.join(
        sets_df.select("set_key", "size", "shared"), "set_key"
    )
    replicated_df = replicated_df.withColumn(
        "other", F.explode(F.coalesce("others", F.array("block")))
    )
    block_pair = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    by_cell = replicated_df.select(
        "label", *block_pair, "kind", "block", "weight", "size", "shared"
    ).groupBy("label", "low", "high")
    counts_df = by_cell.applyInArrow(
        count_cell_links, "label binary, kind bigint, n_links bigint"
    )
    return counts_df.groupBy("label", "kind").agg(F.sum("n_links").alias("n_links"))


def _find_candidate_blocks(assigned_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Return `others` per `set_key`: the blocks in its component that pass the prefix filter, including its own."""
    prefixes_df = assigned_df.join(sets_df.select("set_key", "prefix"), "set_key")
    postings_df = prefixes_df.select(
        "set_key", "label", "block", F.explode("prefix").alias("shingle")
    )
    inverted_index_df = materialize(
        postings_df.groupBy("label", "shingle").agg(
            F.collect_set("block").alias("others")
        )
    )
    matches_by_set = postings_df.join(inverted_index_df, ["label", "shingle"]).groupBy(
        "set_key"
    )
    return matches_by_set.agg(
        F.array_distinct(F.flatten(F.collect_set("others"))).alias("others")
    )


def _count_links_in_cell(
    rows: pa.Table, low: int, high: int, threshold: Fraction
) -> pa.Table:
    blocks, sizes, weights = (
        rows[name].to_numpy() for name in ("block", "size", "weight")
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    shared = rows["shared"].combine_chunks()
    overlap = intersection_sizes(shared.take(left), shared.take(right))
    union_size = sizes[left, None] + sizes[right] - overlap
    is_linked = overlap * threshold.denominator >= union_size * threshold.numerator

    n_links = np.zeros(len(rows), np.int64)
    n_links[left] = is_linked @ weights[right]
    if low == high:
        n_links -= is_linked.diagonal()
    else:
        n_links[right] = weights[left] @ is_linked
    return pa.table({"label": rows["label"], "kind": rows["kind"], "n_links": n_links})


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each set in `left` and each set in `right`.

    Values shared by many pairs are compared using bitsets, 64 at a time. The rest are counted with an inverted index.
    """
    rows, columns = (side.value_parent_indices().to_numpy() for side in (left, right))
    values, value_ids = np.unique(
        np.append(left.flatten(), right.flatten()), return_inverse=True
    )
    left_ids = value_ids[: len(rows)]
    right_ids = value_ids[len(rows) :]
    left_counts, right_counts = (
        np.bincount(side, minlength=len(values)) for side in (left_ids, right_ids)
    )
    result = np.zeros((len(left), len(right)), np.int64)

    is_common = left_counts * right_counts * BITS_PER_PAIR > result.size
    for left_bits, right_bits in zip(
        _build_bitsets(rows, left_ids, is_common, len(left)),
        _build_bitsets(columns, right_ids, is_common, len(right)),
    ):
        result += np.bitwise_count(left_bits[:, None] & right_bits)

    postings = columns[np.argsort(right_ids)]
    end_offsets = np.cumsum(right_counts)[left_ids]
    remaining = np.where(is_common, 0, right_counts)[left_ids]
    while (has_remaining := remaining > 0).any():
        rows = rows[has_remaining]
        end_offsets = end_offsets[has_remaining]
        remaining = remaining[has_remaining]
        np.add.at(
            result.ravel(), rows * len(right) + postings[end_offsets - remaining], 1
        )
        remaining -= 1
    return result


def _build_bitsets(
    set_indices: np.ndarray, value_ids: np.ndarray, is_common: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return one column of 64-bit words per set, with a bit set for each common value it contains."""
    common_mask = is_common[value_ids]
    word_indices, bit_offsets = np.divmod(
        (np.cumsum(is_common) - 1)[value_ids[common_mask]], 64
    )
    bitsets = np.zeros((-(-is_common.sum() // 64), n_sets), np.uint64)
    np.add.at(
        bitsets.ravel(),
        word_indices * n_sets + set_indices[common_mask],
        np.uint64(1) << bit_offsets.astype(np.uint64),
    )
    return bitsets
