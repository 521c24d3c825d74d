"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

A containment threshold can be converted to a Jaccard threshold only when set sizes fall in a narrow range (Zhu et
al., "LSH Ensemble", 2016). Items are therefore partitioned by size, in powers of two, and each partition searches
overlapping document windows just large enough to hold any of its items. Each item's signature has as many
min-hashes as its own threshold requires. A min-hash collision with a window produces a candidate pair, which is
verified by computing the exact fraction of the item's shingles found in the whole document.

A bounded-size Bloom filter of the items' min-hashes avoids computing signatures for windows that cannot collide.
The items themselves are joined rather than broadcast, so there is no limit on their number.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import (
    RaggedArray,
    run_start_mask,
    mix64,
    odd_multipliers,
    concat_ranges,
)
from clickweir.llm.documents import KEY_COLUMNS, key_columns, keyed_rows
from clickweir.llm.spans import flatten_lists
from clickweir.llm.tasks import Workspace, map_batches, materialize
from clickweir.llm.words import BY_SPACE_AND_PUNCTUATION, SHINGLE_WORDS, hash_shingles

# Window length in steps. Items in the window's size partition are at most WINDOW_STEPS - 1 steps long.
WINDOW_STEPS = 5
FILTER_BITS_PER_ENTRY = 256
MAX_FILTER_BITS = 1 << 28
FILTER_PAGE_BITS = 1 << 16

_ITEM = pa.schema(
    {
        "item": pa.int64(),
        "step": pa.int64(),
        "shingles": pa.binary(),
        "signature": pa.list_(pa.int64()),
        "least_shingles": pa.list_(pa.int64()),
    }
)
_PROBE = pa.schema({"id": pa.int64(), "version": pa.int64(), "min_hash": pa.int64()})
_MATCH = pa.schema(
    {
        "id": pa.int64(),
        "version": pa.int64(),
        "item": pa.int64(),
        "containment": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Rule that flags a document as contaminated if it has at least a `containment` fraction of an item's shingles.

    Matching ignores Unicode case and ASCII punctuation. For an item that appears contiguously, the false negative
    probability is at most `miss_rate`. An item shorter than one shingle only matches a document that consists of
    that item alone. Null items and items without words never match.
    """

    containment: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (0 < self.containment <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(f"Inconsistent rule: {self}")

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return the case-normalized shingle hashes of each text.

        Lowercasing alone would not match uppercased copies, in which a sharp s becomes SS and a dotless i becomes I.
        """
        casefolded = pa.array(
            [text and text.upper().casefold() for text in texts.to_pylist()],
            pa.large_string(),
        )
        return hash_shingles(casefolded, self.shingle_words, BY_SPACE_AND_PUNCTUATION)

    def hashes_for(self, item_size: int, window_size: int) -> int:
        overlap = self.containment * item_size
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-overlap / (item_size + window_size - overlap))
        )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matched `item_ids` and maximum `containment`.

    `benchmark` must have `item_id` and `text`. Items are deduplicated by text, keeping the smallest ID. Null or empty
    documents are uncontaminated, with no items and a containment of 0, as are all documents if the benchmark is empty.
    Duplicate rows are preserved, IDs may be null, and other columns are ignored.
    """
    df = documents.select("doc_id", *key_columns()).join(
        _match_benchmark_items(documents, benchmark, rule), KEY_COLUMNS, "left"
    )
    return df.select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def remove_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving all input columns."""
    return (
        keyed_rows(documents)
        .join(
            _match_benchmark_items(documents, benchmark, rule), KEY_COLUMNS, "left_anti"
        )
        .select("row.*")
    )


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    texts_df = documents.select(*key_columns(), F.col("text").cast("string"))
    with Workspace(documents.sparkSession) as workspace:
        deduped_df = benchmark.groupBy(F.col("text").cast("string").alias("text")).agg(
            F.min("item_id").alias("item_id")
        )
        keyed_df = workspace.save(deduped_df.withColumn("item", F.xxhash64("text")))
        items_df = workspace.save(
            map_batches(
                keyed_df, partial(_compute_item_signatures, rule=rule), _ITEM
            ).where("size(signature) > 0")
        )
        partition_stats = (
            items_df.groupBy("step")
            .agg(F.max(F.size("signature")), F.sum(F.size("least_shingles")))
            .collect()
        )
        bloom = documents.sparkSession.sparkContext.broadcast(
            _bloom_filter(items_df, sum(row[2] for row in partition_stats))
        )
        n_hashes_by_step = {step: n_hashes for step, n_hashes, _ in partition_stats}

        probes_df = map_batches(
            texts_df,
            lambda batch: _compute_window_signatures(
                batch, bloom.value, n_hashes_by_step, rule
            ),
            _PROBE,
        )
        collisions_df = probes_df.join(
            items_df.select("item", F.explode("signature").alias("min_hash")),
            "min_hash",
        )
        candidates_df = (
            collisions_df.select(*KEY_COLUMNS, "item")
            .distinct()
            .join(items_df, "item")
            .groupBy(*KEY_COLUMNS)
        )
        candidates_df = workspace.save(
            candidates_df.agg(
                F.collect_list(F.struct("item", "shingles")).alias("items")
            )
        )
        matches_df = map_batches(
            texts_df.join(candidates_df, KEY_COLUMNS),
            partial(_compute_containments, rule=rule),
            _MATCH,
        )
        grouped_leaks = (
            matches_df.where(F.col("containment") >= rule.containment)
            .join(keyed_df.drop("text"), "item")
            .groupBy(*KEY_COLUMNS)
        )
        item_ids = F.sort_array(F.collect_set("item_id"))
        return materialize(
            grouped_leaks.agg(
                item_ids.alias("item_ids"), F.max("containment").alias("containment")
            )
        )


def _salt_min_hashes(min_hashes: np.ndarray, step: int) -> np.ndarray:
    """Salt min-hashes with `step` so that join keys differ between size partitions."""
    return mix64(min_hashes + np.uint64(step)).view(np.int64)


def _compute_item_signatures(batch: pa.RecordBatch, rule: LeakRule) -> list:
    shingles = rule.shingles(batch["text"])
    shingle_sets = shingles.distinct()
    steps = [
        1 << (max(size - 1, 0) // (WINDOW_STEPS - 1)).bit_length()
        for size in shingles.sizes.tolist()
    ]
    signatures, min_shingles_by_item = [], []
    for shingle_set, step in zip(shingle_sets.rows(), steps):
        multipliers = odd_multipliers(
            rule.hashes_for(len(shingle_set), WINDOW_STEPS * step)
            if len(shingle_set)
            else 0
        )
        min_shingles = shingle_set[
            [(shingle_set * multiplier).argmin() for multiplier in multipliers]
        ]
        signatures.append(_salt_min_hashes(min_shingles * multipliers, step))
        min_shingles_by_item.append(np.unique(min_shingles).view(np.int64))
    return [
        batch["item"],
        steps,
        shingle_sets.to_binary(),
        signatures,
        min_shingles_by_item,
    ]


def _bloom_filter(items_df: DataFrame, n_entries: int) -> np.ndarray:
    """Build a Bloom filter of the shingles that produce the items' min-hashes.

    Each 32-bit half of a shingle hash sets one bit. The bits are packed into pages and collected to the driver.
    """
    n_bits = min(
        1 << max(n_entries * FILTER_BITS_PER_ENTRY, FILTER_PAGE_BITS - 1).bit_length(),
        MAX_FILTER_BITS,
    )
    shingles_df = items_df.select(F.explode("least_shingles").alias("shingle"))
    halves_df = shingles_df.select(
        F.explode(F.array("shingle", F.shiftrightunsigned("shingle", 32))).alias("half")
    )
    bits_df = halves_df.select(
        F.col("half").bitwiseAND(n_bits - 1).alias("bit")
    ).distinct()

    def pack_page(key: tuple, table: pa.Table) -> pa.Table:
        page_bits = np.bincount(
            table["bit"].to_numpy() % FILTER_PAGE_BITS, minlength=FILTER_PAGE_BITS
        )
        return pa.table(
            {
                "page": [key[0].as_py()],
                "bits": [np.packbits(page_bits, bitorder="little").tobytes()],
            }
        )

    pages = np.zeros((n_bits // FILTER_PAGE_BITS, FILTER_PAGE_BITS // 8), np.uint8)
    bits_by_page = bits_df.withColumn(
        "page", F.expr(f"bit div {FILTER_PAGE_BITS}")
    ).groupBy("page")
    for page_index, page_bytes in bits_by_page.applyInArrow(
        pack_page, "page bigint, bits binary"
    ).collect():
        pages[page_index] = np.frombuffer(page_bytes, np.uint8)
    return pages.ravel()


def _probe_bloom_filter(bloom: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return the positions of the shingles that may be in the Bloom filter."""

    def is_bit_set(hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes & 8 * len(bloom) - 1).view(np.int64)
        return (bloom[bit_indices >> 3] >> (bit_indices.astype(np.uint8) & 7) & 1).view(
            bool
        )

    positions = np.flatnonzero(is_bit_set(shingles))
    return positions[is_bit_set(shingles[positions] >> 32)]


def _compute_window_signatures(
    batch: pa.RecordBatch,
    bloom: np.ndarray,
    n_hashes_by_step: dict[int, int],
    rule: LeakRule,
) -> list:
    """Compute each document's distinct window min-hashes, keeping those whose shingle passes the Bloom filter."""
    shingles = rule.shingles(batch["text"])
    hits = _probe_bloom_filter(bloom, shingles.values)
    is_hit = np.bincount(hits, minlength=len(shingles.values)) > 0
    doc_offsets = shingles.offsets[shingles.owners_at(hits)]
    probes = [np.zeros((0, 2), np.int64)]
    for step, n_hashes in n_hashes_by_step.items():
        last_windows = (hits - doc_offsets) // step
        n_windows = np.minimum(last_windows + 1, WINDOW_STEPS)
        starts = np.unique(
            np.repeat(doc_offsets, n_windows)
            + step * concat_ranges(last_windows + 1 - n_windows, n_windows)
        )
        row_indices = shingles.owners_at(starts)
        positions = np.minimum(
            starts[:, None] + np.arange(WINDOW_STEPS * step),
            shingles.offsets[row_indices + 1, None] - 1,
        )
        windows = shingles.values[positions]
        for multiplier in odd_multipliers(n_hashes if len(starts) else 0):
            min_positions = starts + (windows * multiplier).argmin(axis=1)
            mask = is_hit[min_positions] & run_start_mask(min_positions)
            probes.append(
                np.column_stack(
                    (
                        row_indices[mask],
                        _salt_min_hashes(
                            shingles.values[min_positions[mask]] * multiplier, step
                        ),
                    )
                )
            )
    row_indices, min_hashes = np.unique(np.concatenate(probes), axis=0).T
    return [*(batch[name].take(row_indices) for name in KEY_COLUMNS), min_hashes]


def _compute_containments(batch: pa.RecordBatch, rule: LeakRule) -> list:
    doc_shingles = list(rule.shingles(batch["text"]).distinct().rows())
    row_indices, items = flatten_lists(batch["items"])
    containments = [
        np.mean(
            doc_shingles[i].take(
                np.searchsorted(doc_shingles[i], item_shingles), mode="clip"
            )
            == item_shingles
        )
        for i, item_shingles in zip(
            row_indices, RaggedArray.of_bytes(items.field("shingles"), np.uint64).rows()
        )
    ]
    return [
        *(batch[name].take(row_indices) for name in KEY_COLUMNS),
        items.field("item"),
        containments,
    ]
