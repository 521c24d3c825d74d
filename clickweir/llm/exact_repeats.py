"""Exact substring deduplication: remove every long repeated substring in a corpus using a sparse suffix array.

Each minimum-length substring has an anchor (its minimizer): the position with the lowest content hash. Identical
substrings therefore have anchors at the same offset, and only suffixes at anchors need sorting. Suffixes are bucketed
by their leading bytes (the seed) and shuffled with their context, the text of all substrings that share the anchor.
Singleton buckets are dropped before any context is shuffled. The rest are sorted by `suffix_sort`.

Buckets too large for one task are split without losing matches: a match must extend the seed by at least half the
remaining length on one side or the other, so each suffix is reassigned to two buckets with longer seeds.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import (
    GOLDEN_GAMMA,
    HIGH_32_MASK,
    LOW_32_MASK,
    RaggedArray,
    run_start_mask,
    sliding_uint64,
    mix64,
    find_overlaps_by_group,
    sliding_minimum,
)
from clickweir.llm.census import FrequencyLookup, map_with_frequencies
from clickweir.llm.documents import KEY_COLUMNS, key_columns, text_or_empty
from clickweir.llm.spans import (
    SPANS_TYPE,
    remove_byte_ranges,
    merge_spans,
    build_span_lists,
    with_spans,
)
from clickweir.llm.suffix_sort import Suffixes, find_repeat_extents
from clickweir.llm.tasks import Workspace, map_batches, map_partitions, materialize

# Number of positions scanned at a time when selecting anchors, sized to fit in the CPU cache.
SCAN_BYTES = 1 << 15

_SPAN_FIELDS = {
    "id": pa.int64(),
    "version": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
}
_SUFFIX_SCHEMA = pa.schema(
    {**_SPAN_FIELDS, "seed": pa.int64(), "anchor": pa.int32(), "context": pa.binary()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": SPANS_TYPE,
        "kept": pa.binary(),
    }
)


def remove_exact_repeats(
    documents: DataFrame, min_bytes: int = 400, bucket_limit: int = 10_000
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once, counting overlapping occurrences.

    Returns each row's `doc_id`, `n_bytes`, maximal `removed` spans (`start`, `end`, as UTF-8 byte offsets) and `kept`
    bytes, which may end mid-character. All occurrences are removed, including the first. Null text is treated as
    empty, and duplicate rows count as repeats. IDs may be null or non-unique, and other columns are ignored.
    `bucket_limit` caps the number of suffixes a task sorts together and does not affect the result.
    """
    if min_bytes < 8 or bucket_limit < 2:
        raise ValueError(
            "Repeats must have at least 8 bytes, and a bucket must hold at least 2 suffixes."
        )
    seed_bytes = max(min_bytes // 32, 1) * 8
    size_kwargs = {"min_bytes": min_bytes, "seed_bytes": seed_bytes}
    with Workspace(documents.sparkSession) as workspace:
        suffixes_df = workspace.save(
            map_with_frequencies(
                documents,
                lambda block: _find_anchors(
                    RaggedArray.of_bytes(block["text"]), **size_kwargs
                )[0],
                partial(_extract_suffixes, **size_kwargs),
                _SUFFIX_SCHEMA,
                bytes_per_fingerprint=(min_bytes - seed_bytes + 2) / 2,
            )
        )
        span_dfs = _find_repeated_spans(
            workspace,
            suffixes_df.where(F.col("seed").isNotNull()),
            bucket_limit,
            **size_kwargs,
        )
        spans_df = reduce(
            DataFrame.union,
            span_dfs,
            suffixes_df.where(F.col("seed").isNull()).select(*_SPAN_FIELDS),
        )
        spans_df = materialize(
            spans_df.groupBy(*KEY_COLUMNS).agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            )
        )
    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), *key_columns(), text_or_empty().alias("text")
    )
    return map_batches(with_spans(texts_df, spans_df), _remove_spans, _RESULT_SCHEMA)


def _find_repeated_spans(
    workspace: Workspace,
    suffixes_df: DataFrame,
    bucket_limit: int,
    min_bytes: int,
    seed_bytes: int,
) -> Iterator[DataFrame]:
    def match_within_buckets(df: DataFrame) -> DataFrame:
        bucketed_df = df.repartition("seed").sortWithinPartitions("seed")
        return map_partitions(
            bucketed_df,
            partial(_find_matches, min_bytes=min_bytes),
            pa.schema(_SPAN_FIELDS),
        )

    while not (
        hot_seeds_df := workspace.save(
            suffixes_df.groupBy("seed").count().where(F.col("count") > bucket_limit)
        )
    ).isEmpty():
        yield match_within_buckets(suffixes_df.join(hot_seeds_df, "seed", "left_anti"))
        suffixes_df = suffixes_df.join(hot_seeds_df, "seed", "left_semi")
        deduped_df = suffixes_df.groupBy("anchor", "context").agg(
            F.min(F.struct(*_SPAN_FIELDS)).alias("place"), F.count("*")
        )
        deduped_df = workspace.save(
            deduped_df.toDF("anchor", "context", "place", "copies")
        )
        yield suffixes_df.join(
            deduped_df.where("copies > 1"), ["anchor", "context"], "left_semi"
        ).select(*_SPAN_FIELDS)
        if seed_bytes == min_bytes:
            return
        step = (min_bytes - seed_bytes + 1) // 2
        seed_bytes += step
        suffixes_df = _extend_seeds(deduped_df, step, seed_bytes, min_bytes)
    yield match_within_buckets(suffixes_df)


def _extend_seeds(
    suffixes_df: DataFrame, step: int, seed_bytes: int, min_bytes: int
) -> DataFrame:
    """Extend each seed by `step` bytes, once to the left and once to the right, and trim any unneeded context."""
    exploded_df = suffixes_df.withColumn(
        "anchor", F.explode(F.array(F.col("anchor") - step, "anchor"))
    )
    exploded_df = exploded_df.where(
        F.col("anchor").between(0, F.length("context") - seed_bytes)
    )
    context_start = F.greatest(F.col("anchor") + seed_bytes - min_bytes, F.lit(0))
    context_end = F.least(F.col("anchor") + min_bytes, F.length("context"))
    extended_df = exploded_df.select(
        "place.id",
        "place.version",
        (F.col("place.start") + context_start).alias("start"),
        (F.col("place.start") + context_end).alias("end"),
        F.xxhash64(F.substring("context", F.col("anchor") + 1, seed_bytes)).alias(
            "seed"
        ),
        (F.col("anchor") - context_start).alias("anchor"),
        F.substring("context", context_start + 1, context_end - context_start).alias(
            "context"
        ),
    )
    # Extending left then right can yield the same full-length substring as the reverse. Deduplicate to avoid self-matches.
    return extended_df.distinct() if seed_bytes == min_bytes else extended_df


def _find_anchors(
    texts: RaggedArray, min_bytes: int, seed_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the seed hash, position, context start and context end of every anchor."""
    chunks = sliding_uint64(texts.values)
    n_substrings = len(chunks) - min_bytes + 1
    window_size = min_bytes - seed_bytes + 1
    run_starts = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.uint64)]
    for scan_start in range(0, n_substrings, SCAN_BYTES):
        scan_end = min(scan_start + SCAN_BYTES, n_substrings) + window_size - 1
        ranks = chunks[scan_start:scan_end] * GOLDEN_GAMMA & HIGH_32_MASK | np.arange(
            scan_start, scan_end, dtype=np.uint64
        )
        minima = sliding_minimum(ranks, window_size)
        change_indices = np.flatnonzero(run_start_mask(minima))
        run_starts.append(scan_start + change_indices)
        minimizers.append(minima[change_indices] & LOW_32_MASK)
    run_starts = np.concatenate(run_starts)
    minimizers = np.concatenate(minimizers).view(np.int64)
    run_starts = run_starts[run_start_mask(minimizers)]
    minimizers = minimizers[run_start_mask(minimizers)]

    starts = np.union1d(run_starts, texts.offsets[:-1][texts.sizes >= min_bytes])
    next_starts = np.append(starts[1:], len(chunks))[: len(starts)]
    ends = np.minimum(
        next_starts + min_bytes - 1, texts.offsets[texts.owners_at(starts) + 1]
    )
    starts, ends = starts[ends - starts >= min_bytes], ends[ends - starts >= min_bytes]
    anchors = minimizers[np.searchsorted(run_starts, starts, side="right") - 1]
    seeds = np.zeros(len(anchors), np.uint64)
    for offset in range(0, seed_bytes, 8):
        seeds = mix64(seeds + GOLDEN_GAMMA ^ chunks[anchors + offset])
    return seeds, anchors, starts, ends


def _extract_suffixes(
    block: pa.Table, frequencies: FrequencyLookup, min_bytes: int, seed_bytes: int
) -> list:
    """Return suffixes with a repeated seed, plus null-seed rows for spans confirmed as duplicates within the block.

    Identical contexts are emitted once, so duplicate documents and periodic text do not inflate the shuffle.
    """
    texts = RaggedArray.of_bytes(block["text"])
    anchor_columns = _find_anchors(texts, min_bytes, seed_bytes)
    is_repeated = frequencies(anchor_columns[0]) > 1
    seeds, anchors, starts, ends = (column[is_repeated] for column in anchor_columns)
    anchors -= starts

    data, seen = texts.values.tobytes(), {}
    contexts = (
        (anchor, data[start:end])
        for anchor, start, end in zip(anchors.data, starts.data, ends.data)
    )
    first_indices = np.fromiter(
        (seen.setdefault(context, i) for i, context in enumerate(contexts)),
        np.int64,
        len(seeds),
    )
    unique_indices = np.fromiter(seen.values(), np.int64)
    is_duplicate = np.bincount(first_indices)[first_indices] > 1
    duplicate_rows = np.flatnonzero(
        (block["copies"].to_numpy() > 1) & (texts.sizes >= min_bytes)
    )
    dup_starts = np.append(starts[is_duplicate], texts.offsets[duplicate_rows])
    dup_ends = np.append(ends[is_duplicate], texts.offsets[duplicate_rows + 1])
    _, dup_starts, dup_ends = find_overlaps_by_group(
        texts.owners_at(dup_starts), dup_starts, dup_ends
    )

    starts, ends = np.append(starts[unique_indices], dup_starts), np.append(
        ends[unique_indices], dup_ends
    )
    rows = texts.owners_at(starts)
    suffix_columns = (
        seeds[unique_indices].view(np.int64).tolist(),
        anchors[unique_indices].tolist(),
        [context for _, context in seen],
    )
    span_columns = [
        *(block[name].take(rows) for name in KEY_COLUMNS),
        starts - texts.offsets[rows],
        ends - texts.offsets[rows],
    ]
    return span_columns + [
        column + [None] * len(dup_starts) for column in suffix_columns
    ]


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by seed so that no bucket is split across output tables."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_bucket_start = np.flatnonzero(
            run_start_mask(table["seed"].to_numpy())
        ).max(initial=0)
        if last_bucket_start:
            yield table.slice(0, last_bucket_start)
        pending = table.slice(last_bucket_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_matches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_bucket(batches):
        data, offsets = RaggedArray.of_bytes(table["context"])
        anchor_offsets = table["anchor"].to_numpy().astype(np.int64)
        anchors = offsets[:-1] + anchor_offsets
        forward = Suffixes(data, anchors, offsets[1:] - anchors)
        backward = Suffixes(data[::-1], len(data) - anchors, anchor_offsets)
        left_extents, right_extents = find_repeat_extents(
            forward, backward, run_start_mask(table["seed"].to_numpy()), min_bytes
        )
        doc_positions = table["start"].to_numpy() + anchor_offsets
        columns = (
            *(table[name].to_numpy() for name in KEY_COLUMNS),
            doc_positions - left_extents,
            doc_positions + right_extents,
        )
        yield pa.record_batch(
            [column[right_extents > 0] for column in columns],
            schema=pa.schema(_SPAN_FIELDS),
        )


def _remove_spans(batch: pa.RecordBatch) -> list:
    texts = RaggedArray.of_bytes(batch["text"])
    rows, starts, ends = merge_spans(batch["spans"])
    remaining_bytes = remove_byte_ranges(
        texts, texts.offsets[rows] + starts, texts.offsets[rows] + ends
    )
    return [
        batch["doc_id"],
        texts.sizes,
        build_span_lists(rows, starts, ends, len(batch)),
        remaining_bytes,
    ]
