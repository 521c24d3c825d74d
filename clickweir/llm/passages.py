"""Remove passages that are near-duplicates of text in an earlier document, using MinHash compact windows.

1. Use shingle document frequencies to select text segments (`stretch`) with enough shingles shared across documents.
2. For each of several hash functions, `compact_windows` groups a segment's subsequences by their MinHash.
3. Join each window to the earliest window with the same signature, which resolves most duplicates in linear time.
4. Run an interval join to find positions where enough hash functions match the same earlier segment.
5. Verify those candidates by exact Jaccard similarity.
6. The earliest occurrence of a signature may be a variant, an excerpt or a fragment that isn't similar enough, so
   search each unresolved candidate against all distinct earlier windows that share its signatures.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clickweir.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    run_start_mask,
    mix64,
    odd_multipliers,
    find_overlaps,
    find_overlaps_by_group,
    slice_by_size,
    concat_ranges,
    sliding_sum,
)
from clickweir.llm.census import FrequencyLookup, map_with_frequencies
from clickweir.llm.compact_windows import compact_windows, similar_windows
from clickweir.llm.documents import KEY_COLUMNS, keyed_rows
from clickweir.llm.place_search import VERIFIED_TOKENS, ExcerptSearch
from clickweir.llm.spans import (
    SPANS_TYPE,
    remove_byte_ranges,
    flatten_lists,
    merge_spans,
    build_span_lists,
    with_spans,
)
from clickweir.llm.tasks import Workspace, map_batches, map_partitions, materialize
from clickweir.llm.words import (
    SHINGLE_WORDS,
    normalize_texts,
    hash_shingles,
    word_bounds,
)

# Periodic text has a window at every word, so long segments are joined in chunks of this many start positions.
SEGMENT_STARTS = 1 << 13
# Each signature's probes and sources are hashed into buckets of about this size. Each bucket pair forms a grid cell.
CELL_WINDOWS = 1 << 12


def _int64_fields(*names: str) -> dict:
    return dict.fromkeys(names, pa.int64())


_SEGMENT_SCHEMA = pa.schema(
    {**_int64_fields("id", "version", "stretch", "start"), "tokens": pa.binary()}
)
_WINDOW_SCHEMA = pa.schema(
    {
        **_int64_fields("signature", "id", "stretch"),
        **dict.fromkeys(("centre", "first", "end"), pa.int32()),
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    {
        **_int64_fields(
            "id", "stretch", "source_id", "source_stretch", "source_start", "source_end"
        ),
        "places": pa.list_(pa.struct(_int64_fields("first", "end", "shift"))),
    }
)
_SPAN_SCHEMA = pa.schema(_int64_fields("id", "version", "start", "end"))
_VERIFICATION_SCHEMA = _SPAN_SCHEMA.append(pa.field("tokens", pa.binary()))
_POSTING_SCHEMA = pa.schema(
    _int64_fields("signature", "content", "id", "stretch", "first", "size")
)
_EXCERPT_SCHEMA = pa.schema(
    {**_int64_fields("signature", "id", "version", "start"), "tokens": pa.binary()}
)
_REMOVAL_RESULT_TYPE = pa.struct({"text": pa.string(), "passages": SPANS_TYPE})


@dataclass(frozen=True)
class PassageRule:
    """Criteria for treating `min_words` consecutive words as a near-duplicate passage.

    A passage is a duplicate if a document with a smaller id has an equally long passage that contains its first and
    last shingles and has a shingle Jaccard similarity of at least `similarity`. Candidates are verified when at least
    `votes` of the `hashes` MinHash values match. The defaults give 99% recall at the threshold and allow one word in
    50 to differ.
    """

    min_words: int = 50
    similarity: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    hashes: int = 8
    votes: int = 4

    def __post_init__(self):
        if not (
            self.min_words > self.shingle_words
            and 0 < self.similarity <= 1
            and 0 < self.votes <= self.hashes
        ):
            raise ValueError(f"Inconsistent rule: {self}")

    @property
    def width(self) -> int:
        """The number of shingles in `min_words` words."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return each row's `doc_id`, duplicate `passages` (`start` and `end` word offsets) and deduplicated `text`.

    A passage is retained in the document with the smallest id; null ids sort last. Duplicates within one text or
    between rows with the same id are not removed. Null, empty and short texts are unchanged.
    Matching normalizes ASCII case and whitespace. Other columns are ignored.
    """
    return _with_removal_results(documents, rule).select(
        "row.doc_id", "cut.passages", "cut.text"
    )


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Replace `text` with the deduplicated text from `find_repeated_passages`, preserving all columns.

    Documents that lose all their words are dropped. If present, `n_chars` is recomputed for modified texts.
    """
    has_removals = F.size("cut.passages") > 0
    updated_row = F.col("row").withField("text", F.col("cut.text"))
    if "n_chars" in documents.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("cut.text").cast(documents.schema["n_chars"].dataType)
        )
    remaining = _with_removal_results(documents, rule).where(
        ~has_removals | F.col("cut.text").rlike(r"\S")
    )
    return remaining.select(
        F.when(has_removals, updated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def _with_removal_results(documents: DataFrame, rule: PassageRule) -> DataFrame:
    with Workspace(documents.sparkSession) as workspace:
        segments = workspace.save(
            map_with_frequencies(
                documents,
                lambda block: hash_shingles(block["text"], rule.shingle_words)
                .distinct()
                .values,
                partial(_extract_segments, rule=rule),
                _SEGMENT_SCHEMA,
                bytes_per_fingerprint=6,
            )
        )
        results = workspace.save(
            _verify_candidates(
                workspace.save(_find_candidates(workspace, segments, rule)),
                segments,
                rule,
            )
        )
        fallback_spans = _search_unverified_spans(
            workspace, results.where(F.col("tokens").isNotNull()), segments, rule
        )
        spans = (
            results.where(F.col("tokens").isNull()).drop("tokens").union(fallback_spans)
        )
        spans = materialize(
            spans.groupBy(*KEY_COLUMNS).agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            )
        )
    # Mark the UDF nondeterministic so that Spark doesn't evaluate it again when filtering on its result.
    remove_spans_udf = F.arrow_udf(
        _remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE)
    ).asNondeterministic()
    return with_spans(keyed_rows(documents), spans).select(
        "row", remove_spans_udf("row.text", "spans").alias("cut")
    )


def _find_candidates(
    workspace: Workspace, segments: DataFrame, rule: PassageRule
) -> DataFrame:
    windows = map_partitions(
        segments, partial(_generate_windows, rule=rule), _WINDOW_SCHEMA
    )
    window = F.struct("id", "stretch", "centre", "first", "end")
    earliest = windows.groupBy("signature").agg(
        F.min(window).alias("source"), F.count("*").alias("windows")
    )
    window_pairs = windows.join(
        workspace.save(earliest.where("windows > 1").drop("windows")), "signature"
    )
    shift = F.col("source.centre") - F.col("centre")
    match = F.struct(
        "first",
        "end",
        F.col("source.id").alias("source_id"),
        F.col("source.stretch").alias("source_stretch"),
        shift.alias("shift"),
        F.greatest("first", F.col("source.first") - shift).alias("joint_first"),
        F.least("end", F.col("source.end") - shift).alias("joint_end"),
    )
    chunk_index = F.expr(
        f"explode(sequence(first div {SEGMENT_STARTS}, (end - 1) div {SEGMENT_STARTS})) AS segment"
    )
    matches = window_pairs.where(window != F.col("source")).select(
        "id", "stretch", chunk_index, match.alias("match")
    )
    by_chunk = matches.repartition("id", "stretch", "segment").groupBy(
        "id", "stretch", "segment"
    )
    matches = by_chunk.agg(F.collect_list("match").alias("matches"))
    return map_partitions(
        matches, partial(_join_intervals, rule=rule), _CANDIDATE_SCHEMA
    )


def _verify_candidates(
    candidates: DataFrame, segments: DataFrame, rule: PassageRule
) -> DataFrame:
    sources = segments.select(
        F.col("id").alias("source_id"),
        F.col("stretch").alias("source_stretch"),
        "tokens",
    )
    excerpt = F.expr(
        "substring(tokens, int(8 * source_start + 1), int(8 * (source_end - source_start)))"
    )
    candidate = F.struct("places", excerpt.alias("excerpt"))
    by_segment = candidates.join(sources, ["source_id", "source_stretch"]).groupBy(
        "id", "stretch"
    )
    segment_candidates = segments.join(
        by_segment.agg(F.collect_list(candidate).alias("candidates")), ["id", "stretch"]
    )
    return map_batches(
        segment_candidates, partial(_verify, rule=rule), _VERIFICATION_SCHEMA
    )


def _search_unverified_spans(
    workspace: Workspace, unverified: DataFrame, segments: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the spans in `unverified` that are near-duplicates of any earlier window sharing a signature.

    Source windows are deduplicated by content, since only the earliest copy needs to be checked.
    """
    num_buckets = F.ceil(F.count("*") / CELL_WINDOWS)
    probes = map_partitions(
        unverified, partial(_generate_probes, rule=rule), _EXCERPT_SCHEMA
    )
    probe_stats = workspace.save(
        probes.groupBy("signature").agg(
            F.max("id").alias("last_id"), num_buckets.alias("probe_parts")
        )
    )
    postings = map_partitions(
        segments, partial(_holders, rule=rule), _POSTING_SCHEMA
    ).join(probe_stats, "signature")
    earliest = F.min(F.struct("id", "stretch", "first", "size")).alias("holder")
    postings = (
        postings.where("id < last_id").groupBy("signature", "content").agg(earliest)
    )
    postings = workspace.save(postings.select("signature", "holder.*"))
    grid_sizes = workspace.save(
        postings.groupBy("signature")
        .agg(num_buckets.alias("source_parts"))
        .join(probe_stats, "signature")
    )
    windows = F.collect_list(F.struct("signature", "first", "size")).alias("windows")
    sources = segments.join(
        postings.groupBy("id", "stretch").agg(windows), ["id", "stretch"]
    )

    def assign_cells(excerpts: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = excerpts.join(grid_sizes, "signature").withColumn(
            side, F.pmod(F.xxhash64(*KEY_COLUMNS, "start"), f"{side}_parts")
        )
        salted = salted.withColumn(
            other_side, F.expr(f"explode(sequence(0L, {other_side}_parts - 1))")
        )
        excerpt = F.struct(
            *KEY_COLUMNS, "start", "tokens", F.lit(side == "source").alias("is_source")
        )
        return salted.select("signature", "probe", "source", excerpt.alias("excerpt"))

    cell_keys = ["signature", "probe", "source"]
    excerpts = assign_cells(probes, "probe", "source").union(
        assign_cells(map_batches(sources, _sources, _EXCERPT_SCHEMA), "source", "probe")
    )
    cells = (
        excerpts.repartition(*cell_keys)
        .groupBy(*cell_keys)
        .agg(F.collect_list("excerpt").alias("excerpts"))
    )
    return map_batches(cells, partial(_search_excerpts, rule=rule), _SPAN_SCHEMA)


def _extract_segments(
    block: pa.Table, frequencies: FrequencyLookup, rule: PassageRule
) -> list:
    """Extract the text segments that could contain a duplicate passage or its source.

    A token's lowest bit is set if its shingle also occurs in other documents.
    """
    shingles = hash_shingles(block["text"], rule.shingle_words)
    is_shared = frequencies(shingles.values) > 1
    starts = shingles.window_starts(rule.width)
    starts = starts[
        _min_unshared_shingles(shingles.values, is_shared, starts, rule.width)
        <= _max_unshared_shingles(rule)
    ]
    rows, starts, ends = find_overlaps_by_group(
        shingles.owners_at(starts), starts, starts + rule.width
    )
    tokens = RaggedArray(
        shingles.values & ~np.uint64(1) | is_shared, shingles.offsets
    ).cut(starts, ends - starts)
    versions = block["version"].to_numpy()[rows]
    starts = starts - shingles.offsets[rows]
    segment_ids = mix64((versions + starts).view(np.uint64)).view(np.int64)
    return [block["id"].take(rows), versions, segment_ids, starts, tokens.to_binary()]


def _max_unshared_shingles(rule: PassageRule) -> int:
    """Return the maximum number of distinct shingles in a candidate window that may be unique to its document."""
    return math.floor((1 - rule.similarity) * rule.width + 1e-9)


def _min_unshared_shingles(
    shingles: np.ndarray, is_shared: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a lower bound on each window's distinct unshared shingles, ignoring repeats less than `width` apart."""
    position_bits = (len(shingles) + width).bit_length()
    unshared_positions = np.flatnonzero(~is_shared).view(np.uint64)
    occurrences = np.sort(
        shingles[unshared_positions] << position_bits | unshared_positions
    )
    is_counted = ~is_shared
    is_counted[
        occurrences[1:][np.diff(occurrences) < width] & (1 << position_bits) - 1
    ] = False
    return sliding_sum(is_counted, starts, width)


def _generate_windows(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield compact windows centred on shared tokens, each with the start range of its shortest subsequences."""
    for batch in batches:
        tokens = RaggedArray.of_bytes(batch["tokens"], np.uint64)
        for multiplier in odd_multipliers(rule.hashes):
            hashes = tokens.values * multiplier
            windows = compact_windows(RaggedArray(hashes, tokens.offsets), rule.width)
            lefts, centres, rights = (
                column[tokens.values[windows[1]] & 1 == 1] for column in windows
            )
            rows = tokens.owners_at(centres)
            first_starts, last_starts = np.maximum(
                lefts, centres - rule.width + 1
            ), np.minimum(centres, rights - rule.width + 1)
            positions = [
                (pos - tokens.offsets[rows]).astype(np.int32)
                for pos in (centres, first_starts, last_starts + 1)
            ]
            keys = [batch[name].take(rows) for name in ("id", "stretch")]
            yield pa.record_batch(
                [hashes[centres].view(np.int64), *keys, *positions],
                schema=_WINDOW_SCHEMA,
            )


def _join_intervals(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, matches = flatten_lists(batch["matches"])
        fields = {
            field.name: matches.field(field.name).to_numpy().astype(np.int64)
            for field in matches.type
        }
        fields |= {
            "row": rows,
            "id": batch["id"].to_numpy()[rows],
            "stretch": batch["stretch"].to_numpy()[rows],
        }
        matches = np.rec.fromarrays(list(fields.values()), names=list(fields))
        yield _find_pairwise_candidates(matches, rule)
        yield _find_multi_source_candidates(matches, rule)


def _find_pairwise_candidates(
    matches: np.recarray, rule: PassageRule
) -> pa.RecordBatch:
    """Return start ranges with enough matching hashes for each segment-source pair, with their shifts to the source."""
    matches = matches[
        (matches.source_id < matches.id) & (matches.joint_first < matches.joint_end)
    ]
    matches = matches[
        np.lexsort(
            (matches.shift, matches.source_stretch, matches.source_id, matches.row)
        )
    ]
    pair_ids = np.cumsum(
        run_start_mask(matches.row, matches.source_id, matches.source_stretch)
    )
    starts = (pair_ids << 32) + matches.joint_first
    ends = (pair_ids << 32) + matches.joint_end
    quorum_starts, quorum_ends = find_overlaps(starts, ends, rule.votes)
    overlaps_quorum = np.searchsorted(quorum_starts, ends) > np.searchsorted(
        quorum_ends, starts, side="right"
    )
    matches, pair_ids = matches[overlaps_quorum], pair_ids[overlaps_quorum]

    is_run_start = run_start_mask(pair_ids, matches.shift)
    alignments, starts, ends = find_overlaps_by_group(
        np.cumsum(is_run_start) - 1, matches.joint_first, matches.joint_end
    )
    matches, is_run_start = matches[is_run_start][alignments], run_start_mask(
        pair_ids[is_run_start][alignments]
    )
    offsets = np.flatnonzero(is_run_start)
    source_starts = np.minimum.reduceat(starts + matches.shift, offsets)
    source_ends = np.maximum.reduceat(ends + matches.shift, offsets) + rule.width - 1
    positions = _build_position_lists(
        offsets,
        starts,
        ends,
        matches.shift - source_starts[np.cumsum(is_run_start) - 1],
    )
    keys = [
        matches[name][offsets]
        for name in ("id", "stretch", "source_id", "source_stretch")
    ]
    return pa.record_batch(
        [*keys, source_starts, source_ends, positions], schema=_CANDIDATE_SCHEMA
    )


def _find_multi_source_candidates(
    matches: np.recarray, rule: PassageRule
) -> pa.RecordBatch:
    """Return start ranges with enough signature matches across all earlier documents. These have no source excerpt."""
    matches = matches[matches.source_id < matches.id]
    rows, starts, ends = find_overlaps_by_group(
        matches.row, matches.first, matches.end, rule.votes
    )
    offsets = np.flatnonzero(run_start_mask(rows))
    keys = [
        matches[name][np.searchsorted(matches.row, rows[offsets])]
        for name in ("id", "stretch")
    ]
    zeros = np.zeros(len(offsets), np.int64)
    positions = _build_position_lists(offsets, starts, ends, np.zeros_like(starts))
    return pa.record_batch(
        [*keys, *keys, zeros, zeros, positions], schema=_CANDIDATE_SCHEMA
    )


def _build_position_lists(offsets: np.ndarray, *columns: np.ndarray) -> pa.ListArray:
    positions = pa.StructArray.from_arrays(columns, ["first", "end", "shift"])
    return pa.ListArray.from_arrays(
        pa.array(np.append(offsets, len(positions)), pa.int32()), positions
    )


def _verify(batch: pa.RecordBatch, rule: PassageRule) -> list:
    """Return verified spans (null `tokens`) and unverified spans (with `tokens`) that may match another source."""
    tokens = RaggedArray.of_bytes(batch["tokens"], np.uint64)
    rows, candidates = flatten_lists(batch["candidates"])
    excerpts = RaggedArray.of_bytes(candidates.field("excerpt"), np.uint64)
    candidate_ids, positions = flatten_lists(candidates.field("places"))
    range_starts, ends, shifts = (
        positions.field(name).to_numpy() for name in ("first", "end", "shift")
    )
    probe_starts = tokens.offsets[rows[candidate_ids]] + range_starts
    source_starts = excerpts.offsets[candidate_ids] + range_starts + shifts
    counts = ends - range_starts
    has_source = excerpts.sizes[candidate_ids] > 0

    is_duplicate = np.zeros(len(tokens.values), bool)
    pairwise_indices = np.flatnonzero(has_source)
    for chunk in slice_by_size(counts[pairwise_indices] + rule.width, VERIFIED_TOKENS):
        indices = pairwise_indices[chunk]
        sizes = counts[indices] + rule.width - 1
        probes = tokens.cut(probe_starts[indices], sizes)
        sources = excerpts.cut(source_starts[indices], sizes)
        is_similar = similar_windows(
            probes.values, sources.values, rule.width, rule.similarity
        )
        is_duplicate[
            concat_ranges(probe_starts[indices], counts[indices])[
                is_similar[probes.window_starts(rule.width)]
            ]
        ] = True

    duplicates = np.flatnonzero(is_duplicate)
    _, starts, ends = find_overlaps_by_group(
        tokens.owners_at(duplicates), duplicates, duplicates + rule.min_words
    )
    unverified = np.unique(
        concat_ranges(probe_starts[~has_source], counts[~has_source])
    )
    unverified = unverified[
        np.append(0, ends)[np.searchsorted(starts, unverified, side="right")]
        < unverified + rule.min_words
    ]
    unverified = unverified[
        tokens.values[unverified] & tokens.values[unverified + rule.width - 1] & 1 == 1
    ]
    run_starts, run_ends = find_overlaps(unverified, unverified + 1)
    run_tokens = tokens.cut(
        run_starts, run_ends - run_starts + rule.width - 1
    ).to_binary()
    spans = _to_document_spans(
        batch,
        tokens,
        np.append(starts, run_starts),
        np.append(ends, run_ends + rule.min_words - 1),
    )
    return [*spans, pa.concat_arrays([pa.nulls(len(starts), pa.binary()), run_tokens])]


def _to_document_spans(
    batch: pa.RecordBatch, tokens: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> list:
    """Convert positions in the batch's `tokens` to document keys and word offsets."""
    rows = tokens.owners_at(starts)
    base_offsets = batch["start"].to_numpy()[rows] - tokens.offsets[rows]
    return [
        *(batch[name].take(rows) for name in KEY_COLUMNS),
        starts + base_offsets,
        ends + base_offsets,
    ]


def _generate_search_windows(
    tokens: RaggedArray, rule: PassageRule
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield window signatures, starts and sizes for enough hash functions to intersect any set of `votes` hashes."""
    for multiplier in odd_multipliers(rule.hashes - rule.votes + 1):
        hashes = tokens.values * multiplier
        windows = compact_windows(RaggedArray(hashes, tokens.offsets), rule.width)
        lefts, centres, rights = (
            column[tokens.values[windows[1]] & 1 == 1] for column in windows
        )
        starts = np.maximum(lefts, centres - rule.width + 1)
        ends = np.minimum(rights + 1, centres + rule.width)
        yield hashes[centres].view(np.int64), starts, ends - starts


def _generate_probes(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = RaggedArray.of_bytes(batch["tokens"], np.uint64)
        for signatures, starts, sizes in _generate_search_windows(tokens, rule):
            yield pa.record_batch(
                [signatures, *_extract_excerpts(batch, tokens, starts, sizes)],
                schema=_EXCERPT_SCHEMA,
            )


def _holders(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield postings for each batch's earliest window per `content`, a polynomial hash of the window's tokens."""
    for batch in batches:
        tokens = RaggedArray.of_bytes(batch["tokens"], np.uint64)
        bases = GOLDEN_GAMMA, pow(int(GOLDEN_GAMMA), -1, 1 << 64)
        powers, inverses = (
            np.cumprod(np.full(len(tokens.values), base, np.uint64)) for base in bases
        )
        prefix_sums = np.insert(np.cumsum(tokens.values * powers), 0, 0)
        for signatures, starts, sizes in _generate_search_windows(tokens, rule):
            content_hashes = (
                (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverses[starts]
            ).view(np.int64)
            rows = tokens.owners_at(starts)
            ids, segment_ids = (
                batch[name].to_numpy()[rows] for name in ("id", "stretch")
            )
            order = np.lexsort((ids, content_hashes))
            columns = [
                signatures,
                content_hashes,
                ids,
                segment_ids,
                starts - tokens.offsets[rows],
                sizes,
            ]
            yield pa.record_batch(columns, schema=_POSTING_SCHEMA).take(
                order[run_start_mask(content_hashes[order])]
            )


def _sources(batch: pa.RecordBatch) -> list:
    tokens = RaggedArray.of_bytes(batch["tokens"], np.uint64)
    rows, windows = flatten_lists(batch["windows"])
    starts = tokens.offsets[rows] + windows.field("first").to_numpy()
    return [
        windows.field("signature"),
        *_extract_excerpts(batch, tokens, starts, windows.field("size").to_numpy()),
    ]


def _extract_excerpts(
    batch: pa.RecordBatch, tokens: RaggedArray, starts: np.ndarray, sizes: np.ndarray
) -> list:
    *location_columns, _ = _to_document_spans(batch, tokens, starts, starts + sizes)
    return [*location_columns, tokens.cut(starts, sizes).to_binary()]


def _search_excerpts(batch: pa.RecordBatch, rule: PassageRule) -> list:
    cell_ids, excerpts = flatten_lists(batch["excerpts"])
    excerpts = pa.RecordBatch.from_struct_array(
        excerpts.take(np.lexsort((excerpts.field("id").to_numpy(), cell_ids)))
    )
    tokens = RaggedArray.of_bytes(excerpts["tokens"], np.uint64)
    ids, is_source = (
        excerpts[name].to_numpy(zero_copy_only=False) for name in ("id", "is_source")
    )
    duplicates = ExcerptSearch(
        tokens, cell_ids, ids, is_source, rule.width, rule.similarity
    ).repeats()
    _, starts, ends = find_overlaps_by_group(
        tokens.owners_at(duplicates), duplicates, duplicates + rule.min_words
    )
    return _to_document_spans(excerpts, tokens, starts, ends)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows, starts, ends = merge_spans(spans)
    normalized = normalize_texts(texts)
    word_starts, word_ends = word_bounds(normalized)
    word_offsets = np.searchsorted(word_starts, normalized.offsets)[rows]
    cleaned = remove_byte_ranges(
        RaggedArray.of_bytes(texts),
        word_starts[word_offsets + starts],
        word_ends[word_offsets + ends - 1],
    )
    cleaned = pc.if_else(texts.is_valid(), cleaned.cast(pa.string()), None)
    return pa.StructArray.from_arrays(
        [cleaned, build_span_lists(rows, starts, ends, len(texts))],
        fields=list(_REMOVAL_RESULT_TYPE),
    )
