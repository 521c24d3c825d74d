"""Compute the corpus-wide frequency of each document fingerprint.

Most fingerprints occur once and can't contribute to any match. Identifying them with one row per fingerprint would
shuffle many times the size of the corpus, so documents are hash-partitioned into blocks instead. Each block
pre-aggregates its fingerprints and sends them, packed at four bytes each, in messages (`parcels`) to the buckets (the
`tally` column) that own their hash ranges. A bucket replies only for repeated fingerprints. A hot fingerprint that
occurs in every document therefore costs one entry per block, like any other.

With more buckets than `MAX_FAN_OUT`, a block's messages would shrink to single entries, and each bucket would receive
one from every block. In that case messages are routed through relays, as in a butterfly network: a relay sums the
counts that a group of blocks sends to a range of buckets, forwards the combined request and routes the replies back.
One layer of relays is enough for 100 TB.

Block, relay and bucket assignments depend only on content, so a retried task produces exactly the same output.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickweir.llm.arrays import LOW_32_MASK, RaggedArray, run_start_mask
from clickweir.llm.documents import KEY_COLUMNS, key_columns, text_or_empty
from clickweir.llm.tasks import prepare_executors

BLOCK_BYTES = 4 << 20
TALLY_ENTRIES = 1 << 20
MAX_FAN_OUT = 1 << 13

FrequencyLookup = Callable[[np.ndarray], np.ndarray]

# Message schema: `block` is the sender, and `tally` is the first bucket of the destination range.
_PARCEL = pa.schema(
    {
        "block": pa.int64(),
        "tally": pa.int64(),
        "residues": pa.binary(),
        "counts": pa.binary(),
    }
)


def map_with_frequencies(
    documents: DataFrame,
    compute_fingerprints: Callable[[pa.Table], np.ndarray],
    transform_block: Callable[[pa.Table, FrequencyLookup], list],
    schema: pa.Schema,
    bytes_per_fingerprint: float,
) -> DataFrame:
    """Count fingerprints across all blocks, then map each block to the columns of `schema` with `transform_block`.

    A block has one row per distinct document: its key, its `text` (never null) and its input row count, `copies`.
    The frequencies available to `transform_block` are consistent across blocks and never underestimated.
    About one fingerprint in 4,000 collides with another on the same counter, so its frequency is overestimated.
    """
    prepare_executors(documents.sparkSession)
    distinct_documents, total_bytes = _deduplicate_documents(documents)
    n_buckets = int(total_bytes / bytes_per_fingerprint) // TALLY_ENTRIES + 1
    block_id = F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(total_bytes // BLOCK_BYTES + 1))
    blocks = distinct_documents.withColumn("block", block_id).repartition("block")
    fan_out, span = _plan_routing(n_buckets)

    def build_requests(rows: pa.Table) -> pa.Table:
        counter_ids, counts = np.unique(
            _to_counter_ids(compute_fingerprints(rows), n_buckets), return_counts=True
        )
        return _pack_messages(rows["block"][0], counter_ids, counts, span)

    def apply_transform(rows: pa.Table, replies: pa.Table) -> pa.Table:
        lookup_totals = _build_frequency_lookup(replies, span)
        return pa.table(
            transform_block(
                rows, lambda values: lookup_totals(_to_counter_ids(values, n_buckets))
            ),
            schema=schema,
        )

    replies = _answers(
        blocks.groupBy("block").applyInArrow(
            build_requests, from_arrow_schema(_PARCEL)
        ),
        span,
        fan_out,
    )
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(apply_transform, from_arrow_schema(schema))
    )


def _deduplicate_documents(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct documents and their total size in bytes. Text is shuffled only if there are duplicates."""
    texts = documents.select(*key_columns(), text_or_empty().alias("text"))
    sizes = texts.groupBy(*KEY_COLUMNS).agg(
        F.max(F.octet_length("text")).alias("size"), F.count("*").alias("copies")
    )
    total_bytes, max_copies = sizes.agg(F.sum("size"), F.max("copies")).first()
    if max_copies == 1:
        return texts.withColumn("copies", F.lit(1).cast("bigint")), total_bytes
    return (
        texts.groupBy(*KEY_COLUMNS, "text").agg(F.count("*").alias("copies")),
        total_bytes or 0,
    )


def _to_counter_ids(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map fingerprints to counter ids: the bucket in the high 32 bits, and the counter within it in the low 32."""
    return (fingerprints >> 32) * np.uint64(
        n_buckets
    ) >> 32 << 32 | fingerprints & LOW_32_MASK


def _plan_routing(n_buckets: int) -> tuple[int, int]:
    """Return the fan-out per sender and the number of buckets spanned by each message from a block."""
    hops = 1
    while MAX_FAN_OUT**hops < n_buckets:
        hops += 1
    fan_out = min(math.ceil(n_buckets ** (1 / hops)), MAX_FAN_OUT)
    return fan_out, fan_out ** (hops - 1)


def _answers(parcels: DataFrame, span: int, fan_out: int) -> DataFrame:
    """Reply to messages that span `span` buckets each with the corpus-wide counts of their repeated counters."""
    if span == 1:
        return parcels.groupBy("tally").applyInArrow(_aggregate_counts, parcels.schema)
    next_span = span // fan_out

    def forward_requests(rows: pa.Table) -> pa.Table:
        counter_ids, inverse = np.unique(
            _unpack_counter_ids(rows, span), return_inverse=True
        )
        return _pack_messages(
            rows["relay"][0],
            counter_ids,
            np.bincount(inverse, _unpack_counts(rows)),
            next_span,
        )

    def route_replies(rows: pa.Table, replies: pa.Table) -> pa.Table:
        return _build_replies(
            rows,
            _build_frequency_lookup(replies, next_span)(
                _unpack_counter_ids(rows, span)
            ),
            span,
        )

    relays = parcels.withColumn("relay", F.expr(f"block div {fan_out}")).repartition(
        "relay", "tally"
    )
    replies = _answers(
        relays.groupBy("relay", "tally").applyInArrow(forward_requests, parcels.schema),
        next_span,
        fan_out,
    )
    replies_by_relay = replies.withColumn(
        "first_tally", F.expr(f"tally - tally % {span}")
    ).groupBy("block", "first_tally")
    return (
        relays.groupBy("relay", "tally")
        .cogroup(replies_by_relay)
        .applyInArrow(route_replies, parcels.schema)
    )


def _aggregate_counts(parcels: pa.Table) -> pa.Table:
    counts = _unpack_counts(parcels)
    entries = np.sort(
        _unpack_offsets(parcels, 1).values.astype(np.uint64) << 32
        | np.arange(len(counts), dtype=np.uint64)
    )
    order = (entries & LOW_32_MASK).view(np.int64)
    group_ids = np.cumsum(run_start_mask(entries >> 32)) - 1
    totals = np.empty(len(counts), np.uint32)
    totals[order] = np.minimum(np.bincount(group_ids, counts[order]), LOW_32_MASK)[
        group_ids
    ]
    return _build_replies(parcels, totals, 1)


def _pack_messages(
    sender: pa.Scalar, counter_ids: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Pack sorted, distinct `counter_ids` and their `counts` into one row per bucket range."""
    first_buckets = (counter_ids >> 32) // span * span
    starts = np.flatnonzero(run_start_mask(first_buckets))
    offsets = np.append(starts, len(counter_ids))
    payloads = (counter_ids - (first_buckets << 32)).astype(
        _offset_dtype(span)
    ), np.minimum(counts, 2**32 - 1).astype(np.uint32)
    packed = [RaggedArray(values, offsets).to_binary() for values in payloads]
    return pa.table(
        [pa.repeat(sender, len(starts)), first_buckets[starts].view(np.int64), *packed],
        schema=_PARCEL,
    )


def _build_replies(parcels: pa.Table, totals: np.ndarray, span: int) -> pa.Table:
    residues = _unpack_offsets(parcels, span)
    packed = [
        RaggedArray(values, residues.offsets).where(totals > 1).to_binary()
        for values in (residues.values, totals)
    ]
    replies = pa.table([parcels["block"], parcels["tally"], *packed], schema=_PARCEL)
    return replies.filter(pc.greater(pc.binary_length(replies["residues"]), 0))


def _build_frequency_lookup(replies: pa.Table, span: int) -> FrequencyLookup:
    """Build a lookup from counter ids to total counts. Counters missing from the replies default to 1."""
    repeated_ids = pa.array(_unpack_counter_ids(replies, span))
    totals = np.append(_unpack_counts(replies), np.uint32(1))
    return lambda counter_ids: totals[
        pc.index_in(counter_ids, repeated_ids).fill_null(-1).to_numpy()
    ]


def _offset_dtype(span: int) -> type:
    """Return the dtype of `residues`, which holds each counter's offset from the start of its message's range."""
    return np.uint32 if span == 1 else np.uint64


def _unpack_offsets(parcels: pa.Table, span: int) -> RaggedArray:
    return RaggedArray.of_bytes(parcels["residues"], _offset_dtype(span))


def _unpack_counter_ids(parcels: pa.Table, span: int) -> np.ndarray:
    residues = _unpack_offsets(parcels, span)
    return (
        np.repeat(parcels["tally"].to_numpy().astype(np.uint64) << 32, residues.sizes)
        + residues.values
    )


def _unpack_counts(parcels: pa.Table) -> np.ndarray:
    return RaggedArray.of_bytes(parcels["counts"], np.uint32).values
