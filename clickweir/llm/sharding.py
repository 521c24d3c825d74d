"""Assign documents to size-balanced shards, clustered by metadata, using the leaves of a k-d tree.

Each node is split along its widest dimension at the byte-weighted median (or the nearest quantile, for an odd number
of leaves). All nodes of a level are split together. The median is exact: each pass builds a byte-weighted histogram
per node and narrows the search to one bin, so no sort is needed and only a bounded number of bins is collected to
the driver. Ties are broken by hash, so even a source that holds most of the corpus can be split.

Duplicate texts use the metadata of their first copy, which keeps them adjacent. They also share a shard, unless
their combined size is large enough to skew the shard sizes.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from clickweir.llm.documents import text_or_empty
from clickweir.llm.tasks import Workspace, long_array, materialize

ROW_OVERHEAD = 16
# Sort key layout: coordinate, then text hash, then (only in oversized duplicate groups) ID hash.
COORDINATE_BITS, TEXT_BITS, ID_BITS = 18, 26, 18
# A duplicate group may be split if its size exceeds both the largest document and this fraction of a shard.
HEAVY_SHARE = 0.005
HISTOGRAM_BINS = 1 << 14
MIN_BINS = 16
# Slots are numbered in hash buckets (runs) of about this many rows.
RUN_ROWS = 1_000


@dataclass
class _SplitNode:
    """A tree node covering `leaves` shards. Its split point lies `wanted` bytes into the key range `low..high`."""

    leaves: int
    dimension: int = 0
    wanted: float = 0
    low: int = 0
    high: int = 0
    cut: int | None = None


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and `slot` (contiguous from 0, in hash order).

    Pass either `n_shards` or `target_bytes` per shard. A row's size is the UTF-8 byte length of its text (0 for
    null) plus 16. Numeric `dimensions` are min-max scaled, with null and NaN lowest; others are ordered by hash.
    Duplicate rows each get their own slot. Some shards stay empty if there are too few rows.
    """
    if (
        (n_shards is None) == (target_bytes is None)
        or (n_shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give some dimensions, and either a positive number of shards or a positive target size."
        )
    with Workspace(documents.sparkSession) as workspace:
        rows = workspace.save(_compute_document_metrics(documents, dimensions))
        bounds = [
            agg_fn(F.col("place")[dim])
            for dim in range(len(dimensions))
            for agg_fn in (F.min, F.max)
        ]
        n_rows, total_size, max_size, *bounds = rows.agg(
            F.count("*"), F.sum("size"), F.max("size"), *bounds
        ).first()
        n_shards = n_shards or max(math.ceil((total_size or 0) / target_bytes), 1)
        points = workspace.save(
            _build_points(
                workspace,
                rows,
                bounds,
                max(max_size or 0, HEAVY_SHARE * (total_size or 0) / n_shards),
            )
        )

        nodes = {0: _SplitNode(n_shards)}
        while any(node.leaves > 1 for node in nodes.values()):
            points, nodes = _split_level(points, nodes, len(dimensions), n_shards)
        return materialize(
            _assign_slots(
                workspace, points, math.ceil(n_rows / n_shards / RUN_ROWS) or 1
            )
        )


def write_shards(
    documents: DataFrame, assignments: DataFrame, folder: str
) -> DataFrame:
    """Write `documents` as one Parquet file per shard, sorted by slot, using the `assignments` from `assign_shards`.

    `folder` must not exist, and gets a `shard=N` partition for each non-empty shard. All columns are kept, except
    an existing `shard` column. Duplicate rows are adjacent. Returns the `documents` and `bytes` totals per `shard`.
    """
    text = text_or_empty()
    size = (F.octet_length(text).cast("bigint") + ROW_OVERHEAD).alias("size")
    join_key = F.struct("doc_id", size, F.crc32(text).alias("text_crc32"))
    rows = documents.drop("shard").select(
        join_key.alias("name"), F.struct("*").alias("row")
    )
    by_key = assignments.groupBy(F.struct("doc_id", "size", "text_crc32").alias("name"))
    first_slots = materialize(
        by_key.agg(F.min(F.struct("shard", "slot")).alias("place")).select(
            "name", "place.*"
        )
    )
    shard_stats = materialize(
        assignments.groupBy("shard").agg(
            F.count("*").alias("documents"), F.sum("size").alias("bytes")
        )
    )

    last_shard = shard_stats.agg(F.max("shard")).first()[0] or 0
    partitioned = (
        rows.join(first_slots, "name")
        .repartitionById(last_shard + 1, "shard")
        .sortWithinPartitions("shard", "slot")
    )
    partitioned.select("row.*", "shard").write.partitionBy("shard").parquet(folder)
    return shard_stats


def _compute_document_metrics(
    documents: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    def encode_dimension(name: str) -> Column:
        if not isinstance(documents.schema[name].dataType, NumericType):
            return F.xxhash64(name).cast("double")
        value = F.col(name).cast("double")
        return F.when(F.abs(value) < math.inf, value)

    text = text_or_empty()
    return documents.select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.array(*map(encode_dimension, dimensions)).alias("place"),
    )


def _build_points(
    workspace: Workspace, rows: DataFrame, bounds: list, max_group_bytes: float
) -> DataFrame:
    """Add integer `coordinates` and a `tie` tiebreaker, and assign every row to the root node (`shard` 0)."""
    hash_cols = ["text_hash", "text_crc32"]
    groups = rows.groupBy(*hash_cols).agg(
        F.min(F.struct("doc_id", "place")), F.sum("size"), F.count("*")
    )
    duplicates = workspace.save(
        groups.toDF(*hash_cols, "original", "group_size", "copies").where("copies > 1")
    )
    position = F.coalesce("original.place", "place")
    coordinates = [
        F.coalesce(
            F.floor(
                F.try_divide(position[dim] - low, F.lit(high) - low)
                * (2**COORDINATE_BITS - 1)
            ),
            F.lit(0),
        )
        for dim, (low, high) in enumerate(zip(bounds[::2], bounds[1::2]))
    ]
    salt = F.when(
        F.col("group_size") > max_group_bytes,
        F.pmod(F.xxhash64("doc_id"), F.lit(2**ID_BITS)),
    ).otherwise(0)
    tiebreaker = F.shiftleft(F.pmod("text_hash", F.lit(2**TEXT_BITS)), ID_BITS) + salt
    new_cols = {
        "coordinates": F.array(*coordinates),
        "tie": tiebreaker,
        "shard": F.lit(0),
    }
    return (
        rows.join(duplicates, hash_cols, "left")
        .withColumns(new_cols)
        .select("doc_id", "size", "text_crc32", *new_cols)
    )


def _split_level(
    points: DataFrame, nodes: dict[int, _SplitNode], n_dimensions: int, n_shards: int
) -> tuple:
    """Split every non-leaf node. Nodes are keyed by their first shard ID."""

    def lookup_node_value(getter) -> Column:
        return long_array(
            getter(nodes[shard]) if shard in nodes else 0 for shard in range(n_shards)
        )[F.col("shard")]

    for node in nodes.values():
        node.cut = 0
    bound_exprs = [
        agg_fn(F.col("coordinates")[dim])
        for dim in range(n_dimensions)
        for agg_fn in (F.min, F.max)
    ]
    for shard, size, *bounds in (
        points.groupBy("shard").agg(F.sum("size"), *bound_exprs).collect()
    ):
        if (node := nodes[shard]).leaves > 1:
            node.dimension = max(
                range(n_dimensions),
                key=lambda dim: bounds[2 * dim + 1] - bounds[2 * dim],
            )
            low, high = bounds[2 * node.dimension : 2 * node.dimension + 2]
            node.low, node.high = (
                low << TEXT_BITS + ID_BITS,
                (high + 1 << TEXT_BITS + ID_BITS) - 1,
            )
            node.wanted, node.cut = size * (node.leaves // 2) / node.leaves, None

    coordinate = F.col("coordinates")[lookup_node_value(lambda node: node.dimension)]
    sort_key = F.shiftleft(coordinate, TEXT_BITS + ID_BITS) + F.col("tie")
    while n_unresolved := sum(node.cut is None for node in nodes.values()):
        n_bins = max(HISTOGRAM_BINS // n_unresolved, MIN_BINS)
        low = lookup_node_value(lambda node: node.low)
        high = lookup_node_value(lambda node: node.high if node.cut is None else -1)
        candidates = points.select(
            "shard", "size", sort_key.alias("key"), low.alias("low"), high.alias("high")
        )
        candidates = candidates.where("key BETWEEN low AND high")
        histogram = candidates.groupBy(
            "shard", F.expr(f"(key - low) div ((high - low) div {n_bins} + 1)")
        )
        bins_by_node = defaultdict(list)
        for shard, _, *bin_stats in histogram.agg(
            F.min("key"), F.max("key"), F.sum("size")
        ).collect():
            bins_by_node[shard].append(bin_stats)
        for shard, bin_stats in bins_by_node.items():
            _narrow_split_range(nodes[shard], sorted(bin_stats))

    shard_offset = F.when(
        sort_key >= lookup_node_value(lambda node: node.cut),
        lookup_node_value(lambda node: node.leaves // 2),
    ).otherwise(0)
    children = {}
    for shard, node in nodes.items():
        children[shard] = _SplitNode(node.leaves // 2)
        children[shard + node.leaves // 2] = _SplitNode(node.leaves - node.leaves // 2)
    # The explode stops Spark from inlining this level's expression everywhere the next level references it.
    return (
        points.withColumn(
            "shard", F.explode(F.array((F.col("shard") + shard_offset).cast("int")))
        ),
        children,
    )


def _narrow_split_range(node: _SplitNode, bins: list[list[int]]) -> None:
    """Narrow the search to the bin that reaches the byte target. A single key goes to the side that balances best."""
    for node.low, node.high, size in bins:
        if size >= node.wanted:
            break
        node.wanted -= size
    if node.low == node.high:
        node.cut = node.low + (2 * node.wanted >= size)


def _assign_slots(workspace: Workspace, points: DataFrame, n_buckets: int) -> DataFrame:
    """Number each shard's rows by hash bucket, so that no task has to hold a whole shard."""
    bucket = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(n_buckets)).alias("run")
    rows = points.select("doc_id", "size", "text_crc32", "shard", bucket)
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - F.col(
        "count"
    )
    offsets = workspace.save(
        rows.groupBy("shard", "run")
        .count()
        .select("shard", "run", offset.alias("offset"))
    )
    bucket_window = Window.partitionBy("shard", "run").orderBy(
        F.xxhash64("doc_id"), "text_crc32", "size"
    )
    slot = F.col("offset") + F.row_number().over(bucket_window) - 1
    return rows.join(offsets, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )
