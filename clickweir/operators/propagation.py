"""Iterative propagation of values along the edges of a directed graph until convergence.

Edges are rows of `src` and `dst`. The computation is fully distributed: each step is a join and an aggregation,
and the state is checkpointed after every block of steps.

Values advance one edge per step, and a crawler paginating through a long list creates a chain with an edge per
page. If values haven't converged within the expected number of steps, nodes with low in-degree are eliminated
and propagation restarts. This repeats, with more steps and a higher in-degree limit, until convergence.
"""

from collections.abc import Callable
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.operators.elimination import (
    SHORTEST,
    SUMMED,
    PathSemiring,
    eliminate_low_in_degree_nodes,
)
from clickweir.operators.skew import find_hot_keys, null_safe_isin, shuffle_partitions
from clickweir.session import clone_session
from clickweir.storage import checkpoint_eagerly, stored

# A multiple of two and three, so that short cycles are in the same phase in every block.
STEPS_PER_BLOCK = 6
EXPECTED_BLOCKS_FOR_DISTANCES = 4
EXPECTED_BLOCKS_FOR_TOTALS = 12
MAX_ELIMINATION_IN_DEGREE = 4
# Virtual node that supplies all initial amounts. Real node ids are non-negative.
SUPER_SOURCE = -1
# Below this many edges, task startup overhead outweighs the work.
MIN_EDGES_PER_TASK = 100_000
# Every step has the same plan, so there are no constraints to infer and generated code can be reused.
CODEGEN_REUSE_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}
# When the partitioning is also fixed, adaptive execution and broadcast joins are unnecessary.
STEP_SETTINGS = CODEGEN_REUSE_SETTINGS | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def materialize_in_cloned_session(
    links: DataFrame, settings: dict[str, str]
) -> DataFrame:
    """Materialize `links` in a cloned session with `settings`, capping shuffle partitions based on the edge count."""
    spark = clone_session(links.sparkSession, settings)
    links = stored(links, spark)
    num_partitions = min(
        2 + links.count() // MIN_EDGES_PER_TASK, shuffle_partitions(spark)
    )
    spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return links


class PartitionedEdges:
    """Edges partitioned and cached once, so that each step shuffles only the propagated values.

    A graph is far smaller than its source clicks, so steps run in a cloned session with a matching partition
    count. The edges of hub nodes are salted into `lanes` buckets, and each hub's state is replicated to every bucket.
    """

    def __init__(self, links: DataFrame):
        links = materialize_in_cloned_session(links, STEP_SETTINGS)
        self.lanes = shuffle_partitions(links.sparkSession)
        self._hubs = find_hot_keys(links, "src")
        self._keys = ["src", "lane"] if self._hubs else ["src"]
        if self._hubs:
            salt = F.pmod(F.hash("dst"), F.lit(self.lanes))
            links = links.withColumn(
                "lane", F.when(null_safe_isin("src", self._hubs), salt).otherwise(0)
            )
        self._links = links.repartition(*self._keys).sortWithinPartitions(*self._keys)

    def __enter__(self) -> Self:
        self._links.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._links.unpersist()

    def leaving(self, state: DataFrame) -> DataFrame:
        """Return the outgoing edges of each `node` in `state`, joined with that node's columns."""
        sources = state.withColumnRenamed("node", "src")
        if self._hubs:
            max_salt = F.when(
                null_safe_isin("src", self._hubs), self.lanes - 1
            ).otherwise(0)
            sources = sources.withColumn(
                "lane", F.explode(F.sequence(F.lit(0), max_salt))
            )
        return self._links.join(sources, self._keys)


def hop_distances(links: DataFrame, nodes: DataFrame, is_origin: Column) -> DataFrame:
    """Return the minimum `hops` from any origin to each reachable `node` in `nodes`, with no depth limit."""
    origins = nodes.where(is_origin).select("node")
    edges = links.join(origins.toDF("dst"), "dst", "left_anti").select(
        "src", "dst", F.expr("1L AS weight")
    )
    solve = partial(_propagate_distances, nodes=nodes, origins=origins)
    return stored(
        _solve_until_converged(edges, SHORTEST, solve, EXPECTED_BLOCKS_FOR_DISTANCES),
        nodes.sparkSession,
    )


def _solve_until_converged(
    links: DataFrame,
    rule: PathSemiring,
    solve: Callable[[DataFrame, int], DataFrame | None],
    blocks: int,
) -> DataFrame:
    """Run `solve`, eliminating nodes and doubling `blocks` each time it returns None (not converged)."""
    spark = links.sparkSession
    max_in_degree = MAX_ELIMINATION_IN_DEGREE
    while (result := solve(links, blocks)) is None:
        links = stored(
            eliminate_low_in_degree_nodes(
                materialize_in_cloned_session(links, CODEGEN_REUSE_SETTINGS),
                rule,
                max_in_degree,
            ),
            spark,
        )
        blocks = 2 * blocks
        max_in_degree = MAX_ELIMINATION_IN_DEGREE * max_in_degree
    return result


def _propagate_distances(
    links: DataFrame, blocks: int, nodes: DataFrame, origins: DataFrame
) -> DataFrame | None:
    """Compute shortest distances, or return None if they don't converge within `blocks` blocks of steps.

    Each step shuffles only the nodes improved in the current block. Known distances stay in their partitions.
    """
    # A zero-length self-loop preserves each node's distance until the end of the block.
    edges = links.selectExpr("src", "dst", "weight AS length")
    self_loops = nodes.select("node", "node", F.lit(0))
    distances = origins.selectExpr("node", "0L AS hops")
    state = distances.withColumn("improved", F.lit(True))
    is_not_shorter = F.expr("node = known_node AND hops >= known_hops")
    min_hops = F.expr("min(hops + length)")
    prev_hops = F.expr("min(hops) FILTER (WHERE length = 0)")
    target = F.col("dst").alias("node")
    aggs = [min_hops.alias("hops"), (~min_hops.eqNullSafe(prev_hops)).alias("improved")]
    with PartitionedEdges(edges.union(self_loops)) as graph:
        for _ in range(blocks):
            for _ in range(STEPS_PER_BLOCK):
                state = (
                    graph.leaving(state)
                    .where("length = 0 OR improved")
                    .groupBy(target)
                    .agg(*aggs)
                )
                state = state.join(
                    distances.toDF("known_node", "known_hops"),
                    is_not_shorter,
                    "left_anti",
                )
            state = checkpoint_eagerly(state)
            distances = (
                state.drop("improved")
                .union(distances)
                .groupBy("node")
                .agg(F.min("hops").alias("hops"))
            )
            if state.where("improved").isEmpty():
                return distances.select("node", F.col("hops").cast("int"))
            state, distances = state.where("improved"), checkpoint_eagerly(distances)
    return None


def accumulate(links: DataFrame, sources: DataFrame, tolerance: float) -> DataFrame:
    """Return the `total` accumulated at each `node` by repeatedly propagating every `amount` along the edges.

    Solves total(n) = amount(n) + the sum of weight * total(src) over the incoming edges of n. `sources` must list
    every node. Amounts and weights must be non-negative, and amounts must decay around every cycle. Each total is
    within the relative `tolerance` of its limit, and exactly 0 for nodes that no amount can reach.
    """
    source_edges = sources.where("amount > 0").select(
        F.lit(SUPER_SOURCE), "node", "amount"
    )
    links = links.select("src", "dst", "weight").union(source_edges)
    solve = partial(_propagate_totals, nodes=sources, tolerance=tolerance)
    return stored(
        _solve_until_converged(links, SUMMED, solve, EXPECTED_BLOCKS_FOR_TOTALS),
        sources.sparkSession,
    )


def _propagate_totals(
    links: DataFrame, blocks: int, nodes: DataFrame, tolerance: float
) -> DataFrame | None:
    is_source_edge = F.col("src") == SUPER_SOURCE
    amounts = nodes.selectExpr("node", "0D AS amount").union(
        links.where(is_source_edge).select("dst", "weight")
    )
    sources = amounts.groupBy("node").agg(F.sum("amount").alias("amount"))
    # A zero-weight self-loop carries each node's total forward, avoiding a second join.
    edges = links.where(~is_source_edge).select(
        "src", "dst", "weight", F.lit(False).alias("stays")
    )
    self_loops = nodes.select("node", "node", F.lit(0.0), F.lit(True))
    state = sources.selectExpr("node", "amount", "amount AS total", "0D AS gain")
    target = F.col("dst").alias("node")
    aggs = _step_aggregates()
    with PartitionedEdges(edges.union(self_loops)) as graph:
        for block in range(1, blocks + 1):
            state = state.withColumns({"last_gain": F.col("gain"), "gain": F.lit(0.0)})
            for _ in range(STEPS_PER_BLOCK):
                state = graph.leaving(state).groupBy(target).agg(*aggs)
            state = checkpoint_eagerly(state)
            remainder_factor = (
                _remainder_factor(state, block, tolerance) if block > 1 else None
            )
            if remainder_factor is not None:
                return state.select(
                    "node",
                    (F.col("total") + remainder_factor * F.col("gain")).alias("total"),
                )
    return None


def _step_aggregates() -> list[Column]:
    """Build the aggregates for a node's next state. `gain` is the increase in its total during the current block."""
    incoming_amount = F.sum(F.col("amount") * F.col("weight"))
    total, gain, last_gain = (
        F.sum(F.when(F.col("stays"), F.col(c))) for c in ("total", "gain", "last_gain")
    )
    return [
        incoming_amount.alias("amount"),
        (total + incoming_amount).alias("total"),
        (gain + incoming_amount).alias("gain"),
        last_gain.alias("last_gain"),
    ]


def _remainder_factor(state: DataFrame, blocks: int, tolerance: float) -> float | None:
    """Estimate the remaining gain as a multiple of the latest gain, or return None if not yet within `tolerance`.

    Gains soon decay by a constant ratio per block of steps, so the remainder is a geometric series. If no node
    deviates from that ratio by more than `max_deviation` times its total, the relative error of each
    extrapolated total is at most (blocks + 1) * max_deviation / (1 - ratio).
    """
    ratio = state.agg(F.try_divide(F.sum("gain"), F.sum("last_gain"))).first()[0] or 0.0
    if ratio >= 1:
        return None
    deviation = F.abs(F.col("gain") - ratio * F.col("last_gain"))
    max_deviation = state.agg(F.max(F.try_divide(deviation, "total"))).first()[0] or 0.0
    return (
        ratio / (1 - ratio)
        if (blocks + 1) * max_deviation <= tolerance * (1 - ratio)
        else None
    )
