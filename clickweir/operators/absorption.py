"""Absorbing Markov chains whose walks end in success or failure, estimated from observed transition counts.

`states` has one row per integer `node` with its count of `departures`, of which `successes` ended in success.
`moves` holds the transition probability (`chance`) from `src` to another node `dst`. All other departures are failures.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from clickweir.functions.measures import sum_where
from clickweir.operators.propagation import accumulate
from clickweir.storage import checkpoint_eagerly

# A task holds three matrices of this many rows and columns, 2 MB each.
STATES_PER_BLOCK = 512
# Sentinel node: the start state as a `src` and the success state as a `dst`. It is the only node in block 0.
OUTSIDE = 0


def success_probabilities(
    states: DataFrame, moves: DataFrame, tolerance: float
) -> DataFrame:
    """Return the `probability` that a walk from each `node` succeeds, within a relative `tolerance`."""
    reversed_edges = moves.select("dst", "src", "chance").toDF("src", "dst", "weight")
    direct_success = states.select(
        "node", (F.col("successes") / F.col("departures")).alias("amount")
    )
    totals = accumulate(reversed_edges, direct_success, tolerance)
    return totals.select("node", F.least("total", F.lit(1.0)).alias("probability"))


def removal_losses(
    states: DataFrame, moves: DataFrame, block_size: int = STATES_PER_BLOCK
) -> DataFrame:
    """Compute the removal effect of each `node`, with an initial distribution proportional to `starts`.

    `base_probability` is the overall success probability, and `lost` is the probability of visiting the node and
    then succeeding. The visit probability is the expected number of visits from the start divided by that from
    the node itself, so a single solve covers all nodes.

    States are eliminated block by block, which is exact even when the chain has cycles. Nodes must be
    numbered from 1, and the computation stays sparse if the highest-traffic nodes come last.
    """
    max_node, total_starts = (
        states.agg(F.max("node"), F.sum("starts")).fillna(1).first()
    )
    paths = (
        moves.select("src", "dst", F.col("chance").alias("weight"))
        .union(states.select(F.lit(OUTSIDE), "node", F.col("starts") / total_starts))
        .union(
            states.select(
                "node", F.lit(OUTSIDE), F.col("successes") / F.col("departures")
            )
        )
    )
    n_blocks = math.ceil(max_node / block_size)
    for block in range(1, n_blocks + 1):
        combined = paths.union(
            _paths_through_block(
                _group_into_tiles(paths, block, n_blocks, block_size), block
            )
        )
        paths = checkpoint_eagerly(
            combined.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )

    from_start = F.col("src") == OUTSIDE
    to_success = F.col("dst") == OUTSIDE
    expected_visits = sum_where(from_start, "weight")
    success_prob = sum_where(to_success, "weight")
    expected_returns = sum_where(F.col("src") == F.col("dst"), "weight")
    return (
        paths.where(~(from_start & to_success))
        .groupBy(F.greatest("src", "dst").alias("node"))
        .agg((expected_visits / (1 + expected_returns) * success_prob).alias("lost"))
        .withColumn(
            "base_probability",
            paths.agg(sum_where(from_start & to_success, "weight")).scalar(),
        )
    )


def _group_into_tiles(
    paths: DataFrame, block: int, n_blocks: int, block_size: int
) -> GroupedData:
    """Group the paths into, within and out of `block` by each pair of blocks that it can connect.

    Among states that have already been eliminated, only self-loops are still needed.
    """

    def replicate_across_blocks(block_col: str) -> Column:
        all_blocks = F.sequence(F.lit(OUTSIDE), F.lit(n_blocks))
        return F.explode(
            F.when(F.col(block_col) == block, all_blocks).otherwise(F.array(block_col))
        )

    row, column = F.col("row"), F.col("column")
    return (
        paths.withColumns(
            {
                f"{endpoint}_block": F.ceil(F.col(endpoint) / block_size)
                for endpoint in ("src", "dst")
            }
        )
        .where((F.col("src_block") == block) | (F.col("dst_block") == block))
        .withColumn("row", replicate_across_blocks("src_block"))
        .withColumn("column", replicate_across_blocks("dst_block"))
        .where(
            (F.greatest(row, column) > block)
            | (row == column)
            | (F.least(row, column) == OUTSIDE)
        )
        .groupBy(row, column)
    )


def _paths_through_block(tiles: GroupedData, block: int) -> DataFrame:
    """Compute the weights of all paths that enter `block`, take any number of steps within it and then exit."""

    def compute_tile_paths(tile: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        block_nodes = np.union1d(
            pdf.src[pdf.src_block == block], pdf.dst[pdf.dst_block == block]
        )

        def get_submatrix(src_block: int, dst_block: int) -> pd.DataFrame:
            entries = pdf[(pdf.src_block == src_block) & (pdf.dst_block == dst_block)]
            return entries.pivot(index="src", columns="dst", values="weight").fillna(
                0.0
            )

        incoming = get_submatrix(tile[0], block).reindex(
            columns=block_nodes, fill_value=0.0
        )
        outgoing = get_submatrix(block, tile[1]).reindex(
            index=block_nodes, fill_value=0.0
        )
        internal = np.array(
            get_submatrix(block, block).reindex(
                index=block_nodes, columns=block_nodes, fill_value=0.0
            )
        )
        # Unlike a general matrix inverse, this only adds weight, so pairs with no path stay exactly 0.
        for pivot in range(len(block_nodes)):
            internal += np.outer(internal[:, pivot], internal[pivot]) / (
                1 - internal[pivot, pivot]
            )
        weights = (
            incoming.to_numpy()
            @ (np.eye(len(block_nodes)) + internal)
            @ outgoing.to_numpy()
        )
        if OUTSIDE < tile[0] == tile[1] <= block:
            weights *= np.equal.outer(
                incoming.index.to_numpy(), outgoing.columns.to_numpy()
            )
        rows, columns = weights.nonzero()
        return pd.DataFrame(
            {
                "src": incoming.index[rows],
                "dst": outgoing.columns[columns],
                "weight": weights[rows, columns],
            }
        )

    return tiles.applyInPandas(
        compute_tile_paths, "src bigint, dst bigint, weight double"
    )
