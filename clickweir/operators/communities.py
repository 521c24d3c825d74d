"""Community detection in a weighted, undirected graph by modularity optimization.

This is a parallel form of the Louvain method of Blondel et al., "Fast unfolding of communities in large
networks" (2008). Each node moves to the neighbouring community where its edge weight most exceeds that expected
from the community's volume, so hubs don't collapse the graph into a single community. The communities are then
contracted into the nodes of a smaller graph, and the process repeats.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.operators.edges import symmetrize_edges, relabel
from clickweir.operators.propagation import PartitionedEdges
from clickweir.storage import checkpoint_eagerly, stored

# Convergence threshold for the modularity gain. Modularity ranges from -0.5 to 1.
TOLERANCE = 1e-3


def detect_communities(edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return the community `label` of each `node` in `edges` (`src`, `dst`, `weight`).

    Both the sweeps within a level and the levels continue while they improve modularity by more than `tolerance`.
    """
    adjacency = _merge_parallel_edges(symmetrize_edges(edges))
    level_labels, gain = _move_nodes(adjacency, tolerance)
    labels = level_labels
    while gain > tolerance:
        adjacency = _merge_parallel_edges(
            relabel(adjacency, level_labels, "src", "dst")
        )
        level_labels, gain = _move_nodes(adjacency, tolerance)
        labels = relabel(labels, level_labels, "label")
    return labels


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return checkpoint_eagerly(
        edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )


def _move_nodes(edges: DataFrame, tolerance: float) -> tuple[DataFrame, float]:
    """Run the Louvain local moving phase and return the best labels with their modularity gain.

    Simultaneous moves could oscillate forever, so one half of the nodes moves in a sweep and the other in the next.
    Convergence is therefore checked over two sweeps. Each sweep also computes the modularity of its input labels.
    """
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    state = checkpoint_eagerly(degrees.withColumn("label", F.col("node")))
    move_aggs = _evaluate_moves(total_degree=state.agg(F.sum("degree")).first()[0] or 1)
    candidate_aggs = [
        F.sum("weight").alias("tie"),
        F.max(F.col("src") == F.col("dst")).alias("is_own"),
    ]
    # Add a zero-weight self-loop to each node so that its current community is always a candidate.
    links = edges.where("src != dst").union(state.select("node", "node", F.lit(0)))
    with PartitionedEdges(
        links.join(state.select(F.col("node").alias("dst"), "degree"), "dst")
    ) as graph:
        history: list[tuple[float, DataFrame]] = []
        for sweep in count():
            members = _with_volumes(state, graph.lanes)
            candidates = (
                graph.leaving(members)
                .groupBy("dst", "degree", "label", "volume")
                .agg(*candidate_aggs)
            )
            nodes = candidates.groupBy(F.col("dst").alias("node"), "degree").agg(
                *move_aggs
            )
            can_move = (
                F.pmod(F.xxhash64("node", F.lit(sweep // 2)), F.lit(2)) == sweep % 2
            )
            label = F.coalesce(
                "if_alone", F.when(can_move, F.col("best")), "own"
            ).alias("label")
            next_state = nodes.select(
                "node", "degree", label, "share", F.expr("best != own AS restless")
            )
            next_state = stored(next_state, edges.sparkSession)
            modularity, can_improve = next_state.agg(
                F.sum("share"), F.max("restless")
            ).first()
            history.append((round(modularity or 0.0, 9), state))
            scores = [score for score, _ in history]
            if not can_improve or (
                sweep >= 2 and max(scores[-2:]) - max(scores[:-2]) <= tolerance
            ):
                return (
                    history[scores.index(max(scores))][1].select("node", "label"),
                    max(scores) - scores[0],
                )
            state = next_state


def _with_volumes(state: DataFrame, n_salts: int) -> DataFrame:
    """Return each node with its community's `volume` (total degree), salting the join key to avoid skew."""
    salted = state.withColumn("part", F.pmod(F.hash("node"), F.lit(n_salts)))
    volume = F.sum(F.sum("degree")).over(Window.partitionBy("label"))
    volumes = salted.groupBy("label", "part").agg(volume.alias("volume"))
    return salted.join(volumes, ["label", "part"]).select("node", "label", "volume")


def _evaluate_moves(total_degree: int) -> list[Column]:
    """Return aggregates for a node's `own` community, modularity `share` (up to a constant) and `best` community.

    A singleton node may join a larger community in any sweep (`if_alone`).
    """
    is_own, degree = F.col("is_own"), F.col("degree")
    other_volume = F.col("volume") - F.when(is_own, degree).otherwise(0)
    gain = F.col("tie") - other_volume / total_degree * degree
    sort_key = F.struct(gain, is_own, "label")
    is_larger = (other_volume > degree) | (
        (other_volume == degree) & (F.col("label") > F.col("dst"))
    )
    best_larger = F.max(F.when(is_own | is_larger, sort_key))["label"]
    return [
        F.max_by("label", is_own).alias("own"),
        (F.max_by(gain, is_own) / total_degree).alias("share"),
        F.max(sort_key)["label"].alias("best"),
        F.when(F.max(is_own & (other_volume == 0)), best_larger).alias("if_alone"),
    ]
