"""Node elimination for directed graphs: shorten paths while preserving their combined weights.

A node is eliminated by connecting each predecessor directly to each successor. It keeps its incoming edges, so its
value is still computed, but loses its outgoing edges. This is Gauss-Jordan elimination, and it is exact. Non-adjacent
nodes can be eliminated in the same pass, so a chain, one-way or bidirectional, shrinks by a third per pass, and a
small cycle that a crawler repeats for thousands of clicks takes only as many passes as it has pages.
"""

from collections.abc import Callable
from itertools import count
from operator import add, mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.storage import stored


class PathSemiring(NamedTuple):
    """Operations for combining edge weights: in series, in parallel, and with a self-loop's closure."""

    in_series: Callable[[Column, Column], Column]
    in_parallel: Callable[[Column], Column]
    before_loop: Callable[[Column, Column], Column]


SHORTEST = PathSemiring(add, F.min, lambda weight, loop_weight: weight)
SUMMED = PathSemiring(
    mul, F.sum, lambda weight, loop_weight: weight / (1 - loop_weight)
)


def eliminate_low_in_degree_nodes(
    links: DataFrame, rule: PathSemiring, max_sources: int
) -> DataFrame:
    """Rewrite edges (`src`, `dst`, `weight`) so that no node with in-degree 1 to `max_sources` has outgoing edges."""
    links = stored(_merge_parallel_edges(links, rule))
    for seed in count():
        selected_nodes = stored(_entrances_to_bypass(links, rule, max_sources, seed))
        if selected_nodes.isEmpty():
            return _eliminate_self_loops(links, rule)
        weight = F.col("weight")
        shortcuts = F.transform(
            "entrances",
            lambda e: e.withField("weight", rule.in_series(e["weight"], weight)),
        )
        in_edges = F.inline(F.coalesce(shortcuts, F.array(F.struct("src", "weight"))))
        links = stored(
            _merge_parallel_edges(
                links.join(selected_nodes, "src", "left").select(in_edges, "dst"), rule
            )
        )


def _merge_parallel_edges(links: DataFrame, rule: PathSemiring) -> DataFrame:
    return links.groupBy("src", "dst").agg(
        rule.in_parallel(F.col("weight")).alias("weight")
    )


def _entrances_to_bypass(
    links: DataFrame, rule: PathSemiring, max_sources: int, seed: int
) -> DataFrame:
    """Select an independent set of low in-degree nodes (`src`) by hash priority, with their in-edges (`entrances`)."""
    is_loop = F.col("src") == F.col("dst")
    endpoints = links.where(~is_loop).select(
        F.posexplode(F.array("src", "dst")).alias("enters", "dst")
    )
    degrees = endpoints.groupBy("dst").agg(
        F.sum("enters").alias("sources"), F.count("*").alias("links")
    )
    candidates = (
        degrees.where(F.col("sources").between(1, max_sources))
        .where("links > sources")
        .select("dst")
    )
    inbound = links.join(candidates, "dst", "left_semi")
    max_endpoint = F.greatest(
        *(
            F.struct(F.xxhash64(c, F.lit(seed)), F.col(c).alias("node"))
            for c in ("src", "dst")
        )
    )
    deferred = (
        inbound.where(~is_loop)
        .join(candidates.toDF("src"), "src", "left_semi")
        .select(max_endpoint["node"].alias("dst"))
    )
    selected = inbound.join(deferred, "dst", "left_anti").groupBy("dst")
    selected = selected.agg(
        F.collect_list(F.when(~is_loop, F.struct("src", "weight"))).alias("ways"),
        F.sum(F.when(is_loop, F.col("weight")).otherwise(0)).alias("loop"),
    )
    in_edges = F.transform(
        "ways",
        lambda e: e.withField("weight", rule.before_loop(e["weight"], F.col("loop"))),
    )
    return selected.select(F.col("dst").alias("src"), in_edges.alias("entrances"))


def _eliminate_self_loops(links: DataFrame, rule: PathSemiring) -> DataFrame:
    loops = links.where("src = dst").select("dst", F.col("weight").alias("loop"))
    weight = rule.before_loop(F.col("weight"), F.coalesce("loop", F.lit(0))).alias(
        "weight"
    )
    return (
        links.where("src != dst")
        .join(loops, "dst", "left")
        .select("src", "dst", weight)
    )
