"""Connected components by iterative graph contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Every node merges
into the neighbour with the lowest hash. The graph shrinks by a roughly constant fraction per iteration, so
even a long chain needs only a logarithmic number of iterations, each cheaper than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.operators.edges import symmetrize_edges, relabel
from clickweir.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component `label` of each `node` that has an edge to another node."""
    edges = stored(edges.where("src != dst").select("src", "dst").distinct())
    merges: list[DataFrame] = []
    while not merges or not edges.isEmpty():
        merges.append(stored(_choose_representatives(edges, seed=len(merges))))
        contracted = relabel(edges, merges[-1], "src", "dst").where("src != dst")
        endpoints = (
            F.least("src", "dst").alias("src"),
            F.greatest("src", "dst").alias("dst"),
        )
        edges = stored(contracted.select(*endpoints).distinct())

    labels = merges.pop()
    while merges:
        labels = relabel(merges.pop(), labels, "label")
    return stored(labels)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node in its neighbourhood.

    Even seeds exclude the node itself, so all leaves of a hub merge in one iteration regardless of their number.
    """
    src_key, dst_key = (
        F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("node"))
        for endpoint in ("src", "dst")
    )
    candidate = F.least(src_key, dst_key) if seed % 2 else dst_key
    return (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.min(candidate)["node"].alias("label"))
    )
