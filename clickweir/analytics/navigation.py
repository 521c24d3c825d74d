"""Graph analytics on site navigation, with pages as nodes and observed transitions as edges."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.analytics.journeys import ordered_journeys
from clickweir.functions.measures import is_conversion, sum_where
from clickweir.functions.pages import HOME_PAGE, page_path
from clickweir.operators.absorption import success_probabilities
from clickweir.operators.communities import TOLERANCE, detect_communities
from clickweir.operators.edges import symmetrize_edges
from clickweir.operators.ordering import Reach, Running, Shift
from clickweir.operators.propagation import accumulate, hop_distances
from clickweir.storage import checkpoint_eagerly


class PageGraph(NamedTuple):
    """Page transition graph with numeric node IDs, which are much cheaper than URLs to shuffle repeatedly.

    Attributes:
        pages: One row per `page_url`, with its `node` ID and outgoing transition count (`departures`).
        moves: Edges from `src` to `dst`, excluding self-loops, with their `count` and transition probability
            (`chance`).
    """

    pages: DataFrame
    moves: DataFrame


def build_page_graph(clicks: DataFrame) -> PageGraph:
    """Build the page graph from all journeys. Only transitions to a different page count as departures."""
    return _build_indexed_graph(
        _count_page_transitions(clicks), departs=F.col("page_url") != F.col("next_page")
    )


def page_rank(
    clicks: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each page's PageRank, within the relative `tolerance`, and its incoming transition count.

    Teleportation, including from dangling nodes, is uniform across pages and only scales the scores. It is
    therefore enough to propagate one unit of mass from each page and normalize at the end.
    """
    pages, edges = build_page_graph(clicks)
    weighted_edges = edges.withColumn("weight", damping * F.col("chance"))
    # Tighten the tolerance because normalization can add the error of the sum to each page's own error.
    raw_scores = accumulate(
        weighted_edges,
        pages.withColumn("amount", F.lit(1.0)),
        tolerance / (2 + tolerance),
    )
    incoming_counts = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("count").alias("moves_in")
    )
    score = F.col("total") / raw_scores.agg(F.sum("total")).scalar()
    return (
        pages.join(raw_scores, "node")
        .join(incoming_counts, "node", "left")
        .select(
            "page_url",
            score.alias("score"),
            F.coalesce("moves_in", F.lit(0)).alias("moves_in"),
        )
    )


def click_depth(clicks: DataFrame, home: str = HOME_PAGE) -> DataFrame:
    """Return the shortest-path distance in clicks from `home` to each page, or null if the page is unreachable."""
    pages, edges = build_page_graph(clicks)
    depths = hop_distances(edges, pages, is_origin=F.col("page_url") == home)
    return pages.join(depths, "node", "left").select(
        "page_url", F.col("hops").alias("depth")
    )


def page_conversion_probability(
    clicks: DataFrame, tolerance: float = 1e-2
) -> DataFrame:
    """Estimate the probability of eventually converting from each page, using a Markov chain of observed transitions.

    Sessions are truncated after their first conversion. Reloads (self-loops) only delay the outcome, so they
    are excluded to keep heavily reloaded pages from slowing convergence.
    """
    truncated_journeys = (
        ordered_journeys(
            clicks.withColumn("converts", is_conversion()), then_by=["converts"]
        )
        .running(converted=Running(F.max, "converts", Reach.BEFORE))
        .where(~F.col("converted").eqNullSafe(True))
        .shifted(next_page=Shift("page_url", 1))
    )
    pages, edges = _build_indexed_graph(
        truncated_journeys.groupBy("page_url", "next_page", "converts").count(),
        F.sum("count").alias("views"),
        sum_where(F.col("converts"), "count").alias("successes"),
        departs=~F.col("page_url").eqNullSafe(F.col("next_page")),
    )
    probabilities = success_probabilities(pages, edges, tolerance)
    return pages.join(probabilities, "node").select("page_url", "views", "probability")


def page_communities(clicks: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Detect communities of pages that visitors often navigate between, as candidates for menus and cross-links.

    The result has one row per path with transitions to or from another path; query strings and fragments are
    ignored. Each `community` is named after its page with the most transitions. `inside_share` is the fraction
    of a page's `moves` that stay within its community, so a low share indicates a bridge between communities.
    """
    path_transitions = _count_page_transitions(clicks).select(
        page_path().alias("src"), page_path("next_page").alias("dst"), "count"
    )
    edges = checkpoint_eagerly(path_transitions.where("src != dst"))
    # Use hashes instead of sequential IDs so that communities do not depend on partitioning or row order.
    src_id = F.xxhash64("src")
    dst_id = F.xxhash64("dst")
    labels = checkpoint_eagerly(
        detect_communities(
            edges.select(src_id, dst_id, "count").toDF("src", "dst", "weight"),
            tolerance,
        )
    )
    pages = checkpoint_eagerly(
        symmetrize_edges(edges)
        .join(labels.toDF("other_node", "other_label"), dst_id == F.col("other_node"))
        .join(labels, src_id == F.col("node"))
        .groupBy(F.col("src").alias("page_path"), "label")
        .agg(
            F.sum("count").alias("moves"),
            (
                sum_where(F.col("label") == F.col("other_label"), "count")
                / F.sum("count")
            ).alias("inside_share"),
        )
    )
    communities = pages.groupBy("label").agg(
        F.min_by("page_path", F.struct(-F.col("moves"), "page_path")).alias(
            "community"
        ),
        F.count("*").alias("community_pages"),
    )
    pages_with_community = pages.join(checkpoint_eagerly(communities), "label")
    return pages_with_community.select(
        "page_path", "community", "community_pages", "moves", "inside_share"
    )


def _count_page_transitions(clicks: DataFrame) -> DataFrame:
    """Count transitions from each page to each `next_page`, which is null at the end of a session."""
    steps = ordered_journeys(clicks).shifted(next_page=Shift("page_url", 1))
    return steps.groupBy("page_url", "next_page").count()


def _build_indexed_graph(
    transitions: DataFrame, *page_aggs: Column, departs: Column
) -> PageGraph:
    transitions = checkpoint_eagerly(transitions)
    page_totals = transitions.groupBy("page_url").agg(
        sum_where(departs, "count").alias("departures"), *page_aggs
    )
    pages = checkpoint_eagerly(
        page_totals.withColumn("node", F.monotonically_increasing_id())
    )
    edges = (
        transitions.where("page_url != next_page")
        .join(
            pages.select("page_url", F.col("node").alias("src"), "departures"),
            "page_url",
        )
        .join(
            pages.select(
                F.col("page_url").alias("next_page"), F.col("node").alias("dst")
            ),
            "next_page",
        )
        .select(
            "src",
            "dst",
            "count",
            (F.col("count") / F.col("departures")).alias("chance"),
        )
    )
    return PageGraph(pages, checkpoint_eagerly(edges))
