"""Item recommendations based on co-occurrence in users' view histories.

Items are grouped by first-neighbour clustering, following Sarfraz, Sharma and Stiefelhagen, "Efficient
parameter-free clustering using first neighbor relations" (2019): each item shares a cluster (`shelf`) with its
nearest neighbour. Users are recommended the most viewed items in the clusters they have browsed. No step compares
all pairs of a user's items, which would be quadratic for a crawler.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.pages import is_item_page
from clickweir.functions.times import EVENT_TIME, filter_timestamped
from clickweir.operators.components import connected_components
from clickweir.operators.edges import symmetrize_edges, relabel
from clickweir.operators.ordering import OrderedGroups, Reach, Running, Shift
from clickweir.operators.ranking import with_row_number, top_per_group
from clickweir.operators.skew import explode_range, find_hot_keys
from clickweir.storage import checkpoint_eagerly, stored

# Two items co-occur when a user's first views of them are at most this many items apart.
CONTEXT_STEPS = 3
# Smoothing term added to a cluster's viewer count to down-weight clusters with few viewers.
AUDIENCE_PRIOR = 50


def recommend_item_pages(clicks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` unseen item pages for each user who viewed items.

    An item's `score` is the user's interest in its cluster times its share of that cluster's viewers. Ties, including
    all items in clusters the user hasn't browsed, are broken by viewer count. Ranking within a cluster is the same for
    every user, so each cluster's first `top_n` items plus as many as the user has seen give the exact result.
    """
    views = checkpoint_eagerly(
        filter_timestamped(clicks.where(is_item_page()), "user_id")
        .groupBy("user_id", "page_url")
        .agg(
            F.min(EVENT_TIME).alias("discovered"),
            (1 + F.log(F.count("*"))).alias("interest"),
        )
    )
    viewer_counts = views.groupBy("page_url").agg(
        F.count("*").alias("viewers"), (-F.count("*")).alias("rarity")
    )
    catalogue = stored(
        with_row_number(viewer_counts, ["rarity", "page_url"], "item").drop("rarity")
    )
    interactions = checkpoint_eagerly(
        views.join(catalogue, "page_url").drop("page_url")
    )
    clusters = stored(
        _assign_item_clusters(
            catalogue, connected_components(_strongest_edges(interactions))
        )
    )

    candidates = _score_cluster_candidates(interactions, clusters, top_n).union(
        _get_popular_candidates(interactions, top_n)
    )
    unseen = (
        candidates.withColumn("is_seen", F.lit(False))
        .union(interactions.select("user_id", "item", F.lit(0.0), F.lit(True)))
        .groupBy("user_id", "item")
        .agg(
            F.round(F.max("score"), 9).alias("score"), F.max("is_seen").alias("is_seen")
        )
        .where(~F.col("is_seen"))
    )
    top_items = top_per_group(unseen, ["user_id"], [F.desc("score"), "item"], top_n)
    return top_items.join(catalogue, "item").select(
        "user_id", "rank", "page_url", "score"
    )


def _strongest_edges(interactions: DataFrame) -> DataFrame:
    """Return an edge from each item to the neighbour with the highest observed minus expected co-occurrence count."""
    first_views = interactions.select(
        "user_id", "discovered", F.struct("item", "viewers").alias("src")
    )
    histories = OrderedGroups.of(
        first_views,
        ["user_id"],
        ["discovered", "src"],
        find_hot_keys(interactions, "user_id"),
    )
    lags = {
        f"back_{offset}": Shift("src", -offset)
        for offset in range(1, CONTEXT_STEPS + 1)
    }
    cooccurrences = (
        histories.shifted(**lags)
        .select("src", F.explode(F.array(*lags)).alias("dst"))
        .dropna()
    )
    viewer_product = (F.col("src.viewers").cast("double") * F.col("dst.viewers")).alias(
        "audiences"
    )
    edges = cooccurrences.select(
        F.col("src.item").alias("src"), F.col("dst.item").alias("dst"), viewer_product
    )
    expected_count = (
        2 * CONTEXT_STEPS * F.col("audiences") / interactions.agg(F.count("*")).scalar()
    )
    return (
        symmetrize_edges(edges)
        .groupBy("src", "dst", "audiences")
        .count()
        .withColumn("surplus", F.col("count") - expected_count)
        .groupBy("src")
        .agg(F.max_by("dst", F.struct("surplus", -F.col("dst"))).alias("dst"))
    )


def _assign_item_clusters(catalogue: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each `item` with its cluster (`shelf`), the cluster `size`, and its rank (`place`) and viewer `share`."""
    items = relabel(
        catalogue.select("item", "viewers", F.col("item").alias("shelf")),
        labels,
        "shelf",
    )
    ranked = OrderedGroups.of(
        items, ["shelf"], ["item"], find_hot_keys(items, "shelf")
    ).running(
        place=Running(F.sum, F.lit(1)),
        size=Running(F.sum, F.lit(1), Reach.WHOLE),
        audience=Running(F.sum, "viewers", Reach.WHOLE),
    )
    share = F.col("viewers") / (F.col("audience") + AUDIENCE_PRIOR)
    return ranked.to_frame().select(
        "item", "shelf", "size", "place", share.alias("share")
    )


def _score_cluster_candidates(
    interactions: DataFrame, clusters: DataFrame, top_n: int
) -> DataFrame:
    user_clusters = interactions.join(clusters, "item").groupBy(
        "user_id", "shelf", "size"
    )
    interests = user_clusters.agg(
        F.sum("interest").alias("interest"),
        F.least(F.count("*") + top_n, "size").alias("enough"),
    )
    candidates = explode_range(interests.drop("size"), "enough", "place").join(
        clusters, ["shelf", "place"]
    )
    return candidates.select(
        "user_id", "item", (F.col("interest") * F.col("share")).alias("score")
    )


def _get_popular_candidates(interactions: DataFrame, top_n: int) -> DataFrame:
    """Return the most viewed items overall as fallback candidates, enough to include `top_n` unseen ones per user."""
    users = interactions.groupBy("user_id").agg((F.count("*") + top_n).alias("enough"))
    return explode_range(users, "enough", "item").select(
        "user_id", "item", F.lit(0.0).alias("score")
    )
