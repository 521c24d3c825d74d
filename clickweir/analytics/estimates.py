"""Approximate metrics from bounded-size sketches, for cases where an exact result requires a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.columns import all_not_null
from clickweir.functions.sketches import SKETCH_LG_SLOTS, hll_sketch, theta_sketch
from clickweir.functions.times import filter_timestamped, utc_date, week_start
from clickweir.storage import checkpoint_eagerly

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 4_000

HEAVY_HITTER_FIELDS = ("page_url", "user_id", "ip_address")
COUNTERS_PER_SHARE = 25


def duration_percentiles(clicks: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 time on page per date and device type."""
    percentiles = F.percentile_approx(
        "duration_seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_timestamped(clicks, "duration_seconds")
        .groupBy(utc_date().alias("event_date"), "device_type")
        .agg(
            F.count("*").alias("clicks"),
            *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def heavy_hitters(
    clicks: DataFrame,
    fields: Sequence[str] = HEAVY_HITTER_FIELDS,
    share_denominator: int = 200,
) -> DataFrame:
    """Find the values that account for at least `1 / share_denominator` of each field's non-null rows.

    A frequent-items sketch finds them in a single pass without materializing the long tail. It never
    undercounts, so there are no false negatives. It can overcount by at most one seventh of the threshold,
    so values just below the threshold may also be returned.
    """

    def summarize_field(field: str) -> Column:
        top_items = F.expr(
            f"approx_top_k(`{field}`, {2 * share_denominator}, {COUNTERS_PER_SHARE * share_denominator})"
        )
        return F.struct(
            F.lit(field).alias("field"),
            top_items.alias("leaders"),
            F.count(field).alias("field_rows"),
        )

    summaries = clicks.agg(F.array(*map(summarize_field, fields)).alias("all")).select(
        F.inline("all")
    )
    item_counts = summaries.select(
        "field", F.inline("leaders").alias("item", "clicks"), "field_rows"
    )
    return item_counts.where(
        F.col("item").isNotNull()
        & (F.col("clicks") * share_denominator >= F.col("field_rows"))
    )


def audience_overlap(clicks: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of top referrers.

    A top referrer has at least `1 / share_denominator` of the clicks, so there are at most `share_denominator`
    of them. Each gets one Theta sketch of its users (at most 256 KB), and only the sketches are compared.
    """
    valid_clicks = clicks.where(all_not_null(["user_id", "referrer"]))
    top_counts = (
        valid_clicks.rollup("referrer")
        .count()
        .orderBy(F.desc("count"), "referrer")
        .limit(share_denominator + 1)
        .collect()
    )
    top_referrers = [
        row.referrer
        for row in top_counts[1:]
        if row["count"] * share_denominator >= top_counts[0]["count"]
    ]
    audiences = valid_clicks.where(F.col("referrer").isin(top_referrers)).groupBy(
        "referrer"
    )
    sketches = checkpoint_eagerly(audiences.agg(theta_sketch("user_id").alias("users")))
    later_referrers = F.filter(
        F.lit(top_referrers).cast("array<string>"),
        lambda referrer: referrer > F.col("referrer_a"),
    )
    sketches_a = sketches.select(
        F.col("referrer").alias("referrer_a"), F.col("users").alias("users_a")
    )
    sketches_b = sketches.select(
        F.col("referrer").alias("referrer_b"), F.col("users").alias("users_b")
    )
    pairs = sketches_a.withColumn("referrer_b", F.explode(later_referrers)).join(
        F.broadcast(sketches_b), "referrer_b"
    )

    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", SKETCH_LG_SLOTS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users_a", "users_b")
    )
    return pairs.select(
        "referrer_a",
        "referrer_b",
        union_size.alias("users_either"),
        F.least(intersection_size, union_size).alias("users_both"),
    )


def daily_page_summaries(clicks: DataFrame) -> DataFrame:
    """Return exact `views` and a mergeable HyperLogLog `sketch` of users per page and date."""
    return (
        filter_timestamped(clicks, "user_id", "page_url")
        .groupBy("page_url", utc_date().alias("event_date"))
        .agg(F.count("*").alias("views"), hll_sketch("user_id").alias("sketch"))
    )


def page_visitors(summaries: DataFrame) -> DataFrame:
    """Roll up `daily_page_summaries` into views and estimated distinct users per page and week.

    Rows with a null `week_start` hold the all-time totals.
    """
    summaries_with_week = summaries.withColumn("week_start", week_start("event_date"))
    return summaries_with_week.groupingSets(
        [["page_url", "week_start"], ["page_url"]], "page_url", "week_start"
    ).agg(
        F.sum("views").alias("views"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"),
    )
