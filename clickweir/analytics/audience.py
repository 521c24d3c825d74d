"""Audience analytics: active users, retention, RFM scoring, bot detection and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.measures import percent, net_revenue, sum_where
from clickweir.functions.times import (
    EVENT_TIME,
    MINUTE,
    period_start,
    shift_time,
    filter_timestamped,
    utc_date,
    week_start,
)
from clickweir.operators.components import connected_components
from clickweir.operators.edges import relabel
from clickweir.operators.ordering import OrderedGroups, Running
from clickweir.operators.ranking import covers_position, with_cumulative_counts
from clickweir.storage import checkpoint_eagerly, stored

MAX_ACTIVITY_WINDOW_DAYS = 28
SCORE_LEVELS = 5
RFM_SCORE_METRICS = {
    "recency_score": "last_conversion",
    "frequency_score": "conversions",
    "money_score": "spent",
}


def active_users(clicks: DataFrame) -> DataFrame:
    """Return exact counts of daily, 7-day and 28-day active users and new users for each date with clicks.

    Each active day covers a user until their next active day. Users with the same day and gap are
    pre-aggregated before exploding over the following dates, which avoids a 28x fan-out per user.
    """
    user_days = (
        filter_timestamped(clicks, "user_id")
        .select("user_id", utc_date().alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    gap_days = F.least(
        F.datediff(F.lead("day").over(user_window), "day"),
        F.lit(MAX_ACTIVITY_WINDOW_DAYS),
    )
    activity_intervals = user_days.select(
        "day",
        gap_days.alias("gap"),
        F.lag("day").over(user_window).isNull().alias("is_new"),
    )
    days_since_active = F.col("age")
    return (
        activity_intervals.groupBy(*activity_intervals.columns)
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .groupBy(F.date_add("day", days_since_active).alias("event_date"))
        .agg(
            sum_where(days_since_active == 0, "count").alias("users_1d"),
            sum_where((days_since_active == 0) & F.col("is_new"), "count").alias(
                "new_users"
            ),
            sum_where(days_since_active < 7, "count").alias("users_7d"),
            F.sum("count").alias("users_28d"),
        )
        .where(F.col("users_1d") > 0)
    )


def weekly_retention(clicks: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue per cohort, grouping users by their first active week."""
    user_weeks = (
        filter_timestamped(clicks, "user_id")
        .groupBy("user_id", week_start(utc_date()).alias("week"))
        .agg(net_revenue().alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_number = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_stats = user_weeks.groupBy(
        "cohort_week", week_number.alias("week_number")
    ).agg(F.count("*").alias("active_users"), F.sum("revenue").alias("revenue"))
    cohort_users = F.first("active_users").over(
        Window.partitionBy("cohort_week").orderBy("week_number")
    )
    return cohort_stats.select(
        "cohort_week",
        "week_number",
        cohort_users.alias("cohort_users"),
        "active_users",
        percent("active_users", cohort_users).alias("retention_rate"),
        "revenue",
    )


def user_value_scores(clicks: DataFrame) -> DataFrame:
    """Score each buyer by quintile for recency, frequency and monetary value. Ties get the same score."""
    buyers = checkpoint_eagerly(
        filter_timestamped(clicks.where(F.col("conversion_value") > 0), "user_id")
        .groupBy("user_id")
        .agg(
            F.max(EVENT_TIME).alias("last_conversion"),
            F.count("*").alias("conversions"),
            net_revenue().alias("revenue"),
        )
    )
    buyer_metrics = buyers.withColumn("spent", F.round("revenue", 2))

    def compute_score(name: str, metric: str) -> Column:
        exceeded_boundaries = F.filter(
            "boundaries", lambda boundary: boundary[metric] < F.col(metric)
        )
        return (1 + F.size(exceeded_boundaries)).alias(name)

    return buyer_metrics.withColumn(
        "boundaries", _compute_quintile_boundaries(buyer_metrics).scalar()
    ).select(
        *buyers.columns,
        *(compute_score(name, metric) for name, metric in RFM_SCORE_METRICS.items()),
    )


def _compute_quintile_boundaries(buyers: DataFrame) -> DataFrame:
    """Return one row with the twelve thresholds, four per metric, that a buyer must exceed to reach the next score."""
    metrics = list(RFM_SCORE_METRICS.values())
    histograms = buyers.groupingSets([[metric] for metric in metrics], *metrics).agg(
        F.grouping_id().alias("measure"), F.count("*").alias("count")
    )
    cumulative_counts = with_cumulative_counts(
        OrderedGroups.all_hot(histograms, ["measure"], metrics)
    )
    candidates = cumulative_counts.withColumn(
        "level", F.explode(F.sequence(F.lit(1), F.lit(SCORE_LEVELS - 1)))
    )
    boundary_rank = F.expr(f"(level * total + {SCORE_LEVELS - 1}) div {SCORE_LEVELS}")
    return candidates.where(covers_position(boundary_rank)).agg(
        F.collect_list(F.struct(*metrics))
    )


def automated_visitors(clicks: DataFrame, min_peak_clicks: int = 20) -> DataFrame:
    """Return users with at least `min_peak_clicks` clicks in a 60-second sliding window, with their traffic share.

    At least half the clicks in such a burst fall in one calendar minute. A cheap per-minute count therefore
    filters out nearly all users, and the exact peak is computed only for the remaining candidates.
    """
    valid_clicks = filter_timestamped(clicks, "user_id")
    minute_counts = valid_clicks.groupBy("user_id", period_start(MINUTE)).count()
    candidate_id = F.when(2 * F.col("count") >= min_peak_clicks, F.col("user_id"))
    click_counts = stored(
        minute_counts.groupBy(candidate_id.alias("user_id")).agg(
            F.sum("count").alias("count")
        )
    )
    total_clicks = click_counts.agg(F.sum("count")).scalar()

    candidate_clicks = checkpoint_eagerly(
        valid_clicks.join(click_counts, "user_id", "left_semi").select(
            "user_id", EVENT_TIME, "session_id", "ip_address"
        )
    )
    user_totals = candidate_clicks.groupBy("user_id").agg(
        F.count("*").alias("clicks"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("ip_address").alias("addresses"),
    )
    bots = _peak_clicks_per_minute(candidate_clicks).where(
        F.col("peak_clicks") >= min_peak_clicks
    )
    traffic_share = (F.col("clicks") / total_clicks).alias("traffic_share")
    return bots.join(user_totals, "user_id").select(
        *bots.columns, "clicks", traffic_share, "sessions", "addresses"
    )


def _peak_clicks_per_minute(clicks: DataFrame) -> DataFrame:
    """Compute each user's peak click count over an inclusive 60-second sliding window, using a sweep line.

    Each click adds 1 at its timestamp and subtracts 1 just over a minute later. The peak is the maximum
    running sum.
    """
    timestamp_counts = clicks.groupBy("user_id", EVENT_TIME).count()
    increment = F.struct(
        F.col(EVENT_TIME).alias("time"), F.col("count").alias("change")
    )
    decrement = F.struct(
        shift_time(EVENT_TIME, MINUTE + 1).alias("time"),
        (-F.col("count")).alias("change"),
    )
    deltas = timestamp_counts.select("user_id", F.inline(F.array(increment, decrement)))
    ordered_deltas = OrderedGroups.all_hot(deltas, ["user_id"], ["time", "change"])
    running_counts = ordered_deltas.running(recent=Running(F.sum, "change")).to_frame()
    return running_counts.groupBy("user_id").agg(F.max("recent").alias("peak_clicks"))


def resolve_visitor_identities(clicks: DataFrame) -> DataFrame:
    """Resolve user IDs into visitors using connected components over shared sessions and devices.

    A device is an (IP address, user agent) pair. `visitor_id` is the minimum user ID in the component.
    """
    identified_clicks = clicks.where(F.col("user_id") != "")
    labels = connected_components(_build_identity_edges(identified_clicks))
    components = stored(
        labels.groupBy("label").agg(
            F.min("node").alias("smallest"), F.count("*").alias("size")
        )
    )
    users = (
        identified_clicks.select("user_id")
        .distinct()
        .withColumn("label", F.col("user_id"))
    )
    return (
        relabel(users, labels, "label")
        .join(components, "label", "left")
        .select(
            "user_id",
            F.coalesce("smallest", "user_id").alias("visitor_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def _build_identity_edges(clicks: DataFrame) -> DataFrame:
    """Link each user of a shared session or device to its minimum user ID. This star graph avoids all-pairs edges."""
    session_key = F.when(F.col("session_id") != "", F.array("session_id"))
    device_key = F.when(
        (F.col("ip_address") != "") & (F.col("user_agent") != ""),
        F.array("ip_address", "user_agent"),
    )
    user_keys = clicks.select(
        "user_id", F.explode(F.array(session_key, device_key)).alias("trace")
    )
    distinct_user_keys = checkpoint_eagerly(
        user_keys.where(F.col("trace").isNotNull()).distinct()
    )
    key_stats = distinct_user_keys.groupBy("trace").agg(
        F.min("user_id").alias("src"), F.count("*").alias("users")
    )
    shared_keys = stored(key_stats.where(F.col("users") > 1))
    return distinct_user_keys.join(shared_keys, "trace").select(
        "src", F.col("user_id").alias("dst")
    )
