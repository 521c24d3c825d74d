"""Streaming traffic metrics: windowed aggregations, running counts, trends and alerts."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.analytics.windows import (
    BOUNCE_RATE,
    LIVE_METRICS,
    WINDOW_COLUMNS,
    WindowMetric,
    flatten_window,
)
from clickweir.functions.measures import count_bounces, percent
from clickweir.functions.sketches import theta_sketch
from clickweir.functions.times import EVENT_TIME
from clickweir.operators.ranking import top_per_group
from clickweir.schema import CORE_FIELDS
from clickweir.sources.messages import parse_messages
from clickweir.storage import cached, stored
from clickweir.streaming.consumer import Consumer
from clickweir.streaming.supervision import LiveOutput, start_all

PAGE_COUNTS_REFRESH_SECONDS = 15


def start_window_metric(consumer: Consumer, metric: WindowMetric) -> LiveOutput:
    """Maintain a metric's full result table, using the metric's own trigger interval."""
    result = metric.compute(consumer.clicks(metric.fields))
    return consumer.maintain(
        metric.name, result, metric.key, metric.refresh_seconds, view=metric.ranked
    )


def start_live_analysis(consumer: Consumer) -> list[LiveOutput]:
    """Start concurrent queries for page views, device statistics and bounce rates, each with its own output."""
    return start_all(
        partial(start_window_metric, consumer, metric) for metric in LIVE_METRICS
    )


def start_page_counts(consumer: Consumer) -> LiveOutput:
    """Maintain a running count per page of messages with a user ID, regardless of event time."""
    clicks = parse_messages(consumer.messages(), CORE_FIELDS).where(
        F.col("user_id").isNotNull()
    )
    counts = clicks.groupBy("page_url").count()
    return consumer.maintain(
        "page_counts", counts, ["page_url"], PAGE_COUNTS_REFRESH_SECONDS
    )


def start_closed_windows(
    consumer: Consumer, metric: WindowMetric = BOUNCE_RATE
) -> list[LiveOutput]:
    """Append each window of a metric once it is final, then evict it so that the job can run indefinitely.

    Only clicks within the tolerance are aggregated. Out-of-tolerance clicks go to the second output.
    """
    consumer = consumer.bounded()
    return start_all(
        [
            partial(
                consumer.append,
                f"closed_{metric.name}",
                metric.compute(consumer.clicks(metric.fields)),
            ),
            partial(consumer.set_aside_untimely, "untimely_clicks"),
        ]
    )


def start_unique_visitors(consumer: Consumer, minutes: int = 5) -> LiveOutput:
    """Estimate distinct users and sessions per window with theta sketches, to avoid keeping every ID in state."""
    by_window = consumer.clicks(["user_id", "session_id"]).groupBy(
        F.window(EVENT_TIME, f"{minutes} minutes")
    )
    estimates = by_window.agg(
        F.count("*").alias("clicks"),
        F.theta_sketch_estimate(theta_sketch("user_id")).alias("users"),
        F.theta_sketch_estimate(theta_sketch("session_id")).alias("sessions"),
    )
    return consumer.maintain(
        "unique_visitors", flatten_window(estimates), ["window_start"]
    )


def start_trending_pages(
    consumer: Consumer, count: int = 5, window_minutes: int = 15, slide_minutes: int = 5
) -> LiveOutput:
    """Maintain the `count` most viewed pages per sliding window.

    Counts only increase, so a window's new top pages must come from its previous top pages or the pages updated
    in this batch. Only those are re-ranked.
    """
    views = flatten_window(
        consumer.clicks(required=["page_url"])
        .groupBy(
            F.window(
                EVENT_TIME, f"{window_minutes} minutes", f"{slide_minutes} minutes"
            ),
            "page_url",
        )
        .agg(F.count("*").alias("views"))
    )

    def get_top_pages(df: DataFrame) -> DataFrame:
        ranked = top_per_group(
            df, ["window_start"], [F.desc("views"), "page_url"], count
        )
        return ranked.select(*WINDOW_COLUMNS, "rank", "page_url", "views")

    table = consumer.table(
        "trending_pages", ["window_start", "rank"], get_top_pages(views).schema
    )

    def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
        with cached(get_top_pages(batch_df)) as batch_top_pages:
            previous_top_pages = table.read().join(
                batch_top_pages, "window_start", "left_semi"
            )
            candidates = batch_top_pages.unionByName(previous_top_pages).groupBy(
                *WINDOW_COLUMNS, "page_url"
            )
            table.upsert(
                get_top_pages(candidates.agg(F.max("views").alias("views"))), batch_id
            )

    return consumer.handle(
        "trending_pages", views, "update", update_rankings, table.read
    )


def start_bounce_alerts(
    consumer: Consumer, history: DataFrame, factor: int = 2, min_visits: int = 10
) -> LiveOutput:
    """Compare each referrer's current bounce rate with a baseline computed from the clicks in `history`.

    `alert` is true when a window has at least `min_visits` visits and its rate exceeds `factor` times the baseline.
    """
    baseline = stored(
        history.groupBy(F.col("referrer").alias("source")).agg(
            F.count("*").alias("usual_visits"), count_bounces().alias("usual_bounces")
        )
    )

    def multiply_as_decimal(left: str, right: str) -> Column:
        """Multiply two columns as decimals, so rates can be cross-multiplied without precision loss or overflow."""
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    exceeds_threshold = multiply_as_decimal(
        "bounces", "usual_visits"
    ) > factor * multiply_as_decimal("usual_bounces", "total_visits")
    current_rates = BOUNCE_RATE.compute(consumer.clicks(BOUNCE_RATE.fields))
    alerts = current_rates.join(
        baseline, F.col("referrer").eqNullSafe(F.col("source")), "left"
    ).select(
        *BOUNCE_RATE.key,
        "total_visits",
        "bounce_rate",
        percent("usual_bounces", "usual_visits").alias("usual_rate"),
        F.coalesce(
            (F.col("total_visits") >= min_visits) & exceeds_threshold, F.lit(False)
        ).alias("alert"),
    )
    return consumer.maintain("bounce_alerts", alerts, BOUNCE_RATE.key)
