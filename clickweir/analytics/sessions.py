"""Metrics for tracker-assigned sessions, and sessionization of clicks into visits by inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.columns import ColumnOrName, as_column
from clickweir.functions.measures import is_conversion, net_revenue
from clickweir.functions.times import (
    EVENT_TIME,
    HOUR,
    MINUTE,
    micros_between,
    period_start,
    shift_time,
    filter_timestamped,
    with_event_time,
)
from clickweir.operators.ordering import OrderedGroups, Running

VISIT_GAP_MINUTES = 30


def session_summary(clicks: DataFrame) -> DataFrame:
    """Return one row per session with its time span, depth, revenue and bounce flag.

    A single shuffle aggregates each session's clicks per user and deduplicates its pages. Both distinct
    counts then become plain counts, and the measures stay null on the many page rows.
    """
    rows = with_event_time(clicks.where(F.col("session_id").isNotNull()))
    is_user_row = F.col("facet") == "user_id"

    def mask_page_rows(column: ColumnOrName) -> Column:
        return F.when(is_user_row, as_column(column))

    id_columns = [
        "session_id",
        EVENT_TIME,
        "duration_seconds",
        "conversion_value",
        "is_bounce",
    ]
    aggs = {
        "first_time": (F.min, EVENT_TIME),
        "last_time": (F.max, EVENT_TIME),
        "clicks": (F.sum, F.lit(1)),
        "total_duration": (F.sum, "duration_seconds"),
        "revenue": (F.sum, "conversion_value"),
        "converted": (F.max, is_conversion()),
        "bounced": (F.max, F.col("is_bounce").eqNullSafe(True)),
    }
    grouped = rows.unpivot(
        id_columns, ["user_id", "page_url"], "facet", "value"
    ).groupBy("session_id", "facet", "value")
    partial_aggs = grouped.agg(
        *(
            agg_fn(mask_page_rows(column)).alias(name)
            for name, (agg_fn, column) in aggs.items()
        )
    )
    first_time, last_time, click_count, *other_aggs = (
        agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()
    )
    return partial_aggs.groupBy("session_id").agg(
        first_time,
        last_time,
        click_count,
        F.count(F.when(~is_user_row, F.col("value"))).alias("distinct_pages"),
        F.count(mask_page_rows("value")).alias("distinct_users"),
        *other_aggs,
    )


def visit_aggs() -> list[Column]:
    """Return the aggregate expressions that summarize a visit."""
    return [
        F.min(EVENT_TIME).alias("first_time"),
        F.max(EVENT_TIME).alias("last_time"),
        F.count("*").alias("clicks"),
        net_revenue().alias("revenue"),
    ]


def sessionize_by_inactivity(
    clicks: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES
) -> DataFrame:
    """Return each user's visits, numbered in time order. A gap longer than `gap_minutes` ends a visit.

    Such a gap can't occur within a period of `gap_minutes`, so clicks are pre-aggregated per user and period.
    The window then processes at most one row per period, however many clicks a user has.
    """
    return merge_partial_visits(visit_parts(clicks, gap_minutes), gap_minutes)


def visit_parts(clicks: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Pre-aggregate visit measures per user and `period` of `gap_minutes`. Supports streaming input."""
    period = period_start(gap_minutes * MINUTE).alias("period")
    return (
        filter_timestamped(clicks, "user_id")
        .groupBy("user_id", period)
        .agg(*visit_aggs())
    )


def merge_partial_visits(
    partial_visits: DataFrame, gap_minutes: int | Column = VISIT_GAP_MINUTES
) -> DataFrame:
    """Merge the output of `visit_parts` into numbered visits."""
    max_gap_micros = F.lit(MINUTE).cast("bigint") * gap_minutes
    user_window = Window.partitionBy("user_id").orderBy("first_time")
    gap_micros = micros_between(F.lag("last_time").over(user_window), "first_time")
    return (
        partial_visits.withColumn(
            "starts_visit", F.coalesce(gap_micros > max_gap_micros, F.lit(True))
        )
        .withColumn("visit_number", F.count_if("starts_visit").over(user_window))
        .groupBy("user_id", "visit_number")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("clicks").alias("clicks"),
            F.sum("revenue").alias("revenue"),
        )
    )


def peak_concurrent_sessions(clicks: DataFrame) -> DataFrame:
    """Return peak concurrency, measured at session starts, for each hour in which a session starts.

    A sweep line keeps a running count over all start and end events, so a session's processing cost is
    independent of its duration.
    """
    spans = (
        filter_timestamped(clicks, "session_id")
        .groupBy("session_id")
        .agg(
            F.min(EVENT_TIME).alias("opens"),
            shift_time(F.max(EVENT_TIME), 1).alias("closes"),
        )
    )
    events = spans.unpivot([], ["opens", "closes"], "event", "time")
    deltas = events.select(
        "time", F.when(F.col("event") == "opens", 1).otherwise(-1).alias("change")
    )
    concurrency = OrderedGroups.all_hot(deltas, [], ["time", "change"]).running(
        open=Running(F.sum, "change")
    )
    return (
        concurrency.to_frame()
        .where(F.col("change") == 1)
        .groupBy(period_start(HOUR, "time").alias("hour_start"))
        .agg(
            F.count("*").alias("sessions_started"),
            F.max("open").alias("peak_open"),
            F.min_by("time", F.struct(-F.col("open"), "time")).alias("peak_time"),
        )
    )
