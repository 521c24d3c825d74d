"""Traffic by hour of day and day of week, and hourly anomaly detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.measures import count_conversions, percent
from clickweir.functions.times import (
    DAY,
    HOUR,
    filter_timestamped,
    utc_date,
    utc_hour,
    utc_weekday,
    with_event_time,
)

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7


def hourly_traffic(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks and time on page by UTC hour of day. Clicks with no event time get a null hour."""
    return _aggregate_traffic_by(clicks, "hour", utc_hour())


def daily_traffic(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks and time on page by day of week (Sunday = 1). Clicks with no event time get a null day."""
    return _aggregate_traffic_by(clicks, "day_of_week", utc_weekday())


def weekday_hour_traffic(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks and conversions for all 168 hours of the week, including hours with no traffic."""
    hourly_stats = (
        filter_timestamped(clicks)
        .groupBy(utc_weekday().alias("day_of_week"), utc_hour().alias("hour"))
        .agg(
            F.count("*").alias("total_clicks"),
            count_conversions().alias("conversions"),
            F.avg("duration_seconds").alias("avg_duration"),
        )
    )
    grid = clicks.sparkSession.range(1, DAYS_PER_WEEK + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("day_of_week"), explode_hours().alias("hour")
    )
    filled = grid.join(hourly_stats, grid.columns, "left").fillna(
        0, ["total_clicks", "conversions"]
    )
    return filled.select(
        *grid.columns,
        "total_clicks",
        "conversions",
        percent("conversions", "total_clicks").alias("conversion_rate"),
        "avg_duration",
    )


def clicks_per_hour(clicks: DataFrame) -> DataFrame:
    """Count `clicks` per `event_date` and `hour`, zero-filled to 24 rows for each date with traffic."""
    counts = (
        filter_timestamped(clicks)
        .groupBy(utc_date().alias("event_date"), utc_hour().alias("hour"))
        .count()
    )
    counts_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    grid = (
        counts.groupBy("event_date")
        .agg(counts_by_hour.alias("by_hour"))
        .withColumn("hour", explode_hours())
    )
    click_count = F.coalesce(F.try_element_at("by_hour", "hour"), F.lit(0))
    return grid.select("event_date", "hour", click_count.alias("clicks"))


def traffic_anomalies(clicks: DataFrame, factor: float = 3) -> DataFrame:
    """Compare each hour's click count with the median for that hour over the previous seven days.

    An hour is labeled `rush` above median * `factor` and `outage` below median / `factor`.
    `verdict` is null unless all seven previous days had traffic.
    """
    trailing_window = (
        Window.partitionBy("hour")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    history = F.sort_array(F.collect_list("clicks").over(trailing_window))
    median = F.when(F.size(history) == DAYS_PER_WEEK, history[DAYS_PER_WEEK // 2])
    actual = F.col("clicks")
    expected = F.col("expected")
    label = (
        F.when(actual > factor * expected, "rush")
        .when(factor * actual < expected, "outage")
        .when(expected.isNotNull(), "normal")
    )
    hourly_counts = clicks_per_hour(clicks).select(
        hour_start().alias("hour_start"), actual, median.alias("expected")
    )
    return hourly_counts.withColumn("verdict", label)


def explode_hours() -> Column:
    """Generate one row for each hour of the day."""
    return F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))


def hour_start() -> Column:
    """Return the start timestamp of `hour` on `event_date`."""
    return F.timestamp_micros(F.unix_date("event_date") * DAY + F.col("hour") * HOUR)


def _aggregate_traffic_by(clicks: DataFrame, name: str, period: Column) -> DataFrame:
    return (
        with_event_time(clicks)
        .groupBy(period.alias(name))
        .agg(
            F.count("*").alias("total_clicks"),
            F.avg("duration_seconds").alias("avg_duration"),
        )
        .orderBy(name)
    )
