"""Hourly traffic forecasts based on daily and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir.analytics.traffic import clicks_per_hour, explode_hours, hour_start
from clickweir.storage import checkpoint_eagerly


def forecast_hourly_traffic(
    clicks: DataFrame, start: date, days: int = 7, history_days: int = 28
) -> DataFrame:
    """Return the `forecast` and actual `clicks` for each hour of the `days` from `start`.

    The forecast is an hour-of-day baseline times a day-of-week factor, estimated only from the
    `history_days` before `start`. Both are medians, so the forecast is robust to spikes and outages.
    """
    history_start = start - timedelta(days=history_days)
    end = start + timedelta(days=days)
    in_range = (F.col("timestamp") >= history_start.isoformat()) & (
        F.col("timestamp") < end.isoformat()
    )
    hourly_clicks = checkpoint_eagerly(clicks_per_hour(clicks.where(in_range)))

    weekday = F.dayofweek("event_date").alias("weekday")
    history = hourly_clicks.where(F.col("event_date") < start)
    baseline = history.groupBy("hour").agg(F.median("clicks").alias("usual"))
    ratio = F.try_divide("clicks", F.median("clicks").over(Window.partitionBy("hour")))
    weekday_factors = (
        history.withColumn("ratio", ratio)
        .groupBy(weekday)
        .agg(F.median("ratio").alias("factor"))
    )

    grid = clicks.sparkSession.range(days, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("event_date"),
        explode_hours().alias("hour"),
    )
    return (
        grid.withColumn("weekday", weekday)
        .join(hourly_clicks, ["event_date", "hour"], "left")
        .join(baseline, "hour", "left")
        .join(weekday_factors, "weekday", "left")
        .fillna({"clicks": 0, "usual": 0.0, "factor": 1.0})
        .select(
            hour_start().alias("hour_start"),
            "clicks",
            (F.col("usual") * F.col("factor")).alias("forecast"),
        )
    )
