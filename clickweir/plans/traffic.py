"""Plans for time-based traffic analytics."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import traffic
from clickweir.plans.sql import CLICKS
from clickweir.sources.tables import click_events


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate click count and average time on page by hour of day."""
    return traffic.hourly_traffic(click_events(spark, data_dir))


HOURLY_TRAFFIC_SELECT = """
SELECT hour(t)::INTEGER AS hour, count(*) AS total_clicks, avg(duration_seconds) AS avg_duration
FROM clicks GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
HOURLY_TRAFFIC_SQL = f"WITH {CLICKS} {HOURLY_TRAFFIC_SELECT}"


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate click count and average time on page by day of week."""
    return traffic.daily_traffic(click_events(spark, data_dir))


DAILY_TRAFFIC_SELECT = """
SELECT (dayofweek(t) + 1)::INTEGER AS day_of_week, count(*) AS total_clicks,
    avg(duration_seconds) AS avg_duration
FROM clicks GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
DAILY_TRAFFIC_SQL = f"WITH {CLICKS} {DAILY_TRAFFIC_SELECT}"


def weekday_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks and conversions by day of week and hour, including combinations with no traffic."""
    return traffic.weekday_hour_traffic(click_events(spark, data_dir))


WEEKDAY_HOUR_TRAFFIC_SQL = f"""
WITH {CLICKS},
grid AS (SELECT (range // 24 + 1)::INTEGER AS day_of_week, (range % 24)::INTEGER AS hour FROM range(168))
SELECT day_of_week, hour, count(t) AS total_clicks, count(*) FILTER (conversion_value > 0) AS conversions,
    100 * conversions / nullif(total_clicks, 0) AS conversion_rate, avg(duration_seconds) AS avg_duration
FROM grid LEFT JOIN clicks ON dayofweek(t) + 1 = day_of_week AND hour(t) = hour
GROUP BY day_of_week, hour
"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose click count is far above or below the baseline for that hour of day."""
    return traffic.traffic_anomalies(click_events(spark, data_dir))


TRAFFIC_ANOMALIES_SQL = f"""
WITH {CLICKS},
grid AS (
    SELECT day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT date_trunc('day', t) AS day FROM clicks WHERE t IS NOT NULL)),
hours AS (
    SELECT hour_start, count(t) AS clicks
    FROM grid LEFT JOIN clicks ON date_trunc('hour', t) = hour_start GROUP BY 1),
compared AS (
    SELECT *, (
        SELECT CASE WHEN count(*) = 7 THEN median(past.clicks)::BIGINT END FROM hours past
        WHERE hour(past.hour_start) = hour(now.hour_start)
            AND date_diff('day', past.hour_start, now.hour_start) BETWEEN 1 AND 7) AS expected
    FROM hours now)
SELECT *, CASE WHEN clicks > 3 * expected THEN 'rush' WHEN 3 * clicks < expected THEN 'outage'
    WHEN expected IS NOT NULL THEN 'normal' END AS verdict
FROM compared
"""
