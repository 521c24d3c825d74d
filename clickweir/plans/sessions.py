"""Plans for session and visit analytics."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import sessions
from clickweir.plans.sql import CLICKS, visits
from clickweir.sources.tables import click_events


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its time range, page depth, revenue and bounce flag."""
    return sessions.session_summary(click_events(spark, data_dir))


SESSION_SUMMARY_SQL = f"""
WITH {CLICKS}
SELECT session_id, min(t) AS first_time, max(t) AS last_time, count(*) AS clicks,
    count(DISTINCT page_url) AS distinct_pages, count(DISTINCT user_id) AS distinct_users,
    sum(duration_seconds)::BIGINT AS total_duration, sum(conversion_value) AS revenue,
    count(*) FILTER (conversion_value > 0) > 0 AS converted, count(*) FILTER (is_bounce) > 0 AS bounced
FROM clicks WHERE session_id IS NOT NULL GROUP BY session_id
"""


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks into visits based on inactivity gaps."""
    return sessions.sessionize_by_inactivity(click_events(spark, data_dir))


SESSIONIZE_BY_INACTIVITY_SQL = f"WITH {CLICKS} {visits('clicks')}"


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per hour."""
    return sessions.peak_concurrent_sessions(click_events(spark, data_dir))


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH {CLICKS},
spans AS (
    SELECT session_id, min(t) AS opens, max(t) AS closes FROM clicks
    WHERE t IS NOT NULL AND session_id IS NOT NULL GROUP BY 1),
starts AS (
    SELECT own.opens, count(*) AS open FROM spans own
    JOIN spans other ON own.opens BETWEEN other.opens AND other.closes GROUP BY own.session_id, own.opens)
SELECT date_trunc('hour', opens) AS hour_start, count(*) AS sessions_started, max(open) AS peak_open,
    first(opens ORDER BY open DESC, opens) AS peak_time
FROM starts GROUP BY 1
"""
