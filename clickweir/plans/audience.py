"""Plans for audience analytics."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import audience
from clickweir.plans.sql import USER_CLICKS
from clickweir.sources.tables import click_events


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users and rolling 1-day, 7-day and 28-day active users for each day."""
    return audience.active_users(click_events(spark, data_dir))


ACTIVE_USERS_SQL = f"""
WITH {USER_CLICKS},
days AS (
    SELECT DISTINCT user_id, t::DATE AS day, min(t::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM user_clicks)
SELECT event_date, count(*) FILTER (day = event_date) AS users_1d,
    count(*) FILTER (first_day = event_date) AS new_users,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS event_date FROM days) JOIN days ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by week for each weekly cohort of new users."""
    return audience.weekly_retention(click_events(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
WITH {USER_CLICKS},
weeks AS (
    SELECT user_id, conversion_value, date_trunc('week', t)::DATE AS week,
        date_trunc('week', min(t) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM user_clicks),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_number, cohort_users,
    count(DISTINCT user_id) AS active_users, 100 * active_users / cohort_users AS retention_rate,
    coalesce(sum(conversion_value), 0) AS revenue
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 3
"""


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return audience.user_value_scores(click_events(spark, data_dir))


USER_VALUE_SCORES_SQL = f"""
WITH {USER_CLICKS},
buyers AS (
    SELECT user_id, max(t) AS last_conversion, count(*) AS conversions, sum(conversion_value) AS revenue
    FROM user_clicks WHERE conversion_value > 0 GROUP BY 1)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_conversion) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY conversions) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY round(revenue, 2)) - 1) // count(*) OVER ())::INTEGER AS money_score
FROM buyers
"""


def automated_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bots by click rate and report their share of traffic."""
    return audience.automated_visitors(click_events(spark, data_dir))


AUTOMATED_VISITORS_SQL = f"""
WITH {USER_CLICKS},
paced AS (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY t RANGE INTERVAL 60 SECONDS PRECEDING) AS recent
    FROM user_clicks)
SELECT user_id, max(recent) AS peak_clicks, count(*) AS clicks,
    count(*) / (SELECT count(*) FROM user_clicks) AS traffic_share,
    count(DISTINCT session_id) AS sessions, count(DISTINCT ip_address) AS addresses
FROM paced GROUP BY user_id HAVING peak_clicks >= 20
"""


def linked_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user ids that share a session or a device to a single visitor identity."""
    return audience.resolve_visitor_identities(click_events(spark, data_dir))


LINKED_VISITORS_SQL = """
WITH RECURSIVE
traces AS (
    SELECT user_id, [session_id] AS trace FROM click_events WHERE user_id <> '' AND session_id <> ''
    UNION SELECT user_id, [ip_address, user_agent] FROM click_events
    WHERE user_id <> '' AND ip_address <> '' AND user_agent <> ''),
links AS (SELECT DISTINCT a.user_id AS src, b.user_id AS dst FROM traces a JOIN traces b USING (trace)),
reached(visitor_id, user_id) AS (
    SELECT DISTINCT user_id, user_id FROM click_events
    WHERE user_id <> '' AND user_id NOT IN (SELECT src FROM links WHERE dst < src)
    UNION SELECT visitor_id, dst FROM reached JOIN links ON src = user_id)
SELECT user_id, min(visitor_id) AS visitor_id, count(*) OVER (PARTITION BY min(visitor_id)) AS group_size
FROM reached GROUP BY user_id
"""
