"""Plans for attributing conversions to traffic sources."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import attribution
from clickweir.plans.sql import USER_CLICKS
from clickweir.sources.tables import click_events


def referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to traffic sources using first-touch, last-touch and linear models."""
    return attribution.referrer_attribution(click_events(spark, data_dir))


REFERRER_ATTRIBUTION_SQL = f"""
WITH {USER_CLICKS},
sales AS (
    SELECT row_number() OVER () AS sale, user_id, t AS sold, conversion_value AS amount
    FROM user_clicks WHERE conversion_value > 0),
touches AS (
    SELECT referrer, amount, count(*) OVER (PARTITION BY sale) AS touches,
        row_number() OVER (PARTITION BY sale ORDER BY t, referrer) AS from_first,
        row_number() OVER (PARTITION BY sale ORDER BY t DESC, referrer) AS from_last
    FROM sales LEFT JOIN (SELECT * FROM user_clicks WHERE referrer IS NOT NULL) touch
        ON touch.user_id = sales.user_id AND t BETWEEN sold - INTERVAL 168 HOURS AND sold)
SELECT referrer, coalesce(sum(amount) FILTER (from_first = 1), 0) AS first_touch,
    coalesce(sum(amount) FILTER (from_last = 1), 0) AS last_touch, sum(amount / touches) AS linear_touch
FROM touches GROUP BY referrer
"""


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to first conversion for users from each traffic source."""
    return attribution.time_to_conversion(click_events(spark, data_dir))


TIME_TO_CONVERSION_SQL = f"""
WITH {USER_CLICKS},
waits AS (
    SELECT first(referrer ORDER BY t, referrer NULLS FIRST) AS first_referrer,
        (epoch_us(min(t) FILTER (conversion_value > 0)) - epoch_us(min(t))) / 1e6 AS wait
    FROM user_clicks GROUP BY user_id)
SELECT first_referrer, count(*) AS users, count(wait) AS converted_users, avg(wait) AS avg_seconds,
    median(wait) AS median_seconds
FROM waits GROUP BY first_referrer
"""


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traffic source's removal effect: the share of conversions that would be lost without it."""
    return attribution.markov_attribution(click_events(spark, data_dir))
