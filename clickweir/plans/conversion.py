"""Plans for conversion and revenue analysis."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import conversion
from clickweir.plans.sql import CLICKS
from clickweir.sources.tables import click_events


def conversion_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visits, revenue and conversion rate per referrer."""
    return conversion.conversion_by_referrer(click_events(spark, data_dir))


CONVERSION_BY_REFERRER_SELECT = """
SELECT referrer, count(*) AS total_visits, sum(conversion_value) AS total_revenue,
    avg(conversion_value) AS avg_conversion, count(*) FILTER (conversion_value > 0) AS conversions,
    100 * conversions / total_visits AS conversion_rate
FROM clicks GROUP BY referrer ORDER BY conversion_rate DESC, referrer NULLS FIRST
"""
CONVERSION_BY_REFERRER_SQL = f"WITH {CLICKS} {CONVERSION_BY_REFERRER_SELECT}"


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visits and revenue per device type."""
    return conversion.conversion_by_device(click_events(spark, data_dir))


CONVERSION_BY_DEVICE_SELECT = """
SELECT device_type, count(*) AS total_visits, sum(conversion_value) AS total_revenue,
    avg(conversion_value) AS avg_conversion
FROM clicks GROUP BY device_type ORDER BY total_revenue DESC NULLS LAST, device_type NULLS FIRST
"""
CONVERSION_BY_DEVICE_SQL = f"WITH {CLICKS} {CONVERSION_BY_DEVICE_SELECT}"


def conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion metrics by referrer, device and country, with all subtotals."""
    return conversion.conversion_cube(click_events(spark, data_dir))


CONVERSION_CUBE_SQL = """
SELECT grouping(referrer, device_type, country)::INTEGER AS level, referrer, device_type, country,
    count(*) AS total_visits, count(DISTINCT user_id) AS users,
    count(*) FILTER (conversion_value > 0) AS conversions,
    100 * conversions / total_visits AS conversion_rate, sum(conversion_value) AS total_revenue
FROM click_events GROUP BY CUBE (referrer, device_type, country) HAVING count(*) > 0
"""


def top_cities_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cities by revenue in each country."""
    return conversion.top_cities_by_revenue(click_events(spark, data_dir))


TOP_CITIES_BY_REVENUE_SQL = """
WITH cities AS (
    SELECT country, city, count(*) AS conversions, sum(conversion_value) AS revenue FROM click_events
    WHERE conversion_value > 0 AND country IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY round(revenue, 2) DESC, city)::INT AS rank,
    city, conversions, revenue, revenue / sum(revenue) OVER (PARTITION BY country) AS country_share
FROM cities QUALIFY rank <= 3
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel step: item page, basket, payment and completed order."""
    return conversion.purchase_funnel(click_events(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
WITH {CLICKS},
item AS (
    SELECT session_id, min(t) AS reached FROM clicks
    WHERE starts_with(page_url, '/item/') AND t IS NOT NULL AND session_id IS NOT NULL GROUP BY 1),
basket AS (
    SELECT session_id, min(t) AS reached FROM clicks JOIN item USING (session_id)
    WHERE page_url = '/basket' AND t > item.reached GROUP BY 1),
pay AS (
    SELECT session_id, min(t) AS reached FROM clicks JOIN basket USING (session_id)
    WHERE page_url = '/pay' AND t > basket.reached GROUP BY 1),
done AS (
    SELECT DISTINCT session_id FROM clicks JOIN pay USING (session_id)
    WHERE page_url = '/pay/done' AND t > pay.reached),
funnel AS (
    SELECT 1 AS step, count(*) AS sessions FROM item UNION ALL SELECT 2, count(*) FROM basket
    UNION ALL SELECT 3, count(*) FROM pay UNION ALL SELECT 4, count(*) FROM done)
SELECT *, 100 * sessions / nullif(lag(sessions) OVER (ORDER BY step), 0) AS step_rate FROM funnel
"""
