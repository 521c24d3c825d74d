"""Plans for analyzing the page transition graph."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import navigation
from clickweir.plans.sql import STEPS
from clickweir.sources.tables import click_events


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the page transition graph."""
    return navigation.page_rank(click_events(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page."""
    return navigation.click_depth(click_events(spark, data_dir))


CLICK_DEPTH_SQL = f"""
WITH RECURSIVE {STEPS},
reached(page_url, depth) USING KEY (page_url) AS (
    SELECT '/', 0
    UNION ALL SELECT DISTINCT next_page, depth + 1 FROM reached JOIN steps USING (page_url)
    WHERE next_page NOT IN (SELECT page_url FROM recurring.reached))
SELECT page_url, depth FROM (SELECT DISTINCT page_url FROM steps) LEFT JOIN reached USING (page_url)
"""


def page_conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor on each page eventually converts."""
    return navigation.page_conversion_probability(click_events(spark, data_dir))


def page_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of pages linked by frequent transitions."""
    return navigation.page_communities(click_events(spark, data_dir))
