"""Plans that compute approximate metrics from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import estimates
from clickweir.jobs.backfill import backfill_page_summaries
from clickweir.sources.tables import click_events
from clickweir.storage import create_scratch_folder


def approx_page_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and overall distinct users per page using only the stored daily sketches."""
    scratch_dir = create_scratch_folder(spark, "page-visitors")
    return estimates.page_visitors(
        backfill_page_summaries(click_events(spark, data_dir), scratch_dir)
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of time on page per day and device type."""
    return estimates.duration_percentiles(click_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent pages, users and IP addresses."""
    return estimates.heavy_hitters(click_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of top referrers."""
    return estimates.audience_overlap(click_events(spark, data_dir))
