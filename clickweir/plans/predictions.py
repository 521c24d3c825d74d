"""Plans that train models on the stored clicks.

Predictive models train only on clicks before a `cutoff` date, so later clicks can serve as a holdout set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickweir.functions.times import filter_timestamped_before
from clickweir.models import (
    first_click,
    forecast,
    next_page,
    outliers,
    recommendations,
    segments,
)
from clickweir.sources.tables import click_events

# By default, the last week of the shop's stored clicks is held out.
HOLDOUT_START = date(2025, 3, 31)


def predict_conversion(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict each session's conversion probability from its first click."""
    return first_click.backtest(click_events(spark, data_dir), "converted", cutoff)


def predict_bounce(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict each session's bounce probability from its referrer, device and landing page."""
    return first_click.backtest(click_events(spark, data_dir), "bounced", cutoff)


def predict_next_page(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the three most likely next pages for each click in a session."""
    return next_page.backtest(click_events(spark, data_dir), cutoff)


def recommend_item_pages(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Recommend ten unseen item pages to each user."""
    return recommendations.recommend_item_pages(
        filter_timestamped_before(click_events(spark, data_dir), cutoff)
    )


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Forecast hourly click counts for one week."""
    return forecast.forecast_hourly_traffic(click_events(spark, data_dir), cutoff)


def segment_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity, bounce and purchase behavior."""
    return segments.segment_visitors(click_events(spark, data_dir))


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most anomalous sessions, each with the main reason it is an outlier."""
    return outliers.unusual_sessions(click_events(spark, data_dir))
