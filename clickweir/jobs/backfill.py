"""Backfill or repair date-partitioned tables derived from the stored clicks."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.analytics.estimates import daily_page_summaries
from clickweir.analytics.windows import all_window_metrics
from clickweir.functions.times import EVENT_DATE, utc_date
from clickweir.sinks.dated import replace_dates


def backfill_window_metrics(
    clicks: DataFrame, output_folder: str, dates: Collection[date] = ()
) -> DataFrame:
    """Recompute `<output_folder>/window_metrics` for `dates` (all dates if empty) and return the full table."""
    metrics = all_window_metrics(_filter_by_dates(clicks, dates)).withColumn(
        EVENT_DATE, utc_date("window_start")
    )
    return _overwrite_partitions(
        metrics, f"{output_folder}/window_metrics", dates
    ).drop(EVENT_DATE)


def backfill_page_summaries(
    clicks: DataFrame, output_folder: str, dates: Collection[date] = ()
) -> DataFrame:
    """Recompute `<output_folder>/page_summaries` for `dates` (all dates if empty) and return the full table."""
    return _overwrite_partitions(
        daily_page_summaries(_filter_by_dates(clicks, dates)),
        f"{output_folder}/page_summaries",
        dates,
    )


def _overwrite_partitions(
    df: DataFrame, path: str, dates: Collection[date]
) -> DataFrame:
    replace_dates(df, path, dates)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _filter_by_dates(clicks: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter on the raw timestamp string, so predicate pushdown skips other dates before parsing."""
    if not dates:
        return clicks
    raw_timestamp = F.col("timestamp")
    in_range = raw_timestamp.between(
        min(dates).isoformat(), (max(dates) + timedelta(days=1)).isoformat()
    )
    return clicks.where(
        in_range
        & F.substring_index(raw_timestamp, "T", 1).isin(
            [day.isoformat() for day in dates]
        )
    )
