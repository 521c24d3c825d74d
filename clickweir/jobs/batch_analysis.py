"""Batch analysis job that builds seven journey, conversion and traffic reports from one scan of the clicks."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.analytics import conversion, journeys, traffic
from clickweir.functions.times import EVENT_TIME, with_event_time
from clickweir.schema import CORE_FIELDS
from clickweir.sources.history import read_history
from clickweir.storage import cached

REPORTED_FIELDS = [
    field for field in CORE_FIELDS if field not in ("timestamp", "user_id")
]
OVERVIEW_TYPES = {
    "item": "string",
    "n": "bigint",
    "total": "double",
    "average": "double",
    "conversions": "bigint",
    "rate": "double",
    "pages": "array<string>",
}


class IncompleteAnalysisError(RuntimeError):
    """Raised when some reports fail. `reports` holds those that were written successfully."""

    def __init__(self, reports: Mapping[str, DataFrame], failed: Sequence[str]):
        hint = (
            " If a session is too long for one row, use --clicks-per-row."
            if "page_sequences" in failed
            else ""
        )
        super().__init__(
            f"These reports could not be written: {', '.join(failed)}.{hint}"
        )
        self.reports = reports


class ReportLayout(NamedTuple):
    """A report's display row limit and the mapping from overview columns to report columns."""

    shown_rows: int
    overview: Mapping[str, str]


_JOURNEY_COLUMNS = {
    "n": "page_count",
    "total": "total_duration",
    "pages": "page_sequence",
}
_REVENUE_COLUMNS = {
    "n": "total_visits",
    "total": "total_revenue",
    "average": "avg_conversion",
}
_RATE_COLUMNS = {"conversions": "conversions", "rate": "conversion_rate"}
_TRAFFIC_COLUMNS = {"n": "total_clicks", "average": "avg_duration"}

REPORT_LAYOUTS = {
    "page_sequences": ReportLayout(0, {"item": "session_id", **_JOURNEY_COLUMNS}),
    "entry_pages": ReportLayout(10, {"item": "entry_page", "n": "count"}),
    "exit_pages": ReportLayout(10, {"item": "exit_page", "n": "count"}),
    "conversion_by_referrer": ReportLayout(
        20, {"item": "referrer", **_REVENUE_COLUMNS, **_RATE_COLUMNS}
    ),
    "conversion_by_device": ReportLayout(
        20, {"item": "device_type", **_REVENUE_COLUMNS}
    ),
    "hourly_traffic": ReportLayout(24, {"item": "hour", **_TRAFFIC_COLUMNS}),
    "daily_traffic": ReportLayout(20, {"item": "day_of_week", **_TRAFFIC_COLUMNS}),
}


def run_batch_analysis(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    clicks_per_row: int | None = None,
) -> dict[str, DataFrame]:
    """Analyze a folder of JSON Lines files, write the reports and print their first rows."""
    return write_and_show_reports(
        read_history(spark, input_folder, CORE_FIELDS), output_folder, clicks_per_row
    )


def write_and_show_reports(
    clicks: DataFrame, output_folder: str, clicks_per_row: int | None = None
) -> dict[str, DataFrame]:
    """Write the reports and print their first rows. If any fail, print the successful ones before re-raising."""
    try:
        reports = write_reports(clicks, output_folder, clicks_per_row)
    except IncompleteAnalysisError as error:
        show_reports(error.reports)
        raise
    show_reports(reports)
    return reports


def write_reports(
    clicks: DataFrame, output_folder: str, clicks_per_row: int | None = None
) -> dict[str, DataFrame]:
    """Write each report to `<output_folder>/<name>`, overwriting previous output, and read it back.

    Parsed clicks and session entry and exit pages are computed once and cached. Reports run concurrently, so one
    report's small final stages don't leave the cluster idle. If `clicks_per_row` is set, longer page sequences are
    split across multiple rows.
    """
    spark = clicks.sparkSession

    def build_page_sequences(df: DataFrame) -> DataFrame:
        return (
            journeys.page_sequence_parts(df, clicks_per_row)
            if clicks_per_row
            else journeys.page_sequences(df)
        )

    def write(name: str, report: DataFrame) -> DataFrame:
        report.write.mode("overwrite").parquet(f"{output_folder}/{name}")
        return spark.read.schema(report.schema).parquet(f"{output_folder}/{name}")

    with (
        cached(with_event_time(clicks).select(EVENT_TIME, *REPORTED_FIELDS)) as parsed,
        cached(
            journeys.get_entry_exit_pages(parsed).drop("session_id")
        ) as entry_exit_pages,
        ThreadPoolExecutor(len(REPORT_LAYOUTS)) as pool,
    ):
        reports = {
            "page_sequences": build_page_sequences(parsed),
            "entry_pages": journeys.count_sessions_per_page(
                entry_exit_pages, "entry_page"
            ),
            "exit_pages": journeys.count_sessions_per_page(
                entry_exit_pages, "exit_page"
            ),
            "conversion_by_referrer": conversion.conversion_by_referrer(parsed),
            "conversion_by_device": conversion.conversion_by_device(parsed),
            "hourly_traffic": traffic.hourly_traffic(parsed),
            "daily_traffic": traffic.daily_traffic(parsed),
        }
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(write), name, reports[name]
            )
            for name in reports
        }
    written = {
        name: future.result()
        for name, future in futures.items()
        if future.exception() is None
    }
    if failed := [name for name in futures if name not in written]:
        raise IncompleteAnalysisError(written, failed) from futures[
            failed[0]
        ].exception()
    return written


def show_reports(reports: Mapping[str, DataFrame]) -> None:
    """Print the first rows of reports from `write_reports`, in the order they were written."""
    for name, report in reports.items():
        if REPORT_LAYOUTS[name].shown_rows:
            print(name)
            sorted_report = report.orderBy("_metadata.file_name", "_metadata.row_index")
            sorted_report.show(REPORT_LAYOUTS[name].shown_rows, truncate=60)


def overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports into one table with a common schema, filling missing columns with null."""

    def to_overview_schema(name: str) -> DataFrame:
        column_map = REPORT_LAYOUTS[name].overview
        columns = [
            (F.col(column_map[column]) if column in column_map else F.lit(None))
            .cast(data_type)
            .alias(column)
            for column, data_type in OVERVIEW_TYPES.items()
        ]
        return reports[name].select(F.lit(name).alias("report"), *columns)

    return reduce(DataFrame.unionByName, map(to_overview_schema, reports))
