"""Incrementally update daily page totals as history files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.measures import count_conversions, net_revenue
from clickweir.functions.times import filter_timestamped, utc_date
from clickweir.sinks.versioned import VersionedTable
from clickweir.sources.history import parse_history, stream_history_lines
from clickweir.streaming.state import start_with_state
from clickweir.streaming.supervision import supervise

KEY_COLUMNS = ("event_date", "page_url")
INPUT_FIELDS = ("timestamp", "page_url", "duration_seconds", "conversion_value")


def update_daily_page_totals(
    spark: SparkSession, history_folder: str, output_folder: str
) -> DataFrame:
    """Process new history files and return the full table of totals.

    Clicks are aggregated by event date regardless of source file, and only changed rows are upserted. Spark
    checkpoints the list of processed files with the aggregation state, so a file redelivered at the same path
    is ignored and an interrupted run is safe to retry.
    """
    clicks = filter_timestamped(
        parse_history(stream_history_lines(spark, history_folder), INPUT_FIELDS)
    )
    totals = clicks.groupBy(utc_date().alias("event_date"), "page_url").agg(
        F.count("*").alias("views"),
        count_conversions().alias("conversions"),
        F.avg("duration_seconds").alias("avg_duration"),
        net_revenue().alias("revenue"),
    )
    table = VersionedTable(
        spark, f"{output_folder}/daily_page_totals", KEY_COLUMNS, totals.schema
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_folder}/_progress/daily_page_totals")
        .foreachBatch(table.upsert)
        .trigger(availableNow=True)
    )
    supervise([start_with_state(spark, writer)])
    return table.read()
