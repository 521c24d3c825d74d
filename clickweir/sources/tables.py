"""Readers for the tables in a data directory. Each is a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.schema import CLICK_SCHEMA, HISTORY_LINE_SCHEMA, LEGACY_CLICK_SCHEMA
from clickweir.sources.topic import FolderTopic


def read_clicks(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with the 13-field click schema."""
    return spark.read.schema(CLICK_SCHEMA).parquet(path)


def read_legacy_clicks(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with the legacy 8-field click schema."""
    return spark.read.schema(LEGACY_CLICK_SCHEMA).parquet(path)


def click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clicks(spark, f"{data_dir}/click_events.parquet")


def legacy_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_legacy_clicks(spark, f"{data_dir}/legacy_clicks.parquet")


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(HISTORY_LINE_SCHEMA).parquet(
        f"{data_dir}/history_lines.parquet"
    )


def recorded_topic(data_dir: str) -> FolderTopic:
    """Return the recorded click topic, which supports the same batch and streaming reads as the live topic."""
    return FolderTopic(f"{data_dir}/topic_messages.parquet")
