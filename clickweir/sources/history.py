"""Read and restore click history stored as directories of JSON Lines files."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.click_json import decode_utf8, with_click_fields
from clickweir.schema import CLICK_FIELDS
from clickweir.storage import SharedPath

# With the default `maxFileAge` of one week, Spark's file source could skip a late file or process one twice.
REMEMBER_FILES_FOR = "36500d"
LINES_PER_FILE = 1_000_000


def read_history_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files under `folder` into a `line_text` column, one row per line."""
    return _as_lines(spark.read.text(folder, recursiveFileLookup=True))


def stream_history_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from the files under `folder`, processing each file path once."""
    reader = spark.readStream.option("maxFileAge", REMEMBER_FILES_FOR)
    return _as_lines(reader.text(folder, recursiveFileLookup=True))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces and tabs.

    The prefix check short-circuits the regex for nearly all lines, which avoids decoding them.
    """
    return lines.where(
        F.col("line_text").startswith("{") | F.col("line_text").rlike(r"[^ \t]")
    )


def parse_history(lines: DataFrame, fields: Sequence[str] = CLICK_FIELDS) -> DataFrame:
    """Parse each non-blank line into a click record.

    A line that isn't a JSON object yields null fields, with its raw text preserved in `corrupt_line`.
    """
    line = F.col("line_text")
    clicks_df = with_click_fields(drop_blank_lines(lines), line, fields)
    return clicks_df.select(
        *fields, F.when(~F.col("is_object"), decode_utf8(line)).alias("corrupt_line")
    )


def read_history(
    spark: SparkSession, folder: str, fields: Sequence[str] = CLICK_FIELDS
) -> DataFrame:
    """Read clicks from the JSON Lines files under `folder`, which may mix legacy 8-field and 13-field records."""
    return parse_history(read_history_lines(spark, folder), fields)


def restore_history(lines: DataFrame, folder: str) -> None:
    """Restore archived files (`file_name`, `line_no`, `line_text`) to `folder`, preserving their lines verbatim.

    Target paths are derived from the file name, with one part per million lines. Existing files are skipped, so the
    restore is idempotent and safe to retry after an interruption.
    """
    spark = lines.sparkSession
    staging_dir = f"{folder}/_restoring-{uuid.uuid4().hex}"
    keys = ["file_name", "part"]
    partitioned_df = lines.withColumn(
        "part", F.expr(f"line_no div {LINES_PER_FILE}")
    ).repartition(*keys)
    sorted_df = partitioned_df.sortWithinPartitions(*keys, "line_no").select(
        *keys, "line_text"
    )
    try:
        sorted_df.write.partitionBy(keys).text(staging_dir)
        for staged_path in SharedPath(
            spark, f"{staging_dir}/file_name=*/part=*/part-*"
        ).glob():
            file_name, part = (
                segment.partition("=")[2] for segment in staged_path.split("/")[-3:-1]
            )
            if not (
                target_path := SharedPath(
                    spark, f"{folder}/part-{part}-of-{file_name}.txt"
                )
            ).exists():
                SharedPath(spark, staged_path).move_to(target_path)
    finally:
        SharedPath(spark, staging_dir).remove()


def _as_lines(text: DataFrame) -> DataFrame:
    return text.withColumnRenamed("value", "line_text")
