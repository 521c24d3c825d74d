"""Streaming ingestion jobs that tail, parse, deduplicate or archive topic messages."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.click_json import encode_click
from clickweir.functions.times import EVENT_DATE, EVENT_TIME, utc_date
from clickweir.schema import CLICK_FIELDS, MESSAGE_ID, MESSAGE_SCHEMA
from clickweir.sources.messages import (
    parse_messages,
    raw_messages,
    parse_typed_clicks,
    validate_messages,
)
from clickweir.streaming.consumer import Consumer
from clickweir.streaming.supervision import LiveOutput, run_until_stopped, start_all

VALUE_VIEW_REFRESH_SECONDS = 10
TAIL_SECONDS = 30
# Every trigger writes a file per task and date, and the archive is read by batch jobs that don't need low latency.
ARCHIVE_REFRESH_SECONDS = 300


def start_tail(consumer: Consumer, values_only: bool = False) -> LiveOutput:
    """Append messages as text as they arrive. With `values_only`, append just the values every ten seconds."""
    return consumer.append(*_build_tail_stream(consumer, values_only))


def show_tail(
    consumer: Consumer, seconds: float = TAIL_SECONDS, values_only: bool = False
) -> None:
    """Print the rows that `start_tail` would write to the console, and stop gracefully after `seconds`."""
    run_until_stopped(
        [consumer.show(*_build_tail_stream(consumer, values_only))], seconds
    )


def _build_tail_stream(
    consumer: Consumer, values_only: bool
) -> tuple[str, DataFrame, int]:
    decoded = raw_messages(consumer.messages())
    if values_only:
        return (
            "message_values",
            decoded.select("value_text"),
            VALUE_VIEW_REFRESH_SECONDS,
        )
    return "raw_messages", decoded, 0


def start_parsing(consumer: Consumer) -> LiveOutput:
    """Append one typed click per message. Malformed messages produce null click fields."""
    return consumer.append("parsed_clicks", parse_typed_clicks(consumer.messages()))


def start_archiving(consumer: Consumer) -> list[LiveOutput]:
    """Archive clicks with a user ID and event time to a date-partitioned table, and quarantine all other messages.

    The second output is the quarantine table, which stores the original bytes and the rejection reason.
    """
    messages = consumer.messages()
    is_valid = F.col("reason").isNull()
    clicks = (
        validate_messages(messages, CLICK_FIELDS)
        .where(is_valid)
        .select(*CLICK_FIELDS, EVENT_TIME, *MESSAGE_ID, utc_date().alias(EVENT_DATE))
    )
    invalid_messages = (
        validate_messages(messages)
        .where(~is_valid)
        .select(*MESSAGE_SCHEMA.fieldNames(), "reason")
    )
    return start_all(
        [
            partial(
                consumer.append,
                "click_archive",
                clicks,
                ARCHIVE_REFRESH_SECONDS,
                partition_by=[EVENT_DATE],
            ),
            partial(
                consumer.append, "quarantine", invalid_messages, ARCHIVE_REFRESH_SECONDS
            ),
        ]
    )


def start_deduplicating(consumer: Consumer) -> LiveOutput:
    """Deduplicate and append clicks with a user ID and event time, however far apart the duplicates arrive.

    The state stores a SHA-256 digest per click instead of its 13 fields. It is also keyed by a one-minute
    event-time window, so the watermark evicts it if the consumer has a tolerance.
    """
    # Adding 0.0 normalizes -0.0 to 0.0, so that equal amounts have equal digests.
    amount = F.col("conversion_value") + 0.0
    clicks = consumer.clicks(CLICK_FIELDS, required=["user_id"]).withColumn(
        "conversion_value", amount
    )
    keyed_clicks = clicks.select(
        *CLICK_FIELDS,
        F.window(EVENT_TIME, "1 minute").alias("minute"),
        F.unhex(F.sha2(encode_click(), 256)).alias("digest"),
    )
    deduplicated = _drop_nearby_duplicates(keyed_clicks, "digest").dropDuplicates(
        ["minute", "digest"]
    )
    return consumer.append("distinct_clicks", deduplicated.select(*CLICK_FIELDS))


def _drop_nearby_duplicates(df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate within each Arrow batch, so that a retry storm on one key can't skew the shuffle.

    Unlike an aggregation, streaming `dropDuplicates` does no map-side combine.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key_col]), batch[key_col]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def start_consumption_report(consumer: Consumer) -> LiveOutput:
    """Maintain message counts and offset ranges per topic partition, cumulative since the job's first run."""
    by_partition = parse_messages(consumer.messages(), ["user_id"]).groupBy(
        "msg_partition"
    )
    partition_stats = by_partition.agg(
        F.count("*").alias("messages"),
        F.count("user_id").alias("with_user"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    return consumer.maintain("consumption", partition_stats, ["msg_partition"])
