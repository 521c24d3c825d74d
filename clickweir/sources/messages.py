"""Parse topic messages into clicks. All functions support both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.click_json import decode_utf8, with_click_fields
from clickweir.functions.times import (
    EVENT_TIME,
    MINUTE,
    micros_between,
    filter_timestamped,
    with_event_time,
)
from clickweir.schema import CLICK_FIELDS, MESSAGE_ID


def parse_messages(
    messages_df: DataFrame, fields: Sequence[str] = CLICK_FIELDS
) -> DataFrame:
    """Add the click `fields` parsed from each message's value. Missing fields are null."""
    return with_click_fields(
        messages_df, F.col("msg_value").cast("string"), list(dict.fromkeys(fields))
    )


def parse_timed_clicks(
    messages_df: DataFrame, fields: Sequence[str] = (), required: Sequence[str] = ()
) -> DataFrame:
    """Parse `required` and `fields`, keeping messages with a valid event time and non-null `required` fields."""
    return filter_timestamped(
        parse_messages(messages_df, ["timestamp", *required, *fields]), *required
    )


def is_within_tolerance(tolerance_minutes: int) -> Column:
    """Check whether the event time is within +/- `tolerance_minutes` of the broker timestamp.

    Evaluates to null for clicks without a valid event time.
    """
    return (
        F.abs(micros_between(EVENT_TIME, "msg_timestamp")) <= tolerance_minutes * MINUTE
    )


def parse_typed_clicks(messages_df: DataFrame) -> DataFrame:
    """Parse each message into a full click record with event time and processing time."""
    return with_event_time(parse_messages(messages_df)).select(
        *MESSAGE_ID,
        *CLICK_FIELDS,
        EVENT_TIME,
        F.current_timestamp().alias("processing_time"),
    )


def raw_messages(messages_df: DataFrame) -> DataFrame:
    """Return each message's key and value as unparsed text, along with its broker timestamp."""
    return messages_df.select(
        *MESSAGE_ID,
        decode_utf8("msg_key").alias("key_text"),
        decode_utf8("msg_value").alias("value_text"),
        "msg_timestamp",
    )


def validate_messages(messages_df: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add a `reason` column with the first failed check, or null for a click with a user ID and valid event time."""
    parsed_df = with_event_time(
        parse_messages(messages_df, ["timestamp", "user_id", *fields])
    )
    reason = (
        F.when(F.coalesce(F.octet_length("msg_value"), F.lit(0)) == 0, "empty")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("user_id").isNull(), "no_user")
        .when(F.col(EVENT_TIME).isNull(), "bad_time")
    )
    return parsed_df.withColumn("reason", reason)
