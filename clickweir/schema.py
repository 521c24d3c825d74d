"""Schemas for the records that the library reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A raw click event. `timestamp` is a string from the producer's clock; all fields are nullable.
CLICK_SCHEMA = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("user_id", StringType()),
        StructField("session_id", StringType()),
        StructField("page_url", StringType()),
        StructField("referrer", StringType()),
        StructField("user_agent", StringType()),
        StructField("ip_address", StringType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("device_type", StringType()),
        StructField("duration_seconds", IntegerType()),
        StructField("is_bounce", BooleanType()),
        StructField("conversion_value", DoubleType()),
    ]
)
CLICK_FIELDS = tuple(CLICK_SCHEMA.fieldNames())

# A legacy click event, with the eight fields common to all producers and 64-bit durations.
LEGACY_CLICK_SCHEMA = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("user_id", StringType()),
        StructField("session_id", StringType()),
        StructField("page_url", StringType()),
        StructField("referrer", StringType()),
        StructField("device_type", StringType()),
        StructField("duration_seconds", LongType()),
        StructField("conversion_value", DoubleType()),
    ]
)
CORE_FIELDS = tuple(LEGACY_CLICK_SCHEMA.fieldNames())

# A click topic message, uniquely identified by partition and offset. The value is UTF-8 encoded click JSON.
MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("msg_partition", LongType()),
        StructField("topic", StringType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("msg_timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
    ]
)
MESSAGE_ID = ("msg_partition", "msg_offset")

# A line of a JSON Lines history file, as stored in an archive table.
HISTORY_LINE_SCHEMA = StructType(
    [
        StructField("line_no", LongType()),
        StructField("file_name", StringType()),
        StructField("line_text", StringType()),
    ]
)
