"""Data quality checks: field profiling, topic delivery audits and topic-to-store reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.click_json import decode_utf8
from clickweir.functions.measures import percent, sum_where
from clickweir.functions.times import (
    EVENT_TIME,
    build_date_filter,
    parse_time,
    seconds_between,
    filter_timestamped,
    utc_date,
    with_event_time,
)
from clickweir.operators.ordering import OrderedGroups, Reach, Running
from clickweir.operators.ranking import top_per_group
from clickweir.schema import CLICK_FIELDS, MESSAGE_ID
from clickweir.sources.messages import (
    parse_messages,
    parse_timed_clicks,
    validate_messages,
)
from clickweir.storage import checkpoint_eagerly, stored

# Valid values and ranges for tracker fields.
DEVICE_TYPES = ("desktop", "mobile", "tablet")
DURATION_RANGE = (5, 300)
AMOUNT_RANGE = (0, 500)

TOLERANCES_MINUTES = (1, 5, 15, 60, 6 * 60, 24 * 60)


def click_field_profile(clicks: DataFrame) -> DataFrame:
    """Profile each click field: null count, distinct count, top value frequency and invalid row count."""
    # Adding 0.0 normalizes -0.0 to 0.0; otherwise they would be distinct values after the cast to string.
    normalized = clicks.withColumn("conversion_value", F.col("conversion_value") + 0.0)
    string_values = normalized.select(
        *(F.col(field).cast("string") for field in CLICK_FIELDS)
    )
    value_counts = (
        string_values.unpivot([], list(CLICK_FIELDS), "field", "value")
        .groupBy("field", "value")
        .count()
    )
    # Placeholder rows ensure all thirteen fields are reported even for an empty table.
    placeholders = clicks.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(CLICK_FIELDS))), F.lit(None), F.lit(0)
    )
    is_null = F.col("value").isNull()
    return (
        value_counts.union(placeholders)
        .groupBy("field")
        .agg(
            sum_where(is_null, "count").alias("null_rows"),
            F.count("value").alias("distinct_values"),
            F.max(F.when(is_null, 0).otherwise(F.col("count"))).alias("top_value_rows"),
            sum_where(
                ~is_null & _is_invalid(F.col("field"), F.col("value")), "count"
            ).alias("invalid_rows"),
        )
    )


def _is_invalid(field: Column, value: Column) -> Column:
    return (
        F.when(field == "timestamp", parse_time(value).isNull())
        .when(field == "device_type", ~value.isin(*DEVICE_TYPES))
        .when(
            field == "duration_seconds", ~value.try_cast("int").between(*DURATION_RANGE)
        )
        .when(
            field == "conversion_value",
            ~value.try_cast("double").between(*AMOUNT_RANGE),
        )
        .otherwise(value == "")
    )


def peek_topic(messages: DataFrame, count: int = 5) -> DataFrame:
    """Return a topic's first `count` messages, round-robin across partitions from their earliest offsets.

    Messages are selected by partition and offset alone, so the other messages' payloads are never sorted.
    """
    earliest = top_per_group(
        messages.select(*MESSAGE_ID),
        ["msg_partition"],
        ["msg_offset"],
        count,
        "position",
    )
    selected = earliest.orderBy("position", "msg_partition").limit(count).collect()
    position = F.lit(None).cast("int")
    for row in selected:
        is_match = (F.col("msg_partition") == row.msg_partition) & (
            F.col("msg_offset") == row.msg_offset
        )
        position = F.when(is_match, row.position).otherwise(position)
    matched = messages.where(
        F.col("msg_offset").isin([row.msg_offset for row in selected])
        & position.isNotNull()
    )
    preview = parse_messages(matched, ["user_id", "page_url"]).select(
        *MESSAGE_ID,
        position.alias("position"),
        decode_utf8("msg_value").alias("value_text"),
        "user_id",
        "page_url"
    )
    return preview.orderBy("position", "msg_partition").limit(count)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the rejection reason and payload size of each message that isn't a timestamped click with a user."""
    payload_size = F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("bigint")
    rejected = validate_messages(messages).where(F.col("reason").isNotNull())
    return rejected.select(*MESSAGE_ID, "reason", payload_size.alias("value_bytes"))


def topic_delivery_audit(
    messages: DataFrame, late_after_seconds: float = 300
) -> DataFrame:
    """Count offset gaps, late clicks and out-of-order clicks per topic partition."""
    arrivals = with_event_time(parse_messages(messages, ["timestamp"])).select(
        *MESSAGE_ID,
        EVENT_TIME,
        seconds_between(EVENT_TIME, "msg_timestamp").alias("delay")
    )
    # Slicing the groups scans the input twice, so checkpoint it to avoid parsing the messages again.
    partitions = OrderedGroups.all_hot(
        checkpoint_eagerly(arrivals), ["msg_partition"], ["msg_offset"]
    )
    with_running_max = partitions.running(
        last_offset=Running(F.max, "msg_offset", Reach.BEFORE),
        latest_time=Running(F.max, EVENT_TIME, Reach.BEFORE),
    ).to_frame()
    return with_running_max.groupBy("msg_partition").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(F.col("msg_offset") > F.col("last_offset") + 1).alias("gaps"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late"),
        F.max("delay").alias("max_delay_seconds"),
        F.count_if(F.col(EVENT_TIME) < F.col("latest_time")).alias("out_of_order"),
    )


def lateness_tolerances(
    messages: DataFrame, tolerances_minutes: Sequence[int] = TOLERANCES_MINUTES
) -> DataFrame:
    """Count the timestamped clicks a streaming job would drop as late or future-dated at each tolerance."""
    delays = parse_timed_clicks(messages).select(
        seconds_between(EVENT_TIME, "msg_timestamp").alias("delay")
    )

    def build_stats(minutes: int) -> Column:
        return F.struct(
            F.lit(minutes).alias("tolerance_minutes"),
            F.count("*").alias("clicks"),
            F.count_if(F.col("delay") > 60 * minutes).alias("too_late"),
            F.count_if(F.col("delay") < -60 * minutes).alias("too_early"),
        )

    stats = delays.agg(
        F.array(*map(build_stats, tolerances_minutes)).alias("all")
    ).select(F.inline("all"))
    return stats.withColumn(
        "left_out_rate", percent(F.col("too_late") + F.col("too_early"), "clicks")
    )


def reconcile_topic_with_clicks(messages: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count the clicks per date that are in both the topic and the store, or in only one of them.

    Duplicates are matched one-to-one. Stored clicks on dates the topic doesn't cover can't match anything,
    so they are only counted and never shuffled.
    """
    event_date = utc_date().alias("event_date")
    topic_clicks = stored(
        parse_timed_clicks(messages, CLICK_FIELDS).select(event_date, *CLICK_FIELDS)
    )
    is_topic_date = build_date_filter(topic_clicks)
    stored_clicks = (
        filter_timestamped(clicks)
        .withColumn("event_date", event_date)
        .select(
            "event_date",
            *(
                F.when(is_topic_date, F.col(field)).alias(field)
                for field in CLICK_FIELDS
            )
        )
    )
    combined = topic_clicks.withColumn("live", F.lit(True)).unionByName(
        stored_clicks.withColumn("live", F.lit(False))
    )
    source_counts = combined.groupBy("event_date", *CLICK_FIELDS).agg(
        F.count_if("live").alias("topic"), F.count_if(~F.col("live")).alias("store")
    )
    matched = F.sum(F.least("topic", "store"))
    return source_counts.groupBy("event_date").agg(
        F.sum("topic").alias("topic_clicks"),
        F.sum("store").alias("stored_clicks"),
        matched.alias("matched"),
        (F.sum("topic") - matched).alias("only_topic"),
        (F.sum("store") - matched).alias("only_stored"),
    )
