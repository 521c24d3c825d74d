"""Data quality plans for the stored clicks, history files and topic."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import quality
from clickweir.plans.sql import CLICKS, FIELD_LIST, HISTORY, TOPIC, decode_utf8
from clickweir.schema import CLICK_FIELDS
from clickweir.sources import inferred
from clickweir.sources.tables import click_events, history_lines, recorded_topic


def click_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each click field for nulls, cardinality, skew and invalid values."""
    return quality.click_field_profile(click_events(spark, data_dir))


_INVALID_WHEN = {field: f"{field} = ''" for field in CLICK_FIELDS} | {
    "timestamp": "t IS NULL",
    "device_type": "device_type NOT IN ('desktop', 'mobile', 'tablet')",
    "duration_seconds": "duration_seconds NOT BETWEEN 5 AND 300",
    "is_bounce": "false",
    "conversion_value": "conversion_value NOT BETWEEN 0 AND 500",
}
CLICK_FIELD_PROFILE_SQL = f"WITH {CLICKS}" + " UNION ALL ".join(f"""
    SELECT '{field}' AS field, count(*) - count("{field}") AS null_rows,
        count(DISTINCT "{field}") AS distinct_values,
        coalesce((SELECT count("{field}") FROM clicks GROUP BY "{field}" ORDER BY 1 DESC LIMIT 1), 0)
            AS top_value_rows,
        count("{field}") FILTER ({invalid_condition}) AS invalid_rows
    FROM clicks""" for field, invalid_condition in _INVALID_WHEN.items())


def infer_history_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the top-level field names and types of the history files."""
    return inferred.infer_history_schema(history_lines(spark, data_dir))


INFER_HISTORY_SCHEMA_SQL = f"""
WITH {HISTORY},
members AS (
    SELECT member.key AS field, CASE member.type
        WHEN 'UBIGINT' THEN if(try_cast(member.value AS BIGINT) IS NULL, 'double', 'bigint')
        WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'struct' WHEN 'NULL' THEN NULL
        ELSE lower(member.type) END AS kind
    FROM history, json_each(doc) member
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no, member.key ORDER BY member.id DESC) = 1)
SELECT field, CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
    WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS inferred_type,
    count(kind) AS filled_lines
FROM members GROUP BY field
"""


def peek_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five messages of the topic, starting from the earliest offsets."""
    return quality.peek_topic(recorded_topic(data_dir).read(spark))


PEEK_TOPIC_SQL = f"""
WITH {TOPIC}
SELECT msg_partition, msg_offset,
    row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset)::INTEGER AS position,
    {decode_utf8("msg_value")} AS value_text, user_id, page_url
FROM topic ORDER BY position, msg_partition LIMIT 5
"""


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid topic message with its rejection reason."""
    return quality.rejected_messages(recorded_topic(data_dir).read(spark))


REJECTED_MESSAGES_SQL = f"""
WITH {TOPIC}
SELECT msg_partition, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN doc IS NULL THEN 'not_object'
        WHEN user_id IS NULL THEN 'no_user' WHEN t IS NULL THEN 'bad_time' END AS reason,
    coalesce(octet_length(msg_value), 0) AS value_bytes
FROM topic WHERE reason IS NOT NULL
"""


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, late arrivals and out-of-order events per topic partition."""
    return quality.topic_delivery_audit(recorded_topic(data_dir).read(spark))


TOPIC_DELIVERY_AUDIT_SQL = f"""
WITH {TOPIC},
compared AS (
    SELECT *, (epoch_us(received) - epoch_us(t)) / 1e6 AS delay,
        msg_offset - lag(msg_offset) OVER arrival AS stride,
        max(t) OVER (arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM topic WINDOW arrival AS (PARTITION BY msg_partition ORDER BY msg_offset))
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (stride > 1) AS gaps, count(*) FILTER (delay > 300) AS late,
    max(delay) AS max_delay_seconds, count(*) FILTER (t < latest) AS out_of_order
FROM compared GROUP BY msg_partition
"""


def lateness_tolerances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks a streaming job would drop at each lateness tolerance, from one minute to one day."""
    return quality.lateness_tolerances(recorded_topic(data_dir).read(spark))


LATENESS_TOLERANCES_SQL = f"""
WITH {TOPIC}
SELECT tolerance_minutes, count(t) AS clicks,
    count(*) FILTER (t < received - to_minutes(tolerance_minutes)) AS too_late,
    count(*) FILTER (t > received + to_minutes(tolerance_minutes)) AS too_early,
    100 * (too_late + too_early) / nullif(clicks, 0) AS left_out_rate
FROM (SELECT unnest([1, 5, 15, 60, 360, 1440]) AS tolerance_minutes) LEFT JOIN topic ON t IS NOT NULL
GROUP BY tolerance_minutes
"""


def reconcile_topic_with_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored clicks against the topic by event date."""
    messages_df = recorded_topic(data_dir).read(spark)
    return quality.reconcile_topic_with_clicks(
        messages_df, click_events(spark, data_dir)
    )


RECONCILE_TOPIC_WITH_CLICKS_SQL = f"""
WITH {CLICKS}, {TOPIC},
live AS (SELECT t::DATE AS event_date, {FIELD_LIST} FROM topic WHERE t IS NOT NULL),
kept AS (SELECT t::DATE AS event_date, {FIELD_LIST} FROM clicks WHERE t IS NOT NULL),
sides AS (
    SELECT event_date, 'topic' AS side FROM live UNION ALL SELECT event_date, 'store' FROM kept
    UNION ALL SELECT event_date, 'both' FROM (FROM live INTERSECT ALL FROM kept))
SELECT event_date, count(*) FILTER (side = 'topic') AS topic_clicks,
    count(*) FILTER (side = 'store') AS stored_clicks, count(*) FILTER (side = 'both') AS matched,
    topic_clicks - matched AS only_topic, stored_clicks - matched AS only_stored
FROM sides GROUP BY event_date
"""
