"""Common table expressions shared by the plans' DuckDB statements."""

from clickweir.schema import CLICK_FIELDS

FIELD_LIST = ", ".join(f'"{field}"' for field in CLICK_FIELDS)

CLICK_TIME = r"""
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        AND "timestamp" >= '0001' THEN try_cast("timestamp" AS TIMESTAMP) END"""

# Match Spark, which formats fractional epoch seconds in scientific notation.
_TIMESTAMP_TEXT = r"""
    CASE WHEN json_type(doc, 'timestamp') = 'DOUBLE'
        THEN regexp_replace(regexp_replace(doc ->> 'timestamp', '^(\d)(\d{9})\.(\d+)$', '\1.\2\3E9'), '0+E', 'E')
        ELSE doc ->> 'timestamp' END"""

_TYPED_FIELDS = {
    "duration_seconds": ("'BIGINT', 'UBIGINT'", "INTEGER"),
    "is_bounce": ("'BOOLEAN'", "BOOLEAN"),
    "conversion_value": ("'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE"),
}


def _json_field(field: str) -> str:
    if field == "timestamp":
        return f'{_TIMESTAMP_TEXT} AS "timestamp"'
    if field not in _TYPED_FIELDS:
        return f"(doc ->> '{field}') AS \"{field}\""
    json_types, sql_type = _TYPED_FIELDS[field]
    cast_expr = f"try_cast(doc ->> '{field}' AS {sql_type})"
    return f"CASE WHEN json_type(doc, '{field}') IN ({json_types}) THEN {cast_expr} END AS {field}"


def _parse_clicks_sql(table: str, json_expr: str) -> str:
    return f"""
    SELECT *, {CLICK_TIME} AS t FROM (
        SELECT *, {", ".join(map(_json_field, CLICK_FIELDS))} FROM (
            SELECT *, CASE WHEN try(json_type({json_expr})) = 'OBJECT' THEN {json_expr} END AS doc FROM {table}))"""


def decode_utf8(column: str) -> str:
    """Build a SQL expression that decodes a binary column as UTF-8.

    DuckDB replaces invalid input byte by byte, which is only correct for isolated invalid bytes.
    """
    return f"coalesce(try(decode({column})), replace(decode({column}, 'replace'), '?', chr(65533)))"


def window_start(minutes: int) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTES, t, TIMESTAMP '1970-01-01')"


def window_bounds(minutes: int) -> str:
    start = window_start(minutes)
    return (
        f"{start} AS window_start, {start} + INTERVAL {minutes} MINUTES AS window_end"
    )


def window_metrics(table: str) -> str:
    return f"""
    SELECT 'page_views' AS metric, {window_bounds(1)}, page_url AS item, count(*) AS clicks
    FROM {table} WHERE t IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'device_stats' AS metric, {window_bounds(2)}, device_type AS item, count(*) AS clicks,
        avg(duration_seconds) AS avg_duration, sum(conversion_value) AS total_conversion
    FROM {table} WHERE t IS NOT NULL GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'bounce_rate' AS metric, {window_bounds(5)}, referrer AS item, count(*) AS clicks,
        count(*) FILTER (is_bounce) AS bounces, 100 * count(*) FILTER (is_bounce) / count(*) AS bounce_rate
    FROM {table} WHERE t IS NOT NULL GROUP BY ALL"""


def device_stats(table: str) -> str:
    return f"""
    SELECT {window_bounds(2)}, device_type, count(*) AS total_clicks,
        avg(duration_seconds) AS avg_duration, sum(conversion_value) AS total_conversion
    FROM {table} WHERE t IS NOT NULL GROUP BY ALL"""


def bounce_rates(table: str) -> str:
    return f"""
    SELECT {window_bounds(5)}, referrer, count(*) AS total_visits, count(*) FILTER (is_bounce) AS bounces,
        100 * count(*) FILTER (is_bounce) / count(*) AS bounce_rate
    FROM {table} WHERE t IS NOT NULL GROUP BY ALL"""


def visits(table: str) -> str:
    return f"""
    SELECT user_id, visit_number, min(t) AS first_time, max(t) AS last_time, count(*) AS clicks,
        coalesce(sum(conversion_value), 0) AS revenue
    FROM (
        SELECT *, count(*) FILTER (before IS NULL OR t > before + INTERVAL 30 MINUTES)
            OVER (PARTITION BY user_id ORDER BY t) AS visit_number
        FROM (
            SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS before
            FROM {table} WHERE t IS NOT NULL AND user_id IS NOT NULL))
    GROUP BY ALL"""


# In the CTEs below, `t` is the click's event time.
CLICKS = f"clicks AS (SELECT *, {CLICK_TIME} AS t FROM click_events)"
TOPIC = f"""topic AS (
    SELECT *, make_timestamp(epoch_us(msg_timestamp)) AS received
    FROM ({_parse_clicks_sql("topic_messages", decode_utf8("msg_value"))}))"""
ACCEPTED = f"{TOPIC}, accepted AS (FROM topic WHERE abs(epoch_us(t) - epoch_us(received)) <= 300000000)"
HISTORY = f"""history AS (
    SELECT * FROM ({_parse_clicks_sql("history_lines", "line_text")}) WHERE regexp_matches(line_text, '[^ \\t]'))"""

USER_CLICKS = f"{CLICKS}, user_clicks AS (SELECT * FROM clicks WHERE t IS NOT NULL AND user_id IS NOT NULL)"

# Number each session's clicks as `step` and add the next click's page and event time.
STEPS = f"""{CLICKS}, steps AS MATERIALIZED (
    SELECT *, row_number() OVER journey AS step, lead(page_url) OVER journey AS next_page,
        lead(t) OVER journey AS next_t
    FROM clicks WHERE t IS NOT NULL AND session_id IS NOT NULL AND page_url IS NOT NULL
    WINDOW journey AS (PARTITION BY session_id ORDER BY t, page_url, conversion_value NULLS FIRST))"""
LINES = f"lines AS ({_parse_clicks_sql('history_lines', 'line_text')})"
