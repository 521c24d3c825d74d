"""Plans that run a batch job end to end and return its output."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.click_json import decode_utf8
from clickweir.functions.times import (
    EVENT_DATE,
    EVENT_TIME,
    utc_date,
    utc_hour,
    with_event_time,
)
from clickweir.jobs import backfill, batch_analysis
from clickweir.jobs.cleaning import write_clean_clicks
from clickweir.jobs.click_store import ClickStore, unify_clicks
from clickweir.jobs.compaction import ClickArchive, join_reports_by_date
from clickweir.jobs.erasure import erase_users
from clickweir.jobs.page_totals import update_daily_page_totals
from clickweir.operators.skew import shuffle_partitions
from clickweir.plans.conversion import (
    CONVERSION_BY_DEVICE_SELECT,
    CONVERSION_BY_REFERRER_SELECT,
)
from clickweir.plans.journeys import (
    ENTRY_PAGES_SELECT,
    EXIT_PAGES_SELECT,
    PAGE_SEQUENCES_SELECT,
)
from clickweir.plans.sql import (
    CLICK_TIME,
    CLICKS,
    FIELD_LIST,
    HISTORY,
    LINES,
    TOPIC,
    window_metrics,
)
from clickweir.plans.traffic import DAILY_TRAFFIC_SELECT, HOURLY_TRAFFIC_SELECT
from clickweir.schema import CLICK_FIELDS
from clickweir.sources.history import parse_history, read_history, restore_history
from clickweir.sources.inferred import read_history_inferred
from clickweir.sources.messages import parse_messages
from clickweir.sources.tables import (
    click_events,
    history_lines,
    legacy_clicks,
    recorded_topic,
)
from clickweir.sources.topic import FolderTopic, publish_clicks
from clickweir.storage import create_scratch_folder

REQUEST_PAGE = "/account"

REPORT_OVERVIEW_SELECT = f"""
SELECT 'page_sequences' AS report, session_id AS item, page_count AS n, total_duration::DOUBLE AS total,
    NULL::DOUBLE AS average, NULL::BIGINT AS conversions, NULL::DOUBLE AS rate, page_sequence AS pages
FROM ({PAGE_SEQUENCES_SELECT})
UNION ALL SELECT 'entry_pages', *, NULL, NULL, NULL, NULL, NULL FROM ({ENTRY_PAGES_SELECT})
UNION ALL SELECT 'exit_pages', *, NULL, NULL, NULL, NULL, NULL FROM ({EXIT_PAGES_SELECT})
UNION ALL SELECT 'conversion_by_referrer', *, NULL FROM ({CONVERSION_BY_REFERRER_SELECT})
UNION ALL SELECT 'conversion_by_device', *, NULL, NULL, NULL FROM ({CONVERSION_BY_DEVICE_SELECT})
UNION ALL SELECT 'hourly_traffic', hour::VARCHAR, total_clicks, NULL, avg_duration, NULL, NULL, NULL
FROM ({HOURLY_TRAFFIC_SELECT})
UNION ALL SELECT 'daily_traffic', day_of_week::VARCHAR, total_clicks, NULL, avg_duration, NULL, NULL, NULL
FROM ({DAILY_TRAFFIC_SELECT})
"""


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON Lines history as typed clicks, preserving malformed lines in `corrupt_line`."""
    scratch_dir = create_scratch_folder(spark, "history")
    restore_history(history_lines(spark, data_dir), scratch_dir)
    return with_event_time(read_history(spark, scratch_dir)).select(
        *CLICK_FIELDS, EVENT_TIME, "corrupt_line"
    )


LOAD_HISTORY_SQL = f"""
WITH {HISTORY}
SELECT {FIELD_LIST}, t AS event_timestamp, CASE WHEN doc IS NULL THEN line_text END AS corrupt_line
FROM history
"""


def load_history_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history with schema inference, returning each typed `record` as JSON with its non-null `fields`."""
    scratch_dir = create_scratch_folder(spark, "history")
    restore_history(history_lines(spark, data_dir), scratch_dir)
    history_df = read_history_inferred(spark, scratch_dir)
    # Producers' field names may differ only in case or contain any character, so reference columns by position.
    field_names = {
        f"field_{position}": name
        for position, name in enumerate(history_df.columns[:-1])
    }
    record_json = F.to_json(
        F.struct(*(F.col(column).alias(name) for column, name in field_names.items()))
    )
    non_null_fields = F.array(
        *(
            F.when(F.col(column).isNotNull(), name)
            for column, name in field_names.items()
        )
    )
    is_json_object = F.col("corrupt_line").isNull()
    return history_df.toDF(*field_names, "corrupt_line").select(
        F.when(is_json_object, record_json).alias("record"),
        F.when(
            is_json_object, F.array_compact(non_null_fields.cast("array<string>"))
        ).alias("fields"),
        "corrupt_line",
    )


def clean_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clicks, parse epoch timestamps, normalize text and quarantine rows with no event time."""
    return write_clean_clicks(
        click_events(spark, data_dir), create_scratch_folder(spark, "cleaning")
    )


def _normalize_text_sql(text: str, case_function: str = "lower") -> str:
    letters = f"'{string.ascii_letters}'"
    return f"nullif(translate(trim({text}, ' '), {letters}, {case_function}({letters})), '')"


CLEAN_CLICKS_JOB_SQL = rf"""
SELECT coalesce({CLICK_TIME}, CASE WHEN regexp_full_match(timestamp, '[0-9]{{10}}(\.[0-9]{{1,6}})?')
        THEN make_timestamp((timestamp::DECIMAL(24, 6) * 1000000)::BIGINT) END) AS event_timestamp,
    user_id, session_id,
    regexp_replace({_normalize_text_sql("regexp_extract(page_url, '^[^?#]*')")}, '(?s)(.)/+$', '\1') AS page_url,
    {_normalize_text_sql("referrer")} AS referrer, user_agent, ip_address, {_normalize_text_sql("country", "upper")} AS country,
    nullif(nfc_normalize(trim(city, ' ')), '') AS city, {_normalize_text_sql("device_type")} AS device_type,
    duration_seconds, is_bounce, conversion_value
FROM (SELECT DISTINCT {FIELD_LIST} FROM click_events) WHERE event_timestamp IS NOT NULL
"""


def erase_users_job(
    spark: SparkSession, data_dir: str, request_page: str = REQUEST_PAGE
) -> DataFrame:
    """Report deletions per table and date, treating visits to `request_page` in the topic as erasure requests."""
    visitors_df = parse_messages(
        recorded_topic(data_dir).read(spark), ["user_id", "page_url"]
    )
    tables = {
        reader.__name__: reader(spark, data_dir)
        for reader in (click_events, legacy_clicks, history_lines)
    }
    return erase_users(
        visitors_df.where(F.col("page_url") == request_page),
        tables,
        create_scratch_folder(spark, "erasure"),
    )


ERASE_USERS_JOB_SQL = f"""
WITH {TOPIC}, {LINES},
requests AS (SELECT user_id FROM topic WHERE page_url = '{REQUEST_PAGE}' AND user_id != ''),
held(source, t, user_id, session_id, conversion_value, broken) AS (
    SELECT 'click_events', {CLICK_TIME}, user_id, session_id, conversion_value, NULL FROM click_events
    UNION ALL SELECT 'legacy_clicks', {CLICK_TIME}, user_id, session_id, conversion_value, NULL FROM legacy_clicks
    UNION ALL SELECT 'history_lines', t, user_id, session_id, conversion_value, if(doc IS NULL, line_text, NULL)
    FROM lines),
sessions AS (SELECT session_id FROM held WHERE session_id != '' AND user_id IN (FROM requests)),
judged AS (
    SELECT *, CASE WHEN user_id IN (FROM requests) THEN 'user'
        WHEN coalesce(user_id, '') = '' AND session_id IN (FROM sessions) THEN 'session'
        WHEN list_has_any(string_split(broken, '"'), (SELECT list(user_id) FROM requests)) THEN 'text' END AS reason
    FROM held)
SELECT source, t::DATE AS event_date, count(*) AS rows_before, count(*) FILTER (reason = 'user') AS by_user,
    count(*) FILTER (reason = 'session') AS by_session, count(*) FILTER (reason = 'text') AS by_text,
    count(*) - count(reason) AS rows_after, coalesce(sum(conversion_value) FILTER (reason IS NULL), 0) AS revenue_after
FROM judged GROUP BY ALL
"""


def compact_click_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored clicks as hourly files, compact them and report contents and file counts per date."""
    archive_dir = f"{create_scratch_folder(spark, 'compaction')}/archive"
    buckets_per_hour = max(shuffle_partitions(spark) // 24, 1)
    partition_id = F.coalesce(utc_hour(), F.lit(0)) * buckets_per_hour + F.pmod(
        F.hash(*CLICK_FIELDS), F.lit(buckets_per_hour)
    )
    hourly_df = with_event_time(click_events(spark, data_dir)).repartitionById(
        24 * buckets_per_hour, partition_id
    )
    hourly_df.select(*CLICK_FIELDS, utc_date().alias(EVENT_DATE)).write.parquet(
        archive_dir, partitionBy=EVENT_DATE
    )

    archive = ClickArchive(spark, archive_dir)
    file_counts_df = archive.compact()
    return join_reports_by_date(archive.contents(), file_counts_df)


ARCHIVE_CONTENTS_SQL = f"""
SELECT ({CLICK_TIME})::DATE AS event_date, sum(copies)::BIGINT AS clicks, count(*) AS distinct_clicks,
    sum(coalesce(conversion_value, 0) * copies) AS revenue
FROM (SELECT {FIELD_LIST}, count(*) AS copies FROM click_events GROUP BY ALL) GROUP BY ALL
"""


def batch_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven journey, conversion and traffic reports on the JSON Lines history."""
    scratch_dir = create_scratch_folder(spark, "batch-analysis")
    restore_history(history_lines(spark, data_dir), f"{scratch_dir}/history")
    reports = batch_analysis.run_batch_analysis(
        spark, f"{scratch_dir}/history", f"{scratch_dir}/reports"
    )
    return batch_analysis.overview(reports)


BATCH_ANALYSIS_JOB_SQL = (
    f"WITH {HISTORY}, clicks AS (FROM history) {REPORT_OVERVIEW_SELECT}"
)


def legacy_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven batch reports on the legacy 8-field records, whose durations may overflow a 32-bit integer."""
    scratch_dir = create_scratch_folder(spark, "legacy-analysis")
    return batch_analysis.overview(
        batch_analysis.write_reports(legacy_clicks(spark, data_dir), scratch_dir)
    )


LEGACY_ANALYSIS_JOB_SQL = f"""
WITH clicks AS (SELECT *, {CLICK_TIME} AS t FROM legacy_clicks) {REPORT_OVERVIEW_SELECT}
"""


def upsert_daily_page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily page totals in two incremental runs: the earlier history files, then the newest.

    The oldest file is redelivered in the second run.
    """
    scratch_dir = create_scratch_folder(spark, "page-totals")
    lines_df = history_lines(spark, data_dir)
    oldest_file, newest_file = lines_df.agg(
        F.min("file_name"), F.max("file_name")
    ).first()
    history_dir = f"{scratch_dir}/history"
    restore_history(lines_df.where(F.col("file_name") != newest_file), history_dir)
    update_daily_page_totals(spark, history_dir, scratch_dir)
    restore_history(
        lines_df.where(F.col("file_name").isin(oldest_file, newest_file)), history_dir
    )
    return update_daily_page_totals(spark, history_dir, scratch_dir)


UPSERT_DAILY_PAGE_TOTALS_SQL = f"""
WITH {HISTORY}
SELECT t::DATE AS event_date, page_url, count(*) AS views,
    count(*) FILTER (conversion_value > 0) AS conversions, avg(duration_seconds) AS avg_duration,
    coalesce(sum(conversion_value), 0) AS revenue
FROM history WHERE t IS NOT NULL GROUP BY ALL
"""


def backfill_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three streaming metrics from the stored clicks and write them partitioned by date."""
    return backfill.backfill_window_metrics(
        click_events(spark, data_dir), create_scratch_folder(spark, "backfill")
    )


BACKFILL_WINDOW_METRICS_SQL = f"WITH {CLICKS} {window_metrics('clicks')}"


def merge_topic_into_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into a copy of the stored clicks and report the changes per date."""
    store = ClickStore(spark, create_scratch_folder(spark, "click-store"))
    store.add(click_events(spark, data_dir))
    return store.catch_up(recorded_topic(data_dir), f"{store.path}/_progress")


MERGE_TOPIC_INTO_CLICKS_SQL = f"""
WITH {CLICKS}, {TOPIC},
missing AS (SELECT {FIELD_LIST}, t FROM topic WHERE t IS NOT NULL AND user_id IS NOT NULL EXCEPT FROM clicks)
SELECT t::DATE AS event_date, count(*) FILTER (is_old) AS rows_before,
    count(*) FILTER (NOT is_old) AS inserted, count(*) AS rows_after,
    coalesce(sum(conversion_value), 0) AS revenue_after
FROM (SELECT *, true AS is_old FROM clicks UNION ALL SELECT *, false FROM missing) GROUP BY 1
"""


def unify_click_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three click sources into one deduplicated table and report each source's contribution per date."""
    sources = {
        "click_events": click_events(spark, data_dir),
        "history_lines": parse_history(history_lines(spark, data_dir)),
        "legacy_clicks": legacy_clicks(spark, data_dir),
    }
    return unify_clicks(sources, create_scratch_folder(spark, "unified"))


UNIFY_CLICK_HISTORY_SQL = f"""
WITH {CLICKS}, {HISTORY},
offered AS (
    SELECT *, 'click_events' AS source, 1 AS priority FROM clicks
    UNION ALL BY NAME SELECT *, 'history_lines' AS source, 2 AS priority FROM history
    UNION ALL BY NAME SELECT *, {CLICK_TIME} AS t, 'legacy_clicks' AS source, 3 AS priority
    FROM legacy_clicks),
copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY t, user_id, session_id, page_url, referrer, device_type, duration_seconds,
            conversion_value
        ORDER BY priority) = 1 AS is_kept
    FROM offered WHERE t IS NOT NULL)
SELECT t::DATE AS event_date, source, count(*) FILTER (is_kept) AS kept,
    count(*) FILTER (NOT is_kept) AS dropped, coalesce(sum(conversion_value) FILTER (is_kept), 0) AS revenue
FROM copies GROUP BY ALL
"""


def publish_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored clicks as JSON messages, then read back each message with its parsed fields."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    publish_clicks(click_events(spark, data_dir), topic)
    return parse_messages(topic.read(spark)).select(
        decode_utf8("msg_value").alias("message"), *CLICK_FIELDS
    )
