"""Plans that replay the recorded topic through a streaming job and return its final output."""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.analytics.windows import (
    BOUNCE_RATE,
    DEVICE_STATS,
    LIVE_METRICS,
    PAGE_VIEWS,
)
from clickweir.functions.measures import net_revenue
from clickweir.functions.times import day_start
from clickweir.models import first_click
from clickweir.operators.ranking import top_overall
from clickweir.plans import sql
from clickweir.plans.sql import ACCEPTED, CLICKS, FIELD_LIST, TOPIC
from clickweir.sources.tables import click_events, recorded_topic
from clickweir.sources.topic import FolderTopic, Start, publish_clicks
from clickweir.storage import create_scratch_folder
from clickweir.streaming import ingest, metrics, purchases, sessions
from clickweir.streaming.consumer import CONSOLE_ROWS, Consumer
from clickweir.streaming.results import read_result
from clickweir.streaming.supervision import await_results, running

# Defaults based on the shop's recorded topic: its last day and that evening's sale.
SALE_START = datetime(2025, 4, 7, 17, tzinfo=UTC)
UPTIME_BEFORE_STOP = timedelta(hours=2)
SCORING_START = date(2025, 4, 7)
# Micro-batch size limit, which bounds the data to reprocess if a replay fails.
REPLAY_BATCH_BYTES = 16 << 30


def _replay_consumer(spark: SparkSession, data_dir: str) -> Consumer:
    """Create a consumer that reads the recorded topic from the earliest offset and stops once caught up."""
    topic = replace(recorded_topic(data_dir), max_bytes_per_batch=REPLAY_BATCH_BYTES)
    return Consumer(
        spark,
        topic,
        create_scratch_folder(spark, "replay"),
        Start.EARLIEST,
        catch_up=True,
    )


def _ordered_replay_consumer(spark: SparkSession, data_dir: str) -> Consumer:
    """Create a replay consumer that reads in broker order, as required by jobs that finalize windows by watermark."""
    consumer = _replay_consumer(spark, data_dir)
    return replace(
        consumer, topic=consumer.topic.in_broker_order(spark, consumer.path("topic"))
    )


def stream_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the page view, device statistics and bounce rate queries concurrently and union their results."""
    results = await_results(
        metrics.start_live_analysis(_replay_consumer(spark, data_dir))
    )
    metric_dfs = [
        metric.in_common_layout(result) for metric, result in zip(LIVE_METRICS, results)
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


STREAM_ANALYSIS_JOB_SQL = f"WITH {TOPIC} {sql.window_metrics('topic')}"


def show_live_results(
    spark: SparkSession, data_dir: str, rows: int = CONSOLE_ROWS
) -> DataFrame:
    """Run the streaming analysis and read the highest page view counts and bounce rates from its output tables."""
    consumer = _replay_consumer(spark, data_dir)
    await_results(metrics.start_live_analysis(consumer))
    ranked_dfs = []
    for metric in (BOUNCE_RATE, PAGE_VIEWS):
        top_df = top_overall(
            read_result(spark, consumer.path(metric.name)), metric.order, rows
        )
        ranked_dfs.append(
            metric.in_common_layout(top_df, "rank").drop(*DEVICE_STATS.figures)
        )
    return reduce(DataFrame.unionByName, ranked_dfs).orderBy("metric", "rank")


SHOW_LIVE_RESULTS_SQL = f"""
WITH {TOPIC}
SELECT metric,
    row_number() OVER (
        PARTITION BY metric ORDER BY coalesce(bounce_rate, clicks) DESC, window_start, item NULLS FIRST
    )::INTEGER AS rank,
    window_start, window_end, item, clicks, bounces, bounce_rate
FROM ({sql.window_metrics("topic")}) WHERE metric != 'device_stats' QUALIFY rank <= 20 ORDER BY metric, rank
"""


def stream_page_views_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page in one-minute tumbling windows."""
    return metrics.start_window_metric(
        _replay_consumer(spark, data_dir), PAGE_VIEWS
    ).result()


STREAM_PAGE_VIEWS_1M_SQL = f"""
WITH {TOPIC}
SELECT {sql.window_bounds(1)}, page_url, count(*) AS count FROM topic WHERE t IS NOT NULL
GROUP BY ALL ORDER BY count DESC, window_start, page_url NULLS FIRST
"""


def stream_device_stats_2m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, time on page and revenue per device type in two-minute tumbling windows."""
    return metrics.start_window_metric(
        _replay_consumer(spark, data_dir), DEVICE_STATS
    ).result()


STREAM_DEVICE_STATS_2M_SQL = f"WITH {TOPIC} {sql.device_stats('topic')}"


def stream_bounce_rate_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounce rate per referrer in five-minute tumbling windows."""
    return metrics.start_window_metric(
        _replay_consumer(spark, data_dir), BOUNCE_RATE
    ).result()


STREAM_BOUNCE_RATE_5M_SQL = f"""
WITH {TOPIC} {sql.bounce_rates("topic")} ORDER BY bounce_rate DESC, window_start, referrer NULLS FIRST
"""


def stream_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count per page of messages with a non-null user ID."""
    return metrics.start_page_counts(_replay_consumer(spark, data_dir)).result()


STREAM_PAGE_COUNTS_SQL = f"""
WITH {TOPIC} SELECT page_url, count(*) AS count FROM topic WHERE user_id IS NOT NULL GROUP BY page_url
"""


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit bounce metrics once per finalized five-minute window, quarantining clicks with out-of-range event times."""
    closed_windows_df, _ = await_results(
        metrics.start_closed_windows(_ordered_replay_consumer(spark, data_dir))
    )
    return closed_windows_df


STREAM_CLOSED_WINDOWS_SQL = f"""
WITH {ACCEPTED}
FROM ({sql.bounce_rates("accepted")}) WHERE window_end + INTERVAL 10 MINUTES <= (SELECT max(t) FROM accepted)
"""


def stream_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per five-minute window."""
    return metrics.start_unique_visitors(_replay_consumer(spark, data_dir)).result()


def stream_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed pages per 15-minute window, sliding every five minutes."""
    return metrics.start_trending_pages(_replay_consumer(spark, data_dir)).result()


STREAM_TRENDING_PAGES_SQL = f"""
WITH {TOPIC},
placed AS (
    SELECT {sql.window_start(5)} - to_minutes(unnest([0, 5, 10])) AS window_start, page_url
    FROM topic WHERE t IS NOT NULL AND page_url IS NOT NULL)
SELECT window_start, window_start + INTERVAL 15 MINUTES AS window_end,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, page_url)::INTEGER AS rank,
    page_url, count(*) AS views
FROM placed GROUP BY window_start, page_url QUALIFY rank <= 5
"""


def stream_bounce_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute windowed bounce rates per referrer and flag those above twice the historical baseline."""
    return metrics.start_bounce_alerts(
        _replay_consumer(spark, data_dir), click_events(spark, data_dir)
    ).result()


STREAM_BOUNCE_ALERTS_SQL = f"""
WITH {TOPIC}, live AS ({sql.bounce_rates("topic")}),
usual AS (SELECT referrer, count(*) AS visits, count(*) FILTER (is_bounce) AS bounces FROM click_events
    GROUP BY referrer)
SELECT window_start, live.referrer, total_visits, bounce_rate, 100 * usual.bounces / visits AS usual_rate,
    coalesce(total_visits >= 10 AND live.bounces * visits > 2 * usual.bounces * total_visits, false) AS alert
FROM live LEFT JOIN usual ON live.referrer IS NOT DISTINCT FROM usual.referrer
"""


def stream_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message as unparsed text with its broker timestamp."""
    return ingest.start_tail(_replay_consumer(spark, data_dir)).result()


STREAM_RAW_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, {sql.decode_utf8("msg_key")} AS key_text,
    {sql.decode_utf8("msg_value")} AS value_text, make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp
FROM topic_messages
"""


def stream_parse_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a typed click with event time and processing time."""
    return ingest.start_parsing(_replay_consumer(spark, data_dir)).result()


def stream_archive_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic and summarize the output per date, counting any quarantined messages in a null-date row."""
    archive_df, quarantine_df = await_results(
        ingest.start_archiving(_replay_consumer(spark, data_dir))
    )
    archive_summary_df = archive_df.groupBy("event_date").agg(
        F.count("*").alias("messages"),
        F.count_distinct("user_id").alias("users"),
        net_revenue().alias("revenue"),
    )
    quarantine_summary_df = quarantine_df.agg(F.count("*").alias("messages")).where(
        F.col("messages") > 0
    )
    return archive_summary_df.unionByName(
        quarantine_summary_df, allowMissingColumns=True
    )


STREAM_ARCHIVE_CLICKS_SQL = f"""
WITH {TOPIC}
SELECT t::DATE AS event_date, count(*) AS messages, count(DISTINCT user_id) AS users,
    coalesce(sum(conversion_value), 0) AS revenue
FROM topic WHERE t IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
UNION ALL SELECT NULL, count(*), NULL, NULL FROM topic WHERE t IS NULL OR user_id IS NULL HAVING count(*) > 0
"""


def stream_deduplicate_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the click stream to remove redelivered messages."""
    return ingest.start_deduplicating(_replay_consumer(spark, data_dir)).result()


STREAM_DEDUPLICATE_CLICKS_SQL = f"""
WITH {TOPIC} SELECT DISTINCT {FIELD_LIST} FROM topic WHERE t IS NOT NULL AND user_id IS NOT NULL
"""


def stream_start_from_latest(
    spark: SparkSession, data_dir: str, joins_at: datetime = SALE_START
) -> DataFrame:
    """Report the messages consumed by a job that starts from the latest offsets at `joins_at`, stops and resumes."""
    scratch_dir = create_scratch_folder(spark, "late-joiner")
    messages_df = recorded_topic(data_dir).read(spark)
    topic = FolderTopic(f"{scratch_dir}/topic")
    consumer = Consumer(spark, topic, scratch_dir, Start.LATEST)
    broker_timestamp = F.col("msg_timestamp")
    stops_at = joins_at + UPTIME_BEFORE_STOP

    topic.append(messages_df.where(broker_timestamp < joins_at))
    with running(ingest.start_consumption_report(consumer)):
        topic.append(
            messages_df.where(
                (broker_timestamp >= joins_at) & (broker_timestamp < stops_at)
            )
        )
    topic.append(messages_df.where(broker_timestamp >= stops_at))
    return ingest.start_consumption_report(replace(consumer, catch_up=True)).result()


STREAM_START_FROM_LATEST_SQL = f"""
WITH {TOPIC}
SELECT msg_partition, count(*) AS messages, count(user_id) AS with_user, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset
FROM topic WHERE received >= TIMESTAMP '{SALE_START:%Y-%m-%d %H:%M:%S}' GROUP BY msg_partition
"""


def publish_consume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored clicks while a consumer is running and return the device statistics it computes."""
    scratch_dir = create_scratch_folder(spark, "publish-consume")
    topic = FolderTopic(f"{scratch_dir}/topic").create(spark)
    consumer = Consumer(spark, topic, scratch_dir, Start.EARLIEST, refresh_seconds=0)
    with running(metrics.start_window_metric(consumer, DEVICE_STATS)) as stats_query:
        publish_clicks(click_events(spark, data_dir), topic)
    return stats_query.read()


PUBLISH_CONSUME_JOB_SQL = f"WITH {CLICKS} {sql.device_stats('clicks')}"


def stream_session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each session's entry page, exit page, click count and duration into the session table."""
    return sessions.start_session_table(_replay_consumer(spark, data_dir)).result()


STREAM_SESSION_UPSERT_SQL = f"""
WITH {TOPIC}
SELECT session_id, first(page_url ORDER BY t, page_url) AS entry_page,
    last(page_url ORDER BY t, page_url) AS exit_page, min(t) AS first_time, max(t) AS last_time,
    count(*) AS page_count, sum(duration_seconds)::BIGINT AS total_duration
FROM topic WHERE t IS NOT NULL AND session_id IS NOT NULL AND page_url IS NOT NULL GROUP BY session_id
"""


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks into visits using a 30-minute inactivity gap."""
    return sessions.start_user_visits(_replay_consumer(spark, data_dir)).result()


STREAM_USER_VISITS_SQL = (
    f"WITH {TOPIC} SELECT * EXCLUDE (visit_number) FROM ({sql.visits('topic')})"
)


def stream_closed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each user visit once, when the watermark closes it, quarantining clicks with out-of-range event times."""
    closed_visits_df, _ = await_results(
        sessions.start_closed_visits(_ordered_replay_consumer(spark, data_dir))
    )
    return closed_visits_df


STREAM_CLOSED_VISITS_SQL = f"""
WITH {ACCEPTED}
SELECT * EXCLUDE (visit_number) FROM ({sql.visits("accepted")})
WHERE last_time + INTERVAL 40 MINUTES <= (SELECT date_trunc('millisecond', max(t)) FROM accepted WHERE user_id NOTNULL)
"""


def stream_score_conversion(
    spark: SparkSession, data_dir: str, cutoff: date = SCORING_START
) -> DataFrame:
    """Score conversion probability for sessions from `cutoff` onward with a saved model trained on earlier clicks."""
    consumer = _replay_consumer(spark, data_dir)
    first_click.train(click_events(spark, data_dir), "converted", cutoff).save(
        consumer.path("model")
    )
    scores_df = sessions.start_conversion_scores(
        consumer, consumer.path("model")
    ).result()
    return scores_df.where(F.col("first_time") >= day_start(cutoff))


def stream_assisted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each conversion to the same user's item page views in the preceding 30 minutes."""
    return purchases.start_assisted_conversions(
        _replay_consumer(spark, data_dir)
    ).result()


STREAM_ASSISTED_CONVERSIONS_SQL = f"""
WITH {TOPIC}
SELECT sale.msg_partition AS conversion_partition, sale.msg_offset AS conversion_offset,
    seen.msg_partition AS view_partition, seen.msg_offset AS view_offset, user_id, seen.page_url,
    sale.conversion_value, (epoch_us(sale.t) - epoch_us(seen.t)) / 1e6 AS seconds_before
FROM topic sale JOIN topic seen USING (user_id)
WHERE sale.conversion_value > 0 AND starts_with(seen.page_url, '/item/')
    AND seen.t < sale.t AND sale.t <= seen.t + INTERVAL 30 MINUTES
"""


def stream_abandoned_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each basket view by whether a conversion followed within 30 minutes."""
    return purchases.start_abandoned_baskets(_replay_consumer(spark, data_dir)).result()


STREAM_ABANDONED_BASKETS_SQL = f"""
WITH {TOPIC},
used AS (FROM topic WHERE t IS NOT NULL AND session_id IS NOT NULL),
baskets AS (
    SELECT basket.session_id, basket.t AS basket_time, min(sale.t) AS conversion_time
    FROM used basket LEFT JOIN (FROM used WHERE conversion_value > 0) sale
        ON sale.session_id = basket.session_id AND sale.t BETWEEN basket.t AND basket.t + INTERVAL 30 MINUTES
    WHERE basket.page_url = '/basket' GROUP BY ALL)
SELECT *, CASE WHEN conversion_time IS NOT NULL THEN 'converted'
    WHEN basket_time + INTERVAL 30 MINUTES < (SELECT max(t) FROM used) THEN 'abandoned'
    ELSE 'open' END AS status
FROM baskets
"""
