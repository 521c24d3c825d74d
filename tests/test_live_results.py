"""Streaming jobs produce the same result regardless of batch boundaries and restarts."""

import json
import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from clickweir.analytics.windows import BOUNCE_RATE, DEVICE_STATS, PAGE_VIEWS
from clickweir.functions.times import filter_timestamped
from clickweir.models import first_click
from clickweir.plans.catalog import get_reference_sql
from clickweir.plans.sql import FIELD_LIST, TOPIC
from clickweir.schema import MESSAGE_SCHEMA
from clickweir.sinks.versioned import VersionedTable
from clickweir.sources.messages import parse_messages
from clickweir.sources.tables import click_events
from clickweir.sources.topic import FolderTopic, Start
from clickweir.storage import get_shared_folder
from clickweir.streaming import ingest, metrics, purchases, sessions
from clickweir.streaming.consumer import Consumer
from clickweir.streaming.results import read_result
from clickweir.streaming.supervision import LiveOutput, OutOfOrderError, await_results
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, sql_rows
from tests.samples import (
    START,
    timestamp_at,
    make_edge_case_messages,
    click,
    make_message,
    write_data_folder,
    write_table,
)

JOBS = {
    "stream_page_views_1m": lambda consumer: metrics.start_window_metric(
        consumer, PAGE_VIEWS
    ),
    "stream_device_stats_2m": lambda consumer: metrics.start_window_metric(
        consumer, DEVICE_STATS
    ),
    "stream_bounce_rate_5m": lambda consumer: metrics.start_window_metric(
        replace(consumer, rewrite=True), BOUNCE_RATE
    ),
    "stream_page_counts": metrics.start_page_counts,
    "stream_trending_pages": metrics.start_trending_pages,
    "stream_raw_messages": ingest.start_tail,
    "stream_deduplicate_clicks": ingest.start_deduplicating,
    "stream_session_upsert": sessions.start_session_table,
    "stream_user_visits": sessions.start_user_visits,
    "stream_assisted_conversions": purchases.start_assisted_conversions,
    "stream_abandoned_baskets": purchases.start_abandoned_baskets,
}
ON_TIME_PREDICATE = "abs(epoch_us(t) - epoch_us(received)) <= 300000000"


@pytest.fixture
def consumer(spark, tmp_path) -> Consumer:
    return Consumer(
        spark,
        FolderTopic(str(tmp_path / "topic")),
        str(tmp_path / "job"),
        Start.EARLIEST,
        catch_up=True,
    )


@pytest.fixture
def run(consumer, tmp_path):
    """Return a runner that restarts a job after each batch (default: the edge-case messages in three batches)."""

    def run_in_batches(start_job, batches=None, **consumer_options) -> list[LiveOutput]:
        messages = make_edge_case_messages()
        for batch in batches or (messages[:500], messages[500:1100], messages[1100:]):
            write_table(tmp_path / "topic", batch, MESSAGE_SCHEMA, files=2)
            started = start_job(replace(consumer, **consumer_options))
            outputs = started if isinstance(started, list) else [started]
            await_results(outputs)
        return outputs

    return run_in_batches


def count_state_rows(output: LiveOutput) -> int:
    return sum(
        operator["numRowsTotal"]
        for operator in json.loads(output.query.lastProgress.json)["stateOperators"]
    )


@pytest.mark.parametrize("name", JOBS)
def test_results_match_reference_sql_across_restarts(run, awkward_data, name):
    [output] = run(JOBS[name])
    assert sql_rows(awkward_data, get_reference_sql(name))
    assert_matches_sql(output.read(), awkward_data, get_reference_sql(name))


@pytest.mark.parametrize(
    "name",
    [
        "stream_page_views_1m",
        "stream_deduplicate_clicks",
        "stream_assisted_conversions",
    ],
)
def test_lateness_tolerance_keeps_on_time_clicks_and_bounds_state(
    run, awkward_data, tmp_path, name
):
    on_time_keys = set(
        sql_rows(
            awkward_data,
            f"WITH {TOPIC} SELECT msg_partition, msg_offset FROM topic WHERE {ON_TIME_PREDICATE}",
        )
    )
    on_time_messages = [
        row
        for row in make_edge_case_messages()
        if (row["msg_partition"], row["msg_offset"]) in on_time_keys
    ]
    [output] = run(JOBS[name], tolerance_minutes=5)
    assert_matches_sql(
        output.read(),
        write_data_folder(tmp_path / "timely", messages=on_time_messages),
        get_reference_sql(name),
    )
    assert count_state_rows(output) < 20


def test_closed_windows_are_written_once_and_evicted_from_state(run, awkward_data):
    closed, rejected = run(metrics.start_closed_windows)
    assert_matches_sql(
        closed.read(), awkward_data, get_reference_sql("stream_closed_windows")
    )
    assert count_state_rows(closed) < 20
    rejected_sql = f"""WITH {TOPIC} SELECT msg_partition, msg_offset, received, {FIELD_LIST}, t FROM topic
        WHERE NOT {ON_TIME_PREDICATE}"""
    assert_same_rows(rejected.read(), sql_rows(awkward_data, rejected_sql))


def test_every_user_click_is_in_a_closed_visit_or_rejected(run, awkward_data):
    closed, _ = run(sessions.start_closed_visits)
    assert_matches_sql(
        closed.read(), awkward_data, get_reference_sql("stream_closed_visits")
    )
    far_future_seconds = 99 * 86400
    closed, rejected = run(
        sessions.start_closed_visits,
        [[make_message(0, click(far_future_seconds), far_future_seconds, partition=9)]],
    )
    [(click_count,)] = sql_rows(
        awkward_data,
        f"WITH {TOPIC} SELECT count(*) FROM topic WHERE t NOTNULL AND user_id NOTNULL",
    )
    assert (
        0
        < rejected.read().count()
        == click_count - sum(visit.clicks for visit in closed.read().collect())
    )


@pytest.mark.parametrize(
    ("name", "start"),
    [
        ("stream_closed_windows", metrics.start_closed_windows),
        ("stream_closed_visits", sessions.start_closed_visits),
    ],
)
def test_out_of_order_topic_raises_until_sorted_in_broker_order(
    spark, consumer, awkward_data, tmp_path, name, start
):
    messages = make_edge_case_messages()
    write_table(
        tmp_path / "topic",
        random.Random(0).sample(messages, len(messages)),
        MESSAGE_SCHEMA,
        files=4,
    )
    topic = replace(consumer.topic, max_bytes_per_batch=1)
    with pytest.raises(OutOfOrderError):
        await_results(start(replace(consumer, topic=topic)))

    ordered_topic = topic.in_broker_order(spark, str(tmp_path / "ordered"))
    outputs = start(
        replace(consumer, topic=ordered_topic, folder=str(tmp_path / "second job"))
    )
    assert_matches_sql(await_results(outputs)[0], awkward_data, get_reference_sql(name))
    assert outputs[0].query.lastProgress.batchId >= 4


def test_hot_user_is_salted_with_initial_bucket_count_after_restart(run, tmp_path):
    views = [
        make_message(second, click(second, "/item/1")) for second in range(0, 1800, 6)
    ]
    run(purchases.start_assisted_conversions, [views], lanes=16)
    [pairs] = run(
        purchases.start_assisted_conversions,
        [[make_message(1800, click(1800, conversion_value=1.0))]],
        lanes=1,
    )
    assert pairs.read().count() == len(views)
    assert pairs.read().select("_metadata.file_name").distinct().count() > 4


def test_abandoned_baskets_work_per_batch_stays_bounded(
    spark, consumer, tmp_path, monkeypatch
):
    def read_sections_spy(table, sections):
        df = original_read_sections(table, sections)
        file_counts.append(len(df.inputFiles()))
        return df

    def list_checkpoints() -> set[Path]:
        get_shared_folder(spark)
        return set(
            Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob(
                "rdd-*"
            )
        )

    file_counts = []
    original_read_sections = VersionedTable.read_sections
    initial_checkpoints = list_checkpoints()
    monkeypatch.setattr(VersionedTable, "read_sections", read_sections_spy)
    views = [
        make_message(n, click(600 * n, "/basket", conversion_value=float(n % 10 == 9)))
        for n in range(50)
    ]
    write_table(tmp_path / "topic", views, MESSAGE_SCHEMA, files=len(views))
    baskets = purchases.start_abandoned_baskets(
        replace(consumer, topic=replace(consumer.topic, max_bytes_per_batch=1))
    )
    assert_same_rows(
        baskets.result().groupBy("status").count(),
        [("converted", 20), ("abandoned", 30)],
    )
    assert (
        len(file_counts) == 50
        and max(file_counts) <= 6
        and list_checkpoints() <= initial_checkpoints
    )


def test_every_message_is_parsed_once(run, awkward_data):
    [parsed] = run(ingest.start_parsing)
    expected_sql = f"WITH {TOPIC} SELECT msg_partition, msg_offset, {FIELD_LIST}, t AS event_timestamp FROM topic"
    assert_matches_sql(
        parsed.read().dropna(subset="processing_time").drop("processing_time"),
        awkward_data,
        expected_sql,
    )


def test_every_message_is_archived_by_date_or_quarantined_unchanged(
    run, awkward_data, tmp_path
):
    archive, quarantine = run(ingest.start_archiving)
    valid_sql = f"""WITH {TOPIC} SELECT {FIELD_LIST}, t, msg_partition, msg_offset, t::DATE FROM topic
        WHERE t NOTNULL AND user_id NOTNULL"""
    invalid_sql = f"WITH {TOPIC} SELECT msg_partition, msg_offset, msg_value FROM topic WHERE t ISNULL OR user_id ISNULL"
    assert_same_rows(archive.read(), sql_rows(awkward_data, valid_sql))
    quarantined_df = quarantine.read().select(
        "msg_partition", "msg_offset", "msg_value"
    )
    assert_same_rows(quarantined_df, sql_rows(awkward_data, invalid_sql))
    assert (tmp_path / "job" / "click_archive" / f"event_date={START.date()}").is_dir()


def test_bounce_alerts_over_several_batches(spark, run, awkward_data):
    [alerts] = run(
        lambda consumer: metrics.start_bounce_alerts(
            consumer, click_events(spark, awkward_data)
        )
    )
    assert_matches_sql(
        alerts.read(), awkward_data, get_reference_sql("stream_bounce_alerts")
    )


def test_bounce_alert_requires_min_visits_and_over_twice_baseline_rate(
    spark, run, tmp_path
):
    live_counts = {
        "high": (12, 9),
        "exactly twice": (12, 8),
        "quiet": (9, 9),
        None: (10, 10),
        "unknown": (12, 12),
    }
    history = [
        click(referrer=referrer, is_bounce=n == 0)
        for referrer in list(live_counts)[:4]
        for n in range(3)
    ]
    clicks = [
        click(referrer=r, is_bounce=n < bounces)
        for r, (visits, bounces) in live_counts.items()
        for n in range(visits)
    ]
    history_df = click_events(spark, write_data_folder(tmp_path / "history", history))
    [alerts] = run(
        lambda c: metrics.start_bounce_alerts(c, history_df),
        [[make_message(*pair) for pair in enumerate(clicks)]],
    )
    assert_same_rows(
        alerts.read().select("referrer", "alert"),
        [(referrer, referrer in ("high", None)) for referrer in live_counts],
    )


def test_late_click_merges_two_visits_by_writing_one_row(spark, run, tmp_path):
    first_batch = [
        make_message(0, click(0)),
        make_message(1, click(3600)),
        make_message(2, click(0, user_id="bo")),
    ]
    [visits] = run(
        sessions.start_user_visits, [first_batch, [make_message(3, click(1800))]]
    )
    expected = [
        ("ann", timestamp_at(0), timestamp_at(3600), 3, 0.0),
        ("bo", timestamp_at(0), timestamp_at(0), 1, 0.0),
    ]
    table_path = tmp_path / "job" / "visit_parts"
    assert_same_rows(visits.read(), expected)
    assert collect_rows(read_result(spark, str(table_path))) == expected
    assert spark.read.parquet(str(max(table_path.iterdir()))).count() == 1


def test_basket_goes_from_open_to_abandoned_to_converted_on_late_event(run):
    steps = [
        (click(86000, "/basket"), None, "open"),
        (click(87800, session_id="other"), None, "open"),
        (click(87801, conversion_value=5.0), None, "abandoned"),
        (click(87800, conversion_value=5.0), timestamp_at(87800), "converted"),
    ]
    for offset, (row, conversion_time, status) in enumerate(steps):
        [baskets] = run(
            purchases.start_abandoned_baskets, [[make_message(offset, row)]]
        )
        assert collect_rows(baskets.read()) == [
            ("s1", timestamp_at(86000), conversion_time, status)
        ]


def test_streaming_scores_match_batch_scores_of_first_clicks(
    spark, run, consumer, awkward_data, tmp_path
):
    model = first_click.train(
        click_events(spark, awkward_data),
        "converted",
        START.date() + timedelta(days=21),
    )
    model.save(str(tmp_path / "model"))
    [scores] = run(
        lambda consumer: sessions.start_conversion_scores(
            consumer, str(tmp_path / "model")
        )
    )
    expected_df = first_click.score(
        first_click.extract_landing_features(
            filter_timestamped(parse_messages(consumer.topic.read(spark)))
        ),
        model,
    )
    assert_same_rows(
        scores.read(), expected_df.select("session_id", "first_time", "probability")
    )
