"""Tests for streaming job startup, trigger intervals, failure handling and shutdown."""

import os
import time
from dataclasses import replace
from threading import Event, Timer

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from clickweir.plans.live_jobs import stream_page_counts, stream_start_from_latest
from clickweir.schema import MESSAGE_SCHEMA
from clickweir.sinks.versioned import VersionedTable
from clickweir.sources.topic import FolderTopic, Start
from clickweir.streaming import ingest, metrics, purchases
from clickweir.streaming.consumer import Consumer
from clickweir.streaming.state import ROCKSDB_SETTINGS
from clickweir.streaming.supervision import running, start_all, supervise
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    TRUNCATED_JSON,
    timestamp_at,
    click,
    make_message,
    write_data_folder,
    write_table,
)


@pytest.fixture
def consumer(spark, tmp_path):
    yield Consumer(
        spark,
        FolderTopic(str(tmp_path / "topic")).create(spark),
        str(tmp_path / "job"),
        Start.EARLIEST,
    )
    assert not spark.streams.active


@pytest.fixture
def send(tmp_path):
    def send_pages(*pages: str) -> None:
        write_table(
            tmp_path / "topic",
            [make_message(0, click(0, page)) for page in pages],
            MESSAGE_SCHEMA,
            files=1,
        )

    return send_pages


@pytest.mark.parametrize(
    ("start", "backlog"), [(Start.LATEST, []), (Start.EARLIEST, [("/backlog", 1)])]
)
def test_start_position_applies_only_to_first_run(consumer, send, start, backlog):
    send("/backlog")
    with running(
        metrics.start_page_counts(replace(consumer, start=start, refresh_seconds=0))
    ):
        send("/while-running")
    send("/while-stopped")
    counts = metrics.start_page_counts(
        replace(consumer, start=Start.LATEST, catch_up=True)
    ).result()
    assert_same_rows(counts, [*backlog, ("/while-running", 1), ("/while-stopped", 1)])


def test_file_with_old_modification_time_is_consumed_once(consumer, send, tmp_path):
    consumer = replace(consumer, catch_up=True)
    send("/new")
    metrics.start_page_counts(consumer).result()
    send("/old")
    os.utime(max((tmp_path / "topic").iterdir()), (time.time() - 30 * 86400,) * 2)
    for _ in range(2):
        assert_same_rows(
            metrics.start_page_counts(consumer).result(), [("/new", 1), ("/old", 1)]
        )


def test_start_from_latest_counts_all_subsequent_messages(spark, tmp_path):
    arrivals = [
        (-1, click()),
        (0, click()),
        (60, TRUNCATED_JSON),
        (7200, click()),
        (9000, click()),
    ]
    messages = [
        make_message(offset, value, received)
        for offset, (received, value) in enumerate(arrivals)
    ]
    data = write_data_folder(tmp_path, messages=messages)
    report = stream_start_from_latest(
        spark, data, joins_at=messages[1]["msg_timestamp"]
    )
    assert collect_rows(report) == [(0, 4, 3, 1, 4)]


def test_each_output_uses_its_default_trigger_interval(consumer, monkeypatch):
    def record_trigger(writer, **kwargs):
        triggers.append(kwargs)
        return original_trigger(writer, **kwargs)

    triggers = []
    original_trigger = DataStreamWriter.trigger
    monkeypatch.setattr(DataStreamWriter, "trigger", record_trigger)
    outputs = [
        *metrics.start_live_analysis(consumer),
        metrics.start_page_counts(consumer),
    ]
    outputs += [
        ingest.start_tail(consumer, values_only=True),
        ingest.start_tail(consumer),
    ]
    assert all(output.query.isActive for output in outputs)
    supervise([output.query for output in outputs], seconds=0)
    assert triggers == [
        {"processingTime": f"{seconds} seconds"} for seconds in (30, 60, 120, 15, 10, 0)
    ]


def test_query_failure_is_raised_immediately_and_stops_other_queries(consumer, send):
    def fail_batch(batch_df, batch_id):
        raise OSError("disk full")

    send("/")
    healthy = ingest.start_tail(consumer)
    failing = consumer.handle(
        "failing", consumer.messages(), "append", fail_batch, healthy.read
    )
    start_time = time.monotonic()
    with pytest.raises(StreamingQueryException, match="disk full"):
        supervise([healthy.query, failing.query], seconds=120)
    assert time.monotonic() - start_time < 60


def test_startup_failure_stops_running_queries(consumer):
    with pytest.raises(Exception, match="already active"):
        start_all([lambda: ingest.start_tail(consumer)] * 2)


def test_stop_request_terminates_all_queries_gracefully(consumer):
    queries = [output.query for output in metrics.start_live_analysis(consumer)]
    stop_event = Event()
    Timer(1, stop_event.set).start()
    supervise(queries, stop=stop_event)
    assert [query.exception() for query in queries] == [None] * 3


def test_stop_request_waits_for_in_flight_batch(consumer, send):
    def request_stop_then_process(batch_df, batch_id):
        stop_event.set()
        time.sleep(1)
        batch_sizes.append(batch_df.count())

    stop_event, batch_sizes = Event(), []
    send("/a", "/b")
    output = consumer.handle(
        "slow",
        consumer.messages(),
        "append",
        request_stop_then_process,
        consumer.messages,
        every=60,
    )
    supervise([output.query], stop=stop_event)
    assert batch_sizes == [2] and output.query.lastProgress["batchId"] == 0


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        (metrics.start_page_counts, [("/basket", 3)]),
        (purchases.start_abandoned_baskets, [("s1", timestamp_at(0), None, "open")]),
    ],
)
def test_crash_between_write_and_checkpoint_commit_creates_no_duplicates(
    consumer, send, monkeypatch, start, expected
):
    def upsert_then_crash(table, df, batch_id):
        original_upsert(table, df, batch_id)
        raise OSError("power cut")

    consumer = replace(consumer, catch_up=True)
    original_upsert = VersionedTable.upsert
    send("/basket", "/basket")
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(VersionedTable, "upsert", upsert_then_crash)
        start(consumer).result()
    send("/basket")
    assert collect_rows(start(consumer).result()) == expected


def test_large_replay_is_split_into_micro_batches(consumer, send):
    for page in ("/a", "/b", "/a"):
        send(page)
    topic = replace(consumer.topic, max_bytes_per_batch=1)
    counts = metrics.start_page_counts(replace(consumer, topic=topic, catch_up=True))
    assert_same_rows(counts.result(), [("/a", 2), ("/b", 1)])
    assert counts.query.lastProgress["batchId"] == 2


def test_small_replay_uses_rocksdb_state_store(spark, tmp_path, monkeypatch):
    def record_query(writer):
        queries.append(original_start(writer))
        return queries[-1]

    queries = []
    original_start = DataStreamWriter.start
    monkeypatch.setattr(DataStreamWriter, "start", record_query)
    stream_page_counts(
        spark, write_data_folder(tmp_path, messages=[make_message(0, click())])
    )
    assert "rocksdb" in queries[0].lastProgress.json
    assert [spark.conf.get(key, None) for key in ROCKSDB_SETTINGS] == [None] * len(
        ROCKSDB_SETTINGS
    )


def test_local_mode_defaults_to_one_state_partition_per_core(spark, consumer, send):
    send("/")
    unconfigured_spark = spark.newSession()
    unconfigured_spark.conf.unset("spark.sql.shuffle.partitions")
    counts = metrics.start_page_counts(
        replace(consumer, spark=unconfigured_spark, catch_up=True)
    )
    counts.result()
    [state_operator] = counts.query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == spark.sparkContext.defaultParallelism
