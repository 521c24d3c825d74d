"""Tests for topic publishing and the Kafka connector's options and record mapping."""

import json
from datetime import UTC
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from clickweir.analytics.quality import peek_topic
from clickweir.plans.batch_jobs import publish_click_messages
from clickweir.schema import CLICK_FIELDS, CLICK_SCHEMA, MESSAGE_ID, MESSAGE_SCHEMA
from clickweir.sources.messages import parse_messages
from clickweir.sources.topic import FolderTopic, KafkaTopic, Start, publish_clicks
from clickweir.streaming.publisher import start_publishing
from tests.compare import assert_same_rows, collect_rows, sql_rows
from tests.samples import (
    START,
    make_edge_case_clicks,
    click,
    make_dataframe,
    write_data_folder,
    write_table,
)

# Placeholder broker address; the tests never connect to it.
KAFKA = KafkaTopic("broker.example:9092", options={"kafka.security.protocol": "SSL"})


def test_published_clicks_round_trip_unchanged(spark, tmp_path):
    amounts = [0.1 + 0.2, 1e-320, 1.7976931348623157e308, -123456789.12345679]
    clicks = make_edge_case_clicks() + [
        dict.fromkeys(CLICK_FIELDS),
        click(0, "/" + "\x00\t é" * 20_000),
    ]
    clicks += [click(conversion_value=amount) for amount in amounts]
    published_rows = collect_rows(
        publish_click_messages(spark, write_data_folder(tmp_path, clicks))
    )
    assert_same_rows(
        [row[1:] for row in published_rows],
        [tuple(row.values()) for row in clicks],
        tolerance=0,
    )
    for payload, *fields in published_rows:
        assert "\n" not in payload and list(json.loads(payload).items()) == list(
            zip(CLICK_FIELDS, fields)
        )


def test_shop_traffic_round_trips_unchanged(spark, shop_data):
    published_df = publish_click_messages(spark, shop_data).drop("message")
    assert_same_rows(
        published_df, sql_rows(shop_data, "FROM click_events"), tolerance=0
    )


def test_messages_have_null_keys_and_unique_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    clicks_df = make_dataframe(spark, [click()] * 20).repartition(3)
    publish_clicks(clicks_df, topic)
    publish_clicks(clicks_df, topic)
    assert (
        topic.read(spark)
        .where("msg_key IS NULL")
        .select(*MESSAGE_ID)
        .distinct()
        .count()
        == 40
    )


def test_restarted_publisher_processes_only_new_files(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for page in ("/first", "/second"):
        write_table(tmp_path / "clicks", [click(0, page)], CLICK_SCHEMA, files=1)
        query = start_publishing(
            spark, str(tmp_path / "clicks"), topic, str(tmp_path / "progress")
        )
        query.processAllAvailable()
        query.stop()
    published_df = parse_messages(topic.read(spark)).select("msg_offset", "page_url")
    assert_same_rows(published_df, [(0, "/first"), (1, "/second")])


@pytest.mark.parametrize(
    ("reader", "read", "offsets"),
    [
        (
            "read",
            KAFKA.read,
            {"startingOffsets": "earliest", "endingOffsets": "latest"},
        ),
        (
            "readStream",
            lambda spark: KAFKA.stream(spark, "unused"),
            {"startingOffsets": "latest"},
        ),
        (
            "readStream",
            lambda spark: KAFKA.stream(spark, "unused", Start.EARLIEST),
            {"startingOffsets": "earliest"},
        ),
    ],
)
def test_kafka_reader_subscribes_to_topic_and_maps_records_to_message_schema(
    spark, reader, read, offsets
):
    records_df = spark.createDataFrame(
        [(b"ann", b"{}", "clickstream", 2, 2**33, START.replace(tzinfo=UTC), 1)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    mock_session = MagicMock(**{"sparkContext.defaultParallelism": 64})
    mock_format = getattr(mock_session, reader).format
    mock_format.return_value.options.return_value.load.return_value = records_df

    messages_df = read(mock_session)
    assert messages_df.schema == MESSAGE_SCHEMA
    assert collect_rows(messages_df) == [
        (2**33, 2, "clickstream", b"ann", b"{}", START, 1)
    ]
    mock_format.assert_called_once_with("kafka")
    expected = {
        "kafka.bootstrap.servers": KAFKA.brokers,
        "subscribe": "clickstream",
        "minPartitions": "64",
    }
    mock_format.return_value.options.assert_called_once_with(
        **expected, **offsets, **KAFKA.options
    )


def test_kafka_peek_reads_earliest_offsets_across_skewed_partitions(spark):
    def make_mock_reader(**options):
        """Mock the Kafka reader with one task per partition. Partition 1 is too large to scan fully."""
        assert options["minPartitions"] == "1" and ("assign" in options) != (
            "subscribe" in options
        )
        offset_ranges = [(7, 8), (100, 10**15), (0, 0), (50, 5_000, 4_000)]
        [partition] = (
            json.loads(options["assign"])["clickstream"]
            if "assign" in options
            else [None]
        )
        df = (
            spark.range(4, numPartitions=4)
            if partition is None
            else spark.range(*offset_ranges[partition], numPartitions=1)
        )
        constant_exprs = (
            "binary(null) key",
            "binary('{}') value",
            "'t' topic",
            "now() timestamp",
            "1 timestampType",
        )
        records_df = df.selectExpr("id AS offset", *constant_exprs).withColumn(
            "partition", F.lit(partition)
        )
        return MagicMock(**{"load.return_value": records_df})

    mock_session = MagicMock(
        **{"read.format.return_value.options.side_effect": make_mock_reader}
    )
    preview_df = peek_topic(KAFKA.read_start(mock_session, 5)).select(*MESSAGE_ID)
    assert collect_rows(preview_df) == [(0, 7), (1, 100), (3, 50), (1, 101), (3, 4_050)]


def test_kafka_publish_writes_only_value_column():
    mock_df = MagicMock()
    KAFKA.publish(mock_df)
    mock_df.select.assert_called_once_with("value")
    mock_format = mock_df.select.return_value.write.format
    mock_format.assert_called_once_with("kafka")
    expected = {
        "kafka.bootstrap.servers": KAFKA.brokers,
        "topic": "clickstream",
        **KAFKA.options,
    }
    mock_format.return_value.options.assert_called_once_with(**expected)
