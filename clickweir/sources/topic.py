"""Clickstream topic backed by Kafka or a Parquet directory. Both return rows matching `MESSAGE_SCHEMA`."""

import json
import posixpath
import time
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import StrEnum
from functools import reduce
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.click_json import encode_click
from clickweir.operators.skew import shuffle_partitions
from clickweir.schema import MESSAGE_ID, MESSAGE_SCHEMA
from clickweir.sources.history import REMEMBER_FILES_FOR
from clickweir.storage import SharedPath, append_writer, stored

DEFAULT_TOPIC = "clickstream"
BROKER_TIMESTAMP = 1
# Parsing a message costs far more than reading it. Small row groups let Spark split a file across many tasks.
ROW_GROUP_BYTES = 4 << 20
MESSAGES_PER_FILE = 1_000_000

# `monotonically_increasing_id` stores a row's position within its partition in the lowest 33 bits.
ROW_POSITION_MASK = (1 << 33) - 1


class Start(StrEnum):
    """Starting position for a consumer's first run. Later runs resume from the checkpoint."""

    LATEST = "latest"
    EARLIEST = "earliest"


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def read_start(self, spark: SparkSession, count: int) -> DataFrame:
        """Read at least the first `count` messages of each partition."""

    def stream(
        self, spark: SparkSession, checkpoint_dir: str, start: Start = Start.LATEST
    ) -> DataFrame:
        """Return a message stream for the consumer that checkpoints to `checkpoint_dir`."""

    def publish(self, values: DataFrame) -> None:
        """Publish each row's `value` column as a message with no key."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` connector on the classpath.

    `options` are passed through to the connector, e.g. `maxOffsetsPerTrigger`, security settings, or
    `minPartitions` to split a large topic partition across several tasks.
    """

    brokers: str
    name: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, partition: int | None = None) -> DataFrame:
        options = self.consumer_options(spark, Start.EARLIEST) | {
            "endingOffsets": "latest"
        }
        if partition is not None:
            options["assign"] = json.dumps({options.pop("subscribe"): [partition]})
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def read_start(self, spark: SparkSession, count: int) -> DataFrame:
        """Read the first `count` messages of each partition in offset order, one task each, avoiding a full scan."""
        unsplit_topic = replace(self, options={**self.options, "minPartitions": "1"})
        partitions = range(unsplit_topic.read(spark).rdd.getNumPartitions())
        return stored(
            reduce(
                DataFrame.unionByName,
                (unsplit_topic.read(spark, n).limit(count) for n in partitions),
            )
        )

    def stream(
        self, spark: SparkSession, checkpoint_dir: str, start: Start = Start.LATEST
    ) -> DataFrame:
        options = self.consumer_options(spark, start)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, values: DataFrame) -> None:
        values.select("value").write.format("kafka").options(
            **self.producer_options()
        ).save()

    def consumer_options(self, spark: SparkSession, start: Start) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": Start(start).value,
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for replaying recorded messages or running without a broker.

    Supports one publisher at a time and any number of consumers.
    `max_bytes_per_batch` limits the micro-batch size during a long replay. `parse_tasks` repartitions each batch
    across that many tasks, at the cost of a shuffle, for input with too few row groups to parallelize well.
    """

    path: str
    name: str = DEFAULT_TOPIC
    max_bytes_per_batch: int | None = None
    parse_tasks: int | None = None

    def create(self, spark: SparkSession) -> Self:
        """Create the directory so that consumers can start before anything is published."""
        SharedPath(spark, self.path).make_folder()
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def read_start(self, spark: SparkSession, count: int) -> DataFrame:
        """Read all messages, since the files are unordered and any of them could contain the earliest ones."""
        return self.read(spark)

    def stream(
        self, spark: SparkSession, checkpoint_dir: str, start: Start = Start.LATEST
    ) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxFileAge", REMEMBER_FILES_FOR
        )
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        messages = reader.parquet(self._stream_path(spark))
        if (backlog := self._backlog(spark, checkpoint_dir, Start(start))) is not None:
            with_file_name = messages.withColumn(
                "file_name", F.col("_metadata.file_name")
            )
            messages = with_file_name.join(backlog, "file_name", "left_anti").drop(
                "file_name"
            )
        return (
            messages.repartition(self.parse_tasks, *MESSAGE_ID)
            if self.parse_tasks
            else messages
        )

    def in_broker_order(self, spark: SparkSession, path: str) -> Self:
        """Copy the topic to the new directory `path` so that it streams in `msg_timestamp` order at any batch size.

        Files are range-partitioned by time. Spark orders files by modification time, so those times are set to match.
        """
        messages = self.read(spark)
        num_files = max(
            messages.count() // MESSAGES_PER_FILE, shuffle_partitions(spark)
        )
        partitioned = messages.repartitionByRange(
            num_files, "msg_timestamp", *MESSAGE_ID
        )
        partitioned.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        base_mtime = int(time.time()) - num_files
        for file in SharedPath(spark, f"{path}/part-*").glob():
            SharedPath(spark, file).set_modified(
                base_mtime + int(posixpath.basename(file).split("-")[1])
            )
        return replace(self, path=path)

    def publish(self, values: DataFrame) -> None:
        """Publish `values` with one topic partition per task, so offsets can be assigned without a shuffle."""
        last_offset = (
            self.create(values.sparkSession)
            .read(values.sparkSession)
            .agg(F.max("msg_offset"))
        )
        next_offset = F.coalesce(last_offset.scalar() + 1, F.lit(0))
        position = F.monotonically_increasing_id().bitwiseAND(ROW_POSITION_MASK)
        self.append(
            values.select(
                (next_offset + position).alias("msg_offset"),
                F.spark_partition_id().cast("bigint").alias("msg_partition"),
                F.lit(self.name).alias("topic"),
                F.lit(None).cast("binary").alias("msg_key"),
                F.col("value").cast("binary").alias("msg_value"),
                F.current_timestamp().alias("msg_timestamp"),
                F.lit(BROKER_TIMESTAMP).alias("timestamp_type"),
            )
        )

    def append(self, messages: DataFrame) -> None:
        """Append recorded messages, preserving their partitions, offsets and broker timestamps."""
        writer = append_writer(messages.select(*MESSAGE_SCHEMA.fieldNames()))
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(self.path)

    def _stream_path(self, spark: SparkSession) -> str:
        """Return the source path, as a glob if it is a single file, since Spark only streams directories and globs."""
        if not SharedPath(spark, self.path).is_file():
            return self.path
        parent_dir, file_name = posixpath.split(self.path)
        return posixpath.join(parent_dir, f"{{{file_name}}}")

    def _backlog(
        self, spark: SparkSession, checkpoint_dir: str, start: Start
    ) -> DataFrame | None:
        """Return the `file_name`s this consumer skips, if any. The list is fixed on its first run."""
        backlog_path = f"{checkpoint_dir}/backlog"
        init_marker = SharedPath(spark, f"{checkpoint_dir}/joined")
        if not init_marker.exists():
            if start is Start.LATEST:
                existing_files = (
                    spark.read.format("binaryFile")
                    .load(self.path)
                    .select("_metadata.file_name")
                )
                existing_files.write.mode("append").text(backlog_path)
            init_marker.make_folder()
        return (
            spark.read.text(backlog_path).toDF("file_name")
            if SharedPath(spark, backlog_path).exists()
            else None
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to `MESSAGE_SCHEMA`."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("timestampType").alias("timestamp_type"),
    )


def publish_clicks(clicks: DataFrame, topic: Topic) -> None:
    """Publish each click as a JSON message that consumers can deserialize losslessly."""
    topic.publish(clicks.select(encode_click().alias("value")))
