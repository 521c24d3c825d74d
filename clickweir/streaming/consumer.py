"""Shared support for streaming jobs: reading the topic and writing results exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickweir.functions.times import EVENT_TIME
from clickweir.schema import CLICK_FIELDS, MESSAGE_ID
from clickweir.sinks.versioned import VersionedTable
from clickweir.sources.messages import (
    is_within_tolerance,
    parse_messages,
    parse_timed_clicks,
)
from clickweir.sources.topic import Start, Topic
from clickweir.storage import SharedPath
from clickweir.streaming.state import start_with_state
from clickweir.streaming.supervision import LiveOutput

CONSOLE_ROWS = 20
DEFAULT_TOLERANCE_MINUTES = 5
DEFAULT_SALT_BUCKETS = 4

Transform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Consumer:
    """Source, sink and trigger configuration for a streaming job.

    Each output is written to `<folder>/<name>` and checkpointed to `<folder>/_progress/<name>`, so a job
    restarted with the same folder resumes without data loss or duplicates.

    Attributes:
        start: Starting position in the topic for the first run.
        catch_up: Process the currently available messages and exit, instead of running until stopped.
        refresh_seconds: Overrides the trigger interval of every output; 0 means as fast as possible.
        tolerance_minutes: Drop clicks whose event time differs from the broker timestamp by more than this, which
            lets the job evict old state. By default every click is processed, however late.
        lanes: Number of salt buckets per user and time bucket in a join. Fixed on the first run.
        rewrite: Overwrite each result table on every trigger, instead of upserting only the changed rows.
        console: Also print the first rows of each result table after every micro-batch.
    """

    spark: SparkSession
    topic: Topic
    folder: str
    start: Start = Start.LATEST
    catch_up: bool = False
    refresh_seconds: int | None = None
    tolerance_minutes: int | None = None
    lanes: int = DEFAULT_SALT_BUCKETS
    rewrite: bool = False
    console: bool = False

    def bounded(self) -> Self:
        """Return this consumer if it has a tolerance, otherwise a copy with the default tolerance."""
        has_tolerance = self.tolerance_minutes is not None
        return (
            self
            if has_tolerance
            else replace(self, tolerance_minutes=DEFAULT_TOLERANCE_MINUTES)
        )

    def messages(self) -> DataFrame:
        return self.topic.stream(self.spark, self.path("_progress"), self.start)

    def clicks(
        self, fields: Sequence[str] = (), required: Sequence[str] = ()
    ) -> DataFrame:
        """Stream clicks that have an event time and all `required` fields, parsing those and `fields`.

        With a tolerance, a client clock running far ahead can't advance the watermark. As long as messages are
        consumed in broker order, no accepted click lags another by more than twice the tolerance, so the watermark
        drops none. If out-of-order consumption does cause a drop, supervision fails the job.
        """
        clicks = parse_timed_clicks(self.messages(), fields, required)
        if self.tolerance_minutes is None:
            return clicks
        accepted = clicks.where(is_within_tolerance(self.tolerance_minutes))
        return accepted.withWatermark(
            EVENT_TIME, f"{2 * self.tolerance_minutes} minutes"
        )

    def set_aside_untimely(self, name: str, required: Sequence[str] = ()) -> LiveOutput:
        """Append the out-of-tolerance clicks that `clicks` drops, with all fields. Only those are fully parsed."""
        rejected = parse_timed_clicks(self.messages(), required=required).where(
            ~is_within_tolerance(self.tolerance_minutes)
        )
        clicks = parse_messages(rejected.drop("timestamp", *required))
        return self.append(
            name, clicks.select(*MESSAGE_ID, "msg_timestamp", *CLICK_FIELDS, EVENT_TIME)
        )

    def saved_lanes(self, name: str) -> int:
        """Return the salt bucket count, saving it on the first run. State is keyed by salt, so it must not change."""
        marker_prefix = self.path(f"_progress/{name}-lanes-")
        if markers := SharedPath(self.spark, f"{marker_prefix}*").glob():
            return int(markers[0].rpartition("-")[2])
        if self.lanes < 1:
            raise ValueError("A join needs at least one lane.")
        SharedPath(self.spark, f"{marker_prefix}{self.lanes}").make_folder()
        return self.lanes

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, key_cols: Sequence[str], schema: StructType
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), key_cols, schema)

    def show(self, name: str, df: DataFrame, every: int = 0) -> StreamingQuery:
        """Print the first rows of each micro-batch without truncation."""
        writer = self._writer(name, df, "append", every).format("console")
        return self._start(writer.options(truncate=False, numRows=CONSOLE_ROWS))

    def append(
        self, name: str, df: DataFrame, every: int = 0, partition_by: Sequence[str] = ()
    ) -> LiveOutput:
        """Append each row to a Parquet table exactly once."""
        writer = (
            self._writer(name, df, "append", every)
            .format("parquet")
            .option("path", self.path(name))
        )
        query = self._start(writer.partitionBy(*partition_by))
        return LiveOutput(
            query, lambda: self.spark.read.schema(df.schema).parquet(self.path(name))
        )

    def maintain(
        self,
        name: str,
        result: DataFrame,
        key_cols: Sequence[str],
        every: int = 0,
        view: Transform = lambda df: df,
    ) -> LiveOutput:
        """Maintain the full result of a streaming aggregation in a table. `view` is applied on read."""
        table = self.table(name, key_cols, result.schema)
        output_mode, handler = (
            ("complete", table.replace) if self.rewrite else ("update", table.upsert)
        )
        return self.handle(
            name, result, output_mode, handler, lambda: view(table.read()), every
        )

    def handle(
        self,
        name: str,
        df: DataFrame,
        output_mode: str,
        handler: BatchHandler,
        read: Callable[[], DataFrame],
        every: int = 0,
    ) -> LiveOutput:
        """Pass each micro-batch to `handler`, which must be idempotent because the last batch may be replayed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, batch_id)
            if self.console:
                print(f"{name}, batch {batch_id}")
                read().show(CONSOLE_ROWS, truncate=False)

        return LiveOutput(
            self._start(
                self._writer(name, df, output_mode, every).foreachBatch(process_batch)
            ),
            read,
        )

    def _writer(
        self, name: str, df: DataFrame, output_mode: str, every: int
    ) -> DataStreamWriter:
        """Build a named, checkpointed writer. `every` is the trigger interval in seconds, unless overridden."""
        writer = df.writeStream.queryName(self.path(name)).outputMode(output_mode)
        writer = writer.option("checkpointLocation", self.path(f"_progress/{name}"))
        if self.catch_up:
            return writer.trigger(availableNow=True)
        trigger_seconds = (
            every if self.refresh_seconds is None else self.refresh_seconds
        )
        return writer.trigger(processingTime=f"{trigger_seconds} seconds")

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        return start_with_state(self.spark, writer)
