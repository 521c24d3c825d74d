"""Maintain the click store by merging in topic messages and consolidating legacy stores."""

from collections import Counter
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clickweir.functions.measures import net_revenue
from clickweir.functions.times import (
    EVENT_DATE,
    EVENT_TIME,
    build_date_filter,
    filter_timestamped,
    utc_date,
    with_event_time,
)
from clickweir.operators.skew import SORT_ROWS, shuffle_partitions
from clickweir.schema import CLICK_FIELDS, CLICK_SCHEMA, CORE_FIELDS
from clickweir.session import session_defaults
from clickweir.sinks.dated import append_by_date
from clickweir.sources.messages import parse_timed_clicks
from clickweir.sources.topic import Start, Topic
from clickweir.storage import SharedPath, stored
from clickweir.streaming.supervision import supervise

STORE_SCHEMA = StructType([*CLICK_SCHEMA, StructField(EVENT_DATE, DateType())])

# Deduplication key across stores: the parsed event time, regardless of string format, and the fields they all share.
IDENTITY = (EVENT_TIME, *(field for field in CORE_FIELDS if field != "timestamp"))

# A date is hot if its new clicks are at least this fraction of the rows a merge compares, and so of each task's rows.
BUSY_SHARE = 1 / 8
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


class ClickStore:
    """A Parquet table of clicks partitioned by `event_date`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        SharedPath(spark, path).make_folder()

    def read(self) -> DataFrame:
        """Read a snapshot of the store. Files added later do not affect the result."""
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.path)

    def add(self, clicks: DataFrame) -> None:
        """Append clicks as is, including duplicates and those without a valid timestamp."""
        append_by_date(_with_event_date(with_event_time(clicks)), self.path)

    def merge_topic(self, messages: DataFrame) -> DataFrame:
        """Insert distinct new clicks that have a valid timestamp and a user ID, and return per-date merge statistics.

        The merge is insert-only and compares only the date partitions present in the messages. It is idempotent:
        a rerun skips any rows that an interrupted merge already inserted.
        """
        before = self.read()
        self._insert_missing(messages)
        return self._change_since(before)

    def catch_up(self, topic: Topic, checkpoint_folder: str) -> DataFrame:
        """Like `merge_topic`, but skip messages already merged by a run with the same `checkpoint_folder`.

        Offsets are checkpointed after each batch. An interrupted batch is replayed without inserting duplicates.
        """
        before = self.read()
        writer = topic.stream(self.spark, checkpoint_folder, Start.EARLIEST).writeStream
        writer = writer.option(
            "checkpointLocation", f"{checkpoint_folder}/merge"
        ).trigger(availableNow=True)
        supervise(
            [
                writer.foreachBatch(
                    lambda messages, _: self._insert_missing(messages)
                ).start()
            ]
        )
        return self._change_since(before)

    def _insert_missing(self, messages: DataFrame) -> None:
        incoming = stored(
            _with_event_date(
                parse_timed_clicks(messages, CLICK_FIELDS, required=["user_id"])
            ),
            self.spark,
        )
        dates = stored(incoming.groupBy(EVENT_DATE).count())
        existing = self.read().where(build_date_filter(dates))
        # Unlike an anti join, grouping deduplicates clicks map-side, before the shuffle.
        combined = incoming.withColumn("held", F.lit(False)).unionByName(
            existing.withColumn("held", F.lit(True))
        )
        deduped = combined.groupBy(*incoming.columns).agg(F.max("held").alias("held"))

        # These counts only affect partitioning and file layout, never which rows are inserted.
        incoming_counts = _collect_daily_counts(dates)
        existing_counts = _collect_daily_counts(existing.groupBy(EVENT_DATE).count())
        total_rows = incoming_counts.total() + existing_counts.total()
        hot_days = [
            day
            for day, count in (incoming_counts - existing_counts).items()
            if count >= BUSY_SHARE * total_rows
        ]
        num_partitions = max(total_rows // SORT_ROWS, shuffle_partitions(self.spark))
        with session_defaults(self.spark, {INITIAL_PARTITIONS: str(num_partitions)}):
            append_by_date(
                deduped.where(~F.col("held")).drop("held"), self.path, hot_days
            )

    def _change_since(self, before: DataFrame) -> DataFrame:
        previous = before.select(EVENT_DATE, F.lit(True).alias("is_old"))
        snapshots = previous.unionByName(
            self.read().withColumn("is_old", F.lit(False)), allowMissingColumns=True
        )
        rows_before = F.count_if("is_old")
        rows_after = F.count_if(~F.col("is_old"))
        return snapshots.groupBy(EVENT_DATE).agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("inserted"),
            rows_after.alias("rows_after"),
            net_revenue().alias("revenue_after"),
        )


def unify_clicks(sources: Mapping[str, DataFrame], output_folder: str) -> DataFrame:
    """Deduplicate clicks with valid timestamps across `sources` and write them to `<output_folder>/unified_clicks`.

    Sources listed first take priority, and only the eight core fields are required. Returns the kept and dropped
    click counts and the revenue of the kept clicks, per date and source.
    """
    source_names = list(sources)
    path = f"{output_folder}/unified_clicks"
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            filter_timestamped(clicks).withColumn("priority", F.lit(rank))
            for rank, clicks in enumerate(sources.values())
        ),
    )
    non_key_columns = [
        (
            F.col(field.name)
            if field.name in combined.columns
            else F.lit(None).cast(field.dataType).alias(field.name)
        )
        for field in CLICK_SCHEMA
        if field.name not in IDENTITY
    ]
    source = F.get(F.lit(source_names), "priority").alias("source")
    deduped = (
        combined.withColumn(
            "duration_seconds", F.col("duration_seconds").cast("bigint")
        )
        .groupBy(*IDENTITY)
        .agg(F.min(F.struct("priority", *non_key_columns)).alias("winner"))
        .select(*IDENTITY, "winner.*")
        .select(*CLICK_FIELDS, source)
    )
    deduped.write.mode("overwrite").parquet(path)

    written = filter_timestamped(
        deduped.sparkSession.read.schema(deduped.schema).parquet(path)
    )
    audit_rows = written.select(
        EVENT_TIME, "source", "conversion_value", F.lit(True).alias("is_kept")
    ).union(combined.select(EVENT_TIME, source, F.lit(None), F.lit(False)))
    return audit_rows.groupBy(utc_date().alias(EVENT_DATE), "source").agg(
        F.count_if("is_kept").alias("kept"),
        (F.count_if(~F.col("is_kept")) - F.count_if("is_kept")).alias("dropped"),
        net_revenue().alias("revenue"),
    )


def _with_event_date(clicks: DataFrame) -> DataFrame:
    return clicks.select(*CLICK_FIELDS, utc_date().alias(EVENT_DATE))


def _collect_daily_counts(dates: DataFrame) -> Counter[int]:
    """Collect `count` per `event_date`, keyed by epoch day since faulty clocks can exceed Python's date range."""
    return Counter(dict(dates.select(F.unix_date(EVENT_DATE), "count").collect()))
