"""Streaming jobs for assisted conversions and basket abandonment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir.functions.measures import is_conversion
from clickweir.functions.pages import BASKET_PAGE, is_item_page
from clickweir.functions.times import (
    EVENT_TIME,
    MINUTE,
    micros_between,
    period_start,
    seconds_between,
    shift_time,
)
from clickweir.operators.ordering import Reach, Running
from clickweir.sinks.versioned import VersionedTable
from clickweir.storage import cached
from clickweir.streaming.consumer import Consumer
from clickweir.streaming.supervision import LiveOutput

BASKET_SCHEMA = "session_id string, basket_time timestamp, conversion_time timestamp"
CLOCK_SCHEMA = "latest_time timestamp"
PERIODS_PER_LOOKBACK = 3
# Events are sorted within time slices, so each period of a skewed session is spread across up to this many tasks.
SLICES_PER_PERIOD = 600


def start_assisted_conversions(
    consumer: Consumer, lookback_minutes: int = 30
) -> LiveOutput:
    """Join each conversion to the item pages its user viewed within the lookback window, and append the pairs.

    Either side may arrive first, with any delay. The join key is user, period and salt (`lane`), so a conversion
    is only compared with views close in time, and a skewed user's views are spread across tasks. Neither the
    lookback nor the consumer's `lanes` can be changed after the job's first run.
    """
    period_micros = lookback_minutes * MINUTE // PERIODS_PER_LOOKBACK
    salt_buckets = consumer.saved_lanes("assisted_conversions")
    clicks = consumer.clicks(["page_url", "conversion_value"], required=["user_id"])
    views = clicks.where(is_item_page()).select(
        *_aliased_click_columns("view"),
        "page_url",
        period_start(period_micros).alias("period"),
        F.pmod(F.hash("msg_partition", "msg_offset"), F.lit(salt_buckets)).alias(
            "lane"
        ),
    )
    conversions = (
        clicks.where(is_conversion())
        .select(
            *_aliased_click_columns("conversion"),
            "conversion_value",
            _explode_lookback_periods(period_micros, PERIODS_PER_LOOKBACK),
        )
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    )
    # A time-range condition in this form lets Spark evict join state, if the consumer has a tolerance.
    deadline = F.col("view_time") + F.expr(f"INTERVAL {lookback_minutes} MINUTES")
    is_within_lookback = (F.col("view_time") < F.col("conversion_time")) & (
        F.col("conversion_time") <= deadline
    )
    pairs = conversions.join(views, ["user_id", "period", "lane"])
    assists = pairs.where(is_within_lookback).select(
        "conversion_partition",
        "conversion_offset",
        "view_partition",
        "view_offset",
        "user_id",
        "page_url",
        "conversion_value",
        seconds_between("view_time", "conversion_time").alias("seconds_before"),
    )
    return consumer.append("assisted_conversions", assists)


def start_abandoned_baskets(
    consumer: Consumer, patience_minutes: int = 30
) -> LiveOutput:
    """Maintain a table of basket views, each with its first conversion within `patience_minutes` and its `status`.

    The status is `converted`, `abandoned` once the latest event time has passed the timeout, or otherwise `open`.
    """
    clicks = consumer.clicks(["page_url", "conversion_value"], required=["session_id"])
    events = clicks.select(
        "session_id",
        EVENT_TIME,
        F.col("page_url").eqNullSafe(BASKET_PAGE).alias("is_basket"),
        is_conversion().alias("converts"),
    )
    tracker = _BasketTracker(consumer, patience_minutes * MINUTE, events.schema)
    return consumer.handle("baskets", events, "append", tracker.update, tracker.read)


class _BasketTracker:
    """Matches baskets to conversions using an event log table, not streaming state, since lateness is unbounded.

    The log is partitioned by period and compacted as it grows, so a batch reads only a few files per affected period.
    Status is derived from the latest event time on read, so no rows are rewritten when a basket times out.
    """

    def __init__(
        self, consumer: Consumer, timeout_micros: int, event_schema: StructType
    ):
        self.patience = timeout_micros
        self.period_number = F.call_function(
            "div", F.unix_micros(period_start(timeout_micros)), F.lit(timeout_micros)
        )
        log_options = {"fold_every": 4, "section": self.period_number}
        self.log = VersionedTable(
            consumer.spark,
            consumer.path("basket_log"),
            event_schema.names,
            event_schema,
            **log_options,
        )
        self.baskets = consumer.table(
            "baskets", ["session_id", "basket_time"], StructType.fromDDL(BASKET_SCHEMA)
        )
        self.clock = consumer.table(
            "basket_clock", [], StructType.fromDDL(CLOCK_SCHEMA)
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            batch_df.where("is_basket or converts").distinct()
        ) as new_events:
            # Duplicate events don't change any basket, so it is safe to replay a batch that is already logged.
            self.baskets.upsert(self._baskets_near(new_events), batch_id)
            self.log.upsert(new_events, batch_id)
            event_times = self.clock.read().union(batch_df.select(EVENT_TIME))
            self.clock.replace(
                event_times.agg(F.max("latest_time").alias("latest_time")), batch_id
            )

    def read(self) -> DataFrame:
        is_expired = (
            shift_time("basket_time", self.patience) < self.clock.read().scalar()
        )
        status = F.when(F.col("conversion_time").isNotNull(), "converted").when(
            is_expired, "abandoned"
        )
        return self.baskets.read().withColumn("status", status.otherwise("open"))

    def _baskets_near(self, new_events: DataFrame) -> DataFrame:
        """Recompute basket matches for every session and period that `new_events` can affect."""
        affected_keys = (
            self._in_periods(new_events).select("session_id", "period").distinct()
        )
        periods_to_read = new_events.select(
            F.explode(F.sequence(self.period_number - 1, self.period_number + 1))
        ).distinct()
        log = self.log.read_sections(
            [period_number for (period_number,) in periods_to_read.collect()]
        )
        events = self._in_periods(log.union(new_events)).join(
            affected_keys, affected_keys.columns, "left_semi"
        )

        conversion_time = F.when(
            micros_between(EVENT_TIME, "upcoming") <= self.patience, F.col("upcoming")
        )
        return (
            self._with_upcoming(events)
            .where(
                F.col("is_basket") & (F.col("period") == period_start(self.patience))
            )
            .groupBy("session_id", F.col(EVENT_TIME).alias("basket_time"))
            .agg(F.min(conversion_time).alias("conversion_time"))
        )

    def _with_upcoming(self, events: DataFrame) -> DataFrame:
        """Add the next conversion time as `upcoming`, from the event's own slice or else the first in a later one."""
        *period_keys, _ = slice_keys = ["session_id", "period", "slice"]
        sliced = events.withColumn(
            "slice", period_start(self.patience // SLICES_PER_PERIOD)
        )
        conversion_time = F.when(F.col("converts"), F.col(EVENT_TIME))
        first_per_slice = sliced.groupBy(*slice_keys).agg(
            F.min(conversion_time).alias("first")
        )
        next_after_slice = first_per_slice.select(
            *slice_keys,
            Running(F.min, "first", Reach.AFTER)
            .over(period_keys, ["slice"])
            .alias("later"),
        )
        next_in_slice = Running(F.min, conversion_time, Reach.ONWARDS).over(
            slice_keys, [EVENT_TIME, "converts"]
        )
        return sliced.join(next_after_slice, slice_keys).withColumn(
            "upcoming", F.coalesce(next_in_slice, "later")
        )

    def _in_periods(self, events: DataFrame) -> DataFrame:
        """Assign each event to its period, and copy conversions to the previous period to match its baskets too."""
        exploded = events.select("*", _explode_lookback_periods(self.patience, 1))
        return exploded.where(
            F.col("converts") | (F.col("period") == period_start(self.patience))
        )


def _aliased_click_columns(prefix: str) -> list[Column]:
    return [
        F.col("user_id"),
        F.col("msg_partition").alias(f"{prefix}_partition"),
        F.col("msg_offset").alias(f"{prefix}_offset"),
        F.col(EVENT_TIME).alias(f"{prefix}_time"),
    ]


def _explode_lookback_periods(period_micros: int, num_periods: int) -> Column:
    """Explode a click into one row for its own `period` and one for each of the previous `num_periods`."""
    period_starts = [
        shift_time(period_start(period_micros), -lag * period_micros)
        for lag in range(num_periods + 1)
    ]
    return F.explode(F.array(*period_starts)).alias("period")
