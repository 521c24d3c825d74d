"""Metrics over tumbling event-time windows. Each returns the same rows for batch and streaming input."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.measures import count_bounces, percent
from clickweir.functions.times import (
    EVENT_TIME,
    MINUTE,
    period_start,
    shift_time,
    filter_timestamped,
)

WINDOW_COLUMNS = ("window_start", "window_end")

# SQL types of the measures a metric can report in addition to its click count.
MEASURE_TYPES = {
    "avg_duration": "double",
    "total_conversion": "double",
    "bounces": "bigint",
    "bounce_rate": "double",
}


def get_measure_expr(name: str) -> Column:
    return {
        "avg_duration": F.avg("duration_seconds"),
        "total_conversion": F.sum("conversion_value"),
        "bounces": count_bounces(),
        "bounce_rate": percent(count_bounces(), F.count("*")),
    }[name]


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the `window` struct with leading `window_start` and `window_end` columns."""
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return df.select(*bounds, "*").drop("window")


@dataclass(frozen=True)
class WindowMetric:
    """A click count per window and `item`, output in the `count_name` column.

    `figures` maps each additional measure to its input click field. `ranked_by` is the column to sort by
    for display, in descending order, and `refresh_seconds` is the streaming job's trigger interval.
    """

    name: str
    item: str
    minutes: int
    count_name: str
    refresh_seconds: int
    figures: Mapping[str, str] = field(default_factory=dict)
    ranked_by: str | None = None

    @property
    def fields(self) -> list[str]:
        return [self.item, *self.figures.values()]

    @property
    def key(self) -> list[str]:
        return ["window_start", self.item]

    @property
    def order(self) -> list[Column | str]:
        return [F.desc(self.ranked_by), *self.key] if self.ranked_by else self.key

    def compute(self, clicks: DataFrame) -> DataFrame:
        """Compute the metric over timestamped clicks. Windows are epoch-aligned and end-exclusive."""
        windows = filter_timestamped(clicks).groupBy(
            F.window(EVENT_TIME, f"{self.minutes} minutes"), self.item
        )
        measures = [get_measure_expr(name).alias(name) for name in self.figures]
        return flatten_window(
            windows.agg(F.count("*").alias(self.count_name), *measures)
        )

    def ranked(self, result: DataFrame) -> DataFrame:
        return result.orderBy(*self.order) if self.ranked_by else result

    def in_common_layout(self, result: DataFrame, *extra_columns: str) -> DataFrame:
        """Project a `compute` result to the `all_window_metrics` schema, with `extra_columns` after `metric`."""
        measures = [
            (
                F.col(name)
                if name in self.figures
                else F.lit(None).cast(data_type).alias(name)
            )
            for name, data_type in MEASURE_TYPES.items()
        ]
        return result.select(
            F.lit(self.name).alias("metric"),
            *extra_columns,
            *WINDOW_COLUMNS,
            F.col(self.item).alias("item"),
            F.col(self.count_name).alias("clicks"),
            *measures,
        )


PAGE_VIEWS = WindowMetric(
    name="page_views",
    item="page_url",
    minutes=1,
    count_name="count",
    refresh_seconds=30,
    ranked_by="count",
)
DEVICE_STATS = WindowMetric(
    name="device_stats",
    item="device_type",
    minutes=2,
    count_name="total_clicks",
    refresh_seconds=60,
    figures={
        "avg_duration": "duration_seconds",
        "total_conversion": "conversion_value",
    },
)
BOUNCE_RATE = WindowMetric(
    name="bounce_rate",
    item="referrer",
    minutes=5,
    count_name="total_visits",
    refresh_seconds=120,
    figures={"bounces": "is_bounce", "bounce_rate": "is_bounce"},
    ranked_by="bounce_rate",
)
LIVE_METRICS = (PAGE_VIEWS, DEVICE_STATS, BOUNCE_RATE)


def all_window_metrics(clicks: DataFrame) -> DataFrame:
    """Compute the three streaming metrics as one DataFrame, using a single scan and a single shuffle."""
    group_keys = []
    for metric in LIVE_METRICS:
        start = period_start(metric.minutes * MINUTE)
        group_keys.append(
            F.struct(
                F.lit(metric.name).alias("metric"),
                start.alias("window_start"),
                shift_time(start, metric.minutes * MINUTE).alias("window_end"),
                F.col(metric.item).alias("item"),
            )
        )

    def build_measure_column(name: str) -> Column:
        metric_names = [
            metric.name for metric in LIVE_METRICS if name in metric.figures
        ]
        return F.when(F.col("metric").isin(metric_names), get_measure_expr(name)).alias(
            name
        )

    return (
        filter_timestamped(clicks)
        .select("*", F.inline(F.array(*group_keys)))
        .groupBy("metric", *WINDOW_COLUMNS, "item")
        .agg(F.count("*").alias("clicks"), *map(build_measure_column, MEASURE_TYPES))
    )
