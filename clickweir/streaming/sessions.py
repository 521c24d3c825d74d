"""Streaming tables with one row per session or visit. Late-arriving clicks update the corresponding row."""

from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.analytics.journeys import JOURNEY_ORDER
from clickweir.analytics.sessions import (
    VISIT_GAP_MINUTES,
    merge_partial_visits,
    visit_aggs,
    visit_parts,
)
from clickweir.functions.times import EVENT_TIME
from clickweir.models import first_click
from clickweir.streaming.consumer import Consumer
from clickweir.streaming.supervision import LiveOutput, start_all


def start_session_table(consumer: Consumer) -> LiveOutput:
    """Maintain each session's entry page, exit page, click count and duration."""
    clicks = consumer.clicks(["duration_seconds"], required=["session_id", "page_url"])
    entry_click = F.min(F.struct(*JOURNEY_ORDER))
    exit_click = F.max(F.struct(*JOURNEY_ORDER))
    sessions = clicks.groupBy("session_id").agg(
        entry_click["page_url"].alias("entry_page"),
        exit_click["page_url"].alias("exit_page"),
        entry_click[EVENT_TIME].alias("first_time"),
        exit_click[EVENT_TIME].alias("last_time"),
        F.count("*").alias("page_count"),
        F.sum("duration_seconds").alias("total_duration"),
    )
    return consumer.maintain("sessions", sessions, ["session_id"])


def start_user_visits(
    consumer: Consumer, gap_minutes: int = VISIT_GAP_MINUTES
) -> LiveOutput:
    """Maintain each user's visits, including open ones. A visit ends after more than `gap_minutes` of inactivity.

    The table stores one partial visit per user and period, so each click updates only one row. Readers merge
    them with `stored_visits`, which lets a late click combine two visits into one.
    """
    parts = visit_parts(
        consumer.clicks(["conversion_value"], required=["user_id"]), gap_minutes
    )
    parts = parts.withColumn("gap_minutes", F.lit(gap_minutes))
    return consumer.maintain(
        "visit_parts", parts, ["user_id", "period"], view=stored_visits
    )


def stored_visits(parts: DataFrame) -> DataFrame:
    """Merge the partial visits written by `start_user_visits` into full visits."""
    return merge_partial_visits(parts, F.col("gap_minutes")).drop("visit_number")


def start_closed_visits(
    consumer: Consumer, gap_minutes: int = VISIT_GAP_MINUTES
) -> list[LiveOutput]:
    """Append each visit once the watermark closes it, then evict it so that the job can run indefinitely.

    Out-of-tolerance clicks with a user ID go to the second output.
    """
    consumer = consumer.bounded()
    clicks = consumer.clicks(["conversion_value"], required=["user_id"])
    visits = clicks.groupBy(
        "user_id", F.session_window(EVENT_TIME, f"{gap_minutes} minutes")
    ).agg(*visit_aggs())
    return start_all(
        [
            partial(consumer.append, "closed_visits", visits.drop("session_window")),
            partial(
                consumer.set_aside_untimely,
                "clicks_outside_visits",
                required=["user_id"],
            ),
        ]
    )


def start_conversion_scores(consumer: Consumer, model_path: str) -> LiveOutput:
    """Score each session on its earliest click so far, using a saved model from `first_click.train`."""
    sessions = first_click.extract_landing_features(
        consumer.clicks(first_click.LANDING_FIELDS, required=["session_id"])
    )
    scores = first_click.score(sessions, LogisticRegressionModel.load(model_path))
    return consumer.maintain(
        "conversion_scores", scores.drop(*first_click.FEATURES), ["session_id"]
    )
