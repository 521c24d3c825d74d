"""Attribution of conversions and revenue to traffic sources."""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.measures import is_conversion, sum_where
from clickweir.functions.times import (
    EVENT_TIME,
    HOUR,
    period_start,
    seconds_between,
    shift_time,
    filter_timestamped,
)
from clickweir.operators.absorption import removal_losses
from clickweir.operators.ordering import OrderedGroups, Reach, Running, Shift
from clickweir.operators.ranking import median_per_key, with_row_number
from clickweir.operators.skew import find_hot_keys
from clickweir.storage import checkpoint_eagerly, stored

CREDIT_RULES = ("first_touch", "last_touch", "linear_touch")


class TimelineEventType(IntEnum):
    """Event types on a user's timeline. Values break timestamp ties so that both lookback bounds are inclusive."""

    LOOKBACK_OPENS = 0
    TOUCH = 1
    LOOKBACK_CLOSES = 2


def referrer_attribution(clicks: DataFrame, lookback_hours: int = 168) -> DataFrame:
    """Attribute revenue to referrers using first-touch, last-touch and linear models.

    A conversion's touches are the user's clicks with a referrer in the `lookback_hours` up to and including
    the conversion. Conversions with no touches are attributed to a null referrer.

    Joining conversions to touches would be quadratic for highly active users. Instead, time is bucketed into
    periods of the lookback length, so each lookback window spans a suffix of one period and a prefix of the
    next. Both parts are computed with running aggregates within each period.
    """
    lookback = lookback_hours * HOUR
    hot_keys = find_hot_keys(clicks, "user_id")
    touches = filter_timestamped(clicks, "user_id", "referrer").select(
        "user_id",
        F.col(EVENT_TIME).alias("time"),
        F.lit(TimelineEventType.TOUCH.value).alias("mark"),
        "referrer",
    )

    def build_timelines(conversions: DataFrame) -> OrderedGroups:
        window_bounds = F.array(
            _timeline_event(
                shift_time(EVENT_TIME, -lookback), TimelineEventType.LOOKBACK_OPENS
            ),
            _timeline_event(F.col(EVENT_TIME), TimelineEventType.LOOKBACK_CLOSES),
        )
        events = touches.unionByName(
            conversions.select("*", F.inline(window_bounds)), allowMissingColumns=True
        )
        bucketed_events = events.withColumn("period", period_start(lookback, "time"))
        return OrderedGroups.of(
            bucketed_events, ["user_id", "period"], ["time", "mark"], hot_keys
        )

    sales = (
        filter_timestamped(clicks.where(F.col("conversion_value") > 0), "user_id")
        .groupBy("user_id", EVENT_TIME)
        .agg(F.sum("conversion_value").alias("value"))
    )
    conversions = checkpoint_eagerly(
        _summarize_lookback_windows(build_timelines(sales))
    )
    linear_shares = conversions.where("touches > 0").select(
        "user_id", EVENT_TIME, (F.col("value") / F.col("touches")).alias("share")
    )
    credits = (
        _compute_touch_credits(build_timelines(linear_shares))
        .withColumn("rule", F.lit("linear_touch"))
        .union(
            conversions.where("touches = 0").select(
                "first_referrer", "value", F.lit("linear_touch")
            )
        )
        .union(conversions.select("first_referrer", "value", F.lit("first_touch")))
        .union(conversions.select("last_referrer", "value", F.lit("last_touch")))
    )
    return credits.groupBy("referrer").agg(
        *(
            sum_where(F.col("rule") == rule, "credit").alias(rule)
            for rule in CREDIT_RULES
        )
    )


def _timeline_event(time: Column, event_type: TimelineEventType) -> Column:
    return F.struct(time.alias("time"), F.lit(event_type.value).alias("mark"))


def _is_event_type(event_type: TimelineEventType) -> Column:
    return F.col("mark") == event_type.value


def _summarize_lookback_windows(timelines: OrderedGroups) -> DataFrame:
    """Return each conversion with the number of `touches` and the first and last referrer in its lookback window."""
    metrics = {
        "touches": (F.sum, _is_event_type(TimelineEventType.TOUCH).cast("int")),
        "first": (
            F.min,
            F.when(
                _is_event_type(TimelineEventType.TOUCH),
                F.struct(F.unix_micros("time"), "referrer"),
            ),
        ),
        "last": (
            F.min,
            F.when(
                _is_event_type(TimelineEventType.TOUCH),
                F.struct(-F.unix_micros("time"), "referrer"),
            ),
        ),
    }
    running_aggs, final_aggs = {}, {}
    for name, (agg_func, value) in metrics.items():
        running_aggs[f"{name}_ahead"] = Running(agg_func, value, Reach.ONWARDS)
        running_aggs[f"{name}_behind"] = Running(agg_func, value, Reach.UP_TO)
        partial_agg = F.when(
            _is_event_type(TimelineEventType.LOOKBACK_OPENS), F.col(f"{name}_ahead")
        ).otherwise(F.col(f"{name}_behind"))
        final_aggs[name] = agg_func(partial_agg)
    boundary_events = (
        timelines.running(**running_aggs)
        .to_frame()
        .where(~_is_event_type(TimelineEventType.TOUCH))
    )
    return boundary_events.groupBy("user_id", EVENT_TIME).agg(
        F.max("value").alias("value"),
        final_aggs["touches"].alias("touches"),
        final_aggs["first"]["referrer"].alias("first_referrer"),
        final_aggs["last"]["referrer"].alias("last_referrer"),
    )


def _compute_touch_credits(timelines: OrderedGroups) -> DataFrame:
    """Return each touch inside at least one lookback window, with the sum of those windows' shares as `credit`."""
    cumulative_shares = timelines.running(
        opened=Running(
            F.sum,
            F.when(_is_event_type(TimelineEventType.LOOKBACK_OPENS), F.col("share")),
            Reach.UP_TO,
        ),
        closing=Running(
            F.sum,
            F.when(_is_event_type(TimelineEventType.LOOKBACK_CLOSES), F.col("share")),
            Reach.ONWARDS,
        ),
    ).to_frame()
    credit = F.coalesce(F.col("opened") + F.col("closing"), "opened", "closing")
    return cumulative_shares.where(
        _is_event_type(TimelineEventType.TOUCH) & credit.isNotNull()
    ).select("referrer", credit.alias("credit"))


def time_to_conversion(clicks: DataFrame) -> DataFrame:
    """Summarize the time from each user's first click to their first conversion, by first referrer."""
    first_click = F.min(F.struct(EVENT_TIME, "referrer"))
    first_conversion_time = F.min(F.when(is_conversion(), F.col(EVENT_TIME)))
    conversion_lags = checkpoint_eagerly(
        filter_timestamped(clicks, "user_id")
        .groupBy("user_id")
        .agg(
            first_click["referrer"].alias("first_referrer"),
            seconds_between(first_click[EVENT_TIME], first_conversion_time).alias(
                "wait"
            ),
        )
        .drop("user_id")
    )
    referrer_stats = conversion_lags.groupBy("first_referrer").agg(
        F.count("*").alias("users"),
        F.count("wait").alias("converted_users"),
        F.avg("wait").alias("avg_seconds"),
    )
    median_lags = median_per_key(
        conversion_lags.withColumnRenamed("first_referrer", "source"),
        "source",
        "wait",
        "median_seconds",
    )
    return referrer_stats.join(
        median_lags, F.col("first_referrer").eqNullSafe(F.col("source")), "left"
    ).drop("source")


def markov_attribution(clicks: DataFrame) -> DataFrame:
    """Estimate the share of conversions that would be lost if each referrer were removed.

    A user's journey is their sequence of referrers up to their first conversion. Journeys are modeled as a
    Markov chain with the observed transition frequencies, and a referrer's `removal_effect` is the share of
    the conversion probability contributed by paths that pass through it.
    """
    is_last_step = F.col("next_referrer").isNull()
    transitions = checkpoint_eagerly(_get_journey_transitions(clicks))
    referrer_stats = transitions.groupBy("referrer").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_if("is_first").alias("starts"),
        F.count_if(is_last_step & F.col("converted")).alias("successes"),
        F.count_if("leaves").alias("departures"),
    )
    states = stored(with_row_number(referrer_stats, ["departures", "referrer"], "node"))
    edges = (
        transitions.where(F.col("leaves") & ~is_last_step)
        .groupBy("referrer", "next_referrer")
        .count()
        .join(
            states.select("referrer", F.col("node").alias("src"), "departures"),
            "referrer",
        )
        .join(
            states.select("referrer", "node").toDF("next_referrer", "dst"),
            "next_referrer",
        )
        .withColumn("chance", F.col("count") / F.col("departures"))
    )
    base_probability = F.col("base_probability")
    lost_probability = F.least("lost", "base_probability")
    return states.join(removal_losses(states, edges), "node").select(
        "referrer",
        "users",
        base_probability,
        (base_probability - lost_probability).alias("probability_without"),
        F.coalesce(F.try_divide(lost_probability, base_probability), F.lit(0.0)).alias(
            "removal_effect"
        ),
    )


def _get_journey_transitions(clicks: DataFrame) -> DataFrame:
    """Return the clicks at which a journey starts, changes referrer or ends."""
    order_cols = [EVENT_TIME, "referrer"]
    touches = filter_timestamped(clicks, "user_id", "referrer").select(
        "user_id", *order_cols, is_conversion().alias("converts")
    )
    journeys = OrderedGroups.of(
        touches, ["user_id"], order_cols, find_hot_keys(clicks, "user_id")
    )
    first_conversion_time = Running(
        F.min, F.when(F.col("converts"), F.col(EVENT_TIME)), Reach.WHOLE
    )
    steps = (
        journeys.running(goal=first_conversion_time)
        .where(F.col("goal").isNull() | (F.col(EVENT_TIME) <= F.col("goal")))
        .shifted(
            last_referrer=Shift("referrer", -1), next_referrer=Shift("referrer", 1)
        )
    )
    return steps.select(
        "user_id",
        "referrer",
        "next_referrer",
        F.col("last_referrer").isNull().alias("is_first"),
        (~F.col("referrer").eqNullSafe(F.col("next_referrer"))).alias("leaves"),
        F.col("goal").isNotNull().alias("converted"),
    ).where("is_first or leaves")
