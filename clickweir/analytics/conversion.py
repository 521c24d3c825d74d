"""Conversion, revenue and funnel metrics. In this module, a visit is a click, not a session."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.columns import all_not_null
from clickweir.functions.measures import count_conversions, percent
from clickweir.functions.pages import (
    BASKET_PAGE,
    ORDER_DONE_PAGE,
    PAYMENT_PAGE,
    is_item_page,
)
from clickweir.functions.times import EVENT_TIME, filter_timestamped
from clickweir.operators.ordering import OrderedGroups, Reach, Running
from clickweir.operators.ranking import top_per_group
from clickweir.operators.skew import find_hot_keys

CUBE_DIMENSIONS = ("referrer", "device_type", "country")
FUNNEL_STEPS = 4


def conversion_by_referrer(clicks: DataFrame) -> DataFrame:
    """Return visits, revenue and conversion rate per referrer, sorted by conversion rate descending."""
    return (
        clicks.groupBy("referrer")
        .agg(*_visit_and_revenue_aggs(), count_conversions().alias("conversions"))
        .withColumn("conversion_rate", percent("conversions", "total_visits"))
        .orderBy(F.desc("conversion_rate"), "referrer")
    )


def conversion_by_device(clicks: DataFrame) -> DataFrame:
    """Return visits and revenue per device type, sorted by revenue descending."""
    totals = clicks.groupBy("device_type").agg(*_visit_and_revenue_aggs())
    return totals.orderBy(F.desc("total_revenue"), "device_type")


def conversion_cube(clicks: DataFrame) -> DataFrame:
    """Compute conversion metrics for every combination of referrer, device and country, with all subtotals.

    `level` is the grouping ID, which distinguishes subtotals from nulls in the data: it adds 4, 2 and 1 when
    the respective dimension is rolled up. Clicks are pre-aggregated per user because the cube expands each
    input row into eight.
    """
    user_totals = clicks.groupBy(*CUBE_DIMENSIONS, "user_id").agg(
        F.count("*").alias("visits"),
        count_conversions().alias("conversions"),
        F.sum("conversion_value").alias("revenue"),
    )
    metrics = {
        "total_visits": F.sum("visits"),
        "users": F.count_distinct("user_id"),
        "conversions": F.sum("conversions"),
        "conversion_rate": percent(F.sum("conversions"), F.sum("visits")),
        "total_revenue": F.sum("revenue"),
    }
    cube = user_totals.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("level"),
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return cube.select("level", *CUBE_DIMENSIONS, *metrics)


def top_cities_by_revenue(clicks: DataFrame, count: int = 3) -> DataFrame:
    """Return the top `count` cities by revenue in each country, with their share of the country's revenue."""
    sales = clicks.where(
        (F.col("conversion_value") > 0) & all_not_null(["country", "city"])
    )
    totals = sales.groupingSets(
        [["country", "city"], ["country"]], "country", "city"
    ).agg(F.count("*").alias("conversions"), F.sum("conversion_value").alias("revenue"))
    # Sort the country subtotal (null city) first so it stays in the top-N result, which avoids a join.
    order_cols = [F.col("city").isNotNull(), F.round("revenue", 2).desc(), "city"]
    top_rows = top_per_group(totals, ["country"], order_cols, count + 1)
    country_revenue = F.first("revenue").over(
        Window.partitionBy("country").orderBy("rank")
    )
    return top_rows.select(
        "country",
        (F.col("rank") - 1).alias("rank"),
        "city",
        "conversions",
        "revenue",
        (F.col("revenue") / country_revenue).alias("country_share"),
    ).where(F.col("rank") > 0)


def purchase_funnel(clicks: DataFrame) -> DataFrame:
    """Count the sessions reaching each funnel step: item page (step 1), basket, payment and completed order.

    Steps must have strictly increasing timestamps. Other clicks may occur between them.
    """
    step = (
        F.when(is_item_page(), 1)
        .when(F.col("page_url") == BASKET_PAGE, 2)
        .when(F.col("page_url") == PAYMENT_PAGE, 3)
        .when(F.col("page_url") == ORDER_DONE_PAGE, 4)
    )
    funnel_clicks = clicks.withColumn("step", step).where(F.col("step").isNotNull())
    valid_clicks = filter_timestamped(funnel_clicks, "session_id").select(
        "session_id", EVENT_TIME, "step"
    )
    sessions = OrderedGroups.of(
        valid_clicks, ["session_id"], [EVENT_TIME], find_hot_keys(clicks, "session_id")
    )

    step_counts = F.array(
        *(
            F.count_if(F.col("furthest") >= step_number)
            for step_number in range(1, FUNNEL_STEPS + 1)
        )
    )
    funnel = _get_furthest_funnel_steps(sessions).agg(step_counts.alias("counts"))
    previous_step_count = F.get("counts", F.col("index") - 1)
    return funnel.select(
        "counts", F.posexplode("counts").alias("index", "sessions")
    ).select(
        (F.col("index") + 1).alias("step"),
        "sessions",
        percent("sessions", previous_step_count).alias("step_rate"),
    )


def _get_furthest_funnel_steps(sessions: OrderedGroups) -> DataFrame:
    """Return the furthest funnel step reached in each session.

    Anchoring on the first item view and the last completed order gives the widest possible time range for
    matching the intermediate steps.
    """
    event_time = F.col(EVENT_TIME)
    is_item, is_basket, is_payment, is_order = (
        F.col("step") == step_number for step_number in range(1, FUNNEL_STEPS + 1)
    )
    clicks_with_bounds = sessions.running(
        first_item=Running(F.min, F.when(is_item, event_time), Reach.WHOLE),
        last_order=Running(F.max, F.when(is_order, event_time), Reach.WHOLE),
    ).to_frame()
    first_basket_time = F.min(
        F.when(is_basket & (event_time > F.col("first_item")), event_time)
    )
    furthest_step = (
        F.when(
            F.max(F.when(is_payment & (event_time < F.col("last_order")), event_time))
            > first_basket_time,
            4,
        )
        .when(F.max(F.when(is_payment, event_time)) > first_basket_time, 3)
        .when(first_basket_time.isNotNull(), 2)
        .when(F.max(is_item), 1)
    )
    return clicks_with_bounds.groupBy("session_id").agg(furthest_step.alias("furthest"))


def _visit_and_revenue_aggs() -> list[Column]:
    return [
        F.count("*").alias("total_visits"),
        F.sum("conversion_value").alias("total_revenue"),
        F.avg("conversion_value").alias("avg_conversion"),
    ]
