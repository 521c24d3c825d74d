"""Regression tests for the physical plan properties the library needs in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from clickweir.analytics.windows import PAGE_VIEWS, all_window_metrics
from clickweir.functions.times import CLICK_TIMESTAMP_PATTERN
from clickweir.plans.catalog import PLANS
from clickweir.sources.messages import parse_timed_clicks
from clickweir.sources.tables import click_events, recorded_topic


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("conversion_by_referrer", {"referrer", "conversion_value"}, 2),
        ("conversion_by_device", {"device_type", "conversion_value"}, 2),
        ("hourly_traffic", {"timestamp", "duration_seconds"}, 2),
        (
            "page_sequences",
            {"timestamp", "session_id", "page_url", "duration_seconds"},
            1,
        ),
        ("entry_pages", {"timestamp", "session_id", "page_url"}, 3),
        ("top_entry_exit_pages", {"timestamp", "session_id", "page_url"}, 3),
        ("sessionize_by_inactivity", {"timestamp", "user_id", "conversion_value"}, 2),
        ("approx_heavy_hitters", {"page_url", "user_id", "ip_address"}, 1),
        ("rejected_messages", {"msg_partition", "msg_offset", "msg_value"}, 0),
    ],
)
def test_single_column_pruned_scan_and_no_extra_shuffles(
    spark, shop_data, plan_of, name, columns, shuffles
):
    plan = plan_of(PLANS[name](spark, shop_data))
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_filters_are_pushed_down_and_top_n_is_limited_before_shuffle(
    spark, shop_data, plan_of
):
    plan = plan_of(PLANS["top_cities_by_revenue"](spark, shop_data))
    assert re.search(r"PushedFilters: .*GreaterThan\(conversion_value,0.0\)", plan)
    assert count_plan_nodes(plan, "WindowGroupLimit") == 2


def test_filters_do_not_duplicate_json_or_timestamp_parsing(spark, shop_data, plan_of):
    clicks_df = parse_timed_clicks(
        recorded_topic(shop_data).read(spark), ["page_url"], required=["user_id"]
    )
    plan = plan_of(PAGE_VIEWS.compute(clicks_df.where(F.col("page_url") != "/")))
    fallback_parse_count = len(re.findall(r"from_json\(.*?:\[, CASE WHEN", plan))
    assert (
        plan.count("from_json"),
        fallback_parse_count,
        plan.count(CLICK_TIMESTAMP_PATTERN),
    ) == (2, 1, 1)


def test_window_metrics_share_one_scan_and_one_shuffle(spark, shop_data, plan_of):
    plan = plan_of(all_window_metrics(click_events(spark, shop_data)))
    assert count_plan_nodes(plan, "Scan") == count_plan_nodes(plan, "Exchange") == 1
