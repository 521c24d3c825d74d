"""Compare every plan that has exact reference SQL against DuckDB."""

import re

import pytest

from clickweir.plans.catalog import PLANS, get_reference_sql
from tests.compare import assert_matches_sql, collect_rows, sql_rows
from tests.samples import click, make_message, write_data_folder

PLANS_WITH_SQL = [name for name in PLANS if get_reference_sql(name)]
PLANS_WITHOUT_SQL = [name for name in PLANS if not get_reference_sql(name)]
SORT_COLUMNS = {
    "conversion_by_referrer": "conversion_rate",
    "conversion_by_device": "total_revenue",
    "entry_pages": "count",
    "exit_pages": "count",
    "hourly_traffic": "hour",
    "daily_traffic": "day_of_week",
    "stream_page_views_1m": "count",
    "stream_bounce_rate_5m": "bounce_rate",
}


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_shop_traffic(spark, shop_data, capsys, name):
    result_df = PLANS[name](spark, shop_data)
    assert_matches_sql(result_df, shop_data, get_reference_sql(name))
    result_df.explain()
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "name", [name for name in PLANS_WITH_SQL if not name.startswith("stream_")]
)
def test_matches_sql_on_ties_nulls_duplicates_and_hot_keys(spark, awkward_data, name):
    """Streaming jobs are tested on the same rows, split into several batches, in `test_live_results`."""
    assert sql_rows(awkward_data, get_reference_sql(name))
    assert_matches_sql(
        PLANS[name](spark, awkward_data), awkward_data, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_matches_sql(
        PLANS[name](spark, empty_data), empty_data, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_estimates_and_models_accept_empty_tables(spark, empty_data, name):
    assert len(PLANS[name](spark, empty_data).collect()) == (
        168 if name == "forecast_hourly_traffic" else 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "merge_topic_into_clicks",
        "reconcile_topic_with_clicks",
        "stream_abandoned_baskets",
    ],
)
def test_date_pruning_handles_boundary_dates(spark, tmp_path, name):
    times = [
        "0001-01-01T00:00:00",
        "1582-10-10T12:00:00",
        "1969-12-31T23:59:59.5",
        "9999-12-31T23:59:59.999999",
    ]
    clicks = [
        click(page_url="/basket", timestamp=time, conversion_value=1.0)
        for time in times
    ]
    data_dir = write_data_folder(
        tmp_path, clicks, [make_message(*pair) for pair in enumerate(clicks)]
    )
    assert PLANS[name](spark, data_dir).count() == len(times)


@pytest.mark.parametrize(("name", "column"), SORT_COLUMNS.items())
def test_report_sort_order_matches_sql(spark, awkward_data, name, column):
    result_df = PLANS[name](spark, awkward_data)
    index = result_df.columns.index(column)
    expected = [row[index] for row in sql_rows(awkward_data, get_reference_sql(name))]
    assert [row[index] for row in collect_rows(result_df)] == pytest.approx(expected)
