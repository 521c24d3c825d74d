"""Boundary tests with hand-computed results for clicks at and near each analysis's thresholds."""

import pytest

from clickweir.plans.catalog import PLANS
from tests.compare import assert_same_rows, collect_rows
from tests.samples import timestamp_at, click, make_message, write_data_folder

HOUR, DAY, TICK = 3600, 86400, 0.000001


@pytest.fixture
def result(spark, tmp_path):
    return lambda plan_name, **tables: collect_rows(
        PLANS[plan_name](spark, write_data_folder(tmp_path, **tables))
    )


def make_session(session_id: str | None, *page_views: tuple) -> list[dict]:
    return [click(seconds, page, session_id=session_id) for seconds, page in page_views]


def test_funnel_step_requires_strictly_later_click(result):
    clicks = [
        *make_session(
            "whole",
            (0, "/pay"),
            (1, "/item/1"),
            (2, "/help"),
            (3, "/basket"),
            (4, "/pay"),
            (5, "/pay/done"),
        ),
        *make_session("tie", (0, "/item/1"), (0, "/basket"), (1, "/pay")),
        *make_session("backwards", (0, "/basket"), (1, "/item/2")),
        *make_session("skips", (0, "/item/1"), (TICK, "/basket"), (2, "/pay/done")),
        *make_session("no item", (0, "/item"), (1, "/basket")),
        *make_session(None, (0, "/item/1")),
    ]
    expected = [(1, 4, None), (2, 2, 50.0), (3, 1, 50.0), (4, 1, 100.0)]
    assert_same_rows(result("purchase_funnel", clicks=clicks), expected)


def test_attribution_uses_inclusive_seven_day_lookback_and_breaks_ties_by_min_referrer(
    result,
):
    clicks = [
        click(-TICK, referrer="too old"),
        click(0, referrer="b"),
        click(0, referrer="a"),
        click(7 * DAY, referrer="y"),
        click(7 * DAY, referrer="z", conversion_value=100.0),
        click(7 * DAY + TICK, referrer="too late"),
        click(0, user_id="bo", referrer=None, conversion_value=7.0),
    ]
    credits = [
        ("a", 100.0, 0.0, 25.0),
        ("b", 0.0, 0.0, 25.0),
        ("y", 0.0, 100.0, 25.0),
        ("z", 0.0, 0.0, 25.0),
    ]
    assert_same_rows(
        result("referrer_attribution", clicks=clicks), [*credits, (None, 7.0, 7.0, 7.0)]
    )


def test_tied_buyers_get_equal_rfm_scores(result):
    purchases = [
        ("a", 1, 10.001),
        ("b", 1, 10.004),
        ("c", 0, 1.0),
        ("c", 2, 2.0),
        ("d", 3, 50.0),
        ("refunded", 9, -5.0),
    ]
    clicks = [
        click(seconds, user_id=user_id, conversion_value=value)
        for user_id, seconds, value in purchases
    ]
    expected = [
        ("a", timestamp_at(1), 1, 10.001, 1, 1, 2),
        ("b", timestamp_at(1), 1, 10.004, 1, 1, 2),
        ("c", timestamp_at(2), 2, 3.0, 3, 4, 1),
        ("d", timestamp_at(3), 1, 50.0, 4, 1, 4),
    ]
    assert_same_rows(result("user_value_scores", clicks=clicks), expected)


def test_bot_detection_flags_twenty_clicks_in_exactly_one_minute(result):
    def make_burst(user_id: str, span_seconds: float) -> list[dict]:
        return [click(0, user_id=user_id)] * 19 + [
            click(span_seconds, user_id=user_id, session_id="s2", ip_address=None)
        ]

    clicks = [
        *make_burst("fast", 60),
        *make_burst("nearly", 60 + TICK),
        click(None, user_id="nearly"),
        click(user_id=None),
    ]
    assert result("automated_visitors", clicks=clicks) == [("fast", 20, 20, 0.5, 2, 1)]


def test_hourly_traffic_is_anomalous_only_beyond_factor_of_three_from_median(result):
    baseline, last_day = [1, 1, 3, 4], [3, 4, 1, 1]
    days = [baseline] * 6 + [[50] * 4, last_day]
    clicks = [
        click(d * DAY + h * HOUR)
        for d, counts in enumerate(days)
        for h, n in enumerate(counts)
        for _ in range(n)
    ]
    rows = sorted(result("traffic_anomalies", clicks=clicks))
    assert len(rows) == 8 * 24 and {row[2:] for row in rows[: 7 * 24]} == {(None, None)}
    expected = [
        (3, 1, "normal"),
        (4, 1, "rush"),
        (1, 3, "normal"),
        (1, 4, "outage"),
        (0, 0, "normal"),
    ]
    assert rows[7 * 24 :][:5] == [
        (timestamp_at(7 * DAY + hour * HOUR), *values)
        for hour, values in enumerate(expected)
    ]


def test_concurrent_sessions_treat_end_time_as_inclusive(result):
    intervals = {
        "long": (0, 2 * HOUR),
        "ends": (10, 20),
        "meets": (20, 30),
        "misses": (30 + TICK, 40),
    }
    intervals["next"] = (HOUR, HOUR)
    clicks = [
        click(seconds, session_id=session_id)
        for session_id, bounds in intervals.items()
        for seconds in bounds
    ]
    expected = [
        (timestamp_at(0), 4, 3, timestamp_at(20)),
        (timestamp_at(HOUR), 1, 2, timestamp_at(HOUR)),
    ]
    assert_same_rows(result("peak_concurrent_sessions", clicks=clicks), expected)


def test_search_outcome_depends_on_next_click_in_session(result):
    clicks = [
        *make_session(
            "a", (0, "/find?q=hat"), (1, "/find?page=2&q=hat#top"), (2, "/item/1")
        ),
        *make_session("a", (3, "/find?q=hat"), (4, "/help")),
        *make_session("b", (0, "/find?q=hat")),
        *make_session("c", (1, "/item/1"), (2, "/find"), (3, "/finder?q=hat")),
    ]
    assert_same_rows(
        result("search_performance", clicks=clicks),
        [("hat", 4, 1, 1, 1, 25.0), ("", 1, 0, 0, 0, 0.0)],
    )


def test_lateness_tolerance_is_inclusive(result):
    messages = [
        make_message(n, click(0), delay)
        for n, delay in enumerate([60, 60 + TICK, -300, -301, DAY + 1])
    ]
    expected = [
        (1, 5, 2, 2, 80.0),
        (5, 5, 1, 1, 40.0),
        *((minutes, 5, 1, 0, 20.0) for minutes in (15, 60, 360, 1440)),
    ]
    assert_same_rows(
        result(
            "lateness_tolerances", messages=[*messages, make_message(9, click(None))]
        ),
        expected,
    )


def test_visit_closes_when_no_on_time_click_can_extend_it(result):
    arrivals = [
        (click(0, conversion_value=2.0), 300),
        (click(900, conversion_value=99.0), 1201),
        (click(1800), 1800),
        (click(1801, user_id="bo"), 1801),
        (click(3600 + TICK), 3601),
        (click(4200, user_id="cy"), 4200),
    ]
    messages = [
        make_message(offset, *arrival) for offset, arrival in enumerate(arrivals)
    ]
    assert result("stream_closed_visits", messages=messages) == [
        ("ann", timestamp_at(0), timestamp_at(1800), 2, 2.0)
    ]
