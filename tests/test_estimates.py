"""Compare estimates with exact results, at a cardinality high enough that the sketches must approximate."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from clickweir.plans import estimates
from clickweir.plans.live_jobs import stream_unique_visitors
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    INVALID_TIMESTAMPS,
    make_edge_case_clicks,
    click,
    make_message,
    write_data_folder,
)


@pytest.fixture(scope="module")
def clicks() -> list[dict]:
    rng = random.Random(0)
    random_clicks = [
        click(
            rng.randrange(4) * 86400,
            f"/item/{int(rng.paretovariate(1))}",
            user_id=f"user-{rng.randrange(60_000)}",
            session_id=f"s{rng.randrange(900)}",
            referrer=f"{int(rng.paretovariate(1.2))}.example",
            ip_address=f"address-{int(rng.paretovariate(0.1))}",
            duration_seconds=rng.randrange(10**6),
        )
        for _ in range(80_000)
    ]
    return random_clicks + make_edge_case_clicks()


@pytest.fixture(scope="module")
def data(clicks, tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("crowd"),
        clicks,
        [make_message(*pair) for pair in enumerate(clicks)],
    )


def parse_click_timestamps(clicks: list[dict]) -> list[tuple[datetime, dict]]:
    return [
        (datetime.fromisoformat(c["timestamp"]), c)
        for c in clicks
        if c["timestamp"] not in INVALID_TIMESTAMPS
    ]


def approx_distinct_count(values) -> float:
    return pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def test_page_visitors_per_week_and_overall(spark, clicks, data):
    users = defaultdict(list)
    for event_time, row in parse_click_timestamps(clicks):
        if None not in (row["user_id"], row["page_url"]):
            for week in (None, event_time.date() - timedelta(event_time.weekday())):
                users[row["page_url"], week].append(row["user_id"])
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_page_visitors(spark, data))
    }
    assert actual == {
        key: (len(user_ids), approx_distinct_count(user_ids))
        for key, user_ids in users.items()
    }


def test_percentiles_are_observed_durations_within_rank_error(spark, clicks, data):
    durations: dict[tuple[date, str], list[int]] = defaultdict(list)
    for event_time, row in parse_click_timestamps(clicks):
        if row["duration_seconds"] is not None:
            durations[event_time.date(), row["device_type"]].append(
                row["duration_seconds"]
            )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_duration_percentiles(spark, data))
    }
    assert actual.keys() == durations.keys()
    for key, (count, *percentiles) in actual.items():
        values = sorted(durations[key])
        tolerance = count / 1000 + 1
        assert count == len(values) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= quantile * count
                <= bisect_right(values, value) + tolerance
            )


def test_heavy_hitters_have_full_recall_and_bounded_count_error(spark, clicks, data):
    actual = collect_rows(estimates.approx_heavy_hitters(spark, data))
    for field in ("page_url", "user_id", "ip_address"):
        counts = Counter(row[field] for row in clicks if row[field] is not None)
        total = counts.total()
        reported = {item: stats for name, item, *stats in actual if name == field}
        assert {
            item for item, count in counts.items() if count >= 0.005 * total
        } <= reported.keys()
        for item, stats in reported.items():
            assert counts[item] >= 0.004 * total
            assert stats == [pytest.approx(counts[item], abs=0.001 * total), total]


def test_audience_overlap_for_all_top_referrer_pairs(spark, clicks, data):
    users = defaultdict(list)
    for row in clicks:
        if None not in (row["user_id"], row["referrer"]):
            users[row["referrer"]].append(row["user_id"])
    total = sum(map(len, users.values()))
    audiences = {
        source: set(users[source])
        for source in sorted(users)
        if 200 * len(users[source]) >= total
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_audience_overlap(spark, data))
    }
    assert actual.keys() == set(combinations(audiences, 2))
    for (a, b), (union_size, intersection_size) in actual.items():
        assert (
            union_size == approx_distinct_count(audiences[a] | audiences[b])
            and 0 <= intersection_size <= union_size
        )
        assert intersection_size == pytest.approx(
            len(audiences[a] & audiences[b]),
            abs=max(2, 0.05 * len(audiences[a] | audiences[b])),
        )


def test_streaming_unique_visitors(spark, clicks, data):
    windows = defaultdict(list)
    window_duration = timedelta(minutes=5)
    for event_time, row in parse_click_timestamps(clicks):
        windows[event_time - (event_time - datetime.min) % window_duration].append(row)
    actual = {
        row[0]: row[1:] for row in collect_rows(stream_unique_visitors(spark, data))
    }
    assert actual.keys() == windows.keys()
    for start, rows in windows.items():
        users, sessions = (
            approx_distinct_count(row[field] for row in rows)
            for field in ("user_id", "session_id")
        )
        assert actual[start] == (start + window_duration, len(rows), users, sessions)


def test_streaming_estimates_ignore_order_and_duplicates(spark, clicks, data, tmp_path):
    reordered_data = write_data_folder(
        tmp_path,
        messages=[
            make_message(*pair) for pair in enumerate(clicks[::-7] + clicks[::-1])
        ],
    )
    assert_same_rows(
        *(
            stream_unique_visitors(spark, folder).drop("clicks")
            for folder in (data, reordered_data)
        )
    )
