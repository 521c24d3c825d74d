"""Tests for model accuracy on a holdout week, data leakage and edge-case input."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pytest

from clickweir.models import first_click, next_page
from clickweir.models.convergence import ConvergenceWarning
from clickweir.models.forecast import forecast_hourly_traffic
from clickweir.models.outliers import unusual_sessions
from clickweir.models.recommendations import recommend_item_pages
from clickweir.models.segments import segment_visitors
from clickweir.plans import predictions
from clickweir.plans.live_jobs import SCORING_START, stream_score_conversion
from clickweir.plans.predictions import HOLDOUT_START
from clickweir.plans.sql import CLICKS, STEPS, TOPIC, USER_CLICKS
from tests.compare import assert_same_rows, collect_rows, sql_rows
from tests.samples import START, make_edge_case_clicks, click, make_dataframe

SECONDS_PER_DAY = 86400
CUTOFF = START.date() + timedelta(days=21)


def area_under_roc(scored: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        np.array([score for score, label in scored if label == target])
        for target in (True, False)
    )
    return float(np.mean(np.sign(np.subtract.outer(positives, negatives))) + 1) / 2


def is_on_or_after_cutoff(row: dict) -> bool:
    return (row["timestamp"] or "") >= CUTOFF.isoformat()


@pytest.mark.parametrize(
    ("plan", "outcome", "least_area"),
    [
        (predictions.predict_conversion, "conversion_value > 0", 0.58),
        (predictions.predict_bounce, "is_bounce AND t = started", 0.68),
    ],
)
def test_first_click_models_meet_min_auc_and_are_calibrated(
    spark, large_shop_data, plan, outcome, least_area
):
    scored = collect_rows(plan(spark, large_shop_data))
    labels_sql = f"""
        WITH {CLICKS} SELECT session_id, count(*) FILTER ({outcome}) > 0
        FROM (SELECT *, min(t) OVER (PARTITION BY session_id) AS started FROM clicks WHERE t NOTNULL)
        WHERE session_id NOTNULL AND started >= '{HOLDOUT_START}' GROUP BY 1"""
    assert_same_rows(
        [(session, label) for session, _, label in scored],
        sql_rows(large_shop_data, labels_sql),
    )
    assert area_under_roc([row[1:] for row in scored]) >= least_area
    assert np.mean([score - label for _, score, label in scored]) == pytest.approx(
        0, abs=0.08
    )


def test_streaming_scores_meet_min_auc(spark, large_shop_data):
    labels_sql = f"""
        WITH {TOPIC} SELECT session_id, min(t), count(*) FILTER (conversion_value > 0) > 0 FROM topic
        WHERE t NOTNULL AND session_id NOTNULL GROUP BY 1 HAVING min(t) >= '{SCORING_START}'"""
    labels = {row[:2]: row[2] for row in sql_rows(large_shop_data, labels_sql)}
    scores = {
        row[:2]: row[2]
        for row in collect_rows(stream_score_conversion(spark, large_shop_data))
    }
    assert scores.keys() == labels.keys()
    assert (
        area_under_roc([(scores[session], labels[session]) for session in scores])
        >= 0.58
    )


def test_first_click_scores_have_no_target_leakage(spark):
    unseen_categories = dict.fromkeys(
        ("referrer", "device_type", "user_agent"), "never seen"
    )
    clicks = make_edge_case_clicks() + [
        click(21 * SECONDS_PER_DAY - 1, session_id="overnight"),
        click(21 * SECONDS_PER_DAY, session_id="overnight"),
        click(25 * SECONDS_PER_DAY, "/new", session_id="unseen", **unseen_categories),
        click(
            25 * SECONDS_PER_DAY,
            None,
            session_id="blank",
            **dict.fromkeys(unseen_categories),
        ),
    ]
    outcome_overrides = {
        "conversion_value": 99.0,
        "is_bounce": True,
        "duration_seconds": 1,
    }
    altered_clicks = [
        row | outcome_overrides if is_on_or_after_cutoff(row) else row for row in clicks
    ]
    original_scores = collect_rows(
        first_click.backtest(make_dataframe(spark, clicks), "converted", CUTOFF)
    )
    altered_scores = collect_rows(
        first_click.backtest(make_dataframe(spark, altered_clicks), "converted", CUTOFF)
    )
    assert_same_rows(
        [row[:2] for row in original_scores],
        [row[:2] for row in altered_scores],
        tolerance=1e-6,
    )
    assert {"unseen", "blank"} <= {
        session for session, score, _ in original_scores if 0 < score < 1
    }


def test_next_page_predictions_beat_popularity_baseline(spark, shop_data):
    results = collect_rows(predictions.predict_next_page(spark, shop_data))
    holdout_sql = f"""WITH {STEPS} SELECT session_id, step, page_url FROM steps
        QUALIFY step > 1 AND min(t) OVER (PARTITION BY session_id) >= '{HOLDOUT_START}'"""
    assert_same_rows([row[:3] for row in results], sql_rows(shop_data, holdout_sql))

    popularity_sql = f"WITH {STEPS} SELECT page_url FROM steps WHERE t < '{HOLDOUT_START}' GROUP BY 1 ORDER BY -count(*)"
    ranked_pages = [page for (page,) in sql_rows(shop_data, popularity_sql)]
    assert all(len(set(predicted)) == 3 for *_, predicted in results)
    assert {page for *_, predicted in results for page in predicted} <= set(
        ranked_pages
    )
    assert sum(page in predicted for *_, page, predicted in results) >= 1.5 * sum(
        row[2] in ranked_pages[:3] for row in results
    )


def test_next_page_predictions_use_only_training_data(spark):
    train_clicks = [
        click(second, page)
        for second, page in enumerate(["/a", "/b", "/a", "/b", "/a"])
    ]
    holdout_clicks = [
        click(22 * SECONDS_PER_DAY + second, page, session_id="s2")
        for second, page in [(0, "/a"), (1, "/new"), (1, "/new")]
    ]
    predictions_df = next_page.backtest(
        make_dataframe(
            spark,
            train_clicks
            + holdout_clicks
            + [click(None), click(22 * SECONDS_PER_DAY, "/late")],
        ),
        CUTOFF,
    )
    assert_same_rows(
        predictions_df,
        [("s2", 2, "/new", ["/b", "/a"]), ("s2", 3, "/new", ["/a", "/b"])],
    )


def recommendations_by_user(df) -> dict[str, list[str]]:
    entries_by_user = defaultdict(list)
    for user, *entry in sorted(collect_rows(df)):
        entries_by_user[user].append(entry)
    for entries in entries_by_user.values():
        ranks, pages, scores = zip(*entries)
        assert ranks == tuple(range(1, len(set(pages)) + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
    return {
        user: [page for _, page, _ in entries]
        for user, entries in entries_by_user.items()
    }


def test_recommendations_beat_popularity_baseline(spark, large_shop_data):
    views_sql = f"""WITH {USER_CLICKS} SELECT DISTINCT t >= '{HOLDOUT_START}', user_id, page_url FROM user_clicks
        WHERE starts_with(page_url, '/item/')"""
    train_views = defaultdict(set)
    holdout_views = defaultdict(set)
    for is_holdout, user, page in sql_rows(large_shop_data, views_sql):
        (holdout_views if is_holdout else train_views)[user].add(page)
    ranked_pages = [
        page
        for page, _ in Counter(
            sorted(page for pages in train_views.values() for page in pages)
        ).most_common()
    ]

    recommended = recommendations_by_user(
        predictions.recommend_item_pages(spark, large_shop_data)
    )
    assert recommended.keys() == train_views.keys()
    assert all(
        len(pages) == 10 and train_views[user].isdisjoint(pages)
        for user, pages in recommended.items()
    )
    hits = sum(
        not holdout_views[user].isdisjoint(recommended[user]) for user in train_views
    )
    baseline_hits = sum(
        not holdout_views[user].isdisjoint(
            islice((page for page in ranked_pages if page not in train_views[user]), 10)
        )
        for user in train_views
    )
    assert hits >= 1.2 * baseline_hits


def test_recommendations_are_personalized_and_backfilled_from_unseen_items(
    spark, small_keys_are_hot
):
    histories = {f"cook{n}": "abc" for n in range(9)} | {
        f"rider{n}": "xyz" for n in range(4)
    }
    histories |= {
        "new rider": "x",
        "nearly all": "abcxy",
        "crawler": "abcxyz" * 5,
        None: "q",
    }
    clicks = [
        click(n, f"/item/{item}", user_id=user)
        for user in histories
        for n, item in enumerate(histories[user])
    ]
    recommended = recommendations_by_user(
        recommend_item_pages(
            make_dataframe(spark, clicks + [click(None, "/item/u")]), 3
        )
    )
    assert recommended["new rider"] == ["/item/y", "/item/z", "/item/a"]
    assert recommended["nearly all"] == ["/item/z"] and "crawler" not in recommended


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, large_shop_data):
    hourly_sql = (
        f"WITH {CLICKS} SELECT date_trunc('hour', t), count(*) FROM clicks GROUP BY 1"
    )
    counts = Counter(dict(sql_rows(large_shop_data, hourly_sql)))
    hours, actual, forecast = zip(
        *sorted(
            collect_rows(predictions.forecast_hourly_traffic(spark, large_shop_data))
        )
    )
    assert (
        len(hours) == 168
        and list(actual) == [counts[hour] for hour in hours]
        and min(forecast) >= 0
    )

    last_week = [counts[hour - timedelta(days=7)] for hour in hours]
    mean = np.mean(
        [counts[hours[0] - timedelta(hours=lag)] for lag in range(1, 28 * 24 + 1)]
    )
    model_mae, *baseline_maes = (
        np.abs(np.subtract(actual, predicted)).mean()
        for predicted in (forecast, last_week, mean)
    )
    assert model_mae < min(baseline_maes)


def test_forecast_ignores_holdout_data_and_isolated_spike(spark):
    steady_clicks = [
        click(day * SECONDS_PER_DAY + 9 * 3600) for day in range(21) for _ in range(4)
    ]
    noise = (
        [click(3 * SECONDS_PER_DAY + 9 * 3600)] * 90
        + [click(22 * SECONDS_PER_DAY)] * 50
        + [click(None)]
    )
    hourly_rows = collect_rows(
        forecast_hourly_traffic(make_dataframe(spark, steady_clicks + noise), CUTOFF)
    )
    assert {(start.hour == 9, forecast) for start, _, forecast in hourly_rows} == {
        (True, 4),
        (False, 0),
    }
    assert sum(clicks for _, clicks, _ in hourly_rows) == 50


def test_segments_are_compact_and_non_empty(spark, shop_data):
    segmented = collect_rows(predictions.segment_visitors(spark, shop_data))
    profiles_sql = """SELECT user_id, count(*), count(DISTINCT session_id), count(*) FILTER (is_bounce) / count(*),
        count(*) FILTER (conversion_value > 0) / count(*) FROM click_events WHERE user_id NOTNULL GROUP BY 1"""
    assert_same_rows([row[:5] for row in segmented], sql_rows(shop_data, profiles_sql))

    points = np.array(
        [(math.log1p(row[1]), math.log1p(row[2]), *row[3:5]) for row in segmented]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row[5] for row in segmented])
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == segments) >= 0.95
    assert np.choose(segments, distances).sum() <= 0.45 * (points**2).sum()


def test_identical_visitors_share_a_segment(spark):
    clicks = [
        click(user_id=user, session_id=None, is_bounce=None)
        for user in ("ann", "bo", "cy", None)
    ]
    expected = [(user, 1, 0, 0.0, 0.0, 0) for user in ("ann", "bo", "cy")]
    assert_same_rows(segment_visitors(make_dataframe(spark, clicks)), expected)


def test_injected_outlier_sessions_rank_highest(spark):
    clicks = [
        click(
            k * (20 + n % 40),
            f"/{k}",
            session_id=f"s{n}",
            duration_seconds=20 + n % 37,
            conversion_value=n % 3,
        )
        for n in range(400)
        for k in range(1 + n % 7)
    ]
    clicks += [
        click(step / 10, f"/{step}", session_id="scraper", duration_seconds=30)
        for step in range(900)
    ]
    clicks += [
        click(session_id="refund", duration_seconds=30, conversion_value=-1e7),
        click(None, session_id=None),
    ]
    reasons = {
        row.session_id: row.reason
        for row in unusual_sessions(make_dataframe(spark, clicks), 2).collect()
    }
    assert reasons.keys() == {"scraper", "refund"}
    assert reasons["refund"] == "low revenue" and reasons["scraper"] in (
        "high clicks",
        "high pace",
    )


def test_warns_when_fit_does_not_converge(spark):
    clicks_df = make_dataframe(spark, make_edge_case_clicks())
    with pytest.warns(ConvergenceWarning, match="regression"):
        first_click.train(clicks_df, "converted", CUTOFF, max_iterations=1)
    with pytest.warns(ConvergenceWarning, match="segmentation"):
        segment_visitors(clicks_df, max_iterations=1)


def test_user_agent_is_tokenized_into_word_features(spark):
    features_df = first_click.extract_landing_features(
        make_dataframe(
            spark, [click(user_agent="Mozilla/5.0 (Madeup; rv:1) Lynxish/2.0")]
        )
    )
    assert features_df.first().agent_words == ["mozilla", "madeup", "rv", "lynxish"]
