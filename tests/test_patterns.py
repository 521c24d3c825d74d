"""The pattern analyses use separate code paths for long sessions, which must produce the same results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickweir.analytics.patterns import (
    common_page_sequences,
    frequent_journey_patterns,
)
from clickweir.operators.skew import salted_join
from clickweir.session import session_defaults
from tests.compare import assert_same_rows
from tests.samples import click, make_dataframe


def make_clicks_df(spark, sessions: list[list[tuple[int, str]]]):
    return make_dataframe(
        spark,
        (
            click(*step, session_id=f"s{n}")
            for n, steps in enumerate(sessions)
            for step in steps
        ),
    )


def test_pruning_long_sessions_preserves_patterns(spark):
    rng = random.Random(0)
    sessions = [
        sorted((rng.randrange(18), rng.choice("aaaaaabbbbbcdef")) for _ in range(24))
        for _ in range(6)
    ] * 2
    support_counts = Counter(
        p
        for steps in sessions
        for n in (2, 3, 4)
        for p in set(combinations([s[1] for s in steps], n))
    )
    patterns_df = frequent_journey_patterns(
        make_clicks_df(spark, sessions), long_session_clicks=3
    )
    assert_same_rows(
        patterns_df,
        [
            (list(pattern), count, count / 12)
            for pattern, count in support_counts.items()
        ],
    )


@pytest.mark.parametrize("count", [1, 2, 10])
def test_top_sequences_group_long_journeys_by_exact_page_order(spark, count):
    journeys = (
        ["ab"] * 9
        + ["abcdefg"] * 4
        + ["gfedcba"] * 2
        + ["ba"] * 3
        + ["a"] * 20
        + ["abababab"]
    )
    ranked = sorted(
        Counter(j for j in journeys if len(j) > 1).items(),
        key=lambda item: (-item[1], item[0]),
    )
    clicks_df = make_clicks_df(
        spark, [list(enumerate(journey)) for journey in journeys]
    )
    assert_same_rows(
        common_page_sequences(clicks_df, count, long_session_clicks=5),
        [
            (rank, list(journey), session_count, 0)
            for rank, (journey, session_count) in enumerate(ranked[:count], 1)
        ],
    )


def test_splitting_hot_sessions_preserves_results(spark, small_keys_are_hot):
    crawler_session = (
        list(enumerate(random.Random(0).choices("aaaaaaab", k=200))) + [(200, "c")] * 3
    )
    clicks_df = make_clicks_df(
        spark, [crawler_session, crawler_session, list(enumerate("abc"))]
    )
    for analysis in (common_page_sequences, frequent_journey_patterns):
        assert_same_rows(
            analysis(clicks_df, long_session_clicks=5), analysis(clicks_df)
        )


def test_salted_join_spreads_hot_key_without_broadcast(spark, small_keys_are_hot):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2900, 0, id) AS key")
    lookup_df = spark.range(2950).selectExpr("id AS key", "-id AS value")
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(skewed_df, lookup_df, "key")
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
        assert (
            max(Counter(joined_df.select(F.spark_partition_id()).collect()).values())
            < 1500
        )
