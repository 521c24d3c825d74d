"""Frequent pattern mining over sessions: full page sequences, sequential patterns and page co-occurrence.

These analyses represent a session as an array of pages. Each limits the array size for arbitrarily long
sessions, using pruning that provably leaves the result unchanged.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.analytics.journeys import JOURNEY_ORDER, filter_journey_clicks
from clickweir.functions.columns import all_not_null
from clickweir.functions.measures import is_conversion
from clickweir.functions.times import EVENT_TIME
from clickweir.operators.ordering import OrderedGroups, Running
from clickweir.operators.ranking import top_overall
from clickweir.operators.skew import find_hot_keys, salted_join
from clickweir.storage import checkpoint_eagerly, stored

# Sessions with up to this many clicks are collected without pruning.
LONG_SESSION_CLICKS = 10_000
MAX_PATTERN_PAGES = 4
# PrefixSpan processes a prefix in a single task once its projected database has at most this many items.
MAX_ITEMS_PER_TASK = 2_000_000


class PageSupport(NamedTuple):
    all_sessions: int
    min_sessions: int
    frequent_pages: DataFrame


def compute_page_support(views: DataFrame, one_in: int) -> PageSupport:
    """Count `sessions` per page and keep pages in at least two sessions and 1/`one_in` of all sessions.

    No pair or pattern containing an infrequent page can meet this minimum support. The number of frequent
    pages doesn't grow with the data: it is at most `one_in` times the mean number of pages per session.
    """
    counts = checkpoint_eagerly(
        views.rollup("page_url").agg(F.count_distinct("session_id").alias("sessions"))
    )
    all_sessions = counts.agg(F.max("sessions")).first()[0] or 0
    min_sessions = max(2, -(-all_sessions // one_in))
    frequent_pages = counts.where(
        F.col("page_url").isNotNull() & (F.col("sessions") >= min_sessions)
    )
    return PageSupport(all_sessions, min_sessions, stored(frequent_pages))


def common_page_sequences(
    clicks: DataFrame, count: int = 100, long_session_clicks: int = LONG_SESSION_CLICKS
) -> DataFrame:
    """Return the most common full journeys of two or more pages, with total and converting session counts.

    Identical journeys share a fingerprint of their length and page hashes. A long session's page sequence
    is therefore collected only if enough sessions share its fingerprint for it to reach the top `count`.
    """
    rows = filter_journey_clicks(clicks).select(
        "session_id", *JOURNEY_ORDER, is_conversion().alias("converts")
    )
    fingerprint = F.struct(
        F.count("*").alias("length"), F.bit_xor(F.xxhash64("page_url")).alias("pages")
    )
    fingerprints = rows.groupBy("session_id").agg(fingerprint.alias("outline"))
    long_sessions = stored(
        fingerprints.where(F.col("outline.length") > long_session_clicks)
    )
    sort_order = [F.desc("sessions"), "page_sequence"]
    if long_sessions.isEmpty():
        return top_overall(_count_journeys(rows), sort_order, count)

    short_journeys = _count_journeys(
        rows.join(long_sessions, "session_id", "left_anti")
    )
    top_journeys = checkpoint_eagerly(top_overall(short_journeys, sort_order, count))
    cutoff_row = top_journeys.where(F.col("rank") == count).select("sessions").first()
    min_sessions = cutoff_row.sessions if cutoff_row else 0
    candidate_fingerprints = (
        long_sessions.groupBy("outline").count().where(F.col("count") >= min_sessions)
    )
    candidate_sessions = stored(
        long_sessions.join(candidate_fingerprints, "outline", "left_semi")
    )
    if candidate_sessions.isEmpty():
        return top_journeys
    long_rows = stored(rows.join(candidate_sessions, "session_id", "left_semi"))
    long_journeys = _count_journeys(long_rows, find_hot_keys(long_rows, "session_id"))
    return top_overall(
        top_journeys.drop("rank").unionByName(long_journeys), sort_order, count
    )


def _count_journeys(rows: DataFrame, hot_keys: Sequence = ()) -> DataFrame:
    return (
        _collect_page_sequences(rows, hot_keys, converted=Running(F.max, "converts"))
        .groupBy("page_sequence")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("converted").alias("converting_sessions"),
        )
    )


def _collect_page_sequences(
    rows: DataFrame, hot_keys: Sequence = (), **aggs: Running
) -> DataFrame:
    sessions = OrderedGroups.of(rows, ["session_id"], JOURNEY_ORDER, hot_keys)
    return sessions.listed("page_url", "page_sequence", **aggs).where(
        F.size("page_sequence") > 1
    )


def frequent_journey_patterns(
    clicks: DataFrame, one_in: int = 100, long_session_clicks: int = LONG_SESSION_CLICKS
) -> DataFrame:
    """Mine sequential patterns of two to four pages that occur in at least 1/`one_in` of all sessions.

    The pages must be viewed in order but need not be consecutive.
    """
    rows = filter_journey_clicks(clicks).select("session_id", *JOURNEY_ORDER)
    support = compute_page_support(rows, one_in)
    rows = rows.join(support.frequent_pages, "page_url", "left_semi")
    long_sessions = stored(
        clicks.groupBy("session_id")
        .count()
        .where(F.col("count") > long_session_clicks)
        .dropna()
    )
    if not long_sessions.isEmpty():
        pruned_rows = _prune_sessions(
            rows.join(long_sessions, "session_id", "left_semi")
        )
        rows = rows.join(long_sessions, "session_id", "left_anti").unionByName(
            pruned_rows
        )

    itemsets = F.transform("page_sequence", lambda page: F.array(page))
    sequences = checkpoint_eagerly(
        _collect_page_sequences(rows).select(itemsets.alias("sequence"))
    )
    # PrefixSpan rounds fractional support up to a count; subtracting 0.5 makes that count exactly min_sessions.
    min_support = (support.min_sessions - 0.5) / max(
        sequences.count(), support.min_sessions
    )
    prefix_span = PrefixSpan(
        minSupport=min_support,
        maxPatternLength=MAX_PATTERN_PAGES,
        maxLocalProjDBSize=MAX_ITEMS_PER_TASK,
    )
    patterns = prefix_span.findFrequentSequentialPatterns(sequences)
    return patterns.where(
        (F.size("sequence") > 1) & (F.col("freq") >= support.min_sessions)
    ).select(
        F.flatten("sequence").alias("pattern"),
        F.col("freq").alias("sessions"),
        (F.col("freq") / max(support.all_sessions, 1)).alias("support"),
    )


def _prune_sessions(rows: DataFrame) -> DataFrame:
    """Drop redundant views while preserving each session's patterns of up to four pages.

    A pattern can always begin at its first page's first view and end at its last page's last view. Those
    timestamps split a session into segments. The second page can then match that page's first view in some
    segment, and the third page its last view in some segment. Two views per page and segment are therefore
    enough, and the pruned length depends only on the session's number of distinct pages.
    """
    rows = checkpoint_eagerly(
        rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    )
    time = F.col(EVENT_TIME)
    spans = rows.groupBy("session_id", "page_url").agg(
        F.array(F.min(time), F.max(time)).alias("span")
    )
    boundaries = spans.groupBy("session_id").agg(
        F.flatten(F.collect_list("span")).alias("cuts")
    )
    # Adding the strict and inclusive counts gives each boundary timestamp its own segment.
    segment_id = F.size(F.filter("cuts", lambda ts: ts < time)) + F.size(
        F.filter("cuts", lambda ts: ts <= time)
    )
    tied_times = F.array_repeat(
        F.min(time), F.least(F.sum("copies"), F.lit(MAX_PATTERN_PAGES)).cast("int")
    )
    retained_times = F.when(F.min(time) == F.max(time), tied_times).otherwise(
        F.array(F.min(time), F.max(time))
    )
    return (
        salted_join(rows, boundaries, "session_id")
        .groupBy("session_id", "page_url", segment_id.alias("stretch"))
        .agg(retained_times.alias("kept"))
        .select("session_id", "page_url", F.explode("kept").alias(EVENT_TIME))
    )


def pages_viewed_together(clicks: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return page pairs that co-occur in at least two sessions and 1/`one_in` of all sessions, with their lift.

    As in parallel FP-growth, each session is reduced to its sorted frequent pages and emits one suffix per
    page. Identical suffixes are pre-aggregated, and a long session's suffixes are spread across tasks.
    """
    views = clicks.where(all_not_null(["session_id", "page_url"]))
    support = compute_page_support(views, one_in)
    baskets = (
        views.join(support.frequent_pages, "page_url", "left_semi")
        .groupBy("session_id")
        .agg(F.sort_array(F.collect_set("page_url")).alias("pages"))
    )
    suffix = F.slice("pages", F.col("index") + 2, F.size("pages"))
    pairs = (
        baskets.select(
            "pages",
            F.posexplode(F.slice("pages", 1, F.size("pages") - 1)).alias(
                "index", "page_a"
            ),
        )
        .groupBy("page_a", suffix.alias("companions"))
        .count()
        .select("page_a", F.explode("companions").alias("page_b"), "count")
        .groupBy("page_a", "page_b")
        .agg(F.sum("count").alias("sessions_both"))
        .where(F.col("sessions_both") >= support.min_sessions)
    )
    lift = (
        F.col("sessions_both")
        / F.col("sessions_a")
        / F.col("sessions_b")
        * support.all_sessions
    )
    return (
        pairs.join(support.frequent_pages.toDF("page_a", "sessions_a"), "page_a")
        .join(support.frequent_pages.toDF("page_b", "sessions_b"), "page_b")
        .select(*pairs.columns, "sessions_a", "sessions_b", lift.alias("lift"))
    )
