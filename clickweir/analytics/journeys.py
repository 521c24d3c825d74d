"""Session path analysis: entry pages, page transitions and exit pages.

Clicks have no unique ID, so each session is ordered by timestamp and then by page URL. This makes results
deterministic regardless of input row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.measures import is_conversion, percent, net_revenue
from clickweir.functions.pages import is_item_page, page_path, search_term
from clickweir.functions.times import (
    EVENT_TIME,
    seconds_between,
    filter_timestamped,
    with_event_time,
)
from clickweir.operators.ordering import OrderedGroups, Reach, Running, Shift
from clickweir.operators.ranking import median_per_key, top_per_group
from clickweir.operators.skew import find_hot_keys
from clickweir.storage import checkpoint_eagerly

JOURNEY_ORDER = (EVENT_TIME, "page_url")


def filter_journey_clicks(clicks: DataFrame) -> DataFrame:
    """Keep the clicks that have a session ID, a page URL and a timestamp."""
    return filter_timestamped(clicks, "session_id", "page_url")


def ordered_journeys(clicks: DataFrame, then_by: Sequence[str] = ()) -> OrderedGroups:
    """Order the pages within each session. The `then_by` columns break remaining ties and are kept in the output."""
    order_cols = [*JOURNEY_ORDER, *then_by]
    valid_clicks = filter_journey_clicks(clicks).select("session_id", *order_cols)
    return OrderedGroups.of(
        valid_clicks, ["session_id"], order_cols, find_hot_keys(clicks, "session_id")
    )


def page_sequences(clicks: DataFrame) -> DataFrame:
    """Return the ordered page sequence of each session with more than one click, with null timestamps last.

    Clicks with a null session ID are treated as one session. If that session or a crawler session is too large
    for a single row, use `page_sequence_parts`.
    """
    session_aggs = {
        "page_count": Running(F.sum, F.lit(1)),
        "total_duration": Running(F.sum, "duration_seconds"),
    }
    return (
        _order_session_clicks(clicks)
        .listed("page_url", "page_sequence", **session_aggs)
        .where(F.col("page_count") > 1)
    )


def page_sequence_parts(clicks: DataFrame, clicks_per_row: int) -> DataFrame:
    """Return `page_sequences` split into chunks of up to `clicks_per_row` clicks, numbered from 1 in `part`.

    Sequences are not truncated, and no single row or task holds an entire long session. Totals are per chunk.
    """
    numbered_clicks = _order_session_clicks(
        clicks, then_by=["duration_seconds"]
    ).running(
        position=Running(F.sum, F.lit(1)), length=Running(F.sum, F.lit(1), Reach.WHOLE)
    )
    indexed_page = F.when(
        F.col("page_url").isNotNull(), F.struct("position", "page_url")
    )
    return (
        numbered_clicks.to_frame()
        .where(F.col("length") > 1)
        .groupBy("session_id", F.ceil(F.col("position") / clicks_per_row).alias("part"))
        .agg(
            F.sort_array(F.collect_list(indexed_page))["page_url"].alias(
                "page_sequence"
            ),
            F.count("*").alias("page_count"),
            F.sum("duration_seconds").alias("total_duration"),
        )
    )


def entry_pages(clicks: DataFrame) -> DataFrame:
    """Count sessions per entry page, sorted by count descending."""
    return count_sessions_per_page(get_entry_exit_pages(clicks), "entry_page")


def exit_pages(clicks: DataFrame) -> DataFrame:
    """Count sessions per exit page, sorted by count descending."""
    return count_sessions_per_page(get_entry_exit_pages(clicks), "exit_page")


def top_entry_exit_pages(clicks: DataFrame, count: int = 10) -> DataFrame:
    """Return the most common entry and exit pages in a single pass over the clicks."""
    entry_exit_pages = get_entry_exit_pages(clicks).select(
        F.col("entry_page").alias("entry"), F.col("exit_page").alias("exit")
    )
    unpivoted_pages = entry_exit_pages.unpivot(
        [], ["entry", "exit"], "side", "page_url"
    )
    session_counts = unpivoted_pages.groupBy("side", "page_url").agg(
        F.count("*").alias("sessions")
    )
    top_pages = top_per_group(
        session_counts, ["side"], [F.desc("sessions"), "page_url"], count
    )
    return top_pages.select("side", "rank", "page_url", "sessions")


def get_entry_exit_pages(clicks: DataFrame) -> DataFrame:
    """Return each session's `entry_page` and `exit_page`.

    Clicks with a null timestamp are used only if the session has no timestamped clicks.
    """
    is_time_null = F.col(EVENT_TIME).isNull()
    return (
        with_event_time(clicks)
        .groupBy("session_id")
        .agg(
            F.min(F.struct(is_time_null, *JOURNEY_ORDER))["page_url"].alias(
                "entry_page"
            ),
            F.max(F.struct(~is_time_null, *JOURNEY_ORDER))["page_url"].alias(
                "exit_page"
            ),
        )
    )


def count_sessions_per_page(ends: DataFrame, page: str) -> DataFrame:
    """Count the sessions from `get_entry_exit_pages` by the column named in `page`, sorted by count descending."""
    return ends.groupBy(page).count().orderBy(F.desc("count"), page)


def page_transitions(clicks: DataFrame) -> DataFrame:
    """Return each page-to-page transition's count, share of outgoing transitions and mean elapsed time."""
    steps = ordered_journeys(clicks).shifted(
        to_page=Shift("page_url", 1), arrival=Shift(EVENT_TIME, 1)
    )
    transitions = checkpoint_eagerly(
        steps.where(F.col("to_page").isNotNull())
        .groupBy(F.col("page_url").alias("from_page"), "to_page")
        .agg(
            F.count("*").alias("transitions"),
            F.avg(seconds_between(EVENT_TIME, "arrival")).alias("avg_seconds"),
        )
    )
    by_source_page = OrderedGroups.of(
        transitions, ["from_page"], ["to_page"], find_hot_keys(transitions, "from_page")
    )
    transitions_with_totals = by_source_page.running(
        departures=Running(F.sum, "transitions", Reach.WHOLE)
    ).to_frame()
    share = F.col("transitions") / F.col("departures")
    return transitions_with_totals.select(
        "from_page", "to_page", "transitions", share.alias("share"), "avg_seconds"
    )


def page_engagement(clicks: DataFrame) -> DataFrame:
    """Compute views, sessions, entries, exits, exit rate and median time on page for each page."""
    valid_clicks = filter_journey_clicks(clicks)
    first_view = _journey_sort_key(F.min(EVENT_TIME))
    last_view = _journey_sort_key(F.max(EVENT_TIME))
    session_pages = valid_clicks.groupBy("session_id", "page_url").agg(
        F.count("*").alias("views"), first_view.alias("first"), last_view.alias("last")
    )
    sessions = OrderedGroups.of(
        session_pages, ["session_id"], ["page_url"], find_hot_keys(clicks, "session_id")
    )
    pages_with_bounds = sessions.running(
        entry=Running(F.min, "first", Reach.WHOLE),
        exit=Running(F.max, "last", Reach.WHOLE),
    ).to_frame()
    page_stats = pages_with_bounds.groupBy("page_url").agg(
        F.sum("views").alias("views"),
        F.count("*").alias("sessions"),
        F.count_if(F.col("first") == F.col("entry")).alias("entries"),
        F.count_if(F.col("last") == F.col("exit")).alias("exits"),
    )
    median_durations = median_per_key(
        valid_clicks, "page_url", "duration_seconds", "median_duration"
    )
    return page_stats.withColumn("exit_rate", percent("exits", "views")).join(
        median_durations, "page_url", "left"
    )


def landing_page_performance(clicks: DataFrame) -> DataFrame:
    """Aggregate session outcomes by the referrer and page path of each session's first click."""
    sessions = (
        filter_timestamped(clicks, "session_id")
        .groupBy("session_id")
        .agg(
            F.min(F.struct(*JOURNEY_ORDER, "referrer")).alias("first"),
            F.count("*").alias("clicks"),
            F.max(is_conversion()).alias("converted"),
            net_revenue().alias("revenue"),
        )
    )
    by_landing_page = sessions.groupBy(
        "first.referrer", page_path("first.page_url").alias("landing_page")
    )
    return by_landing_page.agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("clicks") == 1).alias("single_click_sessions"),
        F.count_if("converted").alias("converting_sessions"),
        percent(F.count_if("converted"), F.count("*")).alias("conversion_rate"),
        F.sum("revenue").alias("revenue"),
    )


def paths_to_conversion(clicks: DataFrame, length: int = 3) -> DataFrame:
    """Aggregate conversions and revenue by the preceding `length` pages, where `back_1` is the most recent."""
    page_lags = {
        f"back_{offset}": Shift("page_url", -offset) for offset in range(length, 0, -1)
    }
    return (
        ordered_journeys(clicks, then_by=["conversion_value"])
        .shifted(**page_lags)
        .where(is_conversion())
        .groupBy(*page_lags)
        .agg(F.count("*").alias("conversions"), net_revenue().alias("revenue"))
    )


def search_performance(clicks: DataFrame) -> DataFrame:
    """Count search outcomes per term: an item view, another search or a session exit.

    A frequent term with a low success rate suggests a catalogue gap or a problem with the search itself.
    """
    steps = ordered_journeys(clicks).shifted(next_page=Shift("page_url", 1))
    searches = steps.withColumn("term", search_term()).where(F.col("term").isNotNull())
    outcomes = searches.groupBy("term").agg(
        F.count("*").alias("searches"),
        F.count_if(is_item_page("next_page")).alias("item_views"),
        F.count(search_term("next_page")).alias("further_searches"),
        F.count_if(F.col("next_page").isNull()).alias("exits"),
    )
    return outcomes.withColumn("success_rate", percent("item_views", "searches"))


def _order_session_clicks(
    clicks: DataFrame, then_by: Sequence[str] = ()
) -> OrderedGroups:
    """Order the clicks within each session, including those with a null session ID, page URL or timestamp."""
    order_cols = ["untimed", *JOURNEY_ORDER]
    flagged_clicks = with_event_time(clicks).withColumn(
        "untimed", F.col(EVENT_TIME).isNull()
    )
    session_clicks = flagged_clicks.select(
        "session_id", *order_cols, "duration_seconds"
    )
    return OrderedGroups.of(
        session_clicks,
        ["session_id"],
        [*order_cols, *then_by],
        find_hot_keys(clicks, "session_id"),
    )


def _journey_sort_key(time: Column) -> Column:
    return F.struct(time.alias("time"), "page_url")
