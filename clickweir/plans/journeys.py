"""Plans for session journey analysis."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import journeys
from clickweir.plans.sql import CLICKS, STEPS
from clickweir.sources.tables import click_events


def page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered pages, click count and total duration of each multi-click session."""
    return journeys.page_sequences(click_events(spark, data_dir))


PAGE_SEQUENCES_SELECT = """
SELECT session_id,
    coalesce(list(page_url ORDER BY t NULLS LAST, page_url) FILTER (page_url NOTNULL), []) AS page_sequence,
    count(*) AS page_count, sum(duration_seconds)::BIGINT AS total_duration
FROM clicks GROUP BY session_id HAVING count(*) > 1
"""
PAGE_SEQUENCES_SQL = f"WITH {CLICKS} {PAGE_SEQUENCES_SELECT}"


def page_sequence_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split page sequences into chunks of up to 100 clicks to support sessions too large for one row."""
    return journeys.page_sequence_parts(
        click_events(spark, data_dir), clicks_per_row=100
    )


PAGE_SEQUENCE_PARTS_SQL = f"""
WITH {CLICKS},
placed AS (
    SELECT *, row_number() OVER (whole ORDER BY t, page_url NULLS FIRST, duration_seconds NULLS FIRST) AS place
    FROM clicks WINDOW whole AS (PARTITION BY session_id) QUALIFY count(*) OVER whole > 1)
SELECT session_id, (place + 99) // 100 AS part,
    coalesce(list(page_url ORDER BY place) FILTER (page_url NOTNULL), []) AS page_sequence,
    count(*) AS page_count, sum(duration_seconds)::BIGINT AS total_duration
FROM placed GROUP BY 1, 2
"""


def entry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that start on each page."""
    return journeys.entry_pages(click_events(spark, data_dir))


ENTRY_PAGES_SELECT = """
SELECT page_url AS entry_page, count(*) AS count FROM (
    SELECT page_url FROM clicks
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY t NULLS LAST, page_url NULLS FIRST) = 1)
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""
ENTRY_PAGES_SQL = f"WITH {CLICKS} {ENTRY_PAGES_SELECT}"


def exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that end on each page."""
    return journeys.exit_pages(click_events(spark, data_dir))


EXIT_PAGES_SELECT = """
SELECT page_url AS exit_page, count(*) AS count FROM (
    SELECT page_url FROM clicks
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY t DESC, page_url DESC) = 1)
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""
EXIT_PAGES_SQL = f"WITH {CLICKS} {EXIT_PAGES_SELECT}"


def top_entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entry pages and top ten exit pages by session count."""
    return journeys.top_entry_exit_pages(click_events(spark, data_dir))


TOP_ENTRY_EXIT_PAGES_SQL = f"""
WITH {CLICKS},
sides(side, page_url, sessions) AS (
    SELECT 'entry', * FROM ({ENTRY_PAGES_SELECT}) UNION ALL SELECT 'exit', * FROM ({EXIT_PAGES_SELECT}))
SELECT side, row_number() OVER (PARTITION BY side ORDER BY sessions DESC, page_url NULLS FIRST)::INT AS rank,
    page_url, sessions
FROM sides QUALIFY rank <= 10
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and average elapsed time of each page-to-page transition."""
    return journeys.page_transitions(click_events(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
WITH {STEPS}
SELECT page_url AS from_page, next_page AS to_page, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY page_url) AS share,
    avg(epoch_us(next_t) - epoch_us(t)) / 1e6 AS avg_seconds
FROM steps WHERE next_page IS NOT NULL GROUP BY page_url, next_page
"""


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, entries, exits and median time on page for each page."""
    return journeys.page_engagement(click_events(spark, data_dir))


PAGE_ENGAGEMENT_SQL = f"""
WITH {STEPS}
SELECT page_url, count(*) AS views, count(DISTINCT session_id) AS sessions,
    count(*) FILTER (step = 1) AS entries, count(*) FILTER (next_page IS NULL) AS exits,
    100 * exits / views AS exit_rate, median(duration_seconds::DOUBLE) AS median_duration
FROM steps GROUP BY page_url
"""


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session outcomes by referrer and landing page."""
    return journeys.landing_page_performance(click_events(spark, data_dir))


LANDING_PAGE_PERFORMANCE_SQL = f"""
WITH {CLICKS},
firsts AS (
    SELECT referrer, page_url, count(*) OVER whole AS length, max(conversion_value) OVER whole AS top_amount,
        sum(conversion_value) OVER whole AS amount
    FROM clicks WHERE t IS NOT NULL AND session_id IS NOT NULL
    WINDOW whole AS (PARTITION BY session_id)
    QUALIFY row_number() OVER (whole ORDER BY t, page_url NULLS FIRST, referrer NULLS FIRST) = 1)
SELECT referrer, regexp_extract(page_url, '^[^?#]*') AS landing_page, count(*) AS sessions,
    count(*) FILTER (length = 1) AS single_click_sessions,
    count(*) FILTER (top_amount > 0) AS converting_sessions,
    100 * converting_sessions / sessions AS conversion_rate, coalesce(sum(amount), 0) AS revenue
FROM firsts GROUP BY 1, 2
"""


def paths_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversions and revenue by the three-page path that precedes each conversion."""
    return journeys.paths_to_conversion(click_events(spark, data_dir))


PATHS_TO_CONVERSION_SQL = f"""
WITH {STEPS},
paths AS (
    SELECT lag(page_url, 3) OVER journey AS back_3, lag(page_url, 2) OVER journey AS back_2,
        lag(page_url, 1) OVER journey AS back_1, conversion_value
    FROM steps WINDOW journey AS (PARTITION BY session_id ORDER BY step))
SELECT back_3, back_2, back_1, count(*) AS conversions, sum(conversion_value) AS revenue
FROM paths WHERE conversion_value > 0 GROUP BY ALL
"""


def search_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate to item pages for each site search term."""
    return journeys.search_performance(click_events(spark, data_dir))


SEARCH_PERFORMANCE_SQL = f"""
WITH {STEPS}
SELECT regexp_extract(split_part(page_url, '#', 1), '[?&]q=([^&]*)', 1) AS term, count(*) AS searches,
    count(*) FILTER (starts_with(next_page, '/item/')) AS item_views,
    count(*) FILTER (regexp_matches(next_page, '^/find($|[?#])')) AS further_searches,
    count(*) FILTER (next_page IS NULL) AS exits, 100 * item_views / searches AS success_rate
FROM steps WHERE regexp_matches(page_url, '^/find($|[?#])') GROUP BY term
"""
