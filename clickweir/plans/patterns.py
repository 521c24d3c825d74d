"""Plans for mining frequent patterns across sessions."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.analytics import patterns
from clickweir.plans.sql import STEPS
from clickweir.sources.tables import click_events


def common_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common full-session page sequences."""
    return patterns.common_page_sequences(click_events(spark, data_dir))


COMMON_PAGE_SEQUENCES_SQL = f"""
WITH {STEPS},
journeys AS (
    SELECT list(page_url ORDER BY step) AS page_sequence, max(conversion_value) > 0 AS converted
    FROM steps GROUP BY session_id HAVING count(*) > 1)
SELECT row_number() OVER (ORDER BY count(*) DESC, page_sequence)::INTEGER AS rank, page_sequence,
    count(*) AS sessions, count(*) FILTER (converted) AS converting_sessions
FROM journeys GROUP BY page_sequence QUALIFY rank <= 100
"""


def frequent_journey_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequential page patterns across sessions, allowing gaps between pages."""
    return patterns.frequent_journey_patterns(click_events(spark, data_dir))


FREQUENT_JOURNEY_PATTERNS_SQL = f"""
WITH RECURSIVE {STEPS},
total AS (SELECT count(DISTINCT session_id) FROM steps),
matches(pattern, session_id, matched_to) AS (
    SELECT DISTINCT []::VARCHAR[], session_id, 0::BIGINT FROM steps
    UNION ALL
    SELECT * FROM (
        SELECT list_append(pattern, page_url) AS longer, session_id, min(step)
        FROM matches JOIN steps USING (session_id) WHERE step > matched_to AND len(pattern) < 4 GROUP BY 1, 2)
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(2, (FROM total) / 100))
SELECT pattern, count(*) AS sessions, count(*) / (FROM total) AS support
FROM matches WHERE len(pattern) > 1 GROUP BY pattern
"""


def pages_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page pairs that frequently co-occur in a session, with their lift."""
    return patterns.pages_viewed_together(click_events(spark, data_dir))


PAGES_VIEWED_TOGETHER_SQL = """
WITH
visits AS (
    SELECT session_id, page_url, count(*) OVER (PARTITION BY page_url) AS sessions FROM click_events
    WHERE session_id IS NOT NULL AND page_url IS NOT NULL GROUP BY session_id, page_url),
total AS (SELECT count(DISTINCT session_id) FROM visits)
SELECT a.page_url AS page_a, b.page_url AS page_b, count(*) AS sessions_both, a.sessions AS sessions_a,
    b.sessions AS sessions_b, (FROM total) * count(*) / (a.sessions * b.sessions) AS lift
FROM visits a JOIN visits b ON a.session_id = b.session_id AND a.page_url < b.page_url
GROUP BY 1, 2, 4, 5 HAVING count(*) >= greatest(2, (FROM total) / 1000)
"""
