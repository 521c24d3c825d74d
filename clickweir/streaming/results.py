"""Read access to streaming result tables from other applications, including while the jobs are running."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.analytics.windows import BOUNCE_RATE, PAGE_VIEWS
from clickweir.sinks.versioned import VersionedTable
from clickweir.streaming.consumer import Transform
from clickweir.streaming.sessions import stored_visits

VIEWS: dict[str, Transform] = {
    PAGE_VIEWS.name: PAGE_VIEWS.ranked,
    BOUNCE_RATE.name: BOUNCE_RATE.ranked,
    "page_counts": lambda df: df.orderBy(F.desc("count"), "page_url"),
    "visit_parts": lambda df: stored_visits(df).orderBy("user_id", "first_time"),
}


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read a consistent snapshot of a result table, applying its view from `VIEWS` or else sorting by its key."""
    table = VersionedTable.open(spark, path)
    view = VIEWS.get(posixpath.basename(path.rstrip("/")))
    if view:
        return view(table.read())
    return table.read().orderBy(*table.key) if table.key else table.read()
