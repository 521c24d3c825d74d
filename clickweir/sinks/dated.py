"""Parquet tables partitioned by `event_date`, so that jobs read and write only the dates they need."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import EVENT_DATE
from clickweir.session import session_defaults
from clickweir.storage import append_writer, checkpoint_eagerly

# In a partitioned write, a task falls back to sorting its rows only once it has this many files open.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def append_by_date(rows: DataFrame, path: str, hot_days: Collection[int] = ()) -> None:
    """Append `rows` to their date partitions.

    `hot_days` lists the few high-volume dates, as days since the Unix epoch, for which every task has enough rows
    to fill a file. Those rows are written first, directly from their current tasks, avoiding a shuffle and a sort.
    """
    if hot_days:
        is_hot_day = F.coalesce(F.unix_date(EVENT_DATE).isin(*hot_days), F.lit(False))
        with session_defaults(rows.sparkSession, {OPEN_FILES: str(len(hot_days) + 1)}):
            append_writer(rows.where(is_hot_day)).parquet(path, partitionBy=EVENT_DATE)
        rows = rows.where(~is_hot_day)
    append_writer(_by_date(rows)).parquet(path, partitionBy=EVENT_DATE)


def replace_dates(rows: DataFrame, path: str, dates: Collection[date] = ()) -> None:
    """Overwrite the date partitions present in `rows`, leaving the others unchanged.

    Partitions listed in `dates` are overwritten even if they no longer have any rows.
    """
    dates_to_truncate = set(dates)
    if dates:
        rows = checkpoint_eagerly(rows)
        dates_to_truncate -= {
            day for (day,) in rows.select(EVENT_DATE).distinct().collect()
        }
    _by_date(rows).write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", EVENT_DATE
    )
    for day in dates_to_truncate:
        rows.drop(EVENT_DATE).limit(0).write.mode("overwrite").parquet(
            f"{path}/{EVENT_DATE}={day}"
        )


def _by_date(rows: DataFrame) -> DataFrame:
    """Rebalance by date to split skewed dates across tasks and avoid small files for low-volume dates."""
    return rows.hint("rebalance", EVENT_DATE)
