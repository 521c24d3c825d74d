"""Event time and UTC date helpers. Results are independent of the session and system time zones."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.columns import (
    ColumnOrName,
    all_not_null,
    as_column,
    evaluated_once,
)

EVENT_TIME = "event_timestamp"
EVENT_DATE = "event_date"

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Stricter than Spark's cast, which also accepts inputs such as bare years, time zones and surrounding whitespace.
CLICK_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def parse_time(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.ffffff]` as a UTC timestamp, returning null for any other input."""
    text = as_column(text)
    # Parsing a time zone per row is slow and unnecessary in a UTC session. Spark resolves this check at planning time.
    session_is_utc = F.expr(
        "date_format(timestamp_micros(0), 'VV') IN ('UTC', 'Etc/UTC')"
    )
    utc_text = F.when(session_is_utc, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(CLICK_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp"))


def with_event_time(clicks: DataFrame) -> DataFrame:
    """Add `event_timestamp` if it is not already present. It is null for missing or invalid timestamps."""
    if EVENT_TIME in clicks.columns:
        return clicks
    return clicks.withColumn(EVENT_TIME, evaluated_once(parse_time("timestamp")))


def filter_timestamped(clicks: DataFrame, *required: str) -> DataFrame:
    """Return clicks with a valid timestamp and no nulls in the `required` columns."""
    return with_event_time(clicks).where(all_not_null([*required, EVENT_TIME]))


def day_start(day: date) -> Column:
    """Return the timestamp of midnight UTC on `day`."""
    return F.lit(datetime(day.year, day.month, day.day, tzinfo=UTC))


def filter_timestamped_before(
    clicks: DataFrame, day: date, *required: str
) -> DataFrame:
    """Apply `filter_timestamped` to clicks before `day`. Valid timestamps sort as strings, enabling file skipping."""
    return filter_timestamped(
        clicks.where(F.col("timestamp") < day.isoformat()), *required
    )


def period_start(period_micros: int, timestamp: ColumnOrName = EVENT_TIME) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period of `period_micros` microseconds."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def utc_date(timestamp: ColumnOrName = EVENT_TIME) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def utc_hour(timestamp: ColumnOrName = EVENT_TIME) -> Column:
    return F.pmod(
        F.floor(F.unix_seconds(timestamp) / (HOUR // SECOND)), F.lit(24)
    ).cast("int")


def utc_weekday(timestamp: ColumnOrName = EVENT_TIME) -> Column:
    """Return the UTC day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(utc_date(timestamp))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week")


def shift_time(timestamp: ColumnOrName, micros: int | Column) -> Column:
    """Add `micros` microseconds to `timestamp`, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / SECOND


def build_date_filter(df: DataFrame) -> Column:
    """Build a predicate matching the `event_date` values in `df`, for partition pruning on another table.

    The collected list is bounded by the number of calendar dates. It uses epoch days because a faulty clock can
    produce dates outside Python's supported range.
    """
    epoch_day = F.unix_date(EVENT_DATE)
    return epoch_day.isin(
        sorted(day for (day,) in df.select(epoch_day).distinct().dropna().collect())
    )
