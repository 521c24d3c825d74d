"""Apply user erasure requests across all click tables, with an audit report that accounts for every removed row."""

from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.click_json import with_click_fields
from clickweir.functions.measures import net_revenue
from clickweir.functions.times import EVENT_DATE, parse_time, utc_date
from clickweir.operators.skew import SORT_ROWS, shuffle_partitions
from clickweir.session import session_defaults
from clickweir.storage import SharedPath, stored

FIELDS = ("timestamp", "user_id", "session_id", "conversion_value")
REASONS = ("by_user", "by_session", "by_text")
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def erase_users(
    requests: DataFrame, tables: Mapping[str, DataFrame], output_folder: str
) -> DataFrame:
    """Write each table to `<output_folder>/<name>.parquet`, excluding rows for the users in `requests.user_id`.

    Tables contain either clicks or raw history lines in `line_text`, and their schemas are preserved. A row is removed
    `by_user` if its user ID matches; `by_session` if it has no user ID but its session belongs to a requested user in
    any table; or `by_text` if it is a malformed line containing a requested ID in quotes. Returns these counts per
    `source` and date, along with the row counts and revenue of the output.

    Inputs are never modified, so an interrupted run is safe to retry. The owner then replaces them with the outputs.
    """
    for name in tables:
        _require_no_input_overlap(
            f"{output_folder}/{name}.parquet", [requests, *tables.values()]
        )
    users = stored(requests.select("user_id").where("user_id != ''").distinct())
    spark = requests.sparkSession
    max_rows = max(table.count() for table in tables.values())
    # Full rows are shuffled if `users` is too large to broadcast. AQE coalesces small partitions but splits only skewed ones.
    num_partitions = max(max_rows // SORT_ROWS, shuffle_partitions(spark))
    with session_defaults(spark, {INITIAL_PARTITIONS: str(num_partitions)}):
        return _erase(users, tables, output_folder)


def _erase(
    users: DataFrame, tables: Mapping[str, DataFrame], output_folder: str
) -> DataFrame:
    # Materialize only JSON inputs, to avoid reparsing. A cache would hold full rows uncompressed for every pass to read.
    parsed = {
        name: stored(_parse_rows(table)) if _is_history(table) else _parse_rows(table)
        for name, table in tables.items()
    }
    user_sessions = reduce(
        DataFrame.union,
        (rows.select("user_id", "session_id") for rows in parsed.values()),
    )
    matched_sessions = user_sessions.where("session_id != ''").join(
        users, "user_id", "left_semi"
    )
    sessions = stored(matched_sessions.select("session_id").distinct())

    table_audits = []
    for name, rows in parsed.items():
        flagged = _with_erasure_reasons(rows, users, sessions)
        path = f"{output_folder}/{name}.parquet"
        flagged.where("reason IS NULL").select("row.*").write.parquet(path, "overwrite")
        written = _parse_rows(
            rows.sparkSession.read.schema(tables[name].schema).parquet(path)
        )
        audit_rows = flagged.select(
            EVENT_DATE, "reason", F.lit(None), F.lit(False)
        ).union(
            written.select(EVENT_DATE, F.lit(None), "conversion_value", F.lit(True))
        )
        table_audits.append(audit_rows.withColumn("source", F.lit(name)))
    audit_rows = reduce(DataFrame.union, table_audits).toDF(
        EVENT_DATE, "reason", "conversion_value", "is_copy", "source"
    )
    return stored(
        audit_rows.groupBy("source", EVENT_DATE).agg(
            F.count_if(~F.col("is_copy")).alias("rows_before"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in REASONS
            ),
            F.count_if("is_copy").alias("rows_after"),
            net_revenue().alias("revenue_after"),
        )
    )


def _require_no_input_overlap(path: str, inputs: list[DataFrame]) -> None:
    """Raise if `path` contains any input file, since an overwrite would delete it before it is read."""
    folder = f"{SharedPath(inputs[0].sparkSession, path).absolute()}/"
    if any(
        f"{unquote(urlsplit(file).path)}/".startswith(folder)
        for table in inputs
        for file in table.inputFiles()
    ):
        raise ValueError(
            f"{path} is being read, so the copy must go to another folder."
        )


def _is_history(table: DataFrame) -> bool:
    return "line_text" in table.columns


def _parse_rows(table: DataFrame) -> DataFrame:
    """Return each original `row` with the fields needed for erasure, plus `broken_text` if it is not a JSON object."""
    row = F.struct("*").alias("row")
    if _is_history(table):
        clicks = with_click_fields(table.select(row), F.col("row.line_text"), FIELDS)
        clicks = clicks.withColumn(
            "broken_text", F.when(~F.col("is_object"), F.col("row.line_text"))
        )
    else:
        clicks = table.select(
            row, *FIELDS, F.lit(None).cast("string").alias("broken_text")
        )
    return clicks.select(
        "row",
        *FIELDS[1:],
        "broken_text",
        utc_date(parse_time("timestamp")).alias(EVENT_DATE),
    )


def _with_erasure_reasons(
    rows: DataFrame, users: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Add the erasure `reason`. Only one can apply per row, so each row is joined once and shuffled at most once."""

    def flag_matches(df: DataFrame, keys: DataFrame, reason: str) -> DataFrame:
        joined = df.join(keys.withColumn("reason", F.lit(reason)), keys.columns, "left")
        return joined.select("row", EVENT_DATE, "reason")

    clicks = rows.where("broken_text IS NULL")
    malformed = rows.where("broken_text IS NOT NULL")
    tokens = malformed.select(
        "broken_text", F.explode(F.split("broken_text", '"')).alias("user_id")
    )
    matched_lines = stored(
        tokens.join(users, "user_id", "left_semi").select("broken_text").distinct()
    )
    return (
        flag_matches(clicks.where("user_id != ''"), users, "by_user")
        .union(
            flag_matches(
                clicks.where("user_id IS NULL OR user_id = ''"), sessions, "by_session"
            )
        )
        .union(flag_matches(malformed, matched_lines, "by_text"))
    )
