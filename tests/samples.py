"""Builders for small test tables. All clicks, users, IP addresses and malformed messages are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweir.schema import (
    CLICK_SCHEMA,
    CORE_FIELDS,
    HISTORY_LINE_SCHEMA,
    LEGACY_CLICK_SCHEMA,
    MESSAGE_SCHEMA,
)

# The day before the daylight saving time transition in the test time zone.
START = datetime(2025, 3, 8)

PAGES = [
    "/",
    "/basket",
    "/pay",
    "/pay/done",
    "/item/1",
    "/item/2",
    "/item/3?tag=a#top",
    "/find?q=ü",
    "/Basket",
]
EDGE_CASE_PAGES = [
    "",
    None,
    "/\N{SHOPPING TROLLEY}",
    "/\N{FULLWIDTH TILDE}",
    '/"quoted"\\\n',
]
CITIES = [
    "Northtown",
    "Caf\xe9",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "Southtown",
    " Southtown",
    "",
    None,
]
REFERRERS = [
    "direct",
    "direct",
    "newsletter",
    "a.example",
    "b.example",
    "Direct",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "yesterday",
    "2025-02-30T10:00:00",
    "2025-03-08 10:00:00",
    "2025-03-08T10:00:00Z",
]
# Synthetic payloads that a failing producer or collector might emit.
TRUNCATED_JSON = '{"user_id": "cut'
MALFORMED_PAYLOADS = [
    "",
    "  \t",
    "# comment",
    "<html>",
    "[1, 2]",
    "null",
    "7",
    TRUNCATED_JSON,
    '{"id": 1} and more',
]

# Gaps between clicks that fall exactly on, or just beyond, the thresholds used by the analyses.
CLICK_GAPS_SECONDS = [0, 0, 0.000001, 1, 30, 60, 60, 120, 300, 1800, 1800.000001]


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def click(seconds: float | None = 0, page_url: str | None = "/", **fields) -> dict:
    """Build a click event `seconds` after `START`, with `fields` overriding the defaults."""
    defaults = {
        "timestamp": None if seconds is None else timestamp_at(seconds).isoformat(),
        "user_id": "ann",
        "session_id": "s1",
        "page_url": page_url,
        "referrer": "direct",
        "user_agent": "Browser/1.0",
        "ip_address": "10.0.0.1",
        "country": "XA",
        "city": "Northtown",
        "device_type": "desktop",
        "duration_seconds": 10,
        "is_bounce": False,
        "conversion_value": 0.0,
    }
    return defaults | fields


def make_message(
    offset: int,
    value: dict | str | bytes | None,
    arrival_seconds: float = 0,
    partition: int = 0,
) -> dict:
    """Build a topic message with a broker timestamp `arrival_seconds` after `START`."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "clickstream",
        "msg_key": None,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        "msg_timestamp": timestamp_at(arrival_seconds).replace(tzinfo=UTC),
        "timestamp_type": 1,
    }


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = CLICK_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_table(
    folder: Path, rows: Sequence[dict], schema: StructType, files: int = 3
) -> None:
    """Append rows to a folder as Parquet files. Each file appears atomically, as streaming file sources require."""
    folder.mkdir(parents=True, exist_ok=True)
    n_existing = len(list(folder.iterdir()))
    for index in range(files):
        pq.write_table(
            pa.Table.from_pylist(rows[index::files], to_arrow_schema(schema)),
            folder / "_unfinished",
        )
        (folder / "_unfinished").rename(
            folder / f"part-{n_existing + index:03d}.parquet"
        )


def write_data_folder(
    folder: Path,
    clicks: Sequence[dict] = (),
    messages: Sequence[dict] = (),
    lines: Sequence[dict] = (),
    legacy: Sequence[dict] = (),
) -> str:
    write_table(folder / "click_events.parquet", clicks, CLICK_SCHEMA)
    write_table(folder / "topic_messages.parquet", messages, MESSAGE_SCHEMA)
    write_table(folder / "history_lines.parquet", lines, HISTORY_LINE_SCHEMA)
    write_table(folder / "legacy_clicks.parquet", legacy, LEGACY_CLICK_SCHEMA)
    return str(folder)


def make_edge_case_clicks() -> list[dict]:
    """Build clicks with ties, nulls and duplicates, skewed so that one session has a third of the rows."""
    return [row for _, row in _make_edge_case_timeline()]


def make_edge_case_messages() -> list[dict]:
    """Build late, early, duplicate and malformed messages in broker order, mostly from the edge-case clicks."""
    rng = random.Random(2)
    arrivals = []
    for seconds, row in _make_edge_case_timeline()[300:] + [
        (hour * 3600, click(hour * 3600)) for hour in range(20)
    ]:
        for _ in range(rng.choice([1] * 9 + [3])):
            arrivals.append(
                (
                    seconds
                    + rng.choice([0] * 6 + [2, 300, -300, 301, -301, 9 * 86400]),
                    row,
                )
            )
    malformed = [
        *MALFORMED_PAYLOADS,
        None,
        b"\xff\xfe",
        {"timestamp": 1741392000.25, "user_id": 7, "page_url": "/ping"},
    ]
    arrivals += [(rng.uniform(0, 28 * 86400), value) for value in malformed]
    arrivals.sort(key=lambda arrival: arrival[0])
    offsets, messages = [2**33, 0, 500], []
    for arrival_seconds, value in arrivals:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 9 + [4])
        messages.append(
            make_message(offsets[partition], value, arrival_seconds, partition)
        )
    return messages


def write_edge_case_folder(folder: Path) -> str:
    """Write all four source tables, with some clicks duplicated across them."""
    clicks = make_edge_case_clicks()
    older_clicks = [click(-hour * 3600, user_id="bo") for hour in range(1, 40)]
    core_rows = [
        {field: row[field] for field in CORE_FIELDS}
        for row in clicks[200:500] + older_clicks[10:]
    ]
    texts = [
        json.dumps(row) for row in clicks[:300] + older_clicks[:20] + core_rows[:50]
    ] + MALFORMED_PAYLOADS
    lines = [
        {"line_no": n, "file_name": f"day-{n % 3}.json", "line_text": text}
        for n, text in enumerate(texts, 1)
    ]
    legacy = core_rows + [core_rows[-1] | {"duration_seconds": 2**40}]
    return write_data_folder(folder, clicks, make_edge_case_messages(), lines, legacy)


def _make_edge_case_timeline() -> list[tuple[float, dict]]:
    rng = random.Random(1)

    def make_session(
        session_id: str | None,
        user_id: str,
        start: float,
        n_clicks: int,
        gaps: Sequence[float],
    ) -> list:
        rows = []
        seconds = start
        referrer = rng.choice(REFERRERS)
        ip_address = f"10.0.0.{rng.randrange(250)}"
        for _ in range(n_clicks):
            seconds += rng.choice(gaps)
            row = click(
                seconds,
                rng.choice(PAGES * 4 + EDGE_CASE_PAGES),
                session_id=session_id,
                user_id=rng.choice([user_id] * 30 + [f"guest-{session_id}", "", None]),
                referrer=rng.choice([referrer] * 12 + REFERRERS),
                user_agent=rng.choice([f"Browser/{len(user_id)}"] * 5 + ["", None]),
                ip_address=rng.choice([ip_address] * 9 + ["", None]),
                country=rng.choice(["XA", "XB", "xa", None]),
                city=rng.choice(CITIES),
                device_type=rng.choice(["desktop", "mobile", "tablet", "TV", "", None]),
                duration_seconds=rng.choice(
                    [rng.randint(5, 300)] * 6 + [0, -1, 2**31 - 1, None]
                ),
                is_bounce=rng.choice([True, False, False, None]),
                conversion_value=rng.choice(
                    [0.0] * 16 + [-0.0, None, -5.25, 20.0, 0.125, 750.5]
                ),
            )
            if rng.random() < 0.04:
                row["timestamp"] = rng.choice(INVALID_TIMESTAMPS)
            rows += [(seconds, row)] * rng.choice([1] * 19 + [2])
        return rows

    timeline = make_session(
        "stuck", "crawler", 86400, 550, [0, 0, 1, 2, 3] * 12 + [1800, 86400]
    )
    for index in range(230):
        start = rng.randrange(28) * 86400 + rng.choice([0, 3600, 5 * 3600, 84600])
        session_id = rng.choice([f"s{index}"] * 40 + ["", None])
        timeline += make_session(
            session_id,
            f"user-{rng.randrange(70)}",
            start,
            rng.choice([1, 1, 2, 3, 7, 14]),
            CLICK_GAPS_SECONDS,
        )
    rng.shuffle(timeline)
    return timeline
