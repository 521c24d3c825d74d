"""Tests for parsing click JSON and timestamps. All malformed payloads here are synthetic."""

import json
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from clickweir.analytics.quality import rejected_messages
from clickweir.functions.times import (
    parse_time,
    utc_date,
    utc_hour,
    utc_weekday,
    with_event_time,
)
from clickweir.plans.batch_jobs import load_history_inferred
from clickweir.schema import CLICK_FIELDS, CORE_FIELDS, MESSAGE_SCHEMA
from clickweir.session import clone_session
from clickweir.sources.history import read_history
from clickweir.sources.inferred import infer_history_schema, infer_schema
from clickweir.sources.messages import parse_messages, raw_messages
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    MALFORMED_PAYLOADS,
    click,
    make_dataframe,
    make_message,
    write_data_folder,
)

WHOLE = json.dumps(
    click(
        1.5,
        '/a"b\\cé',
        extra={"nested": [1, {"page_url": "/inner"}]},
        conversion_value=1.25,
    )
)
JSON_VALUES = [
    "12",
    "-0",
    "12.0",
    "1e1",
    "2147483647",
    "2147483648",
    "1" * 30,
    '"12"',
    '"NaN"',
    '""',
    "true",
    '"true"',
]
JSON_VALUES += ["null", "[1,2]", '{"a":1}']

PAYLOADS = [
    *MALFORMED_PAYLOADS,
    *(WHOLE[:length] for length in range(len(WHOLE) + 1)),
    *(
        f'{{"user_id": "ann", "{field}": {value}, "page_url": "/"}}'
        for field in ("duration_seconds", "is_bounce", "conversion_value")
        for value in JSON_VALUES
    ),
    *(
        f'{{"user_id": {value}}}'
        for value in ("12", "true", "null", "[1,2]", '{"a":1}', '"\\ud83d\\uded2\\n"')
    ),
    *(
        WHOLE + suffix
        for suffix in (" \r\n", ",", "]", "}", WHOLE, f",{WHOLE}", " // note")
    ),
    f"[{WHOLE}]",
    f"\t {WHOLE}",
    json.dumps(WHOLE),
    "{}",
    "{'user_id': 'ann'}",
    '{user_id: "ann"}',
    '{"user_id": "ann",}',
    '{"user_id": "ann", "conversion_value": NaN}',
    '{"user_id": "ann", "duration_seconds": 007}',
    '{"user_id": "ann", "page_url": "tab\there"}',
    '{"user_id": "ann", "page_url": "bad\\q}',
    '{"USER_ID": "ann", "user_id ": "bo", "misfit": "x", "parts": 1}',
    '{"user_id": "ann", "user_id": "bo", "page_url": "/", "page_url": null}',
    '{"duration_seconds": 5, "duration_seconds": "long", "is_bounce": "no", "is_bounce": true}',
    '{"user_id":"a","duration_seconds":{"x":1,"x":2}}',
    '],"parts":[{"user_id":"a"}',
    '{"user_id":"a"},{"clickweir_end_of_text":""}',
    '{"user_id":12345678.0,"is_bounce":1,2:3}',
    '{"user_id":12345678.0,"page_url":"[1.0]","is_bounce":true,"duration_seconds":7,"conversion_value":1e2}',
    json.dumps(
        {
            "user_id": 1.5,
            "padding": ['\\" 1, ' * 20_000, *range(20_000)],
            "is_bounce": False,
        }
    ),
]


def parse_with_stdlib_json(text: str, fields: tuple[str, ...]) -> tuple:
    """Parse `text` with `json.loads` and return the requested fields followed by whether it is a JSON object."""
    try:
        parsed = json.loads(text, parse_constant=int)
    except ValueError:
        parsed = None

    def coerce_value(field: str, value):
        if field == "duration_seconds":
            return value if type(value) is int and -(2**31) <= value < 2**31 else None
        if field == "is_bounce":
            return value if type(value) is bool else None
        if field == "conversion_value":
            return float(value) if type(value) in (int, float) else None
        return (
            value
            if value is None or type(value) is str
            else json.dumps(value, separators=(",", ":"))
        )

    is_object = isinstance(parsed, dict)
    return (
        *(
            coerce_value(field, parsed.get(field)) if is_object else None
            for field in fields
        ),
        is_object,
    )


def make_messages_df(spark, payloads):
    return make_dataframe(
        spark,
        (make_message(offset, payload) for offset, payload in enumerate(payloads)),
        MESSAGE_SCHEMA,
    )


@pytest.mark.parametrize(
    "fields", [CLICK_FIELDS, CORE_FIELDS, ("user_id",), ("is_bounce",)]
)
def test_parsed_fields_match_stdlib_json(spark, fields):
    parsed_df = parse_messages(make_messages_df(spark, PAYLOADS), fields).select(
        "msg_offset", *fields, "is_object"
    )
    actual = [
        (PAYLOADS[offset], *values) for offset, *values in collect_rows(parsed_df)
    ]
    assert_same_rows(
        actual,
        [(text, *parse_with_stdlib_json(text, fields)) for text in PAYLOADS],
        tolerance=0,
    )


def test_fuzzed_payloads_match_stdlib_json(spark):
    rng = random.Random(0)
    fields = ("city", "duration_seconds", "is_bounce", "conversion_value")
    payloads = []
    for _ in range(30_000):
        text = '{"city":"a\\n","x":[{},"b"],"duration_seconds":10,"is_bounce":true,"conversion_value":1.5,"y":"z"}'
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", "'", *'{}[]",:\\ \t\x00-+.0eN/'])
            text = text[:start] + replacement + text[start + rng.choice([0, 1, 2, 9]) :]
        payloads.append(text)
    parsed_df = parse_messages(make_messages_df(spark, payloads), fields).select(
        "msg_offset", *fields, "is_object"
    )
    actual = [
        (payloads[offset], *values) for offset, *values in collect_rows(parsed_df)
    ]
    assert_same_rows(
        actual,
        [(text, *parse_with_stdlib_json(text, fields)) for text in payloads],
        tolerance=0,
    )


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    values = [
        "12345678.0",
        "0.1234567890123456789012345",
        "1.50",
        "1e3",
        "-0",
        "1e999",
        '[1.50,{"a":2E0},true,"1"]',
    ]
    parsed_df = parse_messages(
        make_messages_df(spark, [f'{{"user_id": {value} }}' for value in values])
    )
    assert_same_rows(parsed_df.select("msg_offset", "user_id"), enumerate(values))


def test_invalid_bytes_become_replacement_characters(spark):
    cities = [b"Caf\xe9", b"\xff\xfe", b"\xe2\x82", b"\xf0\x9f\x9b x", b"\xc0\xaf"]
    payloads = [b'{"city": "%s"}' % city for city in cities]
    messages_df = make_messages_df(spark, payloads)
    decoded = [payload.decode(errors="replace") for payload in payloads]
    assert_same_rows(
        raw_messages(messages_df).select("value_text"), [(text,) for text in decoded]
    )
    assert_same_rows(
        parse_messages(messages_df).select("city"),
        [(json.loads(text)["city"],) for text in decoded],
    )


def test_rejected_message_reports_first_matching_reason(spark):
    payloads = [
        None,
        "",
        " ",
        '{"timestamp": "x"}',
        '{"user_id": 7, "timestamp": 1741392000.5}',
        click(user_id=""),
    ]
    expected = [
        (0, "empty"),
        (1, "empty"),
        (2, "not_object"),
        (3, "no_user"),
        (4, "bad_time"),
    ]
    assert_same_rows(
        rejected_messages(make_messages_df(spark, payloads)).select(
            "msg_offset", "reason"
        ),
        expected,
    )


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns", "Europe/Lisbon"])
def test_parses_only_valid_timestamps_in_exact_format(spark, zone):
    days = [
        "2025-03-09",
        "2024-02-29",
        "2025-02-29",
        "2025-07-01",
        "1969-12-31",
        "0000-01-01",
        "2025-13-01",
    ]
    days += ["2025-3-9", "+2025-03-09"]
    times = [
        "T02:30:00",
        "T23:59:59.999999",
        "T00:00:00.5",
        "T24:00:00",
        "T10:60:00",
        "T10:00:60",
        "T10:00",
        "",
    ]
    times += [
        "T10:00:00.",
        "T10:00:00.1234567",
        "T10:00:00Z",
        "T10:00:00\n",
        " 10:00:00",
        "T10:00:0٣",
    ]

    def parse_expected(text: str) -> datetime | None:
        try:
            matches_format = re.fullmatch(
                r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
            )
            return datetime.fromisoformat(text) if matches_format else None
        except ValueError:
            return None

    timestamps = [day + time for day in days for time in times]
    session = clone_session(spark, {"spark.sql.session.timeZone": zone})
    clicks_df = make_dataframe(session, (click(timestamp=text) for text in timestamps))
    assert_same_rows(
        clicks_df.select("timestamp", parse_time("timestamp")),
        [(text, parse_expected(text)) for text in timestamps],
    )


def test_date_parts_use_utc_regardless_of_session_time_zone(spark):
    times = [
        datetime(2025, 3, 9),
        datetime(2025, 3, 9, 5, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    clicks_df = with_event_time(
        make_dataframe(spark, (click(timestamp=time.isoformat()) for time in times))
    )
    expected = [(time.date(), time.hour, time.isoweekday() % 7 + 1) for time in times]
    assert_same_rows(clicks_df.select(utc_date(), utc_hour(), utc_weekday()), expected)


def test_history_loads_old_and_new_schemas_and_keeps_corrupt_lines(spark, tmp_path):
    (tmp_path / "older").mkdir()
    (tmp_path / "older" / "a.json").write_text(
        '{"user_id": "bo", "duration_seconds": 7}\r\n\r\n \t\n'
    )
    (tmp_path / "b.json").write_bytes(
        WHOLE.encode() + b"\n<html>\xff\n" + WHOLE.encode()
    )
    clicks_df = read_history(spark, str(tmp_path)).select(
        "user_id", "city", "duration_seconds", "corrupt_line"
    )
    complete_row = ("ann", "Northtown", 10, None)
    assert_same_rows(
        clicks_df,
        [
            ("bo", None, 7, None),
            complete_row,
            complete_row,
            (None, None, None, "<html>�"),
        ],
    )


def test_infers_narrowest_common_type_per_field(spark):
    lines = [
        '{"count": 1, "size": 1, "mixed": 1, "void": null, "flag": true, "Flag": "true", "twice": "a", "twice": 2}',
        '{"count": -9223372036854775808, "size": 2.5, "mixed": [1], "huge": 9223372036854775808}',
        '{"list": [], "map": {"x": 1, "x": 2}, "gone": 1, "gone": null}',
        '[{"inside": 1}]',
        '{"cut": 1',
    ]
    lines_df = spark.range(1).select(F.explode(F.lit(lines)).alias("line_text"))
    types_seen_twice = {"count": "bigint", "size": "double", "mixed": "string"}
    types_seen_once = {
        "flag": "boolean",
        "Flag": "string",
        "twice": "bigint",
        "huge": "double",
        "list": "array",
        "map": "struct",
    }
    assert_same_rows(
        infer_history_schema(lines_df),
        [(*pair, 2) for pair in types_seen_twice.items()]
        + [(*pair, 1) for pair in types_seen_once.items()]
        + [("void", "string", 0), ("gone", "string", 0)],
    )


def test_history_loads_with_inferred_schema(spark, tmp_path):
    expected_by_line = {
        '{"n": 1, "N": {"a.b": [1, null], "c": null}, "mixed": 1, "twice": {}, "twice": 2}': {
            "N": {"a.b": [1.0, None]},
            "mixed": "1",
            "n": 1,
            "twice": 2,
        },
        ' {"N": {"a.b": [2.5], "c": [{"d": true}]}, "mixed": {"x": "y"}, "corrupt_line": "{", "": {}}': {
            "": {},
            "N": {"a.b": [2.5], "c": [{"d": True}]},
            "corrupt_line": "{",
            "mixed": '{"x":"y"}',
        },
        '{"n": null}': {},
        '[{"n": "x"}]': None,
        '{"n": "x"} and more': None,
    }
    lines = [
        {"line_no": n, "file_name": "a", "line_text": text}
        for n, text in enumerate([*expected_by_line, " "])
    ]
    rows = collect_rows(
        load_history_inferred(spark, write_data_folder(tmp_path, lines=lines))
    )
    expected = [
        (None, None, text) if row is None else (row, list(row), None)
        for text, row in expected_by_line.items()
    ]
    assert_same_rows(
        [(record and json.loads(record), *rest) for record, *rest in rows], expected
    )

    lines_df = spark.range(1).select(
        F.explode(F.lit(list(expected_by_line))).alias("line_text")
    )
    assert (
        infer_schema(lines_df)["N"].dataType.simpleString()
        == "struct<a.b:array<double>,c:array<struct<d:boolean>>>"
    )
    with pytest.raises(ValueError, match="more than 3 different fields"):
        infer_schema(lines_df, max_fields=3)
