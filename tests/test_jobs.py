"""Tests for batch job output and idempotency."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from clickweir.analytics import journeys
from clickweir.jobs import click_store, erasure
from clickweir.jobs.backfill import backfill_window_metrics
from clickweir.jobs.batch_analysis import (
    REPORT_LAYOUTS,
    IncompleteAnalysisError,
    run_batch_analysis,
    write_reports,
)
from clickweir.jobs.cleaning import write_clean_clicks
from clickweir.jobs.click_store import ClickStore, unify_clicks
from clickweir.jobs.erasure import erase_users
from clickweir.jobs.page_totals import update_daily_page_totals
from clickweir.schema import (
    CLICK_FIELDS,
    CLICK_SCHEMA,
    HISTORY_LINE_SCHEMA,
    LEGACY_CLICK_SCHEMA,
    MESSAGE_SCHEMA,
)
from clickweir.session import session_defaults
from clickweir.sinks import dated
from clickweir.sinks.versioned import VersionedTable
from clickweir.sources import history
from clickweir.sources.topic import FolderTopic
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    TRUNCATED_JSON,
    START,
    timestamp_at,
    click,
    make_dataframe,
    make_message,
    write_table,
)

SECONDS_PER_DAY = 86400
DATES = [START.date() + timedelta(days=days) for days in range(3)]


@pytest.fixture
def deliver(tmp_path):
    def write_history_file(name: str, clicks: list[dict]) -> str:
        (tmp_path / "history").mkdir(exist_ok=True)
        (tmp_path / "history" / name).write_text(
            "".join(json.dumps(row) + "\n" for row in clicks)
        )
        return str(tmp_path / "history")

    return write_history_file


def parse_first_columns(stdout: str) -> dict[str, list[str]]:
    """Return the first-column values of each printed table, keyed by table title."""
    tables: dict[str, list[str]] = {}
    for line in stdout.splitlines():
        if line in REPORT_LAYOUTS:
            cells = tables[line] = []
        elif line.startswith("|"):
            cells.append(line.split("|")[1].strip())
    return {title: cells[1:] for title, cells in tables.items()}


def test_analysis_prints_sorted_reports_and_overwrites_on_rerun(
    spark, tmp_path, deliver, capsys
):
    clicks = [
        click(
            n * 3600,
            f"/{n}",
            session_id=f"{n}-{k}",
            referrer=f"r{n}",
            device_type=f"d{n}",
            conversion_value=value,
        )
        for n in range(30)
        for k, value in enumerate([n + 1] + [0] * n)
    ]
    run_batch_analysis(spark, deliver("a.json", clicks), str(tmp_path / "reports"))
    assert parse_first_columns(capsys.readouterr().out) == {
        "entry_pages": [f"/{n}" for n in range(29, 19, -1)],
        "exit_pages": [f"/{n}" for n in range(29, 19, -1)],
        "conversion_by_referrer": [f"r{n}" for n in range(20)],
        "conversion_by_device": [f"d{n}" for n in range(29, 9, -1)],
        "hourly_traffic": [str(hour) for hour in range(24)],
        "daily_traffic": ["1", "7"],
    }

    run_batch_analysis(
        spark, deliver("a.json", [click(0), click(1)]), str(tmp_path / "reports")
    )
    assert [
        spark.read.parquet(str(tmp_path / "reports" / name)).count()
        for name in REPORT_LAYOUTS
    ] == [1] * 7


def test_analysis_prints_remaining_reports_when_sequence_report_fails(
    spark, tmp_path, deliver, capsys, monkeypatch
):
    monkeypatch.setattr(
        journeys,
        "page_sequences",
        lambda df: df.selectExpr("int(raise_error('too long')) AS n"),
    )
    with pytest.raises(
        IncompleteAnalysisError, match="page_sequences.*--clicks-per-row"
    ):
        run_batch_analysis(
            spark, deliver("a.json", [click()]), str(tmp_path / "reports")
        )
    assert parse_first_columns(
        capsys.readouterr().out
    ).keys() == REPORT_LAYOUTS.keys() - {"page_sequences"}


def test_cleaning_normalizes_values_and_quarantines_invalid_timestamps(spark, tmp_path):
    raw_click = click(
        0,
        " /Item/\xc9// ?a#b",
        referrer=" A.Example",
        country="xa ",
        city=" Cafe\u0301",
        device_type=" ",
    )
    epoch_click = click(page_url="//", timestamp="1741392000.000001", referrer=None)
    invalid_clicks = [
        click(timestamp="174139200"),
        click(timestamp="1741392000."),
        click(None),
    ]
    write_clean_clicks(make_dataframe(spark, [click(5)]), str(tmp_path))
    clicks = [
        raw_click,
        raw_click,
        raw_click | {"country": "XA"},
        epoch_click,
        *invalid_clicks,
        *invalid_clicks,
    ]
    clean_df = write_clean_clicks(make_dataframe(spark, clicks), str(tmp_path))
    expected = [(timestamp_at(0), "/item/\xc9", "a.example", "XA", "Caf\xe9", None)] * 2
    expected += [(timestamp_at(0.000001), "/", None, "XA", "Northtown", "desktop")]
    actual = clean_df.select(
        "event_timestamp", "page_url", "referrer", "country", "city", "device_type"
    )
    assert_same_rows(actual, expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/untimed_clicks"),
        [tuple(row.values()) for row in invalid_clicks],
    )


def test_restoring_archived_file_twice_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "LINES_PER_FILE", 2)
    names = ["day-1.json", "_odd/name 100%*.gz", "day-2.json"]
    lines = [
        {"line_no": n, "file_name": name, "line_text": json.dumps(click())}
        for name in names
        for n in (1, 2, 3)
    ]
    for input_lines, expected_views in ((lines[:6], 6), (lines, 9), (lines[3:], 9)):
        history.restore_history(
            make_dataframe(spark, input_lines, HISTORY_LINE_SCHEMA),
            f"{tmp_path}/history",
        )
        assert (
            update_daily_page_totals(spark, f"{tmp_path}/history", str(tmp_path))
            .first()
            .views
            == expected_views
        )


def test_erasure_covers_linked_sessions_and_malformed_lines_and_is_idempotent(
    spark, tmp_path
):
    to_retain = [
        click(user_id="bo", conversion_value=3.0),
        click(user_id=None, session_id=""),
        click(user_id="Ann"),
    ]
    to_erase = [
        click(),
        click(session_id=""),
        click(user_id=None),
        click(user_id="", session_id="from history"),
    ]
    texts = [
        "",
        '{"user_id": "anna',
        json.dumps(click(session_id="from history")),
        '{"user_id": "ann", "cut',
    ]
    lines = [
        {"line_no": n, "file_name": "a", "line_text": text}
        for n, text in enumerate(texts)
    ]
    tables = {
        "clicks": make_dataframe(spark, to_retain + to_erase),
        "history": make_dataframe(spark, lines, HISTORY_LINE_SCHEMA),
    }
    requests = make_dataframe(
        spark, [click(user_id=user) for user in ("ann", "ann", "", None)]
    )

    expected = [
        ("clicks", DATES[0], 7, 2, 2, 0, 3, 3.0),
        ("history", DATES[0], 1, 1, 0, 0, 0, 0.0),
    ]
    assert_same_rows(
        erase_users(requests, tables, str(tmp_path)),
        [*expected, ("history", None, 3, 0, 0, 1, 2, 0.0)],
    )
    output_tables = {
        name: spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in tables
    }
    assert_same_rows(output_tables["clicks"], make_dataframe(spark, to_retain))
    assert_same_rows(
        output_tables["history"], make_dataframe(spark, lines[:2], HISTORY_LINE_SCHEMA)
    )
    assert (
        erase_users(requests, output_tables, f"{tmp_path}/again")
        .where("rows_after != rows_before")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="is being read"):
        erase_users(requests, output_tables, str(tmp_path))


def test_erasure_scans_uncached_clicks_and_prunes_session_lookup_columns(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_store(df):
        df.explain("formatted")
        return original_stored(df)

    original_stored = erasure.stored
    monkeypatch.setattr(erasure, "stored", explain_and_store)
    write_table(
        tmp_path / "clicks",
        [click(), click(user_id=None), click(user_id="bo")],
        CLICK_SCHEMA,
    )
    tables = {"clicks": spark.read.parquet(str(tmp_path / "clicks"))}
    report = erase_users(
        make_dataframe(spark, [click()]), tables, str(tmp_path / "erased")
    )
    assert collect_rows(report) == [("clicks", DATES[0], 3, 1, 1, 0, 1, 0.0)]

    plans = capsys.readouterr().out
    assert "InMemoryTableScan" not in plans
    assert "ReadSchema: struct<user_id:string,session_id:string>" in plans
    assert "user_agent" not in plans


def test_erasure_increases_shuffle_partitions_for_large_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(erasure, "SORT_ROWS", 50)
    clicks = make_dataframe(spark, [click(user_id=f"user {n}") for n in range(1500)])
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with session_defaults(
        spark,
        settings | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"},
    ):
        erase_users(
            make_dataframe(spark, [click(user_id="user 7")]),
            {"clicks": clicks},
            str(tmp_path),
        )
    rows_per_file = (
        spark.read.parquet(f"{tmp_path}/clicks.parquet")
        .groupBy("_metadata.file_name")
        .count()
    )
    row_counts = [count for _, count in collect_rows(rows_per_file)]
    assert sum(row_counts) == 1499 and max(row_counts) <= 100
    assert spark.conf.get(erasure.INITIAL_PARTITIONS, None) is None


def test_long_sequences_are_split_across_rows(spark, tmp_path):
    clicks = [click(second, page) for second, page in enumerate("abcde")] + [
        click(session_id="short")
    ]
    sequences = write_reports(
        make_dataframe(spark, clicks), str(tmp_path), clicks_per_row=2
    )["page_sequences"]
    assert_same_rows(
        sequences,
        [
            ("s1", 1, ["a", "b"], 2, 20),
            ("s1", 2, ["c", "d"], 2, 20),
            ("s1", 3, ["e"], 1, 10),
        ],
    )


def test_page_totals_process_each_file_exactly_once_after_failure(
    spark, tmp_path, deliver, monkeypatch
):
    def fail_upsert(table, df, batch_id):
        raise OSError("power cut")

    history_path = deliver("1.json", [click(0), click(None)])
    output_path = str(tmp_path / "totals")
    assert collect_rows(update_daily_page_totals(spark, history_path, output_path)) == [
        (DATES[0], "/", 1, 0, 10.0, 0.0)
    ]

    deliver("1.json", [click(0), click(None)])
    deliver(
        "2.json",
        [
            click(SECONDS_PER_DAY, None),
            click(5, duration_seconds=20, conversion_value=2.5),
        ],
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(VersionedTable, "upsert", fail_upsert)
        update_daily_page_totals(spark, history_path, output_path)
    for _ in range(2):
        totals = update_daily_page_totals(spark, history_path, output_path)
        assert_same_rows(
            totals,
            [(DATES[0], "/", 2, 1, 15.0, 2.5), (DATES[1], None, 1, 0, 10.0, 0.0)],
        )


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    backfill_window_metrics(
        make_dataframe(
            spark, [click(day * SECONDS_PER_DAY, "/old") for day in range(3)]
        ),
        str(tmp_path),
    )
    corrected_df = make_dataframe(
        spark, [click(0, "/new"), click(2 * SECONDS_PER_DAY - 1, "/new")]
    )
    table = backfill_window_metrics(corrected_df, str(tmp_path), DATES[1:])
    views = table.where("metric = 'page_views'").select("window_start", "item")
    assert_same_rows(
        views,
        [(timestamp_at(0), "/old"), (timestamp_at(2 * SECONDS_PER_DAY - 60), "/new")],
    )


def test_merge_is_idempotent_and_ignores_uncommitted_files(spark, tmp_path):
    existing_click = click(0, None)
    new_click = click(1)
    next_day_click = click(SECONDS_PER_DAY, conversion_value=4.0)
    payloads = [
        existing_click,
        new_click,
        new_click,
        next_day_click,
        click(None),
        click(2, user_id=None),
        TRUNCATED_JSON,
    ]
    messages = make_dataframe(
        spark, (make_message(*pair) for pair in enumerate(payloads)), MESSAGE_SCHEMA
    )
    store = ClickStore(spark, str(tmp_path))
    store.add(make_dataframe(spark, [existing_click, existing_click, click(None)]))
    # Simulate staged output left by a merge killed between task commit and job commit.
    staging_path = (
        tmp_path
        / "_temporary"
        / "0"
        / "task_202503080000_0001_m_000000"
        / f"event_date={DATES[0]}"
    )
    write_table(staging_path, [new_click], CLICK_SCHEMA, files=1)

    first_run = collect_rows(store.merge_topic(messages))
    second_run = collect_rows(store.merge_topic(messages))
    assert_same_rows(
        first_run,
        [(None, 1, 0, 1, 0.0), (DATES[0], 2, 1, 3, 0.0), (DATES[1], 0, 1, 1, 4.0)],
    )
    assert_same_rows(
        second_run,
        [(None, 1, 0, 1, 0.0), (DATES[0], 3, 0, 3, 0.0), (DATES[1], 1, 0, 1, 4.0)],
    )


def make_messages_df(spark, payloads):
    return make_dataframe(
        spark, (make_message(*pair) for pair in enumerate(payloads)), MESSAGE_SCHEMA
    )


def test_merge_shuffles_high_volume_dates_once_and_coalesces_low_volume_dates(
    spark, tmp_path, writes, capsys, monkeypatch
):
    monkeypatch.setattr(click_store, "SORT_ROWS", 100)
    clicks = [click(day * SECONDS_PER_DAY + n) for day in range(3) for n in range(400)]
    store = ClickStore(spark, str(tmp_path))
    store.add(make_dataframe(spark, clicks[20:400]))
    existing_files = set(tmp_path.glob("*/*.parquet"))
    writes.clear()
    small_partition_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "false",
    }
    with session_defaults(spark, small_partition_settings):
        report = store.merge_topic(make_messages_df(spark, clicks))
    assert_same_rows(
        report.select("event_date", "inserted"), zip(DATES, [20, 400, 400])
    )

    high_volume_df = next(df for path, df in writes if path == store.path)
    high_volume_df.explain()
    assert (capsys.readouterr().out.count("Exchange"), high_volume_df.count()) == (
        1,
        800,
    )
    assert [
        len(set(tmp_path.glob(f"event_date={day}/*.parquet")) - existing_files)
        for day in DATES
    ] == [1, 15, 15]


@pytest.mark.parametrize(
    "day", ["2025-03-09", "0001-01-01", "1582-10-10", "9999-12-31"]
)
def test_merge_inserts_missing_edge_case_clicks_once_for_high_volume_date(
    spark, tmp_path, day
):
    base_click = click(timestamp=f"{day}T12:00:00")
    sparse_click = dict.fromkeys(base_click) | {
        "timestamp": base_click["timestamp"],
        "user_id": "",
    }
    existing_clicks = [base_click, base_click, sparse_click, dict.fromkeys(base_click)]
    new_clicks = [
        sparse_click | {"city": ""},
        click(),
        *(base_click | {"duration_seconds": -n} for n in range(20)),
    ]
    skipped = [
        *existing_clicks,
        base_click | {"conversion_value": -0.0},
        base_click | {"user_id": None},
        "",
        None,
    ]
    store = ClickStore(spark, str(tmp_path))
    store.add(make_dataframe(spark, existing_clicks))
    for _ in range(2):
        store.merge_topic(make_messages_df(spark, new_clicks * 2 + skipped))
        assert_same_rows(
            store.read().select(*CLICK_FIELDS),
            make_dataframe(spark, existing_clicks + new_clicks),
        )


def test_merge_recovers_from_failure_after_writing_high_volume_dates(
    spark, tmp_path, monkeypatch
):
    def fail_write(df):
        raise OSError("power cut")

    store = ClickStore(spark, str(tmp_path))
    messages = make_messages_df(spark, map(click, [*range(20), SECONDS_PER_DAY]))
    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(dated, "_by_date", fail_write)
        store.merge_topic(messages)
    assert_same_rows(
        store.merge_topic(messages),
        [(DATES[0], 20, 0, 20, 0.0), (DATES[1], 0, 1, 1, 0.0)],
    )


def test_catch_up_reads_incrementally_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def insert_and_crash_once(store, messages):
        batch_sizes.append(messages.count())
        original_insert(store, messages)
        if len(batch_sizes) == 2:
            raise OSError("power cut")

    batch_sizes = []
    original_insert = ClickStore._insert_missing
    monkeypatch.setattr(ClickStore, "_insert_missing", insert_and_crash_once)
    store = ClickStore(spark, f"{tmp_path}/store")
    catch_up_args = (FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/progress")
    write_table(
        tmp_path / "topic",
        [make_message(n, click(n)) for n in range(5)],
        MESSAGE_SCHEMA,
    )
    assert collect_rows(store.catch_up(*catch_up_args)) == [(DATES[0], 0, 5, 5, 0.0)]
    write_table(
        tmp_path / "topic",
        [make_message(5, click(0)), make_message(6, click(6))],
        MESSAGE_SCHEMA,
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        store.catch_up(*catch_up_args)
    for _ in range(2):
        assert collect_rows(store.catch_up(*catch_up_args)) == [
            (DATES[0], 6, 0, 6, 0.0)
        ]
    assert batch_sizes == [5, 2, 2]


def test_unify_clicks_prefers_first_source_and_preserves_long_durations(
    spark, tmp_path
):
    reformatted_click = click(timestamp=f"{timestamp_at(0).isoformat()}.000")
    long_duration_click = click(1, duration_seconds=2**40)
    sources = {
        "new": make_dataframe(spark, [click(0)] * 2),
        "old": make_dataframe(
            spark, [reformatted_click, long_duration_click], LEGACY_CLICK_SCHEMA
        ),
    }
    assert_same_rows(
        unify_clicks(sources, str(tmp_path)),
        [(DATES[0], "new", 1, 1, 0.0), (DATES[0], "old", 1, 1, 0.0)],
    )
    table = spark.read.parquet(str(tmp_path / "unified_clicks"))
    assert table.columns == [*CLICK_FIELDS, "source"]
    actual = table.select("source", "city", "duration_seconds")
    assert_same_rows(actual, [("new", "Northtown", 10), ("old", None, 2**40)])
