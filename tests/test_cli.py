"""End-to-end CLI tests covering argument parsing, output tables and console output."""

import os
import signal
from threading import Timer

import pytest

from clickweir import cli
from clickweir.schema import CLICK_SCHEMA, LEGACY_CLICK_SCHEMA
from clickweir.sinks.versioned import VersionedTable
from clickweir.streaming.supervision import supervise
from tests.compare import assert_same_rows
from tests.samples import click, write_table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Yield a function that runs a CLI command, replacing `~` with `tmp_path`, and returns its stdout."""

    def run_command(line: str) -> str:
        cli.main(line.replace("~", str(tmp_path)).split())
        return capsys.readouterr().out

    write_table(
        tmp_path / "click_events.parquet",
        [click(0, "/a"), click(1, "/b"), click(2, "/a")],
        CLICK_SCHEMA,
        1,
    )
    run_command("publish ~/click_events.parquet --topic-folder ~/topic")
    yield run_command
    assert not spark.streams.active


def test_peek_tail_and_page_counts_read_published_clicks(spark, run, tmp_path):
    assert run("peek --topic-folder ~/topic --count 2").count('"page_url"') == 2
    run("tail --topic-folder ~/topic --start earliest --seconds 1 --values-only")
    assert "/b" in run(
        "live page-counts --topic-folder ~/topic --output ~/job --start earliest --catch-up --console"
    )
    assert_same_rows(
        VersionedTable.open(spark, f"{tmp_path}/job/page_counts").read(),
        [("/a", 2), ("/b", 1)],
    )
    assert "/b" in run("show ~/job/page_counts")


def test_show_prints_rows_in_order_without_truncating_values(run, tmp_path):
    long_url = "/z" + "-long" * 30
    write_table(tmp_path / "more", [click(5, long_url)] * 3, CLICK_SCHEMA, 1)
    run("publish ~/more --topic-folder ~/topic")
    run("order ~/topic ~/ordered")
    run(
        "live page-views --topic-folder ~/ordered --parse-tasks 2 --output ~/job --start earliest --catch-up"
    )
    output = run("show ~/job/page_views --rows 2")
    assert output.index(long_url) < output.index("/a") and "/b" not in output


def test_sigint_stops_live_analysis_gracefully(run, monkeypatch):
    def supervise_until_interrupted(queries, *limits):
        supervised_queries.extend(queries)
        Timer(1, os.kill, [os.getpid(), signal.SIGINT]).start()
        supervise(queries, *limits)

    supervised_queries = []
    original_handler = signal.getsignal(signal.SIGINT)
    monkeypatch.setattr(
        "clickweir.streaming.supervision.supervise", supervise_until_interrupted
    )
    run("live analysis --topic-folder ~/topic --output ~/job")
    assert [query.exception() for query in supervised_queries] == [None] * 3
    assert signal.getsignal(signal.SIGINT) is original_handler


def test_batch_commands_write_output_tables(spark, run, tmp_path):
    (tmp_path / "history").mkdir()
    (tmp_path / "history" / "a.json").write_text(
        '{"timestamp": "2025-03-01T10:00:00", "page_url": "/old"}\n'
    )
    write_table(tmp_path / "legacy", [click(0, "/a")], LEGACY_CLICK_SCHEMA)
    assert "/a" in run("analyze ~/legacy ~/out --parquet")
    run("clean ~/click_events.parquet ~/out")
    assert "/a" in run("analyze ~/out/clean_clicks ~/out --parquet")
    assert "/old" in run("analyze ~/history ~/out")
    assert "by_user" in run("erase ~/legacy ~/out ~/click_events.parquet")
    run("page-totals ~/history ~/out")
    run(
        "backfill ~/click_events.parquet ~/out --table page-summaries --dates 2025-03-08"
    )
    run("merge ~/out/store --topic-folder ~/topic")
    run("unify ~/click_events.parquet ~/history ~/legacy ~/out")
    run("query page_transitions ~ --output ~/out/moves")
    expected_counts = {"entry_pages": 1, "daily_page_totals/*": 1, "page_summaries": 2}
    expected_counts |= {"store": 3, "unified_clicks": 4, "moves": 2}
    assert {
        table: spark.read.parquet(f"{tmp_path}/out/{table}").count()
        for table in expected_counts
    } == expected_counts


def test_streaming_score_and_alert_jobs_use_historical_clicks(spark, run, tmp_path):
    stream_args = "--topic-folder ~/topic --output ~/job --start earliest --catch-up"
    run("train ~/click_events.parquet ~/model --before 2025-04-01")
    run(f"score ~/model {stream_args}")
    run(f"alerts ~/click_events.parquet {stream_args}")
    for table in ("conversion_scores", "bounce_alerts"):
        assert spark.read.parquet(f"{tmp_path}/job/{table}/*").count() == 1


@pytest.mark.parametrize(
    "line", ["", "peek", "live analysis --brokers b", "query no_such_query data"]
)
def test_invalid_commands_exit_with_usage_error(line):
    with pytest.raises(SystemExit, match="2"):
        cli.main(line.split())
