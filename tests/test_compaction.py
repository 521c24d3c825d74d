"""Tests that click archive compaction reduces file counts and preserves rows across failures and concurrent appends."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from clickweir.cli import main
from clickweir.jobs import compaction
from clickweir.jobs.compaction import ClickArchive
from clickweir.plans.batch_jobs import ARCHIVE_CONTENTS_SQL, compact_click_archive
from clickweir.schema import CLICK_SCHEMA, MESSAGE_SCHEMA
from clickweir.sources.topic import FolderTopic, Start
from clickweir.streaming.consumer import Consumer
from clickweir.streaming.ingest import start_archiving
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import START, click, make_message, write_table

FIRST = START.date()
SECOND = START.date() + timedelta(days=1)


def append(folder, event_date, num_files: int) -> None:
    clicks = [click(n // 2) for n in range(20 * num_files)]
    write_table(
        folder / f"event_date={event_date or '__HIVE_DEFAULT_PARTITION__'}",
        clicks,
        CLICK_SCHEMA,
        num_files,
    )


def read_compacted_timestamps(folder, event_date) -> list[list[str]]:
    files = folder.glob(f"_compacted/*/clicks/event_date={event_date}/*.parquet")
    return [pq.ParquetFile(file).read()["timestamp"].to_pylist() for file in files]


def test_compacts_each_partition_to_one_file_and_preserves_clicks(
    spark, awkward_folder
):
    report = compact_click_archive(spark, awkward_folder)
    contents = report.select("event_date", "clicks", "distinct_clicks", "revenue")
    assert_matches_sql(contents, awkward_folder, ARCHIVE_CONTENTS_SQL)
    files_before, files_after = zip(
        *collect_rows(report.select("files_before", "files_after"))
    )
    assert max(files_before) > 1 and set(files_after) == {1}


def test_respects_target_file_size_and_skips_compacted_partitions(spark, tmp_path):
    for event_date, num_files in ((FIRST, 6), (SECOND, 1), (None, 2)):
        append(tmp_path, event_date, num_files)
    target_bytes = (
        sum(
            file.stat().st_size for file in (tmp_path / f"event_date={FIRST}").iterdir()
        )
        // 2
        + 1
    )
    archive = ClickArchive(spark, str(tmp_path))

    assert_same_rows(
        archive.compact(target_bytes).drop("bytes_before"),
        [(FIRST, 6, 2), (SECOND, 1, 1), (None, 2, 1)],
    )
    assert not list(tmp_path.glob(f"_compacted/*/clicks/event_date={SECOND}"))
    paths_before_rerun = set(tmp_path.rglob("*"))
    archive.compact(target_bytes)
    assert set(tmp_path.rglob("*")) == paths_before_rerun
    assert_same_rows(archive.read(), spark.read.parquet(str(tmp_path)))


@pytest.mark.parametrize("dates", [1, 3])
def test_writes_one_sorted_file_per_task_without_shuffle(
    spark, tmp_path, writes, capsys, dates
):
    for day_offset in range(dates):
        append(tmp_path, FIRST + timedelta(day_offset), 3)
    ClickArchive(spark, str(tmp_path)).compact()

    [compacted_df] = [df for path, df in writes if path.endswith("/clicks")]
    compacted_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert (
        len(
            {
                file.name.split("-")[1]
                for file in tmp_path.glob("_compacted/*/clicks/*/part-*")
            }
        )
        == dates
    )
    [timestamps] = read_compacted_timestamps(tmp_path, FIRST)
    assert len(timestamps) == 60 and timestamps == sorted(timestamps)


def test_splits_large_partition_evenly_regardless_of_input_files(spark, tmp_path):
    folder = tmp_path / f"event_date={FIRST}"
    write_table(folder, [click(n) for n in range(95)], CLICK_SCHEMA, files=9)
    write_table(folder, [click()] * 900, CLICK_SCHEMA, files=1)
    write_table(
        folder,
        [dict.fromkeys(click()), click(timestamp="", user_id="")] * 2,
        CLICK_SCHEMA,
        files=1,
    )
    write_table(folder, [], CLICK_SCHEMA, files=1)
    write_table(
        folder,
        [click(campaign="spring")],
        StructType([*CLICK_SCHEMA]).add("campaign", "string"),
        files=1,
    )
    (folder / "part-009.parquet").rename(folder / "part-004 100%+\xe9.parquet")
    archive = ClickArchive(spark, str(tmp_path))

    archive.compact(sum(file.stat().st_size for file in folder.iterdir()) // 4 + 1)
    assert [
        len(timestamps) for timestamps in read_compacted_timestamps(tmp_path, FIRST)
    ] == [250] * 4
    assert_same_rows(
        archive.read(), spark.read.parquet(str(tmp_path), mergeSchema=True)
    )


def test_marks_empty_files_as_replaced_without_writing_new_files(spark, tmp_path):
    write_table(tmp_path / f"event_date={FIRST}", [], CLICK_SCHEMA, files=4)
    archive = ClickArchive(spark, str(tmp_path))
    assert archive.compact(2 * archive.files().first().size).isEmpty()
    assert archive.files().isEmpty() and archive.replaced_files().count() == 4


def test_commits_output_of_multiple_jobs_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "NEW_FILES_PER_JOB", 1)
    dates = [
        FIRST + timedelta(day_offset)
        for day_offset in range(spark.sparkContext.defaultParallelism + 1)
    ]
    for event_date in dates:
        append(tmp_path, event_date, 2)
    archive = ClickArchive(spark, str(tmp_path))
    assert_same_rows(
        archive.compact().drop("bytes_before"),
        [(event_date, 2, 1) for event_date in dates],
    )
    assert len(list(tmp_path.glob("_compacted/*"))) == 1
    assert_same_rows(archive.read(), spark.read.parquet(str(tmp_path)))


def test_failure_and_concurrent_append_do_not_lose_or_duplicate_clicks(
    spark, tmp_path, monkeypatch
):
    def append_and_commit_once(archive, files, batch):
        if list(tmp_path.glob("_compacted/*/replaced")):
            raise OSError("interrupted")
        append(tmp_path, FIRST, 1)
        original_commit(archive, files, batch)

    append(tmp_path, FIRST, 3)
    append(tmp_path, SECOND, 3)
    archive = ClickArchive(spark, str(tmp_path))
    original_commit = ClickArchive._commit
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(compaction, "FILES_PER_TURN", 1)
        patch.setattr(ClickArchive, "_commit", append_and_commit_once)
        archive.compact()
    assert archive.read().count() == 140
    assert_same_rows(
        archive.compact().drop("bytes_before"), [(FIRST, 2, 1), (SECOND, 3, 1)]
    )
    assert_same_rows(archive.read(), spark.read.parquet(str(tmp_path)))


def test_archive_stream_resumes_after_compaction(spark, tmp_path):
    def archive_messages(offsets: range) -> list[tuple]:
        write_table(
            tmp_path / "topic",
            [make_message(n, click(n)) for n in offsets],
            MESSAGE_SCHEMA,
            len(offsets),
        )
        consumer = Consumer(
            spark,
            FolderTopic(f"{tmp_path}/topic"),
            f"{tmp_path}/live",
            Start.EARLIEST,
            catch_up=True,
        )
        clicks, _ = (output.result() for output in start_archiving(consumer))
        return collect_rows(clicks)

    folder = tmp_path / "live" / "click_archive"
    archive = ClickArchive(spark, str(folder))
    archive_messages(range(3))
    # Simulate a partial file left by a killed task.
    (folder / f"event_date={FIRST}" / "part-unfinished.parquet").write_bytes(b"PAR1")
    main(["compact", str(folder), "--list-replaced", f"{tmp_path}/replaced"])
    expected = archive_messages(range(3, 4))

    for (name,) in collect_rows(spark.read.text(f"{tmp_path}/replaced")):
        (folder / name).unlink()
    assert len(expected) == 4 and archive.files().count() == 2
    assert_same_rows(archive.read(), expected)
