"""Tests for lossless WARC round trips, and for the capture index against a Python sort. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from clickweir.llm.capture_index import (
    capture_histories,
    fetch_history,
    find_captures,
    merge_runs,
    url_key,
    write_index,
)
from clickweir.llm.warc import read_archives, resolve_revisits, write_archives
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents

FORGED_RECORD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def make_pages(spark, rows):
    url = F.when(
        F.col("doc_id") != 2,
        F.concat(F.lit("http://a.example/\r\n \xe9"), F.col("doc_id")),
    )
    return (
        make_documents(spark, rows)
        .withColumn("url", url)
        .withColumnsRenamed({"doc_id": "page_id", "text": "html"})
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_pages_round_trip_and_revisits_refer_to_highest_page_id(
    spark, tmp_path, min_revisit_bytes
):
    random_text = random.Random(0).randbytes(200_000).hex()
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, FORGED_RECORD, random_text, "one", *["hot page"] * 30]
        ),
        (None, random_text),
        (38, "hot page"),
    ]
    archives_df = write_archives(
        make_pages(spark, rows), str(tmp_path), min_revisit_bytes, archive_bytes=2_000
    )
    records_df = resolve_revisits(read_archives(archives_df))

    expected = []
    for page_id, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            n for n, other in rows if n is not None and (other or "") == (html or "")
        )
        is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        expected.append((page_id, payload, len(payload), digest, *type_and_ref))
    columns = (
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert_same_rows(records_df.select(*columns), expected)
    assert {row.path for row in archives_df.collect()} == {
        str(path) for path in tmp_path.iterdir()
    }
    assert archives_df.count() > 3


def test_record_supports_random_access_by_offset(spark, tmp_path):
    pages_df = make_pages(spark, [(1, "<p>\xe9</p>")]).withColumn(
        "fetched", F.timestamp_seconds(F.lit(1_741_487_400))
    )
    [record] = read_archives(
        write_archives(pages_df, tmp_path.as_uri(), time="fetched")
    ).collect()
    gzip_member = next(tmp_path.iterdir()).read_bytes()[record.offset :][
        : record.length
    ]
    header, http, body, rest = gzip.decompress(gzip_member).split(b"\r\n\r\n")
    lines = header.decode().split("\r\n")
    assert (
        lines[:2] == ["WARC/1.1", "WARC-Type: response"]
        and "WARC-Date: 2025-03-09T02:30:00Z" in lines
    )
    assert "WARC-Target-URI: http://a.example/%0D%0A%20%C3%A91" in lines
    assert f"Content-Length: {len(http) + 4 + len(body)}" in lines and (
        body.decode(),
        rest,
    ) == ("<p>\xe9</p>", b"")


def test_fetch_history_resolves_payloads_stored_under_other_urls(spark, tmp_path):
    menu_url = "http://a.example/caf\xe9 menu"
    mirror_url = "http://b.example/"
    rows = [
        (1, menu_url, "old", 10),
        (2, menu_url, "new", 20),
        (3, mirror_url, "old", 30),
        (4, mirror_url, "other", 30),
    ]
    crawl_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, second long"
    )
    archives_df = write_archives(
        crawl_df.withColumn("at", F.timestamp_seconds("second")),
        f"{tmp_path}/warc",
        time="at",
    )
    write_index(read_archives(archives_df, with_payloads=False), f"{tmp_path}/index")

    history_df = fetch_history(spark, f"{tmp_path}/index", menu_url).select(
        "page_id", "record_type", "payload", "refers_to"
    )
    assert_same_rows(
        history_df, [(1, "revisit", b"old", 3), (2, "response", b"new", None)]
    )


def test_truncated_archive_raises_error(spark, tmp_path):
    archives_df = write_archives(make_pages(spark, [(1, "text")]), str(tmp_path))
    archive_path = Path(archives_df.first().path)
    archive_path.write_bytes(archive_path.read_bytes()[:-20])
    with pytest.raises(PythonException, match="ends within the record"):
        read_archives(archives_df).collect()


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://user@www.Shop.example:443/A?b=2&a=1#top", "example,shop)/a?a=1&b=2"),
        ("http://shop.example:8080", "example,shop:8080)/"),
        ("http://[broken/ x", "http://[broken/%20x"),
        (None, "-"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_index_is_globally_sorted_across_runs_and_ranges(spark, tmp_path):
    rng = random.Random(0)
    urls = ["http://hot.example/"] * 10 + ["https://www.hot.example", None]
    urls += [f"http://{n}.example/a" for n in range(20)]
    dates = [None, *(f"2025-03-{day:02d}T10:00:00Z" for day in range(1, 9))]
    rows = [
        (rng.choice(urls), rng.choice(dates), f"file-{n % 3}", n * 7)
        for n in range(900)
    ]
    rows += rows[:2]
    records_df = spark.createDataFrame(
        rows, "url string, date string, path string, offset long"
    ).repartition(4)
    index = collect_rows(
        capture_histories(records_df, run_rows=40, range_rows=50).orderBy("position")
    )

    timestamps = {
        date: date and date[:10].replace("-", "") + "100000" for date in dates
    }
    sorted_rows = sorted(
        (url_key(url), timestamps[date] or "-", *location)
        for url, date, *location in rows
    )
    keys = [row[0] for row in sorted_rows]
    assert index == [
        (*row, n, n - keys.index(row[0]), Counter(keys)[row[0]])
        for n, row in enumerate(sorted_rows)
    ]

    write_index(records_df, f"{tmp_path}/index", run_rows=40, range_rows=50)
    files = sorted(
        tmp_path.glob("index/*/*.parquet"),
        key=lambda file: int(file.parent.name.removeprefix("range=")),
    )
    assert [
        tuple(row.values())
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ] == sorted_rows
    history_df = find_captures(spark, f"{tmp_path}/index", "HTTP://hot.example#top")
    assert collect_rows(history_df) == [
        row for row in sorted_rows if row[0] == "example,hot)/"
    ]
    write_index(records_df.limit(0), f"{tmp_path}/none")
    assert find_captures(spark, f"{tmp_path}/none", None).isEmpty()
