"""Build and query an index of web archive captures, globally sorted by URL key and then by timestamp.

The index is built with an external merge sort. Each task sorts its captures into runs of bounded length. Splitters
partition the key space into ranges of roughly equal size, dividing each run into slices. Each range's slices are then
merged with a loser tree. Sort keys end with the record's path and offset, so a single URL can span many ranges.
"""

import bisect
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby, islice
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.llm.tasks import long_array, map_rows, materialize
from clickweir.llm.warc import URI_SAFE_CHARS, read_captures, resolve_revisits
from clickweir.operators.skew import shuffle_partitions

RUN_ROWS = 100_000
RANGE_ROWS = 250_000
SAMPLES_PER_RANGE = 16
DEFAULT_PORTS = {"http": 80, "https": 443}

_SLICE_SCHEMA = pa.schema({"range": pa.int32(), "lines": pa.string()})
_ENTRY_SCHEMA = pa.schema(
    {"range": pa.int32(), "place": pa.int64(), "line": pa.string()}
)
_CAPTURE_SCHEMA = pa.schema({"url_key": pa.string(), "timestamp": pa.string()})
_INDEX_SCHEMA = (
    "url_key string, timestamp string, path string, offset bigint, range int"
)


def url_key(url: str | None) -> str:
    """Canonicalize a URL to a SURT-style key, such as `com,example)/a?x=1&y=2`, shared by equivalent URLs.

    Lowercases the URL, drops the scheme, user info, `www`, default port and fragment, and sorts the query parameters.
    Input without a host is lowercased but not restructured. Keys are never empty and contain no whitespace or
    control characters.
    """
    key = (url or "").strip().lower()
    try:
        parts = urlsplit(key)
        if parts.hostname:
            host = ",".join(
                reversed(re.sub(r"^www\d*\.", "", parts.hostname).strip(".").split("."))
            )
            port = (
                f":{parts.port}"
                if parts.port not in (None, DEFAULT_PORTS.get(parts.scheme))
                else ""
            )
            query = (
                "?" + "&".join(sorted(parts.query.split("&"))) if parts.query else ""
            )
            key = f"{host}{port}){parts.path or '/'}{query}"
    except ValueError:
        pass
    return re.sub(r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02x}", key) or "-"


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree (Knuth, TAOCP 5.4.1). The merge is stable: ties go to the earlier run.

    Each internal node stores the loser of its comparison, so replacing the winner takes one comparison per level.
    """
    iterators = [iter(run) for run in runs]

    def read_next(run_index: int) -> tuple:
        return next(
            ((False, item, run_index) for item in islice(iterators[run_index], 1)),
            (True, None, run_index),
        )

    n_runs = len(iterators)
    winners = [None] * n_runs + [read_next(run_index) for run_index in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, item, run_index = winners[1] if iterators else (True, None, None)
    while not is_exhausted:
        yield item
        winner = read_next(run_index)
        node = (n_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
        is_exhausted, item, run_index = winner


def capture_histories(
    records: DataFrame, run_rows: int = RUN_ROWS, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Index records with a `url`, an ISO `date`, a `path` and an `offset`, as returned by `read_archives`.

    Returns `url_key`, the 14-digit `timestamp`, `path`, `offset`, `position` (zero-based, in the whole index),
    `capture` (zero-based, within the URL key) and `captures` (the count for the URL key). Ties are broken by path and
    offset. A null url gets the key `-`, a null date gets the timestamp `-`, and duplicate rows each get their own
    position. `records` is scanned three times.
    """
    entries = materialize(_merge_sort_captures(records, run_rows, range_rows))
    range_sizes = dict(entries.groupBy("range").count().collect())
    range_starts = long_array(
        accumulate(
            (range_sizes.get(i, 0) for i in range(max(range_sizes, default=0))),
            initial=0,
        )
    )
    index = entries.withColumn(
        "position", range_starts[F.col("range")] + F.col("place")
    ).drop("range", "place")
    url_stats = materialize(
        index.groupBy("url_key").agg(
            F.min("position").alias("first"), F.count("*").alias("captures")
        )
    )
    return index.join(url_stats, "url_key").select(
        *index.columns, F.expr("position - first AS capture"), "captures"
    )


def write_index(
    records: DataFrame,
    folder: str,
    run_rows: int = RUN_ROWS,
    range_rows: int = RANGE_ROWS,
) -> None:
    """Write the captures of `capture_histories` to a new Parquet table, with one sorted file per `range` partition."""
    entries = _merge_sort_captures(records, run_rows, range_rows).sortWithinPartitions(
        "range", "place"
    )
    entries.drop("place").write.partitionBy("range").parquet(folder)


def find_captures(spark: SparkSession, folder: str, url: str | None) -> DataFrame:
    """Look up the captures of a URL and its equivalents in a saved index. Only the ranges around its key are read."""
    keys = [url_key(url), url_key(quote(url or "", URI_SAFE_CHARS))]
    return (
        _read_index(spark, folder)
        .where(F.col("url_key").isin(keys))
        .orderBy("timestamp", "path", "offset")
    )


def fetch_history(spark: SparkSession, folder: str, url: str | None) -> DataFrame:
    """Read the records and payloads for `find_captures`, resolving revisits even if they refer to another URL."""
    records = materialize(read_captures(find_captures(spark, folder, url)))
    revisit_targets = (
        records.select("refers_to_url", "refers_to_date").dropna().distinct()
    )
    keys = materialize(
        map_rows(
            revisit_targets,
            lambda rows: (
                (url_key(target_url), _format_timestamp(date))
                for target_url, date in rows
            ),
            _CAPTURE_SCHEMA,
        )
    )
    return resolve_revisits(
        records,
        read_captures(_read_index(spark, folder).join(keys, keys.columns, "left_semi")),
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(folder).drop("range")


def _merge_sort_captures(
    records: DataFrame, run_rows: int, range_rows: int
) -> DataFrame:
    """Return each capture's index fields, its `range` and its sort position within that range (`place`)."""
    captures = records.select("url", "date", "path", "offset")
    sort_runs = partial(
        _partition_sorted_runs,
        splitters=_sample_range_boundaries(captures, range_rows),
        run_rows=run_rows,
    )
    slices = (
        map_rows(captures, sort_runs, _SLICE_SCHEMA)
        .repartition("range")
        .sortWithinPartitions("range")
    )
    fields = F.split("line", "\t")
    return map_rows(slices, _merge_ranges, _ENTRY_SCHEMA).select(
        *(
            fields[i].alias(name)
            for i, name in enumerate(("url_key", "timestamp", "path"))
        ),
        fields[3].cast("bigint").alias("offset"),
        "range",
        "place",
    )


def _format_timestamp(date: str | None) -> str:
    return re.sub("[^0-9]", "", date or "")[:14] or "-"


def _format_index_line(
    url: str | None, date: str | None, path: str, offset: int
) -> str:
    """Format a tab-separated index line. Tabs sort before all field characters, so lines sort field by field."""
    return f"{url_key(url)}\t{_format_timestamp(date)}\t{path}\t{offset:019d}"


def _sample_range_boundaries(captures: DataFrame, range_rows: int) -> list[str]:
    """Estimate balanced range boundaries from a few samples per range. They affect only the partitioning."""
    n_captures = captures.count()
    n_ranges = max(
        n_captures // range_rows + 1, shuffle_partitions(captures.sparkSession)
    )
    sample_size = n_ranges * SAMPLES_PER_RANGE
    sample = captures.where(
        F.pmod(F.xxhash64("path", "offset"), F.lit(max(n_captures, 1))) < sample_size
    ).limit(2 * sample_size)
    lines = sorted(_format_index_line(*row) for row in sample.collect())
    return lines[:: max(len(lines) // n_ranges, 1)][1:]


def _partition_sorted_runs(
    rows: Iterator[tuple], splitters: list[str], run_rows: int
) -> Iterator[tuple]:
    while run := sorted(_format_index_line(*row) for row in islice(rows, run_rows)):
        for range_id, lines in groupby(run, partial(bisect.bisect, splitters)):
            yield range_id, "\n".join(lines)


def _merge_ranges(slices: Iterator[tuple]) -> Iterator[tuple]:
    for range_id, runs in groupby(slices, itemgetter(0)):
        for position, line in enumerate(
            merge_runs([lines.split("\n") for _, lines in runs])
        ):
            yield range_id, position, line
