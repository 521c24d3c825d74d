"""Compact small files in a date-partitioned click archive while allowing concurrent reads and appends.

A compaction writes its output under `_compacted`, followed by a manifest of the replaced files. It commits only once
the manifest is complete, so an interrupted compaction has no effect. Concurrently appended files are not in the
manifest. Nothing is deleted: plain Parquet readers skip `_compacted` and read the same clicks from the original files.
"""

import uuid
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, islice, pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir.functions.times import EVENT_DATE
from clickweir.schema import CLICK_FIELDS, CLICK_SCHEMA
from clickweir.session import session_defaults
from clickweir.storage import SharedPath, stored

TARGET_BYTES = 128 << 20
# Dates are compacted and committed in batches ("turns") of about this many files, to limit the work lost on failure.
FILES_PER_TURN = 100_000
COMPACTED = "_compacted"
FILE_NAME = rf"(?:{COMPACTED}/[^/]+/clicks/)?{EVENT_DATE}=([^/]+)/[^/]+$"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Every task receives its job's full plan, so limit a job to this many output files, or one per core on larger clusters.
NEW_FILES_PER_JOB = 64
# Spark would otherwise run a union of single partitions as one task and recompile the same generated code for each.
SEPARATE_TASKS = {
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


class ClickArchive:
    """A click archive at `path`, written by batch appends or a stream. Concurrent compactions are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        """Read the clicks with their `event_date`, without opening replaced files."""
        return self._scan(self.files()).withColumn(
            EVENT_DATE, _extract_partition_date("_metadata.file_path").try_cast("date")
        )

    def files(self) -> DataFrame:
        """List the relative path (`name`), `event_date` and `size` of each file that hasn't been replaced."""
        files = self._listing([self.path])
        if batch_paths := self._turns():
            files = files.union(
                self._listing([f"{batch_path}/clicks" for batch_path in batch_paths])
            )
        return files.join(self._replaced(batch_paths), "name", "left_anti")

    def replaced_files(self) -> DataFrame:
        """List the `name` of each replaced file. The archive's owner may delete them once all readers use `read`."""
        return self._replaced(self._turns())

    def compact(self, target_bytes: int = TARGET_BYTES) -> DataFrame:
        """Compact small files and return `files_before`, `bytes_before` and `files_after` per `event_date`.

        A partition is skipped unless it has new small files and compaction would reduce its file count. Compacted
        files are rewritten only if under half the target size, so a late click doesn't rewrite a large partition.
        """
        if target_bytes < 1:
            raise ValueError("The target size must be positive.")
        before = stored(self.files())
        is_new = ~F.col("name").startswith(COMPACTED)
        small_files = before.where(
            F.col("size") < F.when(is_new, target_bytes).otherwise(target_bytes // 2)
        )
        days = small_files.groupBy(_extract_partition_date("name").alias("day")).agg(
            F.count("*").alias("files"),
            F.ceil(F.sum("size") / target_bytes).alias("merged"),
            F.max(is_new).alias("new"),
        )
        for batch in _batch_days(
            sorted(days.where("new AND merged < files").collect())
        ):
            self._merge(
                small_files.where(
                    _extract_partition_date("name").isin([row.day for row in batch])
                ),
                batch,
            )

        stats_before = before.groupBy(EVENT_DATE).agg(
            F.count("*").alias("files_before"), F.sum("size").alias("bytes_before")
        )
        return stored(
            join_reports_by_date(
                stats_before,
                self.files().groupBy(EVENT_DATE).agg(F.count("*").alias("files_after")),
            )
        )

    def contents(self) -> DataFrame:
        """Return `clicks`, `distinct_clicks` and `revenue` per `event_date`. Compaction preserves all three."""
        click_counts = self.read().groupBy(EVENT_DATE, *CLICK_FIELDS).count()
        return click_counts.groupBy(EVENT_DATE).agg(
            F.sum("count").alias("clicks"),
            F.count("*").alias("distinct_clicks"),
            F.sum(F.coalesce("conversion_value", F.lit(0.0)) * F.col("count")).alias(
                "revenue"
            ),
        )

    def _merge(self, files: DataFrame, days: Sequence[Row]) -> None:
        """Compact and commit a batch. One task writes each output file directly from its inputs, avoiding a shuffle."""
        batch_path = f"{self.path}/{COMPACTED}/{uuid.uuid4().hex}"
        outputs = self._new_files(files, days)
        with session_defaults(self.spark, SEPARATE_TASKS):
            while job_outputs := list(
                islice(
                    outputs,
                    max(NEW_FILES_PER_JOB, self.spark.sparkContext.defaultParallelism),
                )
            ):
                sorted_clicks = reduce(
                    DataFrame.union, job_outputs
                ).sortWithinPartitions(EVENT_DATE, "timestamp")
                sorted_clicks.write.parquet(
                    f"{batch_path}/clicks", "append", EVENT_DATE
                )
        self._commit(files, batch_path)

    def _new_files(self, files: DataFrame, days: Sequence[Row]) -> Iterator[DataFrame]:
        """Yield a single-partition DataFrame for each output file."""
        schema = self._scan(files).schema
        names_by_day = defaultdict(list)
        for day, name in files.select(
            _extract_partition_date("name"), "name"
        ).collect():
            names_by_day[day].append(name)
        for row in days:
            clicks = self._open(names_by_day[row.day], schema)
            for split in (
                self._equal_shares(clicks, row.merged) if row.merged > 1 else [clicks]
            ):
                yield split.withColumn(EVENT_DATE, F.lit(row.day)).coalesce(1)

    def _equal_shares(self, clicks: DataFrame, count: int) -> list[DataFrame]:
        """Divide `clicks` into `count` contiguous splits in file order. Each split reads only the files it overlaps.

        Splits are balanced by row count, not bytes: duplicates compress to almost nothing on disk, but not in a task.
        """
        row_counts = clicks.groupBy("_metadata.file_path").count()
        row_counts = sorted(
            row_counts.select(
                F.regexp_extract("file_path", FILE_NAME, 0), "count"
            ).collect()
        )
        if not row_counts:
            return [clicks]
        names = [unquote(name) for name, _ in row_counts]
        *offsets, total_rows = accumulate(
            (num_rows for _, num_rows in row_counts), initial=0
        )
        splits = []
        for start, end in pairwise(
            sorted({total_rows * i // count for i in range(count + 1)})
        ):
            first = bisect(offsets, start) - 1
            last = bisect(offsets, end - 1) - 1
            parts = (
                [self._open(interior_files, clicks.schema)]
                if (interior_files := names[first + 1 : last])
                else []
            )
            for file_index in {first, last}:
                position = offsets[file_index] + F.col("_metadata.row_index")
                parts.append(
                    self._open([names[file_index]], clicks.schema).where(
                        position.between(start, end - 1)
                    )
                )
            splits.append(reduce(DataFrame.union, parts))
        return splits

    def _commit(self, files: DataFrame, turn: str) -> None:
        files.select("name").write.parquet(f"{turn}/replaced")

    def _turns(self) -> list[str]:
        markers = SharedPath(
            self.spark, f"{self.path}/{COMPACTED}/*/replaced/_SUCCESS"
        ).glob()
        return [marker.removesuffix("/replaced/_SUCCESS") for marker in markers]

    def _replaced(self, turns: Sequence[str]) -> DataFrame:
        return self.spark.read.schema("name string").parquet(
            *(f"{batch_path}/replaced" for batch_path in turns)
        )

    def _listing(self, folders: list[str]) -> DataFrame:
        """List the data files under `folders`. For a streaming sink, Spark lists only committed files."""
        listing = self.spark.read.load(
            folders, "binaryFile", recursiveFileLookup=True, ignoreMissingFiles=True
        )
        return listing.where(F.col("path").rlike(FILE_NAME)).select(
            F.regexp_extract("path", FILE_NAME, 0).alias("name"),
            _extract_partition_date("path").try_cast("date").alias(EVENT_DATE),
            F.col("length").alias("size"),
        )

    def _scan(self, files: DataFrame) -> DataFrame:
        """Read `files` with schema merging. The file list is collected because Spark needs it to plan the scan."""
        names = [name for (name,) in files.select("name").collect()]
        return self._open(names, None if names else CLICK_SCHEMA)

    def _open(self, names: Sequence[str], schema: StructType | None) -> DataFrame:
        reader = (
            self.spark.read.schema(schema)
            if schema
            else self.spark.read.option("mergeSchema", True)
        )
        with session_defaults(
            self.spark, {LISTING_TASKS: str(self.spark.sparkContext.defaultParallelism)}
        ):
            return reader.parquet(*(f"{self.path}/{name}" for name in names))


def join_reports_by_date(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two reports on `event_date`. The join is null-safe to include clicks without a valid timestamp."""
    right = right.withColumnRenamed(EVENT_DATE, "same_date")
    return left.join(right, F.col(EVENT_DATE).eqNullSafe(F.col("same_date"))).drop(
        "same_date"
    )


def _extract_partition_date(path: str) -> Column:
    """Extract the `event_date` partition value from a file path, as a string."""
    return F.regexp_extract(path, FILE_NAME, 1)


def _batch_days(days: Sequence[Row]) -> Iterator[list[Row]]:
    batch, file_count = [], 0
    for row in days:
        if batch and file_count + row.files > FILES_PER_TURN:
            yield batch
            batch, file_count = [], 0
        batch.append(row)
        file_count += row.files
    if batch:
        yield batch
