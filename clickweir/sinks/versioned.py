"""A versioned Parquet sink for streaming upserts, for clusters without a table format that supports MERGE.

Each micro-batch writes its own directory, which is committed once Spark writes the `_SUCCESS` marker. Writes are
therefore atomic and idempotent: readers never see a partial batch, an interrupted batch is rewritten on retry, and
replaying a committed batch leaves the table unchanged.
"""

import re
import time
from collections.abc import Collection, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickweir.operators.ranking import top_per_group
from clickweir.storage import SharedPath

VERSION_FOLDER_PATTERN = r"/batches-(\d+)-(\d+)/(?:section=[^/]+/)?[^/]+$"
KEY_METADATA = {"is_key": True}
MAX_READ_SECONDS = 3600


class Version(NamedTuple):
    """A directory with the merged output of batches `first` to `last`. It is a full snapshot if `first` is 0."""

    first: int
    last: int


class VersionedTable:
    """A single-writer table stored under `path`, with `key` as its primary key.

    Compaction is tiered: every `fold_every` versions are compacted into one, then every `fold_every` of those, and
    so on. Read amplification (directories scanned) and write amplification (rewrites per row) both grow
    logarithmically with the number of batches.

    Superseded versions are retained for `keep_seconds`, so cleanup never breaks a read that finishes within that
    time. If `section`, a numeric expression derived from the key, is given, each version is partitioned by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType,
        fold_every: int = 8,
        keep_seconds: float = MAX_READ_SECONDS,
        section: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema
        self.fold_every = fold_every
        self.keep_seconds = keep_seconds
        self.section = section
        # Time at which each version created by this writer was last active.
        self._last_current: dict[Version, float] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table, reading its schema and key columns from the Parquet metadata."""
        table = cls(spark, path, [], StructType())
        if not (versions := table._versions()):
            raise FileNotFoundError(f"No version of {path} has been written yet.")
        schema = spark.read.parquet(table._folder(versions[-1])).schema
        return cls(
            spark,
            path,
            [field.name for field in schema if field.metadata == KEY_METADATA],
            schema,
        )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        if versions := self._versions():
            return self._rows(versions)
        return self._files([])

    def read_sections(self, sections: Collection[int]) -> DataFrame:
        """Read only the given `section` partitions. A key may appear once per uncompacted version."""
        paths = (
            f"{self._folder(version)}/section={n}"
            for version in self._versions()
            for n in sections
        )
        return self._files(
            [path for path in paths if SharedPath(self.spark, path).exists()]
        )

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the entire table with `rows`."""
        self._commit(rows, Version(0, batch_id), self._versions())

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Update rows with matching keys and insert the rest. Keys must be unique within `rows`."""
        versions, span = self._versions(), 1
        while (batch_id + 1) % (span * self.fold_every) == 0:
            span *= self.fold_every
        to_compact = [
            version
            for version in versions
            if batch_id - span < version.first <= version.last < batch_id
        ]
        if to_compact:
            rows = self._newest(
                self._with_batch(to_compact).unionByName(
                    rows.withColumn("_batch", F.lit(batch_id))
                )
            )
        self._commit(
            rows,
            Version(to_compact[0].first if to_compact else batch_id, batch_id),
            versions,
        )

    def _commit(
        self, rows: DataFrame, version: Version, previous_versions: list[Version]
    ) -> None:
        last_batch_id = previous_versions[-1].last if previous_versions else -1
        if version.last < last_batch_id:
            raise ValueError(
                f"{self.path} already holds batch {last_batch_id}, but batch {version.last} was delivered. "
                "The table and the stream's saved progress don't belong together."
            )
        if version.last == last_batch_id:
            # Streaming state is only committed as the batch is consumed, so a replayed batch must still run.
            rows.write.format("noop").mode("overwrite").save()
            return
        for column in self.key:
            rows = rows.withMetadata(column, KEY_METADATA)
        if self.section is None:
            rows.write.parquet(self._folder(version), "overwrite")
        else:
            rebalanced_df = rows.withColumn("section", self.section).hint(
                "rebalance", "section"
            )
            rebalanced_df.write.parquet(self._folder(version), "overwrite", "section")
        self._retire(version, previous_versions)

    def _retire(self, new_version: Version, previous_versions: list[Version]) -> None:
        """Delete superseded versions created by this writer once their retention period has expired."""
        now = time.monotonic()
        self._last_current |= dict.fromkeys(
            {new_version, *(self._last_current.keys() & previous_versions)}, now
        )
        for version in [
            v
            for v, last_active in self._last_current.items()
            if now - last_active > self.keep_seconds
        ]:
            SharedPath(self.spark, self._folder(version)).remove()
            del self._last_current[version]

    def _versions(self) -> list[Version]:
        """List the committed versions that have not been superseded, oldest first."""
        markers = SharedPath(self.spark, f"{self.path}/batches-*/_SUCCESS").glob()
        committed = [
            Version(*map(int, re.search(VERSION_FOLDER_PATTERN, marker).groups()))
            for marker in markers
        ]
        active: list[Version] = []
        for version in sorted(committed, key=lambda version: version.last):
            active = [older for older in active if older.last < version.first] + [
                version
            ]
        return active

    def _rows(self, versions: Sequence[Version]) -> DataFrame:
        """Merge `versions`, keeping the latest row per key.

        The oldest version holds most rows, so it is only anti-joined against later changes rather than deduplicated.
        """
        base_df = self._scan(versions[:1])
        if len(versions) == 1:
            return base_df
        changes_df = self._newest(self._with_batch(versions[1:]))
        join_condition = [
            base_df[column].eqNullSafe(changes_df[column]) for column in self.key
        ]
        return base_df.join(changes_df, join_condition, "left_anti").unionByName(
            changes_df
        )

    def _with_batch(self, versions: Sequence[Version]) -> DataFrame:
        batch_id = F.regexp_extract(
            "_metadata.file_path", VERSION_FOLDER_PATTERN, 2
        ).cast("bigint")
        return self._scan(versions).withColumn("_batch", batch_id)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return top_per_group(rows, self.key, [F.desc("_batch")], 1, "_age").drop(
            "_batch", "_age"
        )

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self._files([self._folder(version) for version in versions])

    def _files(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _folder(self, version: Version) -> str:
        return f"{self.path}/batches-{version.first:010d}-{version.last:010d}"
