"""Helpers for keeping intermediate results on shared storage so that they survive executor loss."""

import random
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from clickweir.session import is_single_machine

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class SharedPath:
    """A path on any Hadoop-compatible file system: HDFS, an object store or a mounted directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the absolute path, without scheme or authority."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def glob(self) -> list[str]:
        """Expand this path as a glob pattern and return the matches."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or []
        ]

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"{self._path} could not be moved to {target._path}.")

    def set_modified(self, epoch_seconds: int) -> None:
        self._files.setTimes(self._path, 1000 * epoch_seconds, -1)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured in `spark.checkpoint.dir`.

    If none is configured, a single-machine session falls back to a temporary directory. On a cluster this
    raises instead, because executors could not access that directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clickweir-")
        SharedPath(spark, checkpoint_dir).remove_at_exit()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory under the shared directory. It is deleted when the application exits."""
    scratch_dir = f"{get_shared_folder(spark)}/clickweir-{label}-{uuid.uuid4().hex}"
    path = SharedPath(spark, scratch_dir)
    path.make_folder()
    path.remove_at_exit()
    return scratch_dir


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate their lineage, preserving the partitioning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize `rows` to a scratch Parquet table and read it back, using the `reader` session if given.

    Use this for the lookup side of a join. Spark then knows the table's actual size and broadcasts it only if
    it is small. Otherwise both sides are plain shuffles, whose skewed partitions adaptive query execution can
    split; it can't when one side is still an aggregation on the join key.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def append_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that appends `rows` without committing files left over from other jobs.

    Hadoop stages all writes to a directory in the same location and commits everything there, including files
    from killed jobs. A random application attempt ID isolates this write from them.
    """
    attempt_id = random.SystemRandom().randrange(1, 2**31)
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
