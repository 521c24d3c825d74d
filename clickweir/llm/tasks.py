"""Helpers for running this package's code on executors and materializing intermediate tables in shared storage."""

import io
import json
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickweir.session import session_defaults
from clickweir.storage import SharedPath, create_scratch_folder, stored

# Processing a batch takes roughly 20 times its size in memory.
BATCH_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Upstream shuffle files are never read again once a table is written.
RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_prepared_contexts = weakref.WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to executors, and limit the Arrow batch size unless the session already sets it."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-tasks.zip"
    SharedPath(spark, path).write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's Arrow batches through `func`."""
    prepare_executors(rows.sparkSession)
    return rows.mapInArrow(func, from_arrow_schema(schema))


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], list], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each non-empty batch. It must return columns matching `schema`."""
    return map_partitions(
        rows,
        lambda batches: (
            pa.record_batch(func(batch), schema=schema)
            for batch in batches
            if len(batch)
        ),
        schema,
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def iter_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pack a stream of rows into batches of bounded size."""
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += sum(
            len(value) + 8 if isinstance(value, (str, bytes, list)) else 8
            for value in row
        )
        if size >= BATCH_BYTES:
            yield pa.record_batch(
                [list(column) for column in zip(*pending)], schema=schema
            )
            pending, size = [], 0
    if pending:
        yield pa.record_batch([list(column) for column in zip(*pending)], schema=schema)


def map_rows(
    rows: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows, as tuples, through `func`."""
    return map_partitions(
        rows, lambda batches: iter_batches(func(iter_rows(batches)), schema), schema
    )


def long_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array sent to the JVM in one call; `lit` would make one call per element."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "array<bigint>"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in shared storage for the lifetime of the application, and clean up their shuffle files."""
    with session_defaults(rows.sparkSession, RELEASE_SHUFFLES):
        return stored(rows)


class Workspace:
    """Context manager for temporary tables in shared storage, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_folder(spark, "work")
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        SharedPath(self._spark, self._folder).remove()

    def save(self, rows: DataFrame) -> DataFrame:
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        with session_defaults(self._spark, RELEASE_SHUFFLES):
            rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)
