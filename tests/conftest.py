import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from clickweir.operators import skew
from clickweir.session import session_defaults
from tests.samples import write_edge_case_folder, write_data_folder

# The tests run many short queries, so the optimizing JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session whose time zone has a half-hour offset and daylight saving time, to catch code that assumes UTC."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_data() -> str:
    """Path to five weeks of web shop clickstream data (20,000 clicks), including its topic and history."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_shop_data() -> str:
    """Path to a dataset ten times the size of `shop_data`, large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def small_keys_are_hot(spark, monkeypatch) -> Iterator[None]:
    """Trigger skew handling on small tables, and disable partition coalescing so hot-key slices stay separate."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 20)
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def awkward_data(awkward_folder, small_keys_are_hot) -> str:
    return awkward_folder


@pytest.fixture
def writes(monkeypatch) -> list[tuple[str, DataFrame]]:
    """Record the path and DataFrame of each Parquet write as it happens."""

    def spy_parquet(writer, path, *args, **options):
        recorded_writes.append((path, writer._df))
        original_parquet(writer, path, *args, **options)

    recorded_writes = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return recorded_writes
