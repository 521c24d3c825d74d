"""Helpers for comparing Spark results with each other and with DuckDB."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps DuckDB type names to Spark type names.
SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BLOB": "binary",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC regardless of the system time zone."""
    return [
        tuple(
            v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in row
        )
        for row in df.collect()
    ]


def run_sql(data_dir: str, statement: str) -> tuple[dict[str, str], list[tuple]]:
    """Run a DuckDB statement on the tables in `data_dir` and return its schema, in Spark types, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(statement)
        columns = {
            name: SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for name, dtype, *_ in result.description
        }
        return columns, result.fetchall()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    columns, expected = run_sql(data_dir, statement)
    assert df.dtypes == list(columns.items()), f"got {df.dtypes}, expected {columns}"
    assert_same_rows(df, expected)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a relative `tolerance`."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        rows_match = len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
        assert rows_match, f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return [repr(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
    )


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(
            left, right, rel_tol=tolerance, abs_tol=min(tolerance, 1e-11)
        )
    return left == right
