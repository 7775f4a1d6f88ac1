"""Helpers for running the SQL definitions and comparing results."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from martloom.catalog import load_sql_definitions

SQL_DEFINITIONS = load_sql_definitions()


def run_statement(data_dir: Path, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def run_sql(data_dir: Path, job_name: str) -> pa.Table:
    """Run a job's SQL definition in DuckDB."""
    return run_statement(data_dir, SQL_DEFINITIONS[job_name])


def run_in_parallel(tasks: Mapping[str, Callable[[], DataFrame]]) -> dict[str, Future]:
    """Collect small DataFrames concurrently; a task's exception is raised only when its result is requested."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda task: task().toArrow(), task)
            for name, task in tasks.items()
        }


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        non_float_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, [
            round(value, 6) for value in row.values() if isinstance(value, float)
        ]

    return sorted(
        (
            {name: _normalize_value(value) for name, value in row.items()}
            for row in table.to_pylist()
        ),
        key=sort_key,
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"(actual, expected) {differences} in {expected_row}"
