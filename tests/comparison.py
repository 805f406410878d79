"""Helpers for comparing job output with DuckDB results as multisets of rows."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.crosscheck import crosscheck_sql


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a fully rendered SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, job: Callable, query_name: str) -> list[tuple]:
    """Run the job's named reference query and return its rows."""
    return to_tuples(run_duckdb(data_dir, crosscheck_sql(job, query_name)))


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floating-point values with a tolerance."""
    actual, expected = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_same_value, found, wanted)
        ), f"got {found}, expected {wanted}"
    unmatched_rows = (actual[len(expected) :] or expected[len(actual) :])[:3]
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}; unmatched: {unmatched_rows}"


def assert_matches_crosscheck(spark: SparkSession, job: Callable, data_dir: str) -> int:
    """Assert that the job's column names, types and rows match its reference query. Return the row count."""
    actual = job(spark, data_dir).toArrow()
    expected = run_duckdb(data_dir, crosscheck_sql(job))
    assert _columns(actual) == _columns(
        expected
    ), f"got {_columns(actual)}, expected {_columns(expected)}"
    assert_same_rows(actual, expected)
    return len(actual)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "instant" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _same_value(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        "None" if isinstance(value, float) else str(value) for value in row
    ]
    return non_float_key, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
