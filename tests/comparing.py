"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from martkit.plans import get_equivalent_sql
from martkit.session import create_small_dataframe

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows."""
    return create_small_dataframe(spark, schema, rows)


def make_records(columns: str, rows: Iterable[tuple]) -> list[dict]:
    """Build records for the `shop` fixture from space-separated column names and row tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, optionally selecting only `columns`."""
    return sort_rows(
        map(tuple, (frame.select(*columns) if columns else frame).collect())
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return `rows` sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows(frame: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `frame` has the expected rows in any order, comparing floats with a tolerance."""
    actual, expected = rows_of(frame), sort_rows(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _rows_match(*pair)]
    assert (
        not mismatches
    ), f"found, expected: {mismatches[0]} of {len(actual)}, {len(expected)} rows"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB and return its (column name, Spark type name) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = str(path / "*.parquet" if path.is_dir() else path)
            connection.read_parquet(file_pattern).create_view(path.stem)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_equals_sql(frame: DataFrame, job: Callable, data_dir: str) -> None:
    """Assert that `frame` matches the columns, types and rows of the equivalent SQL for `job`."""
    columns, expected = run_sql(get_equivalent_sql(job), data_dir)
    assert frame.dtypes == columns, f"{frame.dtypes} != {columns}"
    assert_rows(frame, expected)


def get_physical_plan(frame: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After `collect`, this is the final adaptive (AQE) plan."""
    # `explain` only prints the plan, and capturing stdout is not thread-safe.
    explain = frame.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(frame._jdf.queryExecution(), mode)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _rows_match(found: tuple, expected: tuple) -> bool:
    return len(found) == len(expected) and all(
        (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(left, float) and isinstance(right, float)
            else left == right
        )
        for left, right in zip(found, expected)
    )
