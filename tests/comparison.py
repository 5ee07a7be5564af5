"""Helpers for comparing Spark results with expected rows and reference SQL."""

import math
from collections.abc import Iterable, Sequence
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from flightmart.schemas import TABLE_SCHEMAS

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def collect_rows(data: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return [
        tuple(row) for row in (data.collect() if isinstance(data, DataFrame) else data)
    ]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected, *, ordered: bool = False) -> None:
    """Assert that the rows are equal, with a tolerance for floating-point differences due to summation order."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row!r}, expected {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection loaded with the source tables in ``data_dir``."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            conn.from_arrow(pq.read_table(path)).create(name)
    return conn


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, *, ordered: bool = False
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the output of ``sql`` in DuckDB."""
    with create_duckdb_connection(data_dir) as conn:
        expected = conn.sql(sql)
        dtypes = [
            (name, DUCKDB_TO_SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert result.dtypes == dtypes, f"got {result.dtypes}, expected {dtypes}"
        assert_same_rows(result, expected.fetchall(), ordered=ordered)


def shuffled_plans(df: DataFrame) -> list[str]:
    """Return the text of the subtree under each shuffle exchange in the physical plan."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()

    def get_indent(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    return [
        "\n".join(
            takewhile(
                lambda next_line: get_indent(next_line) > get_indent(line),
                lines[index + 1 :],
            )
        )
        for index, line in enumerate(lines)
        if line[get_indent(line) :].startswith("Exchange")
    ]
