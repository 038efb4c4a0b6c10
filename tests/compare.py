"""Helpers for order-independent row comparison with floating-point tolerance."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from watchtide.sources.extract import EXTRACT_SCHEMAS


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples. Timestamps are timezone-aware, regardless of the system time zone."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in result.columns)))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple):
        exact_values = [(v is None, v) for v in row if not isinstance(v, float | dict)]
        return repr(exact_values), [
            v for v in row if isinstance(v, float) and not math.isnan(v)
        ]

    return sorted(map(_normalize_to_utc, rows), key=sort_key)


def _normalize_to_utc(row) -> tuple:
    return tuple(
        v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected, *columns: str) -> None:
    """Assert that the result, or its selected ``columns``, matches the expected tuples in any order."""
    actual = collect_sorted_rows(result, *columns)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, extract_dir: str) -> pa.Table:
    """Run a DuckDB query with the extract's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in EXTRACT_SCHEMAS:
            path = Path(extract_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: pa.Table, sql: str, extract_dir: str) -> None:
    expected = run_sql(sql, extract_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual, collect_sorted_rows(expected))
