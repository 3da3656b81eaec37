"""Test helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows, key: str = "id") -> dict:
    rows = rows if isinstance(rows, list) else collect_rows(rows)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(
    actual_rows: list[dict], expected_rows: list[dict], tolerance: float = 1e-9
) -> None:
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(
        sorted(actual_rows, key=_row_sort_key),
        sorted(expected_rows, key=_row_sort_key),
        strict=True,
    ):
        assert list(actual) == list(expected)
        diffs = {
            name: (actual[name], expected[name])
            for name in actual
            if not _close(actual[name], expected[name], tolerance)
        }
        assert not diffs, f"in the row starting {list(actual.items())[:2]}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    dtypes = [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]
    return list(zip(table.column_names, dtypes, strict=True))


def _row_sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [
        f"{round(value, 6) + 0.0:.5g}"
        for value in row.values()
        if isinstance(value, float)
    ]


def _close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return False
