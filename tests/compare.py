"""Helpers for comparing a job's output with expected rows, such as the results of its reference SQL."""

import math
from datetime import UTC, datetime
from importlib import import_module, resources
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pixverdict.schemas import TABLE_SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    rows = collect_rows(df)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def read_job_sql(job) -> str | None:
    path = (
        resources.files(import_module(job.__module__).__package__)
        / "sql"
        / f"{job.__name__}.sql"
    )
    return path.read_text("utf-8") if path.is_file() else None


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def _round_floats(value, digits: int | None):
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    if isinstance(value, dict | list):
        return [
            _round_floats(item, digits)
            for item in (value.values() if isinstance(value, dict) else value)
        ]
    return digits and f"{value:.{digits}g}" if isinstance(value, float) else value


def _sort_key(row: dict) -> tuple[str, str]:
    """Build a sort key that uses floats only as a tiebreaker, since they may differ by rounding error."""
    return repr(_round_floats(row, None)), repr(_round_floats(row, 15))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and all(map(_same, a.values(), b.values()))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_same, a, b))
    return a == b


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs have the same rows and column order, ignoring row order."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for a, b in zip(actual_rows, expected_rows):
        assert _same(a, b), f"{a} != {b}"
    assert len(actual_rows) == len(expected_rows)
