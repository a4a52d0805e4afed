"""Helpers for comparing results regardless of row order."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tests.support.tables import collect_dicts


def run_sql(statement: str, folder: Path) -> list[dict]:
    """Run a SQL statement in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual_df: DataFrame, expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a small float tolerance."""
    actual = collect_dicts(actual_df)
    if expected:
        assert actual_df.columns == list(expected[0])
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> list:
    return [(value is not None, value) for value in row.values()]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-7) if isinstance(value, float) else value
    )
