"""Helpers for comparing results with expected rows and DuckDB reference queries."""

from functools import cache
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from matchvault.crosscheck import build_duckdb_sql


def rows_of(result: DataFrame | list) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values so rounding cannot affect the order."""
    rows = result.collect() if isinstance(result, DataFrame) else result

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
    assert len(actual_rows) == len(expected_rows)


@cache
def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query against a data folder's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_reference_sql(name: str, data_dir: str) -> list[tuple]:
    """Run the named cross-check query and return its rows."""
    return run_duckdb(build_duckdb_sql(name), data_dir)[1]


def assert_matches_sql(actual: DataFrame, name: str, data_dir: str) -> None:
    columns, rows = run_duckdb(build_duckdb_sql(name), data_dir)
    assert actual.columns == columns
    assert_same_rows(actual, rows)


def read_tree_files(root: Path | str) -> dict[str, bytes]:
    """Return a text-log tree's file contents by relative path, excluding its metadata tables."""
    files = [path for path in Path(root).glob("[!_]*/**/*") if path.is_file()]
    return {str(path.relative_to(root)): path.read_bytes() for path in files}
