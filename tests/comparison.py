"""Helpers for comparing a Spark result against its reference SQL definition."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cohortlens.plans import sql_definitions
from cohortlens.sources.schemas import INPUT_TABLES

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(name)
    return conn


def _sort_rows(rows: list[tuple], types: list[str]) -> list[tuple]:
    """Sort by non-double columns first, so that floating-point error cannot reorder rows."""
    positions = sorted(
        range(len(types)), key=lambda position: types[position] == "double"
    )
    return sorted(rows, key=lambda row: [(row[p] is None, row[p]) for p in positions])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql_definition(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL definition."""
    with connect(data_dir) as conn:
        relation = conn.sql(sql_definitions.load(name))
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert result.dtypes == list(zip(relation.columns, types))
        expected = _sort_rows(relation.fetchall(), types)
    actual = _sort_rows([tuple(row) for row in result.collect()], types)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
