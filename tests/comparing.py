"""Assertion helpers that compare Spark results with expected rows and with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from starloom.statements import get_query_sql

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def sort_rows(rows: Iterable) -> list[tuple]:
    """Sort rows deterministically, ignoring floating-point noise in the last digits."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df: DataFrame, expected: Iterable) -> None:
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    with connect_duckdb(folder) as connection:
        expected_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
        assert df.dtypes == [
            (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in expected_schema
        ]
        assert_rows(df, connection.sql(sql).fetchall())


def assert_matches_statement(spark: SparkSession, query: Callable, folder: str) -> None:
    assert_matches_sql(query(spark, folder), get_query_sql(query), folder)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
