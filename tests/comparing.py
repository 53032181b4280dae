"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import json
import math
from collections.abc import Collection, Iterable
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from ebbwatch.sources.capture import SCHEMAS

_SPARK_TYPE = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each capture table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return sort_rows(connect_duckdb(data_dir).sql(sql).fetchall())


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with naive UTC timestamps regardless of the local time zone."""
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    return sort_rows(
        tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted row lists are equal, within floating-point tolerance."""
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, json_columns: Collection[str] = ()
) -> None:
    """Assert that column names, types and rows match DuckDB's, after normalizing ``json_columns``."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPE.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))

    def normalize_row(row: tuple) -> tuple:
        return tuple(
            _normalize_json(value) if value and name in json_columns else value
            for name, value in zip(expected.columns, row)
        )

    assert_same_rows(
        sort_rows(map(normalize_row, collect_rows(df))),
        sort_rows(map(normalize_row, expected.fetchall())),
    )


def _normalize_json(text: str) -> str:
    return json.dumps(json.loads(text), sort_keys=True)


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
