"""Helpers for comparing Spark results with DuckDB results over the same source tables."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starloom.sources.schemas import TABLE_SCHEMAS
from starloom.storage.parquet import to_ddl

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each source table in the folder."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if files := list(path.glob("*.parquet")) if path.is_dir() else [path]:
            connection.read_parquet([str(file) for file in files]).create_view(name)
        else:
            connection.execute(f"CREATE TABLE {name} ({_duckdb_columns(name)})")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` matches the SQL result's columns, types and rows, ignoring row order."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        columns = list(
            zip(expected.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in types))
        )
        assert df.dtypes == columns, f"{df.dtypes} != {columns}"
        assert_same_rows(df.collect(), expected.fetchall())


def assert_rows_match_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Like ``assert_matches_sql``, but compare only the columns that the SQL returns."""
    with connect_duckdb(folder) as connection:
        columns = connection.sql(sql).columns
    assert_matches_sql(df.select(*columns), sql, folder)


def fetch_sql_rows(sql: str, folder: str) -> list[tuple]:
    """Run the SQL in DuckDB and return all rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the SQL expressions (all columns by default) as tuples, sorted with nulls first."""
    selected_df = df.selectExpr(*exprs) if exprs else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance of 1e-9 for floats."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(map(_values_match, got, wanted)), f"{tuple(got)} != {tuple(wanted)}"


def _duckdb_columns(table: str) -> str:
    return (
        to_ddl(TABLE_SCHEMAS[table])
        .replace("array<string>", "string[]")
        .replace("_ntz", "")
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
