"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from functools import cache
from io import StringIO
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from banklake.queries import sql
from banklake.sources.lakehouse import Lakehouse, Table
from banklake.sources.raw import SCHEMAS


@contextmanager
def failing_write(table: Table) -> Iterator[None]:
    """Make every write to ``table`` raise ``OSError`` while the context is active."""
    original_write = Lakehouse.write

    def write_or_fail(
        lake: Lakehouse, target: Table, df: DataFrame, **options: object
    ) -> DataFrame:
        if target == table:
            raise OSError("storage is down")
        return original_write(lake, target, df, **options)

    with patch.object(Lakehouse, "write", write_or_fail):
        yield


def _make_arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples, or from dicts that may omit columns."""
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def make_raw_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with a raw table's schema; omitted columns are null."""
    return make_df(spark, SCHEMAS[table], rows)


def write_raw_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of a raw table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(SCHEMAS[table], rows), path)


def collect_by_key(df: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Collect a dict mapping each key to its value, or to a tuple if there are several value columns."""
    return {
        row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:])
        for row in df.select(key_col, *value_cols).collect()
    }


def local_path(uri: str) -> Path:
    """Convert a Spark ``file:`` URI to a local path."""
    return Path(unquote(urlparse(uri).path))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


class SqlReference:
    """Run the reference SQL queries in DuckDB over a directory of raw tables, caching each result."""

    def __init__(self, data_dir: str) -> None:
        self.database = duckdb.connect()
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            self.database.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )

    def __getitem__(self, name: str) -> pa.Table:
        self.prepare(name)
        return self.query(f"FROM {name}")

    def prepare(self, *names: str) -> None:
        """Materialise the named queries and their dependencies as tables."""
        for step in dict.fromkeys(
            step for name in names for step in (*sql.resolve_dependencies(name), name)
        ):
            self.database.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS {sql.select(step)}"
            )

    def query(self, statement: str) -> pa.Table:
        return self.database.sql(statement).to_arrow_table()


get_sql_reference = cache(SqlReference)


def _sort_key(cell: object) -> tuple:
    """Return a sort key that ignores nulls and doubles, since doubles may differ by rounding."""
    return (0, 0) if cell is None or isinstance(cell, float) else (1, cell)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: list(map(_sort_key, row)))


def _cells_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns match in order and rows match in any order, tolerating rounding only in doubles."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row or list(map(type, actual_row)) != list(
            map(type, expected_row)
        ):
            differences = {
                name: cells
                for name, *cells in zip(actual.column_names, actual_row, expected_row)
                if not _cells_match(*cells)
            }
            assert not differences, f"(got, wanted) in the row {actual_row[:3]}"
