"""Shared helpers for the query functions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from banklake.sources.lakehouse import Lakehouse, Table


def columns(df: DataFrame, column_names: str) -> DataFrame:
    """Select the output columns listed in a whitespace-separated string."""
    return df.selectExpr(*column_names.split())


def plain(table: Table) -> Table:
    """Return the table without partitioning or sorting, which are not worth the cost for data read once or twice."""
    return replace(table, partition_by=None, sort_by=None)


def create_scratch_lakehouse(tables: Mapping[Table, DataFrame]) -> Lakehouse:
    """Create a scratch lakehouse and write the DataFrames to it as tables with no upstream dependencies."""
    lake = Lakehouse.scratch(next(iter(tables.values())).sparkSession)
    lake.write_all({plain(table.made_from()): df for table, df in tables.items()})
    return lake
