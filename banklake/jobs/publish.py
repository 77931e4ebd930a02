"""Publish lakehouse layers to a target warehouse via CSV export and load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from banklake.errors import MissingInputError, StaleTableError, PublishError
from banklake.operators.columns import literal_rows, project, aggregate_by
from banklake.session import concurrently
from banklake.sources.csv_files import read_csv, write_csv
from banklake.sources.lakehouse import DERIVED_LAYERS, Lakehouse, Table
from banklake.sources.scratch import ScratchDirectory

REPORT_COLUMNS = {
    "table_name": "STRING",
    **dict.fromkeys(
        ("source_rows", "loaded_rows", "null_cells", "empty_cells"), "BIGINT"
    ),
}


def _to_warehouse_type(field: StructField) -> str:
    """Return SQL that converts the column to a portable type; numbers, dates, booleans and strings are unchanged."""
    quoted_name = f"`{field.name}`"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"to_json({quoted_name})"
    if isinstance(field.dataType, BinaryType):
        return f"hex({quoted_name})"
    if isinstance(field.dataType, ByteType):
        return f"CAST({quoted_name} AS SMALLINT)"
    return quoted_name


def _export_csv(df: DataFrame, path: str, gzip: bool) -> int:
    """Write the DataFrame as CSV and return the row count observed during the write."""
    observation = Observation()
    write_csv(df.observe(observation, expr("count(*) AS rows")), path, gzip=gzip)
    return observation.get["rows"]


def _profile_table(df: DataFrame) -> tuple[int, int, int]:
    """Count rows, null values and empty strings in a single pass."""
    null_exprs = [f"count_if(`{column}` IS NULL)" for column in df.columns]
    empty_exprs = [
        f"count_if(`{field.name}` = '')"
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    totals = aggregate_by(
        df,
        [],
        rows="count(*)",
        nulls=" + ".join(null_exprs),
        empties=" + ".join(["0L", *empty_exprs]),
    )
    return tuple(totals.first())


def publish(
    source: Lakehouse,
    target: Lakehouse,
    layers: Sequence[str] = DERIVED_LAYERS,
    *,
    overwrite: bool = False,
    keep_csv: bool = False,
) -> DataFrame:
    """Export every table in the given layers to CSV, load it into the target and reconcile row counts.

    Files are staged in a new ``_csv/export_...`` directory under the target root, with one subdirectory
    per table. They are gzipped and deleted afterwards, unless ``keep_csv`` is set, in which case they
    are uncompressed and retained. Returns one row per table with source and loaded row counts, plus
    null and empty-string counts after loading. Raises ``StaleTableError`` if any table is stale.
    """
    tables = source.tables(layers)
    if not tables:
        raise MissingInputError(
            f"no table to publish in {', '.join(layers)} under {source.root}"
        )
    if stale_tables := source.outdated(tables):
        raise StaleTableError(
            f"renew before publishing: {', '.join(map(str, stale_tables))}"
        )
    return publish_dataframes(
        {table: source[table] for table in tables},
        target,
        overwrite=overwrite,
        keep_csv=keep_csv,
    )


def publish_dataframes(
    tables: Mapping[Table, DataFrame],
    target: Lakehouse,
    *,
    overwrite: bool = False,
    keep_csv: bool = False,
) -> DataFrame:
    """Like ``publish``, but with an explicit DataFrame for each table, such as a subset of its columns."""
    conflicting_tables = [
        str(table) for table in tables if not overwrite and target.exists(table)
    ]
    if conflicting_tables:
        raise PublishError(
            f"already in {target.root}, and overwrite is not set: {', '.join(conflicting_tables)}"
        )

    target.create_layers({table.layer for table in tables})
    export_dir = ScratchDirectory(target.spark, "export", parent=f"{target.root}/_csv")

    def publish_table(table: Table) -> tuple[str, int, int, int, int]:
        source_df = tables[table]
        export_df = project(
            source_df,
            **{field.name: _to_warehouse_type(field) for field in source_df.schema},
        )
        csv_path = f"{export_dir.path}/{table}"
        partition_by = ", ".join(
            name for name in table.partition_columns if name in source_df.columns
        )
        target_table = replace(table, partition_by=partition_by or None, sources=())
        source_count = _export_csv(export_df, csv_path, gzip=not keep_csv)
        loaded_df = target.write(
            target_table, read_csv(target.spark, csv_path, export_df.schema)
        )
        target.analyze([table])
        loaded_count, null_count, empty_count = _profile_table(loaded_df)
        if loaded_count != source_count:
            raise PublishError(
                f"{table} has {source_count} rows but {loaded_count} were loaded"
            )
        return table.name, source_count, loaded_count, null_count, empty_count

    try:
        return literal_rows(
            target.spark,
            REPORT_COLUMNS,
            concurrently(target.spark, publish_table, tables),
        )
    finally:
        if not keep_csv:
            export_dir.discard()
