"""Projection and aggregation with named SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from banklake.functions.rules import literal


def _aliased(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def project(df: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select the ``kept`` columns followed by the ``derived`` columns."""
    return df.selectExpr(*kept, *_aliased(derived))


def with_columns(df: DataFrame, /, **derived: str) -> DataFrame:
    """Add the derived columns, replacing existing columns of the same name in place."""
    return df.withColumns(
        {name: expr(expression) for name, expression in derived.items()}
    )


def aggregate_by(
    df: DataFrame, group_keys: Sequence[str], /, **measures: str
) -> DataFrame:
    """Aggregate to one row per combination of ``group_keys``. With no keys, return one row even for empty input."""
    return df.groupBy(*group_keys).agg(*map(expr, _aliased(measures)))


def explode_entries(
    df: DataFrame, array_column: str, /, *passthrough: str
) -> DataFrame:
    """Explode an array column into rows of the passthrough columns, a 1-based ``entry_no`` and ``entry``."""
    exploded = df.selectExpr(
        *passthrough, f"posexplode({array_column}) AS (entry_no, entry)"
    )
    return with_columns(exploded, entry_no="entry_no + 1")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_rows(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows; ``columns`` maps each name to its SQL type."""
    tuples = ", ".join(
        f"({', '.join(map(literal, row))})" for row in rows or [[None] * len(columns)]
    )
    casts = [
        f"CAST(col{index} AS {sql_type}) AS `{name}`"
        for index, (name, sql_type) in enumerate(columns.items(), 1)
    ]
    return spark.sql(f"VALUES {tuples}").selectExpr(*casts).limit(len(rows))
