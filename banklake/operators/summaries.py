"""Helpers for combining aggregates into a wide table per key or a long table of named counts."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from banklake.functions.rules import literal
from banklake.operators.columns import project, union_by_name, aggregate_by


def merge_summaries(
    keys: Sequence[str], summaries: Sequence[DataFrame], nullable: Collection[str] = ()
) -> DataFrame:
    """Merge the measures of all summaries into one row per key.

    Each summary must have at most one row per key, and measure names must be unique across summaries.
    Missing numeric measures default to 0 unless listed in ``nullable``. This implements a multi-way
    full outer join as a single aggregation, so the result stays partitioned by the keys. With no keys,
    it combines single-row totals into one row.
    """
    unioned = union_by_name(summaries)
    measures = {}
    for field in unioned.schema:
        if field.name not in keys:
            fill_with_zero = (
                isinstance(field.dataType, NumericType) and field.name not in nullable
            )
            measures[field.name] = (
                f"coalesce(max({field.name}), 0)"
                if fill_with_zero
                else f"max({field.name})"
            )
    return aggregate_by(unioned, keys, **measures)


def compute_check_counts(df: DataFrame, /, **checks: str) -> DataFrame:
    """Compute named aggregates in a single pass and return them as ``(check_name, qty)`` rows."""
    totals = aggregate_by(
        df,
        [],
        **{
            name: f"CAST(coalesce({check}, 0) AS BIGINT)"
            for name, check in checks.items()
        },
    )
    stack_args = ", ".join(f"{literal(name)}, `{name}`" for name in checks)
    return project(totals, f"stack({len(checks)}, {stack_args}) AS (check_name, qty)")


def distinct_count(column: str, where: str) -> str:
    """Build an expression counting the distinct non-null values of ``column`` in rows matching ``where``."""
    return f"count(DISTINCT IF({where}, {column}, NULL))"


def low_cardinality_distinct_count(expr: str) -> str:
    """Build a distinct non-null count for low-cardinality values, such as months, that avoids a second shuffle."""
    return f"CAST(size(collect_set({expr})) AS BIGINT)"
