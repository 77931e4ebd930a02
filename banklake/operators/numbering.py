"""Consecutive row numbers and ranks without moving a whole table or hot key into a single partition."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from banklake.functions.rules import when_or_null
from banklake.operators.columns import with_columns, project, aggregate_by
from banklake.operators.skew import hot_key_condition
from banklake.sources.scratch import materialize

# monotonically_increasing_id() stores the row offset in these low bits and the partition id above them.
ROW_OFFSET_BITS = 33
PARTITION_ID_EXPR = f"CAST(shiftright(_place, {ROW_OFFSET_BITS}) AS INT)"


def sort_columns(order: Sequence[str]) -> list[Column]:
    """Build sort columns from expressions with an optional ``DESC`` suffix; nulls always sort last."""
    return [
        (
            expr(key.removesuffix(" DESC")).desc_nulls_last()
            if key.endswith(" DESC")
            else expr(key).asc_nulls_last()
        )
        for key in order
    ]


def _order_clause(order: Sequence[str]) -> str:
    return "ORDER BY " + ", ".join(f"{key} NULLS LAST" for key in order)


def _range_sort_and_materialise(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows into range partitions, add a monotonically increasing ``_place`` id and materialise them.

    Range boundaries are sampled, so materialising ensures every downstream step sees the same partitions.
    """
    sorted_df = project(
        df.orderBy(*sort_columns(order)), "*", _place="monotonically_increasing_id()"
    )
    return materialize(sorted_df, "numbering")


def _partition_offset_exprs(
    sorted_df: DataFrame, amounts: Collection[str]
) -> list[str]:
    """Build an expression for each amount's sum over preceding partitions. Collects one row per partition."""
    partition_sums = {
        row[0]: row[1:]
        for row in sorted_df.groupBy(expr(PARTITION_ID_EXPR))
        .agg(*map(F.sum, map(expr, amounts)))
        .collect()
    }

    def build_offset_expr(index: int) -> str:
        totals = (
            partition_sums[partition_id][index] if partition_id in partition_sums else 0
            for partition_id in range(max(partition_sums, default=0))
        )
        return f"array({', '.join(f'{offset}L' for offset in accumulate(totals, initial=0))})[{PARTITION_ID_EXPR}]"

    return [build_offset_expr(index) for index, _ in enumerate(amounts)]


def number_rows(
    df: DataFrame, order: Sequence[str], output_column: str, where: str | None = None
) -> DataFrame:
    """Assign consecutive row numbers from 1 in the given order, which should have no ties.

    A row's number is its position within its partition plus the row count of all preceding partitions.
    If ``where`` is given, only matching rows are numbered. The condition must never evaluate to null.
    """
    sorted_df = _range_sort_and_materialise(
        df, [f"NOT ({where})", *order] if where else order
    )
    row_number_expr = f"{_partition_offset_exprs(sorted_df, ['1'])[0]} + (_place & {2**ROW_OFFSET_BITS - 1}L) + 1"
    return project(
        sorted_df,
        *df.columns,
        **{
            output_column: (
                when_or_null(where, row_number_expr) if where else row_number_expr
            )
        },
    )


def add_prefix_sums(df: DataFrame, order: Sequence[str], **amounts: str) -> DataFrame:
    """Add an exclusive prefix sum of each named amount in the given order. Amounts must be non-null integers."""
    sorted_df = _range_sort_and_materialise(df, order)
    running_window = f"OVER (PARTITION BY {PARTITION_ID_EXPR} ORDER BY _place ROWS UNBOUNDED PRECEDING)"
    amounts_with_offsets = zip(
        amounts.items(), _partition_offset_exprs(sorted_df, amounts.values())
    )
    prefix_sums = {
        name: f"{offset} + sum({amount}) {running_window} - {amount}"
        for (name, amount), offset in amounts_with_offsets
    }
    return project(sorted_df, *df.columns, **prefix_sums)


def count_preceding_rows(
    df: DataFrame, key: str, order: Sequence[str], output_column: str
) -> DataFrame:
    """Add the number of preceding rows with the same key in the given order.

    Non-skewed keys use a window. A hot key would overload a single window task, so its rows are
    numbered with a range sort instead and the key's first row number is subtracted.
    """
    count_exprs = {
        output_column: f"row_number() OVER (PARTITION BY {key} {_order_clause(order)}) - 1L"
    }
    is_hot = hot_key_condition(df, [key])
    if is_hot is None:
        return with_columns(df, **count_exprs)
    numbered = number_rows(df.filter(is_hot), [key, *order], "_number")
    # Safe to broadcast: one row per hot key, capped at MAX_HOT_KEYS.
    key_offsets = aggregate_by(
        project(numbered, "_number", _key=key), ["_key"], _start="min(_number)"
    )
    skewed_df = numbered.join(broadcast(key_offsets), expr(f"{key} <=> _key"))
    non_skewed_df = with_columns(df.filter(f"NOT ({is_hot})"), **count_exprs)
    return non_skewed_df.unionByName(
        project(skewed_df, *df.columns, **{output_column: "_number - _start"})
    )


def top_ranked(
    df: DataFrame, order: Sequence[str], limit: int, output_column: str = "list_rank"
) -> DataFrame:
    """Return the first ``limit`` rows in the given order, ranked from 1. Only those rows move to a single partition."""
    top_df = df.orderBy(*sort_columns(order)).limit(limit)
    return project(
        top_df, f"row_number() OVER ({_order_clause(order)}) AS {output_column}", "*"
    )
