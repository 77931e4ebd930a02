"""Wide customer view: the base view joined with one block of feature columns from each domain."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StructField

from banklake.functions.rules import holds, literal
from banklake.operators.columns import project, union_by_name, aggregate_by

# Fill values for customers missing from a feature block, overriding the type defaults (0 or false).
NULL_DEFAULTS: Mapping[str, str | None] = {
    "days_since_transaction": None,
    "days_since_purchase": None,
    "days_since_session": None,
    "avg_gain": None,
    "card_cluster": "SEM_CARTAO",
    "credit_cluster": "SEM_CREDITO",
    "transfer_cluster": "SEM_PORTABILIDADE",
    "crm_cluster": "SEM_CRM",
    "digital_cluster": "SEM_DIGITAL",
    "collection_cluster": "SEM_COBRANCA",
}

# Early churn indicator, computed as soon as the activity block is joined.
EARLY_CHURN = "NOT is_active OR (days_since_login > 90 AND (coalesce(valid_transactions, 0) = 0 OR days_since_transaction > 120))"


def _fill_null_expr(field: StructField) -> str:
    if field.name in NULL_DEFAULTS:
        default = NULL_DEFAULTS[field.name]
    elif isinstance(field.dataType, BooleanType):
        default = False
    else:
        default = 0 if isinstance(field.dataType, NumericType) else None
    return (
        field.name if default is None else f"coalesce({field.name}, {literal(default)})"
    )


def join_feature_blocks(
    customer_view: DataFrame, *feature_blocks: DataFrame
) -> DataFrame:
    """Left join per-customer feature blocks to the view, replacing existing columns in their original positions.

    The view's set of customers is unchanged. Every input has one row per customer, so the joins
    cannot be skewed, and they share the same partitioning.
    """
    feature_exprs = {
        field.name: _fill_null_expr(field)
        for block_df in feature_blocks
        for field in block_df.schema
    }
    feature_exprs.pop("customer_id", None)
    if "activity_cluster" in feature_exprs:
        feature_exprs["early_churn"] = holds(EARLY_CHURN)
    joined_df = customer_view.drop(
        *(column for column in customer_view.columns if column in feature_exprs)
    )
    for block_df in feature_blocks:
        joined_df = joined_df.join(block_df, "customer_id", "left")
    return project(
        joined_df,
        **{**{column: column for column in customer_view.columns}, **feature_exprs},
    )


def merge_blocks_with_orphans(
    customer_view: DataFrame, *feature_blocks: DataFrame
) -> DataFrame:
    """Merge blocks like ``join_feature_blocks``, but keep customers missing from the view with ``is_known`` false.

    Uses a union and a single aggregation because chained full outer joins would shuffle the wide rows at every join.
    """
    unioned_df = union_by_name(
        [project(customer_view, "*", is_known="true"), *feature_blocks]
    )
    merged_df = aggregate_by(
        unioned_df,
        ["customer_id"],
        **{column: f"max({column})" for column in unioned_df.columns[1:]},
    )
    feature_exprs = {
        field.name: _fill_null_expr(field)
        for field in merged_df.schema
        if field.name not in customer_view.columns
    }
    return project(merged_df, *customer_view.columns, **feature_exprs)
