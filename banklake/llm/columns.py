"""Helpers for selecting operator inputs from a DataFrame and filtering it by their keep/drop decisions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from banklake.operators.columns import project, aggregate_by
from banklake.operators.skew import broadcast_if_small
from banklake.sources.scratch import materialize


def text_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``doc_id`` as a bigint, ``text`` with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
        *extra_columns,
    )


def ascii_lower(expr: str) -> str:
    """Return SQL that lowercases only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    translate_expr = f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(octet_length({expr}) = length({expr}), lower({expr}), {translate_expr})"


def filter_kept_rows(
    docs: DataFrame,
    decisions: DataFrame,
    fingerprint_expr: str,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return one row of ``docs`` per (ID, text) marked as ``kept`` in ``decisions``, plus all rows with a null ID.

    ``fingerprint_expr`` is an expression over ``text`` that distinguishes texts sharing an ID. ``decisions``
    holds its value in the ``fingerprint`` column, and it is recomputed only for duplicate IDs. Only
    dropped or duplicate IDs are joined to the documents, and they are broadcast if their stored size allows.
    """
    id_stats = aggregate_by(
        decisions.filter("doc_id IS NOT NULL"),
        ["doc_id"],
        kept="bool_or(kept)",
        copies="count(*)",
    )
    affected_ids = materialize(id_stats.filter("NOT kept OR copies > 1"), "decided")

    def join_on_id(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs[id_column] == ids["doc_id"], how)

    unaffected_docs = join_on_id(affected_ids.select("doc_id"), "left_anti")
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    join_keys = ["doc_id", "fingerprint"]
    candidates = select_id_and_text(
        join_on_id(duplicate_ids, "left_semi"),
        id_column,
        text_column,
        struct("*").alias("whole"),
    )
    deduplicated = project(
        candidates, "doc_id", "whole", fingerprint=fingerprint_expr
    ).dropDuplicates(join_keys)
    retained_keys = decisions.filter("kept").select(join_keys).distinct()
    return unaffected_docs.union(
        deduplicated.join(retained_keys, join_keys).select("whole.*")
    )
