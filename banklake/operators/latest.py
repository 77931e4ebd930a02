"""Deduplication operators that keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from banklake.operators.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from banklake.operators.skew import broadcast_limit, is_small_input

# Each Bloom filter row holds a word index and its 64-bit word.
FILTER_ROW_BYTES = 16


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, treating nulls as smallest.

    Spark plans a filter on rank 1 as a window group limit on both sides of the shuffle. Each task
    emits only its top row per key, so even a key with a billion duplicates reaches its reducer as one
    row per task. Columns that are unused downstream are pruned from the scan.
    """
    descending_order = ", ".join(f"{column} DESC NULLS LAST" for column in order)
    ranked = project(
        df,
        "*",
        _rank=f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {descending_order})",
    )
    return ranked.filter("_rank = 1").drop("_rank")


def lowest_by(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the row with the lowest integer ``column`` for each key. Bitwise NOT reverses the sort order."""
    return latest_by(df, keys, [f"~{column}"])


def _split_by_bloom_filter(
    df: DataFrame, filter_keys: DataFrame, key: str, max_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a broadcast Bloom filter of ``filter_keys``."""
    word_index = (
        f"shiftright(xxhash64({key}), 18) & {2 ** (max_words.bit_length() - 1) - 1}"
    )
    bit_mask = " | ".join(
        f"shiftleft(1L, CAST(shiftright(xxhash64({key}), {shift}) & 63 AS INT))"
        for shift in (0, 6, 12)
    )
    bloom_filter = aggregate_by(
        project(filter_keys, _word=word_index, _bits=bit_mask),
        ["_word"],
        _bits="coalesce(bit_or(_bits), 0L)",
    )
    might_contain = expr(f"({word_index}) = _word AND (({bit_mask}) & ~_bits) = 0")
    return df.join(broadcast(bloom_filter), might_contain, "left_semi"), df.join(
        broadcast(bloom_filter), might_contain, "left_anti"
    )


def deduplicate(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    count_as: str,
    gather_by: str | None = None,
) -> DataFrame:
    """Return the latest row for each non-null key, with the key's original row count in ``count_as``.

    Counts are aggregated from the key column alone. For large inputs, only rows that match a Bloom
    filter of the duplicate keys are shuffled and ranked. The filter has a bounded size and no false
    negatives, so saturation affects performance but not results. ``gather_by`` is an expression used
    to rebalance those few rows afterwards, so they do not add a small file per task to every
    partition of the output table.
    """
    non_null_df = df.filter(f"{key} IS NOT NULL")
    duplicate_counts = aggregate_by(non_null_df, [key], _copies="count(*)").filter(
        "_copies > 1"
    )

    def get_latest_with_counts(input_df: DataFrame) -> DataFrame:
        with_counts = latest_by(input_df, [key], order).join(
            duplicate_counts, key, "left"
        )
        return with_columns(with_counts, **{count_as: "coalesce(_copies, 1L)"}).drop(
            "_copies"
        )

    max_words = broadcast_limit(df) // FILTER_ROW_BYTES
    if max_words < 1 or is_small_input(df):
        return get_latest_with_counts(non_null_df)
    candidate_df, unique_df = _split_by_bloom_filter(
        non_null_df, duplicate_counts, key, max_words
    )
    latest_df = get_latest_with_counts(candidate_df)
    if gather_by:
        latest_df = (
            with_columns(latest_df, _gathered=gather_by)
            .hint("rebalance", "_gathered")
            .drop("_gathered")
        )
    return union_by_name([latest_df, with_columns(unique_df, **{count_as: "1L"})])
