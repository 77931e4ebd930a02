"""Counts over array columns, computed without an explode or shuffle."""

from __future__ import annotations


def length(array: str) -> str:
    """Return the array size, treating a null array as empty."""
    return f"CAST(greatest(array_size({array}), 0) AS BIGINT)"


def count_where(array: str, condition: str) -> str:
    """Count the array elements matching ``condition``, which refers to each element as ``entry``."""
    return length(f"filter({array}, entry -> {condition})")


def count_occurrences(array: str, value: str) -> str:
    """Count occurrences of a non-null value in an array. Unlike a lambda, this supports whole-stage codegen."""
    return f"({length(array)} - {length(f'array_remove({array}, {value})')})"
