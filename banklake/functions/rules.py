"""SQL expressions for business rules: literals, CASE expressions, code mappings and flags."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date


def literal(value: object) -> str:
    """Convert a Python string, number, boolean, date or None to a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Escape ${...}: Spark substitutes config values and environment variables even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return str(value)


def case_when(rules: Mapping[str, object], otherwise: object = None) -> str:
    """Build a CASE expression returning the first matching rule's value; null conditions never match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in rules.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def bucket_by_thresholds(
    expression: str,
    comparison: str,
    thresholds: Mapping[object, object],
    otherwise: object = None,
) -> str:
    """Return the value of the first threshold for which ``expression <comparison> threshold`` is true."""
    return case_when(
        {
            f"{expression} {comparison} {threshold}": value
            for threshold, value in thresholds.items()
        },
        otherwise,
    )


def map_codes(
    expression: str, mapping: Mapping[str, object], otherwise: object = None
) -> str:
    """Look up a code in a small mapping, returning ``otherwise`` for unknown or null codes."""
    return case_when(
        {f"{expression} = {literal(code)}": value for code, value in mapping.items()},
        otherwise,
    )


def position_in(expression: str, codes: Iterable[str]) -> str:
    """Return the 1-based position of a code in ``codes``, or null if it is not found."""
    return map_codes(
        expression, {code: position for position, code in enumerate(codes, start=1)}
    )


def is_in(expression: str, values: Iterable[object]) -> str:
    """Build an IN predicate over the given values."""
    return f"{expression} IN ({', '.join(map(literal, values))})"


def holds(condition: str) -> str:
    """Convert a condition to a non-null boolean, treating null as false."""
    return f"coalesce({condition}, false)"


def when_or_null(condition: str, expression: str) -> str:
    """Return the expression when the condition is true, otherwise null."""
    return f"CASE WHEN {condition} THEN {expression} END"


def is_in_null_safe(expression: str, values: Collection[object]) -> str:
    """Build a null-safe ``is_in`` predicate: None matches null, and ``values`` may be empty."""
    return f"({is_in(expression, values or [None])} OR {expression} IS NULL AND {None in values})"
