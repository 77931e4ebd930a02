"""Exact decimal arithmetic for monetary amounts and rates.

Amounts are cast to decimal on read, so totals do not depend on the order in which
partitions are aggregated.
"""

from __future__ import annotations

from decimal import Decimal

from banklake.functions.rules import when_or_null

# The annuity formula is undefined at a zero rate, so lower rates are clamped to this minimum.
MINIMUM_RATE = 0.0001


def round_to_cents(amount: str) -> str:
    """Round an amount half up to cents; null on NaN or overflow."""
    return f"try_cast({amount} AS DECIMAL(18, 2))"


def round_rate(rate: str) -> str:
    """Round a rate half up to four decimal places; null on NaN or overflow."""
    return f"try_cast({rate} AS DECIMAL(18, 4))"


def sum_or_null(amount: str, where: str | None = None) -> str:
    """Sum the non-null amounts, returning null if there are none."""
    return f"CAST(sum({when_or_null(where, amount) if where else amount}) AS DECIMAL(28, 2))"


def total(amount: str, where: str | None = None) -> str:
    """Sum the non-null amounts, returning 0 if there are none."""
    return f"coalesce({sum_or_null(amount, where)}, 0)"


def array_sum(array: str, amount: str, where: str) -> str:
    """Sum ``amount`` over the array elements matching ``where``, returning 0 if there are none.

    Both expressions refer to the array element as ``entry``.
    """
    merge_expr = (
        f"CAST(so_far + coalesce({when_or_null(where, amount)}, 0) AS DECIMAL(28, 2))"
    )
    return f"coalesce(aggregate({array}, CAST(0 AS DECIMAL(28, 2)), (so_far, entry) -> {merge_expr}), 0)"


def ratio(numerator: str, denominator: str, scale: int = 4) -> str:
    """Divide and round half away from zero; null when the denominator is 0 or null.

    Decimal division already rounds its result, and double rounding can change the last digit.
    Counting whole half-units with integer division avoids the intermediate rounding.
    """
    halves_per_unit = 2 * 10**scale
    half_units = f"(({numerator}) * {halves_per_unit}BD) DIV nullif({denominator}, 0)"
    return f"CAST(({half_units}) * {Decimal(1) / halves_per_unit:f}BD AS DECIMAL(18, {scale}))"


def mean(value: str, scale: int = 2, where: str | None = None) -> str:
    """Average the non-null values, rounding half away from zero; null if there are none."""
    filtered_value = when_or_null(where, value) if where else value
    return ratio(f"sum({filtered_value})", f"count({filtered_value})", scale)


def share_where(condition: str) -> str:
    """Return the fraction of rows matching the condition, to four decimal places."""
    return ratio(f"count_if({condition})", "count(*)")


def annuity_payment(principal: str, rate: str, term: str) -> str:
    """Calculate the unrounded fixed monthly instalment that repays ``principal`` in ``term`` months."""
    monthly_rate = f"CAST(greatest({rate}, {MINIMUM_RATE}) AS DOUBLE)"
    return f"CAST({principal} AS DOUBLE) * {monthly_rate} / (1 - pow(1 + {monthly_rate}, -{term}))"
