"""Payments, stored as a nested array in both card statements and loan instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.functions.dates import month_of
from banklake.functions.money import round_to_cents
from banklake.functions.text import code
from banklake.operators.columns import explode_entries, project

EFFECTIVE = "EFETIVADO"


def flatten_payments(df: DataFrame, key_col: str, parent_entity: str) -> DataFrame:
    """Explode ``payments`` into one row per payment, keeping ``key_col``, foreign keys and orphan flags.

    ``parent_entity`` is the entity each row references in addition to the customer: ``card`` or ``contract``.
    """
    passthrough_cols = (
        key_col,
        f"{parent_entity}_id",
        "customer_id",
        f"{parent_entity}_orphan",
        "customer_orphan",
    )
    return project(
        explode_entries(df, "payments", *passthrough_cols),
        *passthrough_cols,
        "entry_no",
        "entry.paid_on",
        month=month_of("entry.paid_on"),
        amount=round_to_cents("entry.amount"),
        channel=code("entry.channel"),
        status=code("entry.status"),
    )
