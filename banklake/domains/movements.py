"""Movements of money. Account transactions and card purchases are delivered and cleaned alike."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from banklake.functions.dates import REPORTING_DATE, day_of, month_of
from banklake.functions.money import round_to_cents
from banklake.functions.rules import case_when, holds, literal, when_or_null
from banklake.functions.text import code, codes
from banklake.operators.columns import with_columns
from banklake.operators.latest import deduplicate

# A movement can be delivered many times; the last load, and within it the last file, counts.
INGESTION_ORDER_COLUMNS = ("ingested_at", "source_file")
# Loads run at most this many days late.
LATE_ARRIVAL_DAYS = 90


@dataclass(frozen=True)
class MovementConfig:
    """What differs between the two: id, code columns, the settled status and the largest credible amount."""

    key: str
    code_columns: tuple[str, ...]
    settled_status: str
    max_amount: int


TRANSACTION = MovementConfig(
    "transaction_id", ("tx_type", "channel", "category", "status"), "EFETIVADA", 200_000
)
PURCHASE = MovementConfig(
    "purchase_id", ("channel", "category", "status"), "APROVADA", 100_000
)


def clean_movements(
    deliveries: DataFrame, kind: MovementConfig, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """The last delivery of each movement, with implausible amounts removed and validity flagged.

    The delivered amount stays in ``raw_amount``. NaN sorts above every number, so it is an outlier.
    ``period`` is the unit in which movements are stored: the day while loads are still to be expected
    for it, and otherwise the month.
    """
    month = month_of("occurred_at")
    current = deduplicate(
        deliveries,
        kind.key,
        INGESTION_ORDER_COLUMNS,
        count_as="deliveries",
        gather_by=month,
    )
    plausible = f"amount BETWEEN 0 AND {kind.max_amount}"
    day = day_of("occurred_at")
    last_day = literal(reporting_date)
    is_recent = f"datediff({last_day}, {day}) BETWEEN 0 AND {LATE_ARRIVAL_DAYS}"
    settled = f"{code('status')} = {literal(kind.settled_status)}"
    defects = {
        "amount IS NULL": "MISSING",
        "amount < 0": "NEGATIVE",
        f"amount > {kind.max_amount}": "OUTLIER",
    }
    return with_columns(
        current,
        **codes(*kind.code_columns),
        month=month,
        period=f"IF({is_recent}, CAST({day} AS STRING), {month})",
        amount=when_or_null(plausible, round_to_cents("amount")),
        raw_amount="amount",
        amount_defect=case_when(defects),
        is_future=holds(f"{day} > {last_day}"),
        is_valid=holds(
            f"{settled} AND amount > 0 AND {plausible} AND {day} <= {last_day}"
        ),
    )
