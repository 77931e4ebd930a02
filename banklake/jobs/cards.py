"""Card job: build cleaned card, limit, purchase, statement and payment tables, and card usage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains import silver
from banklake.domains.cards import (
    calculate_billing_kpis,
    customer_cards,
    limit_history,
    calculate_purchase_kpis,
)
from banklake.domains.payments import flatten_payments
from banklake.functions.lists import length
from banklake.jobs.base import Job, TableBuilders
from banklake.operators.summaries import compute_check_counts, distinct_count
from banklake.plans.tables import (
    BILLING_KPIS,
    CARDS,
    CUSTOMER_CARDS,
    CUSTOMERS,
    LIMIT_HISTORY,
    PURCHASES,
    PURCHASE_KPIS,
    STATEMENTS,
    STATEMENT_PAYMENTS,
)
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.raw import RawData

TABLE_BUILDERS: TableBuilders = {
    CARDS: lambda ctx: silver.cards(ctx.raw["holdings"], ctx[CUSTOMERS]),
    PURCHASES: lambda ctx: silver.purchases(
        ctx.raw["card_purchases"], ctx[CARDS], ctx[CUSTOMERS], ctx.reporting_date
    ),
    STATEMENTS: lambda ctx: silver.statements(
        ctx.raw["card_statements"], ctx[CARDS], ctx[CUSTOMERS]
    ),
    LIMIT_HISTORY: lambda ctx: limit_history(ctx[CARDS]),
    CUSTOMER_CARDS: lambda ctx: customer_cards(
        ctx.known(CARDS),
        ctx.known(PURCHASES),
        ctx.known(STATEMENTS),
        ctx.reporting_date,
    ),
    STATEMENT_PAYMENTS: lambda ctx: flatten_payments(
        ctx[STATEMENTS], "statement_id", "card"
    ),
    BILLING_KPIS: lambda ctx: calculate_billing_kpis(
        ctx[STATEMENTS].filter("NOT card_orphan")
    ),
    PURCHASE_KPIS: lambda ctx: calculate_purchase_kpis(ctx[PURCHASES]),
}


def count(raw: RawData, lake: Lakehouse) -> list[DataFrame]:
    """Count raw and cleaned rows, orphan records, and anomalies in limits, amounts and statements."""
    return [
        compute_check_counts(raw["holdings"], raw_cards="count_if(kind = 'CARD')"),
        compute_check_counts(raw["card_purchases"], raw_purchases="count(*)"),
        compute_check_counts(
            raw["card_statements"],
            raw_statements="count(*)",
            raw_payments=f"sum({length('payments')})",
        ),
        compute_check_counts(lake[STATEMENT_PAYMENTS], payments="count(*)"),
        compute_check_counts(
            lake[CARDS],
            cards="count(*)",
            cards_orphan="count_if(customer_orphan)",
            limit_missing="count_if(limit_defect = 'MISSING')",
            limit_outlier="count_if(limit_defect = 'OUTLIER')",
            customers_with_card=distinct_count(
                "customer_id", where="NOT customer_orphan"
            ),
            customers_with_active_card=distinct_count(
                "customer_id", where="NOT customer_orphan AND status = 'ATIVO'"
            ),
        ),
        compute_check_counts(
            lake[PURCHASES],
            purchases="count(*)",
            purchases_card_orphan="count_if(card_orphan)",
            purchases_valid="count_if(is_valid)",
            amount_missing="count_if(amount_defect = 'MISSING')",
            amount_negative="count_if(amount_defect = 'NEGATIVE')",
        ),
        compute_check_counts(
            lake[STATEMENTS],
            statements="count(*)",
            statements_card_orphan="count_if(card_orphan)",
            statements_billed_missing="count_if(billed_missing)",
            statements_overpaid="count_if(is_overpaid)",
        ),
    ]


JOB = Job(
    "card_domain_build",
    TABLE_BUILDERS,
    count,
    raw_inputs=("holdings", "card_purchases", "card_statements"),
)
