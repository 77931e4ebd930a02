"""Credit cards: holdings, limits, purchases and monthly statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from banklake.functions.dates import REPORTING_DATE, day_of, days_since, month_of
from banklake.functions.money import round_to_cents, round_rate, mean, total
from banklake.functions.rules import case_when, holds, when_or_null
from banklake.functions.text import code, codes
from banklake.operators.columns import (
    explode_entries,
    with_columns,
    project,
    aggregate_by,
)
from banklake.operators.summaries import merge_summaries

MAX_LIMIT = 250_000
MAX_BILL = 250_000

# Flag conditions, evaluated on rounded amounts before out-of-range billed amounts are set to null.
STATEMENT_FLAGS = {
    "billed_missing": "billed IS NULL",
    "is_overpaid": "paid > 1.15 * billed",
    "is_revolving": "paid < billed AND paid >= minimum_due",
    "is_minimum_payment": "abs(paid - minimum_due) <= 5 OR paid BETWEEN minimum_due AND 1.2 * minimum_due",
    "dates_inconsistent": "due_on IS NOT NULL AND paid_on < closed_on",
}

CARD_CLUSTER_RULES = {
    "active_cards = 0": "SEM_CARTAO_ATIVO",
    "worst_statement_dpd >= 90": "RISCO_ALTO_CARTAO",
    "worst_statement_dpd >= 30": "RISCO_MEDIO_CARTAO",
    "valid_purchases >= 50": "ALTO_USO_CARTAO",
}
CARD_RISK = "worst_statement_dpd >= 90 OR revolving_uses >= 3 OR minimum_payments >= 3"


def clean_cards(holdings: DataFrame) -> DataFrame:
    """Clean card records, setting out-of-range limits to null and preserving the original in ``raw_credit_limit``."""
    limit_defect_rules = {
        "credit_limit IS NULL": "MISSING",
        "credit_limit <= 0": "NOT_POSITIVE",
        f"credit_limit > {MAX_LIMIT}": "OUTLIER",
    }
    return project(
        holdings.filter("kind = 'CARD'"),
        "holding_id AS card_id",
        "customer_id",
        "opened_on",
        "activated_on",
        "closed_on",
        "limit_history",
        "ingested_at",
        **codes("product", "status", "channel"),
        credit_limit=when_or_null(
            f"credit_limit > 0 AND credit_limit <= {MAX_LIMIT}",
            round_to_cents("credit_limit"),
        ),
        raw_credit_limit="credit_limit",
        limit_defect=case_when(limit_defect_rules),
        revolving_rate=round_rate("revolving_rate"),
        raw_revolving_rate="revolving_rate",
        dates_inconsistent=holds("closed_on < activated_on"),
    )


def limit_history(cards: DataFrame) -> DataFrame:
    """Return one row per limit review. Reviews are nested in their card, so only the customer reference can be orphaned."""
    parent_columns = ("card_id", "customer_id", "customer_orphan")
    return project(
        explode_entries(cards, "limit_history", *parent_columns),
        *parent_columns,
        "entry_no",
        "entry.as_of",
        total_limit=round_to_cents("entry.total_limit"),
        available_limit=round_to_cents("entry.available_limit"),
    )


def clean_statements(statements: DataFrame) -> DataFrame:
    """Flag payment behaviour and set out-of-range billed amounts to null, preserving the original in ``raw_billed``."""
    rounded_statements = with_columns(
        statements,
        month=month_of("billing_month"),
        status=code("status"),
        raw_billed="billed",
        **{
            column: round_to_cents(column)
            for column in ("billed", "paid", "minimum_due")
        },
    )
    return with_columns(
        rounded_statements,
        **{flag: holds(condition) for flag, condition in STATEMENT_FLAGS.items()},
        billed=when_or_null(f"billed BETWEEN 0 AND {MAX_BILL}", "billed"),
    )


def aggregate_cards_by_customer(cards: DataFrame) -> DataFrame:
    """Aggregate card counts and limits per customer, treating null limits as 0 in both the total and the average."""
    return aggregate_by(
        cards,
        ["customer_id"],
        cards="count(*)",
        active_cards="count_if(status = 'ATIVO')",
        cancelled_cards="count_if(status = 'CANCELADO')",
        total_limit=total("credit_limit"),
        avg_limit=mean("coalesce(credit_limit, 0)"),
    )


def aggregate_purchases_by_customer(purchases: DataFrame) -> DataFrame:
    """Aggregate the count, value and recency of valid purchases per customer."""
    return aggregate_by(
        purchases,
        ["customer_id"],
        valid_purchases="count_if(is_valid)",
        purchased=total("amount", where="is_valid"),
        avg_purchase=mean("amount", where="is_valid"),
        last_purchase_on=f"max({when_or_null('is_valid', day_of('occurred_at'))})",
    )


def aggregate_statements_by_customer(statements: DataFrame) -> DataFrame:
    """Aggregate card billing, payment and delinquency metrics per customer."""
    return aggregate_by(
        statements,
        ["customer_id"],
        statements="count(*)",
        billed=total("billed"),
        card_paid=total("paid"),
        worst_statement_dpd="max(coalesce(days_past_due, 0))",
        late_statements="count_if(days_past_due > 0)",
        revolving_uses="count_if(is_revolving)",
        minimum_payments="count_if(is_minimum_payment)",
    )


def customer_cards(
    cards: DataFrame,
    purchases: DataFrame,
    statements: DataFrame,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Return holdings, spending, payment behaviour and card risk per customer with a card, purchase or statement."""
    summaries = [
        aggregate_cards_by_customer(cards),
        aggregate_purchases_by_customer(purchases),
        aggregate_statements_by_customer(statements),
    ]
    return with_columns(
        merge_summaries(["customer_id"], summaries),
        days_since_purchase=days_since("last_purchase_on", reporting_date),
        card_cluster=case_when(CARD_CLUSTER_RULES, "USO_MODERADO_CARTAO"),
        card_risk=CARD_RISK,
    )


def calculate_billing_kpis(statements: DataFrame) -> DataFrame:
    """Aggregate billed, paid and overdue amounts, revolving credit use and average days past due by billing month."""
    return aggregate_by(
        statements,
        ["month"],
        cards="count(DISTINCT card_id)",
        statements="count(*)",
        billed=total("billed"),
        paid=total("paid"),
        late_statements="count_if(days_past_due > 0)",
        overdue_billed=total("billed", where="days_past_due > 0"),
        revolving_uses="count_if(is_revolving)",
        minimum_payments="count_if(is_minimum_payment)",
        avg_days_past_due=mean("coalesce(days_past_due, 0)"),
    )


def calculate_purchase_kpis(purchases: DataFrame) -> DataFrame:
    """Aggregate card spending by month, category and channel."""
    return aggregate_by(
        purchases,
        ["month", "category", "channel"],
        purchases="count(*)",
        valid_purchases="count_if(is_valid)",
        purchased=total("amount", where="is_valid"),
        avg_ticket=mean("amount", where="is_valid"),
    )
