"""Current accounts and their transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from banklake.functions.dates import (
    HISTORY_START,
    REPORTING_DATE,
    day_of,
    days_since,
    month_of,
)
from banklake.functions.money import round_to_cents, mean, ratio, total
from banklake.functions.rules import case_when, holds, literal, when_or_null
from banklake.functions.text import codes
from banklake.operators.columns import with_columns, project, aggregate_by
from banklake.operators.summaries import low_cardinality_distinct_count, merge_summaries

MAX_BALANCE = 250_000

ACTIVITY_RULES = {
    "valid_transactions = 0": "SEM_MOVIMENTO",
    "days_since_transaction > 180": "INATIVO_TRANSACIONAL",
    "days_since_transaction > 90": "BAIXA_ATIVIDADE",
    "valid_transactions >= 100": "ALTA_ATIVIDADE",
}
HIGH_ACTIVITY_CLUSTERS = ("ALTA_ATIVIDADE", "ATIVIDADE_MEDIA")
LOW_ACTIVITY_CLUSTERS = ("BAIXA_ATIVIDADE", "INATIVO_TRANSACIONAL", "SEM_MOVIMENTO")


def clean_accounts(holdings: DataFrame) -> DataFrame:
    """Clean account records, setting outlier balances to null and preserving the original in ``raw_balance``."""
    balance_defect_expr = case_when(
        {
            "balance IS NULL": "MISSING",
            f"balance > {MAX_BALANCE} OR {round_to_cents('balance')} IS NULL": "OUTLIER",
        }
    )
    return project(
        holdings.filter("kind = 'ACCOUNT'"),
        "holding_id AS account_id",
        "customer_id",
        "branch",
        "opened_on",
        "closed_on",
        "ingested_at",
        **codes("product", "status", "channel"),
        balance=when_or_null(f"balance <= {MAX_BALANCE}", round_to_cents("balance")),
        raw_balance="balance",
        balance_defect=balance_defect_expr,
        dates_inconsistent=holds("closed_on < opened_on"),
    )


def aggregate_accounts_by_customer(accounts: DataFrame) -> DataFrame:
    """Aggregate account counts, total balance and earliest opening date per customer."""
    return aggregate_by(
        accounts,
        ["customer_id"],
        accounts="count(*)",
        active_accounts="count_if(status = 'ATIVA')",
        account_balance=total("balance"),
        first_opened_on="min(opened_on)",
    )


def aggregate_transactions_by_customer(transactions: DataFrame) -> DataFrame:
    """Aggregate the volume and recency of valid transactions per customer."""
    valid_date_expr = when_or_null("is_valid", day_of("occurred_at"))
    return aggregate_by(
        transactions,
        ["customer_id"],
        transactions="count(*)",
        valid_transactions="count_if(is_valid)",
        transacted=total("amount", where="is_valid"),
        last_transaction_on=f"max({valid_date_expr})",
        active_months=low_cardinality_distinct_count(
            f"trunc({valid_date_expr}, 'month')"
        ),
        pix_sent="count_if(is_valid AND tx_type = 'PIX_ENVIADO')",
        pix_received="count_if(is_valid AND tx_type = 'PIX_RECEBIDO')",
    )


def customer_activity(
    accounts: DataFrame, transactions: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Return account totals, transaction volume, recency and activity cluster per customer with accounts or transactions."""
    customer_metrics = with_columns(
        merge_summaries(
            ["customer_id"],
            [
                aggregate_accounts_by_customer(accounts),
                aggregate_transactions_by_customer(transactions),
            ],
        ),
        avg_ticket=f"coalesce({ratio('transacted', 'valid_transactions', 2)}, 0)",
        days_since_transaction=days_since("last_transaction_on", reporting_date),
    )
    return with_columns(
        customer_metrics, activity_cluster=case_when(ACTIVITY_RULES, "ATIVIDADE_MEDIA")
    )


def transaction_monthly_kpis(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction counts, total and average amounts, and defects by month, type, channel and category."""
    return aggregate_by(
        transactions,
        ["month", "tx_type", "channel", "category"],
        transactions="count(*)",
        valid_transactions="count_if(is_valid)",
        transacted=total("amount", where="is_valid"),
        avg_ticket=mean("amount", where="is_valid"),
        cancelled="count_if(status = 'CANCELADA')",
        denied="count_if(status = 'NEGADA')",
        inconsistent="count_if(is_future OR amount_defect IN ('MISSING', 'NEGATIVE'))",
    )


def calendar(
    spark: SparkSession,
    first_day: date = HISTORY_START,
    last_day: date = REPORTING_DATE,
) -> DataFrame:
    """Build the calendar dimension with one row per day and weekdays numbered from 0 (Sunday)."""
    day_offsets = spark.range((last_day - first_day).days + 1, numPartitions=1)
    return project(
        project(
            day_offsets,
            calendar_date=f"date_add({literal(first_day)}, CAST(id AS INT))",
        ),
        "calendar_date",
        year="year(calendar_date)",
        month_no="month(calendar_date)",
        day_no="day(calendar_date)",
        month=month_of("calendar_date"),
        weekday="dayofweek(calendar_date) - 1",
        is_weekend="dayofweek(calendar_date) IN (1, 7)",
        month_start="trunc(calendar_date, 'month')",
        month_end="last_day(calendar_date)",
    )


def aggregate_daily_activity(
    calendar_df: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Join daily totals of valid transactions to the calendar, filling days that have none with zero."""
    valid_transactions = project(
        transactions.filter("is_valid"), "amount", calendar_date=day_of("occurred_at")
    )
    daily_totals = aggregate_by(
        valid_transactions,
        ["calendar_date"],
        valid_transactions="count(*)",
        transacted=total("amount"),
    )
    return with_columns(
        calendar_df.join(daily_totals, "calendar_date", "left"),
        valid_transactions="coalesce(valid_transactions, 0)",
        transacted="coalesce(transacted, 0)",
    )
