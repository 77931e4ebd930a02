"""Account job: build cleaned account and transaction tables, customer activity and monthly KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains import silver
from banklake.domains.accounts import (
    calendar,
    customer_activity,
    transaction_monthly_kpis,
)
from banklake.jobs.base import Job, TableBuilders
from banklake.operators.summaries import compute_check_counts, distinct_count
from banklake.plans.tables import (
    ACCOUNTS,
    ACTIVITY,
    CALENDAR,
    CUSTOMERS,
    TRANSACTIONS,
    TRANSACTION_KPIS,
)
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.raw import RawData

TABLE_BUILDERS: TableBuilders = {
    ACCOUNTS: lambda ctx: silver.accounts(ctx.raw["holdings"], ctx[CUSTOMERS]),
    TRANSACTIONS: lambda ctx: silver.transactions(
        ctx.raw["account_transactions"],
        ctx[ACCOUNTS],
        ctx[CUSTOMERS],
        ctx.reporting_date,
    ),
    ACTIVITY: lambda ctx: customer_activity(
        ctx.known(ACCOUNTS), ctx.known(TRANSACTIONS), ctx.reporting_date
    ),
    TRANSACTION_KPIS: lambda ctx: transaction_monthly_kpis(ctx[TRANSACTIONS]),
    CALENDAR: lambda ctx: calendar(ctx.lake.spark, last_day=ctx.reporting_date),
}


def count(raw: RawData, lake: Lakehouse) -> list[DataFrame]:
    """Count raw and cleaned rows, orphan records and invalid amounts."""
    return [
        compute_check_counts(
            raw["holdings"], raw_accounts="count_if(kind = 'ACCOUNT')"
        ),
        compute_check_counts(raw["account_transactions"], raw_transactions="count(*)"),
        compute_check_counts(
            lake[ACCOUNTS],
            accounts="count(*)",
            accounts_orphan="count_if(customer_orphan)",
            balance_missing="count_if(balance_defect = 'MISSING')",
            balance_outlier="count_if(balance_defect = 'OUTLIER')",
            customers_with_account=distinct_count(
                "customer_id", where="NOT customer_orphan"
            ),
        ),
        compute_check_counts(
            lake[TRANSACTIONS],
            transactions="count(*)",
            transactions_account_orphan="count_if(account_orphan)",
            transactions_customer_orphan="count_if(customer_orphan)",
            transactions_future="count_if(is_future)",
            transactions_valid="count_if(is_valid)",
            amount_missing="count_if(amount_defect = 'MISSING')",
            amount_negative="count_if(amount_defect = 'NEGATIVE')",
            customers_with_transaction=distinct_count("customer_id", where="is_valid"),
        ),
    ]


JOB = Job(
    "account_domain_build",
    TABLE_BUILDERS,
    count,
    raw_inputs=("holdings", "account_transactions"),
)
