"""Account and transaction queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.analyses import estimates
from banklake.domains import accounts
from banklake.plans.bank import Bank
from banklake.plans.tables import CALENDAR
from banklake.queries.common import columns
from banklake.sources.lakehouse import Lakehouse


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned accounts, flagged for implausible balances, inconsistent dates and unknown customers."""
    return columns(
        Bank(spark, data_dir).silver_accounts,
        """account_id customer_id product status channel opened_on closed_on balance balance_defect
        dates_inconsistent customer_orphan""",
    )


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingested record for each transaction, with validity, future-date and orphan flags."""
    return columns(
        Bank(spark, data_dir).silver_transactions,
        """transaction_id deliveries account_id customer_id occurred_at month tx_type channel category status
        description amount amount_defect is_future is_valid account_orphan customer_orphan""",
    )


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account totals, transaction volume, recency and activity cluster per customer."""
    bank = Bank(spark, data_dir)
    return columns(
        bank.of_known_customers(bank.activity_block),
        """customer_id accounts active_accounts account_balance first_opened_on transactions valid_transactions
        transacted avg_ticket last_transaction_on days_since_transaction active_months pix_sent pix_received
        activity_cluster""",
    )


def transaction_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts, total and average amounts, and defects by month, type, channel and category."""
    return accounts.transaction_monthly_kpis(Bank(spark, data_dir).transactions)


def calendar_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar dimension to the gold layer and join daily transaction totals to it."""
    bank = Bank(spark, data_dir)
    calendar_df = Lakehouse.scratch(spark).write(
        CALENDAR, accounts.calendar(spark, last_day=bank.reporting_date)
    )
    return accounts.aggregate_daily_activity(calendar_df, bank.transactions)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transacting customers per month and channel, and over a three-month window."""
    return estimates.active_customers(Bank(spark, data_dir).transactions)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of transaction amounts per year and type."""
    return estimates.estimate_amount_quantiles(Bank(spark, data_dir).transactions)
