"""Entry points that run each job against a scratch lakehouse.

For a single domain job, the lakehouse is first seeded with only the upstream data that job needs, derived
directly from the raw files, so it can be tested or benchmarked without running the upstream jobs.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from banklake.domains import churn, crm, executive, transfers
from banklake.domains.accounts import transaction_monthly_kpis
from banklake.domains.cards import aggregate_cards_by_customer
from banklake.domains.credit import aggregate_contracts_by_customer
from banklake.functions.dates import REPORTING_DATE
from banklake.functions.rules import literal
from banklake.jobs.base import write_tables
from banklake.jobs.migration import backfill_contacted_overdue
from banklake.jobs.publish import publish_dataframes
from banklake.jobs.refresh import JOBS, TABLE_BUILDERS, refresh_stale_tables, refresh
from banklake.jobs.star import build_star_schema
from banklake.plans import tables
from banklake.plans.bank import Bank
from banklake.plans.origin import Origin
from banklake.queries import accounts, cards, credit, customers
from banklake.queries.common import columns, create_scratch_lakehouse, plain
from banklake.queries.executive import CUSTOMER_VIEW_COLUMNS
from banklake.session import concurrently
from banklake.sources.lakehouse import COMPRESSION, Lakehouse, Table
from banklake.sources.raw import SCHEMAS, RawData
from banklake.sources.scratch import ScratchDirectory, materialize

# Maps each table published to the downstream warehouse to the query that defines its published columns.
PUBLISHED_TABLE_QUERIES = {
    tables.TRANSACTIONS: accounts.silver_transactions,
    tables.INSTALMENTS: credit.silver_instalments,
    tables.PURCHASES: cards.silver_card_purchases,
    tables.STATEMENTS: cards.silver_card_statements,
    tables.CUSTOMERS: customers.silver_customers,
    tables.ACCOUNTS: accounts.silver_accounts,
    tables.CARDS: cards.silver_cards,
    tables.PROPOSALS: credit.silver_proposals,
    tables.CONTRACTS: credit.silver_contracts,
    tables.ACTIVITY: accounts.customer_activity,
    tables.CUSTOMER_CARDS: cards.customer_cards,
    tables.CREDIT_RISK: credit.customer_credit,
    tables.TRANSACTION_KPIS: accounts.transaction_monthly_kpis,
    tables.BILLING_KPIS: cards.card_billing_kpis,
    tables.PORTFOLIO_KPIS: credit.credit_portfolio_kpis,
}


def _run_job_in_isolation(
    job_name: str, bank: Bank, upstream: Mapping[Table, DataFrame]
) -> DataFrame:
    return JOBS[job_name].run(
        bank.raw, create_scratch_lakehouse(upstream), bank.reporting_date
    )


def customer_domain_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer job and return its data quality counts."""
    return JOBS["customer_domain_build"].run(
        RawData(spark, data_dir), Lakehouse.scratch(spark)
    )


def account_domain_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the account job and return its data quality counts."""
    bank = Bank(spark, data_dir)
    upstream = {tables.CUSTOMERS: bank.customers, tables.BASE_VIEW: bank.base_view}
    return _run_job_in_isolation("account_domain_build", bank, upstream)


def card_domain_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the card job and return its data quality counts."""
    bank = Bank(spark, data_dir)
    upstream = {tables.CUSTOMERS: bank.customers, tables.BASE_VIEW: bank.base_view}
    return _run_job_in_isolation("card_domain_build", bank, upstream)


def credit_domain_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the credit job and return its data quality counts."""
    bank = Bank(spark, data_dir)
    upstream = {
        tables.CUSTOMERS: bank.customers,
        tables.PROFILE: bank.profile,
        tables.BASE_VIEW: bank.base_view,
    }
    return _run_job_in_isolation("credit_domain_build", bank, upstream)


def contract_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the contract mart job and return its data quality counts."""
    bank = Bank(spark, data_dir)
    upstream = {
        tables.CONTRACTS: bank.silver_contracts,
        tables.INSTALMENTS: bank.instalments.drop("payments"),
        tables.PROPOSALS: bank.proposals,
        tables.PROFILE: bank.profile,
    }
    return _run_job_in_isolation("contract_mart_build", bank, upstream)


def transfer_domain_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loan-transfer job and return its data quality counts."""
    bank = Bank(spark, data_dir)
    upstream = {
        tables.CONTRACTS: bank.customer_contracts,
        tables.BASE_VIEW: bank.base_view,
    }
    return _run_job_in_isolation("transfer_domain_build", bank, upstream)


def crm_domain_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the campaign job and return its data quality counts."""
    bank = Bank(spark, data_dir)
    upstream = {
        tables.BASE_VIEW: bank.base_view,
        tables.ACTIVITY: bank.activity_block,
        tables.CUSTOMER_CARDS: aggregate_cards_by_customer(bank.cards),
        tables.CREDIT_RISK: aggregate_contracts_by_customer(bank.contracts),
        tables.CUSTOMER_TRANSFERS: bank.transfer_block,
    }
    return _run_job_in_isolation("crm_domain_build", bank, upstream)


def digital_domain_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the digital-channel job and return its data quality counts."""
    bank = Bank(spark, data_dir)
    return _run_job_in_isolation(
        "digital_domain_build", bank, {tables.BASE_VIEW: bank.base_view}
    )


def collection_domain_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collections job and return its data quality counts."""
    bank = Bank(spark, data_dir)
    upstream = {
        tables.CONTRACTS: bank.contracts,
        tables.INSTALMENTS: bank.instalments.drop("payments"),
        tables.BASE_VIEW: bank.base_view,
    }
    return _run_job_in_isolation("collection_domain_build", bank, upstream)


def churn_domain_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the churn job and return its data quality counts."""
    bank = Bank(spark, data_dir)
    return _run_job_in_isolation(
        "churn_domain_build", bank, {tables.CUSTOMER_VIEW: bank.customer_360}
    )


def executive_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the executive job and return its data quality counts."""
    bank = Bank(spark, data_dir)
    # Materialise the cleaned transactions once, since both the customer view and the monthly KPIs read them.
    bank.transactions = materialize(
        bank.transactions.drop("description", "source_file", "deliveries"),
        "transactions",
    )
    upstream = {
        tables.FINAL_VIEW: bank.scored_view,
        tables.TRANSACTION_KPIS: transaction_monthly_kpis(bank.transactions),
        tables.ACCOUNTS: bank.accounts,
        tables.CARDS: bank.cards,
        tables.STATEMENTS: bank.statements,
        tables.CONTRACT_MART: bank.loans,
        tables.TRANSFER_MART: transfers.classify_requests(bank.transfer_decisions),
        tables.OFFER_MART: crm.with_campaign(bank.offers, bank.campaigns),
        tables.SESSIONS: bank.sessions,
        tables.COLLECTION_MART: bank.collection_mart,
    }
    return _run_job_in_isolation("executive_layer_build", bank, upstream)


def lakehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eleven jobs from raw files to the executive layer and return their data quality counts."""
    return refresh(RawData(spark, data_dir), Lakehouse.scratch(spark))


def split_incremental_load(raw: RawData, cutoff_date: date) -> tuple[RawData, RawData]:
    """Split raw data into history and an incremental load, each in its own scratch directory.

    The incremental load holds the rows ingested on or after ``cutoff_date``. Tables that do not support
    incremental loads are not copied; the history references their original paths.
    """
    raw.require(SCHEMAS)
    scratch_dir = ScratchDirectory(raw.spark, "deliveries")
    non_incremental_paths = {
        name: raw.path(name) for name in SCHEMAS if name not in tables.LOAD_TARGETS
    }
    history = RawData(
        raw.spark, f"{scratch_dir.path}/history", elsewhere=non_incremental_paths
    )
    incremental_load = RawData(raw.spark, f"{scratch_dir.path}/load")
    is_new = f"ingested_at >= TIMESTAMP_NTZ {literal(cutoff_date.isoformat())}"

    def split_table(name: str) -> None:
        df = raw[name]
        df.filter(is_new).write.parquet(
            incremental_load.path(name), compression=COMPRESSION
        )
        df.filter(f"({is_new}) IS NOT TRUE").write.parquet(
            history.path(name), compression=COMPRESSION
        )

    concurrently(raw.spark, split_table, tables.LOAD_TARGETS)
    return history, incremental_load


def dashboard_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard star schema (four dimensions and six fact tables) and return its control totals."""
    return build_star_schema(Bank(spark, data_dir), Lakehouse.scratch(spark))


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the core tables to a downstream warehouse via CSV files and reconcile the loaded data.

    For raw input, the jobs' table builders write each table once, deriving the aggregates from the silver tables.
    """
    bank = Bank(spark, data_dir)
    source = bank.lake or Lakehouse.scratch(spark)
    stale_table_builders = {
        table if bank.lake else plain(table): TABLE_BUILDERS[table]
        for table in source.outdated(PUBLISHED_TABLE_QUERIES)
    }
    write_tables(stale_table_builders, Origin(bank.raw, bank.reporting_date), source)
    published_columns = {
        table: query(spark, source.root).columns
        for table, query in PUBLISHED_TABLE_QUERIES.items()
    }
    return publish_dataframes(
        {
            plain(table): source[table].select(published_columns[table])
            for table in published_columns
        },
        Lakehouse.scratch(spark),
    )


def overdue_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the executive view with its published columns, then backfill the overdue amount under collection."""
    lake = create_scratch_lakehouse(
        {tables.CUSTOMER_VIEW: Bank(spark, data_dir).customer_360}
    )
    view = executive.build_customer_view(churn.score(lake[tables.CUSTOMER_VIEW]))
    lake.write(tables.EXECUTIVE_CUSTOMERS, columns(view, CUSTOMER_VIEW_COLUMNS))
    return columns(
        backfill_contacted_overdue(lake),
        "customer_id risk_class churn_score contacted_overdue",
    )
