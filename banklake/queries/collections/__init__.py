"""Collections queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.domains import collections
from banklake.plans.bank import Bank
from banklake.queries.common import columns


def collection_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan up to five collection attempts per at-risk loan, with more for loans further past due."""
    return columns(
        collections.build_worklist(Bank(spark, data_dir).loans),
        "task_no contract_id attempt_no customer_id days_past_due chance",
    )


def collection_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collection contact with its arrears portfolio, outcome, settlement and recovered amount."""
    return columns(
        Bank(spark, data_dir).collection_mart,
        """contract_id attempt_no customer_id days_past_due overdue_amount month channel approach contact_status
        outcome is_negotiation portfolio settlement_status settled_amount recovered""",
    )


def first_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's first negotiated settlement, with instalment amount, first due date and recovered amount."""
    return columns(
        collections.assign_settlement_numbers(
            collections.settlements(Bank(spark, data_dir).contracts)
        ),
        """settlement_no contract_id attempt_no customer_id agreed_on amount instalments status
        instalment_amount first_due_on is_standing payments recovered""",
    )


def settlement_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each settlement's monthly instalments with the amounts due and received."""
    return collections.settlement_schedule(
        collections.settlements(Bank(spark, data_dir).contracts)
    )


def collection_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collection attempts, outcomes and recoveries by month, portfolio, channel and approach."""
    return collections.calculate_monthly_kpis(Bank(spark, data_dir).collection_mart)


def customer_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts, settlements, recovered amount and collection risk per customer."""
    return Bank(spark, data_dir).collection_block.drop("reached", "last_contacted_on")


def settlement_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the payments on each loan's first negotiated settlement into one row per payment."""
    return collections.settlement_payments(
        collections.settlements(Bank(spark, data_dir).contracts)
    )
