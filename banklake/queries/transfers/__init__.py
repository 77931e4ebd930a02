"""Loan-transfer queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.domains import transfers
from banklake.plans.bank import Bank
from banklake.queries.common import columns


def transfer_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision for each eligible request to transfer a loan from another bank."""
    return columns(
        Bank(spark, data_dir).transfer_decisions,
        "contract_id customer_id bank_code channel requested_on balance gain status paid_on cash_released",
    )


def transfer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with source bank, product, origin, loss reason, lead times and ported contract number."""
    bank = Bank(spark, data_dir)
    return columns(
        transfers.transfer_mart(bank.transfer_decisions, bank.source_banks),
        """contract_id month bank_name bank_segment product subproduct origin loss_reason days_to_payout
        days_to_answer is_competitive ported_no""",
    )


def transfer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transfer funnel by month, product, channel, origin and source bank."""
    return transfers.build_funnel(Bank(spark, data_dir).transfer_requests)


def transfer_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate transfer funnel KPIs by month, product, channel and origin across all source banks."""
    return transfers.calculate_monthly_kpis(
        transfers.classify_requests(Bank(spark, data_dir).transfer_decisions)
    )


def customer_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfer requests, successful transfers and transfer cluster per customer."""
    bank = Bank(spark, data_dir)
    return bank.of_known_customers(bank.transfer_block)


def source_bank_win_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise transfer wins, losses, loss reasons and lead times by source bank."""
    return transfers.summarise_win_loss(Bank(spark, data_dir).transfer_requests)


def transfer_prospect_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, randomly ordered sample of loans to target with a transfer offer."""
    return transfers.sample_prospects(Bank(spark, data_dir).customer_contracts)


def ported_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans ported from other banks with their old and new rates and a gapless sequence number."""
    bank = Bank(spark, data_dir)
    paid_transfers = bank.transfer_decisions.filter(transfers.PAID)
    return transfers.ported_contracts(
        transfers.transfer_mart(paid_transfers, bank.source_banks)
    )


def transfer_rate_competitiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the transfer win rate by channel and interest rate reduction relative to the source bank."""
    return transfers.calculate_rate_competitiveness(
        transfers.classify_requests(Bank(spark, data_dir).transfer_decisions)
    )


def transfer_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts, drop-off and durations for the sent, answered and paid stages."""
    bank = Bank(spark, data_dir)
    return transfers.build_stage_funnel(
        transfers.classify_requests(bank.transfer_decisions), bank.reporting_date
    )
