"""Data-quality and reconciliation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.analyses import reconciliation, stewardship
from banklake.jobs.exports import export_findings
from banklake.plans.bank import Bank
from banklake.sources.scratch import ScratchDirectory


def quality_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and failed data-quality check in the silver tables."""
    bank = Bank(spark, data_dir)
    return reconciliation.find_quality_exceptions(
        {
            "silver_accounts": bank.silver_accounts,
            "silver_cards": bank.silver_cards,
            "silver_transactions": bank.silver_transactions,
            "silver_card_purchases": bank.silver_purchases,
            "silver_card_statements": bank.silver_statements,
            "silver_proposals": bank.silver_proposals,
            "silver_contracts": bank.silver_contracts,
            "silver_instalments": bank.silver_instalments,
            "silver_customers": bank.customers,
            "customer_profile": bank.profile,
        }
    )


def contract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile contracts with instalments and export the findings by issue, with a summary."""
    bank = Bank(spark, data_dir)
    findings = reconciliation.reconcile_contracts(bank.contracts, bank.instalments)
    return export_findings(findings, ScratchDirectory(spark, "exports").path)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements and instalments whose effective payments do not sum to the recorded paid amount."""
    bank = Bank(spark, data_dir)
    return reconciliation.find_payment_mismatches(bank.statements, bank.instalments)


def unknown_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown and synonym status, channel and product codes in silver tables, with row counts and amounts."""
    bank = Bank(spark, data_dir)
    return stewardship.find_unknown_codes(
        customer_profile=bank.profile,
        silver_accounts=bank.accounts,
        silver_cards=bank.cards,
        silver_transactions=bank.transactions,
        silver_card_purchases=bank.purchases,
        silver_card_statements=bank.statements,
        silver_proposals=bank.proposals,
        silver_contracts=bank.contracts,
        silver_instalments=bank.instalments,
    )


def customer_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer attributes that conflict between the core system and the address, segment and app systems."""
    bank = Bank(spark, data_dir)
    return stewardship.find_source_conflicts(bank.customers, bank.feeds)
