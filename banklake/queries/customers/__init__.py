"""Customer queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.analyses import cohorts
from banklake.analyses import customers as analyses
from banklake.plans.bank import Bank
from banklake.plans.tables import CUSTOMER_VIEW
from banklake.queries.common import columns
from banklake.sources.lakehouse import Lakehouse


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated customers with parsed birth date and income, plus age and income bands."""
    return columns(
        Bank(spark, data_dir).customers,
        "customer_id tax_id_hash registrations full_name birth_date age age_band income income_band",
    )


def silver_customer_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five normalised customer history feeds, flagging each customer's current record."""
    return columns(
        Bank(spark, data_dir).silver_feeds,
        """record_id customer_id feed as_of valid_to credit_score segment app_status device city state region
        email phone accepts_marketing is_current""",
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current score, rating, segment, address, activity and contact details."""
    return columns(
        Bank(spark, data_dir).profile,
        """customer_id credit_score rating segment city state region status app_status is_active
        days_since_login email phone accepts_marketing""",
    )


def customer_360_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile, tenure, digital engagement and credit potential per customer."""
    return columns(
        Bank(spark, data_dir).base_view,
        """customer_id segment rating is_active days_since_login age_band income days_registered
        days_in_relationship engagement credit_potential""",
    )


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cross-domain view, one row per customer, to the sdx layer and read it back."""
    customer_view = columns(
        Bank(spark, data_dir).customer_360,
        """customer_id income segment rating credit_score state region status is_active days_since_login
        active_accounts account_balance valid_transactions transacted days_since_transaction activity_cluster
        active_cards cancelled_cards total_limit purchased card_cluster card_risk
        contracts loan_balance npl_balance worst_dpd credit_cluster credit_risk
        transfer_requests paid_transfers transfer_cluster
        offers conversions crm_revenue crm_cluster
        sessions abandoned_sessions digital_cluster
        contacts broken_settlements contacted_overdue recovered collection_cluster collection_risk
        early_churn""",
    )
    return Lakehouse.scratch(spark).write(CUSTOMER_VIEW, customer_view)


def customer_base_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the customer base by age, income, status, segment, state and engagement."""
    return analyses.build_base_report(Bank(spark, data_dir).base_view)


def fading_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with declining activity and their disengagement signals."""
    bank = Bank(spark, data_dir)
    return analyses.fading_customers(
        bank.profile, bank.transactions, bank.cards, bank.reporting_date
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve registrations into identity clusters by shared tax ID hash, email address or phone number."""
    bank = Bank(spark, data_dir)
    return analyses.find_identity_clusters(bank.raw["bank_customers"], bank.feeds)


def active_status_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each customer's active status against their accounts, transactions, cards, loans and logins."""
    bank = Bank(spark, data_dir)
    return analyses.check_active_status(bank.product_view, bank.contracts)


def acquisition_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate monthly retention and transaction value by registration month and acquisition channel."""
    bank = Bank(spark, data_dir)
    return cohorts.calculate_retention(
        bank.customers, bank.transactions, bank.purchases, bank.reporting_date
    )
