"""Credit card queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.analyses import cards as analyses
from banklake.domains import cards
from banklake.domains.payments import flatten_payments
from banklake.plans.bank import Bank
from banklake.queries.common import columns


def silver_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned cards, flagged for implausible limits, inconsistent dates and unknown customers."""
    return columns(
        Bank(spark, data_dir).silver_cards,
        """card_id customer_id product status channel opened_on closed_on credit_limit limit_defect
        dates_inconsistent customer_orphan""",
    )


def card_limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each card's limit history into one row per review."""
    return cards.limit_history(Bank(spark, data_dir).silver_cards)


def silver_card_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingested record for each purchase, with validity, future-date and orphan flags."""
    return columns(
        Bank(spark, data_dir).silver_purchases,
        """purchase_id deliveries card_id customer_id occurred_at month category channel status instalments
        amount amount_defect is_future is_valid card_orphan customer_orphan""",
    )


def silver_card_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned statements with overpayment, revolving, minimum-payment, inconsistent-date and orphan flags."""
    return columns(
        Bank(spark, data_dir).silver_statements,
        """statement_id card_id customer_id month status days_past_due billed paid minimum_due billed_missing
        is_overpaid is_revolving is_minimum_payment dates_inconsistent card_orphan customer_orphan""",
    )


def statement_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten card statement payments into one row per payment, with orphan flags."""
    return flatten_payments(
        Bank(spark, data_dir).silver_statements, "statement_id", "card"
    )


def customer_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card holdings, spending, statement behaviour and card risk per customer."""
    bank = Bank(spark, data_dir)
    return columns(
        bank.of_known_customers(bank.card_block),
        """customer_id cards active_cards cancelled_cards total_limit avg_limit valid_purchases purchased
        last_purchase_on statements billed worst_statement_dpd late_statements revolving_uses minimum_payments
        card_cluster card_risk""",
    )


def card_billing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly billing, payments, arrears, revolving use and average days past due for known cards."""
    return cards.calculate_billing_kpis(
        Bank(spark, data_dir).card_statements.filter("NOT card_orphan")
    )


def card_purchase_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate card spending by month, category and channel."""
    return cards.calculate_purchase_kpis(Bank(spark, data_dir).purchases)


def limit_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of credit limit increases on billing and delinquency."""
    bank = Bank(spark, data_dir)
    return analyses.calculate_limit_change_impact(bank.cards, bank.statements)


def billing_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's billing months, flagging missing statements between billed months."""
    bank = Bank(spark, data_dir)
    return analyses.flag_billing_month_gaps(
        bank.cards, bank.statements, bank.reporting_date
    )


def card_limit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit limits and utilisation by review month and card product."""
    return analyses.calculate_limit_utilisation(Bank(spark, data_dir).cards)


def card_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the share of cards that move between arrears buckets from each billing month to the next."""
    return analyses.calculate_roll_rates(Bank(spark, data_dir).statements)


def limit_change_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revolving interest, spending, utilisation and cardholder score before and after limit reviews."""
    bank = Bank(spark, data_dir)
    return analyses.calculate_limit_change_revenue(
        bank.cards, bank.statements, bank.purchases, bank.feeds, bank.reporting_date
    )


def card_portfolio_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise issued, cancelled and open cards and the payment rate by month and card product."""
    bank = Bank(spark, data_dir)
    return analyses.summarise_portfolio_by_month(
        bank.cards, bank.statements, bank.reporting_date
    )
