"""Cross-domain churn and executive queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.analyses import customers, revenue
from banklake.domains import churn, executive, transfers
from banklake.jobs.exports import export_recommended_base
from banklake.plans.bank import Bank
from banklake.queries.common import columns
from banklake.sources.scratch import ScratchDirectory

CUSTOMER_VIEW_COLUMNS = """customer_id full_name segment rating state region income contracts loan_balance
    npl_balance recovered next_action churn_score churn_band retention_action risk_class profile"""


def churn_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn score (0 to 100) and its nine scorecard components."""
    return Bank(spark, data_dir).scored_view.selectExpr(
        "customer_id", *churn.SCORECARD, "churn_score"
    )


def churn_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn band and recommended retention action per customer."""
    bank = Bank(spark, data_dir)
    return columns(
        churn.churn_mart(bank.scored_view, bank.reporting_date),
        "customer_id month segment churn_score churn_band churn_risk churn_critical retention_action",
    )


def churn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts, scores and exposure by segment, churn band and retention action."""
    bank = Bank(spark, data_dir)
    return churn.churn_kpis(churn.churn_mart(bank.scored_view, bank.reporting_date))


def churn_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customers and balances at risk of churn by product family and segment."""
    return customers.summarise_churn_by_product(Bank(spark, data_dir).scored_view)


def estimated_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly revenue from loans, revolving card debt, account fees and campaigns."""
    bank = Bank(spark, data_dir)
    revenue_by_source = {
        "loan_interest": revenue.loan_interest(bank.instalments, bank.contracts),
        "revolving_interest": revenue.revolving_interest(bank.statements, bank.cards),
        "account_fees": revenue.account_fees(bank.transactions),
        "campaign_revenue": revenue.campaign_revenue(bank.offers),
    }
    return revenue.summarise_revenue_by_month(revenue_by_source, bank.reporting_date)


def executive_bank_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bank-wide KPIs as a single row."""
    return columns(
        Bank(spark, data_dir).scorecard,
        """customers active_share accounts account_balance valid_transactions transacted active_cards total_limit
        card_billed card_paid contracts loan_balance npl_share transfer_requests transfer_conversion crm_revenue
        crm_conversion sessions digital_completion contacts recovered churn_risk_share avg_churn_score""",
    )


def executive_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with overall risk class, relationship profile and recommended actions."""
    return columns(Bank(spark, data_dir).executive_customers, CUSTOMER_VIEW_COLUMNS)


def executive_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer metrics from all domains by segment, location, churn band, risk class and profile."""
    return columns(
        executive.build_dashboard(Bank(spark, data_dir).executive_customers),
        """segment state region churn_band risk_class profile customers active_customers avg_credit_score
        avg_income avg_churn_score account_balance transacted active_cards total_limit purchased contracts
        loan_balance npl_balance transfer_requests paid_transfers offers conversions crm_revenue sessions
        abandoned_sessions contacts broken_settlements recovered""",
    )


def executive_product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine loan, loan transfer and card billing KPIs into one product table."""
    bank = Bank(spark, data_dir)
    return executive.calculate_product_kpis(
        bank.loans,
        transfers.classify_requests(bank.transfer_decisions),
        bank.statements,
    )


def executive_risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure by risk class, churn band and the collection, digital and campaign clusters."""
    return executive.calculate_risk_kpis(Bank(spark, data_dir).executive_customers)


def priority_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 highest-priority customers."""
    return columns(
        executive.select_priority_customers(Bank(spark, data_dir).executive_customers),
        """list_rank customer_id full_name segment risk_class churn_score profile loan_balance npl_balance
        next_action retention_action""",
    )


def executive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export management's 10,000 recommended customers to a spreadsheet-compatible CSV and return them."""
    path = f"{ScratchDirectory(spark, 'exports').path}/recommended_base.csv"
    return export_recommended_base(Bank(spark, data_dir).executive_customers, path)


def analyst_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysts' top-100 customer and contract rankings in one table."""
    bank = Bank(spark, data_dir)
    return customers.build_top_n_rankings(bank.scored_view, bank.contract_mart)
