"""Lending queries: proposals, policies, contracts and instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.analyses import loans, policies
from banklake.domains import contracts, credit, loan_book
from banklake.domains.payments import flatten_payments
from banklake.jobs.exports import export_portfolio
from banklake.jobs.loan_book import build_loan_book
from banklake.plans.bank import Bank
from banklake.plans.tables import STANDARD_POLICIES
from banklake.queries.common import columns
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.scratch import ScratchDirectory


def silver_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned loan applications, flagged for missing scores, future dates, invalid amounts and orphans."""
    return columns(
        Bank(spark, data_dir).silver_proposals,
        """proposal_id customer_id product channel proposed_on month amount term rate declared_income commitment
        engine_score engine_rating status refusal_reason score_missing is_future amount_invalid customer_orphan""",
    )


def silver_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned loans with their arrears bucket, flagged for negative balances, inconsistent dates and orphans."""
    return columns(
        Bank(spark, data_dir).silver_contracts,
        """contract_id proposal_id customer_id product channel status proposed_on signed_on released_on
        first_due_on month amount released_amount term rate balance days_past_due dpd_bucket balance_negative
        dates_inconsistent customer_orphan proposal_orphan""",
    )


def silver_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned instalments, flagged for overpayment, implausibly early payment and orphans."""
    return columns(
        Bank(spark, data_dir).silver_instalments,
        """instalment_id contract_id customer_id instalment_no due_on paid_on due_month paid_month amount paid
        days_past_due status is_overpaid paid_too_early contract_orphan customer_orphan""",
    )


def instalment_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten loan instalment payments into one row per payment, with orphan flags."""
    return flatten_payments(
        Bank(spark, data_dir).silver_instalments, "instalment_id", "contract"
    )


def loan_renegotiations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten loan renegotiations into one row per renegotiation, with orphan flags."""
    return credit.renegotiations(Bank(spark, data_dir).silver_contracts)


def customer_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan exposure, arrears and credit risk per customer."""
    bank = Bank(spark, data_dir)
    return bank.of_known_customers(bank.credit_block)


def credit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate proposals, approvals and rejections by month, product and channel."""
    return credit.credit_funnel(Bank(spark, data_dir).silver_proposals)


def pricing_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each proposal's rate with the pricing policies in effect on the proposal date."""
    return columns(
        Bank(spark, data_dir).priced_proposals,
        "proposal_id policy_code segment rate rate_min rate_max adherence",
    )


def credit_portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the loan book and its non-performing loan (NPL) ratio by signing month, product and channel."""
    return credit.calculate_portfolio_kpis(Bank(spark, data_dir).customer_contracts)


def delinquency_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate due, paid and late instalments of known loans by due month and status."""
    return credit.calculate_delinquency_kpis(
        Bank(spark, data_dir).contract_instalments.filter("NOT contract_orphan")
    )


def contract_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan with product codes, origin, lead times, prior loan count and an instalment summary."""
    bank = Bank(spark, data_dir)
    return columns(
        contracts.with_arrears(
            contracts.with_loan_history(contracts.classify_contracts(bank.contracts)),
            bank.instalments,
        ),
        """contract_id customer_id product product_code subproduct origin days_to_sign days_to_release
        prior_contracts instalments paid_instalments overdue_instalments overdue_amount worst_instalment_dpd
        total_paid""",
    )


def contract_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return renewal, renewal eligibility, delinquency and NPL flags for each loan."""
    return columns(
        Bank(spark, data_dir).contract_mart,
        "contract_id segment rating is_approved in_active_book is_renewal renewal_eligible is_delinquent is_npl",
    )


def contract_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contract counts, amounts, renewals and arrears by product, sub-product and origin."""
    return contracts.build_product_report(Bank(spark, data_dir).contract_mart)


def portfolio_last_12_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the last twelve months of lending by product, segment and channel, and export the result as CSV."""
    bank = Bank(spark, data_dir)
    path = f"{ScratchDirectory(spark, 'exports').path}/portfolio_last_12_months.csv"
    return export_portfolio(
        loans.summarise_last_twelve_months(
            bank.contracts, bank.profile, bank.reporting_date
        ),
        path,
    )


def instalment_schedule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each loan's repayment schedule from its terms and reconcile it with the booked schedule."""
    bank = Bank(spark, data_dir)
    return loans.reconcile_schedules(bank.contracts, bank.instalments)


def balance_recalculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each loan's straight-line balance and implied status with the booked values."""
    bank = Bank(spark, data_dir)
    return loans.reconcile_balances(bank.contracts, bank.reporting_date)


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the share of loans that have exceeded 90 days past due, by signing month and months on book."""
    bank = Bank(spark, data_dir)
    return loans.vintage_curves(bank.contracts, bank.instalments, bank.reporting_date)


def standard_policy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard policy grid and count the proposals priced outside each cell's rate band."""
    bank = Bank(spark, data_dir)
    grid = Lakehouse.scratch(spark).write(
        STANDARD_POLICIES, policies.build_standard_grid(spark).coalesce(1)
    )
    return policies.calculate_grid_usage(
        grid, credit.with_customer(bank.proposals, bank.profile)
    )


def policy_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check approved proposals against their policy limits, using the customer's registered income."""
    return policies.check_policy_compliance(Bank(spark, data_dir).priced_proposals)


def score_at_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's score and segment as of the proposal date."""
    bank = Bank(spark, data_dir)
    return policies.join_feeds_as_of_proposal(bank.proposals, bank.feeds)


def credit_refusal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rejection reasons by product, with the rejected applicants' score and debt-to-income ratio."""
    return policies.summarise_rejection_reasons(Bank(spark, data_dir).proposals)


def late_fee_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collected, waived and outstanding late fees by instalment due month."""
    return loans.calculate_late_fees(Bank(spark, data_dir).instalments)


def loan_lifecycle_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel for each monthly application cohort, from approval through repayment to payoff or default."""
    bank = Bank(spark, data_dir)
    return loans.build_lifecycle_funnel(bank.proposals, bank.loans, bank.reporting_date)


def loan_book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write month-end snapshots of each loan's balance and arrears, partitioned by month, and the loan book KPIs."""
    return build_loan_book(Bank(spark, data_dir), Lakehouse.scratch(spark))


def expected_credit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each open loan's twelve-month expected credit loss from the book's default and recovery history."""
    bank = Bank(spark, data_dir)
    loan_book_df = columns(
        bank.loan_book, "contract_id month product dpd_bucket outstanding"
    )
    return loan_book.calculate_expected_losses(loan_book_df, bank.reporting_date)


def npl_share_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the loan book and its NPL ratio by month end and product."""
    return loan_book.calculate_npl_history(Bank(spark, data_dir).loan_book)


def loan_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate monthly roll rates between arrears buckets, including payoffs, by product."""
    bank = Bank(spark, data_dir)
    return loan_book.calculate_roll_rates(bank.loan_book, bank.reporting_date)
