"""Revenue estimates for the executive dashboard, as the source systems do not record revenue.

Each revenue source is a DataFrame with ``earned_on`` and ``earned`` (rounded to cents) columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from banklake.functions.dates import REPORTING_DATE, day_of, month_of
from banklake.functions.money import round_to_cents, total
from banklake.functions.rules import literal
from banklake.operators.columns import with_columns, project, aggregate_by
from banklake.operators.latest import lowest_by
from banklake.operators.skew import lookup_join
from banklake.operators.summaries import merge_summaries

FEE_TRANSACTION_TYPE = "TARIFA"
# Monthly rates above 100% are source system errors and are excluded from revenue.
MAX_RATE = 1


def loan_interest(instalments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Calculate monthly interest on the annuity's outstanding balance before each instalment, prorated by the share paid.

    Instalments are deduplicated by contract and instalment number to avoid double counting.
    """
    paid_instalments = instalments.filter("paid > 0 AND amount > 0")
    deduplicated = project(
        lowest_by(paid_instalments, ["contract_id", "instalment_no"], "instalment_id"),
        "instalment_id",
        "contract_id",
        "instalment_no",
        "paid_on",
        paid_share="least(CAST(paid AS DOUBLE) / CAST(amount AS DOUBLE), 1)",
    )
    valid_rate_contracts = contracts.filter(f"rate > 0 AND rate <= {MAX_RATE}")
    contract_terms = project(
        valid_rate_contracts,
        "contract_id",
        "term",
        growth="1 + CAST(rate AS DOUBLE)",
        first_interest="amount * rate",
    )
    joined = lookup_join(
        deduplicated,
        contract_terms,
        ["contract_id"],
        spread_by="instalment_id",
        how="inner",
        sample_from=paid_instalments,
    )
    outstanding_share_expr = "try_divide(1 - pow(growth, instalment_no - 1D - term), 1 - pow(growth, 0D - term))"
    interest_expr = round_to_cents(
        f"{outstanding_share_expr} * paid_share * first_interest"
    )
    return project(
        joined.filter("instalment_no BETWEEN 1 AND term"),
        earned_on="paid_on",
        earned=interest_expr,
    )


def revolving_interest(statements: DataFrame, cards: DataFrame) -> DataFrame:
    """Calculate one month of interest on each statement's revolving balance at the card's rate."""
    revolving_balances = project(
        statements.filter("is_revolving"),
        "statement_id",
        "card_id",
        "due_on",
        debt="billed - paid",
    )
    rates = project(
        cards.filter(f"revolving_rate BETWEEN 0 AND {MAX_RATE}"),
        "card_id",
        "revolving_rate",
    )
    balances_with_rates = lookup_join(
        revolving_balances, rates, ["card_id"], spread_by="statement_id", how="inner"
    )
    return project(
        balances_with_rates,
        earned_on="due_on",
        earned=round_to_cents("debt * revolving_rate"),
    )


def account_fees(transactions: DataFrame) -> DataFrame:
    """Return revenue from valid fee transactions."""
    fees = transactions.filter(
        f"is_valid AND tx_type = {literal(FEE_TRANSACTION_TYPE)}"
    )
    return project(fees, earned_on=day_of("occurred_at"), earned="amount")


def campaign_revenue(offers: DataFrame) -> DataFrame:
    """Return the conversion date and revenue of each flattened campaign offer."""
    return project(offers, earned_on="converted_on", earned="revenue")


def summarise_revenue_by_month(
    sources: Mapping[str, DataFrame], reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Aggregate positive revenue by month up to the reporting date, with one column per source and a total."""

    def aggregate_by_month(source_name: str) -> DataFrame:
        revenue = sources[source_name].filter(
            f"earned > 0 AND earned_on <= {literal(reporting_date)}"
        )
        return aggregate_by(
            with_columns(revenue, month=month_of("earned_on")),
            ["month"],
            **{source_name: total("earned")},
        )

    monthly_revenue = merge_summaries(
        ["month"], [aggregate_by_month(source_name) for source_name in sources]
    )
    return with_columns(
        monthly_revenue,
        estimated_revenue=f"CAST({' + '.join(sources)} AS DECIMAL(28, 2))",
    )
