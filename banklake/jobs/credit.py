"""Credit job: build cleaned policy, proposal, contract and instalment tables, and pricing and risk metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains import credit, silver
from banklake.domains.payments import flatten_payments
from banklake.functions.lists import length
from banklake.jobs.base import Job, TableBuilders
from banklake.operators.summaries import compute_check_counts, distinct_count
from banklake.plans.tables import (
    CONTRACTS,
    CREDIT_FUNNEL,
    CREDIT_RISK,
    CUSTOMERS,
    DELINQUENCY_KPIS,
    INSTALMENTS,
    INSTALMENT_PAYMENTS,
    POLICIES,
    PORTFOLIO_KPIS,
    PRICING_ADHERENCE,
    PROFILE,
    PROPOSALS,
    RENEGOTIATIONS,
)
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.raw import RawData

RAW_INPUTS = ("bank_catalog", "loan_proposals", "loan_contracts", "loan_instalments")

TABLE_BUILDERS: TableBuilders = {
    INSTALMENTS: lambda ctx: silver.instalments(
        ctx.raw["loan_instalments"], ctx.raw["loan_contracts"], ctx[CUSTOMERS]
    ),
    CONTRACTS: lambda ctx: silver.contracts(
        ctx.raw["loan_contracts"], ctx.raw["loan_proposals"], ctx[CUSTOMERS]
    ),
    PROPOSALS: lambda ctx: silver.proposals(
        ctx.raw["loan_proposals"], ctx[CUSTOMERS], ctx.reporting_date
    ),
    POLICIES: lambda ctx: credit.clean_policies(ctx.raw["bank_catalog"]),
    CREDIT_RISK: lambda ctx: credit.customer_credit(
        ctx.known(CONTRACTS), ctx.known(INSTALMENTS)
    ),
    INSTALMENT_PAYMENTS: lambda ctx: flatten_payments(
        ctx[INSTALMENTS], "instalment_id", "contract"
    ),
    PRICING_ADHERENCE: lambda ctx: credit.pricing_adherence(
        ctx[PROPOSALS], ctx[PROFILE], ctx[POLICIES]
    ),
    RENEGOTIATIONS: lambda ctx: credit.renegotiations(ctx[CONTRACTS]),
    CREDIT_FUNNEL: lambda ctx: credit.credit_funnel(ctx[PROPOSALS]),
    PORTFOLIO_KPIS: lambda ctx: credit.calculate_portfolio_kpis(ctx[CONTRACTS]),
    DELINQUENCY_KPIS: lambda ctx: credit.calculate_delinquency_kpis(
        ctx[INSTALMENTS].filter("NOT contract_orphan")
    ),
}


def count(raw: RawData, lake: Lakehouse) -> list[DataFrame]:
    """Count raw and cleaned rows, orphan records, invalid dates and customers with non-performing loans."""
    return [
        compute_check_counts(raw["loan_proposals"], raw_proposals="count(*)"),
        compute_check_counts(raw["loan_contracts"], raw_contracts="count(*)"),
        compute_check_counts(
            raw["loan_instalments"],
            raw_instalments="count(*)",
            raw_payments=f"sum({length('payments')})",
        ),
        compute_check_counts(lake[INSTALMENT_PAYMENTS], payments="count(*)"),
        compute_check_counts(
            lake[PROPOSALS],
            proposals="count(*)",
            proposals_customer_orphan="count_if(customer_orphan)",
            proposals_score_missing="count_if(score_missing)",
            proposals_future="count_if(is_future)",
        ),
        compute_check_counts(
            lake[CONTRACTS],
            contracts="count(*)",
            contracts_customer_orphan="count_if(customer_orphan)",
            contracts_proposal_orphan="count_if(proposal_orphan)",
            contracts_balance_negative="count_if(balance_negative)",
            contracts_dates_inconsistent="count_if(dates_inconsistent)",
            customers_with_contract=distinct_count(
                "customer_id", where="NOT customer_orphan"
            ),
            customers_with_npl=distinct_count(
                "customer_id", where=credit.IN_NPL_BUCKET
            ),
        ),
        compute_check_counts(
            lake[INSTALMENTS],
            instalments="count(*)",
            instalments_contract_orphan="count_if(contract_orphan)",
            instalments_overpaid="count_if(is_overpaid)",
        ),
    ]


JOB = Job("credit_domain_build", TABLE_BUILDERS, count, raw_inputs=RAW_INPUTS)
