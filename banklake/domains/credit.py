"""Lending: policies, proposals, contracts and instalments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from banklake.functions.dates import REPORTING_DATE, month_of
from banklake.functions.money import (
    round_to_cents,
    round_rate,
    mean,
    ratio,
    share_where,
    total,
    sum_or_null,
)
from banklake.functions.rules import case_when, holds, literal, when_or_null
from banklake.functions.text import code, codes
from banklake.operators.columns import (
    explode_entries,
    with_columns,
    project,
    aggregate_by,
)
from banklake.operators.skew import broadcast_if_small, lookup_join
from banklake.operators.summaries import merge_summaries

# Days-past-due buckets. All other values, including nulls and negatives, are treated as non-performing.
DPD_BUCKETS = {
    "days_past_due = 0": "ADIMPLENTE",
    "days_past_due BETWEEN 1 AND 30": "ATRASO_1_30",
    "days_past_due BETWEEN 31 AND 60": "ATRASO_31_60",
    "days_past_due BETWEEN 61 AND 90": "ATRASO_61_90",
}
NPL_BUCKET = "NPL_90_PLUS"
IN_NPL_BUCKET = f"dpd_bucket = '{NPL_BUCKET}'"

ADHERENCE_RULES = {
    "rate_min IS NULL": "SEM_POLITICA",
    "rate < rate_min": "ABAIXO_POLITICA",
    "rate > rate_max": "ACIMA_POLITICA",
}

CREDIT_CLUSTER_RULES = {
    "worst_dpd >= 90": "RISCO_ALTO_CREDITO",
    "worst_dpd >= 30": "RISCO_MEDIO_CREDITO",
    "contracts >= 3 AND worst_dpd = 0": "BOM_TOMADOR",
    "contracts = 0": "SEM_CREDITO",
}
CREDIT_RISK = "worst_dpd >= 90 OR npl_balance > 0"

POLICY_RATES = (
    "commitment_max",
    "rate_min",
    "rate_max",
    "target_spread",
    "funding_cost",
)


def clean_policies(catalog: DataFrame) -> DataFrame:
    """Extract credit limits and pricing bands from the bank's catalog, one row per policy version."""
    return project(
        catalog.filter("kind = 'POLICY'"),
        "code AS policy_code",
        "valid_from",
        "valid_to",
        "is_active",
        "score_min",
        "income_min",
        "term_max",
        "amount_max",
        **codes("product", "segment", "rating"),
        **{column: round_rate(column) for column in POLICY_RATES},
    )


def clean_proposals(
    proposals: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Normalise proposal codes, amounts and rates; invalid rows are flagged, not dropped."""
    return with_columns(
        proposals,
        **codes("product", "channel", "engine_rating", "status", "refusal_reason"),
        month=month_of("proposed_on"),
        amount=round_to_cents("amount"),
        declared_income=round_to_cents("declared_income"),
        rate=round_rate("rate"),
        commitment=round_rate("commitment"),
        score_missing="engine_score IS NULL",
        is_future=holds(f"proposed_on > {literal(reporting_date)}"),
        amount_invalid=holds(f"{round_to_cents('amount')} <= 0"),
    )


def clean_contracts(contracts: DataFrame) -> DataFrame:
    """Normalise contracts and add the arrears bucket; negative balances are kept only in ``raw_balance``."""
    balance_expr = round_to_cents("balance")
    return with_columns(
        contracts,
        **codes("product", "channel", "status"),
        month=month_of("signed_on"),
        amount=round_to_cents("amount"),
        released_amount=round_to_cents("released_amount"),
        rate=round_rate("rate"),
        raw_rate="rate",
        balance=when_or_null(f"{balance_expr} >= 0", balance_expr),
        raw_balance="balance",
        dpd_bucket=case_when(DPD_BUCKETS, NPL_BUCKET),
        balance_negative=holds(f"{balance_expr} < 0"),
        dates_inconsistent=holds("signed_on < proposed_on"),
    )


def clean_instalments(instalments: DataFrame) -> DataFrame:
    """Normalise instalments and flag overpayments and implausibly early payments."""
    return with_columns(
        instalments,
        status=code("status"),
        due_month=month_of("due_on"),
        paid_month=month_of("paid_on"),
        amount=round_to_cents("amount"),
        paid=round_to_cents("paid"),
        is_overpaid=holds(
            f"{round_to_cents('paid')} > 1.5 * {round_to_cents('amount')}"
        ),
        paid_too_early=holds("datediff(due_on, paid_on) > 60"),
    )


def renegotiations(contracts: DataFrame) -> DataFrame:
    """Return one row per renegotiation, with the parent contract's orphan flags."""
    parent_columns = (
        "contract_id",
        "customer_id",
        "customer_orphan",
        "proposal_orphan",
    )
    return project(
        explode_entries(contracts, "renegotiations", *parent_columns),
        *parent_columns,
        "entry_no",
        "entry.agreed_on",
        "entry.term",
        balance=round_to_cents("entry.balance"),
        rate=round_rate("entry.rate"),
        status=code("entry.status"),
    )


def credit_funnel(proposals: DataFrame) -> DataFrame:
    """Aggregate proposal outcomes by month, product and channel, excluding orphan and future-dated rows."""
    return aggregate_by(
        proposals.filter("NOT customer_orphan AND NOT is_future"),
        ["month", "product", "channel"],
        proposals="count(*)",
        approved="count_if(status = 'APROVADA')",
        refused="count_if(status = 'REPROVADA')",
        cancelled="count_if(status = 'CANCELADA')",
        approval_rate=share_where("status = 'APROVADA'"),
        requested=sum_or_null("amount"),
        avg_rate=mean("rate", 4),
        avg_commitment=mean("commitment", 4),
    )


def with_customer(proposals: DataFrame, profile: DataFrame) -> DataFrame:
    """Join the applicant's current segment and registered income, which are null when no customer matches."""
    customer_lookup_df = project(profile, "customer_id", "segment", "income")
    return lookup_join(
        proposals, customer_lookup_df, ["customer_id"], spread_by="proposal_id"
    )


def pricing_adherence(
    proposals: DataFrame, profile: DataFrame, policies: DataFrame
) -> DataFrame:
    """Check each proposal's rate against every matching active policy valid on the proposal date.

    Proposals with no matching policy appear once.
    """
    active_policies_df = project(
        policies.filter("is_active"),
        "policy_code",
        "valid_from",
        "valid_to",
        "rate_min",
        "rate_max",
        "target_spread",
        "funding_cost",
        "score_min",
        "income_min",
        "term_max",
        "amount_max",
        "commitment_max",
        policy_product="product",
        policy_segment="segment",
        policy_rating="rating",
    )
    join_condition = expr(
        "product = policy_product AND segment = policy_segment AND engine_rating = policy_rating"
        " AND proposed_on BETWEEN valid_from AND valid_to"
    )
    joined_df = with_customer(proposals, profile).join(
        broadcast_if_small(active_policies_df), join_condition, "left"
    )
    return with_columns(
        joined_df.drop(
            "policy_product",
            "policy_segment",
            "policy_rating",
            "valid_from",
            "valid_to",
            "ingested_at",
        ),
        adherence=case_when(ADHERENCE_RULES, "DENTRO_POLITICA"),
    )


def aggregate_contracts_by_customer(contracts: DataFrame) -> DataFrame:
    """Aggregate exposure, interest rate and arrears per customer across loans of any status."""
    return aggregate_by(
        contracts,
        ["customer_id"],
        contracts="count(*)",
        contracted=total("amount"),
        loan_balance=total("balance"),
        avg_rate=mean("rate", 4),
        worst_dpd="max(days_past_due)",
        npl_balance=total("balance", where=IN_NPL_BUCKET),
        renegotiated="count_if(status = 'RENEGOCIADO')",
        last_signed_on="max(signed_on)",
    )


def aggregate_instalments_by_customer(instalments: DataFrame) -> DataFrame:
    """Calculate total and late instalment counts and the overdue amount per customer."""
    return aggregate_by(
        instalments,
        ["customer_id"],
        instalments="count(*)",
        late_instalments="count_if(status IN ('EM_ATRASO', 'PAGA_EM_ATRASO'))",
        overdue_amount=total("amount", where="status = 'EM_ATRASO'"),
    )


def customer_credit(contracts: DataFrame, instalments: DataFrame) -> DataFrame:
    """Summarise exposure, arrears and credit risk for each customer with a loan or an instalment."""
    return with_columns(
        merge_summaries(
            ["customer_id"],
            [
                aggregate_contracts_by_customer(contracts),
                aggregate_instalments_by_customer(instalments),
            ],
        ),
        credit_cluster=case_when(CREDIT_CLUSTER_RULES, "RISCO_BAIXO_CREDITO"),
        credit_risk=CREDIT_RISK,
    )


def filter_valid_contracts(contracts: DataFrame) -> DataFrame:
    """Keep contracts valid for portfolio KPIs: known customer and not signed before the proposal date."""
    return contracts.filter("NOT customer_orphan AND NOT dates_inconsistent")


def calculate_portfolio_kpis(contracts: DataFrame) -> DataFrame:
    """Calculate loan portfolio totals and the NPL ratio by signing month, product and channel."""
    total_balance_expr = total("balance")
    npl_balance_expr = total("balance", where=IN_NPL_BUCKET)
    return aggregate_by(
        filter_valid_contracts(contracts),
        ["month", "product", "channel"],
        contracts="count(*)",
        contracted=sum_or_null("amount"),
        released=sum_or_null("released_amount"),
        avg_rate=mean("rate", 4),
        loan_balance=total_balance_expr,
        npl_balance=npl_balance_expr,
        npl_share=ratio(npl_balance_expr, total_balance_expr),
    )


def calculate_delinquency_kpis(instalments: DataFrame) -> DataFrame:
    """Calculate due, paid and late instalment amounts by due month and status."""
    return aggregate_by(
        instalments,
        ["due_month", "status"],
        instalments="count(*)",
        amount_due=sum_or_null("amount"),
        amount_paid=sum_or_null("paid"),
        avg_days_past_due=mean("days_past_due"),
        late_amount=total("amount", where="days_past_due > 0"),
    )
