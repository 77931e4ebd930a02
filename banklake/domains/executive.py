"""Executive reporting: bank-wide KPIs, the customer view and dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains.credit import IN_NPL_BUCKET
from banklake.domains.crm import next_action
from banklake.domains.transfers import PAID
from banklake.functions.money import mean, ratio, share_where, total, sum_or_null
from banklake.functions.rules import case_when
from banklake.operators.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from banklake.operators.numbering import top_ranked
from banklake.operators.summaries import merge_summaries

RISK_CLASS_RULES = {
    "credit_risk OR collection_risk OR churn_critical": "ALTO_RISCO",
    "card_risk OR churn_risk": "RISCO_MEDIO",
}
PROFILE_RULES = {
    "conversions > 0": "CLIENTE_RESPONSIVO",
    "paid_transfers > 0": "CLIENTE_COM_PORTABILIDADE",
    "contracts > 0 AND active_cards > 0": "MULTIPRODUTO",
    "valid_transactions > 0": "TRANSACIONAL",
}

# Customer-level measures summed in the dashboard.
DASHBOARD_AMOUNTS = (
    "account_balance",
    "transacted",
    "total_limit",
    "purchased",
    "contracted",
    "loan_balance",
    "npl_balance",
    "paid_balance",
    "crm_revenue",
    "recovered",
)
DASHBOARD_COUNTS = (
    "active_cards",
    "contracts",
    "transfer_requests",
    "paid_transfers",
    "offers",
    "conversions",
    "sessions",
    "abandoned_sessions",
    "failed_sessions",
    "contacts",
    "settlements",
    "broken_settlements",
)

# Bank scorecard measures, keyed by source table.
_SESSIONS_WITH_EVENTS = "count_if(event_count > 0)"
BANK_MEASURES = {
    "scored_customers": {
        "customers": "count(*)",
        "active_customers": "count_if(is_active)",
        "inactive_customers": "count_if(NOT is_active)",
        "active_share": share_where("is_active"),
        "avg_credit_score": mean("credit_score"),
        "avg_income": mean("income"),
        "at_risk": "count_if(churn_risk)",
        "critical": "count_if(churn_critical)",
        "churn_risk_share": share_where("churn_risk"),
        "avg_churn_score": mean("churn_score"),
    },
    "accounts": {
        "accounts": "count(*)",
        "active_accounts": "count_if(status = 'ATIVA')",
        "account_balance": total("balance"),
    },
    # Accepts subtotals at any grain, which avoids a scan of the largest table.
    "transaction_totals": {
        "transactions": "coalesce(sum(transactions), 0)",
        "valid_transactions": "coalesce(sum(valid_transactions), 0)",
        "transacted": total("transacted"),
    },
    "cards": {
        "cards": "count(*)",
        "active_cards": "count_if(status = 'ATIVO')",
        "total_limit": total("credit_limit"),
    },
    "statements": {
        "statements": "count(*)",
        "card_billed": total("billed"),
        "card_paid": total("paid"),
        "late_statements": "count_if(days_past_due > 0)",
    },
    "contracts": {
        "contracts": "count(*)",
        "contracted": total("amount"),
        "loan_balance": total("balance"),
        "avg_rate": mean("rate", 4),
        "npl_balance": total("balance", where=IN_NPL_BUCKET),
        "npl_share": ratio(total("balance", where=IN_NPL_BUCKET), total("balance")),
    },
    "transfers": {
        "transfer_requests": "count(*)",
        "paid_transfers": f"count_if({PAID})",
        "transfer_conversion": share_where(PAID),
        "requested_balance": total("balance"),
        "paid_balance": total("balance", where=PAID),
        "cash_released": total("cash_released"),
    },
    "campaign_offers": {
        "offers": "count(*)",
        "offers_sent": "count_if(is_sent)",
        "conversions": "count_if(is_converted)",
        "crm_revenue": total("revenue"),
        "crm_conversion": ratio("count_if(is_converted)", "count_if(is_sent)"),
    },
    "sessions": {
        "sessions": _SESSIONS_WITH_EVENTS,
        "events": "coalesce(sum(event_count), 0)",
        "completions": "coalesce(sum(completions), 0)",
        "abandonments": "coalesce(sum(abandonments), 0)",
        "app_errors": "coalesce(sum(errors), 0)",
        "digital_completion": ratio("sum(completions)", _SESSIONS_WITH_EVENTS),
        "digital_abandonment": ratio("sum(abandonments)", _SESSIONS_WITH_EVENTS),
    },
    "contacts": {
        "contacts": "count(*)",
        "settlements": "count_if(has_settlement)",
        "recoveries": "count_if(recovered > 0)",
        "recovered": total("recovered"),
    },
}

IS_PRIORITY_CUSTOMER = (
    "risk_class = 'ALTO_RISCO' OR churn_band = 'CHURN_CRITICO' OR npl_balance > 0"
)
PRIORITY_LIST_SIZE = 500
EXPORT_SIZE = 10_000


def build_customer_view(scored_customers: DataFrame) -> DataFrame:
    """Return one row per customer with overall risk class, relationship profile and recommended actions."""
    return project(
        scored_customers,
        "customer_id",
        "full_name",
        "segment",
        "rating",
        "credit_score",
        "income",
        "age_band",
        "state",
        "region",
        "is_active",
        "active_accounts",
        "valid_transactions",
        "days_since_transaction",
        *DASHBOARD_AMOUNTS,
        *DASHBOARD_COUNTS,
        "worst_statement_dpd",
        "card_risk",
        "worst_dpd",
        "credit_risk",
        "contacted_overdue",
        "crm_cluster",
        "digital_cluster",
        "collection_cluster",
        "churn_score",
        "churn_band",
        "churn_risk",
        "churn_critical",
        "retention_action",
        next_action=next_action(),
        risk_class=case_when(RISK_CLASS_RULES, "RISCO_BAIXO"),
        profile=case_when(PROFILE_RULES, "BAIXO_RELACIONAMENTO"),
    )


def build_dashboard(customers: DataFrame) -> DataFrame:
    """Aggregate measures from all domains by segment, state, region, churn band, risk class and profile."""
    return aggregate_by(
        customers,
        ["segment", "state", "region", "churn_band", "risk_class", "profile"],
        customers="count(*)",
        active_customers="count_if(is_active)",
        at_risk="count_if(churn_risk)",
        critical="count_if(churn_critical)",
        **{
            f"avg_{column}": mean(column)
            for column in ("credit_score", "income", "churn_score")
        },
        **{column: total(column) for column in DASHBOARD_AMOUNTS},
        **{column: f"sum({column})" for column in DASHBOARD_COUNTS},
    )


def calculate_risk_kpis(customers: DataFrame) -> DataFrame:
    """Aggregate exposure by risk class, churn band and the collection, digital and CRM clusters."""
    return aggregate_by(
        customers,
        [
            "risk_class",
            "churn_band",
            "collection_cluster",
            "digital_cluster",
            "crm_cluster",
        ],
        customers="count(*)",
        **{f"avg_{column}": mean(column) for column in ("credit_score", "churn_score")},
        **{
            column: total(column)
            for column in ("loan_balance", "npl_balance", "purchased", "recovered")
        },
    )


def _aggregate_product_measures(
    df: DataFrame,
    group_cols: list[str],
    volume_expr: str,
    balance_expr: str,
    is_delinquent: str,
    is_npl: str,
) -> DataFrame:
    return aggregate_by(
        df,
        group_cols,
        operations="count(*)",
        customers="count(DISTINCT customer_id)",
        volume=sum_or_null(volume_expr),
        current_balance=sum_or_null(balance_expr),
        delinquent=f"count_if({is_delinquent})",
        npl=f"count_if({is_npl})",
    )


def calculate_product_kpis(
    loans: DataFrame, transfers: DataFrame, statements: DataFrame
) -> DataFrame:
    """Union the KPIs for loans, loan transfers and card billing into one table.

    Column names follow the loan schema. For transfers, ``current_balance`` is the balance paid out,
    ``delinquent`` counts unpaid requests and ``npl`` counts risk rejections. For cards,
    ``current_balance`` is the amount paid by customers.
    """
    product_cols = ["product", "subproduct"]
    loan_kpis = _aggregate_product_measures(
        loans, product_cols, "amount", "balance", "is_delinquent", "is_npl"
    )
    transfer_kpis = _aggregate_product_measures(
        transfers,
        product_cols,
        "balance",
        "IF(is_paid, balance, 0)",
        "NOT is_paid",
        "is_refused_for_risk",
    )
    card_kpis = _aggregate_product_measures(
        statements, [], "billed", "paid", "days_past_due > 0", "days_past_due > 90"
    )
    return union_by_name(
        [
            project(loan_kpis, "'CREDITO' AS domain", "*"),
            project(transfer_kpis, "'PORTABILIDADE' AS domain", "*"),
            with_columns(
                card_kpis,
                domain="'CARTAO'",
                product="'CARTAO_CREDITO'",
                subproduct="'FATURAS'",
            ),
        ]
    )


def calculate_bank_kpis(**sources: DataFrame) -> DataFrame:
    """Return exactly one row of bank-wide KPIs, including orphan records.

    Expects one DataFrame per key of ``BANK_MEASURES``. Each is aggregated to a single row, and the
    results are merged without a join.
    """
    totals = [
        aggregate_by(sources[source], [], **measures)
        for source, measures in BANK_MEASURES.items()
    ]
    return merge_summaries(
        [],
        totals,
        nullable=[name for measures in BANK_MEASURES.values() for name in measures],
    )


def calculate_headline_kpis(all_customers: DataFrame) -> DataFrame:
    """Compute the main KPIs of ``calculate_bank_kpis`` from the scored view of known and unknown customers.

    Churn metrics already require that view, so reusing it avoids a second scan of every fact table
    when the tables are not materialized.
    """

    def sum_or_zero(column: str, where: str = "true") -> str:
        return f"coalesce(sum({column}) FILTER (WHERE {where}), 0)"

    customer_count = "count_if(is_known)"
    return aggregate_by(
        all_customers,
        [],
        customers=customer_count,
        active_share=ratio("count_if(is_active)", customer_count),
        churn_risk_share=ratio("count_if(is_known AND churn_risk)", customer_count),
        avg_churn_score=mean("churn_score", where="is_known"),
        **{
            name: sum_or_zero(name)
            for name in (
                "accounts",
                "valid_transactions",
                "active_cards",
                "contracts",
                "contacts",
            )
        },
        **{
            name: total(name)
            for name in (
                "account_balance",
                "transacted",
                "total_limit",
                "loan_balance",
                "recovered",
            )
        },
        card_billed=total("billed"),
        card_paid=total("card_paid"),
        npl_share=ratio(total("npl_balance"), total("loan_balance")),
        transfer_requests=sum_or_zero("transfer_requests", "is_known"),
        transfer_conversion=ratio(
            sum_or_zero("paid_transfers", "is_known"),
            sum_or_zero("transfer_requests", "is_known"),
        ),
        crm_revenue=total("campaign_revenue"),
        crm_conversion=ratio("sum(campaign_conversions)", "sum(campaign_offers_sent)"),
        sessions=sum_or_zero("logged_sessions"),
        digital_completion=ratio("sum(completions)", "sum(logged_sessions)"),
    )


def select_priority_customers(
    customers: DataFrame, limit: int = PRIORITY_LIST_SIZE
) -> DataFrame:
    """Return the top ``limit`` customers with high risk, critical churn risk or a non-performing balance."""
    priority_customers = customers.filter(IS_PRIORITY_CUSTOMER)
    return top_ranked(
        priority_customers,
        ["churn_score DESC", "npl_balance DESC", "loan_balance DESC", "customer_id"],
        limit,
    )


def recommended_base(customers: DataFrame, limit: int = EXPORT_SIZE) -> DataFrame:
    """Return the top ``limit`` customers for the management spreadsheet export, high-risk class first."""
    return top_ranked(
        customers,
        ["risk_class", "churn_score DESC", "npl_balance DESC", "customer_id"],
        limit,
    )
