"""Rule-based churn scoring over the customer view, with risk bands and retention actions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from banklake.domains.digital import FRICTION_CLUSTERS
from banklake.functions.dates import REPORTING_DATE
from banklake.functions.money import mean, total
from banklake.functions.rules import bucket_by_thresholds, case_when, literal, is_in
from banklake.operators.columns import with_columns, project, aggregate_by

HAS_FRICTION = is_in("digital_cluster", FRICTION_CLUSTERS)

# Each scorecard component takes the points of its first matching rule, or 0 if no rule matches.
BASE_POINTS = 20
SCORECARD = {
    "transaction_points": {
        "days_since_transaction IS NULL": 15,
        "days_since_transaction > 180": 25,
        "days_since_transaction > 120": 18,
        "days_since_transaction > 90": 12,
        "days_since_transaction > 60": 6,
    },
    "login_points": {
        "days_since_login IS NULL": 10,
        "days_since_login > 180": 18,
        "days_since_login > 90": 12,
        "days_since_login > 45": 6,
    },
    "card_points": {
        "cancelled_cards > 0": 10,
        "card_cluster = 'SEM_CARTAO_ATIVO'": 6,
        "card_risk": 7,
    },
    "credit_points": {"credit_risk": 12, "worst_dpd >= 60": 9, "worst_dpd > 0": 5},
    "collection_points": {"collection_risk": 15, "contacts > 0": 6},
    "friction_points": {HAS_FRICTION: 8, "abandoned_sessions >= 2": 5},
    "crm_points": {
        "crm_cluster = 'IMPACTADO_SEM_ENGAJAMENTO'": 6,
        "crm_cluster = 'SEM_CRM'": 3,
        "crm_cluster IN ('CONVERTIDO', 'RESPONSIVO')": -8,
        "crm_cluster = 'INTERESSADO'": -4,
    },
    "status_points": {
        "status IN ('INATIVO', 'ENCERRADO', 'BLOQUEADO')": 20,
        "NOT is_active": 16,
    },
    "relationship_points": {
        "paid_transfers > 0": -6,
        "contracts > 0": -4,
        "active_cards > 0": -3,
        "active_accounts > 0": -2,
    },
}

# Customer view columns used as inputs to the scorecard and retention rules.
SCORE_INPUTS = (
    "status",
    "is_active",
    "days_since_transaction",
    "days_since_login",
    "active_accounts",
    "active_cards",
    "cancelled_cards",
    "card_cluster",
    "card_risk",
    "contracts",
    "worst_dpd",
    "credit_risk",
    "paid_transfers",
    "crm_cluster",
    "digital_cluster",
    "abandoned_sessions",
    "contacts",
    "broken_settlements",
    "collection_cluster",
    "collection_risk",
)

# Minimum score for each churn band, and the rules that assign retention actions.
CRITICAL, AT_RISK, WATCHED = 75, 55, 35
CHURN_BANDS = {CRITICAL: "CHURN_CRITICO", AT_RISK: "CHURN_ALTO", WATCHED: "CHURN_MEDIO"}
RETENTION_RULES = {
    f"churn_score >= {CRITICAL}": "ACIONAR_RETENCAO_URGENTE",
    f"churn_score >= {AT_RISK} AND collection_cluster <> 'SEM_COBRANCA'": "RETENCAO_COM_COBRANCA",
    f"churn_score >= {AT_RISK} AND {HAS_FRICTION}": "MELHORAR_EXPERIENCIA_DIGITAL",
    f"churn_score >= {AT_RISK} AND cancelled_cards > 0": "OFERTA_REATIVACAO_CARTAO",
    f"churn_score >= {WATCHED}": "NUTRICAO_PREVENTIVA",
}


def score(customer_view: DataFrame) -> DataFrame:
    """Build the final customer view by adding scorecard points, churn score, band, risk flags and retention action."""
    customer_points = with_columns(
        customer_view,
        **{component: case_when(rules, 0) for component, rules in SCORECARD.items()},
    )
    scored_customers = with_columns(
        customer_points,
        churn_score=f"greatest(0, least(100, {' + '.join([str(BASE_POINTS), *SCORECARD])}))",
    )
    return with_columns(
        scored_customers,
        churn_band=bucket_by_thresholds(
            "churn_score", ">=", CHURN_BANDS, "CHURN_BAIXO"
        ),
        churn_risk=f"churn_score >= {AT_RISK}",
        churn_critical=f"churn_score >= {CRITICAL}",
        retention_action=case_when(RETENTION_RULES, "MANTER_RELACIONAMENTO"),
    )


def churn_points(scored_customers: DataFrame) -> DataFrame:
    """Return each customer's score breakdown and scoring inputs for explainability."""
    return project(
        scored_customers, "customer_id", *SCORECARD, "churn_score", *SCORE_INPUTS
    )


def churn_mart(
    scored_customers: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Return each customer's churn band, retention action and financial exposure for the reporting month."""
    return project(
        scored_customers,
        "customer_id",
        "segment",
        "churn_score",
        "churn_band",
        "churn_risk",
        "churn_critical",
        "retention_action",
        "full_name",
        "rating",
        "credit_score",
        "income",
        "loan_balance",
        "transacted",
        "contacted_overdue",
        *SCORE_INPUTS,
        month=literal(f"{reporting_date:%Y-%m}"),
    )


def churn_kpis(mart: DataFrame) -> DataFrame:
    """Aggregate customer counts, average scores and financial exposure by month, segment, band and retention action."""
    return aggregate_by(
        mart,
        ["month", "segment", "churn_band", "retention_action"],
        customers="count(*)",
        at_risk="count_if(churn_risk)",
        critical="count_if(churn_critical)",
        **{
            f"avg_{column}": mean(column)
            for column in ("churn_score", "credit_score", "income")
        },
        **{
            column: total(column)
            for column in ("loan_balance", "transacted", "contacted_overdue")
        },
    )
