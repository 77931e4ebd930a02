"""Customer breakdowns, rankings, churn analysis and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from banklake.functions.dates import REPORTING_DATE, day_of, days_since, month_of
from banklake.functions.money import mean, share_where, total
from banklake.functions.rules import case_when, holds, literal, when_or_null
from banklake.operators.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from banklake.operators.components import connected_components
from banklake.operators.numbering import top_ranked
from banklake.operators.skew import lookup_join
from banklake.sources.scratch import materialize

BREAKDOWN_DIMENSIONS = (
    "age_band",
    "income_band",
    "status",
    "segment",
    "state",
    "engagement",
)

# Conditions that indicate declining customer engagement.
DISENGAGEMENT_INDICATORS = {
    "no_transaction": "days_since_transaction IS NULL OR days_since_transaction > 120",
    "no_login": "days_since_login > 90",
    "card_cancelled": "cancelled_lately",
    "volume_halved": "recent_amount * 2 < earlier_amount",
}

# Any one of these indicates customer activity, regardless of registered status.
ACTIVITY_INDICATORS = {
    "has_active_account": "active_accounts > 0",
    "transacted_lately": "days_since_transaction <= 90",
    "has_active_card": "active_cards > 0",
    "has_running_loan": "running_loans > 0",
    "logged_in_lately": "days_since_login <= 90",
}
STATUS_MISMATCH_RULES = {
    "is_active AND NOT uses_bank": "DORMANT",
    "uses_bank AND NOT is_active": "INACTIVE_BUT_IN_USE",
}

# Conditions that identify the holders of each product family.
PRODUCT_HOLDER_CONDITIONS = {
    "CONTA": "active_accounts > 0",
    "CARTAO": "active_cards > 0",
    "CREDITO": "loan_balance > 0",
    "PORTABILIDADE": "paid_transfers > 0",
}

# Top-N rankings for analysts: name -> (filter condition, columns to sort by in descending order).
DEFAULT_TOP_N = 100
CUSTOMER_RANKINGS = {
    "top_transactors": ("true", ["transacted"]),
    "top_card_spenders": ("card_cluster <> 'SEM_CARTAO'", ["purchased"]),
    "top_debtors": ("true", ["loan_balance"]),
    "top_credit_risk": ("credit_risk", ["npl_balance"]),
    "top_responders": ("offers > 0", ["conversions", "crm_revenue"]),
    "top_churn_risk": ("churn_risk", ["churn_score"]),
    "top_collection_risk": (
        "collection_risk",
        ["broken_settlements", "worst_contact_dpd", "contacted_overdue"],
    ),
}
CONTRACT_RANKINGS = {
    "top_renewals": ("renewal_eligible", ["balance", "credit_score"]),
    "riskiest_contracts": (
        "is_delinquent OR is_npl",
        ["is_npl", "days_past_due", "balance"],
    ),
}


def build_base_report(base_view: DataFrame) -> DataFrame:
    """Aggregate the base view by each of the six breakdown dimensions in a single pass."""
    stack_args = ", ".join(
        f"{literal(dimension)}, {dimension}" for dimension in BREAKDOWN_DIMENSIONS
    )
    return aggregate_by(
        project(
            base_view,
            "income",
            "credit_score",
            f"stack({len(BREAKDOWN_DIMENSIONS)}, {stack_args}) AS (dimension, label)",
        ),
        ["dimension", "label"],
        customers="count(*)",
        avg_income=mean("income"),
        avg_credit_score=mean("credit_score"),
    )


def _rank_top_n(
    df: DataFrame, key: str, rankings: dict[str, tuple[str, list[str]]], top_n: int
) -> list[DataFrame]:
    """Return one top-N DataFrame per ranking, materializing the required columns once to avoid recomputation."""
    measures = {measure for _, sort_cols in rankings.values() for measure in sort_cols}
    filters = {name: condition for name, (condition, _) in rankings.items()}
    candidates = materialize(
        project(df, key, *sorted(measures), **filters), "candidates"
    )
    return [
        project(
            top_ranked(
                candidates.filter(name),
                [*(f"{measure} DESC" for measure in sort_cols), key],
                top_n,
            ),
            f"{literal(name)} AS list_name",
            "list_rank",
            row_id=key,
        )
        for name, (_, sort_cols) in rankings.items()
    ]


def build_top_n_rankings(
    scored_customers: DataFrame, contract_mart: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Combine the top-N customer and contract rankings into one table."""
    customer_rankings = _rank_top_n(
        scored_customers, "customer_id", CUSTOMER_RANKINGS, top_n
    )
    return union_by_name(
        [
            *customer_rankings,
            *_rank_top_n(contract_mart, "contract_id", CONTRACT_RANKINGS, top_n),
        ]
    )


def fading_customers(
    profile: DataFrame,
    transactions: DataFrame,
    cards: DataFrame,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Return customers with at least one disengagement indicator."""
    age_days = days_since(day_of("occurred_at"), reporting_date)
    # The month filter is redundant with the age filter, but enables partition pruning on stored tables.
    first_month = month_of(f"date_sub({literal(reporting_date)}, 180)")
    volumes = aggregate_by(
        transactions.filter(
            f"is_valid AND {age_days} < 180 AND month >= {first_month}"
        ),
        ["customer_id"],
        recent_amount=total("amount", where=f"{age_days} < 90"),
        earlier_amount=total("amount", where=f"{age_days} >= 90"),
        days_since_transaction=f"min({age_days})",
    )
    cancelled = cards.filter(
        f"status = 'CANCELADO' AND {days_since('closed_on', reporting_date)} BETWEEN 0 AND 89"
    )
    cancellation_flags = aggregate_by(
        cancelled, ["customer_id"], cancelled_lately="count(*) > 0"
    )
    indicators = project(
        profile.join(volumes, "customer_id", "left").join(
            cancellation_flags, "customer_id", "left"
        ),
        "customer_id",
        "segment",
        recent_amount="coalesce(recent_amount, 0)",
        earlier_amount="coalesce(earlier_amount, 0)",
        **{
            name: holds(condition)
            for name, condition in DISENGAGEMENT_INDICATORS.items()
        },
    )
    return with_columns(
        indicators,
        signs=" + ".join(f"CAST({name} AS INT)" for name in DISENGAGEMENT_INDICATORS),
    ).filter("signs > 0")


def summarise_churn_by_product(scored_customers: DataFrame) -> DataFrame:
    """Summarise churn risk by product family and segment. A customer counts in every family they hold."""
    families = {
        **PRODUCT_HOLDER_CONDITIONS,
        "SEM_PRODUTO": f"NOT ({' OR '.join(PRODUCT_HOLDER_CONDITIONS.values())})",
    }
    family_exprs = ", ".join(
        when_or_null(condition, literal(family))
        for family, condition in families.items()
    )
    return aggregate_by(
        with_columns(
            scored_customers, product_family=f"explode(array({family_exprs}))"
        ).filter("product_family IS NOT NULL"),
        ["product_family", "segment"],
        customers="count(*)",
        at_risk="count_if(churn_risk)",
        critical="count_if(churn_critical)",
        at_risk_share=share_where("churn_risk"),
        avg_churn_score=mean("churn_score"),
        **{
            f"{amount}_at_risk": total(amount, where="churn_risk")
            for amount in ("account_balance", "loan_balance")
        },
    )


def check_active_status(customer_view: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compare each customer's registered active status with their activity indicators."""
    active_loans = aggregate_by(
        contracts.filter("status = 'ATIVO'"), ["customer_id"], running_loans="count(*)"
    )
    indicators = project(
        customer_view.join(active_loans, "customer_id", "left"),
        "customer_id",
        "segment",
        "is_active",
        **{name: holds(condition) for name, condition in ACTIVITY_INDICATORS.items()},
    )
    flagged = with_columns(indicators, uses_bank=" OR ".join(ACTIVITY_INDICATORS))
    return with_columns(flagged, finding=case_when(STATUS_MISMATCH_RULES, "CONSISTENT"))


def find_identity_clusters(registrations: DataFrame, feeds: DataFrame) -> DataFrame:
    """Cluster raw registrations that are transitively linked by tax ID hash, e-mail address or phone.

    Registrations sharing an identifier are linked only to the one with the lowest customer ID, so
    the edge count grows linearly rather than quadratically.
    """
    customer_ids = project(registrations, "customer_id")
    contact_rows = project(
        feeds.filter("feed = 'CONTACT'"), "record_id", "customer_id", "email", "phone"
    )
    contacts = project(
        lookup_join(
            contact_rows,
            customer_ids,
            ["customer_id"],
            spread_by="record_id",
            how="left_semi",
        ),
        "customer_id",
        "stack(2, 'email', nullif(email, ''), 'phone', IF(phone RLIKE '[1-9]', phone, NULL)) AS (kind, identifier)",
    )
    hashes = project(
        registrations, "customer_id", kind="'tax'", identifier="tax_id_hash"
    )
    identifiers = materialize(
        union_by_name([hashes, contacts]).filter("identifier IS NOT NULL").distinct(),
        "identifiers",
    )
    holder_counts = aggregate_by(
        identifiers,
        ["kind", "identifier"],
        first_holder="min(customer_id)",
        holders="count(*)",
    )
    edges = lookup_join(
        identifiers,
        holder_counts.filter("holders > 1"),
        ["kind", "identifier"],
        spread_by="customer_id",
        how="inner",
    )
    components = connected_components(project(edges, a="first_holder", b="customer_id"))
    return project(
        customer_ids.join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        ),
        "customer_id",
        cluster_id="coalesce(component, customer_id)",
        cluster_size="coalesce(size, 1)",
    )
