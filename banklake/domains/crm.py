"""Campaigns: audiences, offers, the response funnel and each customer's next best action."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains.accounts import HIGH_ACTIVITY_CLUSTERS, LOW_ACTIVITY_CLUSTERS
from banklake.domains.contracts import IN_GOOD_STANDING, RENEWABLE_LOAN
from banklake.domains.customers import (
    GOOD_SCORE,
    HIGH_INCOME_SEGMENTS,
    with_profile_attributes,
)
from banklake.functions.dates import month_of
from banklake.functions.draws import hash_uniform
from banklake.functions.lists import length, count_occurrences
from banklake.functions.money import round_rate, ratio, total
from banklake.functions.rules import (
    case_when,
    holds,
    literal,
    map_codes,
    is_in,
    when_or_null,
    position_in,
)
from banklake.operators.columns import (
    explode_entries,
    with_columns,
    project,
    aggregate_by,
)
from banklake.operators.numbering import number_rows
from banklake.operators.skew import broadcast_if_small

# Offer stages in funnel order, mapped to their count column names.
STAGES = {
    "ENVIADO": "dispatches",
    "ENTREGUE": "deliveries",
    "ABERTO": "opens",
    "CLICADO": "click_throughs",
    "RESPONDIDO": "replies",
}

# Eligibility condition per audience. Campaigns with an unrecognised audience target all customers.
ALL_CUSTOMERS_AUDIENCE = "TODOS"
AUDIENCE_CONDITIONS = {
    "CLIENTES_ATIVOS": "is_active",
    "SCORE_BOM": IN_GOOD_STANDING,
    "COM_CREDITO_ATIVO": "contracts > 0",
    "SEM_PORTABILIDADE_PAGA": "contracts > 0 AND paid_transfers = 0",
    "APTO_RENOVACAO": f"has_renewable_loan AND {IN_GOOD_STANDING}",
    "CONSIGNADO": "segment = 'CONSIGNADO' OR has_payroll_loan",
    "BAIXA_ATIVIDADE": is_in("activity_cluster", LOW_ACTIVITY_CLUSTERS),
    "DIGITAL": f"segment = 'DIGITAL' OR {is_in('activity_cluster', HIGH_ACTIVITY_CLUSTERS)}",
    "ALTA_RENDA": f"{is_in('segment', HIGH_INCOME_SEGMENTS)} OR income >= 10000",
    "RISCO_CHURN": "early_churn",
    ALL_CUSTOMERS_AUDIENCE: "true",
}
PROPENSITIES = {"A": "ALTA_PROPENSAO", "B": "MEDIA_PROPENSAO", "C": "BAIXA_PROPENSAO"}

# Heuristic conversion probabilities and the conversion type for each product.
CONVERSION_PROBABILITIES = {
    "is_replied AND rating IN ('A', 'B')": 0.32,
    "is_clicked AND rating IN ('A', 'B')": 0.22,
    "is_replied": 0.18,
    "is_clicked": 0.11,
}
BASE_CONVERSION_PROBABILITY = 0.025
CONVERSION_TYPES = {
    "CARTAO_CREDITO": "CARTAO_ATIVADO",
    "PORTABILIDADE": "PORTABILIDADE_SOLICITADA",
    "CREDITO_PESSOAL": "PROPOSTA_CREDITO",
    "CONSIGNADO": "PROPOSTA_CREDITO",
    "REFINANCIAMENTO": "PROPOSTA_CREDITO",
    "INVESTIMENTOS": "APORTE_INICIAL",
}

CLUSTER_RULES = {
    "conversions > 0": "CONVERTIDO",
    "replies > 0": "RESPONSIVO",
    "click_throughs > 0": "INTERESSADO",
    "opens > 0": "ABRIU_SEM_ACAO",
    "offers_sent > 0": "IMPACTADO_SEM_ENGAJAMENTO",
}
ENGAGED_CLUSTERS = ("CONVERTIDO", "RESPONSIVO", "INTERESSADO")

NEXT_ACTION_RULES = {
    "early_churn": "RETENCAO",
    f"active_cards = 0 AND credit_score >= {GOOD_SCORE}": "OFERTA_CARTAO",
    f"contracts = 0 AND credit_score >= {GOOD_SCORE}": "OFERTA_CREDITO",
    "contracts > 0 AND paid_transfers = 0": "OFERTA_PORTABILIDADE",
    "conversions > 0": "CROSS_SELL",
    is_in("segment", HIGH_INCOME_SEGMENTS): "INVESTIMENTOS",
}
JOURNEYS = {
    "OFERTA_CREDITO": "SIMULACAO_CREDITO",
    "OFERTA_CARTAO": "SOLICITACAO_CARTAO",
    "OFERTA_PORTABILIDADE": "PORTABILIDADE",
    "RETENCAO": "ATENDIMENTO_RETENCAO",
}

# Per-customer offer metrics for the bank's scorecard, restricted to campaigns in the catalog.
KNOWN_CAMPAIGN_MEASURES = {
    "campaign_offers_sent": "count_if(is_known_campaign AND is_sent)",
    "campaign_conversions": "count_if(is_known_campaign AND is_converted)",
    "campaign_revenue": total("revenue", where="is_known_campaign"),
}


def campaigns(catalog: DataFrame) -> DataFrame:
    """Extract campaigns from the bank's catalog."""
    return project(
        catalog.filter("kind = 'CAMPAIGN'"),
        "code AS campaign_code",
        "name AS campaign_name",
        "product",
        "audience",
        "channel",
        "valid_from",
        "valid_to",
        "cost",
    )


def flatten_offers(offers: DataFrame) -> DataFrame:
    """Return one flat row per offer with interaction counts by stage, including repeats."""
    return project(
        offers,
        "offer_id",
        "campaign_code",
        "customer_id",
        "offered_on",
        "amount",
        "is_sent",
        month=month_of("offered_on"),
        interactions=length("interactions"),
        **{
            column: count_occurrences("interactions.stage", literal(stage))
            for stage, column in STAGES.items()
        },
        is_converted="conversion IS NOT NULL",
        converted_on="conversion.converted_on",
        revenue="coalesce(conversion.revenue, 0)",
    )


def conversions(offers: DataFrame) -> DataFrame:
    """Filter flattened offers to conversions, setting ``month`` to the conversion month."""
    return project(
        offers.filter("is_converted"),
        "offer_id",
        "campaign_code",
        "customer_id",
        "converted_on",
        "revenue",
        month=month_of("converted_on"),
    )


def build_interaction_log(offers: DataFrame) -> DataFrame:
    """Explode raw offers into a numbered interaction log, flagging rows whose previous stage is missing."""
    parent_columns = ("offer_id", "campaign_code", "customer_id")
    stages = list(STAGES)
    # Detect funnel gaps once per offer, before exploding its interactions.
    gap_exprs = ", ".join(
        when_or_null(
            f"{count_occurrences('interactions.stage', literal(previous_stage))} = 0",
            literal(stage),
        )
        for previous_stage, stage in zip(stages, stages[1:])
    )
    interactions_df = project(
        explode_entries(
            with_columns(offers, after_gap=f"array({gap_exprs})"),
            "interactions",
            *parent_columns,
            "after_gap",
        ),
        *parent_columns,
        "entry_no",
        "entry.stage",
        "entry.occurred_on",
        stage_order=position_in("entry.stage", STAGES),
        month=month_of("entry.occurred_on"),
        skips_stage=holds("array_contains(after_gap, entry.stage)"),
    )
    return number_rows(
        interactions_df,
        ["campaign_code", "customer_id", "offer_id", "stage_order", "entry_no"],
        "interaction_no",
    )


def with_campaign(offers: DataFrame, campaigns_df: DataFrame) -> DataFrame:
    """Inner join flattened offers to their campaign's name, product, audience and channel."""
    campaign_lookup_df = project(
        campaigns_df, "campaign_code", "campaign_name", "product", "audience", "channel"
    )
    return offers.join(broadcast_if_small(campaign_lookup_df), "campaign_code")


def flag_known_campaigns(offers: DataFrame, campaigns_df: DataFrame) -> DataFrame:
    """Add ``is_known_campaign`` to flattened offers: true if the campaign is in the catalog, otherwise null."""
    campaign_lookup_df = project(
        campaigns_df, "campaign_code", is_known_campaign="true"
    )
    return offers.join(broadcast_if_small(campaign_lookup_df), "campaign_code", "left")


def build_offer_mart(
    offers: DataFrame, campaigns_df: DataFrame, profile: DataFrame
) -> DataFrame:
    """Build one row per offer of a known campaign, with funnel flags and expected and actual conversion."""
    enriched_df = with_columns(
        with_profile_attributes(
            with_campaign(offers, campaigns_df), profile, "offer_id", sample_from=offers
        ),
        is_delivered="deliveries > 0",
        is_opened="opens > 0",
        is_clicked="click_throughs > 0",
        is_replied="replies > 0",
    )
    return with_columns(
        enriched_df.drop(*STAGES.values()),
        expected_conversion=round_rate(
            case_when(CONVERSION_PROBABILITIES, BASE_CONVERSION_PROBABILITY)
        ),
        conversion_type=when_or_null(
            "is_converted", map_codes("product", CONVERSION_TYPES, "CONVERSAO_PRODUTO")
        ),
    )


def calculate_campaign_kpis(offers: DataFrame, campaigns_df: DataFrame) -> DataFrame:
    """Calculate funnel rates and ROI for every campaign, including those without offers."""
    metrics = {
        "offers": "count(*)",
        "offers_sent": "count_if(is_sent)",
        "customers": "count(DISTINCT customer_id)",
        **{column: f"sum({column})" for column in STAGES.values()},
        "conversions": "count_if(is_converted)",
        "revenue": total("revenue"),
    }
    joined_df = campaigns_df.join(
        aggregate_by(offers, ["campaign_code"], **metrics), "campaign_code", "left"
    )
    return with_columns(
        with_columns(
            joined_df, **{metric: f"coalesce({metric}, 0)" for metric in metrics}
        ),
        delivery_rate=ratio("deliveries", "dispatches"),
        open_rate=ratio("opens", "deliveries"),
        click_rate=ratio("click_throughs", "opens"),
        conversion_rate=ratio("conversions", "offers_sent"),
        roi=ratio("revenue - cost", "cost"),
    )


def customer_crm(offers: DataFrame, **extra_metrics: str) -> DataFrame:
    """Aggregate offers, responses and conversions per customer with an offer and assign a CRM cluster."""
    metrics_df = aggregate_by(
        offers,
        ["customer_id"],
        offers="count(*)",
        offers_sent="count_if(is_sent)",
        campaigns="count(DISTINCT campaign_code)",
        last_offered_on="max(offered_on)",
        **{
            column: f"sum({column})"
            for column in ("interactions", "opens", "click_throughs", "replies")
        },
        conversions="count_if(is_converted)",
        crm_revenue=total("revenue"),
        **extra_metrics,
    )
    return with_columns(metrics_df, crm_cluster=case_when(CLUSTER_RULES, "SEM_CRM"))


def next_action() -> str:
    """Return a SQL expression that derives the next best action from the customer view."""
    return case_when(NEXT_ACTION_RULES, "NUTRICAO")


def next_best_action(customer_view: DataFrame) -> DataFrame:
    """Return each customer's next best action and, if they are digitally reachable, the target journey."""
    is_reachable = f"is_active OR {is_in('crm_cluster', ENGAGED_CLUSTERS)} OR {is_in('activity_cluster', HIGH_ACTIVITY_CLUSTERS)}"
    actions_df = project(
        customer_view,
        "customer_id",
        next_action=next_action(),
        in_digital_audience=holds(is_reachable),
    )
    return with_columns(
        actions_df,
        journey=when_or_null("in_digital_audience", map_codes("next_action", JOURNEYS)),
    )


def audiences(
    customer_view: DataFrame, loans: DataFrame, campaigns_df: DataFrame
) -> DataFrame:
    """Return the eligible customers for each campaign; ``loans`` are contracts joined to their proposals.

    Eligibility rules are evaluated once per customer, and the resulting memberships are joined to
    campaigns on audience name. This avoids a cross join, so the cost scales with the output size.
    """
    loan_flags_df = aggregate_by(
        loans,
        ["customer_id"],
        has_renewable_loan=f"bool_or({RENEWABLE_LOAN})",
        has_payroll_loan="bool_or(is_payroll)",
    )
    audience_exprs = ", ".join(
        when_or_null(condition, literal(audience))
        for audience, condition in AUDIENCE_CONDITIONS.items()
    )
    members_df = project(
        customer_view.join(loan_flags_df, "customer_id", "left"),
        "customer_id",
        propensity=map_codes("rating", PROPENSITIES, "RISCO/SEM_SCORE"),
        audience=f"explode(array({audience_exprs}))",
    )
    campaign_audiences_df = project(
        campaigns_df,
        "campaign_code",
        audience=f"IF({is_in('audience', AUDIENCE_CONDITIONS)}, audience, {literal(ALL_CUSTOMERS_AUDIENCE)})",
    )
    return project(
        members_df.join(broadcast_if_small(campaign_audiences_df), "audience"),
        "campaign_code",
        "customer_id",
        "propensity",
    )


def sample_offers(
    audience: DataFrame, offer_fraction: float = 0.18, send_fraction: float = 0.72
) -> DataFrame:
    """Deterministically sample each audience for offers, hold out a control group and number the offers."""
    key_columns = ("campaign_code", "customer_id")
    sampled_df = audience.filter(
        f"{hash_uniform(*key_columns, salt='offer')} < {offer_fraction}"
    )
    return number_rows(
        with_columns(
            sampled_df,
            is_sent=f"{hash_uniform(*key_columns, salt='send')} < {send_fraction}",
        ),
        key_columns,
        "offer_no",
    )
