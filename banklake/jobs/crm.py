"""CRM job: build interactions, conversions, customer response, next best actions and campaign KPIs from offers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains import crm
from banklake.domains.customer_view import join_feature_blocks
from banklake.jobs.base import Job, TableBuilders, with_processing_timestamp
from banklake.operators.summaries import compute_check_counts
from banklake.plans.tables import (
    BASE_VIEW,
    CAMPAIGNS,
    CAMPAIGN_KPIS,
    CONVERSIONS,
    CUSTOMER_CRM,
    CUSTOMER_VIEW,
    INTERACTIONS,
    NEXT_ACTIONS,
    OFFERS,
    OFFER_MART,
)
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.raw import RawData

TABLE_BUILDERS: TableBuilders = {
    CAMPAIGNS: lambda ctx: crm.campaigns(ctx.raw["bank_catalog"]),
    OFFERS: lambda ctx: crm.flatten_offers(ctx.raw["crm_offers"]),
    INTERACTIONS: lambda ctx: crm.build_interaction_log(ctx.raw["crm_offers"]),
    CUSTOMER_CRM: lambda ctx: crm.customer_crm(ctx[OFFERS]),
    OFFER_MART: lambda ctx: with_processing_timestamp(
        crm.build_offer_mart(ctx[OFFERS], ctx[CAMPAIGNS], ctx[BASE_VIEW])
    ),
    CONVERSIONS: lambda ctx: crm.conversions(ctx[OFFERS]),
    CAMPAIGN_KPIS: lambda ctx: crm.calculate_campaign_kpis(ctx[OFFERS], ctx[CAMPAIGNS]),
    NEXT_ACTIONS: lambda ctx: crm.next_best_action(
        join_feature_blocks(*(ctx[source] for source in NEXT_ACTIONS.sources))
    ),
}


def count(raw: RawData, lake: Lakehouse) -> list[DataFrame]:
    """Count offers, interactions, conversions, and reached and converted customers."""
    return [
        compute_check_counts(lake[CAMPAIGNS], campaigns="count(*)"),
        compute_check_counts(
            lake[OFFERS], offers="count(*)", offers_sent="count_if(is_sent)"
        ),
        compute_check_counts(lake[INTERACTIONS], interactions="count(*)"),
        compute_check_counts(lake[CONVERSIONS], conversions="count(*)"),
        compute_check_counts(
            lake[CUSTOMER_CRM],
            customers_reached="count(*)",
            customers_converted="count_if(conversions > 0)",
        ),
        compute_check_counts(lake[OFFER_MART], mart_rows="count(*)"),
        compute_check_counts(lake[CUSTOMER_VIEW], view_rows="count(*)"),
    ]


JOB = Job(
    "crm_domain_build", TABLE_BUILDERS, count, raw_inputs=("bank_catalog", "crm_offers")
)
