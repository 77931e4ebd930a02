"""Churn job: build scores, bands, retention actions and the final view from the wide customer view."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains import churn
from banklake.jobs.base import Job, TableBuilders, with_processing_timestamp
from banklake.operators.summaries import compute_check_counts
from banklake.plans.tables import (
    CHURN_KPIS,
    CHURN_MART,
    CHURN_POINTS,
    CUSTOMER_VIEW,
    FINAL_VIEW,
)
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.raw import RawData

SCORED_BLOCKS = (
    "activity",
    "card",
    "credit",
    "transfer",
    "crm",
    "digital",
    "collection",
)

TABLE_BUILDERS: TableBuilders = {
    FINAL_VIEW: lambda ctx: churn.score(ctx[CUSTOMER_VIEW]),
    CHURN_POINTS: lambda ctx: churn.churn_points(ctx[FINAL_VIEW]),
    CHURN_MART: lambda ctx: with_processing_timestamp(
        churn.churn_mart(ctx[FINAL_VIEW], ctx.reporting_date)
    ),
    CHURN_KPIS: lambda ctx: churn.churn_kpis(ctx[CHURN_MART]),
}


def count(raw: RawData, lake: Lakehouse) -> list[DataFrame]:
    """Count output rows, at-risk customers and the most common churn drivers."""
    return [
        compute_check_counts(lake[FINAL_VIEW], view_rows="count(*)"),
        compute_check_counts(
            lake[CHURN_MART],
            mart_rows="count(*)",
            at_risk="count_if(churn_risk)",
            critical="count_if(churn_critical)",
        ),
        compute_check_counts(
            lake[CHURN_POINTS],
            feature_rows="count(*)",
            no_transaction_180="count_if(days_since_transaction > 180)",
            no_login_180="count_if(days_since_login > 180)",
            broken_settlement="count_if(broken_settlements > 0)",
            digital_friction=f"count_if({churn.HAS_FRICTION})",
        ),
    ]


JOB = Job(
    "churn_domain_build",
    TABLE_BUILDERS,
    count,
    view_columns=tuple(f"{block}_cluster" for block in SCORED_BLOCKS),
)
