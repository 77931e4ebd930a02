"""Executive job: build the scorecard, executive customer view and dashboard tables from all domains."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains import executive
from banklake.functions.rules import literal
from banklake.jobs.base import (
    BuildContext,
    Job,
    TableBuilders,
    with_processing_timestamp,
)
from banklake.operators.columns import with_columns
from banklake.operators.summaries import compute_check_counts
from banklake.plans.tables import (
    BANK_KPIS,
    CONTRACT_MART,
    DASHBOARD,
    EXECUTIVE_CUSTOMERS,
    FINAL_VIEW,
    PRODUCT_KPIS,
    RISK_KPIS,
    SCORECARD_SOURCES,
    STATEMENTS,
    TRANSFER_MART,
)
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.raw import RawData


def _build_scorecard(given: BuildContext) -> DataFrame:
    kpis_df = executive.calculate_bank_kpis(
        **{name: given[table] for name, table in SCORECARD_SOURCES.items()}
    )
    return with_processing_timestamp(
        with_columns(kpis_df, reporting_date=literal(given.reporting_date))
    )


TABLE_BUILDERS: TableBuilders = {
    BANK_KPIS: _build_scorecard,
    EXECUTIVE_CUSTOMERS: lambda given: with_processing_timestamp(
        executive.build_customer_view(given[FINAL_VIEW])
    ),
    DASHBOARD: lambda given: with_processing_timestamp(
        executive.build_dashboard(executive.build_customer_view(given[FINAL_VIEW]))
    ),
    PRODUCT_KPIS: lambda given: with_processing_timestamp(
        executive.calculate_product_kpis(
            given[CONTRACT_MART], given[TRANSFER_MART], given[STATEMENTS]
        )
    ),
    RISK_KPIS: lambda given: with_processing_timestamp(
        executive.calculate_risk_kpis(executive.build_customer_view(given[FINAL_VIEW]))
    ),
}


def count(raw: RawData, lake: Lakehouse) -> list[DataFrame]:
    """Count rows per table, and high-risk, critical-churn and multi-product customers."""
    return [
        compute_check_counts(lake[BANK_KPIS], bank_kpi_rows="count(*)"),
        compute_check_counts(lake[DASHBOARD], dashboard_rows="count(*)"),
        compute_check_counts(lake[PRODUCT_KPIS], product_kpi_rows="count(*)"),
        compute_check_counts(lake[RISK_KPIS], risk_kpi_rows="count(*)"),
        compute_check_counts(
            lake[EXECUTIVE_CUSTOMERS],
            customer_view_rows="count(*)",
            high_risk="count_if(risk_class = 'ALTO_RISCO')",
            critical_churn="count_if(churn_band = 'CHURN_CRITICO')",
            multi_product="count_if(profile = 'MULTIPRODUTO')",
        ),
    ]


JOB = Job("executive_layer_build", TABLE_BUILDERS, count)
