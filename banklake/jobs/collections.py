"""Collections job: build settlements, payments, a customer summary, KPIs and the mart from collection contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains import collections
from banklake.domains.contracts import with_arrears
from banklake.domains.customers import with_profile_attributes
from banklake.jobs.base import (
    BuildContext,
    Job,
    TableBuilders,
    with_processing_timestamp,
)
from banklake.operators.summaries import compute_check_counts
from banklake.plans.tables import (
    BASE_VIEW,
    COLLECTION_KPIS,
    COLLECTION_MART,
    CONTACTS,
    CONTRACTS,
    CUSTOMER_COLLECTIONS,
    CUSTOMER_VIEW,
    INSTALMENTS,
    SETTLEMENTS,
    SETTLEMENT_PAYMENTS,
    SETTLEMENT_SCHEDULE,
)
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.raw import RawData


def _mart(given: BuildContext) -> DataFrame:
    mart_df = collections.collection_mart(
        with_arrears(given[CONTRACTS], given[INSTALMENTS])
    )
    return with_processing_timestamp(
        with_profile_attributes(
            mart_df, given[BASE_VIEW], "contract_id", sample_from=given[CONTRACTS]
        )
    )


TABLE_BUILDERS: TableBuilders = {
    COLLECTION_MART: _mart,
    CONTACTS: lambda given: collections.contacts(given[CONTRACTS]),
    SETTLEMENTS: lambda given: collections.assign_settlement_numbers(
        collections.settlements(given[CONTRACTS])
    ),
    SETTLEMENT_PAYMENTS: lambda given: collections.settlement_payments(
        collections.settlements(given[CONTRACTS])
    ),
    SETTLEMENT_SCHEDULE: lambda given: collections.settlement_schedule(
        collections.settlements(given[CONTRACTS])
    ),
    CUSTOMER_COLLECTIONS: lambda given: collections.customer_collections(
        given[COLLECTION_MART]
    ),
    COLLECTION_KPIS: lambda given: collections.calculate_monthly_kpis(
        given[COLLECTION_MART]
    ),
}


def count(raw: RawData, lake: Lakehouse) -> list[DataFrame]:
    """Count contact attempts, contacted customers, and kept and broken settlements."""
    return [
        compute_check_counts(lake[CONTACTS], contacts="count(*)"),
        compute_check_counts(lake[COLLECTION_MART], mart_rows="count(*)"),
        compute_check_counts(
            lake[CUSTOMER_COLLECTIONS],
            customers_contacted="count(*)",
            contracts_contacted="sum(contracts_contacted)",
            reached="sum(reached)",
            unreached="sum(unreached)",
            customers_recovered="count_if(recovered > 0)",
        ),
        compute_check_counts(
            lake[SETTLEMENTS],
            settlements="count(*)",
            settlements_kept="count_if(status = 'CUMPRIDO')",
            settlements_broken="count_if(status = 'QUEBRADO')",
        ),
        compute_check_counts(lake[SETTLEMENT_PAYMENTS], settlement_payments="count(*)"),
        compute_check_counts(lake[CUSTOMER_VIEW], view_rows="count(*)"),
    ]


JOB = Job("collection_domain_build", TABLE_BUILDERS, count)
