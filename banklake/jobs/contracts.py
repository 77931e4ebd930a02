"""Contract mart job: denormalise the cleaned credit and customer tables into one documented table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains.contracts import contract_mart
from banklake.jobs.base import Job, TableBuilders, with_processing_timestamp
from banklake.operators.summaries import compute_check_counts
from banklake.plans.tables import (
    CONTRACTS,
    CONTRACT_MART,
    INSTALMENTS,
    PROFILE,
    PROPOSALS,
)
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.raw import RawData

TABLE_BUILDERS: TableBuilders = {
    CONTRACT_MART: lambda ctx: with_processing_timestamp(
        contract_mart(ctx[CONTRACTS], ctx[INSTALMENTS], ctx[PROPOSALS], ctx[PROFILE])
    ),
}


def count(raw: RawData, lake: Lakehouse) -> list[DataFrame]:
    """Count rows and distinct contracts to check uniqueness, and the loans with each flag set."""
    return [
        compute_check_counts(
            lake[CONTRACT_MART],
            mart_rows="count(*)",
            distinct_contracts="count(DISTINCT contract_id)",
            distinct_customers="count(DISTINCT customer_id)",
            no_customer="count_if(customer_id IS NULL)",
            no_product="count_if(product IS NULL)",
            renewal_eligible="count_if(renewal_eligible)",
            renewals="count_if(is_renewal)",
            delinquent="count_if(is_delinquent)",
            npl="count_if(is_npl)",
            dates_inconsistent="count_if(dates_inconsistent)",
            balance_negative="count_if(balance_negative)",
        )
    ]


JOB = Job("contract_mart_build", TABLE_BUILDERS, count)
