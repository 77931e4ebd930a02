"""Loan transfer job: build decisions, ported contracts, the funnel, customer summary and mart from requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains import transfers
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
    CONTRACTS,
    CUSTOMER_TRANSFERS,
    PORTED_CONTRACTS,
    SOURCE_BANKS,
    TRANSFER_DECISIONS,
    TRANSFER_FUNNEL,
    TRANSFER_KPIS,
    TRANSFER_MART,
)
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.raw import RawData


def _mart(given: BuildContext) -> DataFrame:
    requests = transfers.transfer_mart(given[TRANSFER_DECISIONS], given[SOURCE_BANKS])
    return with_processing_timestamp(
        with_profile_attributes(requests, given[BASE_VIEW], "contract_id")
    )


TABLE_BUILDERS: TableBuilders = {
    SOURCE_BANKS: lambda given: transfers.source_banks(given.raw["bank_catalog"]),
    TRANSFER_DECISIONS: lambda given: transfers.evaluate_transfer_requests(
        given.known(CONTRACTS)
    ),
    TRANSFER_MART: _mart,
    CUSTOMER_TRANSFERS: lambda given: transfers.customer_transfers(
        given[TRANSFER_DECISIONS]
    ),
    PORTED_CONTRACTS: lambda given: transfers.ported_contracts(given[TRANSFER_MART]),
    TRANSFER_FUNNEL: lambda given: transfers.build_funnel(given[TRANSFER_MART]),
    TRANSFER_KPIS: lambda given: transfers.calculate_monthly_kpis(given[TRANSFER_MART]),
}


def count(raw: RawData, lake: Lakehouse) -> list[DataFrame]:
    """Return data quality counts for requests by decision, requesting customers and unknown source banks."""
    return [
        compute_check_counts(
            lake[TRANSFER_MART],
            mart_rows="count(*)",
            unknown_bank="count_if(NOT is_known_bank)",
        ),
        compute_check_counts(lake[PORTED_CONTRACTS], ported_contracts="count(*)"),
        compute_check_counts(
            lake[TRANSFER_DECISIONS],
            requests="count(*)",
            paid=f"count_if({transfers.PAID})",
            lost_on_rate="count_if(status = 'PERDIDA_TAXA')",
            retained="count_if(status = 'RETIDA_BANCO_ORIGEM')",
            refused_for_risk="count_if(status = 'REPROVADA_RISCO')",
            with_cash_out="count_if(cash_released > 0)",
        ),
        compute_check_counts(
            lake[CUSTOMER_TRANSFERS],
            customers_requesting="count(*)",
            customers_paid="count_if(paid_transfers > 0)",
        ),
    ]


JOB = Job("transfer_domain_build", TABLE_BUILDERS, count, raw_inputs=("bank_catalog",))
