"""Customer job: build the cleaned customer tables and the base view from registrations and five feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains import customers
from banklake.functions.rules import literal
from banklake.jobs.base import BuildContext, Job, TableBuilders, assemble_view
from banklake.operators.columns import union_by_name, aggregate_by
from banklake.operators.summaries import compute_check_counts
from banklake.plans.tables import (
    BASE_VIEW,
    CUSTOMERS,
    CUSTOMER_ROW_COUNTS,
    CUSTOMER_VIEW,
    FEEDS,
    PROFILE,
)
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.raw import RawData

RAW_INPUTS = ("bank_customers", "customer_feeds")


def _build_row_counts(given: BuildContext) -> DataFrame:
    dfs_by_table = {
        **{f"bronze.{name}": given.raw[name] for name in RAW_INPUTS},
        **{str(table): given[table] for table in CUSTOMER_ROW_COUNTS.sources},
    }
    row_counts = (
        aggregate_by(df, [], table_name=literal(name), row_count="count(*)")
        for name, df in dfs_by_table.items()
    )
    return union_by_name(row_counts).repartition(1)


TABLE_BUILDERS: TableBuilders = {
    CUSTOMERS: lambda given: customers.clean_customers(
        given.raw["bank_customers"], given.reporting_date
    ),
    FEEDS: lambda given: customers.flag_current_records(
        customers.clean_feeds(given.raw["customer_feeds"])
    ),
    PROFILE: lambda given: customers.customer_profile(
        given[CUSTOMERS], given[FEEDS].filter("is_current"), given.reporting_date
    ),
    BASE_VIEW: lambda given: customers.base_view(given[PROFILE], given.reporting_date),
    CUSTOMER_VIEW: assemble_view,
    CUSTOMER_ROW_COUNTS: _build_row_counts,
}


def count(raw: RawData, lake: Lakehouse) -> list[DataFrame]:
    """Count raw rows per feed, and missing or invalid values in the customer profiles."""
    feed_count_exprs = {
        f"raw_{feed.lower()}": f"count_if(feed = {literal(feed)})"
        for feed in customers.FEED_COLUMNS
    }
    return [
        compute_check_counts(raw["bank_customers"], raw_customers="count(*)"),
        compute_check_counts(raw["customer_feeds"], **feed_count_exprs),
        compute_check_counts(
            lake[PROFILE],
            customers="count(*)",
            income_missing="count_if(income_band = 'NAO_INFORMADO')",
            income_not_positive="count_if(income_band = 'SEM_RENDA')",
            income_outlier="count_if(income_band = 'OUTLIER')",
            no_birth_date="count_if(birth_date IS NULL)",
            no_score="count_if(credit_score IS NULL)",
            no_state="count_if(state IS NULL)",
            no_app="count_if(app_status = 'SEM_APP')",
            active="count_if(is_active)",
            inactive="count_if(NOT is_active)",
        ),
    ]


JOB = Job("customer_domain_build", TABLE_BUILDERS, count, raw_inputs=RAW_INPUTS)
