"""Customer cohort retention by acquisition channel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from banklake.functions.dates import (
    HISTORY_START,
    REPORTING_DATE,
    month_label,
    month_number,
)
from banklake.functions.money import ratio, total
from banklake.functions.rules import literal
from banklake.operators.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from banklake.operators.summaries import merge_summaries

COHORT_KEYS = ["cohort_no", "acquisition_channel"]


def calculate_retention(
    customers: DataFrame,
    transactions: DataFrame,
    purchases: DataFrame,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Calculate monthly active customers, retention and amounts by registration month and acquisition channel.

    Activity is aggregated per customer and month before joining to customers. This bounds the rows
    per key in both the join and the window that checks for activity in the previous month.
    """
    registered = customers.filter(
        f"registered_on BETWEEN {literal(HISTORY_START)} AND {literal(reporting_date)}"
    )
    members = project(
        registered,
        "customer_id",
        "acquisition_channel",
        cohort_no=month_number("registered_on"),
    )
    sources = {"transacted": transactions, "purchased": purchases}
    amount_aggs = {name: total(name) for name in sources}
    activity = union_by_name(
        project(
            df.filter("is_valid"),
            "customer_id",
            month_no=month_number("occurred_at"),
            **{name: "amount"},
        )
        for name, df in sources.items()
    )
    monthly_activity = aggregate_by(
        activity, ["customer_id", "month_no"], **amount_aggs
    ).join(members, "customer_id")
    is_retained = (
        "lag(month_no) OVER (PARTITION BY customer_id ORDER BY month_no) = month_no - 1"
    )
    cohort_activity = aggregate_by(
        with_columns(
            monthly_activity.filter("month_no >= cohort_no"), is_retained=is_retained
        ),
        [*COHORT_KEYS, "month_no"],
        active_customers="count(*)",
        retained_customers="count_if(is_retained)",
        **amount_aggs,
    )
    month_spine_expr = (
        f"explode(sequence(cohort_no, {month_number(literal(reporting_date))}))"
    )
    cohort_sizes = with_columns(
        aggregate_by(members, COHORT_KEYS, customers="count(*)"),
        month_no=month_spine_expr,
    )
    return project(
        merge_summaries([*COHORT_KEYS, "month_no"], [cohort_sizes, cohort_activity]),
        f"{month_label('cohort_no')} AS cohort",
        "acquisition_channel",
        "month_no - cohort_no AS months_since",
        "customers",
        "active_customers",
        "retained_customers",
        *amount_aggs,
        active_rate=ratio("active_customers", "customers"),
    )
