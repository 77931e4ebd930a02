"""Digital channel job: build events, errors, customer behaviour, the funnel, KPIs and the mart from sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains import digital
from banklake.jobs.base import Job, TableBuilders, with_processing_timestamp
from banklake.operators.columns import aggregate_by
from banklake.operators.summaries import compute_check_counts
from banklake.plans.tables import (
    APP_ERRORS,
    BASE_VIEW,
    CUSTOMER_DIGITAL,
    CUSTOMER_VIEW,
    DIGITAL_FUNNEL,
    DIGITAL_KPIS,
    EVENTS,
    EVENT_MART,
    EVENT_OFFSETS,
    SESSIONS,
)
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.raw import RawData

TABLE_BUILDERS: TableBuilders = {
    SESSIONS: lambda ctx: digital.flatten_sessions(ctx.raw["digital_sessions"]),
    EVENT_OFFSETS: lambda ctx: digital.event_offsets(ctx[SESSIONS]),
    EVENTS: lambda ctx: digital.assign_event_numbers(
        ctx.raw["digital_sessions"], ctx[EVENT_OFFSETS]
    ),
    EVENT_MART: lambda ctx: with_processing_timestamp(
        digital.event_mart(
            ctx.raw["digital_sessions"], ctx[EVENT_OFFSETS], ctx[BASE_VIEW]
        )
    ),
    APP_ERRORS: lambda ctx: digital.app_errors(ctx[EVENTS]),
    CUSTOMER_DIGITAL: lambda ctx: digital.customer_digital(
        ctx[SESSIONS], ctx.reporting_date
    ),
    DIGITAL_FUNNEL: lambda ctx: digital.build_funnel(ctx[SESSIONS]),
    DIGITAL_KPIS: lambda ctx: digital.calculate_monthly_kpis(ctx[SESSIONS]),
}


def count(raw: RawData, lake: Lakehouse) -> list[DataFrame]:
    """Count sessions by outcome, events, and orphan events with no matching session."""
    session_counts_df = aggregate_by(lake[EVENTS], ["session_id"], events="count(*)")
    unmatched_df = session_counts_df.join(lake[SESSIONS], "session_id", "left_anti")
    outcome_count_exprs = {
        outcome: f"count_if({condition})"
        for outcome, condition in digital.OUTCOME_CONDITIONS.items()
    }
    return [
        compute_check_counts(
            lake[SESSIONS], sessions="count(*)", **outcome_count_exprs
        ),
        compute_check_counts(lake[CUSTOMER_DIGITAL], customers_with_session="count(*)"),
        compute_check_counts(lake[EVENTS], events="count(*)"),
        compute_check_counts(lake[APP_ERRORS], app_errors="count(*)"),
        compute_check_counts(unmatched_df, events_without_session="sum(events)"),
        compute_check_counts(lake[EVENT_MART], mart_rows="count(*)"),
        compute_check_counts(lake[CUSTOMER_VIEW], view_rows="count(*)"),
    ]


JOB = Job(
    "digital_domain_build", TABLE_BUILDERS, count, raw_inputs=("digital_sessions",)
)
