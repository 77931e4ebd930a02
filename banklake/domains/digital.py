"""Digital channels: app and web sessions, events and errors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from banklake.domains.customers import PROFILE_ATTRIBUTES, with_profile_attributes
from banklake.functions.dates import REPORTING_DATE, day_of, days_since, month_of
from banklake.functions.lists import count_where, length, count_occurrences
from banklake.functions.money import mean, ratio, share_where
from banklake.functions.rules import case_when, literal, when_or_null, position_in
from banklake.operators.columns import with_columns, project, aggregate_by
from banklake.operators.numbering import add_prefix_sums
from banklake.operators.skew import broadcast_if_small
from banklake.operators.summaries import low_cardinality_distinct_count

# Event names in journey order, mapped to their count columns.
EVENT_COUNT_COLUMNS = {
    "LOGIN": "logins",
    "INICIO_JORNADA": "starts",
    "VISUALIZOU_OFERTA": "offer_views",
    "SIMULOU_PRODUTO": "simulations",
    "ENVIOU_DADOS": "submissions",
    "CONCLUIU_JORNADA": "completions",
    "ABANDONOU_JORNADA": "abandonments",
    "ERRO_APP": "errors",
}
ERROR_EVENT = "ERRO_APP"

# Session outcome predicates, keyed by metric name.
OUTCOME_CONDITIONS = {
    "completed": "status = 'CONCLUIDA'",
    "abandoned": "status = 'ABANDONADA'",
    "failed": "status = 'ERRO'",
}

CLUSTER_RULES = {
    "completed_sessions >= 3 AND failed_sessions = 0": "DIGITAL_ENGAJADO",
    "abandoned_sessions >= 2": "ABANDONO_RECORRENTE",
    "failed_sessions >= 2": "FRICCAO_DIGITAL",
}
FRICTION_CLUSTERS = ("FRICCAO_DIGITAL", "ABANDONO_RECORRENTE")

JOURNEY_DIMENSIONS = ("month", "channel", "journey", "device")

_SESSION_END = "started_at + make_dt_interval(0, 0, 0, 1) * duration_seconds"


def flatten_sessions(sessions: DataFrame) -> DataFrame:
    """Return one row per session, replacing the event log with counts by event name (including duplicates)."""
    is_error = f"entry.name = {literal(ERROR_EVENT)}"
    return with_columns(
        sessions,
        month=month_of("started_at"),
        session_end=_SESSION_END,
        event_count=length("event_log"),
        **{
            count_col: count_occurrences("event_log.name", literal(name))
            for name, count_col in EVENT_COUNT_COLUMNS.items()
        },
        severe_errors=count_where(
            "event_log", f"{is_error} AND entry.severity = 'ALTA'"
        ),
        resolved_errors=count_where("event_log", f"{is_error} AND entry.is_resolved"),
    ).drop("event_log")


def event_offsets(sessions: DataFrame) -> DataFrame:
    """Compute exclusive prefix sums of event and error counts for flattened sessions with events, ordered by ID."""
    session_counts = project(
        sessions.filter("event_count > 0"),
        "session_id",
        "customer_id",
        "event_count",
        "errors",
    )
    return add_prefix_sums(
        session_counts,
        ["session_id"],
        events_before="event_count",
        errors_before="errors",
    )


def assign_event_numbers(
    sessions: DataFrame, offsets: DataFrame, *extra_cols: str
) -> DataFrame:
    """Explode the raw sessions present in ``offsets`` into events with consecutive event and error numbers.

    Each event array is sorted within its row and numbered from the session's offsets, which avoids a
    shuffle after the explode. ``extra_cols`` lists additional columns to pass through from ``offsets``.
    """
    derived_cols = {"session_status": "status", "session_end": _SESSION_END}
    passthrough_cols = (
        "session_id",
        "customer_id",
        "channel",
        "journey",
        "device",
        "app_version",
        *derived_cols,
        *extra_cols,
    )
    unknown_step = len(EVENT_COUNT_COLUMNS) + 1
    error_step = list(EVENT_COUNT_COLUMNS).index(ERROR_EVENT) + 1
    sort_struct = f"""struct(coalesce({position_in('e.name', EVENT_COUNT_COLUMNS)}, {unknown_step}) AS step,
        e.occurred_at IS NULL AS is_undated, e.occurred_at AS moment, place + 1 AS entry_no, e AS entry)"""
    sorted_logs = with_columns(
        sessions.join(broadcast_if_small(offsets.drop("customer_id")), "session_id"),
        **derived_cols,
        event_log=f"sort_array(transform(event_log, (e, place) -> {sort_struct}))",
    )
    with_error_offsets = with_columns(
        sorted_logs,
        error_shift=f"errors_before + 2 - array_position(event_log.step, {error_step})",
    )
    return project(
        with_error_offsets.selectExpr(
            *passthrough_cols,
            "events_before",
            "error_shift",
            "posexplode(event_log) AS (place, event)",
        ),
        *passthrough_cols,
        "event.entry_no",
        *(
            f"event.entry.{field}"
            for field in ("occurred_at", "error_type", "severity", "is_resolved")
        ),
        event_name="event.entry.name",
        event_order=f"nullif(event.step, {unknown_step})",
        month=month_of("event.moment"),
        event_no="events_before + place + 1",
        error_no=when_or_null(f"event.step = {error_step}", "error_shift + place"),
    )


def app_errors(events: DataFrame) -> DataFrame:
    """Return only the error events."""
    return project(
        events.filter("error_no IS NOT NULL"),
        "error_no",
        "event_no",
        "session_id",
        "customer_id",
        "channel",
        "journey",
        "device",
        "app_version",
        "occurred_at",
        "month",
        "error_type",
        "severity",
        "is_resolved",
    )


def event_mart(
    sessions: DataFrame, offsets: DataFrame, profile: DataFrame
) -> DataFrame:
    """Return numbered events with profile attributes joined at session grain (null for unknown customers)."""
    return assign_event_numbers(
        sessions,
        with_profile_attributes(offsets, profile, "session_id"),
        *PROFILE_ATTRIBUTES,
    )


def customer_digital(
    sessions: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Aggregate app and web usage and errors, and assign a digital cluster, for each customer with a session."""
    last_session_date = day_of("max(started_at)")
    measures = aggregate_by(
        sessions,
        ["customer_id"],
        sessions="count(*)",
        **{
            f"{outcome}_sessions": f"count_if({condition})"
            for outcome, condition in OUTCOME_CONDITIONS.items()
        },
        app_sessions="count_if(channel = 'APP')",
        web_sessions="count_if(channel = 'WEB')",
        avg_seconds=f"coalesce({mean('duration_seconds')}, 0)",
        session_months=low_cardinality_distinct_count("month"),
        last_session_on=last_session_date,
        days_since_session=days_since(last_session_date, reporting_date),
        event_count="sum(event_count)",
        logged_sessions="count_if(event_count > 0)",
        completions="sum(completions)",
        app_errors="sum(errors)",
        severe_errors="sum(severe_errors)",
    )
    return with_columns(
        measures, digital_cluster=case_when(CLUSTER_RULES, "DIGITAL_MODERADO")
    )


def build_funnel(sessions: DataFrame) -> DataFrame:
    """Count funnel steps by month, channel, journey and device. Rates can exceed 1 because events may repeat."""
    return aggregate_by(
        sessions,
        JOURNEY_DIMENSIONS,
        sessions="count(*)",
        customers="count(DISTINCT customer_id)",
        **{
            count_col: f"sum({count_col})" for count_col in EVENT_COUNT_COLUMNS.values()
        },
        completion_rate=ratio("sum(completions)", "count(*)"),
        abandonment_rate=ratio("sum(abandonments)", "count(*)"),
        error_rate=ratio("sum(errors)", "count(*)"),
    )


def calculate_monthly_kpis(sessions: DataFrame) -> DataFrame:
    """Aggregate session outcomes and durations by month, channel, journey and device."""
    return aggregate_by(
        sessions,
        JOURNEY_DIMENSIONS,
        sessions="count(*)",
        customers="count(DISTINCT customer_id)",
        **{
            outcome: f"count_if({condition})"
            for outcome, condition in OUTCOME_CONDITIONS.items()
        },
        completion_rate=share_where(OUTCOME_CONDITIONS["completed"]),
        abandonment_rate=share_where(OUTCOME_CONDITIONS["abandoned"]),
        failure_rate=share_where(OUTCOME_CONDITIONS["failed"]),
        avg_seconds=mean("duration_seconds"),
    )


def app_health(sessions: DataFrame) -> DataFrame:
    """Aggregate session outcomes and errors by day, channel and app version. Also supports streaming input."""
    return aggregate_by(
        with_columns(sessions, session_date=day_of("started_at")),
        ["session_date", "channel", "app_version"],
        sessions="count(*)",
        **{
            outcome: f"count_if({condition})"
            for outcome, condition in OUTCOME_CONDITIONS.items()
        },
        failure_rate=share_where(OUTCOME_CONDITIONS["failed"]),
        app_errors="sum(errors)",
        severe_errors="sum(severe_errors)",
        resolved_errors="sum(resolved_errors)",
    )
