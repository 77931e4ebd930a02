"""Digital-channel queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.analyses.journeys import find_event_log_issues
from banklake.domains import digital
from banklake.plans.bank import Bank
from banklake.queries.common import columns


def digital_event_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app and web events with session, customer and error details and a gapless sequence number."""
    return columns(
        Bank(spark, data_dir).event_mart,
        """event_no session_id entry_no customer_id segment channel journey session_end event_name event_order
        occurred_at month error_no error_type severity""",
    )


def digital_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel for each journey by month, channel and device."""
    return digital.build_funnel(Bank(spark, data_dir).sessions)


def digital_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session outcomes and durations by month, channel, journey and device."""
    return digital.calculate_monthly_kpis(Bank(spark, data_dir).sessions)


def customer_digital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app and web usage, errors and digital cluster per customer."""
    return Bank(spark, data_dir).digital_block.drop(
        "last_session_on", "logged_sessions", "completions"
    )


def app_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app errors with session, device, version and a gapless sequence number."""
    return Bank(spark, data_dir).app_errors


def session_event_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate or unexpected events in each session, given its journey and outcome."""
    return find_event_log_issues(Bank(spark, data_dir).sessions)
