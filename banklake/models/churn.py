"""Churn model: predict which active customers will make no transaction in the next 120 days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from banklake.functions.dates import REPORTING_DATE, day_of, days_since
from banklake.models.classifier import Model, ScoringResult, train_and_score
from banklake.operators.columns import with_columns, project, aggregate_by

HORIZON_DAYS = 120
ACTIVE_WITHIN_DAYS = 365
LOOKBACK_DAYS = (30, 90, 180, 365)

FEATURES = {
    "silence": "quiet_days",
    "log_silence": "ln(1 + quiet_days)",
    # Expected number of transactions during the inactive period, at the customer's average rate.
    "missed": f"ln(1 + quiet_days * within_365 / {ACTIVE_WITHIN_DAYS})",
    **{f"volume_{days}": f"ln(1 + within_{days})" for days in LOOKBACK_DAYS},
    "lifetime_volume": "ln(lifetime_transactions)",
    "tenure": "ln(1 + tenure_days)",
    "card_silence": "ln(1 + coalesce(purchases_quiet_days, 999))",
    "has_no_card_use": "CAST(purchases IS NULL AS INT)",
    "card_volume": "ln(1 + coalesce(purchases, 0))",
    "recent_card_volume": "ln(1 + coalesce(recent_purchases, 0))",
    "digital_silence": "ln(1 + coalesce(sessions_quiet_days, 999))",
    "has_no_digital_use": "CAST(sessions IS NULL AS INT)",
    "digital_volume": "ln(1 + coalesce(sessions, 0))",
    "recent_digital_volume": "ln(1 + coalesce(recent_sessions, 0))",
}


def _aggregate_usage_until(
    events: DataFrame, timestamp_column: str, cutoff: date, name: str
) -> DataFrame:
    """Compute each customer's event frequency and recency as of the cutoff."""
    event_ages = project(
        events, "customer_id", age=days_since(day_of(timestamp_column), cutoff)
    ).filter("age >= 0")
    measures = {
        name: "count(*)",
        f"recent_{name}": "count_if(age < 90)",
        f"{name}_quiet_days": "min(age)",
    }
    return aggregate_by(event_ages, ["customer_id"], **measures)


def churn_examples(
    customers: DataFrame,
    transactions: DataFrame,
    purchases: DataFrame,
    sessions: DataFrame,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Build point-in-time features and churn labels for customers who transacted in the year up to the cutoff.

    The cutoff is 120 days before the reporting date, so that the outcome is known. Only the label
    uses data from after the cutoff.
    """
    cutoff = reporting_date - timedelta(days=HORIZON_DAYS)
    history = aggregate_by(
        with_columns(
            transactions.filter("is_valid"),
            age=days_since(day_of("occurred_at"), cutoff),
        ),
        ["customer_id"],
        churned="min(age) >= 0",
        quiet_days="min(IF(age >= 0, age, NULL))",
        tenure_days="max(age)",
        lifetime_transactions="count_if(age >= 0)",
        **{
            f"within_{days}": f"count_if(age BETWEEN 0 AND {days - 1})"
            for days in LOOKBACK_DAYS
        },
    )
    return (
        history.filter(f"quiet_days < {ACTIVE_WITHIN_DAYS}")
        .join(project(customers, "customer_id"), "customer_id", "left_semi")
        .join(
            _aggregate_usage_until(
                purchases.filter("is_valid"), "occurred_at", cutoff, "purchases"
            ),
            "customer_id",
            "left",
        )
        .join(
            _aggregate_usage_until(sessions, "started_at", cutoff, "sessions"),
            "customer_id",
            "left",
        )
    )


def score_churn(examples: DataFrame) -> ScoringResult:
    """Train the churn model and predict the churn probability of each example."""
    return train_and_score(examples, "customer_id", "churned", FEATURES)


def forecast_churn(
    model: Model,
    customers: DataFrame,
    transactions: DataFrame,
    purchases: DataFrame,
    sessions: DataFrame,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Predict the probability of no transaction in the next 120 days for customers active at the reporting date.

    Features are built the same way as for training, with the reporting date as the cutoff.
    """
    horizon_end = reporting_date + timedelta(days=HORIZON_DAYS)
    active_customers = churn_examples(
        customers, transactions, purchases, sessions, horizon_end
    )
    return model.score(active_customers, "customer_id", "quiet_days")
