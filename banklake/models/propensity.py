"""Propensity model: predict which offers convert from information available before they were sent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.functions.dates import day_of
from banklake.models.classifier import ScoringResult, train_and_score
from banklake.operators.columns import project, union_by_name, aggregate_by
from banklake.operators.skew import lookup_join

RECENT_DAYS = 90

FEATURES = {
    "score": "score_then",
    "has_no_score": "CAST(score_then IS NULL AS INT)",
    "volume": "ln(1 + coalesce(earlier_transactions, 0))",
    "recent_volume": "ln(1 + coalesce(recent_transactions, 0))",
    "silence": "ln(coalesce(quiet_days, 2000))",
    "size": "ln(1 + amount)",
    "season": "dayofyear(offered_on)",
    "customer_age": "age",
    "registered_income": "ln(income)",
}
CATEGORIES = ("campaign_code",)


def _point_in_time_features(
    offers: DataFrame, feeds: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute credit score and transaction features per customer and offer date, as of the previous day.

    The three sources are unioned and aggregated to one row per customer and day, which bounds the
    window partition size even for the highest-volume customer.
    """
    scores = feeds.filter("feed = 'SCORE' AND credit_score IS NOT NULL")
    events = union_by_name(
        [
            project(offers, "customer_id", day="offered_on", offers="1"),
            project(
                scores,
                "customer_id",
                day="as_of",
                score_record="record_id",
                score="credit_score",
            ),
            project(
                transactions.filter("is_valid"),
                "customer_id",
                day=day_of("occurred_at"),
                transactions="1",
            ),
        ]
    )
    timeline = aggregate_by(
        events.filter("customer_id IS NOT NULL AND day IS NOT NULL"),
        ["customer_id", "day"],
        offers="count(offers)",
        transactions="count(transactions)",
        score="max_by(score, score_record)",
    )

    def build_window(lookback: str) -> str:
        frame = f"RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
        return f"OVER (PARTITION BY customer_id ORDER BY unix_date(day) {frame})"

    unbounded_window = build_window("UNBOUNDED")
    features = project(
        timeline,
        "customer_id",
        "day AS offered_on",
        "offers",
        score_then=f"last(score) IGNORE NULLS {unbounded_window}",
        earlier_transactions=f"sum(transactions) {unbounded_window}",
        recent_transactions=f"sum(transactions) {build_window(str(RECENT_DAYS))}",
        quiet_days=f"datediff(day, max(IF(transactions > 0, day, NULL)) {unbounded_window})",
    )
    return features.filter("offers > 0").drop("offers")


def offer_examples(
    offers: DataFrame, customers: DataFrame, feeds: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return sent offers with their pre-offer customer features and conversion label."""
    sent_offers = project(
        offers.filter("is_sent"),
        "offer_id",
        "campaign_code",
        "customer_id",
        "offered_on",
        "amount",
        converted="is_converted",
    )
    examples = sent_offers
    for join_keys, lookup in (
        (
            ["customer_id", "offered_on"],
            _point_in_time_features(sent_offers, feeds, transactions),
        ),
        (["customer_id"], project(customers, "customer_id", "age", "income")),
    ):
        examples = lookup_join(
            examples, lookup, join_keys, spread_by="offer_id", sample_from=sent_offers
        )
    return examples


def score_offers(examples: DataFrame) -> ScoringResult:
    """Train the propensity model and predict the conversion probability of each example."""
    return train_and_score(examples, "offer_id", "converted", FEATURES, CATEGORIES)
