"""Training and scoring entry points that connect each model to its input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.models.churn import churn_examples, forecast_churn, score_churn
from banklake.models.classifier import Model, ScoringResult
from banklake.models.defaults import default_examples, score_defaults
from banklake.models.propensity import offer_examples, score_offers
from banklake.models.segments import Segmentation, segment_customers
from banklake.plans.bank import Bank


def _get_churn_inputs(bank: Bank) -> tuple[DataFrame, ...]:
    return bank.customers, bank.transactions, bank.purchases, bank.sessions


def learn_churn(bank: Bank) -> ScoringResult:
    """Train a churn model on transactions, card purchases and sessions to predict who stops transacting."""
    return score_churn(churn_examples(*_get_churn_inputs(bank), bank.reporting_date))


def predict_churn(bank: Bank, model: Model) -> DataFrame:
    """Score customers with a churn model as of the reporting date."""
    return forecast_churn(model, *_get_churn_inputs(bank), bank.reporting_date)


def learn_defaults(bank: Bank) -> ScoringResult:
    """Train a loan default model on contract terms, application and borrower features."""
    examples = default_examples(
        bank.contracts,
        bank.instalments,
        bank.proposals,
        bank.customers,
        bank.reporting_date,
    )
    return score_defaults(examples)


def learn_propensity(bank: Bank) -> ScoringResult:
    """Train an offer conversion model on each customer's prior scores and transactions."""
    return score_offers(
        offer_examples(bank.offers, bank.customers, bank.feeds, bank.transactions)
    )


def fit_segments(bank: Bank) -> Segmentation:
    """Segment customers by transactions, card spend, debt and digital usage."""
    return segment_customers(bank.usage_view)
