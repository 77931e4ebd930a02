"""ML queries that each train a model and score with it in one call. Evaluation metrics are logged at INFO."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.models.anomalies import anomaly_scores
from banklake.plans.bank import Bank
from banklake.plans.models import (
    learn_churn,
    learn_defaults,
    learn_propensity,
    fit_segments,
    predict_churn,
)


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn probability and label (no transactions since) for each customer active 120 days ago."""
    return learn_churn(Bank(spark, data_dir)).rows


def churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active customer's probability of not transacting in the 120 days after the reporting date."""
    bank = Bank(spark, data_dir)
    return predict_churn(bank, learn_churn(bank).model)


def default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each seasoned loan's probability of becoming non-performing, using features known at signing."""
    return learn_defaults(Bank(spark, data_dir)).rows


def offer_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sent offer's conversion probability, using features known before it was sent."""
    return learn_propensity(Bank(spark, data_dir)).rows


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of six behavioural segments, with the distance to its centroid."""
    return fit_segments(Bank(spark, data_dir)).members


def fraud_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each valid transaction and card purchase, relative to the customer's baseline."""
    bank = Bank(spark, data_dir)
    return anomaly_scores(bank.transactions, bank.purchases)
