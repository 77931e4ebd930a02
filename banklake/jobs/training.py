"""Training job: produce model scores, behavioural segments and evaluation metrics from the lakehouse layers."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame

from banklake.jobs.base import with_processing_timestamp
from banklake.models.anomalies import anomaly_scores
from banklake.models.segments import MEASURES
from banklake.operators.columns import literal_rows
from banklake.plans import models, tables
from banklake.plans.bank import Bank
from banklake.sources.lakehouse import Lakehouse

CLASSIFIERS = {
    tables.CHURN_SCORES: models.learn_churn,
    tables.DEFAULT_SCORES: models.learn_defaults,
    tables.PROPENSITY_SCORES: models.learn_propensity,
}

QUALITY_COLUMNS = {
    "model": "STRING",
    "holdout_rows": "BIGINT",
    **dict.fromkeys(("positive_share", "mean_probability", "auc"), "DOUBLE"),
    "formula": "STRING",
}
PROFILE_COLUMNS = {
    "segment_no": "INT",
    "customers": "BIGINT",
    **dict.fromkeys(MEASURES, "DOUBLE"),
}


def train_models(lake: Lakehouse) -> DataFrame:
    """Train all models on the lakehouse, overwrite their output tables and return the model quality table.

    Nothing is overwritten until all models are fitted, and the quality table is written last.
    """
    lake.require([tables.PROFILE, tables.FINAL_VIEW])
    bank = Bank(lake.spark, lake.root)
    results = {table: train(bank) for table, train in CLASSIFIERS.items()}
    segmentation = models.fit_segments(bank)
    outputs = {
        tables.ANOMALY_SCORES: anomaly_scores(bank.transactions, bank.purchases),
        **{table: result.rows for table, result in results.items()},
        tables.CHURN_FORECAST: models.predict_churn(
            bank, results[tables.CHURN_SCORES].model
        ),
        tables.SEGMENT_MEMBERS: segmentation.members,
        tables.SEGMENT_PROFILES: literal_rows(
            lake.spark, PROFILE_COLUMNS, segmentation.segments
        ).coalesce(1),
    }
    lake.write_all(outputs)
    lake.analyze(outputs)

    metrics = [
        (table.name, *astuple(result.quality), result.model.probability)
        for table, result in results.items()
    ]
    return lake.write(
        tables.MODEL_QUALITY,
        with_processing_timestamp(
            literal_rows(lake.spark, QUALITY_COLUMNS, metrics)
        ).coalesce(1),
    )
