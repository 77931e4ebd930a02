"""Train a logistic regression on labelled examples, score all of them and evaluate on a holdout set."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from banklake.functions.rules import when_or_null
from banklake.operators.columns import project, aggregate_by
from banklake.operators.skew import lookup_join
from banklake.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Split by customer, so that no customer appears in both the training and holdout sets.
IS_HOLDOUT = "customer_id % 5 = 0"

# Clip standardised features to this many standard deviations, so that one outlier cannot dominate the fit.
FEATURE_CLIP_LIMIT = 5
# L2 (ridge) regularisation strength, as a pseudo-count of examples supporting a zero weight.
PRIOR_EXAMPLES = 5.0
# Pseudo-count for smoothing each category level's positive rate towards the overall rate.
LEVEL_PRIOR_EXAMPLES = 20


@dataclass(frozen=True)
class HoldoutMetrics:
    """Evaluation metrics on the holdout set; ``auc`` is None unless both classes are present."""

    rows: int
    positive_share: float | None
    mean_probability: float | None
    auc: float | None


@dataclass(frozen=True)
class Model:
    """A fitted model as SQL: named feature expressions and a probability expression over them.

    ``levels`` maps each categorical column to a materialised lookup table of its values and their ``<category>_odds``.
    """

    features: Mapping[str, str]
    levels: Mapping[str, DataFrame]
    probability: str

    def score(self, df: DataFrame, key: str, *passthrough: str) -> DataFrame:
        """Return the key, passthrough columns and ``probability`` for rows with the training schema (label optional)."""
        encoded = _apply_target_encoding(
            project(df, key, *passthrough, *self.levels, **self.features),
            key,
            self.levels,
        )
        return project(encoded, key, *passthrough, probability=self.probability)


@dataclass(frozen=True)
class ScoringResult:
    """The scored examples (key, label, ``is_holdout`` and ``probability``), the model and its holdout metrics."""

    rows: DataFrame
    model: Model
    quality: HoldoutMetrics


def _finite_or_null(value: str) -> str:
    return when_or_null(
        f"abs({value}) < double('infinity')", f"CAST({value} AS DOUBLE)"
    )


def _fit_target_encoding(
    training: DataFrame, label: str, category: str, base_rate: float
) -> DataFrame:
    """Compute the smoothed log odds of each value of a categorical column, regardless of cardinality."""
    positives = f"count_if({label}) + {LEVEL_PRIOR_EXAMPLES * base_rate!r}D"
    negatives = f"count_if(NOT {label}) + {LEVEL_PRIOR_EXAMPLES * (1 - base_rate)!r}D"
    log_odds = aggregate_by(
        training,
        [category],
        **{f"{category}_odds": f"ln(({positives}) / ({negatives}))"},
    )
    return materialize(log_odds, "levels")


def _apply_target_encoding(
    df: DataFrame, key: str, levels: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each category's log odds. Null and unseen values get null, which is later imputed with the mean."""
    encoded = df
    for category, log_odds in levels.items():
        encoded = lookup_join(
            encoded, log_odds, [category], spread_by=key, sample_from=df
        )
    return encoded


def _fit_encoders(training: DataFrame, input_columns: Sequence[str]) -> list[str]:
    """Fit a standardisation expression for each non-constant input on the training set; nulls encode as 0."""
    moments = aggregate_by(
        training,
        [],
        **{
            name: f"struct(avg({name}) AS mean, stddev_pop({name}) AS spread)"
            for name in input_columns
        },
    ).first()
    return [
        f"greatest(-{FEATURE_CLIP_LIMIT}, least({FEATURE_CLIP_LIMIT}, coalesce(({name} - {mean!r}D) / {stddev!r}D, 0)))"
        for name, (mean, stddev) in moments.asDict().items()
        if stddev and stddev > 1e-9
    ]


def _fit_log_odds_expr(
    training: DataFrame,
    label: str,
    input_columns: Sequence[str],
    num_rows: int,
    num_positives: int,
) -> str:
    """Fit the model and return its log odds as a SQL expression, so that scoring is compiled into the scan."""
    encoders = (
        _fit_encoders(training, input_columns) if 0 < num_positives < num_rows else []
    )
    if not encoders:
        return f"{math.log((num_positives + 1) / (num_rows - num_positives + 1))!r}D"
    vectors = training.select(
        array_to_vector(expr(f"array({', '.join(encoders)})")).alias("features"),
        expr(f"CAST({label} AS DOUBLE) AS label"),
    )
    model = LogisticRegression(
        regParam=PRIOR_EXAMPLES / num_rows, standardization=False, maxIter=60, tol=1e-5
    ).fit(vectors)
    terms = (
        f"{float(weight)!r}D * {encoder}"
        for weight, encoder in zip(model.coefficients, encoders)
    )
    return " + ".join([f"{model.intercept!r}D", *terms])


def evaluate_holdout(scores: DataFrame, label: str) -> HoldoutMetrics:
    """Compute the calibration and ROC AUC of ``probability`` on the holdout set."""
    holdout = project(
        scores.filter("is_holdout"), "probability", label=f"CAST({label} AS DOUBLE)"
    )
    num_rows, positive_share, mean_probability = aggregate_by(
        holdout,
        [],
        rows="count(*)",
        positive_share="avg(label)",
        mean_probability="avg(probability)",
    ).first()
    has_both_classes = num_rows > 0 and 0 < positive_share < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(holdout)
        if has_both_classes
        else None
    )
    return HoldoutMetrics(num_rows, positive_share, mean_probability, auc)


def train_and_score(
    examples: DataFrame,
    key: str,
    label: str,
    numeric_features: Mapping[str, str],
    categories: Sequence[str] = (),
) -> ScoringResult:
    """Fit a model on the training split and score all examples, including the holdout.

    ``numeric_features`` maps names to SQL expressions, and ``categories`` lists categorical string columns.
    If the training set has only one class, every example gets the smoothed positive rate.
    """
    features = {
        name: _finite_or_null(expression)
        for name, expression in numeric_features.items()
    }
    dataset = materialize(
        project(examples, key, label, *categories, is_holdout=IS_HOLDOUT, **features),
        "examples",
    )
    training = dataset.filter("NOT is_holdout")
    num_rows, num_positives = aggregate_by(
        training, [], rows="count(*)", positives=f"count_if({label})"
    ).first()
    levels = {
        name: _fit_target_encoding(
            training, label, name, (num_positives + 1) / (num_rows + 2)
        )
        for name in categories
    }
    encoded = _apply_target_encoding(dataset, key, levels)
    input_columns = [*numeric_features, *(f"{name}_odds" for name in categories)]
    log_odds = _fit_log_odds_expr(
        encoded.filter("NOT is_holdout"), label, input_columns, num_rows, num_positives
    )
    model = Model(features, levels, f"1 / (1 + exp(-({log_odds})))")
    scores = project(encoded, key, label, "is_holdout", probability=model.probability)
    metrics = evaluate_holdout(scores, label)
    logger.info("model for %s: %s", label, metrics)
    return ScoringResult(scores, model, metrics)
