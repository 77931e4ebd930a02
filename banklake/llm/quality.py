"""Score and filter documents with an additive quality model trained on labelled data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from banklake.llm.additive_model import AdditiveModel, fit_additive_model
from banklake.llm.columns import select_id_and_text, text_or_empty
from banklake.llm.tasks import (
    SMALL_BATCH_BYTES,
    BatchColumns,
    bound_arrow_batches,
    map_texts,
    release_memory,
    ship_library,
    text_slices,
)
from banklake.llm.text_features import FEATURE_NAMES, text_features
from banklake.operators.columns import aggregate_by

MAX_TRAINING_ROWS = 50_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    training_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Fit a binary text classifier on a hash-based sample of at most ``training_rows`` labelled documents.

    The same limit applies to the rows broadcast and collected. Labels that are null, are not 0 or 1, or
    have no matching document are ignored. Each document is used once, with the mean of its labels. If
    there are no labels, the model scores every text as 0.5.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    typed_labels = labels.select(
        col(id_column).cast("long"), col(label_column).cast("double")
    ).toDF("doc_id", "label")
    valid_labels = aggregate_by(
        typed_labels.filter("label IN (0, 1)"), ["doc_id"], label="avg(label)"
    )
    matched_labels = valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    # Pre-filter so that the task applying the limit gets about twice the sample size, regardless of label count.
    sample_hash = pmod(xxhash64("doc_id"), lit(2**52))
    fraction = (2 * training_rows + 100) / max(matched_labels.count(), 1)
    sampled_labels = (
        matched_labels.filter(sample_hash < fraction * 2**52)
        .orderBy(sample_hash, "doc_id")
        .limit(training_rows)
    )

    def extract_features(batch: pa.RecordBatch) -> BatchColumns:
        return batch["doc_id"], batch["label"], *text_features(batch["text"]).T

    schema = "doc_id long, label double, " + ", ".join(
        f"{name} float" for name in FEATURE_NAMES
    )
    features = map_texts(
        texts.join(broadcast(sampled_labels), "doc_id"),
        extract_features,
        schema,
        SMALL_BATCH_BYTES,
    )
    examples = features.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    feature_matrix = np.column_stack(
        [examples[name].to_numpy() for name in FEATURE_NAMES]
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy())


def _quality_score_column(
    docs: DataFrame, model: AdditiveModel, text_column: str
) -> Column:
    ship_library(docs.sparkSession)
    bound_arrow_batches(docs.sparkSession, SMALL_BATCH_BYTES)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for rows in text_slices(texts, SMALL_BATCH_BYTES):
            scores[rows] = model.probabilities(text_features(texts[rows]))
        release_memory()
        return pa.array(scores)

    return quality_score(text_or_empty(text_column))


def score_quality(
    docs: DataFrame, model: AdditiveModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with each row's predicted probability of label 1.

    The score depends only on the full text, and null text is treated as empty. There is no shuffle, so
    duplicate rows and rows with a null id are scored normally. Empty input returns no rows.
    """
    return docs.withColumn("score", _quality_score_column(docs, model, text_column))


def drop_low_quality(
    docs: DataFrame,
    model: AdditiveModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return docs.filter(_quality_score_column(docs, model, text_column) >= threshold)
