"""Tests for the additive quality model, evaluated on held-out rows."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from banklake.llm import queries
from banklake.llm.additive_model import fit_additive_model
from banklake.llm.quality import drop_low_quality, fit_quality_model, score_quality
from banklake.llm.text_features import FEATURE_NAMES, text_features
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import collect_by_key, make_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_features_match_hand_computed_values():
    empty_features, features = text_features(
        pa.array(["", "Go go, 42!\nGo go, 42!\n\nfinally."])
    )
    assert not empty_features.any()
    expected = {
        "words": 7,
        "lines": 3,
        "mean_word_bytes": 24 / 7,
        "longest_word_bytes": 8,
        "short_word_share": 6 / 7,
        "distinct_line_share": 2 / 3,
        "distinct_word_share": 4 / 7,
        "distinct_pair_share": 4 / 6,
        "upper_case_share": 2 / 31,
        "digit_share": 4 / 31,
        "symbol_share": 2 / 31,
    }
    assert {
        name: features[FEATURE_NAMES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_pairwise_interaction_learns_xor():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)) * 1.0

    def compute_accuracy(pairs: int) -> float:
        model = fit_additive_model(features[:3000], labels[:3000], pairs=pairs)
        return np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])

    assert compute_accuracy(pairs=0) < 0.6 and compute_accuracy(pairs=1) > 0.95


def test_drops_unseen_spam_and_keeps_unseen_prose_despite_invalid_labels(spark):
    # Synthetic spam: uppercase prose with exclamation marks after every word.
    texts = [
        (
            generate_text(seed, 80)
            if seed % 3
            else generate_text(seed, 80).upper().replace(" ", "!! ")
        )
        for seed in range(150)
    ]
    docs = documents(spark, [*enumerate(texts), (1, texts[1])])
    labels = [
        *((seed, int(seed % 3 > 0)) for seed in range(100)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
    ]
    model = fit_quality_model(
        docs, make_df(spark, LABELS_SCHEMA, labels), training_rows=80
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        1,
        *(seed for seed in range(150) if seed % 3),
    ]

    scores = collect_by_key(
        score_quality(
            documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x")]), model
        ),
        "doc_id",
        "score",
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[None] == scores[3]


def test_learns_from_small_training_set_with_label_noise():
    features = np.random.default_rng(1).normal(size=(2060, 3))
    true_labels = (features[:, 0] > -0.8) * 1.0
    model = fit_additive_model(
        features[:60], np.concatenate([1 - true_labels[:3], true_labels[3:60]])
    )
    assert (
        np.mean((model.probabilities(features[60:]) >= 0.5) == true_labels[60:]) > 0.9
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, []))
    assert collect_by_key(score_quality(docs, model), "doc_id", "score") == {
        1: 0.5,
        2: 0.5,
    }


def test_query_is_accurate_on_holdout_split(spark, medium_dir):
    predictions = collect_by_key(
        queries.quality_scores(spark, medium_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, (held_out, _) in predictions.items()
    )
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                predictions[doc_id][1] == label
                for doc_id, label in labels
                if predictions[doc_id][0]
            ]
        )
        > 0.98
    )
