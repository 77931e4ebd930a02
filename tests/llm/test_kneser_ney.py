"""Tests for the sharded Kneser-Ney model against a recursive, in-memory reference implementation."""

from __future__ import annotations

import math
import shutil
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from banklake.errors import MissingInputError
from banklake.llm import kneser_ney, queries
from banklake.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    plan_shuffle_spans,
    load_language_model,
    train_language_model,
)
from banklake.llm.perplexity import score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import collect_by_key

# These sentinel tokens contain a space, so they cannot collide with a real word.
START, END = "start mark", "end mark"


class ReferenceKneserNeyModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        highest_order_counts = Counter(
            ngram for text in texts for ngram in self.grams(text)
        )
        self.words = Counter(ngram[-1] for ngram in highest_order_counts.elements())
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = highest_order_counts
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[length] = (
                0,
                *estimate_discounts(
                    *(count_of_counts[count] for count in (1, 2, 3, 4))
                ),
            )
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            counts = lower_order_counts
        self.masses = cache(self.total_and_discounted)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def total_and_discounted(self, context: tuple) -> tuple[int, float]:
        counts = self.followers[context].values()
        return sum(counts), sum(
            self.discounts[len(context) + 1][min(count, 3)] for count in counts
        )

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        count, (total, discount_mass) = self.followers[ngram[:-1]][
            ngram[-1]
        ], self.masses(ngram[:-1])
        return (
            (
                count
                - self.discounts[len(ngram)][min(count, 3)]
                + discount_mass * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    def scores(self, texts: dict) -> dict:
        smoothed_total = self.words.total() + len(self.words) + 1

        def score(ngrams: list[tuple]) -> tuple:
            word_counts = [self.words[ngram[-1]] for ngram in ngrams]
            base_score = sum(
                math.log10((count + 1) / smoothed_total) for count in word_counts
            )
            return (
                len(ngrams),
                sum(map(bool, word_counts)),
                base_score,
                sum(math.log10(self.probability(ngram)) for ngram in ngrams),
            )

        return {
            doc_id: pytest.approx(score(self.grams(text)), rel=1e-9)
            for doc_id, text in texts.items()
        }


def collect_scores_by_id(scored_df) -> dict:
    return collect_by_key(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )


def test_discounts_match_hand_computed_values():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(5, 0, 1, 1)
        == estimate_discounts(10, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_and_reference_probabilities_sum_to_one(
    spark, tmp_path, order
):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 25, seed) for seed in range(60)),
        "the " * 900,
    ]
    docs = documents(spark, [(None, text) for text in train_texts])
    model = train_language_model(
        docs, f"{tmp_path}/a model", order=order, shard_text_bytes=20_000
    )
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS[:-1],
                generate_text(3, 70),
                generate_text(99, 200),
                "never seen before",
            ]
        )
    ) | {None: "the the"}
    reference = ReferenceKneserNeyModel(train_texts, order)
    assert model.shards > 3
    assert collect_scores_by_id(
        score_texts(documents(spark, list(texts.items())), model)
    ) == reference.scores(texts)
    for ngram in reference.grams(generate_text(3, 5)):
        assert sum(
            reference.probability((*ngram[:-1], word))
            for word in [*reference.words, "?"]
        ) == pytest.approx(1)


def test_shuffle_plan_minimizes_rounds_and_balances_fan_out():
    assert [
        plan_shuffle_spans(num_shards, 4096)
        for num_shards in (1, 4096, 4097, 9_000_000)
    ] == [[1], [1], [65, 1], [3000, 1]]
    assert plan_shuffle_spans(20, 3) == [9, 3, 1]


def test_oversized_model_trained_with_multi_round_shuffle_matches_reference(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "MAX_TASKS", 5)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 25, seed) for seed in range(60)),
        "the " * 900,
    ]
    docs = documents(spark, [(None, text) for text in train_texts])
    model = train_language_model(
        docs, f"{tmp_path}/model", shard_text_bytes=9_000, fan_out=3
    )
    assert len(plan_shuffle_spans(model.shards, 3)) == 3

    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(3, 70),
                generate_text(99, 200),
                "never seen before",
            ]
        )
    ) | {None: "the the"}
    docs = documents(spark, [*texts.items(), (3, texts[3])])
    scored_df = score_texts(
        docs, model, whole_model_bytes=model.stored_bytes - 1, bundle_bytes=500
    )
    assert "CoGroups" in scored_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_scores_by_id(scored_df.distinct()) == ReferenceKneserNeyModel(
        train_texts, 3
    ).scores(texts)
    assert scored_df.count() == len(texts) + 1


def test_load_accepts_copied_model_and_rejects_incomplete_model(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 50) for doc_id in range(5)}
    docs = documents(spark, list(texts.items()))
    train_language_model(docs, f"{tmp_path}/model", order=2)
    shutil.copytree(tmp_path / "model", tmp_path / "copy")
    loaded_model = load_language_model(spark, f"{tmp_path}/copy")
    assert loaded_model.folder.endswith("/copy")
    assert collect_scores_by_id(
        score_texts(docs, loaded_model)
    ) == ReferenceKneserNeyModel(list(texts.values()), 2).scores(texts)

    shutil.copytree(
        tmp_path / "model",
        tmp_path / "unfinished",
        ignore=shutil.ignore_patterns("*.json*"),
    )
    with pytest.raises(MissingInputError, match="no finished"):
        load_language_model(spark, f"{tmp_path}/unfinished")


def test_empty_model_scores_zero_and_existing_model_is_not_overwritten(spark, tmp_path):
    model = train_language_model(documents(spark, []), f"{tmp_path}/model")
    for limit in (model.stored_bytes, model.stored_bytes - 1):
        scored_df = score_texts(
            documents(spark, [(1, "two words")]), model, whole_model_bytes=limit
        )
        assert collect_scores_by_id(scored_df) == {1: (3, 0, 0.0, 0.0)}
        assert (
            score_texts(documents(spark, []), model, whole_model_bytes=limit).collect()
            == []
        )
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, []), f"{tmp_path}/model")


def test_query_excludes_holdout_split_from_training(spark, tiny_dir):
    texts = dict(read_table_rows(tiny_dir, "documents", "doc_id", "text"))
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    reference = ReferenceKneserNeyModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 2
    )
    scored_df = queries.language_model_scores(spark, tiny_dir)
    train_tokens = reference.words.total()
    assert collect_scores_by_id(scored_df) == reference.scores(texts)
    assert collect_by_key(scored_df, "doc_id", "held_out", "train_tokens") == {
        doc_id: (held_out[doc_id], train_tokens) for doc_id in texts
    }
