"""Score texts with a sharded Kneser-Ney model that workers memory-map for n-gram lookups.

A model grows with its training data, so the lookup strategy depends on its size. A model that fits on one
machine is fully mapped by every worker: there is no shuffle, and workers on the same machine share one copy
in the page cache. A larger model stays partitioned across the cluster. Each batch of texts (a ``bundle``)
then sends its distinct n-grams to the tasks that map their shards, and is scored with the model subset they
return. Both strategies use the same counts and the same arithmetic.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from banklake.llm.columns import select_id_and_text
from banklake.llm.kneser_ney import (
    COUNT_COLUMNS,
    KneserNeyModel,
    adjusted_counts,
    padded_tokens,
)
from banklake.llm.ragged import run_starts
from banklake.llm.tasks import BatchColumns, batch_builder, map_batches, map_texts
from banklake.llm.words import sequence_hashes
from banklake.operators.columns import project
from banklake.sources.scratch import materialize

# Maximum size of a model that is fully memory-mapped on every machine.
MAX_UNPARTITIONED_MODEL_BYTES = 4 * 2**30
SCORING_BATCH_BYTES = 4 * 2**20

SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
# Maps (order, n-gram hashes) to counts, with one row per count type and zeros for unknown n-grams.
CountLookup = Callable[[int, np.ndarray], np.ndarray]


def _ngram_hashes(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each token."""
    return sequence_hashes(np.roll(tokens, shift) for shift in reversed(range(order)))


def _lookup_counts(
    wanted: np.ndarray, sorted_hashes: np.ndarray, *counts: np.ndarray
) -> np.ndarray:
    """Look up the counts of the ``wanted`` hashes by binary search in ``sorted_hashes``."""
    if len(sorted_hashes) == 0:
        return np.zeros((len(counts), len(wanted)))
    indices = np.minimum(np.searchsorted(sorted_hashes, wanted), len(sorted_hashes) - 1)
    is_known = sorted_hashes[indices] == wanted
    return np.array([column[indices] * is_known for column in counts], float)


def _lookup_shard_counts(
    model: KneserNeyModel, order: int, wanted: np.ndarray
) -> np.ndarray:
    counts = np.zeros((len(model.count_names(order)), len(wanted)))
    for shard, rows in model.shard_bounds(wanted):
        counts[:, rows] = _lookup_counts(
            wanted[rows], *model.mapped_shard(order, shard)
        )
    return counts


def _lookup_subset_counts(
    model: KneserNeyModel, excerpt: pa.Table, order: int, wanted: np.ndarray
) -> np.ndarray:
    rows = excerpt.filter(pc.equal(excerpt["level"], order)).select(
        ["hash", *model.count_names(order)]
    )
    return _lookup_counts(
        wanted.view(np.int64),
        *(column.to_numpy() for column in rows.sort_by("hash").columns),
    )


def _interpolation_weights(
    context: np.ndarray, discounts: tuple[float, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's normalisation factor for discounted counts and its lower-order backoff weight."""
    total = np.maximum(context[0], 1)
    return 1 / total, np.where(
        context[0] > 0, np.dot(discounts, context[1:]) / total, 1.0
    )


def _score_batch(
    model: KneserNeyModel, counts_of: CountLookup, batch: pa.RecordBatch
) -> BatchColumns:
    tokens, target_positions, offsets = padded_tokens(batch["text"], model.order)
    # Unigrams back off to a uniform distribution over the vocabulary plus one unknown word.
    probability = 1 / (model.vocabulary + 1)
    norm_factor, backoff = _interpolation_weights(
        np.array(model.root, float), model.discounts[0]
    )
    for order, discounts in enumerate(model.discounts, 1):
        unique_hashes, ngram_indices = np.unique(
            _ngram_hashes(tokens, order), return_inverse=True
        )
        counts = counts_of(order, unique_hashes)
        adjusted = adjusted_counts(counts)
        discounted = (
            adjusted - np.array([0, *discounts])[np.minimum(adjusted, 3).astype(int)]
        )
        probability = (
            discounted[ngram_indices[target_positions]] * norm_factor
            + backoff * probability
        )
        if order == 1:
            unigram_counts = counts[0][ngram_indices[target_positions]]
        if order < model.order:
            context = ngram_indices[target_positions - 1]
            norm_factor, backoff = (
                weight[context]
                for weight in _interpolation_weights(counts[2:], model.discounts[order])
            )

    base_log_probs = np.log10(
        (unigram_counts + 1) / (model.tokens + model.vocabulary + 1)
    )
    sums = (
        np.add.reduceat(values, offsets[:-1])
        for values in ((unigram_counts > 0) * 1, base_log_probs, np.log10(probability))
    )
    return batch["doc_id"], np.diff(offsets), *sums


def _assign_batch_id(batch: pa.RecordBatch) -> BatchColumns:
    """Assign one random batch id to all rows. Collisions are harmless: those batches are scored together."""
    return np.full(batch.num_rows, secrets.randbits(63)), *batch.columns


def _build_ngram_requests(
    model: KneserNeyModel, batch: pa.RecordBatch
) -> Iterator[BatchColumns]:
    """Yield n-gram lookup requests, deduplicated per batch id to limit skew from frequent n-grams."""
    batch_ids = batch["bundle"].to_numpy()
    for start, end in pairwise([*run_starts(batch_ids).tolist(), len(batch_ids)]):
        tokens, _, _ = padded_tokens(batch["text"][start:end], model.order)
        for order in range(1, model.order + 1):
            hashes = np.sort(_ngram_hashes(tokens, order))
            unique_hashes = hashes[run_starts(hashes)]
            request_keys = np.full(len(unique_hashes), batch_ids[start]), np.full(
                len(unique_hashes), order
            )
            yield *request_keys, unique_hashes.view(np.int64), model.shards_of(
                unique_hashes
            )


def _fetch_ngram_counts(
    model: KneserNeyModel, questions: pa.RecordBatch
) -> Iterator[BatchColumns]:
    """Yield the counts of the requested n-grams, omitting those that are not in the model."""
    for order in range(1, model.order + 1):
        requests = questions.filter(pc.equal(questions["level"], order))
        counts = _lookup_shard_counts(
            model, order, requests["hash"].to_numpy().view(np.uint64)
        ).astype(np.int64)
        is_known = counts.any(axis=0)
        yield *requests.filter(is_known).columns, *np.pad(
            counts[:, is_known], ((0, len(COUNT_COLUMNS) - len(counts)), (0, 0))
        )


def _score_with_model_subsets(
    texts: DataFrame, model: KneserNeyModel, bundle_bytes: int
) -> DataFrame:
    build_batch = batch_builder(SCORES_SCHEMA)

    def score_group(text_batch: pa.Table, excerpt: pa.Table) -> pa.Table:
        counts_of = partial(_lookup_subset_counts, model, excerpt)
        return pa.table(
            build_batch(
                _score_batch(
                    model, counts_of, pa.concat_batches(text_batch.to_batches())
                )
            )
        )

    # Materialize to keep the random batch ids stable, so that a retried task requests the same n-grams.
    batched_texts = materialize(
        map_texts(
            texts,
            _assign_batch_id,
            "bundle long, doc_id long, text string",
            bundle_bytes,
        ),
        "bundles",
    )
    ngram_schema = "bundle long, level int, hash long"
    requests = map_batches(
        batched_texts.drop("doc_id"),
        partial(_build_ngram_requests, model),
        f"{ngram_schema}, shard int",
    )
    requests_by_shard = (
        requests.repartitionById(model.tasks, "shard")
        .sortWithinPartitions("shard")
        .drop("shard")
    )
    ngram_counts = map_batches(
        requests_by_shard,
        partial(_fetch_ngram_counts, model),
        ", ".join([ngram_schema, *(f"{name} long" for name in COUNT_COLUMNS)]),
    )
    return (
        batched_texts.groupBy("bundle")
        .cogroup(ngram_counts.groupBy("bundle"))
        .applyInArrow(score_group, SCORES_SCHEMA)
    )


def score_texts(
    docs: DataFrame,
    model: KneserNeyModel,
    *,
    whole_model_bytes: int = MAX_UNPARTITIONED_MODEL_BYTES,
    bundle_bytes: int = SCORING_BATCH_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is a unigram baseline
    with add-one smoothing. A null or empty text has only the end-of-text token. Rows with a null or
    duplicate id are scored normally. A model trained on no texts scores every text as 0. Other
    columns are not read, and empty input returns no rows.

    A model larger than ``whole_model_bytes`` is never fully loaded on one machine. This requires
    shuffling the texts and their n-grams, but does not affect the scores.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    if model.stored_bytes <= whole_model_bytes:
        scored = map_texts(
            texts,
            partial(_score_batch, model, partial(_lookup_shard_counts, model)),
            SCORES_SCHEMA,
            bundle_bytes,
        )
    else:
        scored = _score_with_model_subsets(texts, model, bundle_bytes)
    return project(scored, "*", perplexity="power(10, -score / n_tokens)")
