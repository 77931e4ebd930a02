"""Rule-based URL filtering, falling back to the likelihood ratio of two character-level language models.

One variable-order Markov model is trained on the URLs that the rules accept and another on those they
reject. A URL's score is the difference between its two per-symbol log-likelihoods. Platt scaling
(Platt, 1999), fitted on a holdout set of rule-labelled URLs, converts that score to a probability.

Symbols are the URL's bytes after the scheme, ASCII lower-cased, plus an end marker. Each model uses
Witten-Bell interpolation from the longest context down. Rare n-grams are pruned, and their probability
mass backs off to the next shorter context. The model order therefore adapts to the data, every URL
contributes, and the model size is bounded regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from banklake.functions.rules import literal
from banklake.llm.additive_model import sigmoid
from banklake.llm.columns import ascii_lower, text_or_empty
from banklake.llm.ragged import (
    Ragged,
    ragged_from_strings,
    lengths_to_offsets,
    ragged_ranges,
)
from banklake.llm.tasks import BatchColumns, map_texts
from banklake.operators.columns import with_columns, project, aggregate_by
from banklake.sources.scratch import ScratchDirectory

CONTEXT_SYMBOLS = 5
# At most 1 / MIN_SHARE n-grams per order can reach this relative frequency, which bounds the collect and broadcast.
MIN_SHARE = 1e-5
CALIBRATION_FOLDS = 5
RATIO_STEPS_PER_NAT = 256
URL_BATCH_BYTES = 2**19

# An n-gram is packed into an integer with nine bits per symbol. Bytes map to 1-256, so no symbol is zero.
SYMBOL_BITS = 9
END, START = 257, 258


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def _sequences(urls: pa.Array) -> Ragged:
    """Return a packed n-gram for each symbol of each URL: the symbol and the ``CONTEXT_SYMBOLS`` before it."""
    text = ragged_from_strings(urls)
    positions = ragged_ranges(
        lengths_to_offsets(text.lengths + CONTEXT_SYMBOLS + 1)[:-1] + CONTEXT_SYMBOLS,
        text.lengths + 1,
    )
    symbols = np.full(len(positions.values) + len(urls) * CONTEXT_SYMBOLS, START)
    symbols[positions.values] = np.insert(
        text.values.astype(np.int64) + 1, text.offsets[1:], END
    )
    shifted_symbols = (
        symbols[positions.values - lag] << SYMBOL_BITS * lag
        for lag in range(CONTEXT_SYMBOLS + 1)
    )
    return Ragged(sum(shifted_symbols), positions.offsets)


def _suffixes(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the suffixes of the packed n-grams, one array per length, shortest first."""
    return [
        ngrams % 2 ** (SYMBOL_BITS * length) for length in range(1, CONTEXT_SYMBOLS + 2)
    ]


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if len(keys) == 0:
        return np.full(len(query_keys), default)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


class MarkovModel:
    """N-gram model built from rows of ``sequence``, count ``n`` and ``mass`` (context count + distinct successors)."""

    def __init__(self, entries: pa.Table) -> None:
        entries = entries.sort_by("sequence")
        self._sequences = entries["sequence"].to_numpy()
        self._shares = entries["n"].to_numpy() / entries["mass"].to_numpy()
        self._contexts, context_idx = np.unique(
            self._sequences >> SYMBOL_BITS, return_inverse=True
        )
        self._escapes = 1 - np.bincount(context_idx, self._shares)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        probability = np.full(len(ngrams), 1 / END)
        for suffix in _suffixes(ngrams):
            backoff_weight = _look_up(
                self._contexts, self._escapes, suffix >> SYMBOL_BITS, 1.0
            )
            probability = (
                _look_up(self._sequences, self._shares, suffix, 0.0)
                + backoff_weight * probability
            )
        return probability


@dataclass(frozen=True)
class LikelihoodRatio:
    accepted: MarkovModel
    rejected: MarkovModel

    def per_symbol(self, urls: pa.Array) -> np.ndarray:
        """Return each URL's log-likelihood ratio of rejected to accepted, in nats per symbol."""
        ngrams = _sequences(urls)
        distinct, inverse = np.unique(ngrams.values, return_inverse=True)
        log_ratios = np.log(
            self.rejected.probabilities(distinct)
            / self.accepted.probabilities(distinct)
        )
        return (
            np.add.reduceat(log_ratios[inverse], ngrams.offsets[:-1]) / ngrams.lengths
        )


def _count_ngrams(batch: pa.RecordBatch) -> BatchColumns:
    """Count the batch's n-grams of every order, grouped by verdict and holdout flag."""
    ngrams = _sequences(batch["text"])
    url_groups = 2 * batch["is_rejected"].to_numpy(False) + batch[
        "is_left_out"
    ].to_numpy(False)
    ngram_groups = url_groups[ngrams.owners]
    counts_by_order = [
        np.unique(4 * suffix + ngram_groups, return_counts=True)
        for suffix in _suffixes(ngrams.values)
    ]
    keys, counts = map(np.concatenate, zip(*counts_by_order))
    return keys & 2 > 0, keys & 1 > 0, keys // 4, counts


def _fit_likelihood_ratio(counts: DataFrame, min_share: float) -> LikelihoodRatio:
    unigrams = counts.filter(f"sequence < {2**SYMBOL_BITS}")
    symbol_totals = dict(aggregate_by(unigrams, ["is_rejected"], n="sum(n)").collect())
    totals = aggregate_by(counts, ["is_rejected", "sequence"], n="sum(n)")
    # A context has at most 257 successors, so the window partitions are small.
    entries = with_columns(
        totals,
        mass=f"sum(n + 1) OVER (PARTITION BY is_rejected, shiftright(sequence, {SYMBOL_BITS}))",
    )
    min_count = f"{min_share} * IF(is_rejected, {symbol_totals.get(True, 0)}, {symbol_totals.get(False, 0)})"
    frequent = entries.filter(f"n >= {min_count}").toArrow()
    return LikelihoodRatio(
        *(
            MarkovModel(frequent.filter(pc.field("is_rejected") == label))
            for label in (False, True)
        )
    )


def fit_logistic_curve(
    ratios: np.ndarray, rejected: np.ndarray, accepted: np.ndarray
) -> np.ndarray:
    """Fit a slope and intercept to the class counts at each ratio. Platt's smoothed targets keep them finite."""
    targets = rejected * (rejected.sum() + 1) / (rejected.sum() + 2) + accepted / (
        accepted.sum() + 2
    )
    inputs = np.column_stack([ratios, np.ones(len(ratios))])
    counts = rejected + accepted
    # Weak L2 regularisation towards the uncalibrated ratio determines the fit when there are very few examples.
    prior, l2 = np.array([1.0, 0.0]), 0.1

    def loss(coefs: np.ndarray) -> float:
        log_odds = inputs @ coefs
        return (
            counts @ np.logaddexp(0, log_odds)
            - targets @ log_odds
            + l2 / 2 * np.square(coefs - prior).sum()
        )

    coefs = prior
    for _ in range(50):
        predicted = sigmoid(inputs @ coefs)
        gradient = inputs.T @ (counts * predicted - targets) + l2 * (coefs - prior)
        step = np.linalg.solve(
            inputs.T * (counts * predicted * (1 - predicted)) @ inputs + l2 * np.eye(2),
            gradient,
        )
        coefs = min((coefs - step / 4**exponent for exponent in range(8)), key=loss)
    return coefs


def _calibrate(holdout_df: DataFrame, model: LikelihoodRatio) -> np.ndarray:
    """Fit Platt scaling to a histogram of all holdout scores. The score range bounds the number of bins."""
    model_broadcast = holdout_df.sparkSession.sparkContext.broadcast(model)

    def bin_scores(batch: pa.RecordBatch) -> BatchColumns:
        return batch["is_rejected"], np.rint(
            model_broadcast.value.per_symbol(batch["text"]) * RATIO_STEPS_PER_NAT
        )

    bins_df = map_texts(
        holdout_df, bin_scores, "is_rejected boolean, step double", URL_BATCH_BYTES
    )
    histogram = aggregate_by(
        bins_df,
        ["step"],
        rejected="count_if(is_rejected)",
        accepted="count_if(NOT is_rejected)",
    )
    bins, rejected, accepted = (
        column.to_numpy() for column in histogram.toArrow().sort_by("step").columns
    )
    return fit_logistic_curve(bins / RATIO_STEPS_PER_NAT, rejected, accepted)


def _fit_url_classifier(
    labelled_df: DataFrame, min_share: float
) -> tuple[LikelihoodRatio, np.ndarray] | None:
    """Return the model fitted on all labelled URLs and its calibration, or None if either class is missing."""
    # Assign folds by URL hash so that duplicates of a training URL cannot leak into the holdout set.
    holdout_condition = f"pmod(xxhash64(text), {CALIBRATION_FOLDS}) = 0"
    examples = project(
        labelled_df,
        "text",
        is_rejected="verdict = 'block'",
        is_left_out=holdout_condition,
    )
    schema = "is_rejected boolean, is_left_out boolean, sequence long, n long"
    with ScratchDirectory(labelled_df.sparkSession, "url_counts") as scratch:
        partial_counts = map_texts(examples, _count_ngrams, schema, URL_BATCH_BYTES)
        counts = scratch.store(
            aggregate_by(
                partial_counts, ["is_rejected", "is_left_out", "sequence"], n="sum(n)"
            )
        )
        if not counts.selectExpr(
            "bool_or(is_rejected) AND NOT bool_and(is_rejected)"
        ).first()[0]:
            return None
        coefs = _calibrate(
            examples.filter("is_left_out"),
            _fit_likelihood_ratio(counts.filter("NOT is_left_out"), min_share),
        )
        return _fit_likelihood_ratio(counts, min_share), coefs


def _apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def extract(pattern: str) -> str:
        return f"regexp_extract(url, '(?s){pattern}', 1)"

    def build_condition(rule: Rule) -> str:
        return f"endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)})"

    def build_case_expr(values: list[str]) -> str:
        cases = " ".join(
            f"WHEN {build_condition(rule)} THEN {literal(value)}"
            for rule, value in zip(sorted_rules, values)
        )
        return f"CASE {cases} END" if cases else "CAST(NULL AS STRING)"

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    after_scheme = f"IF(contains(url, '://'), {extract('://(.*)')}, url)"
    parsed_df = project(
        urls,
        "id",
        host=extract("://([^/?#]*)"),
        path=extract("://[^/?#]*([^?#]*)"),
        text=after_scheme,
    )
    return with_columns(
        with_columns(parsed_df, host=ascii_lower("host"), text=ascii_lower("text")),
        rule=build_case_expr([rule.host + rule.path for rule in sorted_rules]),
        verdict=build_case_expr([rule.verdict for rule in sorted_rules]),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    block_above: float = 0.5,
    min_share: float = MIN_SHARE,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability`` per row.

    The longest matching rule applies, and block rules win ties. An unmatched URL is blocked if its
    probability exceeds ``block_above``. Hosts are lower-cased, so rules must use lower-case hosts.
    A URL that is null or lacks ``://`` has an empty host and path and is classified by the models. Models
    are only trained if the rules both accept and reject some URLs; otherwise the ratio and probability are
    null and unmatched URLs are allowed. Duplicate rows and null ids are trained on and classified as usual.
    URLs are not truncated, other input columns are ignored, and empty input produces an empty result.
    """
    urls = pages.select(
        col(id_column).cast("long").alias("id"), text_or_empty(url_column).alias("url")
    )
    labelled_df = _apply_rules(urls, rules)
    model_broadcast = pages.sparkSession.sparkContext.broadcast(
        _fit_url_classifier(labelled_df.filter("rule IS NOT NULL"), min_share)
    )

    def score_batch(batch: pa.RecordBatch) -> BatchColumns:
        log_ratios = probabilities = pa.nulls(batch.num_rows)
        if model_broadcast.value is not None:
            model, (slope, intercept) = model_broadcast.value
            log_ratios = model.per_symbol(batch["text"])
            probabilities = sigmoid(slope * log_ratios + intercept)
        return (
            *batch.select(["id", "host", "path", "rule", "verdict"]).columns,
            log_ratios,
            probabilities,
        )

    base_schema = "page_id long, host string, path string, rule string, verdict string"
    scored_df = map_texts(
        labelled_df,
        score_batch,
        f"{base_schema}, log_ratio double, block_probability double",
        URL_BATCH_BYTES,
    )
    return with_columns(
        scored_df,
        verdict=f"coalesce(verdict, IF(block_probability > {block_above}, 'block', 'allow'))",
    )
