"""Tests for URL rule matching, the character n-gram models and their verdicts on unseen hosts.

Rules are checked against hand-written cases and models against a recursive reference. All URLs are synthetic.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pytest

from banklake.llm import queries
from banklake.llm.additive_model import sigmoid
from banklake.llm.url_filter import (
    CONTEXT_SYMBOLS,
    Rule,
    fit_logistic_curve,
    classify_urls,
)
from tests.llm.support import with_clashing_columns
from tests.support import collect_by_key, make_df

RULES = [Rule("allow", "good.test", "/"), Rule("block", "bad.test", "/")]
TOPICS = {
    "good": ["library", "science", "history", "recipes"],
    "bad": ["casino", "jackpot", "xxx", "win-big"],
}


def pages(spark, urls: list):
    return with_clashing_columns(
        make_df(spark, "page_id long, url string", list(enumerate(urls)))
    )


def generate_topic_urls(label: str, domain: str, count: int) -> list[str]:
    rng = random.Random(domain + label)
    topics = (rng.choices(TOPICS[label], k=2) for _ in range(count))
    return [
        f"https://{subdomain}.{domain}/{folder}/{rng.randrange(999)}"
        for subdomain, folder in topics
    ]


def fit_witten_bell(urls: list[str], min_share: float) -> Callable[[str], float]:
    """Fit a reference Witten-Bell model and return a function giving a URL's mean log-likelihood per symbol."""

    def extract_ngrams(url: str) -> list[tuple]:
        symbols = (
            ["start"] * CONTEXT_SYMBOLS
            + list(url.partition("://")[2].encode())
            + ["end"]
        )
        return [
            tuple(symbols[i : i + CONTEXT_SYMBOLS + 1])
            for i in range(len(symbols) - CONTEXT_SYMBOLS)
        ]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in extract_ngrams(url)):
        for start in range(CONTEXT_SYMBOLS + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def probability(ngram: tuple) -> float:
        backoff_prob = probability(ngram[1:]) if len(ngram) > 1 else 1 / 257
        counts = counts_by_context[ngram[:-1]]
        frequent = Counter(
            {
                symbol: n
                for symbol, n in counts.items()
                if n >= min_share * counts_by_context[()].total()
            }
        )
        mass = counts.total() + len(counts)
        return (
            (frequent[ngram[-1]] + (mass - frequent.total()) * backoff_prob) / mass
            if counts
            else backoff_prob
        )

    return lambda url: np.mean(
        [math.log(probability(ngram)) for ngram in extract_ngrams(url)]
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/a?x=/#f": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
        ),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/"),
        "https://example.net/EN/\n": ("example.net", "/EN/\n", "net/"),
        "https://example.net?to=http://org/fr/": ("example.net", "", None),
        "://org/fr/": ("org", "/fr/", "org/fr/"),
        "https://Ä.example.com/de/#": ("Ä.example.com", "/de/", "example.com/de/"),
        "https://example.net:80/en/": ("example.net:80", "/en/", None),
        "https://internet/" + "a" * 600_000: ("internet", "/" + "a" * 600_000, None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    results = sorted(
        classify_urls(pages(spark, list(expected)), queries.URL_RULES).collect()
    )
    assert [(row.host, row.path, row.rule) for row in results] == list(
        expected.values()
    )
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    for row in results:
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.block_probability > 0.5 else "allow"
        )


@pytest.mark.parametrize("min_share", [0, 0.0013])
def test_log_ratios_match_reference_and_generalise_to_unseen_hosts(spark, min_share):
    good = generate_topic_urls("good", "good.test", 80) * 2
    bad = generate_topic_urls("bad", "bad.test", 60)
    urls = [
        *generate_topic_urls("good", "new.example", 20),
        *generate_topic_urls("bad", "new.example", 20),
        *good,
        *bad,
    ]
    results = sorted(
        classify_urls(pages(spark, urls), RULES, min_share=min_share).collect()
    )
    allow_model = fit_witten_bell(good, min_share)
    block_model = fit_witten_bell(bad, min_share)
    assert [row.log_ratio for row in results[:60]] == pytest.approx(
        [block_model(url) - allow_model(url) for url in urls[:60]]
    )
    assert [row.verdict for row in results[:40]] == ["allow"] * 20 + ["block"] * 20


def test_calibration_recovers_logistic_parameters():
    log_ratios = np.linspace(-2, 2, 41)
    blocked_counts = np.rint(1000 * sigmoid(3 * log_ratios - 1))
    assert fit_logistic_curve(
        log_ratios, blocked_counts, 1000 - blocked_counts
    ) == pytest.approx([3, -1], abs=0.02)


def test_allows_unmatched_urls_when_a_training_class_is_missing(spark):
    classified_df = classify_urls(
        pages(spark, ["https://bad.test/", "https://other.test/"]), RULES
    )
    assert collect_by_key(classified_df, "page_id", "verdict", "log_ratio") == {
        0: ("block", None),
        1: ("allow", None),
    }
    assert classify_urls(pages(spark, []), []).collect() == []


def test_query_classifies_every_page_and_models_agree_with_rules(spark, medium_dir):
    results = queries.url_verdicts(spark, medium_dir).collect()
    assert len(results) == queries.read_table(spark, medium_dir, "pages").count()
    assert (
        np.mean(
            [
                (row.block_probability > 0.5) == (row.verdict == "block")
                for row in results
                if row.rule
            ]
        )
        > 0.97
    )
