"""Tests for token attribution, using a brute-force comparison of every token with every section."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from banklake.llm import queries
from banklake.llm.token_counts import count_section_tokens, concat_fields
from banklake.llm.tokens import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_table_rows
from tests.support import collect_by_key, make_df

SECTIONED_DOCS_SCHEMA = "doc_id long, text string, parts array<struct<label: string, since: int, until: int>>"


@pytest.fixture(scope="module")
def rank_file() -> str:
    return tokenizer_file(queries.BYTE_RANKS)


@pytest.fixture(scope="module")
def token_spans():
    """Return a function that computes token character offsets with a reference tokenizer using the same vocabulary."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_assigns_tokens_to_sections_by_rule(spark, rank_file, token_spans, rule):
    rng = random.Random(0)
    rows = []
    expected_tokens = Counter()
    expected_crossing = Counter()
    for doc_id, text in enumerate(EDGE_CASE_TEXTS[:-1] * 5):
        boundaries = sorted(rng.choices(range(len(text or "") + 1), k=12))
        sections = [
            span for span in zip(boundaries, boundaries[1:]) if rng.random() < 0.8
        ]
        rows.append((doc_id, text, [("part", *span) for span in sections]))
        for start, end in token_spans(text):
            overlaps = {
                index: min(end, b) - max(start, a)
                for index, (a, b) in enumerate(sections)
            }
            candidates = [
                index for index, overlap in overlaps.items() if overlap > 0
            ] or [None]
            section_no = {
                "first": candidates[0],
                "last": candidates[-1],
                "most": max(candidates, key=overlaps.get),
            }[rule]
            expected_tokens[doc_id, section_no] += 1
            expected_crossing[doc_id, section_no] += (
                overlaps.get(section_no, end - start) < end - start
            )
    actual = count_section_tokens(
        make_df(spark, SECTIONED_DOCS_SCHEMA, rows),
        rank_file,
        sections_column="parts",
        rule=rule,
    ).collect()
    assert (
        Counter({(row.doc_id, row.section_no): row.n_tokens for row in actual})
        == expected_tokens
    )
    assert (
        Counter({(row.doc_id, row.section_no): row.n_crossing for row in actual})
        == expected_crossing
    )


def test_clips_invalid_and_overlapping_sections(spark, rank_file):
    sections = [("late", 3, 99), ("early", None, 7), ("backwards", 13, 2)]
    rows = [
        (1, "one two three", sections),
        (2, "one two", None),
        (3, None, []),
        (4, "one", [None]),
    ]
    counts_df = count_section_tokens(
        make_df(spark, SECTIONED_DOCS_SCHEMA, rows), rank_file, sections_column="parts"
    )
    assert set(
        counts_df.select(
            "doc_id", "section_no", "section", "start", "end", "n_tokens"
        ).collect()
    ) == {
        (1, 1, "early", 0, 7, 2),
        (1, 0, "late", 7, 13, 1),
        (1, 2, "backwards", 13, 13, 0),
        (2, None, None, None, None, 2),
        (3, None, None, None, None, 0),
        (4, 0, None, 0, 3, 1),
    }


def test_token_spanning_concatenated_fields_counts_as_crossing(spark, rank_file):
    records_df = make_df(
        spark,
        "doc_id long, title string, note string, text string",
        [(1, "he", None, "llo world")],
    )
    concatenated_df = concat_fields(records_df, ["title", "note", "text"], separator="")
    counts_df = count_section_tokens(
        concatenated_df, rank_file, sections_column="sections"
    )
    assert collect_by_key(counts_df, "section", "n_tokens", "n_crossing") == {
        "title": (0, 0),
        "note": (0, 0),
        "text": (2, 1),
    }


def test_line_counts_sum_to_document_totals_with_edge_cases_and_duplicates(
    spark, rank_file, token_spans
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "x"),
        (20, " " * 1_100_000 + "x"),
    ]
    totals_df = (
        count_section_tokens(documents(spark, rows), rank_file)
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    expected = {doc_id: len(token_spans(text)) for doc_id, text in rows[:-1]}
    assert dict(totals_df.collect()) == {**expected, 3: 2, 20: 1_100_000}
    assert count_section_tokens(documents(spark, []), rank_file).collect() == []


def test_query_counts_every_line_of_every_document(spark, tiny_dir, token_spans):
    totals_df = (
        queries.line_token_counts(spark, tiny_dir)
        .groupBy("doc_id")
        .agg({"n_tokens": "sum", "section": "count"})
    )
    assert collect_by_key(totals_df, "doc_id", "sum(n_tokens)", "count(section)") == {
        doc_id: (len(token_spans(text)), len(text.splitlines()))
        for doc_id, text in read_table_rows(tiny_dir, "documents", "doc_id", "text")
    }
