"""Tests for chunked Viterbi (max-plus scan) encoding against full-text SentencePiece encoding."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from banklake.llm import queries
from banklake.llm.piece_lattice import viterbi_exit_states
from banklake.llm.sentence_pieces import decode_pieces, encode_pieces
from banklake.llm.tokens import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_table_rows
from tests.support import collect_by_key, make_df


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.mark.parametrize("chunks", range(1, 8))
def test_viterbi_finds_highest_scoring_path(chunks):
    rng = np.random.default_rng(chunks)
    state_counts = [1, *rng.integers(1, 4, chunks)]
    matrices = [rng.normal(size=shape) for shape in zip(state_counts, state_counts[1:])]

    def score_path(path: tuple) -> float:
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, zip(path, path[1:]))
        )

    assert (0, *viterbi_exit_states(matrices)) == max(
        product(*map(range, state_counts)), key=score_path
    )


@pytest.mark.parametrize("chunk_characters", [16, 53, 1000])
def test_chunked_encoding_matches_full_text_encoding(
    spark, model_path, library, chunk_characters
):
    rng = random.Random(chunk_characters)
    # Synthetic strings without word boundaries, where a change at one end can affect distant tokens.
    synthetic_texts = [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in ("ab", "ACGT", " -", "= ", "etaoin", "▁ e𝒳")
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *synthetic_texts]),
        (None, synthetic_texts[0]),
        (None, synthetic_texts[0]),
    ]
    encoded_df = encode_pieces(
        documents(spark, rows), model_path, chunk_characters=chunk_characters
    )
    decoded_rows = decode_pieces(encoded_df, model_path).collect()

    def compute_expected(text: str) -> tuple:
        ids = library.encode(text)
        return tuple(ids), len(ids), library.decode(ids), library.decode(ids) == text

    assert Counter(
        (row.doc_id, tuple(row.ids), row.n_pieces, row.text, row.round_trip)
        for row in decoded_rows
    ) == Counter((doc_id, *compute_expected(text or "")) for doc_id, text in rows)
    assert max(row.n_chunks for row in decoded_rows) > 50


def test_decodes_edge_case_id_lists(spark, model_path, library):
    hello_ids = library.encode("hello")
    utf8_lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, []),
        (3, [1, *hello_ids, None, 2]),
        (4, [*hello_ids, utf8_lead_byte_id]),
    ]
    decoded_df = decode_pieces(
        make_df(spark, "doc_id long, ids array<long>", rows), model_path
    )
    assert collect_by_key(decoded_df, "doc_id", "text") == {
        1: "",
        2: "",
        3: "hello",
        4: "hello�",
    }
    assert encode_pieces(documents(spark, []), model_path).collect() == []


def test_query_encodes_and_round_trips_every_document(spark, small_dir, library):
    expected = {
        doc_id: (library.encode(text), True)
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    }
    assert (
        collect_by_key(
            queries.sentence_piece_ids(spark, small_dir), "doc_id", "ids", "round_trip"
        )
        == expected
    )
