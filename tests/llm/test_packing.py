"""Tests that sequence packing emits each of the tokenizer's tokens exactly once, with little padding."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from banklake.llm import queries, tokens
from banklake.llm.packing import (
    SEQUENCE_BITS,
    TournamentTree,
    assemble_sequences,
    estimate_group_count,
    tokenize_and_split,
    pack_pieces,
)
from banklake.llm.tasks import ARROW_BATCH_BYTES, bound_arrow_batches, map_batches
from banklake.llm.tokens import WordEncoder, to_ragged_ids, json_encoder, tokenizer_file
from banklake.session import settings
from banklake.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import make_df

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.text("asté'É .,!\n\t\r1_東 ́\x00", max_size=40) | st.text(max_size=10),
    min_size=1,
)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return tokenizer_file(queries.WORD_TOKENIZER)


def compute_expected_chunks(path: str, rows: list[tuple], capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(path)
    chunks = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        chunks.update(
            (doc_id, start, len(ids), ids[start : start + capacity].tobytes())
            for start in range(0, len(ids), capacity)
        )
    return chunks


def check_sequence_lengths(packed_rows: list) -> list[int]:
    """Assert that the pieces in each sequence are contiguous and return the token count per sequence."""
    lengths = []
    for _, pieces in groupby(
        sorted((row.sequence_id, row.offset, row.length) for row in packed_rows),
        lambda row: row[0],
    ):
        _, offsets, sizes = zip(*pieces)
        assert list(offsets) == list(accumulate(sizes[:-1], initial=0))
        lengths.append(sum(sizes))
    return lengths


@given(st.lists(st.integers(1, 20), max_size=60))
def test_tournament_tree_matches_linear_first_fit(sizes):
    tree = TournamentTree(20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        assert tree.put_in_first_fit(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    path = tokenizer_file(name)
    tokenizer = Tokenizer.from_file(path)
    encoder = json_encoder(Path(path).read_bytes())

    @search_settings(deadline=None, max_examples=300, database=None)
    @given(EDGE_CASE_TEXT_STRATEGY)
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            row.tolist() for row in encoder.encode(pa.array(texts)).rows()
        ] == expected

    assert_encodings_match()


def test_encoding_is_correct_with_full_cache_or_context_dependent_tokenizer(
    monkeypatch,
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 16)
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 500)
    for encode in (lambda text: list(text.encode()), lambda text: [len(text)]):
        encoder = WordEncoder(lambda texts: to_ragged_ids(list(map(encode, texts))))
        for text in (generate_text(seed % 5, 30) for seed in range(20)):
            assert encoder.encode(pa.array([text])).values.tolist() == encode(text)


def test_edge_case_documents_round_trip_through_assembled_sequences(
    spark, tokenizer_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "no id"),
        *((seed, generate_text(seed, seed)) for seed in range(20, 90)),
    ]
    docs = documents(spark, rows)
    num_groups = estimate_group_count(docs, capacity=256, group_pieces=200)
    packed_df = pack_pieces(
        tokenize_and_split(docs, tokenizer_path, 2, capacity=256),
        num_groups,
        capacity=256,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 7, capacity=256).collect()
    }
    pieces = packed_df.collect()

    def read_token_bytes(piece) -> bytes:
        return bytes(
            sequences[piece.sequence_id].ids[
                4 * piece.offset : 4 * (piece.offset + piece.length)
            ]
        )

    actual = Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, read_token_bytes(piece))
        for piece in pieces
    )
    assert actual == compute_expected_chunks(tokenizer_path, rows, 256)
    assert num_groups > 1 and max(check_sequence_lengths(pieces)) == 256
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * (
            256 - row.n_tokens
        )


def test_padding_can_be_skipped_for_power_of_two_lengths(spark):
    pieces = [
        (length, length, 0, length, bytes(4 * length)) for length in (1, 3, 4, 6, 8)
    ]
    packed_df = make_df(
        spark,
        "sequence_id long, doc_id long, offset long, length long, ids binary",
        pieces,
    )
    sequences = assemble_sequences(
        packed_df, 7, capacity=8, pad_powers_of_two=False
    ).collect()
    assert {row.n_tokens: len(row.ids) // 4 for row in sequences} == {
        1: 1,
        3: 8,
        4: 4,
        6: 8,
        8: 8,
    }


def test_packing_is_independent_of_partitioning_batch_size_and_downstream_filters(
    spark, tokenizer_path
):
    pieces_df = tokenize_and_split(
        documents(spark, [(seed, generate_text(seed % 9, 40)) for seed in range(90)]),
        tokenizer_path,
        2,
    )
    packed_rows = sorted(pack_pieces(pieces_df, 3, capacity=256).collect())
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        repacked_df = (
            pack_pieces(pieces_df.repartition(5), 3, capacity=256)
            .filter("doc_id >= 40")
            .repartition(2)
        )
        assert sorted(repacked_df.collect()) == packed_rows[40:]


def test_each_task_packs_at_most_one_group_with_few_shuffle_partitions(spark):
    pieces_df = spark.range(2000).selectExpr(
        "id AS doc_id", "0L AS start", "id % 50 + 1 AS length"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        packed_df = pack_pieces(pieces_df, 20, capacity=64)
        rows = packed_df.selectExpr(
            "spark_partition_id()", f"shiftright(sequence_id, {SEQUENCE_BITS})"
        ).collect()
    assert len(rows) == 2000
    assert (
        list(Counter(partition_id for partition_id, _ in set(rows)).values())
        == [1] * 20
    )


def test_packing_clears_worker_encoder_caches(spark, tokenizer_path):
    # Idle workers receive tasks round-robin, so this many tasks reach every worker.
    num_tasks = 8 * spark.sparkContext.defaultParallelism
    docs = spark.range(20 * num_tasks, numPartitions=2).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )

    def count_encoders(batch: pa.RecordBatch) -> list:
        return [[[json_encoder.cache_info().currsize]]]

    def is_encoder_cached() -> bool:
        probe_df = spark.range(num_tasks, numPartitions=num_tasks)
        return any(
            row.held
            for row in map_batches(probe_df, count_encoders, "held long").collect()
        )

    pieces_df = materialize(tokenize_and_split(docs, tokenizer_path, 2), "pieces")
    assert is_encoder_cached()
    pack_pieces(pieces_df, num_tasks).collect()
    assert not is_encoder_cached()


def test_query_packs_all_tokens_with_under_one_percent_padding(
    spark, small_dir, tokenizer_path
):
    packed_rows = queries.packed_pieces(spark, small_dir).collect()
    expected = compute_expected_chunks(
        tokenizer_path, read_table_rows(small_dir, "documents", "doc_id", "text"), 4096
    )
    assert sorted(
        (row.doc_id, row.start, row.doc_tokens, row.length, row.ids_crc32)
        for row in packed_rows
    ) == sorted(
        (*metadata, len(ids) // 4, zlib.crc32(ids)) for *metadata, ids in expected
    )
    assert (
        0.99 * 4096 < np.mean(check_sequence_lengths(packed_rows))
        and max(check_sequence_lengths(packed_rows)) <= 4096
    )


def test_packing_uses_small_arrow_batches_unless_configured(spark, tokenizer_path):
    docs = spark.range(6000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 200) AS text"
    )

    def get_max_batch_bytes() -> int:
        return max(
            row.size
            for row in map_batches(
                docs, lambda batch: [[[batch.nbytes]]], "size long"
            ).collect()
        )

    tokenize_and_split(docs, tokenizer_path, 2)
    assert get_max_batch_bytes() < 2 * 2**20
    bound_arrow_batches(spark)
    assert get_max_batch_bytes() > 5 * 2**20
    with settings(spark, {ARROW_BATCH_BYTES[0]: str(3 * 2**20)}):
        tokenize_and_split(docs, tokenizer_path, 2)
        assert 2 * 2**20 < get_max_batch_bytes() < 4 * 2**20
