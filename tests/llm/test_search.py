"""Tests for block-max top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from banklake.llm import queries, statements
from banklake.llm.search import (
    build_index,
    build_blocks,
    search_blocks,
    order_by_similarity,
    top_k_inner_products,
)
from banklake.session import settings
from tests.llm.support import run_statement, with_clashing_columns
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(query_vectors.items()):
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
        )
        top_k = [pair for pair in ranked if pair[1] != query_id][:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_sharded_batched_search_matches_brute_force_and_breaks_ties_by_lowest_id(
    spark, broadcast_bytes
):
    query_vectors = dict(
        enumerate(np.random.default_rng(0).integers(-2, 3, (2300, 4)).tolist(), -20)
    )
    vectors = {
        vec_id: vector for vec_id, vector in query_vectors.items() if vec_id % 7 == 0
    }
    queries_df, vectors_df = (
        with_clashing_columns(make_df(spark, VECTORS_SCHEMA, list(data.items())))
        for data in (query_vectors, vectors)
    )
    index = build_index(vectors_df, shard_rows=70, block_rows=4)
    with settings(spark, {"spark.banklake.broadcastBytes": broadcast_bytes}):
        result_df = top_k_inner_products(
            queries_df, index, 5, exclude_own_id=True, batch_queries=1200
        )
    assert sorted(result_df.collect()) == brute_force_top_k(query_vectors, vectors, 5)


def test_invalid_vectors_are_skipped_and_short_vectors_are_zero_padded(spark):
    valid_vectors = {1: [3, 4], 2: [], 3: [-1], 4: [0, 0, 2**30], 5: [1, 1, 2**30 + 1]}
    rows = [
        *valid_vectors.items(),
        (1, [3, 4]),
        (1, [0, 9]),
        (None, [9, 9]),
        (6, None),
        (7, [9, None]),
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    result_df = top_k_inner_products(
        vectors_df, build_index(vectors_df), 9, exclude_own_id=True
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        valid_vectors, valid_vectors, 9
    )
    assert top_k_inner_products(
        vectors_df, build_index(vectors_df.limit(0)), 3
    ).isEmpty()
    assert top_k_inner_products(
        vectors_df.limit(0), build_index(vectors_df), 3
    ).isEmpty()


def test_rejects_scores_that_overflow_int64(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [2**40])])
    with pytest.raises(Exception, match="do not fit into 64 bits"):
        top_k_inner_products(vectors_df, build_index(vectors_df), 1).collect()


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-90, 90, (16, 24))[
        rng.integers(16, size=4096)
    ] + rng.integers(-4, 5, (4096, 24))
    order = order_by_similarity(vectors, 16)
    blocks = build_blocks(order, vectors[order], 16)
    result = search_blocks(blocks, vectors[:50], 5)
    assert (result.scores == -np.sort(-vectors[:50] @ vectors.T)[:, :5]).all()
    assert result.blocks_scored < 0.25 * 50 * len(blocks)


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_statement(statements.NEAREST_EMBEDDINGS, small_dir, "embeddings")
    assert_same_rows(queries.nearest_embeddings(spark, small_dir), expected)


def test_query_excludes_non_finite_embeddings(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, [float("nan"), 1.0]),
        (50, [float("-inf"), 1.0]),
        (3, [None, 1.0]),
    ]
    make_df(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.nearest_embeddings(spark, str(tmp_path)).collect() == [
        (0, 1, 1, 128 * 256 - 256)
    ]


def test_search_prunes_with_previous_shard_scores_and_breaks_ties_by_lowest_id():
    query = np.array([[1, 0]])
    first_result = search_blocks(
        build_blocks(np.array([10, 11]), np.array([[9, 0], [7, 0]]), 2), query, 2
    )
    next_shard = build_blocks(
        np.arange(6), np.array([[7, 0], [1, 0], [5, 0], [4, 0], [3, 0], [2, 0]]), 2
    )
    result = search_blocks(next_shard, query, 2, so_far=first_result)
    assert (result.ids.tolist(), result.scores.tolist()) == ([[10, 0]], [[9, 7]])
    assert (
        result.blocks_scored - first_result.blocks_scored
        == 1
        < search_blocks(next_shard, query, 2).blocks_scored
    )
