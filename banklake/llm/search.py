"""Exact top-k inner-product search by block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are hash-partitioned into shards of bounded size, and each shard is split into blocks of similar
documents. A block stores its vectors (the forward index) and the maximum and minimum of each dimension,
which give an upper bound on a query's scores in that block. Blocks are scored in descending order of
upper bound until the bound drops below the current k-th best score. Each task carries its running top-k
across shards, and at most k rows per query and shard are shuffled for the final merge.

Pruning is effective for sparse or clustered vectors. For dense, unstructured vectors it skips very little,
and the cost is close to that of a full scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from banklake.llm.ragged import ragged_ranges, ragged_from_lists
from banklake.llm.tasks import BatchColumns, map_batches, map_groups, shuffle_partitions
from banklake.operators.columns import with_columns, project, aggregate_by
from banklake.operators.latest import latest_by
from banklake.operators.skew import is_broadcastable
from banklake.sources.scratch import materialize

SHARD_ROWS = 8192
# A task pairs a shard with about BATCH_QUERIES queries and searches QUERY_CHUNK_SIZE of them at a time.
BATCH_QUERIES = 16_384
QUERY_CHUNK_SIZE = 1024
BLOCK_ROWS = 16
_NO_SCORE = np.iinfo(np.int64).min


class Block(NamedTuple):
    """A range of documents with their ids, forward index, and per-dimension maxima and minima."""

    ids: np.ndarray
    vectors: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray


class BlockIndex(NamedTuple):
    """Materialized rows of ``shard`` and its ``documents`` in block order, with the shard count and block size."""

    rows: DataFrame
    shards: int
    block_rows: int


class SearchResult(NamedTuple):
    """Each query's top ids and scores, best first, and the number of (query, block) pairs scored."""

    ids: np.ndarray
    scores: np.ndarray
    blocks_scored: int


def _to_padded_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padded to the longest list and to at least ``min_width``."""
    rows = ragged_from_lists(vectors)
    matrix = np.zeros((len(vectors), rows.lengths.max(initial=min_width)), np.int64)
    matrix[rows.owners, ragged_ranges(0, rows.lengths).values] = rows.values
    return matrix


def order_by_similarity(vectors: np.ndarray, block_rows: int) -> np.ndarray:
    """Return a row order that tightens block bounds, by recursive bisection along the direction of widest spread."""
    if len(vectors) <= block_rows:
        return np.arange(len(vectors))
    centred = vectors - vectors.mean(axis=0)
    projection = centred[:, centred.var(axis=0).argmax()]
    for _ in range(2):
        projection = centred @ (np.sign(projection) @ centred)
    halves = np.split(
        np.argsort(projection, kind="stable"),
        [-(-len(vectors) // (2 * block_rows)) * block_rows],
    )
    return np.concatenate(
        [half[order_by_similarity(vectors[half], block_rows)] for half in halves]
    )


def build_blocks(ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> list[Block]:
    split_points = range(block_rows, len(ids), block_rows)
    parts = zip(np.split(ids, split_points), np.split(vectors, split_points))
    return [
        Block(doc_ids, rows, rows.max(axis=0), rows.min(axis=0))
        for doc_ids, rows in parts
    ]


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every partial sum exactly."""
    max_abs_sum = (
        np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
    ).max()
    if max_abs_sum >= 2**63:
        raise OverflowError("inner products of these vectors do not fit into 64 bits")
    return np.float64 if max_abs_sum < 2**52 else np.int64


def search_blocks(
    blocks: list[Block],
    queries: np.ndarray,
    k: int,
    excluded_ids: np.ndarray | None = None,
    so_far: SearchResult | None = None,
) -> SearchResult:
    """Run a vectorised top-k search for all queries, doubling the number of candidate blocks each iteration.

    ``so_far`` holds these queries' results from other blocks. It sets the initial pruning threshold and is merged in.
    """
    maxima = np.array([block.maxima for block in blocks])
    minima = np.array([block.minima for block in blocks])
    bounds = (
        np.maximum(queries, 0) @ maxima.T + np.minimum(queries, 0) @ minima.T
    ).astype(np.int64)
    block_order = np.argsort(-bounds, axis=1)
    all_query_indices = np.arange(len(queries))
    empty_result = SearchResult(
        np.zeros((len(queries), k), np.int64), np.full((len(queries), k), _NO_SCORE), 0
    )
    best_ids, best_scores, blocks_scored = so_far or empty_result

    num_visited = 0
    while num_visited < len(blocks):
        next_blocks = block_order[:, num_visited : 2 * num_visited + 1]
        num_visited = 2 * num_visited + 1
        should_score = np.zeros(bounds.shape, bool)
        np.put_along_axis(
            should_score,
            next_blocks,
            np.take_along_axis(bounds, next_blocks, axis=1) >= best_scores[:, -1:],
            axis=1,
        )
        if not should_score.any():
            break
        blocks_scored += int(should_score.sum())
        candidates = [
            (all_query_indices.repeat(k), best_ids.ravel(), best_scores.ravel())
        ]
        for block_index in np.flatnonzero(should_score.any(axis=0)):
            block, active_queries = blocks[block_index], np.flatnonzero(
                should_score[:, block_index]
            )
            scores = (queries[active_queries] @ block.vectors.T).astype(np.int64)
            is_candidate = (
                scores + (block.ids < best_ids[active_queries, -1:])
                > best_scores[active_queries, -1:]
            )
            if excluded_ids is not None:
                is_candidate &= block.ids != excluded_ids[active_queries, None]
            query_indices, doc_indices = np.nonzero(is_candidate)
            candidates.append(
                (
                    active_queries[query_indices],
                    block.ids[doc_indices],
                    scores[query_indices, doc_indices],
                )
            )
        query_indices, ids, scores = map(np.concatenate, zip(*candidates))
        order = np.lexsort((ids, ~scores, query_indices))
        top_k_indices = order[
            np.searchsorted(query_indices[order], all_query_indices)[:, None]
            + np.arange(k)
        ]
        best_ids = ids[top_k_indices]
        best_scores = scores[top_k_indices]
    return SearchResult(best_ids, best_scores, blocks_scored)


def _hash_partition_vectors(
    vectors: DataFrame,
    id_column: str,
    vector_column: str,
    partition_column: str,
    target_rows: int,
) -> tuple[DataFrame, int]:
    """Return valid vectors, deduplicated by id and hashed into partitions of about ``target_rows``, and the partition count."""
    typed_vectors = vectors.select(
        col(id_column).cast("long"), col(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    valid_vectors = typed_vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    num_partitions = vectors.count() // target_rows + 1
    return (
        with_columns(
            latest_by(valid_vectors, ["id"], ["vector"]),
            **{partition_column: f"pmod(xxhash64(id), {num_partitions})"},
        ),
        num_partitions,
    )


def build_index(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> BlockIndex:
    """Build a reusable index of integer vectors and materialize it in the shared scratch directory.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and duplicate
    ids keep only their greatest vector. Searching an empty index returns no results.
    """

    def build_shard(shard: pa.RecordBatch) -> BatchColumns:
        rows = shard.select(["id", "vector"]).take(
            order_by_similarity(_to_padded_matrix(shard["vector"]), block_rows)
        )
        return shard["shard"][:1], pa.ListArray.from_arrays(
            [0, rows.num_rows], rows.to_struct_array()
        )

    documents, num_shards = _hash_partition_vectors(
        vectors, id_column, vector_column, "shard", shard_rows
    )
    schema = "shard long, documents array<struct<id: long, vector: array<long>>>"
    return BlockIndex(
        materialize(
            map_groups(documents.groupBy("shard"), build_shard, schema), "index"
        ),
        num_shards,
        block_rows,
    )


def _cross_join_shards_and_queries(
    index: BlockIndex, query_batches: DataFrame, num_batches: int
) -> DataFrame:
    """Cross join shards with query batches. The index is shuffled only if the queries are too large to broadcast."""
    shards = with_columns(
        index.rows, batch=f"explode(sequence(0L, {num_batches - 1}L))"
    )
    if is_broadcastable(query_batches):
        return shards.join(broadcast(query_batches), "batch")
    replicated_queries = with_columns(
        query_batches, shard=f"explode(sequence(0L, {index.shards - 1}L))"
    )
    num_partitions = min(
        index.shards * num_batches, shuffle_partitions(query_batches.sparkSession)
    )
    shards, replicated_queries = (
        df.repartition(num_partitions, "shard", "batch")
        for df in (shards, replicated_queries)
    )
    return shards.join(replicated_queries.hint("merge"), ["shard", "batch"])


def top_k_inner_products(
    queries: DataFrame,
    index: BlockIndex,
    k: int,
    *,
    exclude_own_id: bool = False,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    batch_queries: int = BATCH_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending id, and a query returns fewer rows if there are too few vectors. Queries are
    filtered, padded and deduplicated as in ``build_index``. Scores that could exceed 64 bits raise ``OverflowError``.
    """
    block_rows = index.block_rows

    def search_shards(pairs: pa.RecordBatch) -> Iterator[BatchColumns]:
        # Query ids and running top-k results for each query chunk, keyed by the chunk's first query id.
        ids_by_chunk, results = {}, {}
        for shard, batch in zip(pairs["documents"], pairs["queries"]):
            (doc_ids, doc_vectors), (query_ids, query_vectors) = (
                shard.values.flatten(),
                batch.values.flatten(),
            )
            doc_matrix = _to_padded_matrix(doc_vectors)
            query_matrix = _to_padded_matrix(query_vectors, doc_matrix.shape[1])[
                :, : doc_matrix.shape[1]
            ]
            dtype = _select_exact_dtype(query_matrix, doc_matrix)
            blocks = build_blocks(
                doc_ids.to_numpy(), doc_matrix.astype(dtype), block_rows
            )
            split_points = range(QUERY_CHUNK_SIZE, len(query_matrix), QUERY_CHUNK_SIZE)
            for chunk_query_ids, vectors in zip(
                np.split(query_ids.to_numpy(), split_points),
                np.split(query_matrix.astype(dtype), split_points),
            ):
                chunk_key = chunk_query_ids[0]
                excluded_ids = chunk_query_ids if exclude_own_id else None
                ids_by_chunk[chunk_key], results[chunk_key] = (
                    chunk_query_ids,
                    search_blocks(
                        blocks, vectors, k, excluded_ids, results.get(chunk_key)
                    ),
                )
        for chunk_key, result in results.items():
            query_indices, ranks = np.nonzero(result.scores != _NO_SCORE)
            yield ids_by_chunk[chunk_key][query_indices], result.ids[
                query_indices, ranks
            ], result.scores[query_indices, ranks]

    partitioned_queries, num_batches = _hash_partition_vectors(
        queries, id_column, vector_column, "batch", batch_queries
    )
    query_batches = materialize(
        aggregate_by(
            partitioned_queries, ["batch"], queries="collect_list(struct(id, vector))"
        ),
        "queries",
    )
    candidates = map_batches(
        _cross_join_shards_and_queries(index, query_batches, num_batches),
        search_shards,
        "query_id long, vec_id long, score long",
    )
    ranked = with_columns(
        candidates,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
    )
    return project(ranked.filter(f"rank <= {k}"), "query_id", "rank", "vec_id", "score")
