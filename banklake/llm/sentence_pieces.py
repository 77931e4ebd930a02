"""SentencePiece encoding and decoding, with large documents distributed across tasks by a max-plus scan.

A large document is split into fixed-size chunks, mid-word if necessary. Each chunk yields a small transfer
matrix of the best scores between the states at its two boundaries. A document's matrices are combined
associatively to resolve the state at every boundary, and each chunk is then encoded independently between
its two states. The resulting ids are identical to those from encoding the document in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf

from banklake.llm.columns import select_id_and_text
from banklake.llm.piece_lattice import (
    SPACE_MARK,
    PieceLattice,
    viterbi_exit_states,
    load_lattice,
)
from banklake.llm.ragged import ragged_from_lists
from banklake.llm.tasks import (
    BatchColumns,
    map_batches,
    map_texts,
    ship_library,
    shuffle_partitions,
)
from banklake.llm.tokens import broadcast_tokenizer
from banklake.operators.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from banklake.sources.scratch import materialize

CHUNK_CHARACTERS = 32_768


def _split_into_chunks(
    chunk_characters: int, lattice: PieceLattice, docs: pa.RecordBatch
) -> Iterator[BatchColumns]:
    """Split documents into chunks whose text extends past ``head`` and ``tail`` by the maximum piece length."""
    if chunk_characters < lattice.longest:
        raise ValueError(f"a chunk has to hold at least {lattice.longest} characters")
    for row in range(docs.num_rows):
        text = lattice.prefix + docs["text"][row].as_py()
        starts = np.arange(0, len(text), chunk_characters)
        ends, window_starts = np.minimum(
            starts + chunk_characters, len(text)
        ), np.maximum(starts - lattice.longest, 0)
        windows = [
            text[window_start : end + lattice.longest]
            for window_start, end in zip(window_starts, ends)
        ]
        doc_keys = docs.select(["row_key", "doc_id"]).take(np.full(len(starts), row))
        yield *doc_keys.columns, np.arange(
            len(starts)
        ), windows, starts - window_starts, ends - window_starts


def _compute_transfer_matrices(
    lattice: PieceLattice, chunks: pa.RecordBatch
) -> BatchColumns:
    windows = pc.replace_substring(chunks["text"], SPACE_MARK, " ").to_pylist()
    matrices, ends = zip(
        *map(
            lattice.transfer,
            windows,
            chunks["head"].to_pylist(),
            chunks["tail"].to_pylist(),
        )
    )
    overhangs = [
        np.subtract(piece_ends, tail)
        for piece_ends, tail in zip(ends, chunks["tail"].to_pylist())
    ]
    return (
        chunks["row_key"],
        chunks["chunk"],
        [matrix.ravel() for matrix in matrices],
        overhangs,
    )


def _resolve_chunk_boundaries(docs: pa.RecordBatch) -> Iterator[BatchColumns]:
    """Yield the offsets that align each chunk's ``head`` and ``tail`` with piece boundaries on the best path."""
    for row_key, steps in zip(docs["row_key"].to_pylist(), docs["steps"]):
        _, flat_matrices, overhangs = steps.values.flatten()
        overhangs = ragged_from_lists(overhangs).rows()
        matrices = [
            flat.reshape(-1, len(offsets))
            for flat, offsets in zip(ragged_from_lists(flat_matrices).rows(), overhangs)
        ]
        tail_offsets = [
            offsets[state]
            for offsets, state in zip(overhangs, viterbi_exit_states(matrices))
        ]
        yield [row_key] * len(matrices), np.arange(len(matrices)), [
            0,
            *tail_offsets[:-1],
        ], tail_offsets


def _encode_spans(lattice: PieceLattice, stretches: pa.RecordBatch) -> BatchColumns:
    """Replace piece-aligned text spans with their ids, and check whether the ids decode back to the text."""
    ids = lattice.encode(stretches["text"])
    round_trip = pc.equal(
        lattice.decode(ids), stretches["text"].cast(pa.large_binary())
    )
    return *stretches.drop_columns(["text"]).columns, ids.as_lists(), round_trip


def _encode_documents(lattice: PieceLattice, docs: pa.RecordBatch) -> BatchColumns:
    texts = pc.if_else(
        pc.equal(docs["text"], ""),
        "",
        pc.utf8_replace_slice(docs["text"], 0, 0, lattice.prefix),
    )
    return _encode_spans(lattice, docs.set_column(1, "text", texts))


def _encode_in_chunks(
    large_docs: DataFrame, with_lattice: Callable, chunk_characters: int
) -> DataFrame:
    # Add a surrogate key, as ids may be null or duplicated. Materializing the chunks keeps the keys stable.
    keyed_docs = with_columns(large_docs, row_key="monotonically_increasing_id()")
    chunk_schema = (
        "row_key long, doc_id long, chunk long, text string, head long, tail long"
    )
    chunks = materialize(
        map_batches(
            keyed_docs,
            with_lattice(partial(_split_into_chunks, chunk_characters)),
            chunk_schema,
        ),
        "chunks",
    )
    chunks = chunks.repartition(
        shuffle_partitions(large_docs.sparkSession), "row_key", "chunk"
    )

    matrix_schema = (
        "row_key long, chunk long, matrix array<double>, overhangs array<long>"
    )
    matrices = map_texts(
        chunks, with_lattice(_compute_transfer_matrices), matrix_schema
    )
    matrices_by_doc = aggregate_by(
        matrices,
        ["row_key"],
        steps="sort_array(collect_list(struct(chunk, matrix, overhangs)))",
    )
    boundaries = map_batches(
        matrices_by_doc,
        _resolve_chunk_boundaries,
        "row_key long, chunk long, over_head long, over_tail long",
    )

    span_expr = (
        "substring(text, head + over_head + 1, tail + over_tail - head - over_head)"
    )
    spans = project(
        chunks.join(boundaries, ["row_key", "chunk"]),
        "row_key",
        "doc_id",
        "chunk",
        text=span_expr,
    )
    encoded_schema = (
        "row_key long, doc_id long, chunk long, ids array<int>, round_trip boolean"
    )
    return aggregate_by(
        map_texts(spans, with_lattice(_encode_spans), encoded_schema),
        ["row_key", "doc_id"],
        ids="flatten(sort_array(collect_list(struct(chunk, ids))).ids)",
        round_trip="bool_and(round_trip)",
        n_chunks="count(*)",
    ).drop("row_key")


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    chunk_characters: int = CHUNK_CHARACTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each row's full text and return ``doc_id``, ``n_pieces``, ``n_chunks``, ``round_trip`` and ``ids``.

    ``round_trip`` indicates whether the ids decode back to the text; it is false if the text contains the
    model's whitespace marker. A null or empty text produces no ids. Rows with a null or duplicate id are
    encoded normally. Single-chunk documents have no boundaries to resolve, so they are encoded without a
    shuffle. Other columns are not read, and empty input returns no rows.

    The model must be a BPE model with byte fallback that does not normalise its input.
    """
    model = broadcast_tokenizer(docs.sparkSession, model_path)

    def with_lattice(func: Callable) -> Callable:
        return lambda batch: func(load_lattice(model.value), batch)

    texts = select_id_and_text(docs, id_column, text_column)
    is_large = (
        f"octet_length(text) > {chunk_characters} AND length(text) > {chunk_characters}"
    )
    schema = "doc_id long, ids array<int>, round_trip boolean"
    encoded_small_docs = with_columns(
        map_texts(
            texts.filter(f"NOT ({is_large})"), with_lattice(_encode_documents), schema
        ),
        n_chunks="1L",
    )
    encoded = union_by_name(
        [
            encoded_small_docs,
            _encode_in_chunks(texts.filter(is_large), with_lattice, chunk_characters),
        ]
    )
    return encoded.selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_pieces",
        "n_chunks",
        "round_trip",
        "ids",
    )


def decode_pieces(
    encoded: DataFrame, model_path: str, *, ids_column: str = "ids"
) -> DataFrame:
    """Decode each list of ids into a ``text`` column, replacing any existing column of that name.

    Null lists decode to an empty string, null and control ids are skipped, and invalid UTF-8 bytes become
    the replacement character. An out-of-vocabulary id raises an error.
    """
    model = broadcast_tokenizer(encoded.sparkSession, model_path)
    ship_library(encoded.sparkSession)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        lattice = load_lattice(model.value)
        texts = (
            content.decode(errors="replace")
            for content in lattice.decode(ragged_from_lists(ids)).to_pylist()
        )
        return pa.array(
            [text.removeprefix(lattice.prefix) for text in texts], pa.string()
        )

    return encoded.withColumn("text", decode(array_compact(ids_column)))
