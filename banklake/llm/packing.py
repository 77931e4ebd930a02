"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Documents are split only if they exceed the sequence length. The pieces are hash-partitioned into groups
of a fixed expected size, and each group is packed independently, so task size does not grow with the
corpus and sequences mix documents from all of it. Each group wastes about half a sequence compared
with running first-fit decreasing over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, floor, octet_length

from banklake.llm.columns import select_id_and_text, text_or_empty
from banklake.llm.ragged import Ragged, lengths_to_offsets, ragged_ranges
from banklake.llm.tasks import (
    SMALL_BATCH_BYTES,
    BatchColumns,
    map_texts,
    release_memory,
    ship_library,
)
from banklake.llm.tokens import broadcast_tokenizer, json_encoder
from banklake.operators.columns import with_columns, project, aggregate_by

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 8192
# Number of low bits of a sequence ID that hold its index within the group. The high bits hold the group ID.
SEQUENCE_BITS = 32


class TournamentTree:
    """Tracks the free space in a growing list of bins. Each inner node stores its subtree's maximum (Johnson, 1974)."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def _double(self) -> None:
        self._room = (
            [0] * (2 * self._leaves)
            + self._room[self._leaves :]
            + [self._capacity] * self._leaves
        )
        self._leaves *= 2
        for node in reversed(range(1, self._leaves)):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])

    def put_in_first_fit(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough space, and return the bin index and the item's offset in it."""
        if size > self._capacity:
            raise ValueError(f"no sequence has room for {size} tokens")
        if size > self._room[1]:
            self._double()
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node if free_space[2 * node] >= size else 2 * node + 1
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    *,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize whole documents, append ``eos_id``, and split them every ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (encoded as
    little-endian uint32). A null or empty text yields only the EOS token. Every input row is processed,
    including rows with a null or duplicate ID.
    """
    tokenizer_json = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> BatchColumns:
        tokens = json_encoder(tokenizer_json.value).encode(batch["text"])
        doc_tokens = tokens.lengths + 1
        pieces = ragged_ranges(0, -(-doc_tokens // capacity))
        doc_indices = pieces.owners
        starts = pieces.values * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        token_ids = Ragged(
            np.insert(tokens.values, tokens.offsets[1:], eos_id),
            lengths_to_offsets(lengths),
        )
        return (
            batch["doc_id"].take(doc_indices),
            starts,
            lengths,
            doc_tokens[doc_indices],
            token_ids.as_binary(),
        )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(
        select_id_and_text(docs, id_column, text_column),
        tokenize_batch,
        schema,
        SMALL_BATCH_BYTES,
    )


def estimate_group_count(
    docs: DataFrame,
    *,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
    text_column: str = "text",
) -> int:
    """Estimate the groups needed to average at most ``group_pieces`` pieces, using bytes as an upper bound on tokens."""
    max_pieces = docs.agg(
        F.sum(floor(octet_length(text_or_empty(text_column)) / capacity) + 1)
    ).first()[0]
    return -(-(max_pieces or 1) // group_pieces)


def pack_pieces(
    pieces: DataFrame,
    num_groups: int,
    *,
    capacity: int = SEQUENCE_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_and_split``, replacing them if present.

    All other columns are shuffled too, so drop ``ids`` first if only the layout is needed. Ties in
    length are broken by ``doc_id`` and ``start``, and groups are assigned by hash, so the layout
    depends on the seed but not on partitioning or retries. Empty input produces empty output.

    Each group runs in its own task, so the group size bounds task memory.
    """
    ship_library(pieces.sparkSession)

    @arrow_udf("sequence_id long, offset long")
    def first_fit(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # Tokenization has finished, but reused Python workers still hold the tokenizer's word cache.
        json_encoder.cache_clear()
        release_memory()
        get_tree = lru_cache(maxsize=1)(lambda group_id: TournamentTree(capacity))
        for group_ids, lengths in batches:
            items = zip(group_ids.to_pylist(), lengths.to_pylist())
            bins, offsets = np.array(
                [get_tree(group_id).put_in_first_fit(size) for group_id, size in items]
            ).T
            sequence_ids = (group_ids.to_numpy() << SEQUENCE_BITS) + bins
            yield pa.StructArray.from_arrays(
                [sequence_ids, offsets], ["sequence_id", "offset"]
            )

    group_expr = f"pmod(xxhash64(doc_id, start, length, {seed}), {num_groups})"
    with_group_ids = with_columns(
        pieces.drop("sequence_id", "offset"), sequence_id=group_expr
    )
    # A task buffers its rows for the sort and again for the UDF. Hash partitioning would give some tasks several groups.
    partitioned = with_group_ids.repartitionById(
        num_groups, col("sequence_id").cast("int")
    )
    # Sort in Spark and send only group IDs and lengths to Python. The UDF depends on row order, and marking
    # it nondeterministic stops the optimizer from removing the sort or pushing filters below it.
    sorted_pieces = partitioned.sortWithinPartitions(
        "sequence_id", desc("length"), "doc_id", "start"
    )
    packed_pieces = sorted_pieces.withColumn(
        "offset", first_fit.asNondeterministic()("sequence_id", "length")
    )
    return with_columns(
        packed_pieces, sequence_id="offset.sequence_id", offset="offset.offset"
    )


def assemble_sequences(
    packed_pieces: DataFrame,
    pad_id: int,
    *,
    capacity: int = SEQUENCE_TOKENS,
    pad_powers_of_two: bool = True,
) -> DataFrame:
    """Build one row per sequence, with ``ids`` padded to ``capacity`` and each piece's document ID and offset for masking.

    If ``pad_powers_of_two`` is false, sequences whose length is a power of two are left unpadded, for
    trainers that batch sequences by length.
    """
    sequences = aggregate_by(
        packed_pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    pad_length_expr = (
        f"IF({pad_powers_of_two} OR bit_count(n_tokens) > 1, {capacity} - n_tokens, 0)"
    )
    padding_expr = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', CAST({pad_length_expr} AS INT)))"
    return project(
        sequences,
        "sequence_id",
        "n_tokens",
        doc_ids="pieces.doc_id",
        offsets="pieces.offset",
        ids=f"concat(aggregate(pieces.ids, X'', (so_far, piece) -> concat(so_far, piece)), {padding_expr})",
    )
