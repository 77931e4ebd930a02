"""Near-duplicate detection using a multi-index Hamming join over b-bit MinHash signatures.

A signature stores b bits of each of a document's MinHash values (Li and König, 2010), so two signatures
differ in a fraction of about 1 - J of their symbols, where J is the Jaccard similarity. Signatures are split
into m chunks. By the pigeonhole principle, two that differ in fewer than m(e + 1) symbols have a chunk
with at most e differences (Norouzi, Punjani and Fleet, 2012). Each chunk is therefore indexed under one
key for every choice of e symbols to ignore, and every pair within that Hamming radius shares a key.

Pairs within the radius form candidate clusters, in which every match is verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from banklake.llm.columns import select_id_and_text, filter_kept_rows
from banklake.llm.linking import BLOCK_WEIGHT, find_components_within_groups
from banklake.llm.ragged import Ragged, lengths_to_offsets
from banklake.llm.tasks import (
    SMALL_BATCH_BYTES,
    BatchColumns,
    map_texts,
    shuffle_partitions,
)
from banklake.llm.words import sequence_hashes, shingle_sets, word_hashes
from banklake.operators.columns import with_columns, project, aggregate_by
from banklake.operators.latest import lowest_by
from banklake.operators.skew import broadcast_if_small, lookup_join, salted_join
from banklake.sources.scratch import ScratchDirectory, materialize

# An index is rejected if its miss rate for pairs exactly at the similarity threshold exceeds this.
MAX_FALSE_NEGATIVE_RATE = 1e-4
SHINGLES_PER_WEIGHT = 2048
FINGERPRINT = "xxhash64(text)"


@dataclass(frozen=True)
class HammingIndex:
    """Parameters of the MinHash signatures and their index.

    With the defaults, a pair with similarity 0.8 falls outside the radius with a probability below
    1e-6, and a pair with similarity 0.85 with a probability below 1e-10.
    """

    chunks: int = 24
    chunk_symbols: int = 5
    chunk_errors: int = 1
    bits: int = 16
    seed: int = 0

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which a pair of signatures is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.bits - 1)

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that the signatures of two sets with this similarity fall outside the radius."""
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        n = self.symbols
        return sum(
            comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(self.radius + 1, n + 1)
        )

    def signatures(self, hash_sets: Ragged) -> pa.Array:
        """Compute the MinHash signature of each set of hashes, as bytes."""
        permutation_ids = np.arange(1, self.symbols + 1, dtype=np.uint64)
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = (
            sequence_hashes([permutation_ids, np.uint64(self.seed)]).astype(np.uint32)
            | 1
        )
        hashes = hash_sets.values.astype(np.uint32)
        is_nonempty = hash_sets.lengths > 0
        starts = hash_sets.offsets[:-1][is_nonempty]
        permuted = np.empty_like(hashes)
        min_hashes = np.zeros((len(is_nonempty), self.symbols), np.uint64)
        for i, multiplier in enumerate(multipliers):
            min_hashes[is_nonempty, i] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts
            )
        symbols = (
            sequence_hashes([min_hashes.ravel()]) >> np.uint64(64 - self.bits)
        ).astype(self.symbol_type)
        return Ragged(
            symbols, np.arange(len(is_nonempty) + 1) * self.symbols
        ).as_binary()

    def postings(self, signatures: DataFrame) -> DataFrame:
        """Explode ``(node, payload)`` rows into one ``(node, key)`` row per index key."""
        symbol_bytes = self.symbol_type.itemsize
        chunk_bytes = symbol_bytes * self.chunk_symbols
        exploded = project(
            signatures,
            "node",
            "payload",
            chunk_no=f"explode(sequence(0, {self.chunks - 1}))",
        )
        chunk_expr = f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes})"
        subsets = combinations(
            range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
        )
        subset_exprs = (
            ", ".join(
                f"substring(chunk, {i * symbol_bytes + 1}, {symbol_bytes})"
                for i in subset
            )
            for subset in subsets
        )
        key_exprs = ", ".join(
            f"xxhash64(chunk_no, {subset_id}, {symbols})"
            for subset_id, symbols in enumerate(subset_exprs)
        )
        chunks = project(exploded, "node", "chunk_no", chunk=chunk_expr)
        return project(chunks, "node", key=f"explode(array({key_exprs}))")

    def matcher(self, block: Ragged) -> Callable[[int, np.ndarray], np.ndarray]:
        signatures = block.values.view(self.symbol_type).reshape(-1, self.symbols)
        return (
            lambda probe, candidates: (signatures[candidates] != signatures[probe]).sum(
                axis=1
            )
            <= self.radius
        )


def _jaccard_matcher(
    similarity: Fraction, block: Ragged
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact Jaccard matcher for a block of sets, using bitsets of the shingles found in more than one set."""
    shingles = Ragged(block.values.view(np.uint64), block.offsets // 8)
    sizes = shingles.lengths
    _, shingle_ids, doc_freqs = np.unique(
        shingles.values, return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    bit_positions = lengths_to_offsets(doc_freqs > 1)[shingle_ids[is_shared]]
    bitsets = np.zeros(
        (len(sizes), np.count_nonzero(doc_freqs > 1) // 64 + 1), np.uint64
    )
    np.add.at(
        bitsets,
        (shingles.owners[is_shared], bit_positions // 64),
        np.uint64(1) << (bit_positions % 64).astype(np.uint64),
    )

    def matches(probe: int, candidates: np.ndarray) -> np.ndarray:
        intersection = np.bitwise_count(bitsets[candidates] & bitsets[probe]).sum(
            axis=1, dtype=np.int64
        )
        return (
            intersection * similarity.denominator
            >= (sizes[probe] + sizes[candidates] - intersection) * similarity.numerator
        )

    return matches


def _shingle_texts(texts: pa.Array, width: int) -> Ragged:
    shingles = shingle_sets(word_hashes(texts), width)
    return Ragged(
        np.concatenate(shingles), lengths_to_offsets(list(map(len, shingles)))
    )


def _compute_signatures(
    index: HammingIndex, width: int, batch: pa.RecordBatch
) -> BatchColumns:
    shingles = _shingle_texts(batch["text"], width)
    digests = list(map(xxh3_128_digest, shingles.rows()))
    return (
        batch["doc_id"],
        batch["fingerprint"],
        shingles.lengths,
        digests,
        index.signatures(shingles),
    )


def _build_shingle_payloads(width: int, batch: pa.RecordBatch) -> BatchColumns:
    shingles = _shingle_texts(batch["text"], width)
    return (
        batch["component"],
        batch["doc_id"],
        shingles.lengths // SHINGLES_PER_WEIGHT + 1,
        shingles.as_binary(),
    )


def _candidate_groups(postings: DataFrame, work: ScratchDirectory) -> DataFrame:
    """Group the nodes that share an index key, using the smallest node as the group ID.

    Near-duplicates share most of their keys. Merging keys that have the same smallest node preserves
    every candidate pair, and puts each duplicate in a few groups instead of about sixty.
    """
    key_stats = aggregate_by(postings, ["key"], group="min(node)", size="count(*)")
    shared_keys = work.store(key_stats.filter("size > 1").drop("size"))
    members = salted_join(postings, shared_keys, ["key"], spread_by="node", how="inner")
    return work.store(project(members, "`group`", "node", weight="1").distinct())


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    index: HammingIndex = HammingIndex(),
    block_weight: int = BLOCK_WEIGHT,
    with_fingerprint: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents match if the Jaccard similarity of their word shingle sets is at least ``similarity``.
    Each connected component is identified by its smallest document ID, and that document is kept.
    A text shorter than ``shingle_words`` forms a single shingle. Texts without words (including nulls)
    and rows with a null ID match nothing and are kept. Duplicate rows all get the same result.
    Texts are compared in full, other columns are not read, and empty input produces empty output.

    Matches are tracked by ID, so different texts with the same ID may share a component that either one
    matches. ``with_fingerprint`` adds a hash of each row's text to distinguish such rows.

    Identical shingle sets are deduplicated first, and only texts in candidate clusters are read a second time.
    """
    if index.miss_chance(similarity) > MAX_FALSE_NEGATIVE_RATE:
        raise ValueError(
            f"a radius of {index.radius} in {index.symbols} symbols is too small for {similarity}"
        )
    texts = select_id_and_text(docs, id_column, text_column)
    exact_matcher = partial(
        _jaccard_matcher, Fraction(similarity).limit_denominator(10**6)
    )

    with ScratchDirectory(docs.sparkSession, "near_dedup") as work:
        compute_sketches = partial(_compute_signatures, index, shingle_words)
        sketch_schema = "doc_id long, fingerprint long, n_shingles long, digest binary, payload binary"
        fingerprinted = with_columns(texts, fingerprint=FINGERPRINT)
        sketches = work.store(
            map_texts(fingerprinted, compute_sketches, sketch_schema, SMALL_BATCH_BYTES)
        )
        eligible = project(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"),
            "digest",
            "payload",
            node="doc_id",
        )
        deduplicated = work.store(lowest_by(eligible, ["digest"], "node"))

        signatures = deduplicated.select("node", "payload")
        postings = index.postings(
            signatures.repartition(shuffle_partitions(docs.sparkSession), "node")
        )
        clusters = find_components_within_groups(
            _candidate_groups(postings, work),
            signatures,
            index.matcher,
            work,
            block_weight,
        )

        candidate_texts = texts.join(
            broadcast_if_small(project(clusters, "component", doc_id="node")), "doc_id"
        )
        shingle_schema = "`group` long, node long, weight long, payload binary"
        shingles = work.store(
            map_texts(
                candidate_texts,
                partial(_build_shingle_payloads, shingle_words),
                shingle_schema,
                SMALL_BATCH_BYTES,
            )
        )
        verified = find_components_within_groups(
            shingles.drop("payload"),
            shingles.select("node", "payload"),
            exact_matcher,
            work,
            block_weight,
        )

        digest_components = project(
            deduplicated.join(verified, "node", "left"),
            "digest",
            smallest="coalesce(component, node)",
        )
        component_expr = "IF(doc_id IS NULL, NULL, coalesce(smallest, doc_id))"
        labelled = lookup_join(
            sketches.drop("payload"), digest_components, ["digest"], spread_by="doc_id"
        )
        result = with_columns(
            labelled, component_id=component_expr, kept=f"doc_id <=> {component_expr}"
        )
        extra_columns = ["fingerprint"] if with_fingerprint else []
        return materialize(
            result.select(
                "doc_id", "n_shingles", "component_id", "kept", *extra_columns
            ),
            "near_duplicates",
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: object,
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``near_duplicates``, with all columns. Duplicate rows are kept once."""
    decisions = near_duplicates(
        docs,
        with_fingerprint=True,
        id_column=id_column,
        text_column=text_column,
        **options,
    )
    return filter_kept_rows(docs, decisions, FINGERPRINT, id_column, text_column)
