"""An interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998), trained with Spark.

Counting takes one shuffle per order. Tasks pre-aggregate the highest-order n-grams of their texts and
shuffle the partial counts as compressed payloads, partitioned into shards by n-gram hash. Each shard
merges its payloads, is written as a sorted array of hashes with their counts, and emits the input of the
next lower order: continuation counts for its suffixes and successor counts for its contexts. Sharding by
the hash of the whole n-gram avoids skew from frequent words and frequent n-grams. Nothing is pruned.

With very many shards, per-shard payloads would be tiny. Each payload then covers a range of shards, and
intermediate shuffle stages merge and split them further, so payloads stay large at any corpus size.

A text is tokenized as ``order - 1`` start tokens, its lower-cased words and one end token.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import lru_cache, partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from banklake.errors import MissingInputError
from banklake.llm.columns import text_or_empty
from banklake.llm.ragged import lengths_to_offsets, ragged_ranges, run_starts
from banklake.llm.task_files import create_file, map_file
from banklake.llm.tasks import (
    BatchColumns,
    map_batches,
    map_groups,
    map_texts,
    shuffle_partitions,
)
from banklake.llm.words import sequence_hashes, word_hashes
from banklake.operators.columns import with_columns, project
from banklake.sources.files import FileSystemClient

# Approximate amount of input text per shard. A task holds one shard's n-grams in memory.
SHARD_TEXT_BYTES = 12 * 2**20
COUNTING_BATCH_BYTES = 8 * 2**20
# Maximum number of payloads per batch. One shuffle stage covers 48 GB of text, and two cover 200 TB.
MAX_FAN_OUT = 4096
# Beyond this many shards, each task processes several shards sequentially.
MAX_TASKS = 2**16
# Half of the default Linux limit on memory mappings per process.
MAX_MAPPED_SHARDS = 32_768

START, END = np.uint64(1), np.uint64(2)
# Counts stored per n-gram: its raw count and its adjusted (Kneser-Ney) count; then, as a context, the sum of its
# successors' adjusted counts and how many of those are 1, 2 and 3+. The highest order stores only the raw count.
COUNT_COLUMNS = ("seen", "adjusted", "total", "once", "twice", "often")
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
PAYLOAD_SCHEMA = "shard int, size long, parcel binary"
# Model metadata, written after all shards.
SUMMARY_FILE = "model.json"


@dataclass(frozen=True)
class KneserNeyModel:
    """The shard location and summary statistics of a model."""

    folder: str
    order: int
    shards: int
    tokens: int = 0
    stored_bytes: int = 0
    # Discounts for counts of 1, 2 and 3+, for each order starting with unigrams.
    discounts: tuple[tuple[float, float, float], ...] = ()
    # The total, once, twice and often counts of the empty context.
    root: tuple[int, int, int, int] = (0, 0, 0, 0)

    @property
    def vocabulary(self) -> int:
        return sum(self.root[1:])

    @property
    def tasks(self) -> int:
        return min(self.shards, MAX_TASKS)

    def count_names(self, order: int) -> tuple[str, ...]:
        return COUNT_COLUMNS[:1] if order == self.order else COUNT_COLUMNS

    def shard_path(self, order: int, shard: int) -> str:
        return f"{self.folder}/order={order}/{shard:06d}.arrow"

    def mapped_shard(self, order: int, shard: int) -> list[np.ndarray]:
        """Return a shard's sorted hashes followed by its count columns, as views of its memory-mapped file."""
        return _cached_shard_loader(self)(order, shard)

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)

    def shard_bounds(
        self, hashes: np.ndarray, span: int = 1
    ) -> Iterator[tuple[int, slice]]:
        """Yield the first shard and row slice of each range of ``span`` shards. Hashes must be sorted by shard."""
        shard_ids = self.shards_of(hashes) // np.uint64(span) * np.uint64(span)
        bounds = pairwise([*run_starts(shard_ids).tolist(), len(shard_ids)])
        return ((int(shard_ids[start]), slice(start, end)) for start, end in bounds)


def padded_tokens(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated padded tokens, the positions to predict, and per-text offsets into those positions."""
    words = word_hashes(texts)
    target_positions = ragged_ranges(
        lengths_to_offsets(words.lengths + order)[:-1] + order - 1, words.lengths + 1
    )
    tokens = np.full(len(words.values) + len(texts) * order, START)
    tokens[target_positions.values] = np.insert(words.values, words.offsets[1:], END)
    return tokens, target_positions.values, target_positions.offsets


def _aggregate_ngram_counts(
    words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group n-grams (one per array column) by hash, and return their sorted hashes, words and summed counts."""
    hashes = sequence_hashes(words)
    sort_indices = np.argsort(hashes)
    starts = run_starts(hashes[sort_indices])
    sums = np.add.reduceat(
        counts.take(sort_indices, axis=1), starts, axis=1, dtype=np.uint64
    )
    return hashes[sort_indices[starts]], words.take(sort_indices[starts], axis=1), sums


def plan_shuffle_spans(shards: int, fan_out: int) -> list[int]:
    """Return the shards per payload at each shuffle stage, reaching 1 in the fewest stages of similar fan-out."""
    if fan_out < 2:
        raise ValueError("a batch has to be split into at least two parcels")
    num_stages = next(n for n in count(1) if fan_out**n >= shards)
    stage_fan_out = next(n for n in count(1) if n**num_stages >= shards)
    return [stage_fan_out**remaining for remaining in reversed(range(num_stages))]


def _serialize_ngrams(
    model: KneserNeyModel, span: int, words: np.ndarray, counts: np.ndarray
) -> BatchColumns:
    """Aggregate n-grams into one compressed payload per ``span`` shards. Frequent words repeat and compress well."""
    hashes, words, counts = _aggregate_ngram_counts(words, counts)
    shard_ids = []
    sizes = []
    payloads = []
    codec = pa.Codec("zstd", compression_level=3)
    for shard, rows in model.shard_bounds(hashes, span):
        shard_ids.append(shard)
        sizes.append(rows.stop - rows.start)
        payloads.append(
            codec.compress(np.vstack([words[:, rows], counts[:, rows]]), asbytes=True)
        )
    return shard_ids, sizes, payloads


def _deserialize_ngrams(
    model: KneserNeyModel, order: int, parcels: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a batch of payloads and return the words and counts of all their n-grams."""
    width = order + len(model.count_names(order))
    sizes = parcels["size"].to_pylist()
    ngrams = np.empty((width, sum(sizes)), np.uint64)
    for (start, end), payload in zip(
        pairwise(lengths_to_offsets(sizes).tolist()), parcels["parcel"]
    ):
        if end > start:
            decompressed = pa.decompress(
                payload.as_buffer(), 8 * width * (end - start), "zstd"
            )
            ngrams[:, start:end] = np.frombuffer(decompressed, np.uint64).reshape(
                width, -1
            )
    return ngrams[:order], ngrams[order:]


def _split_payloads(
    model: KneserNeyModel, order: int, span: int, parcels: pa.RecordBatch
) -> BatchColumns:
    return _serialize_ngrams(model, span, *_deserialize_ngrams(model, order, parcels))


def _shuffle_to_shards(
    parcels: DataFrame, model: KneserNeyModel, order: int, spans: list[int]
) -> DataFrame:
    """Shuffle and split payloads in stages until each belongs to a single shard.

    A range's payloads are salted across its shards, so each group handles one shard's worth of data. The
    salt comes from the source partition rather than the batch, so a retried task routes each n-gram the same way.
    """
    for span, next_span in pairwise(spans):
        salt_expr = f"pmod(spark_partition_id(), least({span}, {model.shards} - shard))"
        partitioned = with_columns(
            parcels, shard=f"shard + {salt_expr}"
        ).repartitionById(model.tasks, "shard")
        parcels = map_groups(
            partitioned.groupBy("shard"),
            partial(_split_payloads, model, order, next_span),
            PAYLOAD_SCHEMA,
        )
    return parcels


def _count_highest_order_ngrams(
    model: KneserNeyModel, span: int, batch: pa.RecordBatch
) -> BatchColumns:
    tokens, target_positions, _ = padded_tokens(batch["text"], model.order)
    words = np.stack(
        [tokens[target_positions - lag] for lag in reversed(range(model.order))]
    )
    return _serialize_ngrams(
        model, span, words, np.ones((1, len(target_positions)), np.uint8)
    )


def _lower_order_counts(
    words: np.ndarray, seen: np.ndarray, adjusted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the contributions of distinct n-grams to the ``COUNT_COLUMNS`` of their suffixes and contexts."""
    # Only START can precede START, so suffixes that begin with it use the raw count instead of the continuation count.
    _, suffixes, suffix_counts = _aggregate_ngram_counts(
        words[1:], np.stack([seen, np.where(words[1] == START, seen, 1)])
    )
    _, contexts, context_counts = _aggregate_ngram_counts(
        words[:-1], np.stack([adjusted, adjusted == 1, adjusted == 2, adjusted > 2])
    )
    counts = np.hstack(
        [
            np.pad(suffix_counts, ((0, 4), (0, 0))),
            np.pad(context_counts, ((2, 0), (0, 0))),
        ]
    )
    return np.hstack([suffixes, contexts]), counts


def _write_shard(
    model: KneserNeyModel, order: int, span: int, parcels: pa.RecordBatch
) -> BatchColumns:
    """Aggregate and write one shard, and return payloads for the next lower order. Retries write identical bytes."""
    hashes, words, counts = _aggregate_ngram_counts(
        *_deserialize_ngrams(model, order, parcels)
    )
    downcast_counts = {
        name: column.astype(np.min_scalar_type(column.max(initial=0)))
        for name, column in zip(COUNT_COLUMNS, counts)
    }
    shard_batch = pa.record_batch({"hash": hashes, **downcast_counts})
    with create_file(model.shard_path(order, parcels["shard"][0].as_py())) as file:
        with pa.ipc.new_file(file, shard_batch.schema) as writer:
            writer.write_batch(shard_batch)
    if order == 1:
        return [], [], []
    return _serialize_ngrams(
        model, span, *_lower_order_counts(words, counts[0], adjusted_counts(counts))
    )


def adjusted_counts(counts: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Return the Kneser-Ney adjusted counts, which equal the raw counts at the highest order."""
    return counts[1] if len(counts) > 1 else counts[0]


@lru_cache(maxsize=1)
def _cached_shard_loader(
    model: KneserNeyModel,
) -> Callable[[int, int], list[np.ndarray]]:
    """Return a loader that caches memory-mapped shards across tasks. Each worker caches one model at a time."""

    @lru_cache(maxsize=MAX_MAPPED_SHARDS)
    def load_shard(order: int, shard: int) -> list[np.ndarray]:
        with map_file(model.shard_path(order, shard)) as file:
            return [
                column.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0).columns
            ]

    return load_shard


def _compute_counts_of_counts(
    model: KneserNeyModel, shards: pa.RecordBatch
) -> Iterator[BatchColumns]:
    for shard in shards["id"].to_pylist():
        for order in range(1, model.order + 1):
            hashes, *counts = model.mapped_shard(order, shard)
            size_bytes = sum(column.nbytes for column in (hashes, *counts))
            histogram = np.bincount(
                np.minimum(adjusted_counts(counts), 5).astype(np.uint8), minlength=6
            )[1:]
            yield [
                [int(value)]
                for value in (
                    order,
                    size_bytes,
                    counts[0].sum(),
                    adjusted_counts(counts).sum(),
                    *histogram,
                )
            ]


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate Chen and Goodman's discounts from the numbers of n-grams with counts of 1 to 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    base_discount = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * base_discount * n2 / n1,
        2 - 3 * base_discount * n3 / n2,
        3 - 4 * base_discount * n4 / n3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def train_language_model(
    docs: DataFrame,
    folder: str,
    *,
    order: int = 3,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    fan_out: int = MAX_FAN_OUT,
    text_column: str = "text",
) -> KneserNeyModel:
    """Train a model on all texts and write it to ``folder``, which must be new and accessible to all executors.

    A null or empty text counts as one end token, and rows are not deduplicated. Each order above the
    second needs about three times the text size on disk for its shuffle data and shards.
    """
    spark = docs.sparkSession
    fs = FileSystemClient(docs.sparkSession, folder)
    if fs.has_data(folder):
        raise FileExistsError(folder)
    texts = docs.select(text_or_empty(text_column).alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    model = KneserNeyModel(fs.root, order, text_bytes // shard_text_bytes + 1)
    shard_ids = spark.range(
        model.shards, numPartitions=min(model.shards, shuffle_partitions(spark))
    )
    # Empty payloads ensure that every shard is written, even if it has no n-grams.
    empty_payloads = project(
        shard_ids, shard="CAST(id AS INT)", size="0L", parcel="X''"
    ).coalesce(1)

    spans = plan_shuffle_spans(model.shards, fan_out)
    payloads = map_texts(
        texts,
        partial(_count_highest_order_ngrams, model, spans[0]),
        PAYLOAD_SCHEMA,
        COUNTING_BATCH_BYTES,
    )
    for ngram_order in range(order, 0, -1):
        shard_payloads = _shuffle_to_shards(payloads, model, ngram_order, spans).union(
            empty_payloads
        )
        partitioned = shard_payloads.repartitionById(model.tasks, "shard")
        payloads = map_groups(
            partitioned.groupBy("shard"),
            partial(_write_shard, model, ngram_order, spans[0]),
            PAYLOAD_SCHEMA,
        )
    payloads.write.format("noop").mode("append").save()

    stat_columns = ["size", "seen", "adjusted", "n1", "n2", "n3", "n4", "more"]
    schema = ", ".join(f"{name} long" for name in ["level", *stat_columns])
    grouped_stats = map_batches(
        shard_ids, partial(_compute_counts_of_counts, model), schema
    ).groupBy("level")
    order_stats = sorted(
        grouped_stats.agg(*(F.sum(name).alias(name) for name in stat_columns)).collect()
    )
    unigram_stats = order_stats[0]
    model = replace(
        model,
        tokens=unigram_stats.seen,
        stored_bytes=sum(row.size for row in order_stats),
        discounts=tuple(
            estimate_discounts(row.n1, row.n2, row.n3, row.n4) for row in order_stats
        ),
        root=(
            unigram_stats.adjusted,
            unigram_stats.n1,
            unigram_stats.n2,
            unigram_stats.n3 + unigram_stats.n4 + unigram_stats.more,
        ),
    )
    fs.write_new_text(f"{fs.root}/{SUMMARY_FILE}", json.dumps(asdict(model)))
    return model


def load_language_model(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load a model trained in or copied to ``folder``. Raise ``MissingInputError`` if training did not finish."""
    fs = FileSystemClient(spark, folder)
    path = f"{fs.root}/{SUMMARY_FILE}"
    if not fs.is_file(path):
        raise MissingInputError(f"{folder} holds no finished language model")
    model = KneserNeyModel(**json.loads(fs.read_text(path)))
    return replace(
        model,
        folder=fs.root,
        discounts=tuple(map(tuple, model.discounts)),
        root=tuple(model.root),
    )
