"""Build packed training sequences from raw documents: quality filtering, exact and near deduplication, packing.

Each stage consumes the previous stage's output. Results are written as Parquet to the cluster's shared
directory and read back, so losing an executor never forces an earlier stage to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.llm.exact_dedup import drop_exact_duplicates
from banklake.llm.near_dedup import drop_near_duplicates
from banklake.llm.packing import estimate_group_count, tokenize_and_split, pack_pieces
from banklake.llm.quality import drop_low_quality, fit_quality_model
from banklake.llm.queries import END_OF_DOCUMENT_ID, WORD_TOKENIZER, read_table
from banklake.llm.tasks import avoid_vectored_reads
from banklake.llm.tokens import tokenizer_file
from banklake.operators.columns import with_columns
from banklake.sources.scratch import ScratchDirectory, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``labels`` and drop documents scoring below 0.5. Without labels, keep all."""
    avoid_vectored_reads(spark)
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null and empty texts are equal."""
    avoid_vectored_reads(spark)
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents match at a five-word shingle similarity of at least 0.8. Documents with no words are kept.
    """
    avoid_vectored_reads(spark)
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids and position in a 4,096-token sequence.

    An empty text yields only the end-of-document token.
    """
    avoid_vectored_reads(spark)
    chunks_df = tokenize_and_split(
        docs, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return with_columns(
        pack_pieces(chunks_df, estimate_group_count(docs)), ids_crc32="crc32(ids)"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Only the final output remains in the shared directory."""
    *filter_stages, (final_stage_name, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchDirectory(spark, "corpus") as scratch_dir:
        for _, stage in filter_stages:
            docs = scratch_dir.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_stage_name)
