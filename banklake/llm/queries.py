"""Run each operator on a directory of ``documents``, ``labels``, ``embeddings`` and ``pages`` Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.llm.exact_dedup import exact_duplicates
from banklake.llm.kneser_ney import train_language_model
from banklake.llm.near_dedup import near_duplicates
from banklake.llm.packing import estimate_group_count, tokenize_and_split, pack_pieces
from banklake.llm.perplexity import score_texts
from banklake.llm.quality import fit_quality_model, score_quality
from banklake.llm.search import build_index, top_k_inner_products
from banklake.llm.sentence_pieces import encode_pieces
from banklake.llm.token_counts import count_section_tokens
from banklake.llm.tokens import tokenizer_file
from banklake.llm.url_filter import Rule, classify_urls
from banklake.llm.warc_reader import read_warc
from banklake.llm.warc_writer import PAGE_ID_FIELD, base32_sha1, write_warc
from banklake.operators.columns import with_columns, project
from banklake.operators.skew import salted_join
from banklake.sources.scratch import ScratchDirectory, materialize

# File names relative to TOKENIZER_DIR.
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(num_folds: int, fold: int) -> str:
    return f"crc32(CAST(doc_id AS STRING)) % {num_folds} <=> {fold}"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, after quantising to steps of 1/256."""
    finite_embeddings = read_table(spark, data_dir, "embeddings").filter(
        "forall(embedding, x -> abs(x) < double('inf'))"
    )
    vectors = project(
        finite_embeddings,
        "vec_id",
        vector="transform(embedding, x -> floor(256 * CAST(x AS DOUBLE)))",
    )
    return top_k_inner_products(
        vectors.filter("vec_id % 50 = 0"), build_index(vectors), 5, exclude_own_id=True
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id to keep, ignoring ASCII case."""
    return exact_duplicates(spark, f"{data_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking texts with a word-bigram similarity of at least 0.8."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2, similarity=0.8
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    piece_metadata = pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_pieces(piece_metadata, estimate_group_count(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(3, 1)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT ({is_held_out})")
    )
    scored = score_quality(docs.select("doc_id", "text"), model)
    return project(
        scored,
        "doc_id",
        held_out=is_held_out,
        score="score",
        predicted="CAST(score >= 0.5 AS INT)",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, applying the rules or generalising them to similar URLs."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back their metadata, resolving revisit records to the original payload."""
    with ScratchDirectory(spark, "archives") as scratch_dir:
        records = read_warc(
            write_warc(read_table(spark, data_dir, "pages"), scratch_dir.path)
        )
        record_metadata = project(
            records,
            "record_type",
            page_id=f"CAST(fields['{PAGE_ID_FIELD.lower()}'] AS BIGINT)",
            holder="coalesce(fields['warc-refers-to'], record_id)",
            payload_bytes="CAST(length(payload) AS BIGINT)",
            sha1="sha1(payload)",
        )
        record_metadata = materialize(record_metadata, "archived_pages")
    responses = record_metadata.filter("record_type = 'response'")
    payloads = project(
        responses, "holder", "payload_bytes", "sha1", original="page_id"
    ).distinct()
    pages = salted_join(
        record_metadata.select("page_id", "record_type", "holder"),
        payloads,
        ["holder"],
        spread_by="page_id",
    )
    pages = with_columns(
        pages,
        payload_digest=base32_sha1("sha1"),
        refers_to="IF(record_type = 'revisit', original, NULL)",
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the byte-level tokens in each document's title line and in each line of its body."""
    return count_section_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_RANKS)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under an unpruned word bigram model trained with 1/7 held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(7, 2)
    with ScratchDirectory(spark, "language_model") as scratch_dir:
        model = train_language_model(
            docs.filter(f"NOT ({is_held_out})"), scratch_dir.path, order=2
        )
        scores = materialize(score_texts(docs, model), "language_model_scores")
    return with_columns(
        scores, held_out=is_held_out, train_tokens=f"{model.tokens}L"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL)
    )
