"""Tests for streaming exact deduplication against a brute-force grouping by full text."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from banklake.llm import exact_dedup, queries, statements
from banklake.llm.exact_dedup import (
    DedupStream,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.llm.support import EDGE_CASE_TEXTS, lowercase_ascii, documents, run_statement
from tests.support import assert_same_rows


def brute_force_exact_dedup(rows: list[tuple]) -> Counter:
    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if lowercase_ascii(other_text) == lowercase_ascii(text)
        ]
        keep_id = max(
            (match_id for match_id in matching_ids if match_id is not None),
            default=None,
        )
        return (
            doc_id,
            keep_id,
            len(matching_ids),
            doc_id == keep_id,
            sha256(lowercase_ascii(text).encode()).hexdigest(),
        )

    return Counter(build_expected_row(*row) for row in rows)


def write_documents(path, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(dict(zip(("doc_id", "text"), zip(*rows)))), path)


def test_edge_case_rows_are_grouped_by_ascii_lowercased_text(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (40, "Été"),
        (41, "été"),
        (42, "éTé"),
        (42, "éTé"),
        (None, "X"),
        (None, "alone"),
    ]
    rows += [(100 + i, "a third of all rows") for i in range(300)]
    source = f"{tmp_path}/odd name+100%"
    documents(spark, rows).write.parquet(source)
    assert Counter(
        map(tuple, exact_duplicates(spark, source).collect())
    ) == brute_force_exact_dedup(rows)


def test_stream_recovers_state_after_failure_and_resolves_hash_collisions(
    spark, tmp_path
):
    initial_rows = [(50 + i, f"text {i % 30}") for i in range(40)]
    new_rows = [(i * 20 + 1000 * (i > 2), f"TEXT {i * 7}") for i in range(8)]

    def create_stream() -> DedupStream:
        return DedupStream(spark, f"{tmp_path}/in", f"{tmp_path}/dedup", digest_chars=1)

    write_documents(tmp_path / "in" / "b.parquet", initial_rows)
    create_stream().catch_up()
    assert Counter(
        map(tuple, create_stream().decisions().collect())
    ) == brute_force_exact_dedup(initial_rows)
    assert list((tmp_path / "dedup/checkpoints/state").rglob("*.changelog"))

    write_documents(tmp_path / "in" / "a.parquet", new_rows)
    original_check_hits = DedupStream._check_hits

    def check_then_fail(*args: object) -> None:
        original_check_hits(*args)
        raise OSError("storage is down")

    with patch.object(DedupStream, "_check_hits", check_then_fail), pytest.raises(
        Exception, match="storage is down"
    ):
        create_stream().catch_up()
    create_stream().catch_up()
    assert Counter(
        map(tuple, create_stream().decisions().collect())
    ) == brute_force_exact_dedup(initial_rows + new_rows)


def test_fetches_only_duplicate_texts_across_multiple_scans(
    spark, tmp_path, at_scale, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "BITMAP_WORDS_PER_SCAN", 7)
    rows = [
        (doc_id, "copied" if doc_id % 3 == 0 else f"text {doc_id % 440}")
        for doc_id in range(450)
    ]
    for part in range(3):
        write_documents(
            tmp_path / "in" / f"{part}.parquet", rows[150 * part : 150 * (part + 1)]
        )
    original_fetch = DedupStream._fetch
    fetch_counts = Counter()

    def fetch_spy(*args: object):
        texts_df = original_fetch(*args)
        fetch_counts.update(row.text for row in texts_df.collect())
        return texts_df

    monkeypatch.setattr(DedupStream, "_fetch", fetch_spy)
    assert Counter(
        map(tuple, exact_duplicates(spark, f"{tmp_path}/in").collect())
    ) == brute_force_exact_dedup(rows)
    assert fetch_counts == {
        text: count
        for text, count in Counter(text for _, text in rows).items()
        if count > 1
    }


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(
        spark, [(1, "a"), (2, "A"), (2, "A"), (3, None), (4, ""), (5, "b"), (None, "c")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, 4, 5, None]
    )


def test_texts_with_same_id_are_deduplicated_independently(spark):
    rows = [
        (1, "copied"),
        (1, "own"),
        (2, "Copied"),
        (3, "left"),
        (3, "right"),
        (3, "right"),
        (4, None),
        (4, "last"),
    ]
    docs = documents(spark, rows).withColumnsRenamed(
        {"doc_id": "key", "text": "main text"}
    )
    deduped_df = drop_exact_duplicates(docs, id_column="key", text_column="main text")
    assert deduped_df.columns == docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(set(rows[1:]))


def test_only_unmodified_full_parquet_scans_are_streamed_in_place(spark, tmp_path):
    partition_dir = tmp_path / "in" / "day=1"
    write_documents(partition_dir / "a.parquet", [(1, "a"), (2, "A")])
    stale_df = spark.read.parquet(str(partition_dir))
    write_documents(partition_dir / "b.parquet", [(3, "a"), (4, "b")])
    full_df = spark.read.parquet(str(partition_dir))
    with patch.object(
        exact_dedup, "exact_duplicates", wraps=exact_duplicates
    ) as dedup_spy:
        assert sorted(map(tuple, drop_exact_duplicates(full_df).collect())) == [
            (3, "a"),
            (4, "b"),
        ]
    assert dedup_spy.call_args.args[1] == f"file:{partition_dir}"

    ineligible_dfs = [
        stale_df,
        full_df.filter("doc_id < 3"),
        full_df.selectExpr("doc_id", "upper(text) AS text"),
        spark.read.parquet(str(partition_dir), pathGlobFilter="a*"),
        spark.read.parquet(f"{partition_dir}/a.parquet", f"{partition_dir}/b.parquet"),
        spark.read.parquet(str(partition_dir.parent)),
    ]
    assert list(map(exact_dedup._parquet_source, ineligible_dfs)) == [None] * len(
        ineligible_dfs
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_statement(statements.EXACT_DUPLICATE_GROUPS, small_dir, "documents")
    assert_same_rows(queries.exact_duplicate_groups(spark, small_dir), expected)
