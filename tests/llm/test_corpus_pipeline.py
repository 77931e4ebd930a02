"""Tests for the corpus pipeline, with each stage run on the output of the previous one."""

from __future__ import annotations

import corpus_pipeline
from banklake.session import settings
from banklake.sources.scratch import materialize
from tests.llm.support import documents, generate_text
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean = {
        doc_id: generate_text(doc_id, 20_000 if doc_id == 9 else 300)
        for doc_id in range(60)
    }
    # Synthetic spam: prose with symbols after every word.
    spam = {
        doc_id: generate_text(doc_id, 300).replace(" ", "$$$ ")
        for doc_id in range(100, 130)
    }
    duplicates = {
        200: clean[0].replace("t", "T"),
        201: clean[1] + " One more line.",
        202: None,
        203: "",
    }
    labels = [
        *((doc_id, 1) for doc_id in [*range(40), 202, 203]),
        *((doc_id, 0) for doc_id in range(100, 120)),
    ]
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, [*(clean | spam | duplicates).items(), (5, clean[5])])

    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == columns
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [
        sorted([*clean, 5, *duplicates]),
        [*range(1, 60), 200, 201, 203],
        [*range(1, 60), 200, 203],
    ]

    pieces = corpus_pipeline.pack_documents(spark, docs, str(tmp_path)).collect()
    assert (
        sorted(piece.doc_id for piece in pieces if piece.start == 0) == ids_by_stage[-1]
    )
    assert sum(len(piece.ids) for piece in pieces) == 4 * sum(
        piece.doc_tokens for piece in pieces if piece.start == 0
    )


def test_empty_tables_produce_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_vectored_io_is_disabled_for_mounted_files_unless_configured(spark, tmp_path):
    conf_key = "parquet.hadoop.vectored.io.enabled"
    docs = documents(spark, [(1, "some text")])
    spark.conf.unset(conf_key)
    for overrides, expected in (
        ({conf_key: "true"}, "true"),
        ({f"spark.hadoop.{conf_key}": "true"}, None),
        ({}, "false"),
    ):
        with settings(spark, overrides):
            corpus_pipeline.pack_documents(spark, docs, str(tmp_path))
            assert spark.conf.get(conf_key, None) == expected
