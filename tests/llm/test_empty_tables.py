"""Tests that every corpus query handles empty input tables."""

from __future__ import annotations

import inspect

import pytest

from banklake.llm import queries
from tests.support import make_df

SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
}


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, []).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, no_rows, name):
    assert QUERIES[name](spark, no_rows).collect() == []
