"""Tests comparing each query with its independent SQL reference on regular, edge-case, stored and empty tables."""

from __future__ import annotations

import re

import pytest

from banklake.queries import all_queries, builds, sql
from banklake.session import settings
from tests.support import assert_same_rows, get_sql_reference

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]

# These queries run entire jobs; test_jobs.py covers them on the other datasets.
JOB_QUERIES = [
    name for name in QUERIES_WITH_SQL if QUERIES[name].__module__ == builds.__name__
]
NON_JOB_QUERIES = [name for name in QUERIES_WITH_SQL if name not in JOB_QUERIES]
FULL_REFRESH_QUERIES = ("lakehouse_full_refresh",)

UNSCALABLE_OPERATOR_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")

# Results must not depend on the cluster's configuration.
NON_DEFAULT_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.mark.parametrize(
    "name", ["silver_transactions", "digital_event_mart", "executive_bank_kpis"]
)
def test_matches_sql_reference_with_non_default_session_settings(
    spark, hostile_dir, name
):
    with settings(spark, NON_DEFAULT_SESSION_SETTINGS):
        assert_same_rows(
            QUERIES[name](spark, hostile_dir), get_sql_reference(hostile_dir)[name]
        )


@pytest.mark.parametrize(
    "name", ["silver_customers", "silver_transactions", "customer_activity"]
)
def test_matches_sql_reference_on_edge_case_data_when_ranking_only_duplicates(
    spark, hostile_dir, name
):
    with settings(spark, {"spark.banklake.smallInputBytes": "0"}):
        assert_same_rows(
            QUERIES[name](spark, hostile_dir), get_sql_reference(hostile_dir)[name]
        )


def test_standalone_sql_statement_depends_only_on_raw_tables(tiny_dir):
    uncached_reference = get_sql_reference.__wrapped__(tiny_dir)
    expected = get_sql_reference(tiny_dir)["executive_dashboard"]
    assert_same_rows(
        uncached_reference.query(sql.build_statement("executive_dashboard")), expected
    )
