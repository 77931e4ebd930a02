"""Tests for the domain jobs and the full refresh: output tables, failure handling, resume and idempotency."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from banklake.errors import ForeignKeyViolationError, MissingInputError
from banklake.jobs import star
from banklake.jobs.loan_book import build_loan_book
from banklake.jobs.refresh import JOBS, STAGES, refresh
from banklake.plans import tables
from banklake.plans.bank import Bank
from banklake.queries import customers, sql
from banklake.sources.glossary import COLUMN_COMMENTS
from banklake.sources.lakehouse import Table
from banklake.sources.raw import SCHEMAS, RawData
from tests.support import (
    assert_same_rows,
    local_path,
    get_physical_plan,
    get_sql_reference,
)

TABLES_WITH_SQL = {
    table.name: table
    for job in JOBS.values()
    for table in job.tables
    if table.name in sql.names()
}
TABLES_WITH_SQL |= {
    "contract_indicators": tables.CONTRACT_MART,
    "crm_conversions": tables.CONVERSIONS,
}
MARTS = [
    table
    for table in TABLES_WITH_SQL.values()
    if table.name.endswith(("_mart", "_view"))
]


def test_jobs_depend_only_on_tables_from_earlier_stages():
    written_tables = set()
    for stage in STAGES:
        assert all(
            set(job.upstream) <= written_tables and set(job.blocks) <= set(job.tables)
            for job in stage
        )
        written_tables.update(table for job in stage for table in job.tables)


def test_job_failure_stops_refresh_after_current_stage(interrupted_refresh):
    completed_jobs = [
        name
        for name, job in JOBS.items()
        if job.quality in interrupted_refresh.versions_at_stop
    ]
    assert completed_jobs == [
        "customer_domain_build",
        "account_domain_build",
        "credit_domain_build",
    ]
    assert tables.CONTRACT_MART not in interrupted_refresh.versions_at_stop


def test_resumed_refresh_reruns_only_incomplete_jobs(interrupted_refresh):
    lake, versions_at_stop, _ = interrupted_refresh
    rebuilt_tables = {
        table
        for table, version in versions_at_stop.items()
        if lake.current(table).version != version
    }
    assert tables.CARDS in rebuilt_tables
    assert rebuilt_tables <= {*JOBS["card_domain_build"].tables, tables.CUSTOMER_VIEW}


@pytest.mark.parametrize("name", TABLES_WITH_SQL)
def test_stored_table_matches_sql_reference(built_lake, hostile_dir, name):
    expected = get_sql_reference(hostile_dir)[name]
    assert_same_rows(
        built_lake[TABLES_WITH_SQL[name]].selectExpr(*expected.column_names), expected
    )


def test_raw_files_are_registered_as_bronze_tables(spark, built_lake, hostile_dir):
    assert {
        table.name for table in spark.catalog.listTables(f"{built_lake.prefix}bronze")
    } == set(SCHEMAS)
    bronze_df = spark.table(built_lake.catalog_name(Table("bronze", "bank_customers")))
    assert_same_rows(
        bronze_df, get_sql_reference(hostile_dir).query("FROM bank_customers")
    )


def test_all_mart_columns_have_comments(built_lake):
    assert [
        column
        for mart in MARTS
        for column in built_lake[mart].columns
        if column not in COLUMN_COMMENTS
    ] == []


@pytest.mark.parametrize(
    "table", [tables.TRANSACTIONS, tables.CONTRACT_MART, tables.EVENT_MART], ids=str
)
def test_month_filter_prunes_partitions(spark, built_lake, table):
    month_df = spark.table(built_lake.catalog_name(table)).filter("month = '2026-06'")
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(month_df)
    assert month_df.count() == built_lake[table].filter("month = '2026-06'").count() > 0


def test_job_rerun_is_idempotent(spark, built_lake, copied_lake, hostile_dir):
    job = JOBS["transfer_domain_build"]
    refresh(RawData(spark, hostile_dir), copied_lake, only=[job.name])
    for table in (*job.tables, job.quality, tables.CUSTOMER_VIEW):
        assert (
            copied_lake.current(table).version == built_lake.current(table).version + 1
        )
        assert_same_rows(
            copied_lake[table].drop("processed_at"),
            built_lake[table].drop("processed_at"),
        )


def test_churn_job_fails_when_customer_view_is_missing_columns(
    spark, copied_lake, hostile_dir
):
    copied_lake.write(tables.CUSTOMER_VIEW, copied_lake[tables.BASE_VIEW])
    assert not JOBS["churn_domain_build"].is_built(copied_lake)
    with pytest.raises(MissingInputError, match="card_cluster"):
        JOBS["churn_domain_build"].run(RawData(spark, hostile_dir), copied_lake)


def test_star_schema_has_stable_keys_and_rejects_orphan_foreign_keys(
    spark, built_lake, lake, hostile_dir
):
    expected = get_sql_reference(hostile_dir)["dashboard_star_build"]
    assert_same_rows(star.build_star_schema(Bank(spark, hostile_dir), lake), expected)
    first_run_dfs = {table: lake[table] for table in lake.tables()}
    star.build_star_schema(Bank(spark, built_lake.root), lake)
    assert len(first_run_dfs) == 10
    for table, df in first_run_dfs.items():
        assert_same_rows(lake[table], df)

    lake.write(
        star.DIMENSIONS["channel"],
        lake[star.DIMENSIONS["channel"]].filter("channel <> 'APP'"),
    )
    with pytest.raises(ForeignKeyViolationError, match="channel key"):
        star.check_foreign_keys(lake)


def test_loan_book_is_partitioned_by_month_and_reconciles_with_kpis(
    spark, lake, tiny_dir
):
    loan_book_df = build_loan_book(Bank(spark, tiny_dir), lake)
    assert "2026-12" in lake.current(tables.LOAN_BOOK).partition_versions()
    kpi_totals = (
        lake[tables.LOAN_BOOK_KPIS].selectExpr("sum(contracts)", "sum(overdue)").first()
    )
    assert kpi_totals == loan_book_df.selectExpr("count(*)", "sum(overdue)").first()


@pytest.mark.parametrize("name", list(JOBS)[1:])
def test_job_reports_missing_upstream_tables(spark, lake, tiny_dir, name):
    with pytest.raises(MissingInputError, match=str(JOBS[name].upstream[0])):
        JOBS[name].run(RawData(spark, tiny_dir), lake)


def test_refresh_writes_nothing_when_raw_input_is_missing(
    spark, lake, tiny_dir, tmp_path
):
    for name in set(SCHEMAS) - {"digital_sessions"}:
        shutil.copyfile(
            Path(tiny_dir) / f"{name}.parquet", tmp_path / f"{name}.parquet"
        )
    with pytest.raises(MissingInputError, match="digital_sessions"):
        refresh(RawData(spark, str(tmp_path)), lake)
    assert not local_path(lake.root).exists()
