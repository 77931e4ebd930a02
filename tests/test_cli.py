"""Tests for the CLI, run in the shared test Spark session."""

from __future__ import annotations

import csv

import pytest

from banklake.cli import main
from banklake.plans import tables
from banklake.sources.lakehouse import Lakehouse
from tests.support import assert_same_rows, collect_by_key, get_sql_reference


def build_lake_args(lake: Lakehouse) -> list[str]:
    return ["--lake", lake.root, "--prefix", lake.prefix]


def read_export(path) -> list[dict]:
    with path.open(encoding="utf-8-sig", newline="") as file:
        return list(csv.DictReader(file))


@pytest.mark.parametrize(
    ("kind", "entry"),
    [
        ("jobs", "card_domain_build"),
        ("queries", "vintage_curves"),
        ("reports", "churn_bands"),
    ],
)
def test_list_describes_jobs_queries_and_reports(capsys, kind, entry):
    assert main(["list", kind]) == 0
    assert f"\n{entry}: " in capsys.readouterr().out


def test_refresh_runs_selected_job_as_of_reporting_date(lake, tiny_dir, capsys):
    options = ["--job", "customer_domain_build", "--reporting-date", "2027-01-10"]
    assert main(["refresh", "--raw", tiny_dir, *build_lake_args(lake), *options]) == 0
    assert "raw_customers" in capsys.readouterr().out
    year_end_rows = get_sql_reference(tiny_dir)["customer_360_base"].to_pylist()
    days = collect_by_key(lake[tables.BASE_VIEW], "customer_id", "days_registered")
    assert {
        days[row["customer_id"]] - row["days_registered"]
        for row in year_end_rows
        if row["days_registered"]
    } == {10}


def test_refresh_fails_and_reports_missing_input(lake, tiny_dir, capsys):
    assert (
        main(
            [
                "refresh",
                "--raw",
                tiny_dir,
                *build_lake_args(lake),
                "--job",
                "card_domain_build",
            ]
        )
        == 1
    )
    assert "silver.silver_customers" in capsys.readouterr().err


def test_query_fails_and_reports_missing_raw_table(spark, tmp_path, capsys):
    assert main(["query", "customer_crm", "--raw", str(tmp_path)]) == 1
    assert "crm_offers.parquet" in capsys.readouterr().err


def test_query_writes_its_result(spark, tiny_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "first_settlements",
                "--raw",
                tiny_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        get_sql_reference(tiny_dir)["first_settlements"],
    )


def test_query_derives_missing_tables_as_of_lakehouse_reporting_date(
    spark, lake, tiny_dir, tmp_path
):
    options = ["--job", "customer_domain_build", "--reporting-date", "2026-06-30"]
    assert main(["refresh", "--raw", tiny_dir, *build_lake_args(lake), *options]) == 0
    assert (
        main(
            [
                "query",
                "silver_transactions",
                "--lake",
                lake.root,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    valid_df = spark.read.parquet(str(tmp_path / "out")).where("is_valid")
    assert valid_df.selectExpr("max(month)").first()[0] == "2026-06"


def test_stream_processes_available_files_and_stops(lake, tiny_dir):
    assert (
        main(["stream", "app-health", "--raw", tiny_dir, *build_lake_args(lake)]) == 0
    )
    assert_same_rows(
        lake[tables.APP_HEALTH], get_sql_reference(tiny_dir)["stream_app_health"]
    )


def test_report_prints_all_and_exports_the_last(built_lake, tmp_path, capsys):
    assert (
        main(
            [
                "report",
                "next_action_mix",
                "churn_bands",
                *build_lake_args(built_lake),
                "--csv",
                str(tmp_path / "a.csv"),
            ]
        )
        == 0
    )
    assert "RETENCAO" in capsys.readouterr().out
    assert (
        sum(int(row["customers"]) for row in read_export(tmp_path / "a.csv"))
        == built_lake[tables.CUSTOMERS].count()
    )


def test_sql_exposes_layers_as_databases(built_lake, tmp_path, capsys):
    sql_file = tmp_path / "count.sql"
    sql_file.write_text(
        f"-- one row\nSELECT 'rows=' || count(*) FROM {built_lake.prefix}gold.executive_bank_kpis;"
    )
    assert main(["sql", str(sql_file), *build_lake_args(built_lake)]) == 0
    assert "rows=1" in capsys.readouterr().out


def test_export_writes_recommended_base_in_rank_order(
    built_lake, hostile_dir, tmp_path
):
    assert (
        main(
            [
                "export",
                "recommended-base",
                str(tmp_path / "base.csv"),
                *build_lake_args(built_lake),
            ]
        )
        == 0
    )
    expected = (
        get_sql_reference(hostile_dir)["executive_export"]
        .sort_by("list_rank")["customer_id"]
        .to_pylist()
    )
    assert [
        int(row["customer_id"]) for row in read_export(tmp_path / "base.csv")
    ] == expected


def test_export_partitions_findings_by_issue_and_writes_summary(
    built_lake, hostile_dir, tmp_path
):
    assert (
        main(["export", "reconciliation", str(tmp_path), *build_lake_args(built_lake)])
        == 0
    )
    expected = (
        get_sql_reference(hostile_dir)["contract_reconciliation"]
        .to_pandas()
        .groupby("issue")
        .findings.sum()
    )
    assert {
        row["issue"]: int(row["findings"])
        for row in read_export(tmp_path / "summary.csv")
    } == expected.to_dict()
    assert {partition.name for partition in tmp_path.glob("findings/issue=*")} == {
        f"issue={name}" for name in expected.index
    }
