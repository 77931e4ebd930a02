"""Tests for the scans and shuffles in the physical plans."""

from __future__ import annotations

import re
from collections import Counter
from unittest.mock import patch

import pytest

from banklake.domains import accounts, customers, digital, movements
from banklake.jobs.refresh import JOBS
from banklake.operators.latest import deduplicate
from banklake.queries import all_queries
from banklake.session import settings
from banklake.sources.raw import RawData
from tests.support import local_path, get_physical_plan

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, tiny_dir):
    def explain(name: str) -> str:
        explain_conf = {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with settings(spark, explain_conf):
            return get_physical_plan(QUERIES[name](spark, tiny_dir))

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def get_shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("transaction_monthly_kpis", {"description", "account_id", "customer_id"}),
        ("customer_credit", {"payments", "contacts", "transfer", "full_name"}),
        ("digital_monthly_kpis", {"event_log"}),
        ("churn_mart", {"description", "email", "limit_history", "event_log"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    scanned_columns = get_scanned_columns(plan_of(name))
    assert scanned_columns and not scanned_columns & unread


def test_filters_are_pushed_down(plan_of):
    assert "EqualTo(kind,ACCOUNT)" in plan_of("silver_accounts")
    assert "GreaterThan(days_past_due,90)" in plan_of("vintage_curves")


def test_duplicates_are_dropped_map_side_before_shuffle(plan_of):
    plan = plan_of("transaction_monthly_kpis")
    assert re.search(
        r"Exchange hashpartitioning\(transaction_id.*\n.*WindowGroupLimit.*Partial",
        plan,
    )
    assert get_shuffle_keys(plan) == ["month", "transaction_id"]


@pytest.mark.parametrize(
    "name", ["settlement_schedule", "payment_reconciliation", "session_event_check"]
)
def test_nested_array_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def get_shuffled_columns(df) -> list[str]:
    """Return the input columns of each shuffle."""
    return re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df, "formatted")
    )


@pytest.mark.parametrize(
    ("name", "wide"),
    [("silver_transactions", "description"), ("silver_card_purchases", "category")],
)
def test_wide_movements_are_shuffled_once_even_without_broadcasts(
    spark, tiny_dir, at_scale, name, wide
):
    assert (
        sum(
            f"{wide}#" in columns
            for columns in get_shuffled_columns(QUERIES[name](spark, tiny_dir))
        )
        == 1
    )


@pytest.mark.parametrize("name", ["digital_event_mart", "app_errors"])
def test_events_are_not_shuffled_after_explode(spark, tiny_dir, at_scale, name):
    post_explode_plan, explode_node, _ = get_physical_plan(
        QUERIES[name](spark, tiny_dir)
    ).partition("Generate posexplode")
    assert explode_node and "Exchange" not in post_explode_plan


def test_executive_kpis_scan_each_fact_table_once_per_kpi_group(plan_of):
    scan_counts = Counter(re.findall(r"(\w+)\.parquet", plan_of("executive_bank_kpis")))
    assert {table: count for table, count in scan_counts.items() if count > 1} == {
        "holdings": 2,
        "loan_contracts": 3,
    }


def test_warehouse_publish_deduplicates_each_table_once(spark, tiny_dir):
    with (
        patch.object(movements, "deduplicate", wraps=deduplicate) as movements_spy,
        patch.object(customers, "deduplicate", wraps=deduplicate) as customers_spy,
    ):
        QUERIES["warehouse_publish"](spark, tiny_dir)
    assert (movements_spy.call_count, customers_spy.call_count) == (2, 1)


def test_customer_feeds_are_scanned_once(plan_of):
    assert plan_of("customer_profile").count("customer_feeds.parquet") == 1


def test_quality_counts_scan_each_table_once(spark, built_lake, hostile_dir):
    count_dfs = JOBS["card_domain_build"].count(RawData(spark, hostile_dir), built_lake)
    assert [get_physical_plan(df).count("FileScan") for df in count_dfs] == [1] * 7


@pytest.mark.parametrize(
    "name", ["fading_customers", "executive_bank_kpis", "approx_ticket_quantiles"]
)
def test_query_on_stored_layers_does_not_repeat_cleaning(spark, built_lake, name):
    result_df = QUERIES[name](spark, built_lake.root)
    assert all(
        local_path(file).is_relative_to(local_path(built_lake.root))
        for file in result_df.inputFiles()
    )
    assert not {"transaction_id", "tax_id_hash"} & set(
        get_shuffle_keys(get_physical_plan(result_df))
    )


def test_fading_customers_query_scans_only_recent_partitions(spark, built_lake):
    plan = get_physical_plan(QUERIES["fading_customers"](spark, built_lake.root))
    assert re.search(r"PartitionFilters: \[.*month#\d+ >= 2026-07", plan)


def test_customer_month_counts_and_totals_share_one_shuffle(spark, tiny_dir):
    raw = RawData(spark, tiny_dir)
    transactions_df = movements.clean_movements(
        raw["account_transactions"], movements.TRANSACTION
    )
    sessions_df = digital.flatten_sessions(raw["digital_sessions"])
    for agg_df in (
        accounts.aggregate_transactions_by_customer(transactions_df),
        digital.customer_digital(sessions_df),
    ):
        assert get_shuffle_keys(get_physical_plan(agg_df)).count("customer_id") == 1
