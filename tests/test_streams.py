"""Tests for streaming and incremental loads, using synthetic late, duplicate and out-of-order data."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from banklake.plans.tables import APP_HEALTH, DAILY_CARD_SPEND, PURCHASES, TRANSACTIONS
from banklake.queries.accounts import transaction_monthly_kpis
from banklake.sources.raw import RawData
from banklake.streaming.deliveries import (
    TriggerConfig,
    track_app_health,
    track_card_spend,
    upsert_transactions,
)
from tests.support import collect_by_key, failing_write, write_raw_file


def make_transaction_row(
    record_id: int | None,
    month: int | None,
    amount: float,
    ingestion_day: int,
    **others: object,
) -> dict:
    """Build a transaction or purchase row dated the first of ``month`` in 2026 and ingested in December."""
    return {
        "transaction_id": record_id,
        "purchase_id": record_id,
        "occurred_at": month and datetime(2026, month, 1),
        "amount": amount,
        "status": "EFETIVADA",
        "ingested_at": datetime(2026, 12, ingestion_day),
        "source_file": "a",
        **others,
    }


def make_purchase_row(*args: object, **others: object) -> dict:
    return make_transaction_row(
        *args, **{"status": "APROVADA", "channel": " app", **others}
    )


@pytest.fixture
def raw(spark, tmp_path) -> RawData:
    return RawData(spark, str(tmp_path))


@pytest.fixture
def deliver(tmp_path):
    def add_file(table: str, *rows: dict) -> None:
        table_dir = tmp_path / f"{table}.parquet"
        write_raw_file(
            table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet",
            table,
            list(rows),
        )

    return add_file


def test_upsert_keeps_latest_record_across_batches_and_restarts(raw, lake, deliver):
    initial_rows = [
        make_transaction_row(1, 1, 10, 5),
        make_transaction_row(2, 1, 20, 5),
        make_transaction_row(3, None, 30, 5),
        make_transaction_row(None, 1, 99, 5),
    ]
    deliver("account_transactions", *initial_rows)
    upsert_transactions(raw, lake).awaitTermination()

    deliver(
        "account_transactions",
        make_transaction_row(1, 2, 11, 4),
        make_transaction_row(2, 2, 21, 5, source_file="b"),
        make_transaction_row(4, 3, 4, 1),
    )
    deliver("account_transactions", *initial_rows)
    upsert_transactions(raw, lake, TriggerConfig(files_per_batch=1)).awaitTermination()

    assert sorted(
        lake[TRANSACTIONS].select("transaction_id", "month", "amount").collect()
    ) == [
        (1, "2026-01", 10),
        (2, "2026-02", 21),
        (3, None, 30),
        (4, "2026-03", 4),
    ]
    assert lake.current(TRANSACTIONS).version == 2


def test_corrections_reverse_card_spend_after_mid_batch_failure(raw, lake, deliver):
    deliver(
        "card_purchases",
        make_purchase_row(1, 1, 10, 1),
        make_purchase_row(2, 1, 20, 1),
        make_purchase_row(3, 2, 40, 1),
        make_purchase_row(4, 6, 5, 1),
    )
    track_card_spend(raw, lake).awaitTermination()

    deliver(
        "card_purchases",
        make_purchase_row(2, 1, 20, 2, status="ESTORNADA"),
        make_purchase_row(3, 4, 41, 2, channel=None),
    )
    with failing_write(DAILY_CARD_SPEND), pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        track_card_spend(raw, lake).awaitTermination()
    track_card_spend(raw, lake).awaitTermination()

    assert sorted(lake[DAILY_CARD_SPEND].drop("period").collect()) == [
        (date(2026, 1, 1), "APP", 1, 10),
        (date(2026, 4, 1), None, 1, 41),
        (date(2026, 6, 1), "APP", 1, 5),
    ]


def test_batch_rewrites_only_affected_daily_partitions(raw, lake, deliver):
    def make_november_purchase(purchase_id: int, day: int, ingestion_day: int) -> dict:
        return make_purchase_row(
            purchase_id, 11, 10, ingestion_day, occurred_at=datetime(2026, 11, day)
        )

    deliver(
        "card_purchases",
        make_november_purchase(1, 5, 1),
        make_november_purchase(2, 6, 1),
        make_november_purchase(3, 7, 1),
    )
    track_card_spend(raw, lake).awaitTermination()
    deliver("card_purchases", make_november_purchase(2, 7, 2))
    track_card_spend(raw, lake).awaitTermination()

    assert lake.current(PURCHASES).partition_versions() == {
        "2026-11-05": 1,
        "2026-11-07": 2,
    }
    assert [
        directory.rpartition("=")[2] for directory in lake.superseded(PURCHASES)
    ] == ["2026-11-06", "2026-11-07"]
    assert collect_by_key(lake[DAILY_CARD_SPEND], "purchase_date", "purchases") == {
        date(2026, 11, 5): 1,
        date(2026, 11, 7): 2,
    }


def test_rows_streamed_into_existing_lakehouse_are_flagged_and_queryable(
    spark, raw, copied_lake, deliver
):
    initial_count = copied_lake[TRANSACTIONS].count()
    deliver(
        "account_transactions",
        make_transaction_row(-1, 11, 10, 5, account_id=-7),
        make_transaction_row(-2, 3, 10, 5),
    )
    upsert_transactions(raw, copied_lake).awaitTermination()
    streamed_df = copied_lake[TRANSACTIONS].filter("transaction_id < 0")
    assert collect_by_key(
        streamed_df, "transaction_id", "account_orphan", "deliveries"
    ) == {-1: (True, 1), -2: (True, 1)}
    assert (
        transaction_monthly_kpis(spark, copied_lake.root)
        .groupBy()
        .sum("transactions")
        .first()[0]
        == initial_count + 2
    )


def test_late_sessions_are_counted_once_after_batch_retry(raw, lake, deliver):
    def make_session_row(month_and_day: int, status: str, *severities: str) -> dict:
        errors = [{"name": "ERRO_APP", "severity": severity} for severity in severities]
        return {
            "started_at": datetime(2026, month_and_day, month_and_day),
            "status": status,
            "event_log": errors or None,
        }

    deliver(
        "digital_sessions",
        make_session_row(1, "CONCLUIDA"),
        make_session_row(12, "ABANDONADA"),
    )
    track_app_health(raw, lake).awaitTermination()
    deliver("digital_sessions", make_session_row(1, "ERRO", "ALTA", "BAIXA"))
    with failing_write(APP_HEALTH), pytest.raises(StreamingQueryException):
        track_app_health(raw, lake).awaitTermination()
    track_app_health(raw, lake).awaitTermination()

    metrics_by_date = collect_by_key(
        lake[APP_HEALTH],
        "session_date",
        "sessions",
        "failure_rate",
        "app_errors",
        "severe_errors",
    )
    assert metrics_by_date == {
        date(2026, 1, 1): (2, 0.5, 2, 1),
        date(2026, 12, 12): (1, 0, 0, 0),
    }
