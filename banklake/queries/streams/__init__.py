"""Queries that run the streaming and incremental jobs on the available raw files, writing to a scratch lakehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.functions.dates import REPORTING_DATE
from banklake.functions.rules import literal
from banklake.plans.tables import APP_HEALTH, DAILY_CARD_SPEND, TRANSACTIONS
from banklake.queries.common import columns
from banklake.sources.lakehouse import Lakehouse
from banklake.sources.raw import RawData
from banklake.streaming.deliveries import (
    track_app_health,
    track_card_spend,
    upsert_transactions,
)


def stream_transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upsert stream to completion and return the current transactions."""
    lake = Lakehouse.scratch(spark)
    upsert_transactions(RawData(spark, data_dir), lake).awaitTermination()
    return columns(
        lake[TRANSACTIONS],
        "transaction_id account_id customer_id occurred_at ingested_at status amount is_valid",
    )


def stream_daily_card_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream of purchases and corrections to completion and return daily card spend per channel."""
    lake = Lakehouse.scratch(spark)
    track_card_spend(RawData(spark, data_dir), lake).awaitTermination()
    return columns(lake[DAILY_CARD_SPEND], "purchase_date channel purchases purchased")


def stream_app_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream to completion and return daily session outcomes and app errors per channel and version."""
    lake = Lakehouse.scratch(spark)
    track_app_health(RawData(spark, data_dir), lake).awaitTermination()
    return lake[APP_HEALTH]
