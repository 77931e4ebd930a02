"""Streaming ingestion of raw files.

Data arrives up to 90 days late and corrections can arrive at any time, so no watermark is used.
Each stream checkpoints under the lakehouse root and processes micro-batches idempotently, so a
restart neither loses nor duplicates data.

Transactions and purchases are upserted into the same silver tables that the batch jobs build. In a built
lakehouse, queries see each micro-batch immediately, and the release check refreshes downstream tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from banklake.domains import digital
from banklake.functions.dates import REPORTING_DATE, day_of
from banklake.functions.money import total
from banklake.jobs.incremental import merge_load, refresh_totals
from banklake.operators.columns import with_columns, aggregate_by
from banklake.plans.tables import APP_HEALTH, DAILY_CARD_SPEND, PURCHASES, TRANSACTIONS
from banklake.sources.lakehouse import Lakehouse, Table
from banklake.sources.raw import RawData


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. ``files_per_batch`` limits the number of files per micro-batch.

    With an ``interval`` such as ``"5 minutes"``, the stream keeps polling for new files. Without one, it
    processes the available files and stops (``availableNow``), which suits scheduled runs.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def _start_stream(
    df: DataFrame,
    lake: Lakehouse,
    table: Table,
    handler: Callable[[DataFrame], object],
    pace: TriggerConfig,
    mode: str,
) -> StreamingQuery:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(lambda batch_df, _: handler(batch_df))
        .option("checkpointLocation", f"{lake.root}/_streams/{table.name}")
        .trigger(**trigger)
        .start()
    )


def upsert_transactions(
    raw: RawData,
    lake: Lakehouse,
    pace: TriggerConfig = TriggerConfig(),
    reporting_date: date = REPORTING_DATE,
) -> StreamingQuery:
    """Start a stream that upserts the latest record for each transaction into the silver table."""
    raw.require(["account_transactions"])

    def process_batch(batch_df: DataFrame) -> None:
        merge_load(lake, TRANSACTIONS, batch_df, reporting_date)

    transactions_df = raw.stream("account_transactions", pace.files_per_batch)
    return _start_stream(
        transactions_df, lake, TRANSACTIONS, process_batch, pace, "append"
    )


def daily_spend(purchases: DataFrame) -> DataFrame:
    """Aggregate the count and total amount of valid purchases by day and channel."""
    valid_df = with_columns(
        purchases.filter("is_valid"), purchase_date=day_of("occurred_at")
    )
    return aggregate_by(
        valid_df,
        ["period", "purchase_date", "channel"],
        purchases="count(*)",
        purchased=total("amount"),
    )


def track_card_spend(
    raw: RawData,
    lake: Lakehouse,
    pace: TriggerConfig = TriggerConfig(),
    reporting_date: date = REPORTING_DATE,
) -> StreamingQuery:
    """Start a stream that maintains the daily card spend aggregates.

    A correction must retract the earlier record's contribution, so each micro-batch is upserted into
    the silver purchases table and the affected periods are re-aggregated from it.
    """
    raw.require(["card_purchases"])

    def process_batch(batch_df: DataFrame) -> None:
        merge_load(lake, PURCHASES, batch_df, reporting_date)
        refresh_totals(lake, DAILY_CARD_SPEND, daily_spend)

    return _start_stream(
        raw.stream("card_purchases", pace.files_per_batch),
        lake,
        DAILY_CARD_SPEND,
        process_batch,
        pace,
        "append",
    )


def track_app_health(
    raw: RawData, lake: Lakehouse, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a stream that maintains daily aggregates of session outcomes and app errors.

    Sessions are never corrected, so this is a plain streaming aggregation. Its state is one row per
    day, channel and app version, regardless of the number of sessions.
    """
    raw.require(["digital_sessions"])
    totals_df = digital.app_health(
        digital.flatten_sessions(raw.stream("digital_sessions", pace.files_per_batch))
    )
    return _start_stream(
        totals_df,
        lake,
        APP_HEALTH,
        lambda df: lake.write(APP_HEALTH, df),
        pace,
        "complete",
    )
