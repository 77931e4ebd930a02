"""Approximate aggregations over valid transactions using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.functions.dates import month_label, month_number
from banklake.operators.columns import with_columns, project, aggregate_by

# 2**14 HyperLogLog registers give a standard error below 1% for at most 8 KB per sketch.
SKETCH_BITS = 14
ROLLING_MONTHS = 3

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def active_customers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct transacting customers per month and channel, and over a rolling three-month window.

    Transactions are scanned once: each monthly sketch is merged into every rolling window that contains it.
    """
    monthly_sketches = aggregate_by(
        with_columns(
            transactions.filter("is_valid"), month_no=month_number("occurred_at")
        ),
        ["month_no", "channel"],
        transactions="count(*)",
        customers=f"hll_sketch_agg(customer_id, {SKETCH_BITS})",
    )
    exploded = with_columns(
        monthly_sketches, months_later=f"explode(sequence(0, {ROLLING_MONTHS - 1}))"
    )
    rolling_counts = aggregate_by(
        with_columns(exploded, month_no="month_no + months_later"),
        ["month_no", "channel"],
        transactions="max(IF(months_later = 0, transactions, NULL))",
        active_customers="max(IF(months_later = 0, hll_sketch_estimate(customers), NULL))",
        active_customers_3m="hll_sketch_estimate(hll_union_agg(customers))",
    )
    return project(
        rolling_counts.filter("transactions IS NOT NULL"),
        f"{month_label('month_no')} AS month",
        "channel",
        "transactions",
        "active_customers",
        "active_customers_3m",
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate amount quantiles per year and transaction type, along with the exact count and maximum."""
    yearly_stats = aggregate_by(
        with_columns(transactions.filter("is_valid"), year="year(occurred_at)"),
        ["year", "tx_type"],
        transactions="count(*)",
        quantiles=f"percentile_approx(amount, array({', '.join(map(str, QUANTILES.values()))}), {QUANTILE_ACCURACY})",
        max_amount="max(amount)",
    )
    return project(
        yearly_stats,
        "year",
        "tx_type",
        "transactions",
        **{name: f"quantiles[{index}]" for index, name in enumerate(QUANTILES)},
        max_amount="max_amount",
    )
