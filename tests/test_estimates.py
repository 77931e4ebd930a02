"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from banklake.analyses.estimates import QUANTILES, active_customers
from banklake.queries.accounts import approx_active_customers, approx_ticket_quantiles
from tests.support import get_sql_reference


@pytest.fixture(params=["medium_dir", "hostile_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def valid_transactions(data_dir: str, columns: str) -> list[tuple]:
    reference = get_sql_reference(data_dir)
    reference.prepare("latest_transactions")
    table = reference.query(f"SELECT {columns} FROM latest_transactions WHERE is_valid")
    return list(zip(*table.to_pydict().values()))


def test_distinct_customers_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for *group_key, customer in valid_transactions(
        data_dir, "year(occurred_at), month(occurred_at), channel, customer_id"
    ):
        year, month, channel = group_key
        groups[12 * year + month, channel].append(customer)
    estimates = approx_active_customers(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        month = 12 * int(row.month[:4]) + int(row.month[5:])
        assert row.transactions == len(groups[month, row.channel])
        for estimate, window_months in (
            (row.active_customers, 1),
            (row.active_customers_3m, 3),
        ):
            exact = len(
                {
                    customer
                    for lag in range(window_months)
                    for customer in groups[month - lag, row.channel]
                }
                - {None}
            )
            assert abs(estimate - exact) <= max(3, 0.05 * exact)


def test_large_sketches_stay_accurate_when_merged(spark):
    transactions_df = spark.range(600_000).selectExpr(
        "id % 300000 AS customer_id",
        "make_date(2026, CAST(1 + id DIV 200000 AS INT), 1) AS occurred_at",
        "'APP' AS channel",
        "true AS is_valid",
    )
    march = active_customers(transactions_df).filter("month = '2026-03'").first()
    assert march.active_customers == pytest.approx(200_000, rel=0.03)
    assert march.active_customers_3m == pytest.approx(300_000, rel=0.03)


def test_quantiles_are_observed_amounts_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for year, tx_type, amount in valid_transactions(
        data_dir, "year(occurred_at), tx_type, amount"
    ):
        groups[year, tx_type].append(amount)
    estimates = approx_ticket_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = sorted(groups[row.year, row.tx_type])
        assert (row.transactions, row.max_amount) == (len(amounts), amounts[-1])
        tolerance = 0.001 * len(amounts) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )
