"""Tests for the loan book's shuffle behaviour and its handling of synthetic edge cases."""

from __future__ import annotations

from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest

from banklake.domains import loan_book
from banklake.operators.skew import sorting_partitions
from banklake.plans.bank import Bank
from banklake.queries.credit import expected_credit_loss
from banklake.session import settings
from banklake.sources.scratch import ScratchDirectory
from tests.support import assert_same_rows, make_df, get_physical_plan
from tests.test_analyses import LOAN_BOOK_SCHEMA, make_contracts_df, make_instalments_df
from tests.test_plans import get_shuffle_keys, get_shuffled_columns


def make_hot_key_settings(row_threshold: int) -> dict[str, str]:
    return {
        "spark.banklake.smallInputBytes": "0",
        "spark.banklake.hotKeyRows": str(row_threshold),
    }


def test_instalments_and_loans_are_each_shuffled_once(spark, tiny_dir):
    book_df = Bank(spark, tiny_dir).loan_book
    assert get_shuffle_keys(get_physical_plan(book_df)).count("contract_id") == 2
    assert not any(
        "month_no#" in columns or "paid_on#" in columns
        for columns in get_shuffled_columns(book_df)
    )


def test_sort_partition_count_scales_with_row_count(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "10000"}):
        small, medium, large = (
            sorting_partitions(spark.range(num_rows), 1.5)
            for num_rows in (10, 10**10, 10**15)
        )
        assert sorting_partitions(spark.range(10**10), 3) == pytest.approx(
            2 * medium, abs=1
        )
    assert 0 < small < medium < large == 15_000


def test_skewed_loan_is_salted_by_instalment_without_changing_results(spark):
    contracts_df = make_contracts_df(spark, [{"signed_on": date(2026, 1, 5)}] * 2)
    rows = [
        {
            "instalment_no": i % 70,
            "due_on": date(2026, i % 12 + 1, 9),
            "amount": i + 1.0,
        }
        | ({"paid_on": date(2026, i % 11 + 1, 9)} if i % 3 else {})
        for i in range(100)
    ]
    instalments_df = make_instalments_df(spark, [*rows, {**rows[0], "contract_id": 1}])
    with settings(spark, make_hot_key_settings(50)):
        salted_df = loan_book.history(contracts_df, instalments_df)
    exchanges = [
        line for line in get_physical_plan(salted_df).splitlines() if "Exchange" in line
    ]
    assert sum("instalment_no#" in line for line in exchanges) == 1
    assert salted_df.count() == 24
    assert_same_rows(salted_df, loan_book.history(contracts_df, instalments_df))


@pytest.mark.parametrize("hot_rows", [1, 2, 100])
def test_history_handles_null_and_duplicate_ids_and_invalid_instalments(
    spark, hot_rows
):
    loan = {"signed_on": date(2026, 11, 5)}
    contracts = [
        {**loan, "contract_id": contract_id} for contract_id in (None, 0, 0, 2)
    ] + [{"contract_id": 3}]
    base = {"instalment_no": 1, "due_on": date(2026, 12, 1), "amount": 10.0}
    instalments = [
        {**base, "amount": 0.0},
        {**base, "due_on": None},
        {**base, "instalment_no": None},
        {**base, "instalment_id": None, "amount": 99.0},
        {**base, "instalment_id": 50},
        {**base, "instalment_id": 50},
        {**base, "contract_id": None, "amount": 7.0},
        {**base, "contract_id": 3},
        {**base, "contract_id": 4},
    ]
    with settings(spark, make_hot_key_settings(hot_rows)):
        book_df = loan_book.history(
            make_contracts_df(spark, contracts), make_instalments_df(spark, instalments)
        )
    assert Counter(
        map(
            tuple,
            book_df.select("contract_id", "month", "outstanding", "overdue").collect(),
        )
    ) == {
        (None, "2026-11", 7, 0): 1,
        (None, "2026-12", 7, 7): 1,
        (0, "2026-11", 10, 0): 2,
        (0, "2026-12", 10, 10): 2,
    }


def test_history_is_empty_when_contracts_or_instalments_are_empty(spark):
    loan = {"signed_on": date(2026, 11, 5)}
    instalment = {"instalment_no": 1, "due_on": date(2026, 12, 1), "amount": 10.0}
    for contracts, instalments in (([loan], []), ([], [instalment])):
        assert not loan_book.history(
            make_contracts_df(spark, contracts), make_instalments_df(spark, instalments)
        ).collect()


def test_expected_losses_add_no_shuffle_or_sort_of_history(spark, tiny_dir):
    with patch.object(
        ScratchDirectory, "store", autospec=True, side_effect=ScratchDirectory.store
    ) as store_spy:
        result_df = expected_credit_loss(spark, tiny_dir)
    plans = "".join(
        get_physical_plan(df)
        for df in [result_df, *(call.args[1] for call in store_spy.call_args_list)]
    )
    assert (
        get_shuffle_keys(plans).count("contract_id")
        == plans.count("Sort [contract_id")
        == 2
    )


def test_expected_losses_handle_null_and_duplicate_ids_and_missing_months(spark):
    performing, npl = "ADIMPLENTE", "NPL_90_PLUS"
    redefaults = [
        (None, "2020-12", None, performing, 1),
        (None, "2021-01", None, performing, 1),
        (None, "2022-01", None, npl, 200),
        (None, "2023-01", None, performing, 60),
        (None, "2023-02", None, npl, 9),
        (None, "2023-03", None, None, 9),
    ]
    duplicates = [
        (1, "2025-12", None, npl, 100),
        (1, "2026-12", None, performing, 10),
    ] * 2
    recent = [
        (2, "2025-12", None, performing, 8),
        (2, "2026-01", None, npl, 8),
        (2, "2026-12", None, npl, 8),
    ]
    losses_df = loan_book.calculate_expected_losses(
        make_df(spark, LOAN_BOOK_SCHEMA, redefaults + duplicates + recent)
    )
    metrics_df = losses_df.select(
        "contract_id", "default_probability", "loss_given_default", "expected_loss"
    )
    assert sorted(metrics_df.collect()) == [
        (1, 0.75, 0.25, 1.875),
        (1, 0.75, 0.25, 1.875),
        (2, 1, 0.25, 2),
    ]
    assert not loan_book.calculate_expected_losses(
        make_df(spark, LOAN_BOOK_SCHEMA, [])
    ).collect()
