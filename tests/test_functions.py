"""Tests comparing the SQL expression builders with Python's exact arithmetic, parsing and hashing."""

from __future__ import annotations

import hashlib
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from banklake.functions.dates import month_label, month_number, month_of
from banklake.functions.draws import hash_uniform
from banklake.functions.lists import count_where, length, count_occurrences
from banklake.functions.money import annuity_payment, round_to_cents, array_sum, ratio
from banklake.functions.rules import bucket_by_thresholds, literal, map_codes
from banklake.functions.text import (
    code,
    extract_digits,
    normalise_email,
    parse_iso_date,
    clean_decimal_string,
)
from tests.support import make_df


def evaluate(spark, expression: str, schema: str, rows: list) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0] for row in make_df(spark, schema, rows).selectExpr(expression).collect()
    ]


def check(spark, expression: str, schema: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, schema, list(cases)))) == cases


def test_round_to_cents_uses_printed_decimal_value_of_double(spark):
    cases = {
        1.005: Decimal("1.01"),
        2.675: Decimal("2.68"),
        -0.005: Decimal("-0.01"),
        0.004: 0,
    }
    check(
        spark,
        round_to_cents("x"),
        "x DOUBLE",
        {**cases, **dict.fromkeys([1e17, float("nan"), float("inf"), None])},
    )


@pytest.mark.parametrize("places", [2, 4])
def test_ratio_rounds_once_and_half_away_from_zero(spark, places):
    rng = random.Random(places)
    pairs = [
        (Decimal(rng.randint(-(10**9), 10**9)) / 100, rng.randint(1, 10**4))
        for _ in range(300)
    ]
    pairs += [
        (Decimal(1), 200),
        (Decimal(-1), 20_000),
        (Decimal(1), -8),
        (Decimal("499999999999.99"), 10**14),
    ]
    with localcontext(prec=60):
        expected = [
            (dividend / divisor).quantize(Decimal(10) ** -places, ROUND_HALF_UP)
            for dividend, divisor in pairs
        ]
    assert (
        evaluate(spark, ratio("a", "b", places), "a DECIMAL(28, 2), b BIGINT", pairs)
        == expected
    )


def test_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    check(
        spark,
        ratio("a", "b"),
        "a BIGINT, b BIGINT",
        dict.fromkeys([(1, 0), (1, None), (None, 1)]),
    )


@pytest.mark.parametrize(
    ("rate", "priced_at"), [(0.03, 0.03), (0.0, 0.0001), (-0.5, 0.0001)]
)
def test_annuity_payment_fully_amortises_loan(spark, rate, priced_at):
    (instalment,) = evaluate(
        spark, annuity_payment("10000", "r", "24"), "r DOUBLE", [rate]
    )
    balance = 10_000.0
    for _ in range(24):
        balance = balance * (1 + priced_at) - instalment
    assert balance == pytest.approx(0, abs=1e-6)


def test_hash_uniform_matches_md5_prefix(spark):
    keys = [("C01", 42), ("ação", -7), ("", 2**62)]
    expected = [
        int(hashlib.md5(f"{a}|{b}|offer".encode()).hexdigest()[:8], 16) / 2**32
        for a, b in keys
    ]
    assert (
        evaluate(
            spark, hash_uniform("a", "b", salt="offer"), "a STRING, b BIGINT", keys
        )
        == expected
    )


def test_text_normalisation_trims_only_spaces(spark):
    check(
        spark,
        code("x"),
        "x STRING",
        {" são paulo ": "SÃO PAULO", "\tapp": "\tAPP", "  ": "", None: None},
    )
    # The email address and phone number are synthetic.
    check(
        spark,
        normalise_email("x"),
        "x STRING",
        {" Ana@Example.TEST ": "ana@example.test"},
    )
    check(
        spark,
        extract_digits("x"),
        "x STRING",
        {"+55 (11) 5550-0100": "551155500100", "５５": "", None: None},
    )


def test_parses_only_unambiguous_dates_and_numbers(spark):
    bad_dates = dict.fromkeys(
        ["2001-02-29", "31/12/1990", "1990-1-1", "1990-01-01\n", "1990-01-01 00:00", ""]
    )
    check(
        spark,
        parse_iso_date("x"),
        "x STRING",
        {" 2000-02-29 ": date(2000, 2, 29), **bad_dates},
    )
    bad_numbers = dict.fromkeys(["1,5", "1e3", "+5", "5.", ".5", "n/d", ""])
    check(
        spark,
        clean_decimal_string("x"),
        "x STRING",
        {" -12.50 ": "-12.50", **bad_numbers},
    )


def test_month_labels_match_iso_year_month(spark):
    days = [
        date(2020, 1, 1),
        date(2024, 2, 29),
        date(2026, 12, 31),
        date(9999, 12, 31),
        date(999, 10, 15),
    ]
    labels = {day: day.isoformat()[:7] for day in days} | {None: None}
    check(spark, month_of("x"), "x DATE", labels)
    check(spark, month_label(month_number("x")), "x DATE", labels)


def test_array_aggregates_return_zero_for_null_and_empty_arrays(spark):
    expressions = [
        length("x"),
        count_occurrences("x", "2"),
        count_where("x", "entry > 1"),
    ]
    expressions.append(array_sum("x", "entry", "entry > 1"))
    actual = evaluate(
        spark,
        f"array({', '.join(expressions)})",
        "x ARRAY<INT>",
        [None, [], [None], [2, None, 1, 2, 5]],
    )
    assert actual == [[0, 0, 0, 0], [0, 0, 0, 0], [1, 0, 0, 0], [5, 2, 3, 9]]


def test_rules_use_first_match_and_return_default_for_null(spark):
    bucket_expr = bucket_by_thresholds("x", "<", {10: "low", 20: "mid"}, "high")
    check(spark, bucket_expr, "x INT", {9: "low", 10: "mid", 20: "high", None: "high"})
    check(spark, map_codes("x", {"a": 1}, 0), "x STRING", {"a": 1, "A": 0, None: 0})


@pytest.mark.parametrize(
    "value",
    ["it's", "back\\slash\\", "' OR true --", "line\nbreak", "${env:HOME}", True, None],
)
def test_literal_round_trips_through_sql(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value
