"""Tests for the analyses, using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from banklake.analyses import (
    cards,
    cohorts,
    customers,
    loans,
    policies,
    revenue,
    stewardship,
)
from banklake.domains import credit, loan_book, transfers
from banklake.domains.cards import clean_cards, clean_statements
from banklake.domains.customers import clean_customers, clean_feeds
from banklake.operators.columns import with_columns
from tests.support import collect_by_key, make_df, make_raw_df

LOAN_BOOK_SCHEMA = "contract_id BIGINT, month STRING, product STRING, dpd_bucket STRING, outstanding DECIMAL(28, 2)"
TRANSACTIONS_SCHEMA = "customer_id BIGINT, card_id BIGINT, occurred_at TIMESTAMP_NTZ, amount DECIMAL(18, 2), is_valid BOOLEAN"


def make_raw_df_with_ids(
    spark, table: str, key: str, rows: list[dict], **defaults: object
):
    return make_raw_df(
        spark,
        table,
        [{key: index, **defaults, **row} for index, row in enumerate(rows)],
    )


def make_cards_df(spark, rows: list[dict]):
    return clean_cards(
        make_raw_df_with_ids(
            spark,
            "holdings",
            "holding_id",
            rows,
            kind="CARD",
            product="GOLD",
            customer_id=1,
        )
    )


def make_contracts_df(spark, rows: list[dict]):
    contracts_df = credit.clean_contracts(
        make_raw_df_with_ids(spark, "loan_contracts", "contract_id", rows)
    )
    return with_columns(contracts_df, customer_orphan="false")


def make_instalments_df(spark, rows: list[dict]):
    return credit.clean_instalments(
        make_raw_df_with_ids(
            spark, "loan_instalments", "instalment_id", rows, contract_id=0
        )
    )


def test_repaid_annuity_interest_equals_payments_minus_principal(spark):
    # A 1,000 loan at 10% over three months has a monthly payment of 402.11, leaving balances of 697.89 and 365.56.
    contract_df = make_contracts_df(spark, [{"amount": 1000.0, "rate": 0.1, "term": 3}])

    def calculate_interest(*payments: tuple[int, float]) -> list[Decimal]:
        rows = [
            {"instalment_no": instalment_no, "amount": 402.11, "paid": paid}
            for instalment_no, paid in payments
        ]
        return sorted(
            row.earned
            for row in revenue.loan_interest(
                make_instalments_df(spark, rows), contract_df
            ).collect()
        )

    earned = calculate_interest(
        (1, 402.11), (2, 402.11), (2, 402.11), (3, 500.0), (4, 402.11)
    )
    assert earned == [Decimal("36.56"), Decimal("69.79"), 100]
    assert float(sum(earned)) == pytest.approx(3 * 402.11 - 1000, abs=0.03)
    assert calculate_interest((1, 201.06)) == [50]


def test_loan_book_tracks_open_instalments_at_each_month_end(spark):
    instalments = [
        {
            "instalment_no": 1,
            "due_on": date(2026, 9, 30),
            "amount": 100.0,
            "paid_on": date(2026, 11, 30),
        },
        {"instalment_no": 1, "due_on": date(2026, 9, 1), "amount": 999.0},
        {
            "instalment_no": 2,
            "due_on": date(2026, 10, 30),
            "amount": 20.0,
            "paid": 20.0,
        },
        {"instalment_no": 3, "due_on": date(2026, 11, 29), "amount": 3.0},
    ]
    contract_df = make_contracts_df(spark, [{"signed_on": date(2026, 9, 5)}])
    book_df = loan_book.history(contract_df, make_instalments_df(spark, instalments))
    assert collect_by_key(
        book_df,
        "month",
        "open_instalments",
        "outstanding",
        "overdue",
        "days_past_due",
        "dpd_bucket",
    ) == {
        "2026-09": (3, 123, 0, 0, "ADIMPLENTE"),
        "2026-10": (2, 103, 100, 31, "ATRASO_31_60"),
        "2026-11": (1, 3, 3, 1, "ATRASO_1_30"),
        "2026-12": (1, 3, 3, 32, "ATRASO_31_60"),
    }


def test_roll_rates_and_npl_share_reflect_bucket_transitions_and_payoffs(spark):
    history = [
        (1, "2026-11", "A", "ATRASO_61_90", 30),
        (1, "2026-12", "A", "NPL_90_PLUS", 30),
        (2, "2026-11", "A", "ATRASO_61_90", 10),
        (3, "2026-12", "A", "ADIMPLENTE", 90),
    ]
    book_df = with_columns(make_df(spark, LOAN_BOOK_SCHEMA, history), overdue="1")
    assert collect_by_key(
        loan_book.calculate_roll_rates(book_df),
        "to_bucket",
        "loan_months",
        "outstanding",
        "roll_rate",
    ) == {
        "NPL_90_PLUS": (1, 30, 0.75),
        "QUITADO": (1, 10, 0.25),
    }
    assert collect_by_key(
        loan_book.calculate_npl_history(book_df),
        "month",
        "contracts",
        "npl_outstanding",
        "npl_share",
    ) == {
        "2026-11": (2, 0, 0),
        "2026-12": (2, 30, 0.25),
    }


def test_expected_losses_use_product_rates_with_portfolio_fallback(spark):
    current, npl = "ADIMPLENTE", "NPL_90_PLUS"
    history = [
        (1, "2024-01", "A", current, 120),
        (1, "2025-01", "A", npl, 100),
        (1, "2026-01", "A", npl, 40),
        (2, "2025-12", "A", current, 10),
        (3, "2025-11", "B", current, 10),
        (3, "2025-12", "B", current, 10),
        (4, "2026-12", "A", current, 1000),
        (5, "2026-12", None, current, 1000),
        (6, "2026-12", "B", npl, 1000),
        (7, "2026-12", "A", "ATRASO_1_30", 1000),
    ]
    losses_df = loan_book.calculate_expected_losses(
        make_df(spark, LOAN_BOOK_SCHEMA, history)
    )
    assert collect_by_key(
        losses_df,
        "contract_id",
        "default_probability",
        "loss_given_default",
        "expected_loss",
    ) == {
        4: (0.5, 0.4, 200),
        5: (0.25, 0.4, 100),
        6: (1, 0.4, 400),
        7: (None, 0.4, None),
    }


def test_revenue_utilisation_and_score_before_and_after_limit_increase(spark):
    limits = [
        (date(2026, 1, 1), 1000.0),
        (date(2026, 6, 1), 2000.0),
        (date(2026, 10, 3), 10.0),
    ]
    card = {
        "revolving_rate": 0.125,
        "limit_history": [
            {"as_of": as_of, "total_limit": limit} for as_of, limit in limits
        ],
    }
    statements = [
        {"closed_on": date(2026, 6, 1), "billed": 500.0, "paid": 500.0},
        {
            "closed_on": date(2026, 6, 2),
            "billed": 500.0,
            "paid": 100.0,
            "days_past_due": 3,
        },
        {"closed_on": date(2026, 8, 30), "billed": 1000.0, "paid": 1000.0},
        {"closed_on": date(2026, 8, 31), "billed": 9000.0, "paid": 100.0},
    ]
    scores = [
        {"as_of": date(2026, month, 1), "credit_score": score}
        for month, score in ((6, 600), (8, 640), (9, 1))
    ]
    revenue_df = cards.calculate_limit_change_revenue(
        make_cards_df(spark, [card]),
        clean_statements(
            make_raw_df_with_ids(
                spark,
                "card_statements",
                "statement_id",
                statements,
                card_id=0,
                minimum_due=50.0,
            )
        ),
        make_df(
            spark,
            TRANSACTIONS_SCHEMA,
            [
                (1, 0, datetime(2026, 7, 1), 70, True),
                (1, 0, datetime(2026, 7, 1), 5, False),
            ],
        ),
        make_raw_df_with_ids(
            spark, "customer_feeds", "record_id", scores, customer_id=1, feed="SCORE"
        ),
    )
    assert sorted(revenue_df.collect()) == [
        ("UP", "AFTER", 1, 2, 50, 25, 500, 70, 0.375, 640),
        ("UP", "BEFORE", 1, 1, 0, 0, 0, 0, 0.5, 600),
    ]


def test_card_portfolio_rolls_forward_and_clamps_payments_to_billed_amount(spark):
    holdings = [
        {
            "opened_on": date(2019, 5, 1),
            "status": "ATIVO",
            "closed_on": date(2020, 1, 9),
        },
        {
            "opened_on": date(2020, 2, 3),
            "status": "CANCELADO",
            "closed_on": date(2020, 1, 9),
        },
        {"opened_on": date(2027, 1, 1)},
    ]
    statements = [
        {"billed": 100.0, "paid": paid} for paid in (150.0, 20.0, -5.0, None)
    ] + [{"billed": 0.0}]
    statements_df = make_raw_df_with_ids(
        spark,
        "card_statements",
        "statement_id",
        statements,
        card_id=0,
        billing_month=date(2020, 2, 1),
    )
    months = sorted(
        cards.summarise_portfolio_by_month(
            make_cards_df(spark, holdings), clean_statements(statements_df)
        ).collect()
    )
    assert len(months) == 84 and months[:2] == [
        ("2020-01", "GOLD", 1, 0, 0, 1, 0, 0, 0, 0, 0, None),
        ("2020-02", "GOLD", 1, 1, 1, 1, 0.5, 4, 1, 400, 120, Decimal("0.3")),
    ]


def test_limit_utilisation_uses_latest_review_per_card_and_month(spark):
    def make_card(*reviews: tuple[int, float, float]) -> dict:
        return {
            "limit_history": [
                (date(2026, 3, day), total, available)
                for day, total, available in reviews
            ]
        }

    utilisation_df = cards.calculate_limit_utilisation(
        make_cards_df(
            spark,
            [make_card((20, 1000, 100), (2, 500, 500)), make_card((9, 3000, 2900))],
        )
    )
    assert utilisation_df.collect() == [("2026-03", "GOLD", 2, 1, 4000, 1000, 0.25)]


def test_transfer_funnel_counts_last_dated_stage_and_all_earlier_stages(spark):
    dates = [date(2026, 12, day) for day in range(1, 10)]
    requests = [
        (100, None, dates[0], dates[1], dates[4], dates[8]),
        (10, "RISCO_CREDITO", dates[0], None, dates[2], None),
        (1, None, dates[0], dates[2], date(2027, 1, 1), None),
    ]
    schema = f"balance DECIMAL(18, 2), loss_reason STRING, {' DATE, '.join(transfers.STAGE_DATE_COLUMNS.values())} DATE"
    funnel_df = transfers.build_stage_funnel(
        with_columns(
            make_df(spark, schema, requests), month="'2026-12'", channel="'APP'"
        )
    )
    assert collect_by_key(
        funnel_df,
        "stage",
        "reached",
        "balance",
        "stopped",
        "lost",
        "step_rate",
        "avg_days",
    ) == {
        "REQUESTED": (3, 111, 0, 0, None, None),
        "SENT": (3, 111, 1, 0, 1, 1.5),
        "ANSWERED": (2, 110, 1, 1, Decimal("0.6667"), 3),
        "PAID": (1, 100, 1, 0, 0.5, 4),
    }


def test_small_prospect_sample_is_prefix_of_larger_sample(spark):
    eligible_df = make_contracts_df(
        spark, [{"status": "ATIVO", "balance": 5000.0, "rate": 0.02}] * 500
    )
    large_sample = sorted(transfers.sample_prospects(eligible_df).collect())
    small_sample_df = transfers.sample_prospects(eligible_df, size=40)
    assert (
        sorted(small_sample_df.collect()) == large_sample[:40]
        and len(large_sample) > 150
    )
    assert spark.read.parquet(*small_sample_df.inputFiles()).count() < 45


def test_cohort_retention_requires_activity_in_consecutive_months(spark):
    def make_transactions_df(*rows: tuple[int, int, int]):
        return make_df(
            spark,
            TRANSACTIONS_SCHEMA,
            [
                (customer_id, 0, datetime(2026, month, 1), amount, True)
                for customer_id, month, amount in rows
            ],
        )

    customer_rows = [(customer_id, "APP", date(2026, 10, 20)) for customer_id in (1, 2)]
    retention_df = cohorts.calculate_retention(
        make_df(
            spark,
            "customer_id BIGINT, acquisition_channel STRING, registered_on DATE",
            customer_rows,
        ),
        make_transactions_df((1, 9, 999), (1, 10, 10), (1, 12, 20), (3, 12, 999)),
        make_transactions_df((1, 12, 1), (2, 11, 2), (2, 12, 4)),
    )
    assert collect_by_key(
        retention_df,
        "months_since",
        "active_customers",
        "retained_customers",
        "transacted",
        "purchased",
    ) == {
        0: (1, 0, 10, 0),
        1: (1, 0, 0, 2),
        2: (2, 1, 20, 5),
    }


def test_synonym_resolves_only_when_its_translation_is_a_known_code(spark):
    accounts = [
        ("ACTIVE", "APP", 1),
        ("ACTIVE", "MOBILE", 2),
        ("PAID", "", None),
        ("ATIVA", None, 8),
    ]
    accounts_df = make_df(
        spark, "status STRING, channel STRING, balance DECIMAL(18, 2)", accounts
    )
    assert collect_by_key(
        stewardship.find_unknown_codes(silver_accounts=accounts_df),
        "code",
        "meaning",
        "row_count",
        "money",
    ) == {
        "ACTIVE": ("ATIVA", 2, 3),
        "PAID": (None, 1, 0),
        "MOBILE": ("APP", 1, 2),
        "": (None, 1, 0),
        None: (None, 1, 8),
    }


def test_source_conflicts_ignore_superseded_and_blank_values(spark):
    core_record = {
        "customer_id": 1,
        "tax_id_hash": "a",
        "city": " recife",
        "state": "PE",
        "segment": "",
        "status": "ativo",
    }
    feed_records = [
        {"feed": "ADDRESS", "city": "NATAL", "state": "RN"},
        {"feed": "ADDRESS", "city": "Recife", "state": "sp"},
        {"feed": "SEGMENT", "segment": "VAREJO"},
        {"feed": "APP", "app_status": "DESINSTALADO"},
    ]
    conflicts_df = stewardship.find_source_conflicts(
        clean_customers(make_raw_df(spark, "bank_customers", [core_record])),
        clean_feeds(
            make_raw_df_with_ids(
                spark, "customer_feeds", "record_id", feed_records, customer_id=1
            )
        ),
    )
    actual = collect_by_key(
        conflicts_df, "field", "core_value", "feed_value", "record_id"
    )
    assert actual == {"STATE": ("PE", "SP", 1), "STATUS": ("ATIVO", "DESINSTALADO", 3)}


def test_lifecycle_funnel_counts_proposal_with_multiple_contracts_once(spark):
    statuses = [
        {"status": status}
        for status in ("APROVADA", "APROVADA", "REPROVADA", "REPROVADA")
    ]
    proposals_df = make_raw_df_with_ids(
        spark,
        "loan_proposals",
        "proposal_id",
        statuses,
        proposed_on=date(2026, 1, 1),
        product="A",
    )
    contracts_df = make_df(
        spark,
        "proposal_id LONG, released_on DATE, instalments INT, paid_instalments INT, is_settled BOOLEAN, is_npl BOOLEAN",
        [
            (0, date(2026, 2, 1), 2, 2, True, False),
            (0, None, 2, 1, False, True),
            (2, date(2027, 1, 1), 1, 0, None, None),
        ],
    )
    funnel_df = loans.build_lifecycle_funnel(
        credit.clean_proposals(proposals_df), contracts_df
    )
    assert funnel_df.collect() == [("2026-01", "A", 4, 2, 2, 1, 2, 1, 1, 1, 1, 0.5)]


def test_rejection_reasons_report_share_of_product_rejections(spark):
    rejected = [
        {"refusal_reason": "score", "engine_score": score} for score in (300, 400, None)
    ]
    rows = [
        *rejected,
        {"refusal_reason": "RENDA"},
        {"refusal_reason": "RENDA", "status": "APROVADA"},
    ]
    proposals_df = make_raw_df_with_ids(
        spark, "loan_proposals", "proposal_id", rows, status="REPROVADA", amount=10.0
    )
    reasons_df = policies.summarise_rejection_reasons(
        credit.clean_proposals(proposals_df)
    )
    assert collect_by_key(
        reasons_df,
        "refusal_reason",
        "refusals",
        "requested",
        "avg_engine_score",
        "share_of_product",
    ) == {
        "SCORE": (3, 30, 350, 0.75),
        "RENDA": (1, 10, None, 0.25),
    }


def test_active_status_is_checked_against_customer_activity(spark):
    schema = "customer_id BIGINT, is_active BOOLEAN, days_since_transaction INT, days_since_login INT"
    customers_df = make_df(
        spark,
        schema,
        [
            (0, False, None, None),
            (1, True, 91, 91),
            (2, True, 90, None),
            (3, False, 91, None),
        ],
    )
    view_df = with_columns(
        customers_df, segment="'VAREJO'", active_accounts="0", active_cards="0"
    )
    findings_df = customers.check_active_status(
        view_df, make_contracts_df(spark, [{"customer_id": 0, "status": "ATIVO"}])
    )
    expected = {
        0: "INACTIVE_BUT_IN_USE",
        1: "DORMANT",
        2: "CONSISTENT",
        3: "CONSISTENT",
    }
    assert collect_by_key(findings_df, "customer_id", "finding") == expected


def test_at_risk_customer_counts_in_every_product_family_held(spark):
    schema = "active_accounts INT, loan_balance INT, account_balance INT, churn_score INT, churn_risk BOOLEAN"
    customers_df = make_df(
        spark,
        schema,
        [(1, 500, 70, 80, True), (2, 0, 9, 20, False), (0, 0, 0, 30, False)],
    )
    scored_df = with_columns(
        customers_df,
        segment="'VAREJO'",
        active_cards="0",
        paid_transfers="0",
        churn_critical="churn_risk",
    )
    measures = (
        "customers",
        "at_risk_share",
        "avg_churn_score",
        "account_balance_at_risk",
    )
    assert collect_by_key(
        customers.summarise_churn_by_product(scored_df), "product_family", *measures
    ) == {
        "CONTA": (2, 0.5, 50, 70),
        "CREDITO": (1, 1, 80, 70),
        "SEM_PRODUTO": (1, 0, 30, 0),
    }


def test_rate_gain_bands_use_decision_thresholds(spark):
    def make_request(offered_rate: str, factor: float) -> dict:
        transfer = {
            "source_rate": Decimal("0.03"),
            "offered_rate": Decimal(offered_rate),
            "decision_factor": factor,
        }
        return {
            "status": "ATIVO",
            "balance": 5000.0,
            "rate": 0.03,
            "transfer": transfer,
        }

    requests = [
        make_request("0.015", 0.5),
        make_request("0.015", 0.6),
        make_request("0.0151", 0.5),
        make_request("0.0281", 0.1),
    ]
    bands_df = transfers.calculate_rate_competitiveness(
        transfers.classify_requests(
            transfers.evaluate_transfer_requests(make_contracts_df(spark, requests))
        )
    )
    assert collect_by_key(
        bands_df, "gain_band", "requests", "won", "lost_on_rate", "conversion_rate"
    ) == {
        "COMPETITIVE": (2, 1, 0, 0.5),
        "MODERATE": (1, 0, 0, 0),
        "NONE": (1, 0, 1, 0),
    }
