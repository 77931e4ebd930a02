"""Boundary tests for business rules, using synthetic rows and hand-calculated expected values."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from banklake.analyses.campaigns import calculate_audience_coverage
from banklake.analyses.cards import calculate_roll_rates
from banklake.analyses.journeys import find_event_log_issues
from banklake.analyses.loans import calculate_late_fees, reconcile_balances
from banklake.domains import (
    cards,
    churn,
    collections,
    credit,
    customers,
    digital,
    transfers,
)
from banklake.domains.customer_view import join_feature_blocks
from banklake.domains.movements import TRANSACTION, clean_movements
from tests.support import collect_by_key, make_df, make_raw_df


def make_raw_df_with_ids(
    spark, table: str, key: str, rows: list[dict], **defaults: object
):
    return make_raw_df(
        spark,
        table,
        [{key: index, **defaults, **row} for index, row in enumerate(rows)],
    )


def collect_sorted_by_key(df, key: str, *columns: str) -> list:
    return [value for _, value in sorted(collect_by_key(df, key, *columns).items())]


def make_customers_df(spark, rows: list[dict]):
    unique_rows = [
        {"tax_id_hash": f"person-{index}", **row} for index, row in enumerate(rows)
    ]
    return make_raw_df_with_ids(spark, "bank_customers", "customer_id", unique_rows)


def test_income_band_is_assigned_before_rounding(spark):
    cases = {
        "0": ("SEM_RENDA", None),
        "1412": ("ATE_1_SM", 1412),
        "1412.001": ("1_A_3K", 1412),
        "250000": ("20K_PLUS", 250_000),
        "250000.001": ("OUTLIER", None),
        "1500,50": ("NAO_INFORMADO", None),
    }
    cleaned_df = customers.clean_customers(
        make_customers_df(spark, [{"monthly_income": income} for income in cases])
    )
    assert collect_sorted_by_key(
        cleaned_df, "customer_id", "income_band", "income"
    ) == list(cases.values())


def test_age_is_calendar_year_difference_at_reporting_date(spark):
    rows = [
        {"birth_date": "2005-12-31"},
        {"birth_date": "2006-01-01"},
        {"birth_date": "?", "approx_age": 64},
        {},
    ]
    ages = collect_sorted_by_key(
        customers.clean_customers(make_customers_df(spark, rows), date(2030, 1, 1)),
        "customer_id",
        "age",
        "age_band",
    )
    assert ages == [(25, "25-34"), (24, "18-24"), (64, "55-64"), (None, "65+")]


def test_null_latest_score_falls_back_to_core_record_not_older_score(spark):
    scores = [
        {"customer_id": 0, "as_of": date(2025, 1, 1), "credit_score": 900},
        {"customer_id": 0, "as_of": date(2026, 1, 1)},
        {"customer_id": 1, "as_of": date(2026, 1, 1), "credit_score": 100},
        {"customer_id": 1, "as_of": date(2026, 1, 1), "credit_score": 760},
        {"customer_id": 1, "credit_score": 200},
    ]
    customers_df = customers.clean_customers(
        make_customers_df(spark, [{"credit_score": 649}, {"credit_score": 1}, {}])
    )
    profile_df = customers.customer_profile(
        customers_df,
        make_raw_df_with_ids(
            spark, "customer_feeds", "record_id", scores, feed="SCORE"
        ),
    )
    assert collect_sorted_by_key(
        profile_df, "customer_id", "credit_score", "rating"
    ) == [(649, "C"), (760, "A"), (None, "SEM_SCORE")]


def test_valid_transaction_is_settled_within_amount_range_and_not_future_dated(spark):
    amounts = [200_000.0, 200_000.001, 0.0, -0.001, float("nan"), None]
    rows = [
        *({"amount": amount} for amount in amounts),
        {"occurred_at": datetime(2027, 1, 1)},
        {"status": "SETTLED"},
    ]
    defaults = {
        "amount": 1.0,
        "status": " efetivada ",
        "occurred_at": datetime(2026, 12, 31, 23, 59, 59),
    }
    cleaned_df = clean_movements(
        make_raw_df_with_ids(
            spark, "account_transactions", "transaction_id", rows, **defaults
        ),
        TRANSACTION,
    )
    valid_flags, defects = zip(
        *collect_sorted_by_key(
            cleaned_df, "transaction_id", "is_valid", "amount_defect"
        )
    )
    assert valid_flags == (True, *[False] * 7)
    assert defects == (
        None,
        "OUTLIER",
        None,
        "NEGATIVE",
        "OUTLIER",
        "MISSING",
        None,
        None,
    )


def test_statement_flags_at_boundary_values(spark):
    # Amount paid -> (minimum payment, revolving, overpaid), for a statement of 1000 with a minimum due of 150.
    cases = {
        144.99: (False, False, False),
        145.0: (True, False, False),
        180.0: (True, True, False),
        180.01: (False, True, False),
        1150.0: (False, False, False),
        1150.01: (False, False, True),
        None: (False, False, False),
    }
    rows = [{"paid": paid, "billed": 1000.0, "minimum_due": 150.0} for paid in cases]
    cleaned_df = cards.clean_statements(
        make_raw_df_with_ids(spark, "card_statements", "statement_id", rows)
    )
    assert collect_sorted_by_key(
        cleaned_df, "statement_id", "is_minimum_payment", "is_revolving", "is_overpaid"
    ) == [*cases.values()]


def test_roll_rates_use_consecutive_months_and_most_delinquent_statement(spark):
    delinquency_history = [
        (1, 1, 0),
        (1, 2, 5),
        (1, 2, 31),
        (1, 4, 91),
        (2, 1, None),
        (2, 2, -3),
    ]
    rows = [
        {
            "card_id": card_id,
            "billing_month": date(2026, month, 1),
            "days_past_due": days,
        }
        for card_id, month, days in delinquency_history
    ]
    statements_df = cards.clean_statements(
        make_raw_df_with_ids(
            spark, "card_statements", "statement_id", rows, billed=10.0
        )
    )
    assert sorted(calculate_roll_rates(statements_df).collect()) == [
        ("2026-01", "ADIMPLENTE", "ADIMPLENTE", 1, 10, 0.5),
        ("2026-01", "ADIMPLENTE", "ATRASO_31_60", 1, 10, 0.5),
    ]


def test_audience_coverage_counts_distinct_customers_with_sent_offers(spark):
    audience_df = make_df(
        spark,
        "campaign_code STRING, customer_id INT",
        [("A", customer_id) for customer_id in range(4)],
    )
    offers_df = make_df(
        spark,
        "campaign_code STRING, customer_id INT, is_sent BOOLEAN, is_converted BOOLEAN",
        [
            ("A", 0, True, False),
            ("A", 0, True, True),
            ("A", 1, False, True),
            ("A", 9, True, False),
        ],
    )
    assert calculate_audience_coverage(audience_df, offers_df).collect() == [
        ("A", 4, 1, 1, 0.25, 1, 0)
    ]


def test_null_and_negative_days_past_due_are_non_performing(spark):
    cases = {0: "ADIMPLENTE", 30: "ATRASO_1_30", 31: "ATRASO_31_60", 90: "ATRASO_61_90"}
    cases |= dict.fromkeys([91, -1, None], "NPL_90_PLUS")
    loans_df = make_raw_df_with_ids(
        spark,
        "loan_contracts",
        "contract_id",
        [{"days_past_due": days} for days in cases],
    )
    assert collect_sorted_by_key(
        credit.clean_contracts(loans_df), "contract_id", "dpd_bucket"
    ) == list(cases.values())


def test_transfer_status_checks_risk_then_rate_reduction_then_decision_factor(spark):
    cases = {
        (90, "0.02", 0.0): "REPROVADA_RISCO",
        (89, "0.015", 0.57): "PAGA",
        (0, "0.015", 0.58): "EM_ANALISE",
        (0, "0.005", 0.41): "PAGA",
        (0, "0.0019", 0.44): "PERDIDA_TAXA",
        (0, "0.002", 0.11): "CANCELADA_CLIENTE",
        (0, "0.002", 0.12): "RETIDA_BANCO_ORIGEM",
        (None, "0.002", 0.24): "DOCUMENTACAO_PENDENTE",
        (0, "0.02", None): "EM_ANALISE",
    }
    rows = [
        {
            "days_past_due": days,
            "transfer": {
                "source_rate": Decimal(rate_reduction),
                "offered_rate": 0,
                "decision_factor": decision_factor,
            },
        }
        for days, rate_reduction, decision_factor in cases
    ]
    low_balance_row = {**rows[1], "balance": 1000.004}
    loans_df = make_raw_df_with_ids(
        spark,
        "loan_contracts",
        "contract_id",
        [*rows, low_balance_row],
        status="ativo",
        balance=5e3,
        rate=0.02,
    )
    assert collect_sorted_by_key(
        transfers.evaluate_transfer_requests(credit.clean_contracts(loans_df)),
        "contract_id",
        "status",
    ) == list(cases.values())


def test_earliest_negotiated_settlement_is_scheduled_from_first_due_date(spark):
    payments = [
        {"instalment_no": 2, "amount": 10, "status": status}
        for status in ("EFETIVADO", "EFETIVADO", "PENDENTE")
    ]
    earliest_settlement = {
        "agreed_on": date(2024, 1, 24),
        "amount": 100,
        "instalments": 3,
        "status": "EM_ABERTO",
        "payments": payments,
    }
    contacts = [
        {"outcome_factor": 0.1, "settlement": {"instalments": 9}},
        {
            "contacted_on": date(2024, 1, 1),
            "outcome_factor": 0.31,
            "settlement": {"instalments": 9},
        },
        {
            "contacted_on": date(2024, 1, 2),
            "outcome_factor": 0.3,
            "settlement": earliest_settlement,
        },
    ]
    settlements_df = collections.settlements(
        make_raw_df(spark, "loan_contracts", [{"contract_id": 1, "contacts": contacts}])
    )
    assert collections.settlement_schedule(settlements_df).collect() == [
        (1, 1, date(2024, 1, 31), Decimal("33.33"), True, 0),
        (1, 2, date(2024, 2, 29), Decimal("33.33"), False, 20),
        (1, 3, date(2024, 3, 31), Decimal("33.33"), False, 0),
    ]


def test_straight_line_balance_amortizes_every_30_days(spark):
    rows = [
        {"signed_on": signed_on}
        for signed_on in (
            date(2026, 12, 2),
            date(2026, 12, 1),
            date(2020, 1, 1),
            date(2027, 6, 1),
        )
    ]
    loans_df = credit.clean_contracts(
        make_raw_df_with_ids(
            spark, "loan_contracts", "contract_id", rows, amount=1000.0, term=3
        )
    )
    balances = collect_sorted_by_key(
        reconcile_balances(loans_df),
        "contract_id",
        "expected_balance",
        "expected_status",
    )
    assert balances == [
        (1000, "ATIVO"),
        (Decimal("666.67"), "ATIVO"),
        (0, "QUITADO"),
        (1000, "ATIVO"),
    ]


def test_late_fees_are_split_into_collected_forgone_and_outstanding(spark):
    due_date = date(2026, 3, 5)
    rows = [
        {"paid": 110.0, "paid_on": due_date},
        {"paid": 100.5, "paid_on": due_date},
        {},
        {"days_past_due": 0},
    ]
    instalments_df = make_raw_df_with_ids(
        spark,
        "loan_instalments",
        "instalment_id",
        rows,
        amount=100.0,
        days_past_due=3,
        due_on=due_date,
    )
    assert calculate_late_fees(credit.clean_instalments(instalments_df)).collect() == [
        ("2026-03", 3, 6, 2.5, 1.5, 2)
    ]


def test_event_log_is_validated_against_session_journey_and_status(spark):
    events = [
        {"name": name}
        for name in ("LOGIN", "LOGIN", "INICIO_JORNADA", "SIMULOU_PRODUTO")
    ]
    rows = [{"journey": "PIX", "status": "CONCLUIDA", "event_log": events}]
    rows.append(
        {"journey": "PORTABILIDADE", "status": "EXPIRADA", "event_log": events[1:]}
    )
    issues_df = find_event_log_issues(
        digital.flatten_sessions(
            make_raw_df_with_ids(spark, "digital_sessions", "session_id", rows)
        )
    )
    assert sorted(
        issues_df.select("session_id", "event_name", "finding").collect()
    ) == [
        (0, "CONCLUIU_JORNADA", "MISSING"),
        (0, "LOGIN", "REPEATED"),
        (0, "SIMULOU_PRODUTO", "UNEXPECTED"),
    ]


def test_churn_score_is_clamped_and_determines_retention_action(spark):
    def infer_column_type(column: str) -> str:
        if column.endswith(("cluster", "status")):
            return "STRING"
        return "BOOLEAN" if column.endswith(("risk", "is_active")) else "INT"

    low_risk_features = {
        "days_since_transaction": 60,
        "days_since_login": 45,
        "collection_cluster": "SEM_COBRANCA",
    }
    inactive_features = {**low_risk_features, "days_since_transaction": 181}
    rows = [
        {**low_risk_features, "crm_cluster": "CONVERTIDO", "paid_transfers": 1},
        {**low_risk_features, "days_since_transaction": None},
        {**inactive_features, "cancelled_cards": 1},
        {
            **inactive_features,
            "days_since_login": 181,
            "status": "BLOQUEADO",
            "credit_risk": True,
            "collection_risk": True,
        },
    ]
    schema = ", ".join(
        f"{column} {infer_column_type(column)}"
        for column in ("customer_id", *churn.SCORE_INPUTS)
    )
    customer_view_df = make_df(
        spark, schema, [{"customer_id": index, **row} for index, row in enumerate(rows)]
    )
    assert collect_sorted_by_key(
        churn.score(customer_view_df),
        "customer_id",
        "churn_score",
        "churn_band",
        "retention_action",
    ) == [
        (6, "CHURN_BAIXO", "MANTER_RELACIONAMENTO"),
        (35, "CHURN_MEDIO", "NUTRICAO_PREVENTIVA"),
        (55, "CHURN_ALTO", "OFERTA_REATIVACAO_CARTAO"),
        (100, "CHURN_CRITICO", "ACIONAR_RETENCAO_URGENTE"),
    ]


def test_feature_block_replaces_columns_in_place_and_fills_defaults_for_unmatched_customers(
    spark,
):
    customer_view_df = make_df(
        spark, "customer_id INT, offers INT, segment STRING", [(1, 9, "A"), (2, 9, "B")]
    )
    features_df = make_df(
        spark,
        "customer_id INT, offers INT, crm_cluster STRING",
        [(1, 3, "RESPONSIVO"), (7, 1, "SEM_CRM")],
    )
    assert sorted(join_feature_blocks(customer_view_df, features_df).collect()) == [
        (1, 3, "A", "RESPONSIVO"),
        (2, 0, "B", "SEM_CRM"),
    ]
