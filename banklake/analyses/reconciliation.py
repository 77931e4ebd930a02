"""Reconciliation checks and row-level data quality exceptions for data stewards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from banklake.domains.payments import EFFECTIVE
from banklake.functions.lists import length
from banklake.functions.money import round_to_cents, array_sum
from banklake.functions.rules import literal, when_or_null
from banklake.functions.text import code
from banklake.operators.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from banklake.operators.skew import lookup_join

# SQL expressions that count a contract's findings per issue type, from the contract row and its instalment aggregates.
CONTRACT_ISSUES = {
    "NO_INSTALMENTS": "IF(booked IS NULL, 1, 0)",
    "DUPLICATE_NUMBER": "repeats",
    "MISSING_NUMBER": "term - numbers_in_term",
    "STATUS_CONFLICT": "IF((status = 'QUITADO' AND unpaid > 0) OR (status = 'INADIMPLENTE' AND overdue = 0), 1, 0)",
    "BAD_DATES": "coalesce(misdated, 0) + IF(dates_inconsistent, 1, 0)",
}


def _flag_label_exprs(*flag_columns: str) -> list[str]:
    return [when_or_null(column, literal(column)) for column in flag_columns]


# Per cleaned table: the primary key, and SQL expressions that return a defect label, or null if the row passes.
QUALITY_CHECKS_BY_TABLE = {
    "silver_accounts": (
        "account_id",
        [*_flag_label_exprs("customer_orphan", "dates_inconsistent"), "balance_defect"],
    ),
    "silver_cards": (
        "card_id",
        [*_flag_label_exprs("customer_orphan", "dates_inconsistent"), "limit_defect"],
    ),
    "silver_transactions": (
        "transaction_id",
        [
            *_flag_label_exprs("account_orphan", "customer_orphan", "is_future"),
            "amount_defect",
        ],
    ),
    "silver_card_purchases": (
        "purchase_id",
        [
            *_flag_label_exprs("card_orphan", "customer_orphan", "is_future"),
            "amount_defect",
        ],
    ),
    "silver_card_statements": (
        "statement_id",
        _flag_label_exprs(
            "card_orphan",
            "customer_orphan",
            "billed_missing",
            "is_overpaid",
            "dates_inconsistent",
        ),
    ),
    "silver_proposals": (
        "proposal_id",
        _flag_label_exprs(
            "customer_orphan", "score_missing", "is_future", "amount_invalid"
        ),
    ),
    "silver_contracts": (
        "contract_id",
        _flag_label_exprs(
            "customer_orphan",
            "proposal_orphan",
            "balance_negative",
            "dates_inconsistent",
        ),
    ),
    "silver_instalments": (
        "instalment_id",
        _flag_label_exprs(
            "contract_orphan", "customer_orphan", "is_overpaid", "paid_too_early"
        ),
    ),
    "silver_customers": (
        "customer_id",
        [
            when_or_null("income_band = 'NAO_INFORMADO'", "'income_missing'"),
            when_or_null("birth_date IS NULL", "'no_birth_date'"),
        ],
    ),
    "customer_profile": (
        "customer_id",
        [
            when_or_null("credit_score IS NULL", "'no_score'"),
            when_or_null("state IS NULL", "'no_state'"),
        ],
    ),
}


def find_quality_exceptions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per record and defect in the given cleaned tables, which are keyed by table name."""

    def explode_defects(table_name: str) -> DataFrame:
        key_column, defect_exprs = QUALITY_CHECKS_BY_TABLE[table_name]
        explode_expr = f"explode(array({', '.join(defect_exprs)}))"
        return project(
            tables[table_name],
            source=literal(table_name),
            row_id=key_column,
            defect=explode_expr,
        )

    return union_by_name(map(explode_defects, tables)).filter("defect IS NOT NULL")


def reconcile_contracts(contracts: DataFrame, instalments: DataFrame) -> DataFrame:
    """Reconcile contracts with instalments, counting missing records, duplicates, status conflicts and invalid dates."""
    contract_terms = project(contracts, "contract_id", "signed_on", "term")
    counts_by_instalment_no = aggregate_by(
        lookup_join(
            instalments, contract_terms, ["contract_id"], spread_by="instalment_id"
        ),
        ["contract_id", "instalment_no", "term"],
        booked="count(*)",
        unpaid="count_if(status IN ('ABERTA', 'EM_ATRASO'))",
        overdue="count_if(status = 'EM_ATRASO')",
        misdated="count_if(due_on < signed_on OR paid_on < signed_on OR paid_too_early)",
    )
    counts_by_contract = aggregate_by(
        counts_by_instalment_no,
        ["contract_id"],
        **{
            column: f"sum({column})"
            for column in ("booked", "unpaid", "overdue", "misdated")
        },
        repeats="sum(IF(instalment_no IS NULL, 0, booked - 1))",
        numbers_in_term="count_if(instalment_no BETWEEN 1 AND term)",
    )
    contract_details = project(
        contracts,
        "contract_id",
        "term",
        "status",
        "dates_inconsistent",
        has_contract="true",
    )
    issue_exprs = {
        "NO_CONTRACT": when_or_null("has_contract IS NULL", "booked"),
        **{
            issue: when_or_null("has_contract", count_expr)
            for issue, count_expr in CONTRACT_ISSUES.items()
        },
    }
    stack_args = ", ".join(
        f"{literal(issue)}, CAST({count_expr} AS BIGINT)"
        for issue, count_expr in issue_exprs.items()
    )
    joined = contract_details.join(counts_by_contract, "contract_id", "full")
    issue_counts = project(
        joined,
        "contract_id",
        f"stack({len(issue_exprs)}, {stack_args}) AS (issue, findings)",
    )
    return issue_counts.filter("findings > 0")


def summarise_findings(findings: DataFrame) -> DataFrame:
    """Count affected contracts and total findings per issue type."""
    return aggregate_by(
        findings, ["issue"], contracts="count(*)", findings="sum(findings)"
    )


def find_payment_mismatches(statements: DataFrame, instalments: DataFrame) -> DataFrame:
    """Return statements and instalments whose settled payments do not sum to the recorded paid amount."""

    def calculate_payment_totals(
        documents: DataFrame, source: str, key_column: str
    ) -> DataFrame:
        return project(
            documents,
            source=literal(source),
            document_id=key_column,
            customer_id="customer_id",
            booked="coalesce(paid, 0)",
            received=array_sum(
                "payments",
                round_to_cents("entry.amount"),
                f"{code('entry.status')} = {literal(EFFECTIVE)}",
            ),
            entries=length("payments"),
        )

    payment_totals = union_by_name(
        [
            calculate_payment_totals(statements, "STATEMENT", "statement_id"),
            calculate_payment_totals(instalments, "INSTALMENT", "instalment_id"),
        ]
    )
    return with_columns(
        payment_totals.filter("received <> booked"),
        difference="CAST(received - booked AS DECIMAL(28, 2))",
    )
