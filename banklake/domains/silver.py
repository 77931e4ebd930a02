"""Silver fact tables: cleaned records with orphan flags for unmatched foreign keys.

Orphans are kept so that totals reconcile with the source systems. ``customers`` is always the
cleaned customer table, so rows referencing a customer dropped during cleaning are also orphans.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from banklake.domains.accounts import clean_accounts
from banklake.domains.cards import clean_cards, clean_statements
from banklake.domains.credit import clean_contracts, clean_instalments, clean_proposals
from banklake.domains.movements import PURCHASE, TRANSACTION, clean_movements
from banklake.functions.dates import REPORTING_DATE
from banklake.operators.skew import flag_orphans


def accounts(holdings: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean accounts and add the ``customer_orphan`` flag."""
    return flag_orphans(
        clean_accounts(holdings), spread_by="account_id", customer=customers
    )


def transactions(
    raw: DataFrame,
    known_accounts: DataFrame,
    customers: DataFrame,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Deduplicate and clean transactions, then add the ``account_orphan`` and ``customer_orphan`` flags."""
    cleaned = clean_movements(raw, TRANSACTION, reporting_date)
    return flag_orphans(
        cleaned,
        spread_by="transaction_id",
        raw=raw,
        account=known_accounts,
        customer=customers,
    )


def cards(holdings: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean cards and add the ``customer_orphan`` flag."""
    return flag_orphans(clean_cards(holdings), spread_by="card_id", customer=customers)


def purchases(
    raw: DataFrame,
    known_cards: DataFrame,
    customers: DataFrame,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Deduplicate and clean purchases, then add the ``card_orphan`` and ``customer_orphan`` flags."""
    cleaned = clean_movements(raw, PURCHASE, reporting_date)
    return flag_orphans(
        cleaned, spread_by="purchase_id", raw=raw, card=known_cards, customer=customers
    )


def statements(
    raw: DataFrame, known_cards: DataFrame, customers: DataFrame
) -> DataFrame:
    """Clean statements and add the ``card_orphan`` and ``customer_orphan`` flags."""
    return flag_orphans(
        clean_statements(raw),
        spread_by="statement_id",
        raw=raw,
        card=known_cards,
        customer=customers,
    )


def proposals(
    raw: DataFrame, customers: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Clean loan applications and add the ``customer_orphan`` flag."""
    return flag_orphans(
        clean_proposals(raw, reporting_date),
        spread_by="proposal_id",
        raw=raw,
        customer=customers,
    )


def contracts(
    raw: DataFrame, known_proposals: DataFrame, customers: DataFrame
) -> DataFrame:
    """Clean loan contracts and add the ``customer_orphan`` and ``proposal_orphan`` flags."""
    cleaned = clean_contracts(raw)
    return flag_orphans(
        cleaned,
        spread_by="contract_id",
        raw=raw,
        customer=customers,
        proposal=known_proposals,
    )


def instalments(
    raw: DataFrame, known_contracts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Clean instalments and add the ``contract_orphan`` and ``customer_orphan`` flags."""
    cleaned = clean_instalments(raw)
    return flag_orphans(
        cleaned,
        spread_by="instalment_id",
        raw=raw,
        contract=known_contracts,
        customer=customers,
    )
