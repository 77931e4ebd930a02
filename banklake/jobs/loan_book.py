"""Loan book job: build month-end snapshots and monthly KPIs from contracts and instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains import loan_book
from banklake.plans.bank import Bank
from banklake.plans.tables import LOAN_BOOK, LOAN_BOOK_KPIS
from banklake.sources.lakehouse import Lakehouse

# Each task writes one file per month, so use fewer partitions when writing the history to limit small files.
STORED_PARTITION_MULTIPLIER = 1.5


def build_loan_book(bank: Bank, lake: Lakehouse) -> DataFrame:
    """Overwrite the month-partitioned history and its KPIs, and return the stored history."""
    history_df = loan_book.history(
        bank.customer_contracts,
        bank.instalments,
        bank.reporting_date,
        STORED_PARTITION_MULTIPLIER,
    )
    loan_book_df = lake.write(LOAN_BOOK, history_df)
    lake.write(LOAN_BOOK_KPIS, loan_book.calculate_monthly_kpis(loan_book_df))
    lake.analyze([LOAN_BOOK, LOAN_BOOK_KPIS])
    return loan_book_df
