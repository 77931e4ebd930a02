"""Date and month expressions, and the default reporting date."""

from __future__ import annotations

from datetime import date

from banklake.functions.rules import literal

# Date range of the bank's history. Ages and "days since" metrics are relative to the reporting
# date, never the system clock, so job output is reproducible.
HISTORY_START = date(2020, 1, 1)
REPORTING_DATE = date(2026, 12, 31)


def day_of(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def month_of(expression: str) -> str:
    """Format a date or timestamp as yyyy-MM.

    Concatenation is several times cheaper than ``date_format``, which is only used for years outside 1000-9999.
    """
    date_expr = day_of(expression)
    year_month = f"concat(CAST(year({date_expr}) AS STRING), '-', lpad(CAST(month({date_expr}) AS STRING), 2, '0'))"
    return f"IF(year({date_expr}) BETWEEN 1000 AND 9999, {year_month}, date_format({date_expr}, 'yyyy-MM'))"


def month_number(date_expr: str) -> str:
    """Convert a date to a sequential month index for month arithmetic."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def month_label(month_index: str) -> str:
    """Format a sequential month index as yyyy-MM."""
    year = f"CAST(({month_index}) DIV 12 AS STRING)"
    month = f"CAST(({month_index}) % 12 + 1 AS STRING)"
    return f"concat(lpad({year}, 4, '0'), '-', lpad({month}, 2, '0'))"


def days_since(date_expr: str, reporting_date: date) -> str:
    """Return the number of days from a date to the reporting date; negative for later dates."""
    return f"datediff({literal(reporting_date)}, {date_expr})"
