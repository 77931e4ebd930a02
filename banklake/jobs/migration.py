"""Schema migrations that add and backfill a column on an existing table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from banklake.errors import MigrationError
from banklake.functions.money import total
from banklake.operators.columns import project, aggregate_by
from banklake.plans.tables import CUSTOMER_VIEW, EXECUTIVE_CUSTOMERS
from banklake.sources.lakehouse import Lakehouse, Table

logger = logging.getLogger(__name__)


def backfill_amount(
    lake: Lakehouse, table: Table, column: str, source: Table, join_key: str
) -> Row:
    """Backfill an amount column from ``source`` on ``join_key``, adding it if missing and filling nulls with 0.

    Rows with no match in the source keep their existing value. The table is replaced only once the
    new version is fully written, so the migration is idempotent and safe to interrupt. Returns the
    validation metrics: row count, non-null count and column total.
    """
    lake.require([table, source])
    target_df = lake[table]
    source_df = project(lake[source], join_key, _value=column, _matched="true")
    existing_value = column if column in target_df.columns else "NULL"
    backfill_expr = f"coalesce(IF(_matched, _value, {existing_value}), 0) AS `{column}`"
    columns = (
        target_df.columns
        if column in target_df.columns
        else [*target_df.columns, column]
    )
    migrated_df = project(
        target_df.join(source_df, join_key, "left"),
        *(backfill_expr if name == column else name for name in columns),
    )

    row_count = target_df.count()
    if migrated_df.count() != row_count:
        raise MigrationError(
            f"{source}.{join_key} is not unique, so filling {table} from it would add rows"
        )
    written_df = lake.write(lake.current(table).table, migrated_df, amends=True)
    lake.analyze([table])
    validation = aggregate_by(
        written_df, [], rows="count(*)", filled=f"count({column})", total=total(column)
    ).first()
    if not validation.rows == validation.filled == row_count:
        raise MigrationError(f"{table} had {row_count} rows and now has {validation}")
    logger.info("%s.%s filled: %s", table, column, validation)
    return validation


def backfill_contacted_overdue(lake: Lakehouse) -> DataFrame:
    """Backfill ``contacted_overdue`` in the executive customer view and return the migrated table."""
    backfill_amount(
        lake, EXECUTIVE_CUSTOMERS, "contacted_overdue", CUSTOMER_VIEW, "customer_id"
    )
    return lake[EXECUTIVE_CUSTOMERS]
