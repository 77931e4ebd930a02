"""Dashboard job: build a star schema of six facts and conformed date, customer, product and channel dimensions.

Null, empty and unmatched natural keys map to each dimension's unknown member, so joins never drop
fact rows. Surrogate keys are yyyyMMdd for dates and the natural key's rank for other dimensions,
which makes them deterministic across runs over the same data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains import transfers
from banklake.domains.accounts import calendar
from banklake.domains.customers import PROFILE_ATTRIBUTES
from banklake.errors import ForeignKeyViolationError
from banklake.functions.dates import day_of
from banklake.functions.money import total
from banklake.functions.rules import literal
from banklake.operators.columns import (
    with_columns,
    literal_rows,
    project,
    union_by_name,
    aggregate_by,
)
from banklake.operators.numbering import number_rows
from banklake.operators.skew import lookup_join
from banklake.plans.bank import Bank
from banklake.session import concurrently
from banklake.sources.lakehouse import Lakehouse, Table
from banklake.sources.scratch import ScratchDirectory

UNKNOWN_KEY = 0
UNKNOWN_LABEL = "DESCONHECIDO"

# For each dimension, the natural key used to join source rows and the label column shown in control totals.
NATURAL_KEYS = {
    "date": "calendar_date",
    "customer": "customer_id",
    "product": "product",
    "channel": "channel",
}
LABEL_COLUMNS = {
    "date": "month",
    "customer": "segment",
    "product": "product",
    "channel": "channel",
}
DIMENSIONS = {
    name: Table(
        "gold",
        f"dim_{name}",
        f"The {name} dimension of the star model",
        unique=f"{name}_key",
    )
    for name in NATURAL_KEYS
}
FACTS = {
    name: Table(
        "gold",
        f"fact_{name.lower()}",
        f"One row per {name.lower()} in the star model",
        sort_by="date_key",
    )
    for name in (
        "TRANSACTION",
        "PURCHASE",
        "STATEMENT",
        "PROPOSAL",
        "CONTRACT",
        "TRANSFER",
    )
}


def _build_fact_sources(bank: Bank) -> dict[str, DataFrame]:
    """Return each fact's source rows in a common schema: source ID, natural keys and amount."""

    def to_fact_schema(
        df: DataFrame, id_column: str, date_expr: str, amount_column: str = "amount"
    ) -> DataFrame:
        return project(
            df,
            "customer_id",
            "product",
            "channel",
            source_id=id_column,
            calendar_date=date_expr,
            amount=amount_column,
        )

    def with_product(
        df: DataFrame,
        lookup_df: DataFrame,
        join_key: str,
        id_column: str,
        raw_table: str,
    ) -> DataFrame:
        return lookup_join(
            df,
            lookup_df.select(join_key, "product"),
            [join_key],
            spread_by=id_column,
            sample_from=bank.raw[raw_table],
        )

    valid_transactions = bank.transactions.filter("is_valid")
    valid_purchases = bank.purchases.filter("is_valid")
    transactions = with_product(
        valid_transactions,
        bank.accounts,
        "account_id",
        "transaction_id",
        "account_transactions",
    )
    purchases = with_product(
        valid_purchases, bank.cards, "card_id", "purchase_id", "card_purchases"
    )
    statements = with_product(
        bank.statements, bank.cards, "card_id", "statement_id", "card_statements"
    )
    return {
        "TRANSACTION": to_fact_schema(
            transactions, "transaction_id", day_of("occurred_at")
        ),
        "PURCHASE": to_fact_schema(purchases, "purchase_id", day_of("occurred_at")),
        "STATEMENT": to_fact_schema(
            with_columns(statements, channel="''"),
            "statement_id",
            "trunc(billing_month, 'month')",
            "billed",
        ),
        "PROPOSAL": to_fact_schema(bank.proposals, "proposal_id", "proposed_on"),
        "CONTRACT": to_fact_schema(bank.contracts, "contract_id", "signed_on"),
        "TRANSFER": to_fact_schema(
            transfers.classify_requests(bank.transfer_decisions),
            "contract_id",
            "requested_on",
            "balance",
        ),
    }


def _build_dimension(name: str, bank: Bank, codes: DataFrame) -> DataFrame:
    """Build a dimension, including its unknown member."""
    surrogate_key = f"{name}_key"
    natural_key = NATURAL_KEYS[name]
    if name == "date":
        calendar_df = calendar(bank.spark, last_day=bank.reporting_date)
        members = with_columns(
            calendar_df, date_key="year * 10000L + month_no * 100 + day_no"
        )
    elif name == "customer":
        members = number_rows(
            project(bank.profile, natural_key, "full_name", *PROFILE_ATTRIBUTES),
            [natural_key],
            surrogate_key,
        )
    else:
        members = number_rows(
            codes.filter(f"{natural_key} <> ''").select(natural_key).distinct(),
            [natural_key],
            surrogate_key,
        )
    unknown = literal_rows(
        bank.spark,
        {surrogate_key: "BIGINT", LABEL_COLUMNS[name]: "STRING"},
        [(UNKNOWN_KEY, UNKNOWN_LABEL)],
    )
    return union_by_name([unknown, members])


def _with_surrogate_keys(fact_df: DataFrame, lake: Lakehouse) -> DataFrame:
    joined_df = fact_df
    for name, natural_key in NATURAL_KEYS.items():
        members = (
            lake[DIMENSIONS[name]]
            .filter(f"{name}_key <> {UNKNOWN_KEY}")
            .select(natural_key, f"{name}_key")
        )
        joined_df = lookup_join(
            joined_df,
            members,
            [natural_key],
            spread_by="source_id",
            sample_from=fact_df,
        )
    key_exprs = (
        f"coalesce({name}_key, {UNKNOWN_KEY}) AS {name}_key" for name in DIMENSIONS
    )
    return project(joined_df, "source_id", *key_exprs, "amount")


def _union_facts(lake: Lakehouse) -> DataFrame:
    return union_by_name(
        with_columns(lake[table], fact=literal(name)) for name, table in FACTS.items()
    )


def check_foreign_keys(lake: Lakehouse) -> None:
    """Raise ``ForeignKeyViolationError`` if a stored fact has a key that is null or missing from its dimension."""
    stack_args = ", ".join(f"{literal(name)}, {name}_key" for name in DIMENSIONS)
    fact_keys = project(
        _union_facts(lake),
        "fact",
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, key)",
    ).distinct()
    dim_keys = union_by_name(
        project(lake[table], dimension=literal(name), key=table.unique)
        for name, table in DIMENSIONS.items()
    )
    violations = fact_keys.join(dim_keys, ["dimension", "key"], "left_anti").take(5)
    if violations:
        raise ForeignKeyViolationError(
            ", ".join(
                f"{row.fact} has the {row.dimension} key {row.key}"
                for row in violations
            )
        )


def calculate_control_totals(lake: Lakehouse) -> DataFrame:
    """Return row counts and total amounts for the stored facts, grouped by fact and dimension labels."""
    facts = labelled = _union_facts(lake)
    for name, table in DIMENSIONS.items():
        labels = lake[table].select(table.unique, LABEL_COLUMNS[name])
        labelled = lookup_join(
            labelled, labels, [table.unique], spread_by="source_id", sample_from=facts
        )
    return aggregate_by(
        labelled,
        ["fact", *LABEL_COLUMNS.values()],
        row_count="count(*)",
        amount=total("amount"),
    )


def build_star_schema(bank: Bank, lake: Lakehouse) -> DataFrame:
    """Overwrite the dimensions and facts in the gold layer, validate foreign keys and return the control totals."""
    with ScratchDirectory(bank.spark, "star") as scratch:
        sources = _build_fact_sources(bank)
        staged = dict(
            zip(sources, concurrently(bank.spark, scratch.store, sources.values()))
        )
        codes = scratch.store(
            union_by_name(staged.values()).select("product", "channel").distinct()
        )
        concurrently(
            bank.spark,
            lambda name: lake.write(
                DIMENSIONS[name], _build_dimension(name, bank, codes)
            ),
            DIMENSIONS,
        )
        concurrently(
            bank.spark,
            lambda name: lake.write(
                FACTS[name], _with_surrogate_keys(staged[name], lake)
            ),
            FACTS,
        )
    lake.analyze([*DIMENSIONS.values(), *FACTS.values()])
    check_foreign_keys(lake)
    return calculate_control_totals(lake)
