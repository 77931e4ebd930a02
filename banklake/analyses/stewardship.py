"""Data stewardship checks for unknown codes and conflicts between source systems."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from banklake.domains.customers import FEED_ORDER_COLUMNS
from banklake.functions.money import total
from banklake.functions.rules import literal, is_in
from banklake.operators.columns import project, union_by_name, aggregate_by
from banklake.operators.latest import latest_by

# The bank's reference codes for channels, loan products and statuses.
CHANNELS = (
    "APP",
    "SITE",
    "AGENCIA",
    "CORRESPONDENTE",
    "WHATSAPP",
    "CALL_CENTER",
    "OPEN_FINANCE",
)
LOAN_PRODUCTS = (
    "EMPRESTIMO_PESSOAL",
    "CONSIGNADO_PRIVADO",
    "CONSIGNADO_PUBLICO",
    "CONSIGNADO_INSS",
    "REFINANCIAMENTO",
    "ANTECIPACAO_FGTS",
)
_UNSETTLED_STATUSES = ("CANCELADA", "NEGADA", "PENDENTE", "ESTORNADA")
_LOAN_CODES = {"channel": CHANNELS, "product": LOAN_PRODUCTS}


class CodeAuditConfig(NamedTuple):
    """Audit settings for a table: its monetary amount column and the accepted codes for each audited column."""

    money: str
    known: Mapping[str, Sequence[str]]


CODE_AUDIT_CONFIGS = {
    "customer_profile": CodeAuditConfig(
        "0", {"status": ("ATIVO", "INATIVO", "BLOQUEADO", "ENCERRADO", "EM_ANALISE")}
    ),
    "silver_accounts": CodeAuditConfig(
        "balance",
        {
            "status": ("ATIVA", "INATIVA", "BLOQUEADA", "ENCERRADA", "EM_ANALISE"),
            "channel": CHANNELS,
        },
    ),
    "silver_cards": CodeAuditConfig(
        "credit_limit", {"status": ("ATIVO", "BLOQUEADO", "CANCELADO", "EM_ANALISE")}
    ),
    "silver_transactions": CodeAuditConfig(
        "amount", {"status": ("EFETIVADA", *_UNSETTLED_STATUSES), "channel": CHANNELS}
    ),
    "silver_card_purchases": CodeAuditConfig(
        "amount", {"status": ("APROVADA", *_UNSETTLED_STATUSES)}
    ),
    "silver_card_statements": CodeAuditConfig(
        "billed",
        {
            "status": (
                "ABERTA",
                "FECHADA",
                "PAGA",
                "PAGA_EM_ATRASO",
                "EM_ATRASO",
                "PARCIAL",
            )
        },
    ),
    "silver_proposals": CodeAuditConfig(
        "amount",
        {
            "status": ("APROVADA", "REPROVADA", "EM_ANALISE", "CANCELADA", "EXPIRADA"),
            **_LOAN_CODES,
        },
    ),
    "silver_contracts": CodeAuditConfig(
        "amount",
        {
            "status": ("ATIVO", "QUITADO", "RENEGOCIADO", "INADIMPLENTE", "CANCELADO"),
            **_LOAN_CODES,
        },
    ),
    "silver_instalments": CodeAuditConfig(
        "amount",
        {"status": ("ABERTA", "PAGA", "PAGA_EM_ATRASO", "EM_ATRASO", "RENEGOCIADA")},
    ),
}
# Synonyms sent by source systems, mapped to their possible canonical codes.
CODE_SYNONYMS = {
    "SETTLED": ("EFETIVADA",),
    "APPROVED": ("APROVADA",),
    "PAID": ("PAGA",),
    "ACTIVE": ("ATIVO", "ATIVA"),
    "MOBILE": ("APP",),
    "APLICATIVO": ("APP",),
    "PORTAL": ("SITE",),
    "EMPRÉSTIMO PESSOAL": ("EMPRESTIMO_PESSOAL",),
}

# Fields stored in both the core system and a feed, as (core column, feed name, feed column).
SHARED_FIELDS = {
    "CITY": ("city", "ADDRESS", "city"),
    "STATE": ("state", "ADDRESS", "state"),
    "SEGMENT": ("segment", "SEGMENT", "segment"),
    "STATUS": ("status", "APP", "app_status"),
}
STATUS_CONFLICT = """core_value = 'ATIVO' AND feed_value IN ('INATIVO', 'BLOQUEADO', 'DESINSTALADO')
    OR core_value IN ('INATIVO', 'BLOQUEADO', 'ENCERRADO') AND feed_value = 'ATIVO'"""


def _find_unknown_codes_in_table(table_name: str, df: DataFrame) -> DataFrame:
    amount_expr, known_codes = CODE_AUDIT_CONFIGS[table_name]

    def build_stack_args(column: str) -> str:
        synonym_pairs = (
            (synonym, code)
            for synonym, codes in CODE_SYNONYMS.items()
            for code in codes
            if code in known_codes[column]
        )
        when_clauses = " ".join(
            f"WHEN {literal(synonym)} THEN {literal(code)}"
            for synonym, code in synonym_pairs
        )
        return f"{literal(column)}, {column}, CASE {column} {when_clauses} END, {is_in(column, known_codes[column])}"

    totals_by_codes = aggregate_by(
        df, list(known_codes), rows="count(*)", money=total(amount_expr)
    )
    stack_expr = f"stack({len(known_codes)}, {', '.join(map(build_stack_args, known_codes))}) AS (column_name, code, meaning, is_known)"
    unknown_codes = project(
        totals_by_codes, "rows", "money", stack_expr, source=literal(table_name)
    ).filter("is_known IS NOT TRUE")
    return aggregate_by(
        unknown_codes,
        ["source", "column_name", "code", "meaning"],
        row_count="sum(rows)",
        money=total("money"),
    )


def find_unknown_codes(**tables: DataFrame) -> DataFrame:
    """Return unknown codes with row counts and total amounts, for cleaned tables keyed as in ``CODE_AUDIT_CONFIGS``.

    Rules that match on known codes silently skip these rows. Null and empty values are also reported.
    """
    return union_by_name(
        _find_unknown_codes_in_table(table_name, df)
        for table_name, df in tables.items()
    )


def find_source_conflicts(customers: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per customer and field where the core record conflicts with the latest feed record."""
    relevant_feeds = feeds.filter(
        is_in("feed", sorted({feed for _, feed, _ in SHARED_FIELDS.values()}))
    )
    latest_records = latest_by(
        relevant_feeds, ["customer_id", "feed"], FEED_ORDER_COLUMNS
    )
    stack_args = ", ".join(
        f"{literal(field)}, core.{core_column}, IF(feed = {literal(feed)}, current.{feed_column}, NULL)"
        for field, (core_column, feed, feed_column) in SHARED_FIELDS.items()
    )
    field_values = project(
        customers.alias("core").join(latest_records.alias("current"), "customer_id"),
        "customer_id",
        f"stack({len(SHARED_FIELDS)}, {stack_args}) AS (field, core_value, feed_value)",
        "updated_on AS core_updated_on",
        "record_id",
        "as_of AS feed_as_of",
    )
    non_empty_values = field_values.filter("core_value <> '' AND feed_value <> ''")
    return non_empty_values.filter(
        f"IF(field = 'STATUS', {STATUS_CONFLICT}, core_value <> feed_value)"
    )
