"""Collections: contact attempts on delinquent loans, resulting settlements and recovered amounts.

Contacts, settlements and settlement payments are nested in the contract row, so the effective
settlement is selected with array functions, without a join or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains.payments import EFFECTIVE
from banklake.functions.dates import month_of
from banklake.functions.draws import hash_uniform
from banklake.functions.lists import length
from banklake.functions.money import round_rate, array_sum, ratio, total
from banklake.functions.rules import (
    bucket_by_thresholds,
    case_when,
    holds,
    when_or_null,
)
from banklake.operators.columns import (
    explode_entries,
    with_columns,
    project,
    aggregate_by,
)
from banklake.operators.numbering import number_rows

# Contact status and outcome by exclusive upper bound of the outcome factor (0 to 1, lower is better).
NEGOTIATION_THRESHOLD = 0.31
CONTACT_STATUS_THRESHOLDS = {
    0.74: "REALIZADO",
    0.88: "SEM_CONTATO",
    0.96: "FALHA_CANAL",
}
OUTCOME_THRESHOLDS = {
    0.18: "PROMESSA_PAGAMENTO",
    NEGOTIATION_THRESHOLD: "ACORDO_NEGOCIADO",
    0.48: "CLIENTE_SEM_INTERESSE",
    0.64: "SEM_RESPOSTA",
    0.78: "CONTATO_INVALIDO",
    0.90: "RETORNAR_DEPOIS",
}

PORTFOLIO_RULES = {
    "is_npl OR days_past_due >= 90": "COBRANCA_NPL",
    "days_past_due >= 60": "COBRANCA_61_90",
    "days_past_due >= 31": "COBRANCA_31_60",
    "days_past_due >= 1": "COBRANCA_1_30",
}

# The probability of scheduling each candidate attempt increases with delinquency severity.
MAX_ATTEMPTS = 5
ATTEMPT_PROBABILITIES = {
    "is_npl": 0.90,
    "days_past_due >= 60": 0.78,
    "days_past_due >= 30": 0.60,
}
BASE_ATTEMPT_PROBABILITY = 0.42

# The settlement status determines which instalments should have been paid by now.
DAYS_TO_FIRST_DUE = 7
PAYMENT_EXPECTED = (
    "status = 'CUMPRIDO'"
    " OR (status = 'EM_ABERTO' AND instalment_no <= greatest(1, floor(0.45 * instalments)))"
    " OR (status = 'QUEBRADO' AND instalment_no = 1)"
)

CLUSTER_RULES = {
    "broken_settlements > 0": "ACORDO_QUEBRADO",
    "recovered > 0": "RECUPERADO",
    "open_settlements > 0": "ACORDO_EM_ABERTO",
    "unreached >= 3": "DIFICIL_CONTATO",
}
COLLECTION_RISK = "broken_settlements > 0 OR worst_contact_dpd >= 90 OR unreached >= 3"

# Loan columns included in the collection mart.
LOAN_ATTRIBUTES = (
    "product",
    "amount",
    "balance",
    "status",
    "dpd_bucket",
    "overdue_amount",
    "overdue_instalments",
    "worst_instalment_dpd",
    "is_delinquent",
    "is_npl",
)

_IS_EFFECTIVE = f"entry.status = '{EFFECTIVE}'"


def _with_settlement_attempt_index(contracts: DataFrame) -> DataFrame:
    """Add the 1-based array index of the earliest negotiation that led to a settlement, if any."""
    settlement_condition = f"contact.outcome_factor < {NEGOTIATION_THRESHOLD} AND contact.settlement IS NOT NULL"
    sort_key = "named_struct('undated', contact.contacted_on IS NULL, 'day', contact.contacted_on, 'no', place + 1)"
    candidates_expr = f"transform(contacts, (contact, place) -> {when_or_null(settlement_condition, sort_key)})"
    return with_columns(contracts, settling_attempt=f"array_min({candidates_expr}).no")


def settlements(contracts: DataFrame) -> DataFrame:
    """Return each loan's effective (earliest negotiated) settlement with its payments array."""
    first_settlement_df = project(
        _with_settlement_attempt_index(contracts),
        "contract_id",
        "customer_id",
        "settling_attempt AS attempt_no",
        settlement="explode(slice(contacts.settlement, settling_attempt, 1))",
    )
    return project(
        first_settlement_df,
        "contract_id",
        "attempt_no",
        "customer_id",
        "settlement.agreed_on",
        "settlement.amount",
        "settlement.instalments",
        "settlement.status",
        instalment_amount=ratio("settlement.amount", "settlement.instalments", 2),
        first_due_on=f"date_add(settlement.agreed_on, {DAYS_TO_FIRST_DUE})",
        is_standing=holds("settlement.status IN ('CUMPRIDO', 'EM_ABERTO')"),
        payments=length("settlement.payments"),
        recovered=array_sum("settlement.payments", "entry.amount", _IS_EFFECTIVE),
        payment_list="settlement.payments",
    )


def assign_settlement_numbers(settlements_df: DataFrame) -> DataFrame:
    """Drop the payments array and assign consecutive numbers ordered by customer and contract."""
    return number_rows(
        settlements_df.drop("payment_list"),
        ["customer_id", "contract_id"],
        "settlement_no",
    )


def settlement_payments(settlements_df: DataFrame) -> DataFrame:
    """Explode the effective settlements into one row per payment."""
    parent_columns = ("contract_id", "customer_id")
    return project(
        explode_entries(settlements_df, "payment_list", *parent_columns),
        *parent_columns,
        "entry_no",
        "entry.*",
    )


def settlement_schedule(settlements_df: DataFrame) -> DataFrame:
    """Build each settlement's monthly instalment schedule with amounts due and received."""
    schedule_df = with_columns(
        settlements_df.filter("instalments >= 1"),
        instalment_no="explode(sequence(1, instalments))",
    )
    return project(
        schedule_df,
        "contract_id",
        "instalment_no",
        due_on="add_months(first_due_on, instalment_no - 1)",
        amount_due="instalment_amount",
        payment_expected=holds(PAYMENT_EXPECTED),
        received=array_sum(
            "payment_list",
            "entry.amount",
            f"{_IS_EFFECTIVE} AND entry.instalment_no = instalment_no",
        ),
    )


def contacts(contracts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per collection attempt with its outcome and effective settlement, if any."""
    parent_columns = ("contract_id", "customer_id", "days_past_due", *extra_columns)
    attempts_df = with_columns(
        explode_entries(
            _with_settlement_attempt_index(contracts),
            "contacts",
            *parent_columns,
            "settling_attempt",
        ),
        settlement=when_or_null("entry_no = settling_attempt", "entry.settlement"),
    )
    return project(
        attempts_df,
        *parent_columns,
        "entry_no AS attempt_no",
        "entry.contacted_on",
        "entry.channel",
        "entry.approach",
        month=month_of("entry.contacted_on"),
        contact_status=bucket_by_thresholds(
            "entry.outcome_factor", "<", CONTACT_STATUS_THRESHOLDS, "CANCELADO"
        ),
        outcome=bucket_by_thresholds(
            "entry.outcome_factor", "<", OUTCOME_THRESHOLDS, "FALHA_OPERACIONAL"
        ),
        is_negotiation=holds(f"entry.outcome_factor < {NEGOTIATION_THRESHOLD}"),
        has_settlement="settlement IS NOT NULL",
        settlement_status="coalesce(settlement.status, 'SEM_ACORDO')",
        agreed_on="settlement.agreed_on",
        settled_amount="coalesce(settlement.amount, 0)",
        settlement_instalments="coalesce(settlement.instalments, 0)",
        settlement_payments=length("settlement.payments"),
        last_paid_on="array_max(settlement.payments.paid_on)",
        recovered=array_sum("settlement.payments", "entry.amount", _IS_EFFECTIVE),
    )


def collection_mart(loans: DataFrame) -> DataFrame:
    """Return all contacts with loan attributes and portfolio; ``loans`` must include the arrears columns."""
    classified_df = with_columns(
        loans, portfolio=case_when(PORTFOLIO_RULES, "PREVENTIVA")
    )
    return contacts(classified_df, "portfolio", *LOAN_ATTRIBUTES)


def customer_collections(mart: DataFrame) -> DataFrame:
    """Aggregate contacts, settlements and recoveries per contacted customer and flag collection risk."""
    # Each contacted loan has exactly one first attempt, so this filter deduplicates loans without DISTINCT.
    is_first_attempt = "attempt_no = 1"
    metrics_df = aggregate_by(
        mart,
        ["customer_id"],
        contacts="count(*)",
        contracts_contacted=f"count_if({is_first_attempt})",
        reached="count_if(contact_status = 'REALIZADO')",
        unreached="count_if(contact_status = 'SEM_CONTATO')",
        negotiations="count_if(is_negotiation)",
        last_contacted_on="max(contacted_on)",
        worst_contact_dpd="coalesce(max(days_past_due), 0)",
        contacted_overdue=total("overdue_amount"),
        distinct_overdue=total("overdue_amount", where=is_first_attempt),
        settlements="count_if(has_settlement)",
        kept_settlements="count_if(settlement_status = 'CUMPRIDO')",
        broken_settlements="count_if(settlement_status = 'QUEBRADO')",
        open_settlements="count_if(settlement_status = 'EM_ABERTO')",
        settled_amount=total("settled_amount"),
        recovered=total("recovered"),
    )
    return with_columns(
        metrics_df,
        collection_cluster=case_when(CLUSTER_RULES, "EM_COBRANCA"),
        collection_risk=COLLECTION_RISK,
    )


def calculate_monthly_kpis(mart: DataFrame) -> DataFrame:
    """Calculate contact volume, success rate and recoveries by month, portfolio, channel and approach."""
    dimensions = ["month", "portfolio", "channel", "approach"]
    loan_metrics_df = aggregate_by(
        mart,
        [*dimensions, "customer_id", "contract_id", "overdue_amount"],
        contacts="count(*)",
        reached="count_if(contact_status = 'REALIZADO')",
        unreached="count_if(contact_status = 'SEM_CONTATO')",
        negotiations="count_if(is_negotiation)",
        settlements="count_if(has_settlement)",
        contacted_overdue=total("overdue_amount"),
        recovered=total("recovered"),
    )
    return aggregate_by(
        loan_metrics_df,
        dimensions,
        contacts="sum(contacts)",
        customers="count(DISTINCT customer_id)",
        contracts="count(*)",
        reached="sum(reached)",
        unreached="sum(unreached)",
        negotiations="sum(negotiations)",
        success_rate=ratio("sum(negotiations)", "sum(contacts)"),
        contacted_overdue=total("contacted_overdue"),
        distinct_overdue=total("overdue_amount"),
        settlements="sum(settlements)",
        recovered=total("recovered"),
    )


def build_worklist(loans: DataFrame) -> DataFrame:
    """Deterministically sample up to five numbered attempts per delinquent or non-performing loan."""
    candidates_df = project(
        loans.filter("is_delinquent OR is_npl"),
        "contract_id",
        "customer_id",
        "days_past_due",
        chance=round_rate(case_when(ATTEMPT_PROBABILITIES, BASE_ATTEMPT_PROBABILITY)),
        attempt_no=f"explode(sequence(1, {MAX_ATTEMPTS}))",
    )
    sampled_df = candidates_df.filter(
        f"{hash_uniform('contract_id', 'attempt_no', salt='collect')} < chance"
    )
    return number_rows(
        sampled_df, ["customer_id", "contract_id", "attempt_no"], "task_no"
    )
