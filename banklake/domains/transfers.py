"""Loan transfers: requests to port a loan from another bank, and their outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from banklake.domains.contracts import ORIGINS, PAYROLL_PRODUCTS
from banklake.functions.dates import REPORTING_DATE, month_of
from banklake.functions.draws import hash_uniform
from banklake.functions.money import round_rate, mean, ratio, share_where, total
from banklake.functions.rules import (
    bucket_by_thresholds,
    case_when,
    holds,
    literal,
    map_codes,
    is_in,
    when_or_null,
)
from banklake.operators.columns import with_columns, project, aggregate_by
from banklake.operators.numbering import number_rows
from banklake.operators.skew import broadcast_if_small

# Only open loans above the minimum balance are eligible for transfer.
OPEN_STATUSES = ("ATIVO", "RENEGOCIADO")
MIN_BALANCE = 1000

# Request decision rules. decision_factor ranges from 0 to 1; lower is more favourable.
COMPETITIVE = "gain >= 0.015"
DECISION_RULES = {
    "days_past_due >= 90": "REPROVADA_RISCO",
    f"{COMPETITIVE} AND decision_factor < 0.58": "PAGA",
    "gain >= 0.005 AND decision_factor < 0.42": "PAGA",
    "gain < 0.002 AND decision_factor < 0.45": "PERDIDA_TAXA",
    "decision_factor < 0.12": "CANCELADA_CLIENTE",
    "decision_factor < 0.24": "RETIDA_BANCO_ORIGEM",
    "decision_factor < 0.34": "DOCUMENTACAO_PENDENTE",
}
PAID = "status = 'PAGA'"
STATUS_FLAGS = {
    "is_paid": PAID,
    "is_in_analysis": "status = 'EM_ANALISE'",
    "is_retained": "status = 'RETIDA_BANCO_ORIGEM'",
    "is_lost_on_rate": "status = 'PERDIDA_TAXA'",
    "is_refused_for_risk": "status = 'REPROVADA_RISCO'",
}
LOSS_REASONS = {
    "PERDIDA_TAXA": "TAXA_NAO_COMPETITIVA",
    "CANCELADA_CLIENTE": "CLIENTE_DESISTIU",
    "RETIDA_BANCO_ORIGEM": "RETENCAO_BANCO_ORIGEM",
    "REPROVADA_RISCO": "RISCO_CREDITO",
    "DOCUMENTACAO_PENDENTE": "DOCUMENTACAO_PENDENTE",
}

# Maps a loan's current product to its (product, subproduct, accounting code) after the transfer.
PRODUCT_MAPPING = {
    **{product: (product, "CONSIGNADO", 200) for product in PAYROLL_PRODUCTS},
    "REFINANCIAMENTO": ("PORTABILIDADE_REFIN", "RENOVACAO_REFIN", 300),
}
DEFAULT_PRODUCT_MAPPING = ("PORTABILIDADE_CREDITO_PESSOAL", "CREDITO_PESSOAL", 100)
TRANSFER_ORIGINS = {
    channel: origin for channel, origin in ORIGINS.items() if channel != "OPEN_FINANCE"
}

CLUSTER_RULES = {
    "paid_transfers > 0": "CONVERTEU_PORTABILIDADE",
    "transfer_requests >= 2": "RECORRENTE_NAO_CONVERTIDO",
}

# Offer competitiveness bands, keyed by minimum rate gain. The thresholds match DECISION_RULES.
GAIN_BANDS = {0.015: "COMPETITIVE", 0.005: "MODERATE", 0.002: "MARGINAL"}
# Funnel stages in order, mapped to their date columns.
STAGE_DATE_COLUMNS = {
    "REQUESTED": "requested_on",
    "SENT": "sent_on",
    "ANSWERED": "answered_on",
    "PAID": "paid_on",
}
MONTHLY_DIMENSIONS = ("month", "product", "channel", "origin")
BANK_DIMENSIONS = ("bank_name", "bank_segment")


def source_banks(catalog: DataFrame) -> DataFrame:
    """Select the competitor banks from the catalog."""
    return project(
        catalog.filter("kind = 'BANK'"),
        bank_code="code",
        bank_name="name",
        bank_segment="segment",
        is_digital_bank=holds("segment = 'DIGITAL'"),
    )


def evaluate_transfer_requests(contracts: DataFrame) -> DataFrame:
    """Apply the decision rules to the transfer request of each eligible contract."""
    eligible = contracts.filter(
        f"transfer IS NOT NULL AND {is_in('status', OPEN_STATUSES)} AND balance > {MIN_BALANCE} AND rate > 0"
    )
    requests = project(
        eligible,
        "contract_id",
        "customer_id",
        "days_past_due",
        "transfer.*",
        contract_product="product",
        contract_channel="channel",
        gain=round_rate("transfer.source_rate - transfer.offered_rate"),
    )
    return with_columns(
        with_columns(requests, status=case_when(DECISION_RULES, "EM_ANALISE")),
        paid_on=when_or_null(PAID, "payout_on"),
        cash_released=f"IF({PAID}, cash_out, 0)",
    )


def classify_requests(decisions: DataFrame) -> DataFrame:
    """Add the target product, origin, loss reason, lead times and status flags to each request."""
    product_exprs = {
        column: map_codes(
            "contract_product",
            {source: target[index] for source, target in PRODUCT_MAPPING.items()},
            default,
        )
        for index, (column, default) in enumerate(
            zip(("product", "subproduct", "product_code"), DEFAULT_PRODUCT_MAPPING)
        )
    }
    return with_columns(
        decisions,
        month=month_of("requested_on"),
        **product_exprs,
        origin=map_codes("contract_channel", TRANSFER_ORIGINS, "OUTROS"),
        loss_reason=map_codes("status", LOSS_REASONS),
        days_to_payout="datediff(paid_on, requested_on)",
        days_to_answer="datediff(answered_on, sent_on)",
        **STATUS_FLAGS,
        is_competitive=holds(COMPETITIVE),
        has_cash_out=holds("cash_released > 0"),
    )


def enrich_requests(decisions: DataFrame, banks: DataFrame) -> DataFrame:
    """Classify requests and left join their source bank. Bank name and segment are null for unknown codes."""
    enriched = classify_requests(decisions).join(
        broadcast_if_small(with_columns(banks, is_known_bank="true")),
        "bank_code",
        "left",
    )
    return with_columns(
        enriched,
        is_known_bank=holds("is_known_bank"),
        is_digital_bank=holds("is_digital_bank"),
    )


def transfer_mart(decisions: DataFrame, banks: DataFrame) -> DataFrame:
    """Return one denormalized row per request, with a consecutive ``ported_no`` for paid requests."""
    return number_rows(
        enrich_requests(decisions, banks), ["contract_id"], "ported_no", where="is_paid"
    )


def ported_contracts(mart: DataFrame) -> DataFrame:
    """Return the loans that were successfully transferred and paid out."""
    return project(
        mart.filter("is_paid"),
        "ported_no",
        "contract_id",
        "customer_id",
        "bank_code",
        "product",
        "paid_on",
        "balance",
        "source_rate",
        "offered_rate",
        "gain",
        "remaining_term",
        "cash_released",
    )


def _aggregate_funnel_measures(
    requests: DataFrame, group_cols: tuple[str, ...]
) -> DataFrame:
    return aggregate_by(
        requests,
        group_cols,
        requests="count(*)",
        paid="count_if(is_paid)",
        in_analysis="count_if(is_in_analysis)",
        unpaid="count_if(NOT is_paid)",
        conversion_rate=share_where("is_paid"),
        requested_balance=total("balance"),
        paid_balance=total("balance", where="is_paid"),
        cash_released=total("cash_released"),
        avg_source_rate=mean("source_rate", 4),
        avg_offered_rate=mean("offered_rate", 4),
        avg_gain=mean("gain", 4),
    )


def build_funnel(requests: DataFrame) -> DataFrame:
    """Aggregate requests, conversions and rates by month, product, channel, origin and source bank."""
    return _aggregate_funnel_measures(requests, MONTHLY_DIMENSIONS + BANK_DIMENSIONS)


def calculate_monthly_kpis(requests: DataFrame) -> DataFrame:
    """Aggregate the monthly funnel measures across all source banks."""
    return _aggregate_funnel_measures(requests, MONTHLY_DIMENSIONS)


def build_stage_funnel(
    requests: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Calculate per-stage counts, drop-offs and lead times for classified requests by month and channel.

    A request counts as reaching its last stage dated on or before the reporting date, and all earlier stages.
    """
    date_cols = list(STAGE_DATE_COLUMNS.values())
    last_stage_rules = {
        f"{date_col} <= {literal(reporting_date)}": stage_no
        for stage_no, date_col in reversed(list(enumerate(date_cols, 1)))
    }
    stages = enumerate(
        zip(STAGE_DATE_COLUMNS, date_cols, ["CAST(NULL AS DATE)", *date_cols]), 1
    )
    stack_args = ", ".join(
        f"{stage_no}, '{stage}', datediff({date_col}, {prev_date_col})"
        for stage_no, (stage, date_col, prev_date_col) in stages
    )
    unpivoted = project(
        with_columns(requests, last_stage=case_when(last_stage_rules, 1)),
        "month",
        "channel",
        "balance",
        "loss_reason",
        "last_stage",
        f"stack({len(STAGE_DATE_COLUMNS)}, {stack_args}) AS (stage_no, stage, days)",
    )
    reached_stage = "last_stage >= stage_no"
    return aggregate_by(
        unpivoted,
        ["month", "channel", "stage_no", "stage"],
        reached=f"count_if({reached_stage})",
        balance=total("balance", where=reached_stage),
        stopped="count_if(last_stage = stage_no)",
        lost="count_if(last_stage = stage_no AND loss_reason IS NOT NULL)",
        step_rate=ratio(
            f"count_if({reached_stage})",
            "count_if(stage_no > 1 AND last_stage >= stage_no - 1)",
        ),
        avg_days=mean("days", where=reached_stage),
    )


def summarise_win_loss(requests: DataFrame) -> DataFrame:
    """Summarise wins, losses, time to payout and the most frequent loss reason by source bank."""
    is_lost = "loss_reason IS NOT NULL"
    reason_count_structs = ", ".join(
        f"named_struct('fewer', -count_if(loss_reason = {literal(reason)}), 'reason', {literal(reason)})"
        for reason in LOSS_REASONS.values()
    )
    return aggregate_by(
        requests,
        BANK_DIMENSIONS,
        requests="count(*)",
        won="count_if(is_paid)",
        lost=f"count_if({is_lost})",
        conversion_rate=share_where("is_paid"),
        won_balance=total("balance", where="is_paid"),
        lost_balance=total("balance", where=is_lost),
        avg_gain=mean("gain", 4),
        avg_days_to_payout=mean("days_to_payout"),
        top_loss_reason=when_or_null(
            f"count_if({is_lost}) > 0", f"least({reason_count_structs}).reason"
        ),
    )


def calculate_rate_competitiveness(requests: DataFrame) -> DataFrame:
    """Calculate conversion and time to payout by channel and gain band (source rate minus offered rate)."""
    gain_band = when_or_null(
        "gain IS NOT NULL", bucket_by_thresholds("gain", ">=", GAIN_BANDS, "NONE")
    )
    return aggregate_by(
        with_columns(requests, gain_band=gain_band),
        ["channel", "gain_band"],
        requests="count(*)",
        won="count_if(is_paid)",
        lost_on_rate="count_if(is_lost_on_rate)",
        conversion_rate=share_where("is_paid"),
        avg_source_rate=mean("source_rate", 4),
        avg_offered_rate=mean("offered_rate", 4),
        avg_days_to_payout=mean("days_to_payout"),
    )


def customer_transfers(decisions: DataFrame) -> DataFrame:
    """Aggregate requests and conversions, and assign a transfer cluster, for each customer with a request."""
    measures = aggregate_by(
        decisions,
        ["customer_id"],
        transfer_requests="count(*)",
        paid_transfers=f"count_if({PAID})",
        unpaid_transfers=f"count_if(NOT ({PAID}))",
        requested_balance=total("balance"),
        paid_balance=total("balance", where=PAID),
        cash_released=total("cash_released"),
        avg_gain=mean("gain", 4),
        last_requested_on="max(requested_on)",
        last_paid_on="max(paid_on)",
    )
    return with_columns(
        measures, transfer_cluster=case_when(CLUSTER_RULES, "SOLICITANTE_PORTABILIDADE")
    )


def _prefilter_sample_candidates(candidates: DataFrame, size: int) -> DataFrame:
    """Keep the ``size`` rows with the lowest ``drawn`` values, plus about 1%. Collects at most 2,049 bucket counts."""
    bucket_expr = f"floor(64 * log2(1 + drawn * {2**32}))"
    cumulative_count = 0
    for bucket_id, row_count in sorted(
        aggregate_by(
            project(candidates, bucket=bucket_expr), ["bucket"], rows="count(*)"
        ).collect()
    ):
        cumulative_count += row_count
        if cumulative_count >= size:
            return candidates.filter(f"{bucket_expr} <= {bucket_id}")
    return candidates


def sample_prospects(
    contracts: DataFrame, fraction: float = 0.42, size: int = 120_000
) -> DataFrame:
    """Return a deterministic sample of at most ``size`` loans, in pseudorandom order, to target with transfer offers.

    Eligibility uses the unrounded balance and rate, and excludes NaN values. To limit the sort, the
    sampling values are first counted in a fine-grained histogram, and only the buckets needed to reach
    ``size`` rows are sorted.
    """
    eligible = contracts.filter(
        f"{is_in('status', OPEN_STATUSES)} AND NOT customer_orphan"
        f" AND nanvl(raw_balance, 0) > {MIN_BALANCE} AND nanvl(raw_rate, 0) > 0"
    )
    candidates = project(
        eligible,
        "contract_id",
        "customer_id",
        "balance",
        drawn=hash_uniform("contract_id", salt="transfer"),
    )
    sampled = candidates.filter(f"drawn < {fraction}")
    numbered = number_rows(
        _prefilter_sample_candidates(sampled, size),
        ["drawn", "contract_id"],
        "sample_no",
    )
    return project(
        numbered.filter(f"sample_no <= {size}"),
        "sample_no",
        "contract_id",
        "customer_id",
        "balance",
    )
