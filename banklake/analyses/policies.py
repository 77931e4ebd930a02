"""Credit policy compliance checks and point-in-time lookups for loan proposals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.domains.contracts import PAYROLL_PRODUCTS, PRODUCTS
from banklake.functions.money import annuity_payment, round_rate, mean, ratio, total
from banklake.functions.rules import holds, literal, is_in
from banklake.operators.columns import with_columns, literal_rows, project, aggregate_by
from banklake.operators.intervals import lookup_as_of
from banklake.operators.skew import broadcast_if_small, lookup_join

SEGMENTS = (
    "VAREJO",
    "RENDA_MEDIA",
    "ALTA_RENDA",
    "DIGITAL",
    "CONSIGNADO",
    "UNIVERSITARIO",
    "EMPREENDEDOR",
    "INVESTIDOR",
)

# Standard terms by rating: minimum score, monthly rate range and maximum payment-to-income ratio.
STANDARD_TERMS = {
    "A": (760, 0.012, 0.026, 0.38),
    "B": (650, 0.020, 0.040, 0.32),
    "C": (520, 0.035, 0.065, 0.26),
    "D": (0, 0.060, 0.110, 0.18),
}
STANDARD_TERM_MONTHS = 72

# Payroll loans are deducted at source, so they have lower rates, higher limits and longer terms.
PAYROLL_TERMS = {
    "rate_min": "rate_min * 0.55",
    "rate_max": "rate_max * 0.70",
    "commitment_max": "commitment_max + 0.05",
}
PAYROLL_TERM_MONTHS = 96

# Sentinel payment-to-income ratio for applicants with no income.
UNAFFORDABLE_COMMITMENT_RATIO = 9.99
POLICY_VIOLATION_CONDITIONS = {
    "score_too_low": "engine_score < score_min",
    "income_too_low": "income < income_min",
    "term_too_long": "term > term_max",
    "amount_too_high": "amount > amount_max",
    "over_committed": "commitment > commitment_max",
}

GRID_KEYS = ("product", "segment", "rating")


def build_standard_grid(spark: SparkSession) -> DataFrame:
    """Build the standard policy grid for every combination of product, segment and rating."""
    rate_schema = dict.fromkeys(PAYROLL_TERMS, "DECIMAL(18, 4)")
    terms_by_rating = literal_rows(
        spark,
        {"rating": "STRING", "score_min": "INT", **rate_schema},
        [(rating, *terms) for rating, terms in STANDARD_TERMS.items()],
    )
    grid = terms_by_rating
    for dimension, values in (("product", PRODUCTS), ("segment", SEGMENTS)):
        grid = with_columns(
            grid, **{dimension: f"explode(array({', '.join(map(literal, values))}))"}
        )
    is_payroll = is_in("product", PAYROLL_PRODUCTS)
    return project(
        grid,
        *GRID_KEYS,
        "score_min",
        **{
            term: round_rate(f"IF({is_payroll}, {adjusted}, {term})")
            for term, adjusted in PAYROLL_TERMS.items()
        },
        term_max=f"IF({is_payroll}, {PAYROLL_TERM_MONTHS}, {STANDARD_TERM_MONTHS})",
    )


def calculate_grid_usage(grid: DataFrame, proposals: DataFrame) -> DataFrame:
    """Count each grid row's proposals and those outside its rate band; ``proposals`` must include ``segment``."""
    offered_rates = project(
        proposals, "product", "segment", "engine_rating AS rating", "rate"
    )
    usage = aggregate_by(
        offered_rates.join(broadcast_if_small(grid), list(GRID_KEYS)),
        GRID_KEYS,
        proposals="count(*)",
        outside_band="count_if(rate < rate_min OR rate > rate_max)",
    )
    return with_columns(
        grid.join(usage, list(GRID_KEYS), "left"),
        proposals="coalesce(proposals, 0)",
        outside_band="coalesce(outside_band, 0)",
    )


def check_policy_compliance(proposals_with_policy: DataFrame) -> DataFrame:
    """Check approved proposals against their matched policies, recomputing affordability from registered income."""
    approved = proposals_with_policy.filter(
        "policy_code IS NOT NULL AND status = 'APROVADA' AND amount > 0 AND term >= 1 AND rate IS NOT NULL"
    )
    with_instalment = with_columns(
        approved,
        instalment=annuity_payment("amount", "rate", "term"),
        income="coalesce(income, 0)",
    )
    violation_flags = project(
        with_columns(
            with_instalment,
            commitment=f"IF(income = 0, {UNAFFORDABLE_COMMITMENT_RATIO}D, instalment / income)",
        ),
        "proposal_id",
        "policy_code",
        "instalment",
        "commitment",
        **{
            violation: holds(condition)
            for violation, condition in POLICY_VIOLATION_CONDITIONS.items()
        },
    )
    return with_columns(
        violation_flags,
        is_compliant=f"NOT ({' OR '.join(POLICY_VIOLATION_CONDITIONS)})",
    )


def summarise_rejection_reasons(proposals: DataFrame) -> DataFrame:
    """Summarise rejected proposals and applicant metrics by product and rejection reason."""
    reasons = aggregate_by(
        proposals.filter("status = 'REPROVADA'"),
        ["product", "refusal_reason"],
        refusals="count(*)",
        requested=total("amount"),
        avg_engine_score=mean("engine_score"),
        avg_commitment=mean("commitment", 4),
    )
    return with_columns(
        reasons,
        share_of_product=ratio("refusals", "sum(refusals) OVER (PARTITION BY product)"),
    )


def join_feeds_as_of_proposal(proposals: DataFrame, feeds: DataFrame) -> DataFrame:
    """Look up each applicant's credit score and segment as of the proposal date in the cleansed feeds."""
    as_of_kwargs = {"on": "proposed_on", "start": "as_of", "tiebreak": "record_id"}
    scores = feeds.filter("feed = 'SCORE' AND credit_score IS NOT NULL")
    scores_as_of = lookup_as_of(
        proposals, scores, ["customer_id"], value="credit_score", **as_of_kwargs
    )
    segments = feeds.filter("feed = 'SEGMENT'")
    segments_as_of = lookup_as_of(
        proposals,
        segments,
        ["customer_id"],
        end="valid_to",
        value="segment",
        **as_of_kwargs,
    )

    join_keys = ["customer_id", "proposed_on"]
    enriched = project(proposals, "proposal_id", *join_keys, "engine_score")
    for lookup in (
        project(scores_as_of, *join_keys, scored_on="since", score_then="value"),
        project(segments_as_of, *join_keys, segment_then="value"),
    ):
        enriched = lookup_join(
            enriched, lookup, join_keys, spread_by="proposal_id", sample_from=proposals
        )
    return project(
        enriched,
        "proposal_id",
        "customer_id",
        "score_then",
        score_age_days="datediff(proposed_on, scored_on)",
        engine_gap="try_subtract(engine_score, score_then)",
        segment_then="segment_then",
    )
