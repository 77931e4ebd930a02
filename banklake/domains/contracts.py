"""Contract mart: loans enriched with classification, arrears, history, proposal and customer data.

The mart is built from composable transformations that each need at most one extra input, so
collections, transfers and campaigns can apply only the steps they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains.credit import IN_NPL_BUCKET
from banklake.domains.customers import GOOD_SCORE
from banklake.functions.money import annuity_payment, round_to_cents, total, sum_or_null
from banklake.functions.rules import holds, map_codes, is_in, when_or_null
from banklake.operators.columns import with_columns, project, aggregate_by
from banklake.operators.numbering import count_preceding_rows
from banklake.operators.skew import lookup_join

# Accounting code and family of each loan product.
PRODUCTS = {
    "EMPRESTIMO_PESSOAL": (101, "CREDITO_PESSOAL"),
    "CONSIGNADO_PRIVADO": (201, "CONSIGNADO"),
    "CONSIGNADO_PUBLICO": (202, "CONSIGNADO"),
    "CONSIGNADO_INSS": (203, "CONSIGNADO"),
    "REFINANCIAMENTO": (301, "RENOVACAO_REFIN"),
    "ANTECIPACAO_FGTS": (401, "FGTS"),
}
PAYROLL_PRODUCTS = tuple(
    product for product, (_, family) in PRODUCTS.items() if family == "CONSIGNADO"
)

# Origination category of each sales channel.
ORIGINS = {
    "APP": "DIGITAL",
    "SITE": "DIGITAL",
    "CORRESPONDENTE": "PARCEIRO_FISICO",
    "AGENCIA": "PARCEIRO_FISICO",
    "WHATSAPP": "ATENDIMENTO",
    "CALL_CENTER": "ATENDIMENTO",
    "OPEN_FINANCE": "OPEN_FINANCE",
}

# A renewal is offered when both the loan and the borrower are eligible.
RENEWABLE_LOAN = "in_active_book AND coalesce(days_past_due, 0) = 0 AND coalesce(commitment, 0) <= 0.35"
IN_GOOD_STANDING = f"is_active AND credit_score >= {GOOD_SCORE}"

CUSTOMER_ATTRIBUTES = (
    "tax_id_hash",
    "full_name",
    "age",
    "age_band",
    "gender",
    "marital_status",
    "city",
    "state",
    "region",
    "income",
    "income_band",
    "occupation",
    "education",
    "credit_score",
    "rating",
    "segment",
    "acquisition_channel",
    "registered_on",
    "relationship_start",
    "app_status",
    "is_active",
    "days_since_login",
)


def classify_contracts(contracts: DataFrame) -> DataFrame:
    """Derive product codes, origin, instalment amount and lead times from the contract's own columns."""
    return with_columns(
        contracts,
        product_code=map_codes(
            "product",
            {product: product_code for product, (product_code, _) in PRODUCTS.items()},
            999,
        ),
        subproduct=map_codes(
            "product",
            {product: family for product, (_, family) in PRODUCTS.items()},
            "OUTROS",
        ),
        origin=map_codes("channel", ORIGINS, "OUTROS"),
        is_payroll=holds(is_in("product", PAYROLL_PRODUCTS)),
        is_refinancing=holds("product = 'REFINANCIAMENTO'"),
        is_fgts_advance=holds("product = 'ANTECIPACAO_FGTS'"),
        signed_year="year(signed_on)",
        instalment=when_or_null(
            "term >= 1 AND rate IS NOT NULL",
            round_to_cents(annuity_payment("amount", "rate", "term")),
        ),
        days_to_sign="datediff(signed_on, proposed_on)",
        days_to_release="datediff(released_on, signed_on)",
        in_active_book=holds("status = 'ATIVO' AND balance > 0"),
        is_settled=holds("status = 'QUITADO'"),
    )


def with_arrears(contracts: DataFrame, instalments: DataFrame) -> DataFrame:
    """Add instalment aggregates and the delinquency and non-performing flags to each contract."""
    metrics = {
        "instalments": "count(*)",
        "paid_instalments": "count_if(status IN ('PAGA', 'PAGA_EM_ATRASO'))",
        "overdue_instalments": "count_if(status = 'EM_ATRASO')",
        "late_instalments": "count_if(status IN ('EM_ATRASO', 'PAGA_EM_ATRASO'))",
        "overdue_amount": total("amount", where="status = 'EM_ATRASO'"),
        "worst_instalment_dpd": "max(coalesce(days_past_due, 0))",
        "total_due": total("amount"),
        "total_paid": total("paid"),
    }
    return with_columns(
        contracts.join(
            aggregate_by(instalments, ["contract_id"], **metrics), "contract_id", "left"
        ),
        **{metric: f"coalesce({metric}, 0)" for metric in metrics},
        is_delinquent=holds("days_past_due > 0 OR overdue_instalments > 0"),
        is_npl=holds(f"{IN_NPL_BUCKET} OR worst_instalment_dpd > 90"),
    )


def with_loan_history(contracts: DataFrame) -> DataFrame:
    """Add the customer's prior loan count and a renewal flag."""
    return with_columns(
        count_preceding_rows(
            contracts, "customer_id", ["signed_on", "contract_id"], "prior_contracts"
        ),
        had_loan_before="prior_contracts > 0",
        is_renewal=holds(
            "status = 'RENEGOCIADO' OR product = 'REFINANCIAMENTO' OR prior_contracts > 0"
        ),
    )


def with_proposal(
    contracts: DataFrame, proposals: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Join proposal attributes and data quality flags, which are null when no proposal matches."""
    proposal_lookup_df = project(
        proposals,
        "proposal_id",
        "commitment",
        "engine_score",
        "engine_rating",
        "refusal_reason",
        proposal_channel="channel",
        proposal_status="status",
        requested_amount="amount",
        proposal_score_missing="score_missing",
        proposal_is_future="is_future",
        proposal_amount_invalid="amount_invalid",
    )
    joined_df = lookup_join(
        contracts,
        proposal_lookup_df,
        ["proposal_id"],
        spread_by="contract_id",
        sample_from=sample_from,
    )
    return with_columns(
        joined_df,
        is_approved=holds("proposal_status = 'APROVADA'"),
        has_refusal_reason="refusal_reason IS NOT NULL",
    )


def with_customer_attributes(
    contracts: DataFrame, profile: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Join customer attributes and data quality flags, which are null when no customer matches."""
    customer_lookup_df = project(
        profile,
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        customer_status="status",
        customer_income_missing="income_band = 'NAO_INFORMADO'",
        customer_score_missing="credit_score IS NULL",
        customer_birth_date_missing="birth_date IS NULL",
        customer_state_missing="state IS NULL",
    )
    joined_df = lookup_join(
        contracts,
        customer_lookup_df,
        ["customer_id"],
        spread_by="contract_id",
        sample_from=sample_from,
    )
    return with_columns(
        joined_df,
        has_good_score=holds(f"credit_score >= {GOOD_SCORE}"),
        has_income="income IS NOT NULL",
    )


def contract_mart(
    contracts: DataFrame,
    instalments: DataFrame,
    proposals: DataFrame,
    profile: DataFrame,
) -> DataFrame:
    """Build one flat row per contract with all enrichments applied and a renewal eligibility flag."""
    loans_df = with_loan_history(
        classify_contracts(contracts.drop("renegotiations", "transfer", "contacts"))
    )
    loans_df = with_customer_attributes(loans_df, profile, sample_from=contracts)
    loans_df = with_proposal(loans_df, proposals, sample_from=contracts)
    return with_columns(
        with_arrears(loans_df, instalments),
        renewal_eligible=holds(f"{RENEWABLE_LOAN} AND {IN_GOOD_STANDING}"),
    )


def build_product_report(mart: DataFrame) -> DataFrame:
    """Aggregate contract counts, amounts, renewals and arrears by product, sub-product and origin."""
    return aggregate_by(
        mart,
        ["product", "subproduct", "origin"],
        contracts="count(*)",
        contracted=sum_or_null("amount"),
        loan_balance=sum_or_null("balance"),
        renewal_eligible="count_if(renewal_eligible)",
        renewals="count_if(is_renewal)",
        delinquent="count_if(is_delinquent)",
        npl="count_if(is_npl)",
    )
