"""Default model: predict which loans become non-performing from information available at origination."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from banklake.domains.contracts import with_arrears
from banklake.functions.dates import REPORTING_DATE, days_since
from banklake.functions.rules import literal
from banklake.models.classifier import ScoringResult, train_and_score
from banklake.operators.columns import project
from banklake.operators.skew import lookup_join

# More recent loans have not had time to reach 90 days past due.
SEASONING_MONTHS = 6

FEATURES = {
    "score": "engine_score",
    "has_no_score": "CAST(engine_score IS NULL AS INT)",
    "burden": "IF(commitment > 2, 2, commitment)",
    "log_burden": "ln(0.01 + commitment)",
    "size": "ln(1 + amount)",
    "length": "term",
    "log_length": "ln(1 + term)",
    "price": "rate",
    "book_age": "ln(1 + days_on_book)",
    "exposure": "ln(1 + least(30 * CAST(term AS BIGINT), days_on_book))",
    "customer_age": "age",
    "registered_income": "ln(income)",
    "stated_income": "ln(1 + declared_income)",
}
CATEGORIES = ("product",)


def default_examples(
    contracts: DataFrame,
    instalments: DataFrame,
    proposals: DataFrame,
    customers: DataFrame,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Return seasoned loans with their terms, application and borrower attributes, and default label."""
    seasoned = contracts.filter(
        f"signed_on <= add_months({literal(reporting_date)}, -{SEASONING_MONTHS})"
    )
    loans = project(
        with_arrears(seasoned, instalments),
        "contract_id",
        "proposal_id",
        "customer_id",
        "product",
        "amount",
        "term",
        "rate",
        days_on_book=days_since("signed_on", reporting_date),
        defaulted="is_npl",
    )
    for join_key, lookup in (
        (
            "proposal_id",
            project(
                proposals,
                "proposal_id",
                "engine_score",
                "commitment",
                "declared_income",
            ),
        ),
        ("customer_id", project(customers, "customer_id", "age", "income")),
    ):
        loans = lookup_join(
            loans, lookup, [join_key], spread_by="contract_id", sample_from=seasoned
        )
    return loans


def score_defaults(examples: DataFrame) -> ScoringResult:
    """Train the default model and predict the probability of default of each example."""
    return train_and_score(examples, "contract_id", "defaulted", FEATURES, CATEGORIES)
