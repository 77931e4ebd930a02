"""CSV exports for management and auditors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.analyses.reconciliation import summarise_findings
from banklake.domains.executive import recommended_base
from banklake.sources.csv_files import export_for_spreadsheet, write_csv
from banklake.sources.scratch import materialize

RECOMMENDED_BASE_COLUMNS = (
    "list_rank",
    "customer_id",
    "full_name",
    "segment",
    "rating",
    "state",
    "region",
    "income",
    "risk_class",
    "churn_band",
    "churn_score",
    "profile",
    "next_action",
    "retention_action",
    "contracts",
    "loan_balance",
    "npl_balance",
    "recovered",
)


def export_recommended_base(executive_customers_df: DataFrame, path: str) -> DataFrame:
    """Export the recommended customer base to a single CSV file at ``path`` and return it."""
    recommended_df = materialize(
        recommended_base(executive_customers_df).selectExpr(*RECOMMENDED_BASE_COLUMNS),
        "base",
    )
    export_for_spreadsheet(recommended_df.orderBy("list_rank"), path)
    return recommended_df


def export_portfolio(portfolio_df: DataFrame, path: str) -> DataFrame:
    """Export the twelve-month portfolio to a single CSV file at ``path`` and return it."""
    materialized_df = materialize(portfolio_df, "portfolio")
    export_for_spreadsheet(
        materialized_df.orderBy("month", "product", "segment", "channel"), path
    )
    return materialized_df


def export_findings(findings_df: DataFrame, output_dir: str) -> DataFrame:
    """Export reconciliation findings to a new directory as ``findings/issue=...`` partitions and ``summary.csv``."""
    materialized_df = materialize(findings_df, "findings")
    write_csv(materialized_df, f"{output_dir}/findings", "issue")
    export_for_spreadsheet(
        summarise_findings(materialized_df).orderBy("issue"),
        f"{output_dir}/summary.csv",
    )
    return materialized_df
