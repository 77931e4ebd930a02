"""The bronze layer: raw Parquet files delivered by the bank's source systems."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from banklake.errors import MissingInputError
from banklake.sources.files import FileSystemClient

_PAYMENTS = (
    "ARRAY<STRUCT<paid_on: DATE, amount: DOUBLE, channel: STRING, status: STRING>>"
)

# Columns are resolved by name, so source files may reorder, add or omit columns (missing ones read as
# null). Explicit schemas also avoid reading Parquet footers for schema inference during planning.
SCHEMAS = {
    "bank_customers": """
        customer_id BIGINT, tax_id_hash STRING, full_name STRING, birth_date STRING, approx_age INT,
        gender STRING, marital_status STRING, city STRING, state STRING, region STRING,
        monthly_income STRING, occupation STRING, education STRING, credit_score INT, segment STRING,
        acquisition_channel STRING, registered_on DATE, relationship_start DATE, updated_on DATE,
        status STRING, ingested_at TIMESTAMP_NTZ""",
    "customer_feeds": """
        record_id BIGINT, customer_id BIGINT, feed STRING, as_of DATE, credit_score INT,
        score_source STRING, segment STRING, valid_to DATE, app_status STRING, device STRING,
        city STRING, state STRING, region STRING, email STRING, phone STRING,
        accepts_marketing BOOLEAN, ingested_at TIMESTAMP_NTZ""",
    "holdings": """
        holding_id BIGINT, kind STRING, customer_id BIGINT, product STRING, status STRING,
        channel STRING, opened_on DATE, closed_on DATE, branch STRING, balance DOUBLE,
        activated_on DATE, credit_limit DOUBLE, revolving_rate DOUBLE,
        limit_history ARRAY<STRUCT<as_of: DATE, total_limit: DOUBLE, available_limit: DOUBLE>>,
        ingested_at TIMESTAMP_NTZ""",
    "account_transactions": """
        transaction_id BIGINT, account_id BIGINT, customer_id BIGINT, occurred_at TIMESTAMP_NTZ,
        tx_type STRING, channel STRING, category STRING, amount DOUBLE, status STRING,
        description STRING, ingested_at TIMESTAMP_NTZ, source_file STRING""",
    "card_purchases": """
        purchase_id BIGINT, card_id BIGINT, customer_id BIGINT, occurred_at TIMESTAMP_NTZ,
        amount DOUBLE, category STRING, channel STRING, instalments INT, status STRING,
        ingested_at TIMESTAMP_NTZ, source_file STRING""",
    "card_statements": f"""
        statement_id BIGINT, card_id BIGINT, customer_id BIGINT, billing_month DATE, closed_on DATE,
        due_on DATE, paid_on DATE, billed DOUBLE, paid DOUBLE, minimum_due DOUBLE, days_past_due INT,
        status STRING, payments {_PAYMENTS}, ingested_at TIMESTAMP_NTZ""",
    "loan_proposals": """
        proposal_id BIGINT, customer_id BIGINT, product STRING, channel STRING, proposed_on DATE,
        amount DOUBLE, term INT, rate DOUBLE, declared_income DOUBLE, commitment DOUBLE,
        engine_score INT, engine_rating STRING, status STRING, refusal_reason STRING,
        ingested_at TIMESTAMP_NTZ""",
    "loan_contracts": """
        contract_id BIGINT, proposal_id BIGINT, customer_id BIGINT, product STRING, channel STRING,
        proposed_on DATE, signed_on DATE, released_on DATE, first_due_on DATE, amount DOUBLE,
        released_amount DOUBLE, term INT, rate DOUBLE, balance DOUBLE, days_past_due INT, status STRING,
        renegotiations ARRAY<STRUCT<agreed_on: DATE, balance: DOUBLE, term: INT, rate: DOUBLE, status: STRING>>,
        transfer STRUCT<
            bank_code: STRING, channel: STRING, requested_on: DATE, sent_on: DATE, answered_on: DATE,
            payout_on: DATE, balance: DECIMAL(18, 2), source_rate: DECIMAL(9, 4), offered_rate: DECIMAL(9, 4),
            remaining_term: INT, cash_out: DECIMAL(18, 2), decision_factor: DOUBLE>,
        contacts ARRAY<STRUCT<
            contacted_on: DATE, channel: STRING, approach: STRING, outcome_factor: DOUBLE,
            settlement: STRUCT<
                agreed_on: DATE, amount: DECIMAL(18, 2), instalments: INT, status: STRING,
                payments: ARRAY<STRUCT<instalment_no: INT, paid_on: DATE, amount: DECIMAL(18, 2), status: STRING>>>>>,
        ingested_at TIMESTAMP_NTZ""",
    "loan_instalments": f"""
        instalment_id BIGINT, contract_id BIGINT, customer_id BIGINT, instalment_no INT, due_on DATE,
        paid_on DATE, amount DOUBLE, paid DOUBLE, days_past_due INT, status STRING,
        payments {_PAYMENTS}, ingested_at TIMESTAMP_NTZ""",
    "crm_offers": """
        offer_id BIGINT, campaign_code STRING, customer_id BIGINT, offered_on DATE, amount DECIMAL(18, 2),
        is_sent BOOLEAN, interactions ARRAY<STRUCT<stage: STRING, occurred_on: DATE>>,
        conversion STRUCT<converted_on: DATE, revenue: DECIMAL(18, 2)>""",
    "digital_sessions": """
        session_id BIGINT, customer_id BIGINT, channel STRING, device STRING, journey STRING,
        started_at TIMESTAMP_NTZ, duration_seconds INT, status STRING, app_version STRING,
        event_log ARRAY<STRUCT<
            name: STRING, occurred_at: TIMESTAMP_NTZ, error_type: STRING, severity: STRING, is_resolved: BOOLEAN>>,
        ingested_at TIMESTAMP_NTZ""",
    "bank_catalog": """
        code STRING, kind STRING, name STRING, product STRING, segment STRING, valid_from DATE,
        valid_to DATE, rating STRING, is_active BOOLEAN, score_min INT, income_min DECIMAL(18, 2),
        term_max INT, amount_max DECIMAL(18, 2), commitment_max DECIMAL(9, 4), rate_min DECIMAL(9, 4),
        rate_max DECIMAL(9, 4), target_spread DECIMAL(9, 4), funding_cost DECIMAL(9, 4), audience STRING,
        channel STRING, cost DECIMAL(18, 2)""",
}


class RawData:
    """Reader for a directory with one ``<table>.parquet`` file or subdirectory per raw table.

    ``loads`` adds separately delivered data: for each table, a mapping from fingerprint to path.
    ``elsewhere`` overrides the paths of tables that are read in place rather than from ``folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        loads: Mapping[str, Mapping[str, str]] | None = None,
        elsewhere: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._files = FileSystemClient(spark, folder)
        self.folder = self._files.root
        self.loads = loads or {}
        self.elsewhere = elsewhere or {}

    def has(self, table: str) -> bool:
        return self._files.has_data(self.path(table))

    def path(self, table: str) -> str:
        return self.elsewhere.get(table, f"{self.folder}/{table}.parquet")

    def __getitem__(self, table: str) -> DataFrame:
        self.require([table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            self.path(table), *self.loads.get(table, {}).values()
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._files.is_file(self.path(table)):
            # The file stream source rejects a single file path, but accepts a glob matching only that file.
            parent_dir, _, file_name = self.path(table).rpartition("/")
            return reader.parquet(f"{parent_dir}/{{{file_name}}}")
        return reader.parquet(self.path(table))

    def require(self, tables: Iterable[str]) -> None:
        """Raise ``MissingInputError`` listing any of the tables that have no data files."""
        missing = [self.path(table) for table in tables if not self.has(table)]
        if missing:
            raise MissingInputError(f"raw inputs without files: {', '.join(missing)}")

    def signature(self, tables: Iterable[str]) -> str:
        """Return a fingerprint that changes whenever any of the tables' files change."""
        return " ".join(
            [
                self.folder,
                *(self._files.signature(self.path(table)) for table in tables),
            ]
        )
