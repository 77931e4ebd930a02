"""The bank's tables for ad-hoc queries, read from a lakehouse if available or derived from the raw files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from banklake.domains import (
    accounts,
    cards,
    churn,
    collections,
    contracts,
    credit,
    crm,
    customers,
    digital,
    executive,
    loan_book,
    silver,
    transfers,
)
from banklake.domains.customer_view import (
    join_feature_blocks,
    merge_blocks_with_orphans,
)
from banklake.domains.movements import PURCHASE, TRANSACTION, clean_movements
from banklake.functions.dates import REPORTING_DATE
from banklake.operators.columns import project
from banklake.operators.skew import flag_orphans
from banklake.plans import tables
from banklake.plans.origin import get_origin
from banklake.sources.lakehouse import Lakehouse, Table
from banklake.sources.raw import RawData


def stored_in(table: Table) -> Callable[[Callable[[Bank], DataFrame]], cached_property]:
    """Declare a cached ``Bank`` property that reads ``table`` if it is up to date and is otherwise derived."""

    def decorator(derive: Callable[[Bank], DataFrame]) -> cached_property:
        @wraps(derive)
        def read_or_derive(bank: Bank) -> DataFrame:
            return (
                bank.lake[table]
                if bank.lake and not bank.lake.outdated([table])
                else derive(bank)
            )

        return cached_property(read_or_derive)

    return decorator


class Bank:
    """Lazily planned tables backed by a raw data directory or a lakehouse root.

    With a lakehouse, stored tables are reused unless an upstream table has changed. The raw data and
    reporting date are those the lakehouse was built with. A stored table may have more columns than
    the property guarantees.

    Unprefixed tables (``transactions``, ``contracts``, ...) are cleaned but may lack orphan flags.
    Aggregations use these and drop unknown customers afterwards, which joins one row per customer
    instead of every fact row. The ``silver_`` properties are the flagged tables that the jobs write.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, reporting_date: date = REPORTING_DATE
    ) -> None:
        self.spark = spark
        lake = Lakehouse(spark, data_dir)
        origin = get_origin(lake)
        self.lake = lake if origin else None
        self.raw, self.reporting_date = origin or (
            RawData(spark, data_dir),
            reporting_date,
        )

    # Cleaned tables

    @stored_in(tables.CUSTOMERS)
    def customers(self) -> DataFrame:
        return customers.clean_customers(
            self.raw["bank_customers"], self.reporting_date
        )

    @stored_in(tables.FEEDS)
    def feeds(self) -> DataFrame:
        return customers.clean_feeds(self.raw["customer_feeds"])

    @stored_in(tables.PROFILE)
    def profile(self) -> DataFrame:
        return customers.customer_profile(
            self.customers, self.feeds, self.reporting_date
        )

    @stored_in(tables.ACCOUNTS)
    def accounts(self) -> DataFrame:
        return accounts.clean_accounts(self.raw["holdings"])

    @stored_in(tables.TRANSACTIONS)
    def transactions(self) -> DataFrame:
        return clean_movements(
            self.raw["account_transactions"], TRANSACTION, self.reporting_date
        )

    @stored_in(tables.CARDS)
    def cards(self) -> DataFrame:
        return cards.clean_cards(self.raw["holdings"])

    @stored_in(tables.PURCHASES)
    def purchases(self) -> DataFrame:
        return clean_movements(
            self.raw["card_purchases"], PURCHASE, self.reporting_date
        )

    @stored_in(tables.STATEMENTS)
    def statements(self) -> DataFrame:
        return cards.clean_statements(self.raw["card_statements"])

    @stored_in(tables.PROPOSALS)
    def proposals(self) -> DataFrame:
        return credit.clean_proposals(self.raw["loan_proposals"], self.reporting_date)

    @stored_in(tables.CONTRACTS)
    def contracts(self) -> DataFrame:
        return credit.clean_contracts(self.raw["loan_contracts"])

    @stored_in(tables.INSTALMENTS)
    def instalments(self) -> DataFrame:
        return credit.clean_instalments(self.raw["loan_instalments"])

    @stored_in(tables.OFFERS)
    def offers(self) -> DataFrame:
        return crm.flatten_offers(self.raw["crm_offers"])

    @stored_in(tables.INTERACTIONS)
    def interactions(self) -> DataFrame:
        return crm.build_interaction_log(self.raw["crm_offers"])

    @stored_in(tables.SESSIONS)
    def sessions(self) -> DataFrame:
        return digital.flatten_sessions(self.raw["digital_sessions"])

    @stored_in(tables.EVENT_OFFSETS)
    def event_offsets(self) -> DataFrame:
        return digital.event_offsets(self.sessions)

    @stored_in(tables.APP_ERRORS)
    def app_errors(self) -> DataFrame:
        error_session_offsets = self.event_offsets.filter("errors > 0")
        return digital.app_errors(
            digital.assign_event_numbers(
                self.raw["digital_sessions"], error_session_offsets
            )
        )

    @stored_in(tables.CAMPAIGNS)
    def campaigns(self) -> DataFrame:
        return crm.campaigns(self.raw["bank_catalog"])

    @stored_in(tables.SOURCE_BANKS)
    def source_banks(self) -> DataFrame:
        return transfers.source_banks(self.raw["bank_catalog"])

    # Cleaned tables with flags that require a join

    @stored_in(tables.FEEDS)
    def silver_feeds(self) -> DataFrame:
        return customers.flag_current_records(self.feeds)

    @stored_in(tables.ACCOUNTS)
    def silver_accounts(self) -> DataFrame:
        return silver.accounts(self.raw["holdings"], self.customers)

    @stored_in(tables.TRANSACTIONS)
    def silver_transactions(self) -> DataFrame:
        return silver.transactions(
            self.raw["account_transactions"],
            self.accounts,
            self.customers,
            self.reporting_date,
        )

    @stored_in(tables.CARDS)
    def silver_cards(self) -> DataFrame:
        return silver.cards(self.raw["holdings"], self.customers)

    @stored_in(tables.PURCHASES)
    def silver_purchases(self) -> DataFrame:
        return silver.purchases(
            self.raw["card_purchases"], self.cards, self.customers, self.reporting_date
        )

    @stored_in(tables.STATEMENTS)
    def silver_statements(self) -> DataFrame:
        return silver.statements(
            self.raw["card_statements"], self.cards, self.customers
        )

    @stored_in(tables.PROPOSALS)
    def silver_proposals(self) -> DataFrame:
        return silver.proposals(
            self.raw["loan_proposals"], self.customers, self.reporting_date
        )

    @stored_in(tables.CONTRACTS)
    def silver_contracts(self) -> DataFrame:
        return silver.contracts(
            self.raw["loan_contracts"], self.proposals, self.customers
        )

    @stored_in(tables.INSTALMENTS)
    def silver_instalments(self) -> DataFrame:
        return silver.instalments(
            self.raw["loan_instalments"], self.contracts, self.customers
        )

    @stored_in(tables.CONTRACTS)
    def customer_contracts(self) -> DataFrame:
        """Contracts with only the ``customer_orphan`` flag, avoiding a dependency on proposals."""
        return flag_orphans(
            self.contracts, spread_by="contract_id", customer=self.customers
        )

    @stored_in(tables.STATEMENTS)
    def card_statements(self) -> DataFrame:
        """Statements with only the ``card_orphan`` flag, avoiding a dependency on customers."""
        return flag_orphans(self.statements, spread_by="statement_id", card=self.cards)

    @stored_in(tables.INSTALMENTS)
    def contract_instalments(self) -> DataFrame:
        """Instalments with only the ``contract_orphan`` flag, avoiding a dependency on customers."""
        return flag_orphans(
            self.instalments, spread_by="instalment_id", contract=self.contracts
        )

    # Marts

    @cached_property
    def loans(self) -> DataFrame:
        """Contracts with their classification and arrears."""
        return contracts.with_arrears(
            contracts.classify_contracts(self.contracts), self.instalments
        )

    @stored_in(tables.CONTRACT_MART)
    def contract_mart(self) -> DataFrame:
        return contracts.contract_mart(
            self.contracts, self.instalments, self.proposals, self.profile
        )

    @stored_in(tables.PRICING_ADHERENCE)
    def priced_proposals(self) -> DataFrame:
        return credit.pricing_adherence(
            self.proposals,
            self.profile,
            credit.clean_policies(self.raw["bank_catalog"]),
        )

    @stored_in(tables.TRANSFER_DECISIONS)
    def transfer_decisions(self) -> DataFrame:
        return transfers.evaluate_transfer_requests(
            self.customer_contracts.filter("NOT customer_orphan")
        )

    @stored_in(tables.TRANSFER_MART)
    def transfer_requests(self) -> DataFrame:
        """Evaluated transfer requests with their classification and source bank."""
        return transfers.enrich_requests(self.transfer_decisions, self.source_banks)

    @stored_in(tables.EVENT_MART)
    def event_mart(self) -> DataFrame:
        return digital.event_mart(
            self.raw["digital_sessions"], self.event_offsets, self.profile
        )

    @stored_in(tables.LOAN_BOOK)
    def loan_book(self) -> DataFrame:
        return loan_book.history(
            self.customer_contracts, self.instalments, self.reporting_date
        )

    @stored_in(tables.COLLECTION_MART)
    def collection_mart(self) -> DataFrame:
        return collections.collection_mart(self.loans)

    @cached_property
    def audiences(self) -> DataFrame:
        loans = contracts.with_proposal(
            contracts.classify_contracts(self.contracts), self.proposals
        )
        return crm.audiences(self.lending_view, loans, self.campaigns)

    # Feature blocks for the customer view, which may include unknown customers

    @stored_in(tables.ACTIVITY)
    def activity_block(self) -> DataFrame:
        return accounts.customer_activity(
            self.accounts, self.transactions, self.reporting_date
        )

    @stored_in(tables.CUSTOMER_CARDS)
    def card_block(self) -> DataFrame:
        return cards.customer_cards(
            self.cards, self.purchases, self.statements, self.reporting_date
        )

    @stored_in(tables.CREDIT_RISK)
    def credit_block(self) -> DataFrame:
        return credit.customer_credit(self.contracts, self.instalments)

    @stored_in(tables.CUSTOMER_TRANSFERS)
    def transfer_block(self) -> DataFrame:
        return transfers.customer_transfers(
            transfers.evaluate_transfer_requests(self.contracts)
        )

    @stored_in(tables.CUSTOMER_CRM)
    def crm_block(self) -> DataFrame:
        return crm.customer_crm(self.offers)

    @stored_in(tables.CUSTOMER_DIGITAL)
    def digital_block(self) -> DataFrame:
        return digital.customer_digital(self.sessions, self.reporting_date)

    @stored_in(tables.CUSTOMER_COLLECTIONS)
    def collection_block(self) -> DataFrame:
        return collections.customer_collections(self.collection_mart)

    def of_known_customers(self, df: DataFrame) -> DataFrame:
        """Filter a per-customer table to customers present in the cleaned customers table."""
        return df.join(
            project(self.customers, "customer_id"), "customer_id", "left_semi"
        )

    # Customer views

    @stored_in(tables.BASE_VIEW)
    def base_view(self) -> DataFrame:
        return customers.base_view(self.profile, self.reporting_date)

    @stored_in(tables.FINAL_VIEW)
    def lending_view(self) -> DataFrame:
        """The subset of the customer view used to define campaign audiences."""
        loans = credit.aggregate_contracts_by_customer(self.contracts)
        return join_feature_blocks(
            self.base_view, self.activity_block, loans, self.transfer_block
        )

    @stored_in(tables.FINAL_VIEW)
    def product_view(self) -> DataFrame:
        """The lending view joined with card aggregates, covering all of a customer's products."""
        return join_feature_blocks(
            self.lending_view, cards.aggregate_cards_by_customer(self.cards)
        )

    @stored_in(tables.FINAL_VIEW)
    def usage_view(self) -> DataFrame:
        """Per-customer transaction, card spend, debt and app usage metrics, without profile attributes."""
        return join_feature_blocks(
            project(self.customers, "customer_id"),
            accounts.aggregate_transactions_by_customer(self.transactions),
            cards.aggregate_purchases_by_customer(self.purchases),
            credit.aggregate_contracts_by_customer(self.contracts),
            self.digital_block,
        )

    @stored_in(tables.FINAL_VIEW)
    def customer_360(self) -> DataFrame:
        return join_feature_blocks(
            self.base_view,
            self.activity_block,
            self.card_block,
            self.credit_block,
            self.transfer_block,
            self.crm_block,
            self.digital_block,
            self.collection_block,
        )

    @stored_in(tables.FINAL_VIEW)
    def scored_view(self) -> DataFrame:
        return churn.score(self.customer_360)

    @stored_in(tables.EXECUTIVE_CUSTOMERS)
    def executive_customers(self) -> DataFrame:
        return executive.build_customer_view(self.scored_view)

    @stored_in(tables.BANK_KPIS)
    def scorecard(self) -> DataFrame:
        """The bank's headline KPIs. Stored feature blocks exclude unknown customers, so some are recomputed."""
        all_customers = merge_blocks_with_orphans(
            self.base_view,
            accounts.customer_activity(
                self.accounts, self.transactions, self.reporting_date
            ),
            cards.customer_cards(
                self.cards, self.purchases, self.statements, self.reporting_date
            ),
            credit.customer_credit(self.contracts, self.instalments),
            self.transfer_block,
            crm.customer_crm(
                crm.flag_known_campaigns(self.offers, self.campaigns),
                **crm.KNOWN_CAMPAIGN_MEASURES,
            ),
            self.digital_block,
            self.collection_block,
        )
        return executive.calculate_headline_kpis(churn.score(all_customers))
