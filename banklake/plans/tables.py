"""Lakehouse table definitions: layer, description, storage layout and upstream dependencies.

silver holds cleaned records, sdx per-customer features and other semantic tables, gold the reporting marts
and KPIs, and meta the data quality counts. Transactional tables and large marts are partitioned by
month, and marts are sorted by customer, so that filtering on a month or a customer skips most rows.
"""

from __future__ import annotations

from functools import partial

from banklake.sources.lakehouse import Table

_BY_CUSTOMER = {"sort_by": "customer_id"}
_BY_MONTH_AND_CUSTOMER = {"partition_by": "month", **_BY_CUSTOMER}
# Each recent day has its own period partition, so an incremental load or a stream rewrites only the affected days.
_BY_PERIOD = "month, period"


def _table(
    layer: str, name: str, comment: str, *sources: Table, **layout: str
) -> Table:
    return Table(layer, name, comment, sources=sources, **layout)


_silver, _sdx, _gold, _meta = (
    partial(_table, layer) for layer in ("silver", "sdx", "gold", "meta")
)

# Customers
CUSTOMERS = _silver("silver_customers", "One clean record per person")
FEEDS = _silver(
    "silver_customer_feeds",
    "Score, segment, app, address and contact history",
    partition_by="feed",
)
PROFILE = _silver("customer_profile", "Each customer's current state", CUSTOMERS, FEEDS)
BASE_VIEW = _sdx(
    "customer_360_base", "Profile, tenure, engagement and credit potential", PROFILE
)
CUSTOMER_ROW_COUNTS = _meta(
    "customer_row_counts",
    "Rows of the customer domain's raw and built tables",
    CUSTOMERS,
    FEEDS,
    PROFILE,
    BASE_VIEW,
)

# Accounts. Sorting transactions by ID lets a merge skip row groups outside the incoming batch's ID range.
ACCOUNTS = _silver("silver_accounts", "Clean accounts", CUSTOMERS)
TRANSACTIONS = _silver(
    "silver_transactions",
    "Last delivery of each transaction",
    ACCOUNTS,
    CUSTOMERS,
    partition_by=_BY_PERIOD,
    sort_by="transaction_id",
)
ACTIVITY = _sdx(
    "customer_activity",
    "Accounts and transactions per customer",
    ACCOUNTS,
    TRANSACTIONS,
)
TRANSACTION_KPIS = _gold(
    "transaction_monthly_kpis",
    "Transactions by month, type, channel and category",
    TRANSACTIONS,
)
CALENDAR = _gold("calendar", "One row per day of the bank's history")

# Cards
CARDS = _silver("silver_cards", "Clean credit cards", CUSTOMERS)
LIMIT_HISTORY = _silver("card_limit_history", "Limit reviews of each card", CARDS)
PURCHASES = _silver(
    "silver_card_purchases",
    "Last delivery of each card purchase",
    CARDS,
    CUSTOMERS,
    partition_by=_BY_PERIOD,
    sort_by="purchase_id",
)
STATEMENTS = _silver(
    "silver_card_statements", "Clean monthly card bills", CARDS, CUSTOMERS
)
STATEMENT_PAYMENTS = _silver(
    "statement_payments", "Payments made on card bills", STATEMENTS
)
CUSTOMER_CARDS = _sdx(
    "customer_cards",
    "Cards, spending and card risk per customer",
    CARDS,
    PURCHASES,
    STATEMENTS,
)
BILLING_KPIS = _gold("card_billing_kpis", "Card billing by month", STATEMENTS)
PURCHASE_KPIS = _gold(
    "card_purchase_kpis", "Card spending by month, category and channel", PURCHASES
)

# Credit
POLICIES = _silver(
    "credit_policies", "Credit limits and price bands by version", unique="policy_code"
)
STANDARD_POLICIES = _silver(
    "standard_policies", "Standard terms by product, segment and rating"
)
PROPOSALS = _silver("silver_proposals", "Clean loan applications", CUSTOMERS)
CONTRACTS = _silver("silver_contracts", "Clean signed loans", CUSTOMERS)
INSTALMENTS = _silver("silver_instalments", "Clean booked instalments", CUSTOMERS)
INSTALMENT_PAYMENTS = _silver(
    "instalment_payments", "Payments made on instalments", INSTALMENTS
)
RENEGOTIATIONS = _silver("loan_renegotiations", "Renegotiations of loans", CONTRACTS)
CREDIT_FUNNEL = _sdx(
    "credit_funnel", "Proposals and approvals by month, product and channel", PROPOSALS
)
PRICING_ADHERENCE = _sdx(
    "pricing_adherence",
    "Each proposal against the policies in force on its date",
    PROPOSALS,
    PROFILE,
    POLICIES,
)
CREDIT_RISK = _sdx(
    "customer_credit",
    "Loan exposure and credit risk per customer",
    CONTRACTS,
    INSTALMENTS,
)
PORTFOLIO_KPIS = _gold(
    "credit_portfolio_kpis",
    "Loan book by signing month, product and channel",
    CONTRACTS,
)
DELINQUENCY_KPIS = _gold(
    "delinquency_monthly_kpis", "Instalments by due month and status", INSTALMENTS
)
CONTRACT_MART = _gold(
    "contract_mart",
    "One row per loan with proposal, customer and arrears",
    CONTRACTS,
    INSTALMENTS,
    PROPOSALS,
    PROFILE,
    **_BY_MONTH_AND_CUSTOMER,
)
LOAN_BOOK = _sdx(
    "loan_book_history",
    "What each loan owed and how late it was at every month end",
    CONTRACTS,
    INSTALMENTS,
    partition_by="month",
)
LOAN_BOOK_KPIS = _gold(
    "loan_book_monthly_kpis",
    "The loan book by month end, product and arrears bucket",
    LOAN_BOOK,
)

# Loan transfers
SOURCE_BANKS = _silver("source_banks", "Competing banks", unique="bank_code")
TRANSFER_DECISIONS = _silver(
    "transfer_decisions", "The decision on each eligible transfer request", CONTRACTS
)
TRANSFER_MART = _gold(
    "transfer_mart",
    "One row per transfer request",
    TRANSFER_DECISIONS,
    SOURCE_BANKS,
    BASE_VIEW,
    **_BY_CUSTOMER,
)
PORTED_CONTRACTS = _silver(
    "ported_contracts", "Loans won from other banks", TRANSFER_MART
)
TRANSFER_FUNNEL = _sdx(
    "transfer_funnel",
    "Transfer requests by month, product, channel and source bank",
    TRANSFER_MART,
)
CUSTOMER_TRANSFERS = _sdx(
    "customer_transfers", "Transfer requests per customer", TRANSFER_DECISIONS
)
TRANSFER_KPIS = _gold(
    "transfer_monthly_kpis",
    "Transfer requests by month, product and channel",
    TRANSFER_MART,
)

# Campaigns
CAMPAIGNS = _silver("campaigns", "Marketing campaigns", unique="campaign_code")
OFFERS = _silver("offers", "Campaign offers with their interactions counted")
INTERACTIONS = _silver(
    "crm_interaction_log", "Numbered log of the offers' funnel stages"
)
CONVERSIONS = _silver("conversions", "Offers that converted", OFFERS)
CUSTOMER_CRM = _sdx("customer_crm", "Campaign response per customer", OFFERS)
NEXT_ACTIONS = _sdx(
    "next_best_action",
    "Next commercial action and digital journey per customer",
    BASE_VIEW,
    ACTIVITY,
    CUSTOMER_CARDS,
    CREDIT_RISK,
    CUSTOMER_TRANSFERS,
    CUSTOMER_CRM,
)
CAMPAIGN_KPIS = _gold(
    "crm_campaign_kpis", "Funnel rates and return of each campaign", OFFERS, CAMPAIGNS
)
OFFER_MART = _gold(
    "crm_offer_mart",
    "One row per offer of a known campaign",
    OFFERS,
    CAMPAIGNS,
    BASE_VIEW,
    **_BY_CUSTOMER,
)

# Digital channels
SESSIONS = _silver(
    "sessions", "App and web sessions with their events counted", partition_by="month"
)
EVENT_OFFSETS = _silver(
    "session_event_offsets",
    "How many events and errors come before each session's",
    SESSIONS,
)
EVENTS = _silver("session_events", "Numbered events of the sessions", EVENT_OFFSETS)
APP_ERRORS = _silver("app_errors", "Numbered error events", EVENTS)
CUSTOMER_DIGITAL = _sdx("customer_digital", "App and web use per customer", SESSIONS)
DIGITAL_FUNNEL = _sdx(
    "digital_funnel", "Steps reached by month, channel, journey and device", SESSIONS
)
DIGITAL_KPIS = _gold(
    "digital_monthly_kpis",
    "Session outcomes by month, channel, journey and device",
    SESSIONS,
)
EVENT_MART = _gold(
    "digital_event_mart",
    "One row per event with its customer",
    EVENT_OFFSETS,
    BASE_VIEW,
    **_BY_MONTH_AND_CUSTOMER,
)

# Collections
CONTACTS = _silver(
    "collection_contacts", "Collection attempts and their outcomes", CONTRACTS
)
SETTLEMENTS = _silver(
    "first_settlements", "The settlement that counts for each loan", CONTRACTS
)
SETTLEMENT_PAYMENTS = _silver(
    "settlement_payments", "Payments made on those settlements", CONTRACTS
)
SETTLEMENT_SCHEDULE = _silver(
    "settlement_schedule",
    "Instalments of those settlements, due and received",
    CONTRACTS,
)
COLLECTION_MART = _gold(
    "collection_mart",
    "One row per collection contact",
    CONTRACTS,
    INSTALMENTS,
    BASE_VIEW,
    **_BY_MONTH_AND_CUSTOMER,
)
CUSTOMER_COLLECTIONS = _sdx(
    "customer_collections",
    "Collection contacts and recovery per customer",
    COLLECTION_MART,
)
COLLECTION_KPIS = _gold(
    "collection_monthly_kpis",
    "Collections by month, portfolio, channel and approach",
    COLLECTION_MART,
)

# Customer 360 and churn
CUSTOMER_DOMAIN_TABLES = (
    ACTIVITY,
    CUSTOMER_CARDS,
    CREDIT_RISK,
    CUSTOMER_TRANSFERS,
    CUSTOMER_CRM,
    NEXT_ACTIONS,
    CUSTOMER_DIGITAL,
    CUSTOMER_COLLECTIONS,
)
CUSTOMER_VIEW = _sdx(
    "customer_360",
    "One row per customer, with a block from every domain",
    BASE_VIEW,
    *CUSTOMER_DOMAIN_TABLES,
)
FINAL_VIEW = _sdx(
    "customer_360_final",
    "The complete customer view with churn",
    CUSTOMER_VIEW,
    **_BY_CUSTOMER,
)
CHURN_POINTS = _sdx(
    "churn_points",
    "Churn points per customer with the inputs that earned them",
    FINAL_VIEW,
)
CHURN_MART = _gold(
    "churn_mart",
    "Churn band and retention action per customer",
    FINAL_VIEW,
    **_BY_CUSTOMER,
)
CHURN_KPIS = _gold(
    "churn_kpis", "Customers and money at stake by segment, band and action", CHURN_MART
)

# Executive layer, with each scorecard input mapped to its source table
SCORECARD_SOURCES = {
    "scored_customers": FINAL_VIEW,
    "accounts": ACCOUNTS,
    "transaction_totals": TRANSACTION_KPIS,
    "cards": CARDS,
    "statements": STATEMENTS,
    "contracts": CONTRACT_MART,
    "transfers": TRANSFER_MART,
    "campaign_offers": OFFER_MART,
    "sessions": SESSIONS,
    "contacts": COLLECTION_MART,
}
BANK_KPIS = _gold(
    "executive_bank_kpis", "The whole bank in one row", *SCORECARD_SOURCES.values()
)
EXECUTIVE_CUSTOMERS = _gold(
    "executive_customer_view",
    "Risk class, profile and actions per customer",
    FINAL_VIEW,
    partition_by="risk_class",
    **_BY_CUSTOMER,
)
DASHBOARD = _gold(
    "executive_dashboard",
    "Customer measures by segment, place, band, class and profile",
    FINAL_VIEW,
)
PRODUCT_KPIS = _gold(
    "executive_product_kpis",
    "Loans, transfers and card billing by product",
    CONTRACT_MART,
    TRANSFER_MART,
    STATEMENTS,
)
RISK_KPIS = _gold(
    "executive_risk_kpis", "Exposure by risk class, churn band and clusters", FINAL_VIEW
)

# ML model outputs, which change only when the models are retrained
CHURN_SCORES = _sdx("churn_model", "Learned chance of churn beside the known outcome")
CHURN_FORECAST = _sdx(
    "churn_forecast", "Learned chance of churn after the reporting date"
)
DEFAULT_SCORES = _sdx(
    "default_model", "Learned chance of each seasoned loan becoming non-performing"
)
PROPENSITY_SCORES = _sdx(
    "offer_propensity_model", "Learned chance of each sent offer converting"
)
SEGMENT_MEMBERS = _sdx(
    "customer_segmentation", "Each customer's learned behavioural segment"
)
SEGMENT_PROFILES = _gold(
    "segment_profiles", "Size and standardised mean point of each behavioural segment"
)
ANOMALY_SCORES = _sdx(
    "fraud_anomaly_scores", "How unusual each movement is for its customer"
)
MODEL_QUALITY = _meta(
    "model_quality", "Each classifier's formula, and how it does on held-out customers"
)

# Running aggregates maintained by incremental loads and streams
RUNNING_TRANSACTIONS = _gold(
    "running_transactions",
    "Running transaction totals by month and period",
    TRANSACTIONS,
)
DAILY_CARD_SPEND = _gold(
    "daily_card_spend", "Running card spending by day and channel", PURCHASES
)
APP_HEALTH = _gold(
    "app_health", "Running session outcomes by day, channel and app version"
)

PRE_LOAD_CUSTOMER_STATUS = _meta(
    "standing_before_load", "Each customer's standing before the latest load"
)
TABLE_INVENTORY = _meta("table_inventory", "The tables found by the last release check")

# Maps each raw table that supports incremental loads to the silver table it is merged into.
LOAD_TARGETS = {
    "account_transactions": TRANSACTIONS,
    "card_purchases": PURCHASES,
    "digital_sessions": SESSIONS,
    "customer_feeds": FEEDS,
}
