"""Customers: one deduplicated record per person, enriched with the latest records from five feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from banklake.functions.dates import REPORTING_DATE, days_since
from banklake.functions.money import round_to_cents
from banklake.functions.rules import (
    bucket_by_thresholds,
    case_when,
    holds,
    is_in,
    when_or_null,
)
from banklake.functions.text import (
    ceil_decimal_string,
    codes,
    extract_digits,
    normalise_email,
    parse_iso_date,
    clean_decimal_string,
)
from banklake.operators.columns import with_columns, project, aggregate_by
from banklake.operators.latest import deduplicate, latest_by
from banklake.operators.skew import lookup_join

# Bands keyed by upper bound: exclusive for age, inclusive for monthly income.
AGE_BANDS = {25: "18-24", 35: "25-34", 45: "35-44", 55: "45-54", 65: "55-64"}
INCOME_BANDS = {
    0: "SEM_RENDA",
    1412: "ATE_1_SM",
    3000: "1_A_3K",
    6000: "3K_A_6K",
    10_000: "6K_A_10K",
    20_000: "10K_A_20K",
    250_000: "20K_PLUS",
}

# Ratings keyed by minimum credit score; anything lower is D.
RATINGS = {760: "A", 650: "B", 520: "C"}
GOOD_SCORE = 650

ACTIVE_STATUSES = ("ATIVO", "EM_ANALISE")
HIGH_INCOME_SEGMENTS = ("ALTA_RENDA", "INVESTIDOR")

ENGAGEMENT_RULES = {
    "NOT is_active": "INATIVO",
    "days_since_login IS NULL": "SEM_APP",
    "days_since_login > 180": "BAIXO_ENGAJAMENTO",
    "days_since_login > 90": "ENGAJAMENTO_MEDIO",
}
CREDIT_POTENTIAL_RULES = {
    "rating IN ('A', 'B') AND income >= 6000": "ALTO_POTENCIAL",
    "rating IN ('A', 'B', 'C') AND income >= 3000": "MEDIO_POTENCIAL",
    "rating IN ('D', 'SEM_SCORE')": "RISCO/SEM_SCORE",
}

# Columns that each feed's latest record contributes to the profile.
FEED_COLUMNS = {
    "SCORE": ("credit_score",),
    "SEGMENT": ("segment",),
    "APP": ("app_status", "device", "as_of"),
    "ADDRESS": ("city", "state", "region"),
    "CONTACT": ("email", "phone", "accepts_marketing"),
}
FEED_ORDER_COLUMNS = ("as_of", "record_id")

# Customer attributes denormalised into the marts so they can be sliced without a join.
PROFILE_ATTRIBUTES = (
    "segment",
    "rating",
    "credit_score",
    "income",
    "state",
    "region",
    "is_active",
)


def clean_customers(
    registrations: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Deduplicate registrations by tax ID hash, keeping the last updated, then parse and bucket fields."""
    deduplicated_df = deduplicate(
        registrations,
        "tax_id_hash",
        ["updated_on", "customer_id"],
        count_as="registrations",
    )
    parsed_df = with_columns(
        deduplicated_df,
        born_on=parse_iso_date("birth_date"),
        stated_income=clean_decimal_string("monthly_income"),
    )
    income_band_expr = bucket_by_thresholds(
        ceil_decimal_string("stated_income"), "<=", INCOME_BANDS, "OUTLIER"
    )
    enriched_df = with_columns(
        parsed_df,
        age=f"coalesce({reporting_date.year} - year(born_on), approx_age)",
        income_band=f"IF(stated_income IS NULL, 'NAO_INFORMADO', {income_band_expr})",
    )
    return project(
        enriched_df,
        "customer_id",
        "tax_id_hash",
        "registrations",
        full_name="trim(full_name)",
        birth_date="born_on",
        age="age",
        age_band=bucket_by_thresholds("age", "<", AGE_BANDS, "65+"),
        income=when_or_null(
            "income_band NOT IN ('SEM_RENDA', 'OUTLIER')",
            round_to_cents("stated_income"),
        ),
        income_band="income_band",
        **codes(
            "gender", "marital_status", "occupation", "education", "acquisition_channel"
        ),
        **codes("city", "state", "region", "segment", "status"),
        credit_score="credit_score",
        registered_on="registered_on",
        relationship_start="relationship_start",
        updated_on="updated_on",
        approx_age="approx_age",
        raw_birth_date="birth_date",
        raw_income="monthly_income",
        ingested_at="ingested_at",
    )


def clean_feeds(feeds: DataFrame) -> DataFrame:
    """Normalise the codes, email address and phone number of each feed record."""
    return with_columns(
        feeds,
        **codes(
            "segment", "app_status", "device", "city", "state", "region", "score_source"
        ),
        email=normalise_email("email"),
        phone=extract_digits("phone"),
    )


def flag_current_records(feeds: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true for the latest record per customer and feed.

    The latest records are joined back on the unique record ID to avoid skew from long histories.
    """
    latest_df = project(
        latest_by(feeds, ["customer_id", "feed"], FEED_ORDER_COLUMNS),
        "record_id",
        is_current="true",
    )
    return with_columns(
        feeds.join(latest_df, "record_id", "left"), is_current=holds("is_current")
    )


def customer_profile(
    customers: DataFrame, feeds: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Build current profiles by merging the latest record of each feed into the cleaned customer records.

    All five feeds are reduced in a single aggregation. Nulls in the latest record fall back to the
    customer record, never to older feed records. Other customer attributes pass through unchanged.
    """
    sort_key = f"struct({', '.join(FEED_ORDER_COLUMNS)})"
    latest_df = aggregate_by(
        feeds,
        ["customer_id"],
        **{
            f"{feed.lower()}_feed": f"max_by(struct({', '.join(columns)}), IF(feed = '{feed}', {sort_key}, NULL))"
            for feed, columns in FEED_COLUMNS.items()
        },
    )
    merged_df = with_columns(
        customers.join(latest_df, "customer_id", "left"),
        credit_score="coalesce(score_feed.credit_score, credit_score)",
        segment="coalesce(segment_feed.segment, segment, 'NAO_INFORMADO')",
        **{
            column: f"coalesce(address_feed.{column}, {column})"
            for column in FEED_COLUMNS["ADDRESS"]
        },
        app_status="coalesce(app_feed.app_status, 'SEM_APP')",
        device="app_feed.device",
        days_since_login=days_since("app_feed.as_of", reporting_date),
        **{column: f"contact_feed.{column}" for column in FEED_COLUMNS["CONTACT"]},
    )
    return with_columns(
        merged_df.drop(
            *latest_df.columns[1:],
            "approx_age",
            "raw_birth_date",
            "raw_income",
            "ingested_at",
        ),
        rating=f"IF(credit_score IS NULL, 'SEM_SCORE', {bucket_by_thresholds('credit_score', '>=', RATINGS, 'D')})",
        is_active=holds(f"{is_in('status', ACTIVE_STATUSES)} OR app_status = 'ATIVO'"),
    )


def base_view(profile: DataFrame, reporting_date: date = REPORTING_DATE) -> DataFrame:
    """Build the base of the wide customer view: profile, tenure, engagement and credit potential."""
    return project(
        profile,
        "customer_id",
        "full_name",
        "age",
        "age_band",
        "gender",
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
        "status",
        "app_status",
        "is_active",
        "days_since_login",
        "accepts_marketing",
        days_registered=days_since("registered_on", reporting_date),
        days_in_relationship=days_since("relationship_start", reporting_date),
        engagement=case_when(ENGAGEMENT_RULES, "ENGAJADO"),
        credit_potential=case_when(CREDIT_POTENTIAL_RULES, "BAIXO_POTENCIAL"),
    )


def with_profile_attributes(
    facts: DataFrame, profile: DataFrame, key: str, sample_from: DataFrame | None = None
) -> DataFrame:
    """Join ``PROFILE_ATTRIBUTES`` to fact rows identified by ``key``; values are null when no customer matches."""
    customer_lookup_df = project(profile, "customer_id", *PROFILE_ATTRIBUTES)
    return lookup_join(
        facts,
        customer_lookup_df,
        ["customer_id"],
        spread_by=key,
        sample_from=sample_from,
    )
