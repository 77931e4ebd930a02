"""Campaign queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banklake.analyses.campaigns import calculate_audience_coverage
from banklake.domains import crm
from banklake.domains.customer_view import join_feature_blocks
from banklake.plans.bank import Bank
from banklake.queries.common import columns


def campaign_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who match each campaign's audience rule."""
    return Bank(spark, data_dir).audiences


def campaign_offer_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each audience deterministically, split the sample into sent and holdout groups, and number the offers."""
    offers = crm.sample_offers(Bank(spark, data_dir).audiences)
    return columns(offers, "offer_no campaign_code customer_id propensity is_sent")


def crm_interaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered log of all offers' funnel stages, flagging stages whose predecessor is missing."""
    return columns(
        Bank(spark, data_dir).interactions,
        "interaction_no offer_id entry_no campaign_code customer_id stage stage_order occurred_on month skips_stage",
    )


def crm_offer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer with its campaign, customer rating, funnel stage flags, and expected and actual conversion."""
    bank = Bank(spark, data_dir)
    return columns(
        crm.build_offer_mart(bank.offers, bank.campaigns, bank.profile),
        """offer_id campaign_code customer_id product rating is_delivered is_opened is_clicked is_replied
        expected_conversion is_converted revenue conversion_type""",
    )


def crm_campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate funnel rates and ROI for each campaign."""
    bank = Bank(spark, data_dir)
    return columns(
        crm.calculate_campaign_kpis(bank.offers, bank.campaigns),
        """campaign_code cost offers offers_sent customers dispatches deliveries opens click_throughs replies
        conversions revenue delivery_rate open_rate click_rate conversion_rate roi""",
    )


def customer_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers, responses, conversions and campaign cluster per customer."""
    return Bank(spark, data_dir).crm_block


def next_best_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's next best action and recommended digital journey."""
    bank = Bank(spark, data_dir)
    return crm.next_best_action(join_feature_blocks(bank.product_view, bank.crm_block))


def crm_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return converted offers with their conversion month and revenue."""
    return crm.conversions(Bank(spark, data_dir).offers)


def campaign_audience_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each campaign's audience coverage and offer conversion inside and outside the target audience."""
    bank = Bank(spark, data_dir)
    return calculate_audience_coverage(bank.audiences, bank.offers)
