"""Campaign audience coverage and conversion analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.functions.money import ratio
from banklake.operators.columns import project, union_by_name, aggregate_by


def calculate_audience_coverage(audience: DataFrame, offers: DataFrame) -> DataFrame:
    """Calculate each campaign's coverage and its conversion rates inside and outside the eligible audience.

    Eligibility is as of the reporting date, so ``sent_outside`` includes customers who left the
    audience after the offer was sent. A campaign missing from the catalog has no eligible customers.
    """
    group_keys = ("campaign_code", "customer_id")
    flags = union_by_name(
        [
            project(
                audience, *group_keys, eligible="true", sent="false", converted="false"
            ),
            project(
                offers.filter("is_sent"),
                *group_keys,
                eligible="false",
                sent="true",
                converted="is_converted",
            ),
        ]
    )
    customers = aggregate_by(
        flags,
        group_keys,
        **{flag: f"bool_or({flag})" for flag in ("eligible", "sent", "converted")},
    )
    sent_inside = "sent AND eligible"
    sent_outside = "sent AND NOT eligible"
    return aggregate_by(
        customers,
        ["campaign_code"],
        eligible="count_if(eligible)",
        sent_inside=f"count_if({sent_inside})",
        sent_outside=f"count_if({sent_outside})",
        coverage=ratio(f"count_if({sent_inside})", "count_if(eligible)"),
        conversion_inside=ratio(
            f"count_if(converted AND {sent_inside})", f"count_if({sent_inside})"
        ),
        conversion_outside=ratio(
            f"count_if(converted AND {sent_outside})", f"count_if({sent_outside})"
        ),
    )
