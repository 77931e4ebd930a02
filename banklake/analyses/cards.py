"""Card billing, credit limit and delinquency analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from banklake.domains.credit import DPD_BUCKETS, NPL_BUCKET
from banklake.functions.dates import (
    HISTORY_START,
    REPORTING_DATE,
    day_of,
    month_label,
    month_number,
    month_of,
)
from banklake.functions.money import round_to_cents, ratio, total, sum_or_null
from banklake.functions.rules import case_when, holds, literal
from banklake.operators.columns import (
    explode_entries,
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from banklake.operators.intervals import lookup_as_of
from banklake.operators.latest import latest_by
from banklake.operators.skew import lookup_join
from banklake.operators.summaries import merge_summaries
from banklake.sources.scratch import materialize

# Statements are compared over this many days before and after a limit review.
REVIEW_WINDOW_DAYS = 90
LIMIT_CHANGE_DIRECTION_RULES = {
    "total_limit > previous_limit": "UP",
    "total_limit < previous_limit": "DOWN",
}

BILLING_HISTORY_MONTHS = 30
# Cards at or above this utilisation ratio count as exhausted.
HIGH_UTILISATION_THRESHOLD = 0.9


def limit_reviews(cards: DataFrame) -> DataFrame:
    """Return each card's dated limit records after the first, with the direction of the change.

    Limits are aggregated to one row per card and day first, which bounds the window partition size.
    """
    history = project(
        explode_entries(cards, "limit_history", "card_id"),
        "card_id",
        "entry.as_of",
        "entry.total_limit",
    )
    valid_limits = history.filter("as_of IS NOT NULL AND total_limit IS NOT NULL")
    daily_limits = aggregate_by(
        valid_limits, ["card_id", "as_of"], total_limit="max(total_limit)"
    )
    changes = with_columns(
        daily_limits,
        previous_limit="lag(total_limit) OVER (PARTITION BY card_id ORDER BY as_of)",
    )
    reviews = changes.filter("previous_limit IS NOT NULL")
    return with_columns(
        reviews, direction=case_when(LIMIT_CHANGE_DIRECTION_RULES, "SAME")
    )


def _join_review_windows(
    reviews: DataFrame, daily_activity: DataFrame, date_col: str
) -> DataFrame:
    """Join each review to its card's activity in the 90 days up to and after it, labelled by ``phase``.

    ``daily_activity`` has at most one row per card and day. The range join uses 90-day bins, so a
    review matches only the three bins its window can overlap instead of the card's full history.
    """

    def bin_expr(date_expr: str) -> str:
        return f"floor(unix_date({date_expr}) / {REVIEW_WINDOW_DAYS})"

    review_bins = with_columns(
        reviews,
        period=f"explode(sequence({bin_expr('as_of')} - 1, {bin_expr('as_of')} + 1))",
    )
    candidates = review_bins.join(
        with_columns(daily_activity, period=bin_expr(date_col)), ["card_id", "period"]
    )
    matched = candidates.filter(
        f"datediff({date_col}, as_of) BETWEEN {1 - REVIEW_WINDOW_DAYS} AND {REVIEW_WINDOW_DAYS}"
    )
    return with_columns(matched, phase=f"IF({date_col} <= as_of, 'BEFORE', 'AFTER')")


def calculate_limit_change_impact(cards: DataFrame, statements: DataFrame) -> DataFrame:
    """Compare billing and delinquency in the 90 days before and after limit reviews, by change direction."""
    conditions = {
        "late": "days_past_due > 0",
        "revolving": "is_revolving",
        "minimum": "is_minimum_payment",
    }
    daily_billing = aggregate_by(
        statements.filter("closed_on IS NOT NULL"),
        ["card_id", "closed_on"],
        statements="count(*)",
        bills="count(billed)",
        billed=total("billed"),
        **{name: f"count_if({condition})" for name, condition in conditions.items()},
    )
    return aggregate_by(
        _join_review_windows(limit_reviews(cards), daily_billing, "closed_on"),
        ["direction", "phase"],
        reviews="count(DISTINCT card_id, as_of)",
        statements="sum(statements)",
        avg_billed=ratio("sum(billed)", "sum(bills)", 2),
        **{
            f"{name}_share": ratio(f"sum({name})", "sum(statements)")
            for name in conditions
        },
    )


def _aggregate_daily_card_activity(
    statements: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Aggregate billing and valid purchases per card and day, using the closing date for statements."""
    bills = project(
        statements,
        "card_id",
        "billed",
        "paid",
        "is_revolving",
        "days_past_due",
        day="closed_on",
        bill="1",
    )
    spending = project(
        purchases.filter("is_valid"), "card_id", "amount", day=day_of("occurred_at")
    )
    return aggregate_by(
        union_by_name([bills, spending]).filter(
            "card_id IS NOT NULL AND day IS NOT NULL"
        ),
        ["card_id", "day"],
        statements="count(bill)",
        bills="count(billed)",
        billed=total("billed"),
        carried=sum_or_null("billed - paid", where="is_revolving"),
        overdue_billed=total("billed", where="days_past_due > 0"),
        purchased=total("amount"),
    )


def _aggregate_cardholder_scores(reviews: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the review count and mean end-of-phase cardholder credit score per direction and phase."""
    phase_end_expr = f"stack(2, 'BEFORE', as_of, 'AFTER', date_add(as_of, {REVIEW_WINDOW_DAYS})) AS (phase, ends_on)"
    phases = project(reviews, "card_id", "customer_id", "direction", phase_end_expr)
    scores = feeds.filter("feed = 'SCORE' AND credit_score IS NOT NULL")
    as_of_kwargs = {"on": "ends_on", "start": "as_of", "tiebreak": "record_id"}
    scores_as_of = lookup_as_of(
        phases, scores, ["customer_id"], value="credit_score", **as_of_kwargs
    )
    scored_phases = lookup_join(
        phases, scores_as_of, ["customer_id", "ends_on"], spread_by="card_id"
    )
    return aggregate_by(
        scored_phases,
        ["direction", "phase"],
        reviews="count(*)",
        avg_score="avg(value)",
    )


def calculate_limit_change_revenue(
    cards: DataFrame,
    statements: DataFrame,
    purchases: DataFrame,
    feeds: DataFrame,
    reporting_date: date = REPORTING_DATE,
) -> DataFrame:
    """Compare revolving interest, spending, utilisation and score in the 90 days before and after limit reviews.

    Only reviews whose AFTER phase ends by the reporting date are included. Null and NaN terms are skipped.
    """
    completed = limit_reviews(cards).filter(
        f"as_of <= date_sub({literal(reporting_date)}, {REVIEW_WINDOW_DAYS})"
    )
    cardholders = project(cards, "card_id", "customer_id", rate="raw_revolving_rate")
    reviews = materialize(completed.join(cardholders, "card_id"), "limit_reviews")
    limit_expr = "nanvl(IF(phase = 'BEFORE', previous_limit, total_limit), 0)"
    interest_expr = "coalesce(sum(nanvl(carried * rate, NULL)), 0)"
    revenue = aggregate_by(
        with_columns(
            _join_review_windows(
                reviews, _aggregate_daily_card_activity(statements, purchases), "day"
            ),
            granted=limit_expr,
        ),
        ["direction", "phase"],
        statements="sum(statements)",
        card_interest=interest_expr,
        interest_per_statement=f"try_divide({interest_expr}, sum(statements))",
        overdue_billed=total("overdue_billed"),
        purchased=total("purchased"),
        avg_limit_use="try_divide(sum(IF(granted > 0, billed / granted, 0)), sum(IF(granted > 0, bills, 0)))",
    )
    avg_cols = ["interest_per_statement", "avg_limit_use", "avg_score"]
    merged = merge_summaries(
        ["direction", "phase"],
        [revenue, _aggregate_cardholder_scores(reviews, feeds)],
        nullable=avg_cols,
    )
    return merged.select(
        "direction", "phase", "reviews", *revenue.columns[2:], "avg_score"
    )


def summarise_portfolio_by_month(
    cards: DataFrame, statements: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Summarise issued, cancelled and open cards and the share of billed amounts paid, per month and product."""
    first_month, last_month = (
        month_number(literal(day)) for day in (HISTORY_START, reporting_date)
    )
    issued = cards.filter(f"opened_on <= {literal(reporting_date)}")
    opened_month = month_number("opened_on")
    cancelled = issued.filter("status = 'CANCELADO' AND closed_on IS NOT NULL")
    products = issued.select("card_id", "product")
    bills = lookup_join(
        statements.filter("billed > 0"),
        products,
        ["card_id"],
        spread_by="statement_id",
        how="inner",
    )

    def aggregate_monthly(df: DataFrame, month_expr: str, **measures: str) -> DataFrame:
        return aggregate_by(
            with_columns(df, month_no=month_expr), ["product", "month_no"], **measures
        )

    summaries = [
        project(
            issued.select("product").distinct(),
            "product",
            month_no=f"explode(sequence({first_month}, {last_month}))",
        ),
        aggregate_monthly(issued, opened_month, issued="count(*)"),
        aggregate_monthly(
            cancelled,
            f"greatest({month_number('closed_on')}, {opened_month})",
            cancelled="count(*)",
        ),
        aggregate_monthly(
            bills,
            month_number("billing_month"),
            statements="count(*)",
            paid_in_full="count_if(paid >= billed)",
            billed=total("billed"),
            paid=total("least(greatest(paid, 0), billed)"),
        ),
    ]
    running_total_expr = (
        "sum(issued - cancelled) OVER (PARTITION BY product ORDER BY month_no)"
    )
    portfolio = with_columns(
        merge_summaries(["product", "month_no"], summaries),
        closing_cards=running_total_expr,
    )
    return project(
        portfolio.filter(f"month_no BETWEEN {first_month} AND {last_month}"),
        f"{month_label('month_no')} AS month",
        "product",
        "closing_cards - issued + cancelled AS opening_cards",
        "issued",
        "cancelled",
        "closing_cards",
        f"{ratio('cancelled', 'closing_cards + cancelled')} AS cancellation_rate",
        "statements",
        "paid_in_full",
        "billed",
        "paid",
        paid_share=ratio("paid", "billed"),
    )


def calculate_limit_utilisation(cards: DataFrame) -> DataFrame:
    """Calculate granted and used credit limits by review month and card product.

    Reviews are deduplicated to the latest per card and month. Same-day ties are broken by the
    highest total limit, then the highest available limit.
    """
    reviews = project(
        explode_entries(cards, "limit_history", "card_id", "product"),
        "card_id",
        "product",
        "entry.as_of",
        month=month_of("entry.as_of"),
        granted=round_to_cents("entry.total_limit"),
        available=round_to_cents("entry.available_limit"),
    ).filter("as_of IS NOT NULL AND granted > 0 AND available IS NOT NULL")
    latest_reviews = latest_by(
        reviews, ["card_id", "month"], ["as_of", "granted", "available"]
    )
    return aggregate_by(
        with_columns(latest_reviews, used="granted - available"),
        ["month", "product"],
        cards="count(*)",
        exhausted_cards=f"count_if(used >= {HIGH_UTILISATION_THRESHOLD} * granted)",
        granted=total("granted"),
        used=total("used"),
        usage_share=ratio("sum(used)", "sum(granted)"),
    )


def calculate_roll_rates(statements: DataFrame) -> DataFrame:
    """Calculate card roll rates between delinquency buckets across consecutive billing months.

    A month with multiple statements uses the maximum days past due; null or negative values count as zero.
    Statements are aggregated to one row per card and month first, which bounds the window partition size.
    """
    monthly = aggregate_by(
        with_columns(
            statements.filter("billing_month IS NOT NULL"),
            month_no=month_number("billing_month"),
        ),
        ["card_id", "month_no"],
        days_past_due="greatest(max(days_past_due), 0)",
        billed=total("billed"),
    )
    bucket = case_when(DPD_BUCKETS, NPL_BUCKET)
    window = "OVER (PARTITION BY card_id ORDER BY month_no)"
    transitions = with_columns(
        monthly,
        from_bucket=bucket,
        to_bucket=f"lead({bucket}) {window}",
        next_month=f"lead(month_no) {window}",
    )
    transition_totals = aggregate_by(
        transitions.filter("next_month = month_no + 1"),
        ["month_no", "from_bucket", "to_bucket"],
        cards="count(*)",
        billed=total("billed"),
    )
    return project(
        transition_totals,
        f"{month_label('month_no')} AS month",
        "from_bucket",
        "to_bucket",
        "cards",
        "billed",
        roll_rate=ratio(
            "cards", "sum(cards) OVER (PARTITION BY month_no, from_bucket)"
        ),
    )


def flag_billing_month_gaps(
    cards: DataFrame, statements: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Return one row per card and month of retained history, flagging unbilled months between billed ones."""
    last_month = month_number(literal(reporting_date))
    oldest_month = f"{last_month} - {BILLING_HISTORY_MONTHS - 1}"
    recent_statements = with_columns(
        statements, month_no=month_number("billing_month")
    ).filter(f"month_no BETWEEN {oldest_month} AND {last_month}")
    # Each card's map has at most one entry per retained month.
    histories = aggregate_by(
        aggregate_by(
            recent_statements,
            ["card_id", "month_no"],
            statements="count(*)",
            billed=total("billed"),
        ),
        ["card_id"],
        history="map_from_entries(collect_list(struct(month_no, struct(statements, billed))))",
    )
    opened_cards = project(
        cards.filter(f"{month_number('opened_on')} <= {last_month}"),
        "card_id",
        first_month=f"greatest({month_number('opened_on')}, {oldest_month})",
    )
    billing_ranges = with_columns(
        opened_cards.join(histories, "card_id", "left"),
        first_billed="array_min(filter(map_keys(history), billed_month -> billed_month >= first_month))",
        last_billed="array_max(map_keys(history))",
    )
    card_months = with_columns(
        with_columns(
            billing_ranges, month_no=f"explode(sequence(first_month, {last_month}))"
        ),
        bill="history[month_no]",
    )
    return project(
        card_months,
        "card_id",
        month=month_label("month_no"),
        statements="coalesce(bill.statements, 0)",
        billed="coalesce(bill.billed, 0)",
        is_gap=holds("bill IS NULL AND month_no BETWEEN first_billed AND last_billed"),
    )
