"""Loan portfolio reconciliations and trend analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from banklake.functions.dates import (
    HISTORY_START,
    REPORTING_DATE,
    days_since,
    month_label,
    month_number,
)
from banklake.functions.money import (
    annuity_payment,
    round_to_cents,
    mean,
    ratio,
    share_where,
    total,
)
from banklake.functions.rules import case_when, literal, when_or_null
from banklake.operators.columns import with_columns, project, aggregate_by
from banklake.operators.skew import lookup_join

# Maximum allowed difference between a booked instalment and the unrounded annuity payment.
AMOUNT_TOLERANCE = 0.015
SCHEDULE_ISSUE_RULES = {
    "booked IS NULL": "MISSING",
    "booked > 1": "DUPLICATE",
    "booked_due_on IS DISTINCT FROM expected_due_on": "WRONG_DATE",
    f"booked_amount IS NULL OR abs(booked_amount - expected_amount) > {AMOUNT_TOLERANCE}": "WRONG_AMOUNT",
}

# Late fee as a fraction of the instalment amount.
LATE_FEE_RATE = 0.02

DAYS_PER_MONTH = 30
EXPECTED_STATUS_RULES = {
    "expected_balance <= 50": "QUITADO",
    "days_past_due >= 90": "INADIMPLENTE",
}
IS_COMPATIBLE_WITH_ACTIVE = (
    "expected_status = 'ATIVO' AND status IN ('RENEGOCIADO', 'CANCELADO')"
)


def reconcile_schedules(contracts: DataFrame, instalments: DataFrame) -> DataFrame:
    """Rebuild each loan's annuity schedule from its terms and flag discrepancies in the booked instalments."""
    loan_terms = project(
        contracts.filter(
            "amount IS NOT NULL AND rate IS NOT NULL AND first_due_on IS NOT NULL AND term >= 1"
        ),
        "contract_id",
        "first_due_on",
        "term",
        "rate",
        expected_amount=annuity_payment("amount", "rate", "term"),
    )
    expected_schedule = with_columns(
        with_columns(loan_terms, instalment_no="explode(sequence(1, term))"),
        expected_due_on="add_months(first_due_on, instalment_no - 1)",
    )
    booked_schedule = aggregate_by(
        instalments,
        ["contract_id", "instalment_no"],
        booked="count(*)",
        booked_due_on="max(due_on)",
        booked_amount="max(amount)",
    )
    return project(
        expected_schedule.join(
            booked_schedule, ["contract_id", "instalment_no"], "left"
        ),
        "contract_id",
        "instalment_no",
        "expected_due_on",
        "expected_amount",
        expected_interest="expected_amount * rate",
        booked="coalesce(booked, 0)",
        finding=case_when(SCHEDULE_ISSUE_RULES, "OK"),
    )


def calculate_late_fees(instalments: DataFrame) -> DataFrame:
    """Calculate late fees per due month: collected, forgone on paid instalments, and outstanding.

    Any payment above the instalment amount counts towards its fee.
    """
    overdue = with_columns(
        instalments.filter("days_past_due > 0 AND amount > 0"),
        fee=round_to_cents(f"amount * {LATE_FEE_RATE}"),
    )
    return aggregate_by(
        with_columns(
            overdue, collected="least(fee, greatest(coalesce(paid, 0) - amount, 0))"
        ),
        ["due_month"],
        late_instalments="count(*)",
        fees_due=total("fee"),
        fees_collected=total("collected"),
        fees_forgone=total("fee - collected", where="paid_on IS NOT NULL"),
        fees_open=total("fee - collected", where="paid_on IS NULL"),
    )


def reconcile_balances(
    contracts: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Compare each loan's straight-line balance and implied status with the booked values."""
    months_elapsed = (
        f"floor({days_since('signed_on', reporting_date)} / {DAYS_PER_MONTH})"
    )
    loans_with_age = with_columns(
        contracts.filter("amount IS NOT NULL AND signed_on IS NOT NULL AND term >= 1"),
        months_elapsed=f"CAST(greatest(0, least(term, {months_elapsed})) AS INT)",
    )
    balances = with_columns(
        loans_with_age,
        expected_balance=f"greatest({ratio('amount * (term - months_elapsed)', 'term', 2)}, 0)",
    )
    return project(
        with_columns(
            balances, expected_status=case_when(EXPECTED_STATUS_RULES, "ATIVO")
        ),
        "contract_id",
        "months_elapsed",
        "expected_balance",
        balance_gap=round_to_cents("balance - expected_balance"),
        expected_status="expected_status",
        status_differs=f"status IS NULL OR (status <> expected_status AND NOT ({IS_COMPATIBLE_WITH_ACTIVE}))",
    )


def vintage_curves(
    contracts: DataFrame, instalments: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Calculate the cumulative default rate (over 90 days past due) by signing month and months on book."""
    first_month = month_number(literal(HISTORY_START))
    last_month = month_number(literal(reporting_date))
    first_defaults = aggregate_by(
        instalments.filter("days_past_due > 90"), ["contract_id"], bad_on="min(due_on)"
    )
    originations = project(
        contracts, "contract_id", signed=month_number("signed_on")
    ).filter(f"signed BETWEEN {first_month} AND {last_month}")
    default_month = month_number("bad_on")
    ages_at_default = project(
        originations.join(first_defaults, "contract_id", "left"),
        "signed",
        bad_age=when_or_null(
            f"{default_month} <= {last_month}", f"greatest({default_month} - signed, 0)"
        ),
    )
    # A cohort has at most one entry per month of history, which bounds the map and window partition sizes.
    cohorts = aggregate_by(
        aggregate_by(ages_at_default, ["signed", "bad_age"], loans="count(*)"),
        ["signed"],
        contracts="sum(loans)",
        by_age=f"map_from_entries(collect_list({when_or_null('bad_age IS NOT NULL', 'struct(bad_age, loans)')}))",
    )
    new_defaults_expr = "coalesce(by_age[months_on_book], 0)"
    curves = project(
        with_columns(
            cohorts, months_on_book=f"explode(sequence(0, {last_month} - signed))"
        ),
        f"{month_label('signed')} AS cohort",
        "months_on_book",
        "contracts",
        newly_bad=new_defaults_expr,
        cumulative_bad=f"sum({new_defaults_expr}) OVER (PARTITION BY signed ORDER BY months_on_book)",
    )
    return with_columns(curves, bad_rate=ratio("cumulative_bad", "contracts"))


def build_lifecycle_funnel(
    proposals: DataFrame, loans: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Count proposals reaching each funnel stage by month and product; ``loans`` are contracts with arrears data.

    A proposal reaches a stage if any of its loans does, and is counted once per stage. Stages are
    evaluated independently, and ``signed_unapproved`` counts proposals signed without approval.
    """
    stages = {
        "signed": "true",
        "released": f"released_on <= {literal(reporting_date)}",
        "scheduled": "instalments > 0",
        "repaying": "paid_instalments > 0",
        "settled": "is_settled",
        "non_performing": "is_npl",
    }
    stage_flags = aggregate_by(
        loans,
        ["proposal_id"],
        **{stage: f"bool_or({condition})" for stage, condition in stages.items()},
    )
    is_approved = "status <=> 'APROVADA'"
    return aggregate_by(
        proposals.filter("NOT is_future").join(stage_flags, "proposal_id", "left"),
        ["month", "product"],
        proposals="count(*)",
        approved=f"count_if({is_approved})",
        **{stage: f"count_if({stage})" for stage in stages},
        signed_unapproved=f"count_if(signed AND NOT {is_approved})",
        signing_rate=share_where("signed"),
    )


def summarise_last_twelve_months(
    contracts: DataFrame, profile: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Summarise the last twelve calendar months of lending to known customers by month, product, segment and channel."""
    end_date = literal(reporting_date)
    start_date = f"add_months(trunc({end_date}, 'month'), -11)"
    recent_contracts = contracts.filter(
        f"signed_on BETWEEN {start_date} AND {end_date} AND NOT dates_inconsistent"
    )
    segments = project(profile, "customer_id", "segment")
    total_balance = total("balance")
    overdue_balance = total("balance", where="days_past_due > 0")
    return aggregate_by(
        lookup_join(
            recent_contracts,
            segments,
            ["customer_id"],
            spread_by="contract_id",
            how="inner",
        ),
        ["month", "product", "segment", "channel"],
        contracts="count(*)",
        contracted=total("amount"),
        loan_balance=total_balance,
        late_balance=overdue_balance,
        avg_rate=mean("rate", 4),
        delinquency_rate=ratio(overdue_balance, total_balance),
    )
