"""Month-end loan book snapshots reconstructed from instalments, and expected losses estimated from them."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from banklake.domains.credit import (
    DPD_BUCKETS,
    IN_NPL_BUCKET,
    NPL_BUCKET,
    filter_valid_contracts,
)
from banklake.functions.dates import (
    HISTORY_START,
    REPORTING_DATE,
    month_label,
    month_number,
)
from banklake.functions.money import ratio, total
from banklake.functions.rules import case_when, holds, literal, when_or_null
from banklake.operators.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from banklake.operators.latest import lowest_by
from banklake.operators.skew import hot_key_condition, lookup_join, sorting_partitions
from banklake.sources.scratch import materialize

# Time horizon for expected losses.
HORIZON_MONTHS = 12
# Roll-rate destination bucket for loans with no open instalments left.
REPAID = "QUITADO"
# Building the history sorts each partition up to three times, so scale up the partition count of a single sort.
PARTITION_MULTIPLIER = 3


def _last_full_month(reporting_date: date) -> str:
    return f"({month_number(literal(reporting_date + timedelta(days=1)))} - 1)"


def _build_instalment_spans(instalments: DataFrame, last_month: str) -> DataFrame:
    """Return valid instalments with the last month in which each is still open at month end."""
    payment_date = "coalesce(paid_on, IF(paid > 0, due_on, NULL))"
    return project(
        instalments.filter(
            "instalment_no IS NOT NULL AND due_on IS NOT NULL AND amount > 0"
        ),
        "contract_id",
        "instalment_no",
        "instalment_id",
        "due_on",
        "amount",
        open_through=f"least({month_number(payment_date)} - 1, {last_month})",
    )


def _build_balance_deltas(spans: DataFrame) -> DataFrame:
    """Deduplicate instalments and convert them to balance deltas for a reverse-chronological running sum.

    Each instalment is added in its last open month. If it is overdue at that point, a second delta
    subtracts the overdue amount in the last month before it became overdue.
    """
    deduplicated = with_columns(
        lowest_by(spans, ["contract_id", "instalment_no"], "instalment_id"),
        timely_through=f"{month_number('date_add(due_on, 1)')} - 1",
    )
    ends_overdue = "timely_through < open_through"
    return project(
        with_columns(
            deduplicated,
            enters=f"explode(IF({ends_overdue}, array(true, false), array(true)))",
        ),
        "contract_id",
        month_no="IF(enters, open_through, timely_through)",
        instalments="IF(enters, 1, 0)",
        amount="IF(enters, amount, 0)",
        overdue=f"IF({ends_overdue}, IF(enters, amount, -amount), 0)",
        due_on="IF(enters, due_on, NULL)",
    )


def _aggregate_deltas_by_month(deltas: DataFrame) -> DataFrame:
    """Aggregate deltas by loan and month, bounding the rows per loan by the number of months."""
    return aggregate_by(
        deltas,
        ["contract_id", "month_no"],
        instalments="sum(instalments)",
        amount=total("amount"),
        overdue=total("overdue"),
        due_on="min(due_on)",
    )


def _calculate_month_end_balances(
    loans: DataFrame, deltas: DataFrame, last_month: str
) -> DataFrame:
    """Compute running sums of each loan's deltas for every month end since signing that has open instalments."""
    explode_months = f"explode(sequence({month_number('signed_on')}, {last_month}))"
    month_spine = project(
        loans, "contract_id", "customer_id", "product", month_no=explode_months
    )
    reverse_window = "OVER (PARTITION BY contract_id ORDER BY month_no DESC)"
    balances = project(
        union_by_name([month_spine, deltas]),
        "contract_id",
        "month_no",
        "customer_id",
        "product",
        is_month_end="instalments IS NULL",
        open_instalments=f"sum(instalments) {reverse_window}",
        outstanding=f"CAST(sum(amount) {reverse_window} AS DECIMAL(28, 2))",
        overdue=f"CAST(sum(overdue) {reverse_window} AS DECIMAL(28, 2))",
        earliest_due_on=f"min(due_on) {reverse_window}",
    )
    return balances.filter("is_month_end AND open_instalments > 0")


def history(
    contracts: DataFrame,
    instalments: DataFrame,
    reporting_date: date = REPORTING_DATE,
    partition_multiplier: float = PARTITION_MULTIPLIER,
) -> DataFrame:
    """Build month-end snapshots of each valid loan's balance (including future interest) and days past due.

    Snapshots run from signing for as long as an instalment is open, and later payments never change an
    earlier snapshot. Running sums avoid joining instalments to months. Loans and instalments are
    shuffled once by ``contract_id``, and all later steps reuse that partitioning. For hot keys (loans
    with too many instalments for one task), instalments are first deduplicated across the cluster and
    pre-aggregated by month.
    """
    last_month = _last_full_month(reporting_date)
    signing_month = month_number("signed_on")
    loans = filter_valid_contracts(contracts).filter(
        f"signed_on >= {literal(HISTORY_START)} AND {signing_month} <= {last_month}"
    )
    spans = _build_instalment_spans(instalments, last_month)
    num_partitions = sorting_partitions(instalments, partition_multiplier)

    def repartition_by_loan(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "contract_id")

    is_hot_key = hot_key_condition(instalments, ["contract_id"])
    non_hot_spans = spans.filter(f"NOT {is_hot_key}") if is_hot_key else spans
    balances = _calculate_month_end_balances(
        repartition_by_loan(loans),
        _build_balance_deltas(repartition_by_loan(non_hot_spans)),
        last_month,
    )
    if is_hot_key:
        hot_key_balances = _calculate_month_end_balances(
            loans.filter(is_hot_key),
            _aggregate_deltas_by_month(_build_balance_deltas(spans.filter(is_hot_key))),
            last_month,
        )
        balances = union_by_name([balances, repartition_by_loan(hot_key_balances)])
    month_end = (
        "last_day(make_date(CAST(month_no DIV 12 AS INT), month_no % 12 + 1, 1))"
    )
    snapshots = project(
        balances,
        "contract_id",
        f"{month_label('month_no')} AS month",
        "customer_id",
        "product",
        "open_instalments",
        "outstanding",
        "overdue",
        days_past_due=f"greatest(datediff({month_end}, earliest_due_on), 0)",
    )
    return with_columns(snapshots, dpd_bucket=case_when(DPD_BUCKETS, NPL_BUCKET))


def calculate_monthly_kpis(loan_book: DataFrame) -> DataFrame:
    """Aggregate loan counts and outstanding and overdue amounts by month, product and DPD bucket."""
    amount_totals = {column: total(column) for column in ("outstanding", "overdue")}
    return aggregate_by(
        loan_book,
        ["month", "product", "dpd_bucket"],
        contracts="count(*)",
        **amount_totals,
    )


def calculate_npl_history(loan_book: DataFrame) -> DataFrame:
    """Calculate month-end loan book totals and the non-performing loan (NPL) ratio by product."""
    npl_outstanding = total("outstanding", where=IN_NPL_BUCKET)
    return aggregate_by(
        loan_book,
        ["month", "product"],
        contracts="count(*)",
        outstanding=total("outstanding"),
        overdue=total("overdue"),
        npl_outstanding=npl_outstanding,
        npl_share=ratio(npl_outstanding, "sum(outstanding)"),
    )


def _with_month_numbers(loan_book: DataFrame) -> DataFrame:
    return with_columns(loan_book, month_no=month_number("CAST(month AS DATE)"))


def calculate_roll_rates(
    loan_book: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Calculate balance-weighted monthly transition rates between DPD buckets, or to repaid, by product."""
    next_bucket = f"lead(dpd_bucket, 1, {literal(REPAID)}) OVER (PARTITION BY contract_id ORDER BY month_no)"
    transitions = aggregate_by(
        with_columns(_with_month_numbers(loan_book), to_bucket=next_bucket).filter(
            f"month_no < {_last_full_month(reporting_date)}"
        ),
        ["product", "dpd_bucket", "to_bucket"],
        loan_months="count(*)",
        outstanding=total("outstanding"),
    )
    return with_columns(
        transitions,
        roll_rate=ratio(
            "outstanding", "sum(outstanding) OVER (PARTITION BY product, dpd_bucket)"
        ),
    )


def _with_default_outcomes(loan_book: DataFrame) -> DataFrame:
    """Flag snapshots followed by a default within the horizon, and add the end-of-horizon balance to first defaults.

    The windows are unordered, so input already partitioned and sorted by loan needs no further shuffle
    or sort. Window size is bounded by the number of months in the history.
    """
    loan_window = "OVER (PARTITION BY contract_id)"
    default_month = when_or_null(IN_NPL_BUCKET, "month_no")
    with_default_months = with_columns(
        loan_book,
        default_months=f"collect_set({default_month}) {loan_window}",
        first_default=f"min({default_month}) {loan_window}",
    )
    balance_at_horizon = when_or_null(
        f"month_no = first_default + {HORIZON_MONTHS}", "outstanding"
    )
    return project(
        with_default_months,
        "contract_id",
        "month_no",
        "product",
        "dpd_bucket",
        "outstanding",
        defaults=holds(
            f"exists(default_months, other -> other - month_no BETWEEN 1 AND {HORIZON_MONTHS})"
        ),
        is_first_default=holds(f"{IN_NPL_BUCKET} AND month_no = first_default"),
        still_owed=when_or_null(
            "month_no = first_default", f"sum({balance_at_horizon}) {loan_window}"
        ),
    )


def _estimate_loss_rates(default_outcomes: DataFrame, last_month: str) -> DataFrame:
    """Estimate probability of default and loss given default for each product and DPD bucket in the loan book."""
    is_observed_first_default = "is_observed AND is_first_default"
    segment_totals = aggregate_by(
        with_columns(
            default_outcomes, is_observed=f"month_no <= {last_month} - {HORIZON_MONTHS}"
        ),
        ["product", "dpd_bucket"],
        observed="count_if(is_observed)",
        defaulted="count_if(is_observed AND defaults)",
        at_default=total("outstanding", where=is_observed_first_default),
        unrecovered=total("still_owed", where=is_observed_first_default),
    )

    def ratio_with_fallback(
        numerator_col: str, denominator_col: str, *window_specs: str
    ) -> str:
        """Build a ratio expression that uses the first window with a non-zero denominator."""
        window_sums = (
            [
                f"CAST(sum({column}) OVER ({window_spec}) AS DOUBLE)"
                for column in (numerator_col, denominator_col)
            ]
            for window_spec in window_specs
        )
        return f"coalesce({', '.join(f'try_divide({numerator}, {denominator})' for numerator, denominator in window_sums)})"

    default_rate = ratio_with_fallback(
        "defaulted",
        "observed",
        "PARTITION BY product, dpd_bucket",
        "PARTITION BY dpd_bucket",
    )
    return project(
        segment_totals,
        cell="struct(product, dpd_bucket)",
        default_probability=f"IF({IN_NPL_BUCKET}, 1D, {default_rate})",
        loss_given_default=ratio_with_fallback(
            "unrecovered", "at_default", "PARTITION BY product", ""
        ),
    )


def calculate_expected_losses(
    loan_book: DataFrame, reporting_date: date = REPORTING_DATE
) -> DataFrame:
    """Calculate each open loan's 12-month expected loss from the output of ``history``, which is evaluated once.

    Probability of default is the share of historical snapshots with the same product and DPD bucket
    that were followed by a default within 12 months. Loss given default is the share of the product's
    balance at first default that was still outstanding 12 months later. Products without observations
    fall back to rates pooled across all products.
    """
    last_month = _last_full_month(reporting_date)
    default_outcomes = materialize(
        _with_default_outcomes(_with_month_numbers(loan_book)), "loan_book"
    )
    open_loans = project(
        default_outcomes.filter(f"month_no = {last_month}"),
        "contract_id",
        "product",
        "dpd_bucket",
        exposure="outstanding",
        cell="struct(product, dpd_bucket)",
    )
    loss_rates = materialize(
        _estimate_loss_rates(default_outcomes, last_month), "loss_rates"
    )
    loans_with_rates = lookup_join(
        open_loans, loss_rates, ["cell"], spread_by="contract_id"
    ).drop("cell")
    return with_columns(
        loans_with_rates,
        expected_loss="exposure * default_probability * loss_given_default",
    )
