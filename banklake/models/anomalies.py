"""Anomaly scoring of settled transactions and card purchases, to generate leads for fraud review.

Each movement is compared with a leave-one-out baseline of the customer's movements of the same kind, so
a single large payment cannot mask itself by inflating its own baseline. Implausibly large amounts are
scored on their raw value but excluded from all baselines. Baselines of customers with little history are
smoothed towards the bank-wide baseline. The score is the sum of four signals, each a surprisal in nats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from banklake.domains.movements import PURCHASE, TRANSACTION, MovementConfig
from banklake.functions.dates import day_of
from banklake.functions.money import round_to_cents
from banklake.functions.rules import case_when, literal
from banklake.operators.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from banklake.operators.skew import broadcast_if_small, lookup_join
from banklake.sources.scratch import materialize

# Weight of the bank-wide prior, as a pseudo-count of customer movements.
PRIOR_MOVEMENTS = 5
NIGHT_ENDS_AT_HOUR = 6
# Lookback window for the daily count baseline. Only the customer's active days are included.
TRAILING_DAYS = 28
# Negative binomial shape parameter: typical daily counts vary by about a third beyond Poisson noise.
DAILY_COUNT_DISPERSION = 10
# A score of 12 corresponds to a probability of about 1 in 160,000.
REVIEW_SCORE_THRESHOLD = 12

OWNER_KEYS = ["source", "customer_id"]
ANOMALY_SIGNALS = ("amount", "channel", "night", "burst")


def _smoothed_mean(customer_sum: str, bank_mean: str) -> str:
    """Build SQL for the mean of the customer's other movements, given their sum, smoothed towards the bank mean."""
    return f"(({customer_sum}) + {PRIOR_MOVEMENTS} * ({bank_mean})) / (others + {PRIOR_MOVEMENTS})"


def _round_double(value: str, scale: int) -> str:
    """Build SQL that rounds a double in floating point; Spark's ``round`` creates a BigDecimal for every value."""
    return f"rint(({value}) * {10**scale}) / {10**scale}"


def _select_settled_movements(
    movements: DataFrame, source: str, config: MovementConfig
) -> DataFrame:
    """Select the movements to score; ``weight`` is 1 for those included in the baselines and 0 otherwise."""
    is_outlier = f"amount_defect = 'OUTLIER' AND raw_amount < double('inf') AND status = {literal(config.settled_status)}"
    eligible = movements.filter(
        "customer_id IS NOT NULL AND occurred_at IS NOT NULL AND NOT is_future"
    )
    return project(
        eligible.filter(f"is_valid OR {is_outlier}"),
        f"{literal(source)} AS source",
        f"{config.key} AS movement_id",
        "customer_id",
        "occurred_at",
        amount=round_to_cents("raw_amount"),
        channel="coalesce(channel, '')",
        size="log1p(raw_amount)",
        at_night=f"CAST(hour(occurred_at) < {NIGHT_ENDS_AT_HOUR} AS INT)",
        weight="CAST(is_valid AS INT)",
    )


def _score_bursts(movements: DataFrame) -> DataFrame:
    """Score each day whose movement count exceeds the customer's average over recent active days.

    The score is a negative binomial deviance, which for a high-volume customer depends on the ratio to
    the expected count and not on the volume. It is assigned to the day's largest movement, so a burst
    produces a single lead. Aggregating to one row per day bounds the window partition size.
    """
    daily_counts = aggregate_by(
        with_columns(movements, day=f"unix_date({day_of('occurred_at')})"),
        [*OWNER_KEYS, "day"],
        same_day="count(*)",
        movement_id="max(struct(size, movement_id)).movement_id",
    )
    frame = f"RANGE BETWEEN {TRAILING_DAYS} PRECEDING AND 1 PRECEDING"
    window = f"OVER (PARTITION BY {', '.join(OWNER_KEYS)} ORDER BY day {frame})"
    with_baseline = with_columns(
        daily_counts,
        usual=f"(coalesce(sum(same_day) {window}, 0) + 1) / (count(*) {window} + 1)",
    )
    observed = f"(same_day + {DAILY_COUNT_DISPERSION})"
    expected = f"(usual + {DAILY_COUNT_DISPERSION})"
    deviance = (
        f"same_day * ln(same_day / usual) - {observed} * ln({observed} / {expected})"
    )
    return project(
        with_baseline.filter("same_day > usual"),
        "source",
        "movement_id",
        burst_surprise=deviance,
    )


def _join_baselines(movements: DataFrame) -> DataFrame:
    """Join each movement to its burst score and to the channel, customer and bank-wide aggregates.

    The finest-grained aggregates are joined first and the bank-wide ones last, to reduce shuffle size.
    """
    terms = {
        "movements": "1",
        "sizes": "size",
        "squares": "size * size",
        "nights": "at_night",
    }
    sums = {name: f"sum(weight * {term})" for name, term in terms.items()}
    per_channel = materialize(
        aggregate_by(movements, [*OWNER_KEYS, "channel"], **sums), "habits"
    )
    per_customer = aggregate_by(
        per_channel, OWNER_KEYS, **{name: f"sum({name})" for name in sums}
    )
    baselines = project(
        per_channel, *OWNER_KEYS, "channel", same_channel="movements"
    ).join(per_customer, OWNER_KEYS)
    count_expr = "greatest(sum(movements), 1)"
    bank_stats = aggregate_by(
        per_channel,
        ["source"],
        bank_movements=count_expr,
        bank_size=f"sum(sizes) / {count_expr}",
        bank_variance=f"greatest(sum(squares) / {count_expr} - pow(sum(sizes) / {count_expr}, 2), 0)",
        bank_nights="(sum(nights) + 1) / (sum(movements) + 2)",
    )
    bank_channels = aggregate_by(
        per_channel, ["source", "channel"], bank_channel=count_expr
    ).join(bank_stats, "source")

    bursts = broadcast_if_small(materialize(_score_bursts(movements), "bursts"))
    enriched = movements.join(bursts, ["source", "movement_id"], "left")
    for keys, lookup in (
        ([*OWNER_KEYS, "channel"], baselines),
        (["source", "channel"], materialize(bank_channels, "habits")),
    ):
        enriched = lookup_join(
            enriched, lookup, keys, spread_by="movement_id", sample_from=movements
        )
    return with_columns(
        enriched, others="movements - weight", other_sizes="sizes - weight * size"
    )


def anomaly_scores(transactions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each settled customer movement with its anomaly score, strongest signal and review flag."""
    movements = union_by_name(
        [
            _select_settled_movements(transactions, "TRANSACTION", TRANSACTION),
            _select_settled_movements(purchases, "PURCHASE", PURCHASE),
        ]
    )
    sum_squared_deviations = "greatest(squares - weight * size * size - try_divide(pow(other_sizes, 2), others), 0)"
    with_baselines = with_columns(
        _join_baselines(materialize(movements, "movements")),
        usual_size=_smoothed_mean("other_sizes", "bank_size"),
        variance=f"{_smoothed_mean(sum_squared_deviations, 'bank_variance')} + 0.01",
        channel_chance=_smoothed_mean(
            "same_channel - weight", "bank_channel / bank_movements"
        ),
        night_chance=_smoothed_mean("nights - weight * at_night", "bank_nights"),
    )
    signals = with_columns(
        with_baselines,
        amount_surprise="pow(greatest(size - usual_size, 0), 2) / (2 * variance)",
        channel_surprise="ln(1 / channel_chance)",
        night_surprise="at_night * ln(1 / night_chance)",
        burst_surprise="coalesce(burst_surprise, 0)",
    )
    signal_columns = [f"{signal}_surprise" for signal in ANOMALY_SIGNALS]
    score = " + ".join(signal_columns)
    max_signal = f"greatest({', '.join(signal_columns)})"
    return project(
        signals,
        "source",
        "movement_id",
        "customer_id",
        "occurred_at",
        "amount",
        usual_amount=round_to_cents(_round_double("expm1(usual_size)", 2)),
        **{column: _round_double(column, 4) for column in signal_columns},
        anomaly_score=_round_double(score, 4),
        main_reason=case_when(
            {
                f"{signal}_surprise = {max_signal}": signal.upper()
                for signal in ANOMALY_SIGNALS
            }
        ),
        is_lead=f"{score} >= {REVIEW_SCORE_THRESHOLD}",
    )
