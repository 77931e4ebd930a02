"""Tests for the ML models: label correctness, holdout performance against a baseline, and data leakage."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from banklake.domains.crm import flatten_offers
from banklake.domains.movements import PURCHASE, TRANSACTION, clean_movements
from banklake.jobs.training import train_models
from banklake.models.anomalies import anomaly_scores
from banklake.models.churn import churn_examples
from banklake.models.classifier import train_and_score
from banklake.models.propensity import offer_examples
from banklake.models.segments import MEASURES
from banklake.plans.bank import Bank
from banklake.plans.models import learn_churn, predict_churn
from banklake.plans.tables import (
    CHURN_FORECAST,
    CUSTOMERS,
    DEFAULT_SCORES,
    SEGMENT_PROFILES,
)
from banklake.queries import models
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    make_raw_df,
    get_sql_reference,
)

# Per classifier: the reference query's dependencies, and the query returning labelled examples with a baseline score.
MODEL_TEST_CASES = {
    "churn_model": (
        ["silver_customers", "latest_transactions"],
        """SELECT customer_id, max(occurred_at::DATE) <= DATE '2026-09-02' AS churned,
            customer_id % 5 = 0 AS is_holdout,
            min(DATE '2026-09-02' - occurred_at::DATE) FILTER (occurred_at::DATE <= DATE '2026-09-02') AS rule
        FROM latest_transactions JOIN silver_customers USING (customer_id)
        WHERE is_valid GROUP BY customer_id HAVING rule <= 364""",
    ),
    "default_model": (
        [],
        """SELECT contract_id, (days_past_due BETWEEN 0 AND 90) IS NOT TRUE
                OR contract_id IN (SELECT contract_id FROM loan_instalments WHERE days_past_due > 90) AS defaulted,
            c.customer_id % 5 = 0 AS is_holdout, -coalesce(engine_score, 650) AS rule
        FROM loan_contracts c LEFT JOIN loan_proposals USING (proposal_id) WHERE signed_on <= DATE '2026-06-30'""",
    ),
    "offer_propensity_model": (
        [],
        """SELECT offer_id, conversion IS NOT NULL AS converted, customer_id % 5 = 0 AS is_holdout,
            coalesce(avg(converted::INTEGER) FILTER (NOT is_holdout) OVER (PARTITION BY campaign_code), 0) AS rule
        FROM crm_offers WHERE is_sent""",
    ),
}


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def get_validated_scores(spark, data_dir: str, model_name: str) -> pd.DataFrame:
    """Validate the model's rows and labels against the SQL reference, then return them joined to the baseline score."""
    dependencies, reference_sql = MODEL_TEST_CASES[model_name]
    get_sql_reference(data_dir).prepare(*dependencies)
    expected = get_sql_reference(data_dir).query(reference_sql)
    scores = getattr(models, model_name)(spark, data_dir).toArrow()
    assert_same_rows(scores.drop_columns("probability"), expected.drop_columns("rule"))
    joined = scores.to_pandas().merge(expected.to_pandas())
    assert joined.probability.between(0, 1).all()
    return joined


@pytest.mark.parametrize("name", MODEL_TEST_CASES)
def test_classifier_is_calibrated_and_beats_baseline_on_holdout(
    spark, medium_dir, name
):
    holdout = get_validated_scores(spark, medium_dir, name).query("is_holdout")
    labels = holdout.iloc[:, 1]
    model_auc, baseline_auc = (
        compute_roc_auc(scores, labels)
        for scores in (holdout.probability, holdout.rule)
    )
    assert holdout.probability.mean() == pytest.approx(labels.mean(), abs=0.05)
    assert model_auc >= baseline_auc + 0.01


@pytest.mark.parametrize("tables", ["hostile_dir", "empty_dir"])
@pytest.mark.parametrize("name", MODEL_TEST_CASES)
def test_classifier_scores_all_examples_on_edge_case_and_empty_data(
    spark, request, tables, name
):
    assert get_validated_scores(spark, request.getfixturevalue(tables), name).empty == (
        tables == "empty_dir"
    )


def test_churn_forecast_beats_baseline_in_120_day_backtest(spark, medium_dir):
    bank_at_cutoff = Bank(spark, medium_dir, date(2026, 9, 2))
    forecast = predict_churn(
        bank_at_cutoff, learn_churn(bank_at_cutoff).model
    ).toPandas()
    dependencies, reference_sql = MODEL_TEST_CASES["churn_model"]
    get_sql_reference(medium_dir).prepare(*dependencies)
    outcomes = (
        get_sql_reference(medium_dir)
        .query(reference_sql)
        .to_pandas()
        .merge(forecast, how="outer")
    )
    assert (outcomes.quiet_days == outcomes.rule).all()
    assert compute_roc_auc(outcomes.probability, outcomes.churned) > compute_roc_auc(
        outcomes.rule, outcomes.churned
    )


def test_training_writes_scores_segments_and_evaluation_metrics(
    copied_lake, hostile_dir
):
    metrics = collect_by_key(train_models(copied_lake), "model", "holdout_rows", "auc")
    assert set(metrics) == set(MODEL_TEST_CASES)
    holdout = copied_lake[DEFAULT_SCORES].where("is_holdout").toPandas()
    expected_auc = compute_roc_auc(holdout.probability, holdout.defaulted)
    assert metrics["default_model"] == (len(holdout), pytest.approx(expected_auc))

    segment_sizes = collect_by_key(
        copied_lake[SEGMENT_PROFILES], "segment_no", "customers"
    )
    assert (
        len(segment_sizes) == 6
        and sum(segment_sizes.values()) == copied_lake[CUSTOMERS].count()
    )
    active_customers = (
        get_sql_reference(hostile_dir)["customer_360"]
        .to_pandas()
        .query("days_since_transaction < 365")
    )
    forecast = collect_by_key(copied_lake[CHURN_FORECAST], "customer_id", "probability")
    assert set(forecast) == set(active_customers.customer_id) and all(
        0 <= prob <= 1 for prob in forecast.values()
    )


def test_holdout_rows_do_not_leak_into_training(spark):
    def score_training_rows(holdout_feature: float, holdout_label: bool) -> dict:
        rows = [
            (i, i / 10, i > 50) if i % 5 else (i, holdout_feature, holdout_label)
            for i in range(100)
        ]
        examples_df = make_df(
            spark, "customer_id BIGINT, size DOUBLE, left_us BOOLEAN", rows
        )
        result = train_and_score(
            examples_df, "customer_id", "left_us", {"size": "size"}
        )
        return collect_by_key(
            result.rows.where("NOT is_holdout"), "customer_id", "probability"
        )

    assert score_training_rows(1e9, True) == pytest.approx(
        score_training_rows(float("nan"), False)
    )


def test_classifier_handles_high_cardinality_categorical_feature(spark):
    rng = np.random.default_rng(0)
    campaign = rng.integers(200, size=20_000)
    size = rng.normal(size=20_000)
    converted = (
        rng.logistic(size=20_000) < rng.normal(size=200)[campaign] + 0.7 * size - 1.5
    )
    examples = pd.DataFrame(
        {"campaign": campaign.astype(str), "size": size, "converted": converted}
    )
    examples = examples.reset_index(names="customer_id")
    offers_df = spark.createDataFrame(examples)
    result = train_and_score(
        offers_df, "customer_id", "converted", {"size": "size"}, ["campaign"]
    )
    holdout = examples.query("customer_id % 5 == 0")
    training = examples.query("customer_id % 5 > 0")
    baseline_scores = holdout.campaign.map(
        training.groupby("campaign").converted.mean()
    )
    assert (
        result.quality.auc >= compute_roc_auc(baseline_scores, holdout.converted) + 0.01
    )


def test_churn_features_ignore_data_after_cutoff(spark, small_dir):
    bank = Bank(spark, small_dir)
    timestamp_cols = {
        "transactions": "occurred_at",
        "purchases": "occurred_at",
        "sessions": "started_at",
    }
    pre_cutoff_dfs = [
        getattr(bank, table).where(f"{col} < '2026-09-03'")
        for table, col in timestamp_cols.items()
    ]
    full_history_df = churn_examples(
        bank.customers, bank.transactions, bank.purchases, bank.sessions
    )
    assert_same_rows(
        full_history_df.drop("churned"),
        churn_examples(bank.customers, *pre_cutoff_dfs).drop("churned"),
    )


def transactions(spark, rows: list[dict]):
    settled_rows = [
        {"transaction_id": i, "status": "EFETIVADA", "amount": 50.0, **row}
        for i, row in enumerate(rows)
    ]
    return clean_movements(
        make_raw_df(spark, "account_transactions", settled_rows), TRANSACTION
    )


def test_offer_features_use_only_data_before_offer_date(spark):
    offer = {
        "offer_id": 1,
        "customer_id": 1,
        "offered_on": date(2026, 6, 10),
        "is_sent": True,
    }
    credit_scores = [
        {
            "record_id": day,
            "customer_id": 1,
            "feed": "SCORE",
            "as_of": date(2026, 6, day),
            "credit_score": day,
        }
        for day in (1, 9, 10, 11)
    ]
    example = offer_examples(
        flatten_offers(make_raw_df(spark, "crm_offers", [offer])),
        make_df(spark, "customer_id BIGINT, age INT, income INT", []),
        make_raw_df(spark, "customer_feeds", credit_scores),
        transactions(
            spark,
            [
                {"customer_id": 1, "occurred_at": datetime(2026, 6, day)}
                for day in (2, 7, 10, 12)
            ],
        ),
    ).first()
    assert (example.score_then, example.earlier_transactions, example.quiet_days) == (
        9,
        2,
        3,
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "medium_dir", "hostile_dir"])
def test_segments_are_compact_with_correct_centroid_distances(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assignments = (
        models.customer_segmentation(spark, data_dir)
        .toPandas()
        .sort_values("customer_id")
    )
    customer_view = (
        get_sql_reference(data_dir)["customer_360"]
        .to_pandas()
        .sort_values("customer_id")
    )
    assert list(assignments.customer_id) == list(customer_view.customer_id)
    assert set(assignments.segment_no) == {1, 2, 3, 4, 5, 6}

    log_x = np.log1p(customer_view[list(MEASURES)].to_numpy(float))
    points = (log_x - log_x.mean(axis=0)) / log_x.std(axis=0)
    labels = assignments.segment_no.to_numpy() - 1
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        assignments.distance, distances[np.arange(len(points)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.45 * (points**2).sum()


def test_amount_anomaly_is_relative_to_customer_history(spark):
    def make_history(customer_id: int, amount: float) -> list[dict]:
        timestamps = (
            datetime(2026, 1, 1, 14) + timedelta(days=3 * i) for i in range(60)
        )
        base = {"customer_id": customer_id, "channel": "APP"}
        return [
            {**base, "occurred_at": ts, "amount": amount + ts.day} for ts in timestamps
        ]

    # Synthetic fraud: a large payment at night through a channel that the customer never uses.
    fraud = {
        "customer_id": 1,
        "occurred_at": datetime(2026, 8, 1, 3),
        "amount": 9000.0,
        "channel": "SITE",
    }
    rows = [
        fraud,
        *make_history(1, 40),
        *make_history(2, 9000),
        {"customer_id": 3, "occurred_at": datetime(2026, 8, 1, 12)},
    ]
    empty_purchases_df = clean_movements(
        make_raw_df(spark, "card_purchases", []), PURCHASE
    )
    scores = anomaly_scores(transactions(spark, rows), empty_purchases_df).collect()
    assert len(scores) == len(rows)
    assert [(row.movement_id, row.main_reason) for row in scores if row.is_lead] == [
        (0, "AMOUNT")
    ]


def test_flags_bursts_and_amount_outliers_but_not_gradual_volume_growth(spark):
    def make_day_rows(customer_id: int, day: int, num_rows: int) -> list[dict]:
        noon = datetime(2026, 1, 1, 12) + timedelta(days=day)
        return [
            {"customer_id": customer_id, "occurred_at": noon, "amount": 40.0 + i % 20}
            for i in range(num_rows)
        ]

    # Synthetic anomalies: a payment above the plausibility limit, and a day with twenty transactions instead of one.
    outlier = {
        "customer_id": 2,
        "occurred_at": datetime(2026, 3, 2, 12),
        "amount": 900_000.0,
    }
    growing = [
        row
        for day in range(120)
        for row in make_day_rows(1, day, 1 + day + day % 7 * day // 10)
    ]
    steady = [
        row
        for customer_id in (2, 3)
        for day in range(0, 120, 4)
        for row in make_day_rows(customer_id, day, 1)
    ]
    empty_purchases_df = clean_movements(
        make_raw_df(spark, "card_purchases", []), PURCHASE
    )
    scores_df = anomaly_scores(
        transactions(spark, [outlier, *growing, *steady, *make_day_rows(3, 61, 20)]),
        empty_purchases_df,
    )
    flagged_rows = (
        scores_df.where("is_lead")
        .select("customer_id", "main_reason", "amount")
        .collect()
    )
    assert sorted(flagged_rows) == [(2, "AMOUNT", 900_000), (3, "BURST", 59)]
    assert (
        scores_df.where("customer_id = 2").groupBy().max("usual_amount").first()[0] < 45
    )


def test_most_active_customer_is_not_flagged_disproportionately(spark, medium_dir):
    scores = (
        models.fraud_anomaly_scores(spark, medium_dir)
        .select("customer_id", "amount", "is_lead")
        .toArrow()
    )
    scores = scores.to_pandas()
    is_most_active = scores.customer_id == scores.customer_id.mode()[0]
    assert (
        scores.is_lead[is_most_active].mean()
        <= 2 * scores.is_lead[~is_most_active].mean()
        < 0.01
    )
    assert scores.is_lead[scores.amount > 200_000].mean() == 1


def test_all_settled_movements_get_finite_scores_on_edge_case_data(
    spark, hostile_dir, at_scale
):
    def build_settled_sql(source: str, table: str, key: str, status: str) -> str:
        return f"""SELECT '{source}' AS source, {key} AS movement_id FROM {table} WHERE {key} IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ingested_at DESC, source_file DESC) = 1
                AND upper(trim(status, ' ')) = '{status}' AND amount > 0 AND isfinite(amount)
                AND year(occurred_at) < 2027 AND customer_id IS NOT NULL"""

    transactions_sql = build_settled_sql(
        "TRANSACTION", "account_transactions", "transaction_id", "EFETIVADA"
    )
    purchases_sql = build_settled_sql(
        "PURCHASE", "card_purchases", "purchase_id", "APROVADA"
    )
    expected = get_sql_reference(hostile_dir).query(
        f"{transactions_sql} UNION ALL {purchases_sql}"
    )
    scores = models.fraud_anomaly_scores(spark, hostile_dir).toArrow()
    assert_same_rows(scores.select(["source", "movement_id"]), expected)
    assert np.isfinite(scores["anomaly_score"].to_numpy()).all()
    assert 0 < scores["is_lead"].to_numpy().mean() < 0.05


@pytest.mark.parametrize(
    "query",
    [models.churn_forecast, models.customer_segmentation, models.fraud_anomaly_scores],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
