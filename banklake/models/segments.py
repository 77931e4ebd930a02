"""Behavioural customer segmentation using k-means on transactions, card spending, debt and digital usage."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array

from banklake.operators.columns import with_columns, project, aggregate_by
from banklake.sources.scratch import materialize

logger = logging.getLogger(__name__)

MEASURES = ("valid_transactions", "transacted", "purchased", "loan_balance", "sessions")
NUM_SEGMENTS = 6

# Retry with a new seed if a cluster is empty or the fraction of unexplained variance exceeds ACCEPTABLE_RESIDUAL.
MAX_FIT_ATTEMPTS = 4
ACCEPTABLE_RESIDUAL = 0.4


@dataclass(frozen=True)
class Segmentation:
    """Each customer's ``segment_no`` and ``distance`` to its centroid, and each segment's size and centroid."""

    members: DataFrame
    segments: list[Row]


def _squared_distance(centre: list[float]) -> str:
    return " + ".join(
        f"pow({measure} - {float(value)!r}D, 2)"
        for measure, value in zip(MEASURES, centre)
    )


def _mean_and_stddev(measure: str) -> str:
    """Build SQL for the mean and standard deviation, which is exactly 0 for a constant despite rounding error."""
    stddev = f"IF(min({measure}) < max({measure}), stddev_pop({measure}), 0)"
    return f"struct(avg({measure}) AS mean, {stddev} AS spread)"


def _standardise_features(view: DataFrame) -> tuple[DataFrame, int]:
    """Return log-transformed features scaled to zero mean and unit variance, and their total sum of squares."""
    features = materialize(
        project(
            view,
            "customer_id",
            **{measure: f"log1p({measure})" for measure in MEASURES},
        ),
        "points",
    )
    moments = {measure: _mean_and_stddev(measure) for measure in MEASURES}
    num_customers, *stats = aggregate_by(
        features, [], customers="count(*)", **moments
    ).first()
    scaled = {
        measure: f"({measure} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for measure, (mean, stddev) in zip(MEASURES, stats)
    }
    return with_columns(features, **scaled), num_customers * sum(
        1 for _, stddev in stats if stddev
    )


def _fit_centroids(
    points: DataFrame, total_sum_squares: int, num_segments: int
) -> list[list[float]]:
    vectors = points.select(array_to_vector(array(*MEASURES)).alias("features"))
    fits = []
    for seed in range(MAX_FIT_ATTEMPTS):
        model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-2).fit(vectors)
        num_non_empty = sum(1 for size in model.summary.clusterSizes if size)
        fits.append((num_segments - num_non_empty, model.summary.trainingCost, model))
        if (
            num_non_empty == num_segments
            and model.summary.trainingCost <= ACCEPTABLE_RESIDUAL * total_sum_squares
        ):
            break
    best_model = min(fits, key=lambda fit: fit[:2])[2]
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def segment_customers(
    view: DataFrame, num_segments: int = NUM_SEGMENTS
) -> Segmentation:
    """Cluster the customers in ``view`` on the five ``MEASURES``; segments are numbered by ascending activity."""
    points, total_sum_squares = _standardise_features(view)
    centres = (
        _fit_centroids(points, total_sum_squares, num_segments)
        if total_sum_squares
        else [[0.0] * len(MEASURES)]
    )
    distances = f"array({', '.join(map(_squared_distance, centres))})"
    assigned = with_columns(
        with_columns(points, distances=distances),
        segment_no="CAST(array_position(distances, array_min(distances)) AS INT)",
    )
    means = {measure: f"avg({measure})" for measure in MEASURES}
    summary = sorted(
        aggregate_by(assigned, ["segment_no"], customers="count(*)", **means).collect()
    )
    for segment in summary:
        logger.info("%s", segment)
    when_clauses = " ".join(
        f"WHEN {segment.segment_no} THEN {_squared_distance([segment[measure] for measure in MEASURES])}"
        for segment in summary
    )
    distance = f"sqrt(CASE segment_no {when_clauses} END)" if summary else "0D"
    return Segmentation(
        project(assigned, "customer_id", "segment_no", distance=distance), summary
    )
