"""K-means clustering of unit curves, initialized on the full dataset with k-means|| (Bahmani et al., 2012).

A few passes sample candidate centres weighted by squared distance from earlier candidates, so rare shapes
are found however many common ones there are. Each curve is then aggregated into the Voronoi cell of its
nearest candidate. A single k-means run often converges to a poor local optimum, so many short trials run
on these few hundred cell means, and the best is refined on all curves. All random choices are
deterministic given the data, so results are reproducible.
"""

import warnings
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.models.curves import matrix_to_arrow, arrow_to_matrix
from cotrend.sources.folders import materialize

SEEDING_PASSES = 4
SAMPLES_PER_PASS = 96
TRIALS = 128
MAX_PASSES = 100

# Curves within this squared distance are considered equal up to rounding error.
SAME_CURVE_TOLERANCE = 1e-14

# Refinement stops once at most this fraction of the curves would be reassigned.
REASSIGNMENT_TOLERANCE = 0.01


def _find_nearest_centres(curves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(np.vecdot(centres, centres) - 2 * curves @ centres.T, axis=1)


def _min_squared_distances(curves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(curves - centres[_find_nearest_centres(curves, centres)]).sum(
        axis=1
    )


def _apply_hartigan_move(
    curves: np.ndarray, weights: np.ndarray, labels: np.ndarray, means: np.ndarray
) -> bool:
    """Reassign the curve whose move reduces the cost most, if there is one (Hartigan's rule).

    The rule accounts for the shift in both means, so it can move a curve that dominates a small cluster's mean.
    """
    sizes = np.bincount(labels, weights)
    indices = np.arange(len(curves))
    sq_distances = (
        np.vecdot(curves, curves)[:, None]
        - 2 * curves @ means.T
        + np.vecdot(means, means)
    )
    remaining = sizes[labels] - weights
    removal_gains = (
        sq_distances[indices, labels]
        * sizes[labels]
        / np.where(remaining > 0.5, remaining, np.inf)
    )
    gains = weights[:, None] * (
        removal_gains[:, None] - sq_distances * sizes / (sizes + weights[:, None])
    )
    gains[indices, labels] = 0
    curve, cluster = np.unravel_index(gains.argmax(), gains.shape)
    if gains[curve, cluster] > 1e-12:
        labels[curve] = cluster
    return gains[curve, cluster] > 1e-12


def _run_kmeans_trial(
    curves: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run one k-means++ trial and return its centres. Each is the nearest centre for at least one curve."""
    centres = curves[[rng.choice(len(curves), p=weights / weights.sum())]]
    while len(centres) < min(n_clusters, len(curves)):
        costs = weights * _min_squared_distances(curves, centres)
        centres = np.vstack(
            [centres, curves[rng.choice(len(curves), p=costs / costs.sum())]]
        )
    labels = _find_nearest_centres(curves, centres)
    for _ in range(MAX_PASSES):
        member_weights = (labels == np.arange(len(centres))[:, None]) * weights
        means = member_weights @ curves / member_weights.sum(axis=1, keepdims=True)
        new_labels = _find_nearest_centres(curves, means)
        if len(np.unique(new_labels)) < len(means):
            break
        centres = means
        if np.array_equal(new_labels, labels) and not _apply_hartigan_move(
            curves, weights, new_labels, means
        ):
            break
        labels = new_labels
    return centres


def _sample_candidate_centres(
    curves: DataFrame, candidates: list[np.ndarray], seed: int, n_samples: int
) -> list[np.ndarray]:
    """Sample curves without replacement, weighted by squared distance to the nearest of ``candidates``."""
    centres = np.array(candidates)

    @F.arrow_udf("double")
    def min_sq_distance(column: pa.Array) -> pa.Array:
        return pa.array(_min_squared_distances(arrow_to_matrix(column), centres))

    weighted = curves.withColumn(
        "gap", min_sq_distance("curve") if candidates else F.lit(1.0)
    )
    uniform = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 12) + 0.5) / 2.0**52
    sampling_key = F.when(
        F.col("gap") > SAME_CURVE_TOLERANCE, -F.log(uniform) / F.col("gap")
    )
    sampled_rows = (
        weighted.orderBy(sampling_key.asc_nulls_last(), "id").limit(n_samples).collect()
    )
    return [
        np.array(row.curve) for row in sampled_rows if row.gap > SAME_CURVE_TOLERANCE
    ]


def _select_initial_centres(
    curves: DataFrame, n_clusters: int, n_samples: int
) -> np.ndarray | None:
    """Run k-means trials on the size-weighted cell means and return the lowest-cost centres."""
    candidates = []
    for iteration in count(1):
        sampled = _sample_candidate_centres(curves, candidates, iteration, n_samples)
        for curve in sampled:
            if (
                not candidates
                or np.square(candidates - curve).sum(axis=1).min()
                > SAME_CURVE_TOLERANCE
            ):
                candidates.append(curve)
        if len(sampled) < n_samples or (
            iteration >= SEEDING_PASSES and len(candidates) >= n_clusters
        ):
            break
    if not candidates:
        return None
    _, _, sizes, _, _, values = map(
        np.array,
        zip(
            *_compute_cluster_stats(curves, np.array(candidates), np.array(candidates))
        ),
    )
    means = values.reshape(-1, len(candidates[0]))
    weights = sizes[:: len(candidates[0])].astype(float)
    rng = np.random.default_rng(0)
    trials = [_run_kmeans_trial(means, weights, n_clusters, rng) for _ in range(TRIALS)]
    return min(
        trials,
        key=lambda centres: round(weights @ _min_squared_distances(means, centres), 9),
    )


def _compute_cluster_stats(
    curves: DataFrame, centres: np.ndarray, previous: np.ndarray
) -> list:
    """Compute each non-empty cluster's size, number of newly assigned members, minimum ID and mean curve."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points = batch["id"].to_numpy(), arrow_to_matrix(batch["curve"])
            labels = _find_nearest_centres(points, centres)
            unique_labels = np.unique(labels)
            member_masks = labels == unique_labels[:, None]
            yield pa.record_batch(
                {
                    "cluster": unique_labels,
                    "size": member_masks.sum(axis=1),
                    "gained": (
                        member_masks
                        & (labels != _find_nearest_centres(points, previous))
                    ).sum(axis=1),
                    "smallest": [ids[mask].min() for mask in member_masks],
                    "total": matrix_to_arrow(member_masks @ points),
                }
            )

    schema = "cluster bigint, size bigint, gained bigint, smallest bigint, total array<double>"
    partial_stats = curves.mapInArrow(aggregate_batches, schema)
    grouped = partial_stats.select(
        "*", F.posexplode("total").alias("week", "value")
    ).groupBy("cluster", "week")
    stats = grouped.agg(
        F.sum("size"),
        F.sum("gained"),
        F.min("smallest"),
        F.sum("value") / F.sum("size"),
    )
    return sorted(stats.collect())


def cluster_curves(
    curves: DataFrame,
    weeks: int | None = None,
    n_clusters: int = 6,
    draws_per_pass: int = SAMPLES_PER_PASS,
) -> DataFrame:
    """Return each unit curve's ``cluster_id`` (the minimum ID in its cluster) and ``distance`` to the cluster mean.

    The distance is squared Euclidean, with curves of length ``weeks`` scaled to standard deviation 1.
    ``weeks`` defaults to the number of coordinates. Warn if the clustering does not converge.
    """
    curves = materialize(curves)
    centres = _select_initial_centres(curves, n_clusters, draws_per_pass)
    if centres is None:
        return curves.selectExpr("id", "id AS cluster_id", "0d AS distance")

    n_dims = centres.shape[1]
    next_centres, converged = centres, False
    for iteration in range(MAX_PASSES):
        _, _, sizes, reassigned, min_ids, values = map(
            np.array, zip(*_compute_cluster_stats(curves, next_centres, centres))
        )
        converged = (
            iteration > 0 and reassigned.sum() <= REASSIGNMENT_TOLERANCE * sizes.sum()
        )
        if converged or (iteration and values.size < centres.size):
            break
        centres, cluster_ids, means = (
            next_centres,
            min_ids[::n_dims],
            values.reshape(centres.shape),
        )
        if converged := np.allclose(means, centres, rtol=0, atol=1e-12):
            break
        next_centres = means
    if not converged:
        warnings.warn(
            f"The clusters have not settled after {iteration + 1} passes",
            RuntimeWarning,
            stacklevel=2,
        )

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = arrow_to_matrix(batch["curve"])
            labels = _find_nearest_centres(points, centres)
            distances = (weeks or n_dims) * np.square(points - means[labels]).sum(
                axis=1
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "cluster_id": cluster_ids[labels],
                    "distance": distances,
                }
            )

    return curves.mapInArrow(
        assign_clusters, "id bigint, cluster_id bigint, distance double"
    )
