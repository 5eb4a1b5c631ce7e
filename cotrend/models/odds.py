"""Per-category logistic regression of whether a review is flagged on local case incidence."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.defaults import UNKNOWN
from cotrend.functions.dates import week_of
from cotrend.operators.reviews import REVIEW_COUNT_COL, FLAGGED_COUNT_COL, sum_by

BINS_PER_UNIT = 2**14
MAX_ITERATIONS = 200
LOG_INCIDENCE = "log1p(greatest(cases_per_100k, 0))"


def fit_logistic(
    x: np.ndarray, outcome: np.ndarray, weight: np.ndarray
) -> tuple[float, float] | tuple[None, None]:
    """Estimate the maximum-likelihood intercept and slope using Newton's method with step halving.

    Returns ``(None, None)`` if no estimate exists: a class is missing, or the classes are completely
    or quasi-completely separated.
    """
    x_pos, x_neg = x[outcome], x[~outcome]
    if not (
        len(x_pos)
        and len(x_neg)
        and x_pos.min() < x_neg.max()
        and x_neg.min() < x_pos.max()
    ):
        return None, None
    x_mean = np.average(x, weights=weight)
    design = np.stack([np.ones_like(x), x - x_mean])

    def loss(coefficients: np.ndarray) -> float:
        return weight @ np.logaddexp(
            0, np.where(outcome, -1, 1) * (coefficients @ design)
        )

    beta = np.zeros(2)
    for _ in range(MAX_ITERATIONS):
        probability = (1 + np.tanh(beta @ design / 2)) / 2
        hessian = design * (weight * probability * (1 - probability)) @ design.T
        step = np.linalg.solve(hessian, design @ (weight * (outcome - probability)))
        max_loss = loss(beta) * (1 + 1e-12)
        while loss(beta + step) > max_loss:
            step /= 2
        beta += step
        if np.abs(step).max() < 1e-9 * max(1, np.abs(beta).max()):
            return beta[0] - beta[1] * x_mean, beta[1]
    raise ArithmeticError(
        f"The logistic fit has not converged after {MAX_ITERATIONS} steps"
    )


def _fit_category(bins: pa.Table) -> pa.Table:
    """Fit one category using three weighted points per bin: the minimum, the maximum and the mean of the rest."""
    count, low, high, total, outcome = (
        bins[name].to_numpy() for name in ("count", "low", "high", "total", "outcome")
    )
    inner_count = np.maximum(count - 2, 0)
    x = np.concatenate(
        [
            low,
            high,
            np.clip((total - low - high) / np.maximum(inner_count, 1), low, high),
        ]
    )
    intercept, slope = fit_logistic(
        x,
        np.tile(outcome, 3),
        np.concatenate([count > 0, count > 1, inner_count]).astype(float),
    )
    return pa.table(
        {
            "category": bins["category"][:1],
            "observations": [count.sum()],
            "flagged": [count[outcome].sum()],
            "intercept": pa.array([intercept], pa.float64()),
            "slope": pa.array([slope], pa.float64()),
        }
    )


def aggregate_weekly_product_counts(
    counts: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate counts by week for each product in ``products``, adding its area and category."""
    product_dim = products.select(
        "product_id",
        "area_id",
        F.coalesce("category", F.lit(UNKNOWN)).alias("category"),
    )
    return sum_by(counts, ["product_id", week_of("review_date").alias("week")]).join(
        product_dim, "product_id"
    )


def fit_complaint_odds(
    counts: DataFrame, incidence: DataFrame, products: DataFrame
) -> DataFrame:
    """Fit, per category, the log-odds of a flagged review as linear in ``ln(1 + cases_per_100k)`` of its area and week.

    Spark aggregates each category's reviews into narrow bins of the predictor in a single pass. The
    predictor is a logarithm and stays below 56, which bounds the number of bins per task regardless of
    category size. The binning error is on the order of the squared bin width, 4e-9.
    """
    observations = (
        sum_by(
            aggregate_weekly_product_counts(counts, products),
            ["category", "area_id", "week"],
        )
        .join(incidence.filter("cases_per_100k IS NOT NULL"), ["area_id", "week"])
        .selectExpr(
            "category",
            f"{LOG_INCIDENCE} AS x",
            f"stack(2, true, {FLAGGED_COUNT_COL}, false, {REVIEW_COUNT_COL} - {FLAGGED_COUNT_COL}) AS (outcome, count)",
        )
        .filter("count > 0")
    )
    bins = observations.groupBy(
        "category", "outcome", F.floor(F.col("x") * BINS_PER_UNIT).alias("bin")
    ).agg(
        F.sum("count").alias("count"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        F.expr("sum(x * count) AS total"),
    )
    schema = "category string, observations bigint, flagged bigint, intercept double, slope double"
    return bins.groupBy("category").applyInArrow(_fit_category, schema)
