"""Correlation measures for pairs of weekly series.

Unless noted otherwise, functions expect one row per series and week with no gaps, as produced by
``operators.weekly``. ``x`` and ``y`` name the two measure columns. All computation is per series, so it
reuses the existing partitioning and group size is bounded by the number of weeks.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cotrend.defaults import START_DATE, UNKNOWN
from cotrend.functions.stats import (
    NEARLY_ONE,
    round_for_ranking,
    pearson,
    pearson_over_window,
    varies,
)
from cotrend.operators.cases import AREA_KEYS
from cotrend.operators.reviews import REVIEW_COUNT_COL, FLAGGED_COUNT_COL, PRODUCT_KEYS
from cotrend.operators.skew import top_n_per_group
from cotrend.operators.weekly import WEEKLY_CASES_COL, case_weeks, build_product_weeks


def by_week(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("week")


def preceding_weeks_window(keys: Sequence[str]) -> WindowSpec:
    return by_week(keys).rowsBetween(Window.unboundedPreceding, -1)


def expanding(
    weekly: DataFrame,
    keys: Sequence[str] = PRODUCT_KEYS,
    x: str = FLAGGED_COUNT_COL,
    y: str = WEEKLY_CASES_COL,
) -> DataFrame:
    """Add ``correlation_coeff``, the Pearson correlation over all strictly earlier weeks, in one pass."""
    return weekly.withColumn(
        "correlation_coeff", pearson_over_window(x, y, preceding_weeks_window(keys))
    )


def weekly_correlation(
    counts: DataFrame,
    cases: DataFrame,
    products: DataFrame | None,
    start: date = START_DATE,
    keys: Sequence[str] = PRODUCT_KEYS,
    area_keys: Sequence[str] = AREA_KEYS,
) -> DataFrame:
    """Build the weekly correlation table from review counts and stored case totals. See ``build_product_weeks``."""
    weekly_cases = case_weeks(cases, start, keys if products is None else area_keys)
    return expanding(
        build_product_weeks(counts, weekly_cases, products, keys, area_keys), keys
    )


def rolling_corr(
    weekly: DataFrame,
    spans: Sequence[int],
    keys: Sequence[str] = PRODUCT_KEYS,
    x: str = FLAGGED_COUNT_COL,
    y: str = WEEKLY_CASES_COL,
) -> DataFrame:
    """For each span, compute ``coeff_<span>w`` over that many preceding weeks. Incomplete windows give null."""
    num_prior_weeks = F.row_number().over(by_week(keys)) - 1
    coefficients = {
        f"coeff_{span}w": F.when(
            num_prior_weeks >= span,
            pearson_over_window(x, y, by_week(keys).rowsBetween(-span, -1)),
        )
        for span in spans
    }
    return weekly.withColumns(coefficients).select(*keys, "week", *coefficients)


def overall_corr(
    weekly: DataFrame,
    keys: Sequence[str] = PRODUCT_KEYS,
    x: str = FLAGGED_COUNT_COL,
    y: str = WEEKLY_CASES_COL,
) -> DataFrame:
    """Compute each series' totals, correlation over all weeks, and least-squares regression of y on x."""
    slope = F.when(varies(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    return weekly.groupBy(*keys).agg(
        F.count("*").cast("int").alias("weeks"),
        F.sum(x).alias("flagged_reviews"),
        F.sum(y).alias("cases"),
        pearson(x, y).alias("correlation_coeff"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
    )


def top_by_category(
    correlations: DataFrame, products: DataFrame, top_n: int = 10, min_flagged: int = 20
) -> DataFrame:
    """Return each category's top products by ``overall_corr`` coefficient, among those with enough flagged reviews."""
    eligible = correlations.filter(
        F.col("correlation_coeff").isNotNull()
        & (F.col("flagged_reviews") >= min_flagged)
    )
    categorized = eligible.join(
        products.select("product_id", "category"), "product_id"
    ).fillna({"category": UNKNOWN})
    top = top_n_per_group(
        categorized,
        ["category"],
        [round_for_ranking("correlation_coeff").desc(), "product_id"],
        top_n,
    )
    return top.select(
        "category", "position", "product_id", "flagged_reviews", "correlation_coeff"
    )


def lagged_corr(
    weekly: DataFrame,
    max_lag: int = 8,
    keys: Sequence[str] = PRODUCT_KEYS,
    x: str = FLAGGED_COUNT_COL,
    y: str = WEEKLY_CASES_COL,
) -> DataFrame:
    """Correlate x with y ``lag_weeks`` later, for every lag from ``-max_lag`` to ``max_lag``.

    ``is_best`` flags each series' highest coefficient; ties go to the lag closest to 0, then to the lower lag.
    """
    shifted = F.array(
        *[F.lead(y, lag).over(by_week(keys)) for lag in range(-max_lag, max_lag + 1)]
    )
    correlations = (
        weekly.select(*keys, x, shifted.alias("shifted"))
        .select(*keys, x, F.posexplode("shifted").alias("place", "later"))
        .groupBy(*keys, (F.col("place") - max_lag).alias("lag_weeks"))
        .agg(
            F.count("later").cast("int").alias("pairs"),
            pearson(x, "later").alias("correlation_coeff"),
        )
    )
    order_by = [
        round_for_ranking("correlation_coeff").desc(),
        F.abs("lag_weeks"),
        "lag_weeks",
    ]
    rank_window = Window.partitionBy(*keys).orderBy(*order_by)
    return correlations.withColumn(
        "is_best",
        F.col("correlation_coeff").isNotNull()
        & (F.row_number().over(rank_window) == 1),
    )


def _kendall_tau(x: np.ndarray, y: np.ndarray) -> float | None:
    """Compute Kendall's tau-b from cumulative counts of y ranks in x order, without enumerating pairs."""
    x_counts = np.unique(x, return_counts=True)[1]
    _, y_ranks, y_counts = np.unique(y, return_inverse=True, return_counts=True)
    untied_x_pairs, untied_y_pairs = (
        (len(x) ** 2 - float(counts @ counts)) / 2 for counts in (x_counts, y_counts)
    )
    if not untied_x_pairs or not untied_y_pairs:
        return None
    seen_counts = np.zeros(len(y_counts), np.int64)
    net_concordant = 0
    for ranks in np.split(y_ranks[np.argsort(x)], np.cumsum(x_counts)[:-1]):
        cumulative_counts = np.cumsum(seen_counts)
        net_concordant += (
            2 * cumulative_counts[ranks] - seen_counts[ranks] - cumulative_counts[-1]
        ).sum()
        seen_counts += np.bincount(ranks, minlength=len(seen_counts))
    return net_concordant / np.sqrt(untied_x_pairs * untied_y_pairs)


def rank_corr(
    weekly: DataFrame,
    keys: Sequence[str] = PRODUCT_KEYS,
    x: str = FLAGGED_COUNT_COL,
    y: str = WEEKLY_CASES_COL,
) -> DataFrame:
    """Compute Spearman's rho and Kendall's tau-b per series. Both are robust to outlier weeks."""

    def average_rank(column: str) -> Column:
        rank_window = Window.partitionBy(*keys).orderBy(column)
        return (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2

    @F.arrow_udf("double")
    def kendall(xs: pa.Array, ys: pa.Array) -> pa.Array:
        return pa.array(
            [
                _kendall_tau(a.values.to_numpy(), b.values.to_numpy())
                for a, b in zip(xs, ys)
            ],
            pa.float64(),
        )

    series = (
        weekly.withColumns({"x_rank": average_rank(x), "y_rank": average_rank(y)})
        .groupBy(*keys)
        .agg(
            pearson("x_rank", "y_rank").alias("spearman"),
            F.collect_list(F.struct(x, y)).alias("points"),
        )
    )
    tau = kendall(f"points.{x}", f"points.{y}")
    return series.select(
        *keys, F.size("points").alias("weeks"), "spearman", tau.alias("kendall")
    )


def adjusted_corr(
    weekly: DataFrame,
    keys: Sequence[str],
    x: str = FLAGGED_COUNT_COL,
    y: str = WEEKLY_CASES_COL,
    z: str = REVIEW_COUNT_COL,
) -> DataFrame:
    """Compute the unadjusted correlation and three variants that control for a shared trend or the volume ``z``.

    The variants use first differences, x as a share of z, and the partial correlation controlling for z.
    """
    x, y, z = F.col(x), F.col(y), F.col(z)
    differenced = weekly.withColumns(
        {"dx": x - F.lag(x).over(by_week(keys)), "dy": y - F.lag(y).over(by_week(keys))}
    )
    correlations = differenced.groupBy(*keys).agg(
        pearson(x, y).alias("plain_coeff"),
        pearson("dx", "dy").alias("change_coeff"),
        pearson(F.try_divide(x, z), y).alias("share_coeff"),
        pearson(x, z).alias("xz"),
        pearson(y, z).alias("yz"),
    )
    x_unexplained = F.expr("1 - xz * xz")
    y_unexplained = F.expr("1 - yz * yz")
    partial = F.try_divide(
        F.expr("plain_coeff - xz * yz"), F.sqrt(x_unexplained * y_unexplained)
    )
    return correlations.withColumn(
        "partial_coeff",
        F.when((x_unexplained >= 1e-9) & (y_unexplained >= 1e-9), partial),
    ).drop("xz", "yz")


def find_strongest_breakpoint(
    weekly: DataFrame,
    min_weeks: int = 10,
    keys: Sequence[str] = PRODUCT_KEYS,
    x: str = FLAGGED_COUNT_COL,
    y: str = WEEKLY_CASES_COL,
) -> DataFrame:
    """Find the week that splits each series into the two segments whose correlations differ most.

    ``score`` is the z-score of the difference of their Fisher transforms; negative means the correlation decreased.
    """
    # An unbounded following frame is recomputed for every row; reverse the sort order to compute it in one pass.
    remaining_weeks_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("week"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    splits = weekly.select(
        *keys,
        F.col("week").alias("break_week"),
        pearson_over_window(x, y, preceding_weeks_window(keys)).alias("coeff_before"),
        pearson_over_window(x, y, remaining_weeks_window).alias("coeff_after"),
        F.count("*").over(preceding_weeks_window(keys)).alias("before"),
        F.count("*").over(remaining_weeks_window).alias("after"),
    )
    has_min_weeks = F.least("before", "after") >= min_weeks
    has_finite_fisher_z = (F.abs("coeff_before") < NEARLY_ONE) & (
        F.abs("coeff_after") < NEARLY_ONE
    )
    score = F.expr(
        "(atanh(coeff_after) - atanh(coeff_before)) / sqrt(1 / (before - 3) + 1 / (after - 3))"
    )
    scored = splits.filter(has_min_weeks & has_finite_fisher_z).withColumn(
        "score", score
    )
    best = top_n_per_group(
        scored, keys, [round_for_ranking(F.abs("score")).desc(), "break_week"], 1
    )
    return best.drop("before", "after", "position")
