"""Confidence intervals, significance tests and sensitivity analysis for correlation coefficients."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotrend.functions.stats import (
    NEARLY_ONE,
    round_for_ranking,
    pearson,
    two_sided_p_value,
)
from cotrend.operators.reviews import FLAGGED_COUNT_COL, PRODUCT_KEYS
from cotrend.operators.skew import (
    with_global_running_aggregate,
    salted_join,
    top_n_per_group,
)
from cotrend.operators.weekly import WEEKLY_CASES_COL
from cotrend.sources.folders import materialize

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96


def with_q_values(tests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjustment of ``p_value`` over all rows.

    This requires a global rank and running minimum. Equal p-values are grouped first, and the
    distinct values are processed in narrow log-scale buckets to avoid a single-partition sort.
    """
    tests = materialize(tests)
    bucket = F.floor(F.log(F.greatest("p_value", F.lit(1e-320))) * 1024)
    p_value_counts = tests.groupBy("p_value").count()
    ranked = with_global_running_aggregate(
        p_value_counts, "rank", F.sum, F.col("count"), "p_value", bucket
    )
    ranked = ranked.select(
        "p_value",
        (-F.col("p_value")).alias("reversed"),
        F.expr("p_value / rank AS bound"),
    )
    running_min = with_global_running_aggregate(
        materialize(ranked), "lowest", F.min, F.col("bound"), "reversed", -bucket
    )
    q_values = running_min.select(
        "p_value",
        (F.col("lowest") * tests.select(F.count("*")).scalar()).alias("q_value"),
    )
    return salted_join(tests, q_values, ["p_value"], keys).select(
        *tests.columns, "q_value"
    )


def compute_significance(
    correlations: DataFrame, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Compute a 95% confidence interval, p-value and q-value for each row of ``correlation.overall_corr``.

    Uses the Fisher z-transform, which assumes independent weeks; ``compute_bootstrap_interval`` does not.
    """
    z = F.atanh("correlation_coeff")
    std_error = 1 / F.sqrt(F.col("weeks") - 3)
    tests = correlations.filter(
        (F.col("weeks") >= 4) & (F.abs("correlation_coeff") < NEARLY_ONE)
    ).select(
        *keys,
        "correlation_coeff",
        F.tanh(z - Z_95 * std_error).alias("ci_low"),
        F.tanh(z + Z_95 * std_error).alias("ci_high"),
        two_sided_p_value(z / std_error).alias("p_value"),
    )
    return with_q_values(tests, keys)


def _block_bootstrap_series(
    x: np.ndarray, y: np.ndarray, seed: int, block_size: int, num_resamples: int
) -> list[float] | None:
    """Return the 95% percentile interval of one series' correlation from a circular block bootstrap."""
    num_weeks = len(x)
    block_starts = np.random.default_rng(seed % 2**64).integers(
        num_weeks, size=(num_resamples, -(-num_weeks // block_size), 1)
    )
    sample_indices = (block_starts + np.arange(block_size)).reshape(num_resamples, -1)[
        :, :num_weeks
    ]
    xs, ys = (
        np.resize(values.astype(float), num_weeks + block_size)[sample_indices]
        for values in (x, y)
    )
    xs -= xs.mean(axis=1, keepdims=True)
    ys -= ys.mean(axis=1, keepdims=True)
    scale = np.sqrt(np.vecdot(xs, xs) * np.vecdot(ys, ys))
    coefficients = (np.vecdot(xs, ys)[scale > 0] / scale[scale > 0]).clip(-1, 1)
    return (
        np.quantile(coefficients, [0.025, 0.975], method="inverted_cdf").tolist()
        if len(coefficients)
        else None
    )


def compute_bootstrap_interval(
    weekly: DataFrame,
    keys: Sequence[str],
    block_size: int = 8,
    num_resamples: int = 1_000,
    min_weeks: int = 26,
    x: str = FLAGGED_COUNT_COL,
    y: str = WEEKLY_CASES_COL,
) -> DataFrame:
    """Compute each series' correlation with a 95% block bootstrap confidence interval.

    Resampling in blocks preserves autocorrelation between neighbouring weeks. Sampling is seeded by the
    series key, so the interval is deterministic across reruns and task retries.
    """

    @F.arrow_udf("array<double>")
    def compute_bounds(xs: pa.Array, ys: pa.Array, seeds: pa.Array) -> pa.Array:
        bounds = [
            _block_bootstrap_series(
                x_series.values.to_numpy(),
                y_series.values.to_numpy(),
                seed.as_py(),
                block_size,
                num_resamples,
            )
            for x_series, y_series, seed in zip(xs, ys, seeds)
        ]
        return pa.array(bounds, pa.list_(pa.float64()))

    series = weekly.groupBy(*keys).agg(
        pearson(x, y).alias("correlation_coeff"),
        F.sort_array(F.collect_list(F.struct("week", x, y))).alias("points"),
    )
    return (
        series.filter(
            F.col("correlation_coeff").isNotNull() & (F.size("points") >= min_weeks)
        )
        .withColumn(
            "bounds",
            compute_bounds(
                f"points.{x}", f"points.{y}", F.xxhash64(*keys, F.lit(block_size))
            ),
        )
        .selectExpr(
            *keys, "correlation_coeff", "bounds[0] AS ci_low", "bounds[1] AS ci_high"
        )
    )


def find_most_influential_week(
    weekly: DataFrame,
    keys: Sequence[str] = PRODUCT_KEYS,
    x: str = FLAGGED_COUNT_COL,
    y: str = WEEKLY_CASES_COL,
) -> DataFrame:
    """Find the week in each series whose removal changes the correlation most.

    ``coeff_without`` is the leave-one-out coefficient; a week for which it is undefined (null) ranks first.
    It is computed by subtracting each week's terms from the series' sums. These are exact integers, since
    subtracting a large outlier from a floating-point sum would cause catastrophic cancellation.
    """
    a, b = (F.col(name).cast("decimal(19, 0)") for name in (x, y))
    terms = {"n": F.lit(1), "a": a, "b": b, "aa": a * a, "ab": a * b, "bb": b * b}
    sums = {
        name: F.sum(term).over(Window.partitionBy(*keys))
        for name, term in terms.items()
    }
    coefficient = F.expr(
        "try_divide(double(n * ab - a * b), sqrt(double(n * aa - a * a) * double(n * bb - b * b)))"
    )
    leave_one_out = (
        weekly.withColumns(sums)
        .withColumn("correlation_coeff", coefficient)
        .withColumns({name: F.col(name) - term for name, term in terms.items()})
        .select(*keys, "week", "correlation_coeff", coefficient.alias("coeff_without"))
        .filter("correlation_coeff IS NOT NULL")
    )
    abs_change = round_for_ranking(F.expr("abs(coeff_without - correlation_coeff)"))
    return top_n_per_group(
        leave_one_out, keys, [abs_change.desc_nulls_first(), "week"], 1
    ).drop("position")
