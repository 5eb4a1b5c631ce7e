"""Bivariate moments: a fixed-size, mergeable summary for computing the correlation of two series.

The moments are the pair count, both means, and the centered sums of squares and cross products.
Unlike raw sums, they lose no precision on large values, and a constant series has a sum of squares of exactly 0.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from cotrend.functions.stats import pearson_from_covariance

MOMENTS_SCHEMA = "struct<pairs: bigint, mean_x: double, mean_y: double, sxx: double, syy: double, sxy: double>"

# As fractions of a series' raw sum of squares: a conservative bound on the rounding error of its centered sum,
# and the minimum centered sum that must remain after subtraction for a coefficient accurate to nine decimal places.
ROUNDING, LEAST_REMAINDER = 1e-12, 1e-5


def aggregate_moments(x: str, y: str) -> Column:
    """Aggregate the moments of two non-null columns within a group."""
    centered_sums = [regr_fn(y, x) for regr_fn in (F.regr_sxx, F.regr_syy, F.regr_sxy)]
    return F.struct(F.count("*"), F.avg(x), F.avg(y), *centered_sums).cast(
        MOMENTS_SCHEMA
    )


def moments_over_window(x: str, y: str, window: WindowSpec) -> Column:
    """Compute the moments of two non-null columns over a window frame that includes the current row."""
    sxx, syy, sxy = (
        regr_fn(y, x).over(window) for regr_fn in (F.regr_sxx, F.regr_syy, F.regr_sxy)
    )
    # Averaging identical large values can introduce rounding error, giving the merged series a nonzero variance.
    means = [
        F.when(sum_sq == 0, F.col(name)).otherwise(F.avg(name).over(window))
        for name, sum_sq in ((x, sxx), (y, syy))
    ]
    return F.struct(F.count("*").over(window), *means, sxx, syy, sxy).cast(
        MOMENTS_SCHEMA
    )


def merge_moments(earlier: Column, later: Column) -> Column:
    """Merge the moments of two segments (Chan, Golub and LeVeque, 1979). ``earlier`` may be null."""
    count = earlier["pairs"] + later["pairs"]
    weight = later["pairs"] / count
    deltas = {axis: later[f"mean_{axis}"] - earlier[f"mean_{axis}"] for axis in "xy"}
    means = [earlier[f"mean_{axis}"] + deltas[axis] * weight for axis in "xy"]
    centered_sums = [
        earlier[f"s{a}{b}"]
        + later[f"s{a}{b}"]
        + deltas[a] * deltas[b] * earlier["pairs"] * weight
        for a, b in ("xx", "yy", "xy")
    ]
    return F.when(earlier.isNull(), later).otherwise(
        F.struct(count, *means, *centered_sums).cast(MOMENTS_SCHEMA)
    )


def subtract_moments(combined: Column, earlier: Column) -> Column:
    """Subtract ``earlier`` from ``combined``, inverting ``merge_moments`` for integer-valued series.

    Return null if rounding error could make the result unreliable. Non-constant integers have a centered sum
    of squares of at least 0.5, so a constant segment can be detected and its sum of squares set to exactly 0.
    """
    count = combined["pairs"] - earlier["pairs"]
    means, deltas = {}, {}
    for axis in "xy":
        total = (
            combined[f"mean_{axis}"] * combined["pairs"]
            - earlier[f"mean_{axis}"] * earlier["pairs"]
        )
        means[axis] = F.round(total) / count
        deltas[axis] = means[axis] - earlier[f"mean_{axis}"]
    weight = earlier["pairs"] * count / combined["pairs"]
    *sums_of_squares, sxy = (
        combined[f"s{a}{b}"] - earlier[f"s{a}{b}"] - deltas[a] * deltas[b] * weight
        for a, b in ("xx", "yy", "xy")
    )

    def check_precision(axis: str, sum_sq: Column) -> Column:
        raw_sum_sq = (
            combined[f"s{axis}{axis}"]
            + combined["pairs"] * combined[f"mean_{axis}"] ** 2
        )
        is_constant = F.abs(sum_sq) + ROUNDING * raw_sum_sq < 0.5
        return F.when(is_constant, 0.0).when(
            sum_sq >= LEAST_REMAINDER * raw_sum_sq, sum_sq
        )

    sxx, syy = map(check_precision, "xy", sums_of_squares)
    return F.when(
        sxx.isNotNull() & syy.isNotNull(),
        F.struct(count, *means.values(), sxx, syy, sxy).cast(MOMENTS_SCHEMA),
    )


def correlation_from_moments(moments: Column) -> Column:
    """Compute the Pearson correlation, or null if ``moments`` is null or either series is constant."""
    return pearson_from_covariance(moments["sxy"], moments["sxx"], moments["syy"])
