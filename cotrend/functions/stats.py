"""Statistical functions that return null, never NaN or an error, when undefined."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Beyond this threshold, a correlation is treated as perfect and its Fisher transform as infinite.
NEARLY_ONE = 0.999999


def varies(value: Column | str) -> Column:
    """Aggregate function: return true if the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def pearson_from_covariance(
    covariance: Column, variance_x: Column, variance_y: Column
) -> Column:
    """Compute the Pearson correlation from a covariance and two variances, which may share a scale factor."""
    scale = F.sqrt(variance_x * variance_y)
    return F.when(
        scale > 0,
        F.greatest(F.least(F.try_divide(covariance, scale), F.lit(1.0)), F.lit(-1.0)),
    )


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: compute the Pearson correlation over rows where both values are non-null.

    Spark's ``corr`` fails on a constant column in ANSI mode. Merging partial variances can also
    give such a column a tiny positive variance, so constant columns are detected by comparing min and max.
    """
    x, y = F.nvl2(y, x, F.lit(None)), F.nvl2(x, y, F.lit(None))
    return F.when(
        varies(x) & varies(y),
        pearson_from_covariance(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y)),
    )


def pearson_over_window(x: Column | str, y: Column | str, window: WindowSpec) -> Column:
    """Compute the Pearson correlation over a window frame, where a constant column's variance is exactly 0."""
    return pearson_from_covariance(
        F.regr_sxy(y, x).over(window),
        F.regr_sxx(y, x).over(window),
        F.regr_syy(y, x).over(window),
    )


def round_for_ranking(value: Column | str) -> Column:
    """Round ``value`` to nine decimal places so that floating-point noise cannot break a tie."""
    return F.round(value, 9)


def for_display(coefficient: Column | str) -> Column:
    """Round a coefficient to three decimal places using half-even rounding."""
    return F.bround(coefficient, 3)


def two_sided_p_value(z_score: Column) -> Column:
    """Compute the two-sided standard normal p-value for ``z_score``, which must not be null."""
    erfc = F.java_method(
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        F.abs(z_score) / math.sqrt(2),
    )
    return erfc.cast("double")
