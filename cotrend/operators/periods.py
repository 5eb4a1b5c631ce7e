"""Compute per-period correlations from the cumulative moments at the end of each period.

``boundaries`` are the dates on which a new period begins, so n boundaries split the history into n + 1
periods, numbered from 0. A week belongs to the period that contains its Monday.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrend.functions.moments import (
    correlation_from_moments,
    aggregate_moments,
    subtract_moments,
)
from cotrend.operators.correlation import by_week
from cotrend.operators.reviews import FLAGGED_COUNT_COL, PRODUCT_KEYS
from cotrend.operators.weekly import WEEKLY_CASES_COL


def get_period_end_weeks(boundaries: Sequence[date]) -> list[date]:
    """Return the last Monday before each boundary."""
    return sorted(
        {boundary - timedelta(boundary.weekday() or 7) for boundary in boundaries}
    )


def _period_index(boundaries: Sequence[date]) -> Column:
    return sum(
        (
            (F.col("week") >= boundary).cast("int")
            for boundary in sorted(set(boundaries))
        ),
        F.lit(0),
    ).alias("period")


def get_latest_weeks(weeks: DataFrame) -> DataFrame:
    """Return the full row for each product's latest week."""
    non_key_cols = F.struct(*weeks.drop(*PRODUCT_KEYS).columns)
    return (
        weeks.groupBy(*PRODUCT_KEYS)
        .agg(F.max_by(non_key_cols, "week").alias("last"))
        .select(*PRODUCT_KEYS, "last.*")
    )


def moments_by_difference(
    period_ends: DataFrame, boundaries: Sequence[date]
) -> DataFrame:
    """Compute per-period ``moments`` by differencing each product's cumulative moments at consecutive period ends.

    They are null where the difference is numerically unreliable. ``since`` is a lower bound on the period's weeks.
    """
    with_previous = period_ends.withColumn(
        "previous", F.lag(F.struct("week", "moments")).over(by_week(PRODUCT_KEYS))
    )
    period_moments = subtract_moments(F.col("moments"), F.col("previous.moments"))
    return with_previous.select(
        *PRODUCT_KEYS,
        _period_index(boundaries),
        "week",
        F.when(F.isnull("previous"), F.col("moments"))
        .otherwise(period_moments)
        .alias("moments"),
        F.expr(f"coalesce(date_add(previous.week, 7), DATE '{date.min}') AS since"),
    )


def moments_by_summing(
    weeks: DataFrame, periods: DataFrame, boundaries: Sequence[date]
) -> DataFrame:
    """Aggregate ``weeks`` into the last ``week`` and the ``moments`` of each product and period in ``periods``."""
    keys = [*PRODUCT_KEYS, "period"]
    matched = weeks.select("*", _period_index(boundaries)).join(
        periods, keys, "left_semi"
    )
    return matched.groupBy(*keys).agg(
        F.max("week").alias("week"),
        aggregate_moments(FLAGGED_COUNT_COL, WEEKLY_CASES_COL).alias("moments"),
    )


def compute_period_stats(periods: DataFrame) -> DataFrame:
    """Return each period's week range, means and correlation coefficient (null if either series is constant)."""
    return periods.select(
        *PRODUCT_KEYS,
        "period",
        F.expr("date_sub(week, int(7 * (moments.pairs - 1))) AS first_week"),
        F.col("week").alias("last_week"),
        F.col("moments.pairs").alias("weeks"),
        F.col("moments.mean_x").alias("mean_reviews"),
        F.col("moments.mean_y").alias("mean_cases"),
        correlation_from_moments(F.col("moments")).alias("correlation_coeff"),
    )
