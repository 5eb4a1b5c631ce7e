"""Daily time series derived from stored cumulative case totals.

Stored rows are first deduplicated to one per series and day, so every window partition is bounded by
the number of calendar days, regardless of how many rows an area has.
"""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotrend.defaults import START_DATE
from cotrend.functions.dates import strict_date
from cotrend.operators.columns import filter_after_date
from cotrend.operators.marks import filter_by_running_watermark

AREA_KEYS = ("area_id",)


def invalid_total_conditions() -> dict[str, Column]:
    """Return the conditions that make a stored row invalid, keyed by name."""
    return {
        "invalid_date": strict_date(F.col("obs_date")).isNull(),
        "null_total": F.col("number_of_cases").isNull(),
    }


def filter_valid_totals(cases: DataFrame, start: date = START_DATE) -> DataFrame:
    """Keep rows with a non-null total and a strictly parsed date after ``start``."""
    return filter_after_date(
        cases.filter("number_of_cases IS NOT NULL"), "obs_date", start
    )


def deduplicate_daily_totals(
    cases: DataFrame, start: date = START_DATE, keys: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Keep the most recently loaded total per series and day, breaking ties by the largest total."""
    latest = F.max(F.struct("loaded_at", "number_of_cases")).alias("latest")
    return (
        filter_valid_totals(cases, start)
        .groupBy(*keys, "obs_date")
        .agg(latest)
        .select(*keys, "obs_date", "latest.*")
    )


def new_cases(totals: DataFrame, keys: Sequence[str] = AREA_KEYS) -> DataFrame:
    """Compute the change in each daily total since the previous reported day, or 0 on a series' first day."""
    date_window = Window.partitionBy(*keys).orderBy("obs_date")
    total = F.col("number_of_cases")
    return totals.select(
        *keys,
        "obs_date",
        total,
        F.coalesce(total - F.lag(total).over(date_window), F.lit(0)).alias("new_cases"),
        F.datediff("obs_date", F.lag("obs_date").over(date_window)).alias(
            "days_since_previous"
        ),
    )


def compute_incremental_new_cases(
    cases: DataFrame, watermarks: DataFrame, start: date = START_DATE
) -> DataFrame:
    """Compute the ``new_cases`` rows that incremental loads add for each area, ignoring late and revised days.

    ``watermarks`` holds each area's last accepted day as ``mark``, and that day's ``last_total``.
    """
    loads = filter_valid_totals(cases, start).groupBy(
        *AREA_KEYS, "obs_date", "loaded_at"
    )
    daily_totals = filter_by_running_watermark(
        loads.agg(F.max("number_of_cases").alias("number_of_cases")),
        AREA_KEYS,
        "obs_date",
        ["loaded_at"],
    )
    accepted = daily_totals.join(watermarks, list(AREA_KEYS), "left").filter(
        "mark IS NULL OR obs_date > mark"
    )
    total = F.col("number_of_cases")
    prev_total = F.coalesce(
        F.lag(total).over(Window.partitionBy(*AREA_KEYS).orderBy("obs_date")),
        "last_total",
        total,
    )
    return accepted.select(
        *AREA_KEYS,
        "obs_date",
        total,
        (total - prev_total).alias("new_cases"),
        "loaded_at",
    )


def interpolate_gaps(totals: DataFrame, keys: Sequence[str] = AREA_KEYS) -> DataFrame:
    """Fill in the missing days of each series by linearly interpolating between reported totals.

    ``mean_7d`` is the trailing 7-day average of new cases, which removes day-of-week reporting effects.
    """
    reported = new_cases(totals, keys).withColumn(
        "span", F.coalesce("days_since_previous", F.lit(1))
    )
    interpolated = reported.withColumn(
        "back", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).selectExpr(
        *keys,
        "date_sub(obs_date, back) AS obs_date",
        "back = 0 AS reported",
        "number_of_cases - new_cases / span * back AS total_cases",
        "new_cases / span AS new_cases",
    )
    date_window = Window.partitionBy(*keys).orderBy("obs_date")
    rolling_mean = F.avg("new_cases").over(date_window.rowsBetween(-6, 0))
    return interpolated.withColumn(
        "mean_7d", F.when(F.row_number().over(date_window) > 7, rolling_mean)
    )


def _fit_isotonic(totals: list[int]) -> list[float]:
    """Fit an isotonic regression with the pool adjacent violators algorithm, using exact integer comparisons."""
    pools = []
    for total in totals:
        size = 1
        while pools and pools[-1][0] * size > total * pools[-1][1]:
            pooled_total, pooled_size = pools.pop()
            total, size = total + pooled_total, size + pooled_size
        pools.append((total, size))
    return [total / size for total, size in pools for _ in range(size)]


def repair_falling_totals(
    totals: DataFrame, keys: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Add non-decreasing totals fitted by least-squares isotonic regression, and their daily increases."""

    @F.arrow_udf("array<double>")
    def fit(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_fit_isotonic(series.values.to_numpy().tolist()) for series in batch],
            pa.list_(pa.float64()),
        )

    sorted_days = F.sort_array(
        F.collect_list(F.struct("obs_date", "number_of_cases"))
    ).alias("days")
    fitted = (
        totals.groupBy(*keys)
        .agg(sorted_days)
        .withColumn("fitted", fit("days.number_of_cases"))
    )
    return fitted.select(
        *keys, "fitted", F.posexplode("days").alias("place", "day")
    ).selectExpr(
        *keys,
        "day.*",
        "fitted[place] AS repaired_total",
        "fitted[place] - fitted[greatest(place - 1, 0)] AS repaired_new_cases",
    )


def build_repaired_cases(cases: DataFrame, start: date = START_DATE) -> DataFrame:
    """Return repaired totals rounded to integers, with the case table's columns and one row per area and day."""
    return repair_falling_totals(deduplicate_daily_totals(cases, start)).selectExpr(
        *AREA_KEYS,
        "obs_date",
        "floor(repaired_total + 0.5) AS number_of_cases",
        "CAST(NULL AS timestamp_ntz) AS loaded_at",
    )
