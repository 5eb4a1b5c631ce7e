"""Complaint trends over time: case waves, spikes, monthly shares, distinct product counts and nowcasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cotrend.defaults import UNKNOWN
from cotrend.functions.dates import week_of
from cotrend.functions.stats import NEARLY_ONE
from cotrend.operators.cases import AREA_KEYS
from cotrend.operators.correlation import by_week, preceding_weeks_window
from cotrend.operators.reviews import (
    REVIEW_COUNT_COL,
    COUNT_COLS,
    FLAGGED_COUNT_COL,
    PRODUCT_KEYS,
    sum_by,
)
from cotrend.operators.weekly import WEEKLY_CASES_COL

# A sketch has 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def detect_case_waves(
    weekly: DataFrame, min_weeks: int = 3, keys: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Find runs of at least ``min_weeks`` consecutive weeks of above-average cases and summarize their complaints.

    ``lift`` is the ratio of flagged reviews per week during the wave to the rate outside all waves.
    """
    series_window = Window.partitionBy(*keys)
    decimal_cases = F.col(WEEKLY_CASES_COL).cast("decimal(20, 0)")
    is_above_mean = decimal_cases * F.count("*").over(series_window) > F.sum(
        decimal_cases
    ).over(series_window)
    # Gaps and islands: consecutive high weeks share the same running count of low weeks.
    run_id = F.when(F.col("high"), F.count_if(~F.col("high")).over(by_week(keys)))
    week_tiebreaker = (-F.unix_date("week")).alias("earliness")
    runs = (
        weekly.withColumn("high", is_above_mean)
        .withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.max(F.struct(WEEKLY_CASES_COL, week_tiebreaker, "week")).alias("peak"),
            F.max(F.struct(FLAGGED_COUNT_COL, week_tiebreaker, "week")).alias(
                "complaint_peak"
            ),
            F.sum(FLAGGED_COUNT_COL).alias("flagged"),
            F.count("*").alias("weeks"),
        )
    )
    is_wave = F.col("run").isNotNull() & (F.col("weeks") >= min_weeks)
    baseline_flagged, baseline_weeks = (
        F.sum(F.when(~is_wave, F.col(name))).over(series_window)
        for name in ("flagged", "weeks")
    )
    return (
        runs.withColumn("calm_rate", F.try_divide(baseline_flagged, baseline_weeks))
        .filter(is_wave)
        .selectExpr(
            *keys,
            "first_week",
            "last_week",
            "peak.week AS peak_week",
            f"peak.{WEEKLY_CASES_COL} AS peak_cases",
            "if(flagged > 0, complaint_peak.week, NULL) AS complaint_peak_week",
            "flagged / weeks AS flagged_per_week",
            "try_divide(flagged / weeks, calm_rate) AS lift",
        )
    )


def detect_spikes(
    counts: DataFrame,
    lookback: int = 8,
    factor: int = 3,
    min_flagged: int = 5,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Find weeks whose flagged review count exceeds ``factor`` times the mean of the previous ``lookback`` weeks."""
    weeks = sum_by(
        counts, [*keys, week_of("review_date").alias("week")], [FLAGGED_COUNT_COL]
    )
    weeks = weeks.withColumn("day_no", F.unix_date("week"))
    week_window = Window.partitionBy(*keys).orderBy("day_no")
    rolling_stats = weeks.withColumns(
        {
            "recent": F.coalesce(
                F.sum(FLAGGED_COUNT_COL).over(
                    week_window.rangeBetween(-7 * lookback, -1)
                ),
                F.lit(0),
            ),
            "age": F.col("day_no") - F.min("day_no").over(week_window),
        }
    )
    flagged_count = F.col(FLAGGED_COUNT_COL)
    exceeds_threshold = (flagged_count >= min_flagged) & (
        flagged_count * lookback > F.col("recent") * factor
    )
    is_spike = (F.col("age") >= 7 * lookback) & exceeds_threshold
    return rolling_stats.filter(is_spike).select(
        *keys, "week", FLAGGED_COUNT_COL, (F.col("recent") / lookback).alias("baseline")
    )


def compute_monthly_shares(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the monthly share of flagged reviews by category, by area and overall in a single pass."""
    monthly_counts = sum_by(
        counts, [*PRODUCT_KEYS, F.trunc("review_date", "month").alias("month")]
    )
    members = {
        "category": F.col("category"),
        "area": F.col("area_id").cast("string"),
        "all": F.lit("all"),
    }
    levels = [
        F.struct(
            F.lit(level).alias("level"),
            F.coalesce(member, F.lit(UNKNOWN)).alias("member"),
        )
        for level, member in members.items()
    ]
    exploded = monthly_counts.join(products, "product_id", "left").select(
        F.inline(F.array(*levels)), "month", F.lit(1).alias("num_products"), *COUNT_COLS
    )
    totals = sum_by(
        exploded, ["level", "member", "month"], ["num_products", *COUNT_COLS]
    )
    return totals.withColumn(
        "flagged_share", F.try_divide(FLAGGED_COUNT_COL, REVIEW_COUNT_COL)
    )


def estimate_distinct_flagged_products(counts: DataFrame) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct counts of products with a flagged review.

    Each task pre-aggregates its rows into one HyperLogLog sketch per week. The unpartitioned window holds
    only the weekly sketches, so its size depends on the number of weeks rather than the data volume.
    """
    sketches = (
        counts.filter(F.col(FLAGGED_COUNT_COL) > 0)
        .groupBy(week_of("review_date").alias("week"))
        .agg(
            F.sum(FLAGGED_COUNT_COL).alias("flagged_reviews"),
            F.hll_sketch_agg("product_id", SKETCH_BITS).alias("sketch"),
        )
    )
    week_window = Window.orderBy(F.unix_date("week"))

    def estimate_distinct(frame: WindowSpec) -> Column:
        merged = F.hll_union_agg("sketch").over(frame)
        # Force a union, because the estimate of an unmerged sketch depends on input order.
        return F.hll_sketch_estimate(F.hll_union(merged, F.col("sketch")))

    return sketches.select(
        "week",
        "flagged_reviews",
        estimate_distinct(week_window.rangeBetween(0, 0)).alias("products_week"),
        estimate_distinct(week_window.rangeBetween(-21, 0)).alias("products_4w"),
        estimate_distinct(week_window).alias("products_to_date"),
    )


def nowcast_backtest(
    weekly: DataFrame, min_examples: int = 20, keys: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Predict each week's cases from the previous week's, with and without the current week's flagged reviews.

    Both least-squares models are trained on earlier weeks only. They are solved from running means and
    covariances, so all weeks of all series are fitted in one pass.
    """
    lagged_cases = F.lag(WEEKLY_CASES_COL).over(by_week(keys))
    examples = weekly.select(
        *keys,
        "week",
        F.col(WEEKLY_CASES_COL).alias("y"),
        lagged_cases.alias("u"),
        F.col(FLAGGED_COUNT_COL).alias("v"),
    )
    training_window = preceding_weeks_window(keys)
    moments = {f"mean_{name}": F.avg(name).over(training_window) for name in "yuv"}
    moments |= {
        pair: F.covar_pop(*pair).over(training_window)
        for pair in ("uu", "uv", "vv", "uy", "vy")
    }
    fitted = examples.filter("u IS NOT NULL").withColumns(
        {**moments, "examples": F.count("*").over(training_window)}
    )
    predictor_terms_sql = "try_divide((uy * vv - vy * uv) * (u - mean_u) + (vy * uu - uy * uv) * (v - mean_v), uu * vv - uv * uv)"
    return fitted.filter(F.col("examples") >= min_examples).selectExpr(
        *keys,
        "week",
        "y AS actual",
        "mean_y + try_divide(uy, uu) * (u - mean_u) AS baseline",
        f"if(try_divide(uv * uv, uu * vv) <= {NEARLY_ONE}, mean_y + {predictor_terms_sql}, NULL) AS nowcast",
    )


def nowcast_errors(backtest: DataFrame, keys: Sequence[str] = AREA_KEYS) -> DataFrame:
    """Compute the baseline and nowcast mean absolute errors per series, over the ``weeks`` with both predictions."""
    actual = F.when(
        F.expr("baseline IS NOT NULL AND nowcast IS NOT NULL"), F.col("actual")
    )
    errors = [
        F.avg(F.abs(F.col(name) - actual)).alias(f"{name}_error")
        for name in ("baseline", "nowcast")
    ]
    return backtest.groupBy(*keys).agg(F.count(actual).alias("weeks"), *errors)
