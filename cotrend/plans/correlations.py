"""Queries that analyze the correlation between scent complaints and cases."""

from pyspark.sql import DataFrame, SparkSession

from cotrend.jobs.nowcast import backtest_nowcast
from cotrend.operators import correlation, neighbours, trends, uncertainty, weekly
from cotrend.operators.cases import AREA_KEYS, build_repaired_cases
from cotrend.operators.reviews import COUNT_COLS, count_daily_negations, sum_by
from cotrend.plans.shared import area_weeks, case_weeks, flagged_reviews, product_weeks
from cotrend.sources.folders import materialize
from cotrend.sources.inputs import Inputs
from cotrend.sources.warehouse import Warehouse


def overall_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's correlation coefficient and regression line over its full history."""
    return correlation.overall_corr(product_weeks(Inputs(spark, data_dir)))


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 13- and 26-week correlations, which reveal declines that the full history would mask."""
    return correlation.rolling_corr(
        product_weeks(Inputs(spark, data_dir)), spans=(13, 26)
    )


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate each product's complaints with cases at leads and lags of up to eight weeks."""
    return correlation.lagged_corr(product_weeks(Inputs(spark, data_dir)))


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's rank correlations, which are robust to a single large case wave."""
    return correlation.rank_corr(product_weeks(Inputs(spark, data_dir)))


def correlation_breakpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the week when each product's correlation changed most, and the direction of the change."""
    return correlation.find_strongest_breakpoint(product_weeks(Inputs(spark, data_dir)))


def correlation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's confidence interval and p-value, with a multiple-testing correction."""
    return uncertainty.compute_significance(overall_correlation(spark, data_dir))


def top_correlated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by correlation between scent complaints and cases."""
    return correlation.top_by_category(
        overall_correlation(spark, data_dir), Inputs(spark, data_dir).read("products")
    )


def area_weekly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's weekly complaint totals, new cases and their expanding-window correlation."""
    return correlation.expanding(area_weeks(Inputs(spark, data_dir)), AREA_KEYS)


def confounder_adjusted_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's correlation, controlling for shared trend and review volume."""
    return correlation.adjusted_corr(area_weeks(Inputs(spark, data_dir)), AREA_KEYS)


def bootstrap_correlation_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's correlation with a bootstrap interval that accounts for autocorrelation."""
    return uncertainty.compute_bootstrap_interval(
        area_weeks(Inputs(spark, data_dir)), AREA_KEYS
    )


def case_wave_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each area's case waves and measure the lift in flagged reviews during them."""
    return trends.detect_case_waves(area_weeks(Inputs(spark, data_dir)))


def _run_backtest(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return backtest_nowcast(Warehouse.scratch(inputs), area_weeks(inputs))


def case_nowcast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly case estimates with and without flagged reviews. See ``nowcast_error_by_area`` for a summary."""
    estimates, _ = _run_backtest(Inputs(spark, data_dir))
    return estimates


def nowcast_error_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean absolute error of the nowcast and baseline per area, to show where reviews improve accuracy."""
    _, errors = _run_backtest(Inputs(spark, data_dir))
    return errors


def most_influential_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the week with the most influence on each product's correlation, which often indicates a data error."""
    return uncertainty.find_most_influential_week(
        product_weeks(Inputs(spark, data_dir))
    )


def category_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation by area and product category. Unscented products serve as a negative control."""
    inputs = Inputs(spark, data_dir)
    weekly_counts = weekly.build_category_weeks(
        flagged_reviews(inputs), case_weeks(inputs), inputs.read("products")
    )
    return correlation.overall_corr(weekly_counts, [*AREA_KEYS, "category"])


def denial_weekly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's weekly correlation using only reviews with a scent negation. Needs no labelled data."""
    inputs = Inputs(spark, data_dir)
    negation_counts = count_daily_negations(inputs.read("reviews"))
    weekly_counts = weekly.area_weeks(
        negation_counts, case_weeks(inputs), inputs.read("products"), ["num_denials"]
    )
    return correlation.expanding(weekly_counts, AREA_KEYS, x="num_denials")


def repaired_weekly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's weekly correlation after repairing decreasing totals to avoid negative weekly cases."""
    inputs = Inputs(spark, data_dir)
    repaired_cases = weekly.case_weeks(build_repaired_cases(inputs.read("daily_cases")))
    weekly_counts = weekly.area_weeks(
        flagged_reviews(inputs), repaired_cases, inputs.read("products")
    )
    return correlation.expanding(weekly_counts, AREA_KEYS)


def pooled_group_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly correlation for each group of co-moving areas, pooling their sparse review series."""
    inputs = Inputs(spark, data_dir)
    weekly_cases = materialize(case_weeks(inputs))
    groups = neighbours.find_comovement_groups(weekly_cases, inputs.read("areas"))
    weekly_counts = weekly.area_weeks(
        flagged_reviews(inputs), weekly_cases, inputs.read("products")
    ).join(groups, "area_id")
    return correlation.expanding(
        sum_by(
            weekly_counts, ["group_id", "week"], [*COUNT_COLS, weekly.WEEKLY_CASES_COL]
        ),
        ["group_id"],
    )
