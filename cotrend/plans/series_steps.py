"""Standalone queries for each step from stored rows to weekly coefficients, for tracing how a value was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrend.defaults import START_DATE
from cotrend.functions.dates import iso_text, strict_date, week_of
from cotrend.functions.stats import for_display, pearson
from cotrend.functions.text import mentions
from cotrend.operators.cases import AREA_KEYS, deduplicate_daily_totals
from cotrend.operators.columns import filter_after_date
from cotrend.operators.correlation import expanding
from cotrend.operators.marks import get_stored_watermarks, with_watermarks
from cotrend.operators.reviews import (
    REVIEW_COUNT_COL,
    COUNT_COLS,
    FLAGGED_COUNT_COL,
    PRODUCT_KEYS,
    daily_counts,
    sum_by,
)
from cotrend.operators.weekly import WEEKLY_CASES_COL, fill_missing_weeks
from cotrend.plans.shared import area_weeks, flagged_reviews, product_weeks
from cotrend.plans.tables import union_with_table_name
from cotrend.sources.inputs import Inputs
from cotrend.sources.warehouse import LOADED_TABLES

PRODUCT_DAY_KEYS = [*PRODUCT_KEYS, "review_date"]


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored case row's date string into ``day``, which is null if strict parsing fails."""
    return (
        Inputs(spark, data_dir)
        .read("daily_cases")
        .withColumn("day", strict_date(F.col("obs_date")))
    )


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each stored case row's load date as a yyyy-MM-dd string, comparable with ``obs_date``."""
    return (
        Inputs(spark, data_dir)
        .read("daily_cases")
        .withColumn("loaded_on", iso_text(F.col("loaded_at")))
    )


def shift_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of each dated case row's trailing seven-day window. ``week`` is the Monday in that window."""
    cases = filter_after_date(
        Inputs(spark, data_dir).read("daily_cases"), "obs_date", START_DATE
    )
    span_start = F.date_sub("obs_date", 6).alias("span_start")
    return cases.select(
        *AREA_KEYS, "obs_date", span_start, week_of("obs_date").alias("week")
    )


def max_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid date in each load of the case and review tables."""
    inputs = Inputs(spark, data_dir)
    return union_with_table_name(
        {
            name: get_stored_watermarks(inputs.read(name), ["loaded_at"], date_col)
            for name, (_, date_col, _) in LOADED_TABLES.items()
        }
    )


def batch_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows stored by each load of the case and review tables."""
    inputs = Inputs(spark, data_dir)
    row_count = F.count("*").alias("stored_rows")
    return union_with_table_name(
        {
            name: inputs.read(name).groupBy("loaded_at").agg(row_count)
            for name in LOADED_TABLES
        }
    )


def filter_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews dated strictly after the start date."""
    return filter_after_date(
        Inputs(spark, data_dir).read("reviews"), "review_date", START_DATE
    ).drop("loaded_at")


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews from each product's latest review date, which is its watermark."""
    watermarks = get_stored_watermarks(
        Inputs(spark, data_dir).read("reviews"), PRODUCT_KEYS, "review_date"
    )
    joined_df = with_watermarks(
        filter_after_mark(spark, data_dir), watermarks, PRODUCT_KEYS, ["review_date"]
    )
    return joined_df.filter("review_date = mark").drop("mark")


def keyword_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored review mentions a scent. The flag is null if the review has no text."""
    return (
        Inputs(spark, data_dir)
        .read("reviews")
        .drop("loaded_at")
        .withColumn("flagged", mentions(F.col("review")))
    )


def filter_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews that mention a scent."""
    return keyword_flag(spark, data_dir).filter("flagged").drop("flagged")


def _read_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_counts(Inputs(spark, data_dir).read("reviews"))


def daily_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with non-null text per product and day."""
    return (
        filter_after_mark(spark, data_dir)
        .groupBy(*PRODUCT_DAY_KEYS)
        .agg(F.count("review").alias(REVIEW_COUNT_COL))
    )


def daily_flagged_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged reviews per product and day, omitting days without any."""
    flagged_df = filter_after_mark(spark, data_dir).filter(mentions(F.col("review")))
    return flagged_df.groupBy(*PRODUCT_DAY_KEYS).agg(
        F.count("*").alias(FLAGGED_COUNT_COL)
    )


def left_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily review counts to flagged counts. The flagged count is null on days without a flagged review."""
    return daily_count(spark, data_dir).join(
        daily_flagged_count(spark, data_dir), PRODUCT_DAY_KEYS, "left"
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily flagged counts as a generic ``(series_id, date, value)`` series for charting tools."""
    flagged_counts = _read_daily_counts(spark, data_dir).drop(REVIEW_COUNT_COL)
    return flagged_counts.withColumnsRenamed(
        {"product_id": "series_id", "review_date": "date", FLAGGED_COUNT_COL: "value"}
    )


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort daily counts by date descending. Breaking ties by product also spreads skewed dates across tasks."""
    return _read_daily_counts(spark, data_dir).orderBy(
        F.desc("review_date"), *PRODUCT_KEYS
    )


def right_join_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's daily case totals with flagged review counts, or null. Days without a total are dropped."""
    inputs = Inputs(spark, data_dir)
    counts_with_area = _read_daily_counts(spark, data_dir).join(
        inputs.read("products"), "product_id"
    )
    counts = sum_by(
        counts_with_area,
        [*AREA_KEYS, F.col("review_date").alias("obs_date")],
        [FLAGGED_COUNT_COL],
    )
    return counts.join(
        deduplicate_daily_totals(inputs.read("daily_cases")),
        [*AREA_KEYS, "obs_date"],
        "right",
    ).drop("loaded_at")


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``right_join_series`` with a flagged count of 0 on days without reviews."""
    return right_join_series(spark, data_dir).fillna(0, [FLAGGED_COUNT_COL])


def weekly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum review counts per product and Monday-to-Sunday week."""
    return sum_by(
        flagged_reviews(Inputs(spark, data_dir)),
        [*PRODUCT_KEYS, week_of("review_date").alias("week")],
    )


def weekly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``weekly_sum`` with zeros for missing weeks between each product's first and last week."""
    return fill_missing_weeks(weekly_sum(spark, data_dir), PRODUCT_KEYS, COUNT_COLS)


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's Pearson correlation between flagged reviews and new cases over all its weeks."""
    coefficient = pearson(FLAGGED_COUNT_COL, WEEKLY_CASES_COL).alias(
        "correlation_coeff"
    )
    return area_weeks(Inputs(spark, data_dir)).groupBy(*AREA_KEYS).agg(coefficient)


def expanding_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly table's rows as a single lazy plan, without storing them."""
    return expanding(product_weeks(Inputs(spark, data_dir)))


def round_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each weekly coefficient to three decimal places, as shown on the dashboard."""
    rounded_coeff = for_display("correlation_coeff").alias("correlation_coeff")
    return expanding_corr(spark, data_dir).select(*PRODUCT_KEYS, "week", rounded_coeff)
