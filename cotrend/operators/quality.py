"""Data quality checks for malformed, duplicate, late and unmatched rows in the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotrend.defaults import START_DATE
from cotrend.functions.dates import required_date, strict_date, week_of
from cotrend.functions.text import fingerprint
from cotrend.operators.cases import filter_valid_totals
from cotrend.operators.columns import with_columns_evaluated_once, filter_after_date
from cotrend.operators.reviews import COUNT_COLS
from cotrend.operators.skew import salted_join

# Reasons for quarantining a stored row, in order of precedence.
QUARANTINE_REASONS = ("null_date", "bad_date", "null_value")


def split_valid_rows(
    df: DataFrame, date_col: str, value_col: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows, with ``date_col`` parsed as a date, and invalid rows, with a ``reason``.

    If ``strict``, a malformed date fails the job that reads the valid rows.
    """
    parse_date = required_date if strict else strict_date
    reason = (
        F.when(F.col(date_col).isNull(), "null_date")
        .when(F.col("typed").isNull(), "bad_date")
        .when(F.col(value_col).isNull(), "null_value")
    )
    validated = with_columns_evaluated_once(
        df, typed=parse_date(F.col(date_col))
    ).withColumn("reason", reason)
    valid_rows = (
        validated.filter("reason IS NULL")
        .withColumn(date_col, F.col("typed"))
        .drop("typed", "reason")
    )
    return valid_rows, validated.filter("reason IS NOT NULL").drop("typed")


def profile_case_series(cases: DataFrame, start: date = START_DATE) -> DataFrame:
    """Count the invalid rows, duplicate and conflicting dates, gaps and decreasing totals per area."""
    total = F.col("number_of_cases")
    parsed = with_columns_evaluated_once(
        cases, typed=F.when(total.isNotNull(), strict_date(F.col("obs_date")))
    )
    day = F.when(F.col("typed") > start, F.col("typed"))
    # Invalid rows and rows on or before the start date form one extra group per area, with a null day.
    daily_stats = parsed.groupBy("area_id", day.alias("day")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("typed").isNull()).alias("bad_rows"),
        (F.min(total) < F.max(total)).alias("conflicting"),
        F.max(F.struct("loaded_at", total))["number_of_cases"].alias("total"),
    )
    day_window = Window.partitionBy("area_id").orderBy("day")
    with_previous = daily_stats.withColumns(
        {
            "gap": F.datediff("day", F.lag("day").over(day_window)) - 1,
            "previous": F.lag("total").over(day_window),
        }
    )
    return with_previous.groupBy("area_id").agg(
        F.expr("sum(rows) AS stored_rows"),
        F.expr("sum(bad_rows) AS bad_rows"),
        F.expr("count(day) AS days"),
        F.expr("count_if(day IS NOT NULL AND rows > 1) AS repeated_days"),
        F.expr("count_if(day IS NOT NULL AND conflicting) AS conflicting_days"),
        F.expr("coalesce(sum(gap), 0) AS missing_days"),
        F.expr("bigint(coalesce(max(gap), 0)) AS longest_gap"),
        F.expr("count_if(gap IS NOT NULL AND total < previous) AS falling_days"),
    )


def find_reloaded_reviews(reviews: DataFrame, start: date = START_DATE) -> DataFrame:
    """Return the product, date, text ``digest`` and ``first_load`` of each dated review stored by multiple loads."""
    dated = reviews.filter(
        F.col("review").isNotNull() & (strict_date(F.col("review_date")) > start)
    )
    grouped = dated.groupBy(
        "product_id", "review_date", fingerprint(F.col("review")).alias("digest")
    )
    load_times = grouped.agg(
        F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load")
    )
    return load_times.filter("first_load < last_load").drop("last_load")


def flag_reloads(reviews: DataFrame, reloaded_reviews: DataFrame) -> DataFrame:
    """Add a ``reloaded`` flag to each row, given the output of ``find_reloaded_reviews``.

    Duplicates within a review's first load are not flagged, since different people can write the same text.
    """
    with_digest = reviews.withColumn("digest", fingerprint(F.col("review")))
    joined = salted_join(
        with_digest,
        reloaded_reviews,
        ["product_id", "review_date", "digest"],
        ["loaded_at"],
        "left",
    )
    return joined.select(
        *reviews.columns, F.expr("(loaded_at > first_load) IS TRUE AS reloaded")
    )


def profile_review_loads(reviews: DataFrame, start: date = START_DATE) -> DataFrame:
    """Count the invalid, early, reloaded, repeated, late and timely rows per product.

    The first copy of a review is timely if it arrived in the first load for its date and no later date
    was loaded before that. Text is compared by fingerprint, and each step rolls up the previous aggregate.
    """
    day_keys = ["product_id", "day"]
    fingerprinted = reviews.select(
        "product_id",
        strict_date(F.col("review_date")).alias("day"),
        fingerprint(F.col("review")).alias("text"),
        "loaded_at",
    )
    text_stats = (
        fingerprinted.groupBy(*day_keys, "text", "loaded_at")
        .count()
        .groupBy(*day_keys, "text")
        .agg(
            F.sum("count").alias("rows"),
            F.min("loaded_at").alias("load"),
            F.min_by("count", "loaded_at").alias("at_first"),
        )
    )
    load_stats = text_stats.groupBy(*day_keys, "load").agg(
        F.expr("sum(if(text IS NULL, rows, 0)) AS textless"),
        F.expr("sum(if(text IS NULL, 0, rows - at_first)) AS reloaded"),
        F.expr("sum(if(text IS NULL, 0, at_first - 1)) AS repeated"),
        F.count("text").alias("originals"),
    )
    daily_stats = load_stats.groupBy(*day_keys).agg(
        *[
            F.sum(name).alias(name)
            for name in ("textless", "reloaded", "repeated", "originals")
        ],
        F.min("load").alias("first_load"),
        F.min_by("originals", "load").alias("in_first_load"),
    )
    is_timely = F.col("first_load") == F.min("first_load").over(
        Window.partitionBy("product_id").orderBy(F.desc("day"))
    )
    daily_stats = daily_stats.withColumns(
        {
            "with_text": F.expr("reloaded + repeated + originals"),
            "timely": F.when(is_timely, F.col("in_first_load")).otherwise(0),
            "counted": F.col("day") > start,
        }
    )
    return daily_stats.groupBy("product_id").agg(
        F.expr("sum(textless + if(day IS NULL, with_text, 0)) AS bad_rows"),
        F.expr("sum(if(NOT counted, with_text, 0)) AS early_rows"),
        F.expr("sum(if(counted, reloaded, 0)) AS reloaded_rows"),
        F.expr("sum(if(counted, repeated, 0)) AS repeated_rows"),
        F.expr("sum(if(counted, originals - timely, 0)) AS late_rows"),
        F.expr("sum(if(counted, timely, 0)) AS timely_rows"),
    )


def find_unmatched_days(
    counts: DataFrame, cases: DataFrame, products: DataFrame, start: date = START_DATE
) -> DataFrame:
    """Return the daily counts excluded from the weekly table for lack of a matching case total, with the ``reason``.

    Dates are collected into one row per product and per area before the join. Only unmatched dates are exploded.
    """
    area_dates = (
        filter_valid_totals(cases, start)
        .groupBy("area_id")
        .agg(F.collect_set("obs_date").alias("reported"))
    )
    product_areas = products.select(
        "product_id", "area_id", F.lit(True).alias("listed")
    )
    product_areas = salted_join(
        product_areas, area_dates, ["area_id"], ["product_id"], "left"
    )
    unmatched = (
        counts.groupBy("product_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("review_date", F.struct(*COUNT_COLS)))
            ).alias("counts")
        )
        .join(product_areas, "product_id", "left")
        .withColumns(
            {"first": F.array_min("reported"), "last": F.array_max("reported")}
        )
        .withColumn(
            "review_date",
            F.explode(
                F.array_except(F.map_keys("counts"), F.coalesce("reported", F.array()))
            ),
        )
        .withColumn("of_day", F.expr("counts[review_date]"))
    )
    reason = (
        F.when(F.col("listed").isNull(), "unlisted_product")
        .when(F.col("area_id").isNull(), "no_area")
        .when(F.col("first").isNull(), "no_series")
        .when(F.col("review_date") < F.col("first"), "before_series")
        .when(F.col("review_date") > F.col("last"), "after_series")
        .otherwise("gap")
    )
    return unmatched.select(
        "product_id", "review_date", "of_day.*", reason.alias("reason")
    )


def profile_load_delays(
    df: DataFrame, date_col: str, start: date = START_DATE
) -> DataFrame:
    """Count rows by load delay, in calendar weeks after ``date_col``, and add the cumulative share loaded.

    Results are grouped by the quarter of ``date_col``, since the latest quarters cannot show long delays yet.
    """
    delay = (F.datediff(week_of(F.to_date("loaded_at")), week_of(date_col)) / 7).cast(
        "int"
    )
    quarter_window = Window.partitionBy("quarter")
    row_count = F.sum("stored_rows")
    return (
        filter_after_date(df, date_col, start)
        .groupBy(
            F.trunc(date_col, "quarter").alias("quarter"), delay.alias("delay_weeks")
        )
        .agg(F.count("*").alias("stored_rows"))
        .withColumn(
            "share_loaded",
            row_count.over(quarter_window.orderBy("delay_weeks"))
            / row_count.over(quarter_window),
        )
    )
