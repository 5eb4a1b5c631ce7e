"""Align review counts and new cases on contiguous Monday-to-Sunday weeks.

An area's cumulative case totals define its calendar: the weeks run from its first to its last total, and
a review is counted only if the area reported a total on the review date. Each week therefore has a
``reported_days`` bitmask, with bit 0 for Monday. This lets both inputs be pre-aggregated by week before
any shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotrend.defaults import START_DATE, UNKNOWN
from cotrend.functions.dates import week_of
from cotrend.operators.cases import AREA_KEYS, filter_valid_totals
from cotrend.operators.columns import with_columns_evaluated_once, filter_after_date
from cotrend.operators.reviews import (
    COUNT_COLS,
    FLAGGED_COUNT_COL,
    PRODUCT_KEYS,
    sum_by,
)
from cotrend.operators.skew import salted_join, get_shuffle_partitions
from cotrend.sources.folders import materialize

WEEKLY_CASES_COL = "number_of_cases_weekly"
WEEKDAYS = range(7)

# Number of reviews for which one task can compute weekly word counts without spilling.
REVIEWS_PER_TASK = 100_000


def fill_missing_weeks(
    weekly: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add a zero-filled row for each missing week between a series' first and last week."""
    next_week = F.lead("week").over(Window.partitionBy(*keys).orderBy("week"))
    gaps = weekly.withColumn(
        "gap", F.coalesce(F.datediff(next_week, "week") - 7, F.lit(0))
    )
    return gaps.withColumn(
        "offset", F.explode(F.expr("sequence(0, gap, 7)"))
    ).selectExpr(
        *keys,
        "date_add(week, offset) AS week",
        *[f"if(offset = 0, {name}, 0) AS {name}" for name in measures],
    )


def build_boundary_candidates(
    cases: DataFrame, start: date = START_DATE, keys: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Return each valid total as a candidate for the ``opening`` and ``closing`` totals of its week."""
    return filter_valid_totals(cases, start).selectExpr(
        *keys,
        "trunc(obs_date, 'week') AS week",
        "struct(-weekday(obs_date) AS earliness, loaded_at, number_of_cases) AS opening",
        "struct(weekday(obs_date) AS lateness, loaded_at, number_of_cases) AS closing",
        "shiftleft(1, weekday(obs_date)) AS reported_days",
    )


def boundary_aggregates() -> list[Column]:
    """Return aggregates for ``build_boundary_candidates``. Same-day ties go to the latest load, then the largest total."""
    return [
        F.max("opening").alias("opening"),
        F.max("closing").alias("closing"),
        F.bit_or("reported_days").alias("reported_days"),
    ]


def aggregate_week_boundaries(
    boundaries: DataFrame, keys: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Aggregate boundary candidates, or this function's output from separate loads, to one row per series and week."""
    return boundaries.groupBy(*keys, "week").agg(*boundary_aggregates())


def weekly_cases_from_boundaries(
    boundaries: DataFrame, start: date = START_DATE, keys: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Compute gap-filled weekly new cases as the difference between consecutive closing totals.

    This equals the sum of the daily increases. The week that contains ``start`` only provides the initial total.
    """
    closing_total = F.col("closing.number_of_cases")
    previous_total = F.coalesce(
        F.lag(closing_total).over(Window.partitionBy(*keys).orderBy("week")),
        "opening.number_of_cases",
    )
    weeks = fill_missing_weeks(
        boundaries.withColumn(WEEKLY_CASES_COL, closing_total - previous_total),
        keys,
        [WEEKLY_CASES_COL, "reported_days"],
    )
    return weeks.filter(F.col("week") > start)


def case_weeks(
    cases: DataFrame, start: date = START_DATE, keys: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Compute each series' gap-filled weekly new cases from its stored cumulative totals."""
    return weekly_cases_from_boundaries(
        aggregate_week_boundaries(build_boundary_candidates(cases, start, keys), keys),
        start,
        keys,
    )


def with_case_incidence(weeks: DataFrame, areas: DataFrame) -> DataFrame:
    """Return ``case_weeks`` with the number of days reported and, where known, the cases per 100,000 residents."""
    return weeks.join(areas.filter("population > 0"), "area_id", "left").selectExpr(
        "area_id",
        "week",
        WEEKLY_CASES_COL,
        "bit_count(reported_days) AS days_reported",
        f"{WEEKLY_CASES_COL} * 1e5 / population AS cases_per_100k",
    )


def weekday_columns(measures: Sequence[str]) -> list[str]:
    return [f"{name}_{day}" for name in measures for day in WEEKDAYS]


def weekday_sums(measures: Sequence[str]) -> list[Column]:
    """Return aggregates that sum each measure by ``review_date`` weekday, as ``<measure>_0`` to ``<measure>_6``."""
    return [
        F.expr(f"sum(if(weekday(review_date) = {day}, {name}, 0)) AS {name}_{day}")
        for name in measures
        for day in WEEKDAYS
    ]


def pivot_by_weekday(
    counts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Pivot counts to one row per series and week, with one column per measure and weekday."""
    return counts.groupBy(*keys, week_of("review_date").alias("week")).agg(
        *weekday_sums(measures)
    )


def sum_reported_days(measure: str) -> Column:
    """Sum a measure's weekday columns over the week's ``reported_days``, returning 0 if there are none."""
    sum_sql = " + ".join(
        f"getbit(reported_days, {day}) * {measure}_{day}" for day in WEEKDAYS
    )
    return F.expr(f"coalesce({sum_sql}, 0)")


def build_calendars(weeks: DataFrame, keys: Sequence[str] = AREA_KEYS) -> DataFrame:
    """Collect ``case_weeks`` into one row per series, with an array of ``weeks``."""
    return weeks.groupBy(*keys).agg(
        F.collect_list(F.struct("week", WEEKLY_CASES_COL, "reported_days")).alias(
            "weeks"
        )
    )


def build_product_calendars(
    weeks: DataFrame,
    products: DataFrame,
    keys: Sequence[str] = PRODUCT_KEYS,
    area_keys: Sequence[str] = AREA_KEYS,
) -> DataFrame:
    """Join each product to its area's calendar, dropping products without one."""
    product_areas = products.select(*dict.fromkeys([*keys, *area_keys]))
    return salted_join(
        product_areas, build_calendars(weeks, area_keys), area_keys, keys
    )


def align_to_calendar(
    calendar: DataFrame,
    weekday_counts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per series and ``calendar`` week, summing ``pivot_by_weekday`` counts over the reported days.

    Both sides are joined at one row per series and exploded afterwards. The series-by-week grid, the largest
    dataset here, is therefore never shuffled, and downstream windows per series need no shuffle either.
    """
    keys = list(keys)
    entries = F.collect_list(F.struct("week", F.struct(*weekday_columns(measures))))
    num_partitions = get_shuffle_partitions(calendar)
    counts = (
        weekday_counts.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.map_from_entries(entries).alias("counts"))
    )
    series = (
        calendar.select(*keys, "weeks")
        .repartition(num_partitions, *keys)
        .join(counts.hint("merge"), keys, "left")
    )
    weeks = series.select(*keys, "counts", F.inline("weeks")).withColumn(
        "days", F.expr("counts[week]")
    )
    return weeks.select(
        *keys,
        "week",
        *[sum_reported_days(f"days.{name}").alias(name) for name in measures],
        WEEKLY_CASES_COL,
    )


def build_product_weeks(
    counts: DataFrame,
    weeks: DataFrame,
    products: DataFrame | None,
    keys: Sequence[str] = PRODUCT_KEYS,
    area_keys: Sequence[str] = AREA_KEYS,
) -> DataFrame:
    """Join each product's weekly flagged review counts to its area's ``case_weeks``.

    ``counts`` may be daily counts or individual flagged reviews. ``products`` maps ``keys`` to
    ``area_keys``. If it is None, both inputs must contain ``keys``, which may be empty for a single series.
    """
    if products is not None:
        calendar = build_product_calendars(weeks, products, keys, area_keys)
    elif keys:
        calendar = build_calendars(weeks, keys)
    else:
        counts, weeks = (df.withColumn("series", F.lit(0)) for df in (counts, weeks))
        return build_product_weeks(counts, weeks, None, ["series"]).drop("series")
    return align_to_calendar(
        calendar,
        pivot_by_weekday(
            counts.filter(F.col(FLAGGED_COUNT_COL) > 0), keys, [FLAGGED_COUNT_COL]
        ),
        keys,
        [FLAGGED_COUNT_COL],
    )


def _count_area_buckets(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count each area's ``reviews`` and the salt buckets (``slots``) needed at ``REVIEWS_PER_TASK`` per bucket."""
    product_counts = (
        reviews.groupBy(*PRODUCT_KEYS)
        .count()
        .join(products, list(PRODUCT_KEYS))
        .dropna(subset=AREA_KEYS)
    )
    area_sizes = product_counts.groupBy(*AREA_KEYS).agg(F.sum("count").alias("reviews"))
    return materialize(
        area_sizes.withColumn("slots", F.ceil(F.col("reviews") / REVIEWS_PER_TASK))
    )


def join_reviews_to_weeks(
    reviews: DataFrame, weeks: DataFrame, products: DataFrame, start: date = START_DATE
) -> DataFrame:
    """Join each dated ``review`` to the row for its area and week, if any. Areas not in ``weeks`` are dropped.

    ``counted`` marks reviews dated on a reported day. The output is partitioned by area and salt (``slot``), and
    only areas too large for one task have multiple ``slots``. This suits operations that explode rows, such as
    tokenization: grouping their output by keys that include area and slot needs no shuffle.
    """
    products = products.select(*PRODUCT_KEYS, *AREA_KEYS)
    area_sizes = _count_area_buckets(reviews, products)
    partition_cols = [*AREA_KEYS, "slot"]
    num_partitions = max(
        get_shuffle_partitions(reviews),
        (area_sizes.agg(F.sum("reviews")).first()[0] or 0) // REVIEWS_PER_TASK,
    )
    bucket_counts = area_sizes.drop("reviews")

    filtered_reviews = filter_after_date(
        reviews.select(*PRODUCT_KEYS, "review_date", "review"), "review_date", start
    )
    product_areas = materialize(
        salted_join(products, bucket_counts, AREA_KEYS, PRODUCT_KEYS)
    )
    area_reviews = salted_join(
        filtered_reviews, product_areas, PRODUCT_KEYS, ["review_date"]
    ).filter("review IS NOT NULL")
    # Include the partition ID in the salt so that even duplicate rows are spread across buckets.
    salt = F.pmod(
        F.xxhash64(*PRODUCT_KEYS, "review_date", F.spark_partition_id()), "slots"
    ).alias("slot")
    salted_reviews = area_reviews.select(
        *AREA_KEYS, salt, "review_date", "review"
    ).repartition(num_partitions, *partition_cols)

    # An area's weeks are contiguous, so a week's array index can be computed from its date.
    sorted_weeks = F.sort_array(
        F.collect_list(F.struct("week", *weeks.drop("week", *AREA_KEYS).columns))
    ).alias("by_week")
    week_lookup = (
        weeks.groupBy(*AREA_KEYS).agg(sorted_weeks).join(bucket_counts, list(AREA_KEYS))
    )
    week_lookup = week_lookup.withColumn(
        "slot", F.explode(F.expr("sequence(0, slots - 1)"))
    ).repartition(num_partitions, *partition_cols)
    matched_week = F.expr(
        "get(by_week, int(floor(datediff(review_date, by_week[0].week) / 7)))"
    )
    is_reported_day = F.expr(
        "getbit(found.reported_days, weekday(review_date)) <=> 1 AS counted"
    )
    joined = with_columns_evaluated_once(
        salted_reviews.join(week_lookup.hint("merge"), partition_cols),
        found=matched_week,
    )
    return joined.select(*partition_cols, "slots", "review", "found.*", is_reported_day)


def build_area_calendars(weeks: DataFrame, products: DataFrame) -> DataFrame:
    """Build calendars for the areas that have at least one product."""
    return build_calendars(weeks).join(products.select("area_id").distinct(), "area_id")


def aggregate_by_area(
    counts: DataFrame,
    products: DataFrame,
    measures: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Sum ``pivot_by_weekday`` counts over each area's products. Rows are pre-aggregated per product before the join."""
    product_counts = pivot_by_weekday(
        counts, [*PRODUCT_KEYS, *extra_keys], measures
    ).join(products.select(*PRODUCT_KEYS, *AREA_KEYS), list(PRODUCT_KEYS))
    return sum_by(
        product_counts.filter("area_id IS NOT NULL"),
        [*AREA_KEYS, *extra_keys, "week"],
        weekday_columns(measures),
    )


def area_weeks(
    counts: DataFrame,
    weeks: DataFrame,
    products: DataFrame,
    measures: Sequence[str] = COUNT_COLS,
) -> DataFrame:
    """Aggregate review counts by area and join them to the area's ``case_weeks``."""
    return align_to_calendar(
        build_area_calendars(weeks, products),
        aggregate_by_area(counts, products, measures),
        AREA_KEYS,
        measures,
    )


def build_category_weeks(
    counts: DataFrame, weeks: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate flagged review counts by area and category and join them to the area's ``case_weeks``."""
    series_keys = [*AREA_KEYS, "category"]
    categorized_products = products.fillna({"category": UNKNOWN})
    product_counts = pivot_by_weekday(
        counts.filter(F.col(FLAGGED_COUNT_COL) > 0), PRODUCT_KEYS, [FLAGGED_COUNT_COL]
    ).join(categorized_products, list(PRODUCT_KEYS))
    category_counts = sum_by(
        product_counts, [*series_keys, "week"], weekday_columns([FLAGGED_COUNT_COL])
    )
    return align_to_calendar(
        build_product_calendars(
            weeks, categorized_products.select(*series_keys).distinct(), series_keys
        ),
        category_counts,
        series_keys,
        [FLAGGED_COUNT_COL],
    )
