"""Streaming aggregations that stay current regardless of how late data arrives.

Spark's state store holds the running aggregates and emits the changed ones with their full values,
so upserting them is idempotent. There is no watermark, since no row may be dropped; for large
inputs use the RocksDB state store, which keeps its state off-heap.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.defaults import SCENT_PATTERN, START_DATE
from cotrend.jobs.outcome import Outcome
from cotrend.jobs.resuming import merge_case_weeks, resume_weekly
from cotrend.operators import weekly
from cotrend.operators.cases import AREA_KEYS
from cotrend.operators.reviews import (
    COUNT_COLS,
    FLAGGED_COUNT_COL,
    PRODUCT_KEYS,
    flag_reviews,
)
from cotrend.sources.folders import materialize, scratch_scope
from cotrend.sources.warehouse import Warehouse
from cotrend.streaming.runs import run_available_now


def stream_daily_counts(
    warehouse: Warehouse,
    reviews: DataFrame,
    pattern: str = SCENT_PATTERN,
    start: date = START_DATE,
) -> list[Outcome]:
    """Upsert the counts for every day affected by new reviews into ``live_daily_counts``."""
    sum_exprs = [F.sum(name).alias(name) for name in COUNT_COLS]
    grouped_by_day = flag_reviews(reviews, pattern, start).groupBy(
        *PRODUCT_KEYS, "review_date"
    )
    daily_counts = grouped_by_day.agg(
        *sum_exprs, F.max("loaded_at").alias("last_loaded_at")
    )

    def upsert_batch(batch_warehouse: Warehouse, updates_df: DataFrame) -> Outcome:
        return Outcome(batch_warehouse.table("live_daily_counts").upsert(updates_df))

    return run_available_now(
        daily_counts, warehouse, "live_daily_counts", upsert_batch, "update"
    )


def _aggregate_reviews_and_cases(
    reviews: DataFrame, cases: DataFrame, pattern: str, start: date
) -> DataFrame:
    """Aggregate both inputs together: each row holds a product's daily flagged count or an area's week boundaries."""
    flagged = (
        flag_reviews(reviews, pattern, start)
        .filter(F.col(FLAGGED_COUNT_COL) > 0)
        .select(*PRODUCT_KEYS, "review_date", FLAGGED_COUNT_COL)
    )
    combined = flagged.unionByName(
        weekly.build_boundary_candidates(cases, start), allowMissingColumns=True
    )
    by_day_or_week = combined.groupBy(*PRODUCT_KEYS, "review_date", *AREA_KEYS, "week")
    return by_day_or_week.agg(
        F.sum(FLAGGED_COUNT_COL).alias(FLAGGED_COUNT_COL), *weekly.boundary_aggregates()
    )


def stream_weekly(
    warehouse: Warehouse,
    reviews: DataFrame,
    cases: DataFrame,
    products: DataFrame,
    pattern: str = SCENT_PATTERN,
    start: date = START_DATE,
) -> list[Outcome]:
    """Update the weekly table from a stream of reviews and a stream of case totals.

    Both are aggregated and stored before being joined, so arrival order does not matter. Each
    micro-batch recomputes the affected products from their earliest changed week.
    """
    table = warehouse.table("weekly_correlation").create()
    summary_warehouse = Warehouse(
        warehouse.spark, f"{warehouse.root}/_streams/summaries-{table.generation()}"
    )

    @scratch_scope()
    def upsert_batch(_: Warehouse, updates_df: DataFrame) -> Outcome:
        updates_df = materialize(updates_df)
        summary_warehouse.table("flagged_days").create().upsert(
            updates_df.filter("review_date IS NOT NULL")
        )
        merge_case_weeks(summary_warehouse, updates_df.filter("week IS NOT NULL"))
        return resume_weekly(
            summary_warehouse, products, start, counts_name="flagged_days", table=table
        )

    return run_available_now(
        _aggregate_reviews_and_cases(reviews, cases, pattern, start),
        warehouse,
        "weekly_correlation",
        upsert_batch,
        "update",
    )
