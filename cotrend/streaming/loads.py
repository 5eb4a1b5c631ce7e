"""Incremental streaming loads that append rows past the current high watermarks.

State lives in the stored tables: watermarks are derived from their rows, so replaying a batch is
idempotent, and Spark reduces the rows of a skewed series before shuffling them.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cotrend.defaults import SCENT_PATTERN, START_DATE
from cotrend.jobs.cases import load_cases
from cotrend.jobs.crawls import end_crawls, load_whole_crawls
from cotrend.jobs.outcome import Outcome
from cotrend.jobs.progress import get_current_watermarks
from cotrend.jobs.reviews import count_reviews, load_reviews
from cotrend.jobs.weekly import update_weekly
from cotrend.operators.cases import compute_incremental_new_cases
from cotrend.operators.pages import PageLayout
from cotrend.sources.inputs import Inputs
from cotrend.sources.warehouse import CORE_TABLES, Warehouse
from cotrend.streaming.runs import run_available_now


def stream_cases(
    warehouse: Warehouse, payloads: DataFrame, start: date = START_DATE
) -> list[Outcome]:
    """Append new daily records to the case table from payloads received since the last run."""
    return run_available_now(
        payloads, warehouse, "daily_cases", partial(load_cases, start=start)
    )


def stream_reviews(
    warehouse: Warehouse,
    pages: DataFrame,
    start: date = START_DATE,
    layout: PageLayout = PageLayout(),
) -> list[Outcome]:
    """Append new reviews to the review table from crawls received since the last run.

    Each crawl must arrive complete. Its pages are ordered newest first, so a partial crawl would
    advance the watermark past the reviews on the remaining pages.
    """
    return run_available_now(
        pages, warehouse, "reviews", partial(load_reviews, start=start, layout=layout)
    )


def stream_whole_crawls(
    warehouse: Warehouse,
    pages: DataFrame,
    ended_before: datetime | None = None,
    start: date = START_DATE,
    layout: PageLayout = PageLayout(),
) -> list[Outcome]:
    """Run ``load_whole_crawls`` on pages that may arrive out of order or across micro-batches.

    A micro-batch may end mid-crawl, so ``ended_before`` is applied only after all available pages
    have been processed.
    """
    outcomes = run_available_now(
        pages,
        warehouse,
        "reviews",
        partial(load_whole_crawls, start=start, layout=layout),
    )
    return (
        [*outcomes, end_crawls(warehouse, ended_before, start, layout)]
        if ended_before
        else outcomes
    )


def stream_new_cases(
    warehouse: Warehouse, cases: DataFrame, start: date = START_DATE
) -> list[Outcome]:
    """Append each newly reported day, with its increase in cases, to ``live_new_cases`` exactly once."""

    def append_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> Outcome:
        watermarks_df = get_current_watermarks(
            batch_warehouse, "live_new_cases"
        ).withColumnRenamed("number_of_cases", "last_total")
        return Outcome(
            batch_warehouse.table("live_new_cases").append(
                compute_incremental_new_cases(batch_df, watermarks_df, start)
            )
        )

    return run_available_now(cases, warehouse, "live_new_cases", append_batch)


def run_weekly_on_new_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    start: date = START_DATE,
    pattern: str = SCENT_PATTERN,
    layout: PageLayout = PageLayout(),
    crawls_ended_before: datetime | None = None,
    namespace: str | None = None,
) -> dict[str, Outcome]:
    """Run the ``run_weekly`` pipeline incrementally, skipping payload and page files already processed."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    products_df = inputs.read("products")
    if namespace:
        warehouse.name_tables(namespace)
    warehouse.create_tables(inputs, *CORE_TABLES)
    review_loader = (
        partial(stream_whole_crawls, ended_before=crawls_ended_before)
        if crawls_ended_before
        else stream_reviews
    )
    pages_df = inputs.stream_for_parsing("review_pages")
    return {
        "daily_cases": sum(
            stream_cases(warehouse, inputs.stream_for_parsing("case_payloads"), start),
            Outcome(0),
        ),
        "reviews": sum(
            review_loader(warehouse, pages_df, start=start, layout=layout), Outcome(0)
        ),
        "daily_counts": count_reviews(warehouse, pattern, start),
        "weekly_correlation": update_weekly(warehouse, products_df, start),
    }
