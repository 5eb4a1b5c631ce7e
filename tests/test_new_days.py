"""Tests for counting the reviews added by a watermark-based incremental load."""

from pathlib import Path

import pytest

from cotrend.jobs.outcome import Outcome
from cotrend.jobs.reviews import count_reviews, load_reviews
from cotrend.operators.reviews import daily_counts
from tests.awkward import review_page
from tests.support import assert_rows_equal, day, create_df, parse_timestamp

LOADED_AT = parse_timestamp("2021-03-08")

# Synthetic reviews.
STORED_REVIEWS = [
    *[(1, "2021-03-01", "no scent", LOADED_AT)] * 2,
    (1, "2021-03-02", None, LOADED_AT),
    (1, "2021-3-9", "no scent", LOADED_AT),
    (1, None, "no scent", LOADED_AT),
    (None, "2021-03-02", "no scent", LOADED_AT),
]


@pytest.fixture
def counted(spark, warehouse):
    warehouse.table("reviews").create().append(
        create_df(spark, "reviews", STORED_REVIEWS)
    )
    count_reviews(warehouse)
    return warehouse


def create_crawl(spark, *review_dates: str):
    """Create a page with one review per date, delivered twice for product 1 and once for the new product 2."""
    html = review_page(
        [(day(review_date), "faint smell") for review_date in review_dates]
    )
    return create_df(
        spark,
        "review_pages",
        [
            (product_id, parse_timestamp("2021-03-29"), 1, 200, html)
            for product_id in (1, 1, 2)
        ],
    )


def assert_daily_counts_match_reviews(warehouse):
    assert_rows_equal(
        warehouse.table("daily_counts").read(),
        daily_counts(warehouse.table("reviews").read()),
    )


def test_days_after_watermarks_are_counted_without_reading_stored_counts(
    spark, counted
):
    assert load_reviews(
        counted, create_crawl(spark, "2021-03-04", "2021-03-04", "2021-03-02")
    ) == Outcome(5)
    original_files = {
        path: path.read_bytes()
        for path in Path(counted.root, "daily_counts").rglob("*.parquet")
    }
    for path, content in original_files.items():
        path.write_bytes(bytes(len(content)))
    assert count_reviews(counted) == Outcome(3)
    for path, content in original_files.items():
        path.write_bytes(content)
    assert_daily_counts_match_reviews(counted)


def test_late_review_alongside_incremental_load_updates_existing_daily_count(
    spark, counted
):
    load_reviews(counted, create_crawl(spark, "2021-03-04"))
    counted.table("reviews").append(create_df(spark, "reviews", STORED_REVIEWS[:1]))
    count_reviews(counted)
    assert_daily_counts_match_reviews(counted)


def test_empty_load_does_not_flag_another_batch_as_new_days(spark, counted):
    counted.table("reviews").append(create_df(spark, "reviews", STORED_REVIEWS[:1]))
    assert load_reviews(counted, create_df(spark, "review_pages", [])) == Outcome(0)
    count_reviews(counted)
    assert_daily_counts_match_reviews(counted)


def test_append_only_daily_counts_are_still_compacted(spark, counted, monkeypatch):
    for module in ("sources.tables", "jobs.reviews"):
        monkeypatch.setattr(f"cotrend.{module}.MAX_BATCHES", 2)
    for review_date in ("2021-03-04", "2021-03-05"):
        counted.table("reviews").append_new_days(
            create_df(spark, "reviews", [(1, review_date, "no scent", LOADED_AT)])
        )
        count_reviews(counted)
    assert len(counted.table("daily_counts").batches()) == 2
    assert_daily_counts_match_reviews(counted)
