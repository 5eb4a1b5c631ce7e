"""Tests for crawls whose pages arrive incrementally and are parsed only up to the watermark."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from cotrend.jobs.outcome import Outcome
from cotrend.jobs.weekly import run_weekly
from cotrend.sources.inputs import Inputs
from cotrend.sources.tables import Table
from cotrend.streaming.loads import stream_whole_crawls
from tests import plain_pages as plain
from tests.awkward import review_page
from tests.support import assert_rows_equal, day, read_input_rows, parse_timestamp
from tests.test_streaming import LandingFolder

CRAWLED_AT = parse_timestamp("2021-03-29T05:01")
OUTCOME_COLUMNS = ("status", "missing_pages", "rows_appended", "mark_after")


def page(page_number: int, status: int = 200, product_id: int = 1) -> tuple:
    """Build a page row with one review dated `page_number` days before the crawl."""
    return (
        product_id,
        CRAWLED_AT,
        page_number,
        status,
        review_page(
            [(CRAWLED_AT.date() - timedelta(page_number), f"review {page_number}")]
        ),
    )


def test_output_is_unaffected_by_batch_boundaries_and_post_write_failures(
    spark, warehouse, sample_dir, tmp_path
):
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    rows = read_input_rows(sample_dir, "review_pages")
    # Spread every product's pages across all batches while preserving its crawl order.
    rng = random.Random(5)
    crawl_times = {
        row[0]: sorted({other[1] for other in rows if other[0] == row[0]})
        for row in rows
    }
    rows.sort(
        key=lambda row: (crawl_times[row[0]].index(row[1]) + rng.random())
        / len(crawl_times[row[0]])
    )
    warehouse.create_tables(Inputs(spark, sample_dir), "reviews")
    original_write = Table._write
    batch_size = len(rows) // 3 + 1

    def run_stream(ended_before=None) -> list[Outcome]:
        return stream_whole_crawls(
            warehouse, landing.stream("review_pages"), ended_before
        )

    for batch_index, table_name in enumerate(["open_pages", "reviews", "crawl_log"]):

        def write_then_fail(table, mode, df, **metadata):
            written = original_write(table, mode, df, **metadata)
            if written and Path(table.folder.path).name == table_name:
                raise InterruptedError
            return written

        landing.land(
            "review_pages",
            rows[batch_index * batch_size : (batch_index + 1) * batch_size],
        )
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="InterruptedError"
        ):
            patch.setattr(Table, "_write", write_then_fail)
            run_stream()
        run_stream(datetime.max if batch_index == 2 else None)

    expected_outcomes, expected_reviews, _ = plain.whole_crawls(
        plain.read_crawls(sample_dir), plain.read_watermarks(sample_dir)
    )
    assert {outcome[2] for outcome in expected_outcomes} >= {"held", "loaded"}
    assert_rows_equal(
        warehouse.table("crawl_log")
        .read()
        .select("product_id", "crawled_at", *OUTCOME_COLUMNS),
        expected_outcomes,
    )
    assert_rows_equal(warehouse.table("reviews").read_added(), expected_reviews)
