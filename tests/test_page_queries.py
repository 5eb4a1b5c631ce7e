"""Tests comparing the HTML page queries with the reference implementations in ``tests.plain_pages``."""

import re
from collections import Counter, defaultdict

import pytest

from cotrend.defaults import SCENT_PATTERN, START_DATE
from cotrend.operators import pairing
from cotrend.plans import cases_sql, load_steps, pages, shared_sql, streams, weekly
from cotrend.plans.shared import parsed_pages
from cotrend.sources.inputs import Inputs
from tests import plain_pages as plain
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_input_rows,
    query_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def crawls(data_dir):
    return plain.read_crawls(data_dir)


def add_row_numbers(items) -> list[tuple]:
    return [
        (row_no, *item) if isinstance(item, tuple) else (row_no, item)
        for row_no, item in enumerate(items, 1)
    ]


EXPECTED_PER_PAGE = {
    load_steps.html_page_scan: lambda page: [
        (page.copies, page.failed, len(page.blocks), len(page.labels))
    ],
    load_steps.html_review_blocks: lambda page: add_row_numbers(
        text for _, text in page.blocks
    ),
    load_steps.join_split_lines: lambda page: add_row_numbers(page.text.split("\n")),
    load_steps.html_date_labels: lambda page: add_row_numbers(page.labels),
    load_steps.skip_leading_dates: lambda page: add_row_numbers(page.labels[2:]),
    load_steps.dates_from_text: lambda page: [
        (label_no, *date_row)
        for label_no, label in add_row_numbers(page.labels)
        for date_row in add_row_numbers(plain.extract_dates(label))
    ],
    pages.page_review_lines: lambda page: add_row_numbers(page.lines),
    pages.page_review_dates: lambda page: add_row_numbers(
        (label_no, day)
        for label_no, label in add_row_numbers(page.labels)[2:]
        for day in plain.extract_dates(label)
    ),
}


def health(crawl: list[plain.Page]) -> list[tuple]:
    successful_pages = [page for page in crawl if not page.failed]
    review_dates = [day for page in crawl for day in page.dates]
    missing_pages = set(range(1, crawl[-1].number + 1)) - {
        page.number for page in crawl
    }
    page_counts = (
        sum(page.copies for page in crawl),
        len(crawl),
        len(missing_pages),
        len(crawl) - len(successful_pages),
    )
    issue_counts = (
        sum(not page.lines for page in successful_pages),
        sum(len(page.lines) != len(page.dates) for page in successful_pages),
    )
    return [
        (
            *page_counts,
            *issue_counts,
            min(review_dates, default=None),
            max(review_dates, default=None),
        )
    ]


def drift(crawl: list[plain.Page]) -> list[tuple]:
    counts_by_day = defaultdict(lambda: [0, 0, 0, 0])
    pairs_by_method = [pair[:2] for pair in plain.pair_by_position(crawl)], [
        pair[2:] for pair in plain.block_pairs(crawl)
    ]
    for method_index, pairs in enumerate(pairs_by_method):
        for day, review in pairs:
            counts_by_day[day][method_index] += 1
            counts_by_day[day][method_index + 2] += bool(
                re.search(SCENT_PATTERN, review.lower())
            )
    return [
        (day, *counts, counts[0::2] != counts[1::2])
        for day, counts in counts_by_day.items()
        if day
    ]


EXPECTED_PER_CRAWL = {
    load_steps.union_pages: lambda crawl: add_row_numbers(
        (line, page.number) for page in crawl for line in page.lines
    ),
    load_steps.trim_surplus_dates: lambda crawl: add_row_numbers(
        (day, page) for day, *_, page in plain.pair_by_position(crawl)
    ),
    pages.pair_reviews_by_position: lambda crawl: add_row_numbers(
        plain.pair_by_position(crawl)
    ),
    pages.pair_reviews_by_block: plain.block_pairs,
    pages.pairing_drift_audit: drift,
    pages.crawl_health: health,
}


@pytest.mark.parametrize("query", EXPECTED_PER_PAGE, ids=lambda query: query.__name__)
def test_per_page_query_matches_reference(spark, data_dir, crawls, query):
    expected = [
        (*key, page.number, *row)
        for key, crawl in crawls.items()
        for page in crawl
        for row in EXPECTED_PER_PAGE[query](page)
    ]
    assert_rows_equal(query(spark, data_dir), expected)


@pytest.mark.parametrize("query", EXPECTED_PER_CRAWL, ids=lambda query: query.__name__)
def test_per_crawl_query_matches_reference(spark, data_dir, crawls, query):
    assert_rows_equal(
        query(spark, data_dir),
        [
            (*key, *row)
            for key, crawl in crawls.items()
            for row in EXPECTED_PER_CRAWL[query](crawl)
        ],
    )


@pytest.mark.parametrize("pages_per_chunk", [1, 3])
def test_page_offsets_are_independent_of_chunk_size(
    spark, awkward_dir, pages_per_chunk
):
    parsed_df = parsed_pages(Inputs(spark, awkward_dir))
    assert_rows_equal(
        pairing.compute_page_offsets(parsed_df, pages_per_chunk),
        pairing.compute_page_offsets(parsed_df),
    )


def test_page_cutoff(spark, data_dir, crawls):
    watermarks = plain.read_watermarks(data_dir)
    expected = [
        (
            product_id,
            crawled_at,
            page.number,
            watermarks[product_id],
            (page.dates or [None])[-1],
            page in plain.needed_pages(crawl, crawled_at, watermarks[product_id]),
        )
        for (product_id, crawled_at), crawl in crawls.items()
        for page in crawl
    ]
    assert_rows_equal(pages.crawl_page_cutoff(spark, data_dir), expected)


def test_ingest_reviews(spark, data_dir, crawls):
    assert_rows_equal(
        pages.ingest_reviews(spark, data_dir),
        plain.reference_loaded_reviews(crawls, plain.read_watermarks(data_dir)),
    )


def test_stream_ingest_reviews(spark, data_dir, crawls):
    assert_rows_equal(
        streams.stream_ingest_reviews(spark, data_dir),
        plain.reference_loaded_reviews(crawls, plain.read_watermarks(None)),
    )


def test_stream_load_whole_crawls(spark, data_dir, crawls):
    expected_statuses, _, _ = plain.whole_crawls(
        crawls, plain.read_watermarks(data_dir)
    )
    assert_rows_equal(
        streams.stream_load_whole_crawls(spark, data_dir), expected_statuses
    )


def test_pages_to_fetch_again(spark, awkward_dir):
    _, _, missing_pages = plain.whole_crawls(
        plain.read_crawls(awkward_dir), plain.read_watermarks(awkward_dir)
    )
    page_ranges = pages.pages_to_fetch_again(spark, awkward_dir).collect()
    assert_rows_equal(
        [
            (*row[:2], page_no)
            for row in page_ranges
            for page_no in range(row.first_page, row.last_page + 1)
        ],
        missing_pages,
    )


def test_parses_at_most_twice_the_needed_pages_per_crawl(spark, data_dir, crawls):
    watermarks = plain.read_watermarks(data_dir)
    parsing_stats = pages.crawl_parsing_effort(spark, data_dir).collect()
    assert_rows_equal(
        [(*row[:3], row.needed_pages) for row in parsing_stats],
        [
            (
                *key,
                len(crawl),
                len(plain.needed_pages(crawl, key[1], watermarks[key[0]])),
            )
            for key, crawl in crawls.items()
        ],
    )
    assert all(
        row.needed_pages <= row.parsed_pages <= 2 * row.needed_pages
        for row in parsing_stats
    )


def test_merge_crawled_reviews(spark, data_dir, crawls):
    crawled_counts, watermarks = Counter(), plain.read_watermarks(data_dir)
    for (product_id, _), crawl in crawls.items():
        crawled_counts |= Counter(
            (product_id, day, review)
            for *_, day, review in plain.block_pairs(crawl)
            if day and day > START_DATE
        )
    stored_counts = Counter(
        (product_id, plain.parse_strict_iso_date(review_date), review)
        for product_id, review_date, review, _ in read_input_rows(data_dir, "reviews")
    )
    expected = [
        (*review, count, review[1] <= watermarks[review[0]])
        for review, count in (crawled_counts - stored_counts).items()
    ]
    assert_rows_equal(pages.merge_crawled_reviews(spark, data_dir), expected)


def test_weekly_job_matches_full_recompute_on_existing_and_new_rows(
    spark, data_dir, crawls, tmp_path
):
    new_rows = {
        "reviews": plain.reference_loaded_reviews(
            crawls, plain.read_watermarks(data_dir)
        ),
        "daily_cases": query_rows(data_dir, cases_sql.INGEST_CASE_SERIES),
    }
    combined_rows = {
        name: read_input_rows(data_dir, name)
        + [(series_id, day.isoformat(), *rest) for series_id, day, *rest in rows]
        for name, rows in new_rows.items()
    }
    combined_dir = write_inputs(
        tmp_path, products=read_input_rows(data_dir, "products"), **combined_rows
    )
    assert_matches_sql(
        weekly.run_weekly_job(spark, data_dir),
        combined_dir,
        shared_sql.WEEKLY_CORRELATION,
    )


def test_html_class_text(spark, data_dir):
    expected = []
    for page_id, _, html in read_input_rows(data_dir, "pages"):
        elements = plain.ElementParser(html).all
        for name, (tag, css_class) in pages.AD_AND_ARTICLE_SELECTORS.items():
            texts = [
                element.text
                for element in elements
                if element.tag == tag and css_class in (None, element.css_class)
            ]
            expected += [(page_id, name, *row) for row in add_row_numbers(texts)]
    assert_rows_equal(pages.html_class_text(spark, data_dir), expected)
