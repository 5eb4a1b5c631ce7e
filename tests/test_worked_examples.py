"""Small test cases with hand-calculated expected results."""

from datetime import timedelta

import pytest

from cotrend.defaults import MEDIA_PLACEHOLDER
from cotrend.functions.dates import DAY_FIRST
from cotrend.operators import correlation, pairing, reports
from cotrend.operators.pages import PageLayout, parse_pages
from cotrend.operators.reviews import daily_counts
from tests.awkward import review_page
from tests.support import assert_rows_equal, day, create_df, parse_timestamp

LOADED_AT = parse_timestamp("2022-04-04T05:01")
CASE_TOTALS = {
    "01-01": 5,
    "01-03": 10,
    "01-06": 20,
    "01-12": 30,
    "01-13": 70,
    "01-27": 130,
    "01-28": 125,
    "02-03": 155,
}
REVIEWS = {
    "01-01": ["no scent"],
    "01-06": ["No SCENT at all", "Arrived broken", None],
    "01-12": ["Wick too short"],
    "01-13": ["Barely smells", "Weak fragrance, no smell", "Fluorescent wax"],
    "01-21": ["no smell"],
    "01-28": ["Unscented?", "Unscented?"],
    "02-03": [""],
}
EXPECTED_WEEKLY_ROWS = [
    (day("2020-01-06"), 1, 20, None),
    (day("2020-01-13"), 3, 40, None),
    (day("2020-01-20"), 0, 0, 1.0),
    (day("2020-01-27"), 2, 55, 0.981981),
    (day("2020-02-03"), 0, 30, 0.836008),
]


@pytest.fixture
def cases(spark):
    rows = [
        (f"2020-{month_day}", total, LOADED_AT)
        for month_day, total in CASE_TOTALS.items()
    ]
    return create_df(
        spark, "obs_date string, number_of_cases bigint, loaded_at timestamp_ntz", rows
    )


@pytest.fixture
def counts(spark):
    rows = [
        (f"2020-{month_day}", review)
        for month_day, reviews in REVIEWS.items()
        for review in reviews
    ]
    return daily_counts(
        create_df(spark, "review_date string, review string", rows), keys=()
    )


def test_daily_counts(counts):
    expected = [
        ("01-06", 2, 1),
        ("01-12", 1, 0),
        ("01-13", 3, 3),
        ("01-21", 1, 1),
        ("01-28", 2, 2),
        ("02-03", 1, 0),
    ]
    assert_rows_equal(
        counts,
        [
            (day(f"2020-{month_day}"), *day_counts)
            for month_day, *day_counts in expected
        ],
    )


def test_single_series_needs_no_grouping_keys(counts, cases):
    weekly_df = correlation.weekly_correlation(counts, cases, None, keys=())
    assert_rows_equal(weekly_df, EXPECTED_WEEKLY_ROWS, 1e-6)
    assert_rows_equal(
        reports.current_correlation(weekly_df, keys=()), [(day("2020-02-03"), 0.836)]
    )


def test_series_with_different_grouping_keys_are_independent(counts, cases):
    keyed_dfs = (
        df.selectExpr("*", "'north' AS region", "explode(array(1, 2)) AS shop")
        for df in (counts, cases)
    )
    weekly_df = correlation.weekly_correlation(
        *keyed_dfs, None, keys=["region", "shop"]
    )
    assert_rows_equal(
        weekly_df,
        [("north", shop, *row) for shop in (1, 2) for row in EXPECTED_WEEKLY_ROWS],
        1e-6,
    )


def test_later_start_date_resets_correlation_history(counts, cases):
    weekly_df = correlation.weekly_correlation(
        counts, cases, None, start=day("2020-01-13"), keys=()
    )
    assert_rows_equal(
        weekly_df, [(day("2020-01-27"), 2, -5, None), (day("2020-02-03"), 0, 30, None)]
    )


def test_expanding_correlation_is_null_while_variance_is_zero(spark):
    weeks = [day("2020-01-06") + timedelta(7 * week_index) for week_index in range(5)]
    series_df = create_df(
        spark,
        "week date, x bigint, y bigint",
        zip(weeks, [0, 0, 0, 1, 2], [1, 2, 4, 5, 9]),
    )
    assert_rows_equal(
        correlation.expanding(series_df, (), "x", "y").drop("x", "y"),
        zip(weeks, [None] * 4 + [0.730297]),
        1e-6,
    )


def parsed(spark, *pages: str, layout: PageLayout = PageLayout()):
    return parse_pages(
        create_df(
            spark,
            "review_pages",
            [
                (1, LOADED_AT, page_number, 200, html)
                for page_number, html in enumerate(pages, 1)
            ],
        ),
        layout,
    )


def test_media_only_review_shifts_dates_when_pairing_by_position_but_not_by_block(
    spark,
):
    dates = [day("2022-03-10"), day("2022-03-11"), day("2022-03-12")]
    page_df = parsed(
        spark, review_page(list(zip(dates, ["first", MEDIA_PLACEHOLDER, "third"])))
    )
    by_position_df = pairing.pair_by_position(pairing.compute_page_offsets(page_df))
    assert_rows_equal(
        by_position_df.select("review_date", "review"),
        [(dates[0], "first"), (dates[1], "third")],
    )
    assert_rows_equal(
        pairing.pair_by_block(page_df).select("review_date", "review"),
        [(dates[0], "first"), (dates[2], "third")],
    )


def test_extra_review_lines_are_paired_with_dates_from_later_pages(spark):
    dates = {
        days_ago: day("2022-03-20") - timedelta(days_ago) for days_ago in range(1, 8)
    }
    reviews_by_page = [
        [(dates[1], "a"), (dates[2], "b"), (dates[3], None)],
        [(dates[4], "c"), (None, "e")],
        [(dates[5], "f"), (dates[6], None), (dates[7], None)],
    ]
    pairs_df = pairing.pair_by_position(
        pairing.compute_page_offsets(parsed(spark, *map(review_page, reviews_by_page)))
    )
    expected = [
        (1, dates[1], "a", 1, 1),
        (2, dates[2], "b", 1, 1),
        (3, dates[4], "c", 2, 2),
        (4, dates[5], "e", 2, 3),
        (5, dates[6], "f", 3, 3),
    ]
    assert_rows_equal(pairs_df.drop("product_id", "crawled_at"), expected)


def test_parse_pages_supports_custom_layout(spark):
    layout = PageLayout(
        block=("P", "opinion"),
        label=("time", None),
        featured_labels=0,
        date_forms=[DAY_FIRST],
    )
    page_df = parsed(
        spark, "<time>5 March 2022</time><p class=opinion>Faint</p>", layout=layout
    )
    pairs_df = pairing.pair_by_position(pairing.compute_page_offsets(page_df))
    assert_rows_equal(
        pairs_df.select("review_date", "review"), [(day("2022-03-05"), "Faint")]
    )
