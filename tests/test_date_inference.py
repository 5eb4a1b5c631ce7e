"""Tests for date format inference."""

import random
import re
from collections import Counter
from contextlib import suppress
from datetime import date, timedelta

from cotrend.functions.date_readings import date_readings
from cotrend.jobs.outcome import Outcome
from cotrend.jobs.reviews import load_reviews
from cotrend.operators.date_orders import infer_dates
from cotrend.operators.pages import PageLayout
from tests.awkward import REVIEW_BLOCK_TAG, DATE_LABEL_TAG, review_page
from tests.support import assert_rows_equal, day, create_df, parse_timestamp

MARCH_5 = day("2021-03-05")
MAY_3 = day("2021-05-03")
UNAMBIGUOUS_DATES = [
    "Reviewed in Nowhere on March 5, 2021",
    "on 5 March 2021.",
    "(Mar 5th, 2021)",
    "MAR. 05 2021",
    "the 5th of march, 2021",
    "05-Mar-2021",
    "5.\u00a0March\u00a02021",
    "2021-03-05T10:00",
    "2021/3/5",
]
INVALID_DATES = [
    "",
    "February 30, 2021",
    "31/31/2021",
    "1.5.3.2021",
    "5/3/20211",
    "x5/3/2021",
    "5/3-2021",
    "Marc 5, 2021",
]


def reference_date_inference(date_strings: list[str]) -> list[tuple[date, bool]]:
    """Parse one crawl's numeric dates by majority vote on day/month order, flagging those that remain ambiguous."""
    candidates = [{} for _ in date_strings]
    for dates_by_order, text in zip(candidates, date_strings):
        first, second, year = map(int, re.findall(r"\d+", text))
        for order, parts in {"month": (first, second), "day": (second, first)}.items():
            with suppress(ValueError):
                dates_by_order[order] = date(year, *parts)
    votes = Counter(
        order
        for dates_by_order in candidates
        if len(dates_by_order) == 1
        for order in dates_by_order
    )
    inferred_order = "day" if votes["day"] > votes["month"] else "month"
    is_tie = votes["day"] == votes["month"]
    return [
        (
            dates_by_order.get(inferred_order) or max(dates_by_order.values()),
            is_tie and len(set(dates_by_order.values())) == 2,
        )
        for dates_by_order in candidates
    ]


def test_supported_date_formats(spark):
    expected = dict.fromkeys(UNAMBIGUOUS_DATES, [(MARCH_5, MARCH_5)]) | dict.fromkeys(
        [*INVALID_DATES, "0000-01-01"], []
    )
    expected |= {
        "3/5/2021": [(MARCH_5, MAY_3)],
        "edited 25.03.2021, 3-25-2021": [(None, day("2021-03-25"))],
    }
    expected["edited 25.03.2021, 3-25-2021"].append((day("2021-03-25"), None))
    labels_df = create_df(spark, "label string", [(label,) for label in expected])
    actual = labels_df.select("label", date_readings(labels_df.label)).collect()
    assert {
        label: list(map(tuple, candidates)) for label, candidates in actual
    } == expected


def test_date_order_is_inferred_per_source(spark):
    rng, rows = random.Random(2), [(0, None), (0, "no date")]
    expected = [(*row, None, False) for row in rows]
    for source in range(300):
        sample_dates = [
            day("2021-01-01") + timedelta(rng.randrange(365))
            for _ in range(rng.randint(1, 4))
        ]
        labels = [
            sample_date.strftime(rng.choice(["%d.%m.%Y", "%m/%d/%Y"]))
            for sample_date in sample_dates
        ]
        labels += labels[: rng.randrange(2)]
        rows += [(source, label) for label in labels]
        expected += [
            (source, label, *result)
            for label, result in zip(labels, reference_date_inference(labels))
        ]
    assert 10 < sum(row[-1] for row in expected) < 300
    assert_rows_equal(
        infer_dates(create_df(spark, "source int, label string", rows), ["source"]),
        expected,
    )


def test_load_reviews_infers_dates_when_enabled_and_reports_ambiguous_crawls(
    spark, warehouse
):
    crawled_at = parse_timestamp("2021-06-07T05:01")
    labels = {
        (1, 1): "05/03/2021",
        (1, 9): "25/02/2021",
        (2, 1): "05/03/2021",
        (3, 1): "5 March 2021",
    }
    html = {
        key: f"{review_page([])}{DATE_LABEL_TAG}Reviewed on {text}</span>{REVIEW_BLOCK_TAG}text</div>"
        for key, text in labels.items()
    }
    pages_df = create_df(
        spark,
        "review_pages",
        [(key[0], crawled_at, key[1], 200, page) for key, page in html.items()],
    )
    assert load_reviews(warehouse, pages_df) == Outcome(0)
    assert load_reviews(
        warehouse, pages_df, layout=PageLayout(infer_dates=True)
    ) == Outcome(4, {"undecided_crawl": 1})
    assert_rows_equal(
        warehouse.table("reviews").read().select("product_id", "review_date"),
        [(1, "2021-03-05"), (1, "2021-02-25"), (2, "2021-05-03"), (3, "2021-03-05")],
    )
    assert_rows_equal(
        warehouse.table("undecided_crawls").read(), [(2, crawled_at, 0, 0, 1)]
    )
