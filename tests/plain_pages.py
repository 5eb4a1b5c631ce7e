"""Unoptimized reference implementation of the page operators, built on the standard library HTML parser."""

import re
from collections import defaultdict
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import date, datetime
from html.parser import HTMLParser

from cotrend.defaults import (
    DATE_LABEL_SELECTOR,
    EMOJI_RANGES,
    MEDIA_PLACEHOLDER,
    REVIEW_BLOCK_SELECTOR,
    START_DATE,
)
from tests.support import read_input_rows


@dataclass
class Element:
    tag: str
    css_class: str | None
    text: str = ""


class ElementParser(HTMLParser):
    """Collect all elements of a page in document order, each with its descendant text."""

    def __init__(self, html: str | None):
        super().__init__()
        self.all, self.open = [], []
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.all.append(Element(tag, dict(reversed(attrs)).get("class")))
        if tag not in ("br", "img", "meta", "hr"):
            self.open.append(self.all[-1])

    def handle_endtag(self, tag):
        indices = [
            index for index, element in enumerate(self.open) if element.tag == tag
        ]
        if indices:
            del self.open[indices[-1] :]

    def handle_data(self, data):
        if not self.cdata_elem:
            for element in self.open:
                element.text += data


def extract_lines(text: str) -> list[str]:
    return [
        line
        for line in map(str.strip, text.split("\n"))
        if line not in ("", MEDIA_PLACEHOLDER)
    ]


def extract_dates(label: str) -> list[date]:
    dates = []
    for date_str in re.findall(
        r"(?<![A-Za-z0-9])[A-Z][a-z]+ [0-9]{1,2}, [0-9]{4}(?![A-Za-z0-9])", label
    ):
        with suppress(ValueError):
            dates.append(datetime.strptime(date_str, "%B %d, %Y").date())
    return dates


def remove_emoji(text: str) -> str:
    return "".join(
        char
        for char in text
        if not any(low <= ord(char) <= high for low, high in EMOJI_RANGES)
    )


def parse_strict_iso_date(text: str | None) -> date | None:
    with suppress(ValueError, TypeError):
        return (
            date.fromisoformat(text)
            if date.fromisoformat(text).isoformat() == text
            else None
        )


@dataclass
class Page:
    number: int
    failed: bool
    copies: int = 0
    labels: list[str] = field(default_factory=list)
    blocks: list[tuple[date | None, str]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(text for _, text in self.blocks)

    @property
    def lines(self) -> list[str]:
        return extract_lines(self.text)

    @property
    def dates(self) -> list[date]:
        return [day for label in self.labels[2:] for day in extract_dates(label)]


def parse_page(page_number: int, status: int | None, html: str | None) -> Page:
    page = Page(page_number, html is None or status is None or status >= 400)
    current_label = ""
    for element in ElementParser(html).all:
        if (element.tag, element.css_class) == DATE_LABEL_SELECTOR:
            current_label = element.text
            page.labels.append(element.text)
        elif (element.tag, element.css_class) == REVIEW_BLOCK_SELECTOR:
            page.blocks.append(
                (next(iter(extract_dates(current_label)), None), element.text)
            )
            current_label = ""
    return page


def read_crawls(data_dir: str) -> dict[tuple[int, datetime], list[Page]]:
    """Return each crawl's deduplicated pages in page order, with crawls sorted by product and crawl time."""
    crawls = defaultdict(dict)
    for product_id, crawled_at, page_number, status, html in sorted(
        read_input_rows(data_dir, "review_pages"), key=lambda row: row[:3]
    ):
        crawls[product_id, crawled_at].setdefault(
            page_number, parse_page(page_number, status, html)
        ).copies += 1
    return {crawl_key: list(pages.values()) for crawl_key, pages in crawls.items()}


def read_watermarks(data_dir: str | None) -> dict[int, date]:
    watermarks = defaultdict(lambda: START_DATE)
    for product_id, date_str, *_ in (
        read_input_rows(data_dir, "reviews") if data_dir else []
    ):
        watermarks[product_id] = max(
            watermarks[product_id], parse_strict_iso_date(date_str) or START_DATE
        )
    return watermarks


def pair_by_position(pages: list[Page]) -> list[tuple[date, str, int, int]]:
    """Pair lines with dates in FIFO order across pages, dropping dates when no unpaired line is available."""
    queue, pairs = [], []
    for page in pages:
        queue += [(line, page.number) for line in page.lines]
        pairs += [(day, *queue.pop(0), page.number) for day in page.dates if queue]
    return pairs


def block_pairs(pages: list[Page]) -> list[tuple[int, int, date | None, str]]:
    return [
        (page.number, block_number, day, remove_emoji(" ".join(extract_lines(text))))
        for page in pages
        for block_number, (day, text) in enumerate(page.blocks, 1)
        if extract_lines(text)
    ]


def needed_pages(
    pages: list[Page], crawled_at: datetime, watermark: date
) -> list[Page]:
    stop_page = min(
        (page.number for page in pages if page.dates and page.dates[-1] <= watermark),
        default=pages[-1].number,
    )
    return [
        page
        for page in pages
        if page.number <= stop_page and crawled_at.date() > watermark
    ]


def reference_loaded_reviews(
    crawls: dict[tuple[int, datetime], list[Page]], watermarks: dict[int, date]
) -> list[tuple]:
    rows = []
    for (product_id, crawled_at), pages in crawls.items():
        watermark = max(
            [
                watermarks[product_id],
                *(
                    day
                    for row_product_id, day, *_ in rows
                    if row_product_id == product_id
                ),
            ]
        )
        pairs = pair_by_position(needed_pages(pages, crawled_at, watermark))
        rows += [
            (product_id, day, remove_emoji(line), crawled_at)
            for day, line, *_ in pairs
            if day > watermark
        ]
    return rows


def whole_crawls(
    crawls: dict[tuple[int, datetime], list[Page]], watermarks: dict[int, date]
) -> tuple[list, list, list]:
    """Return the crawl statuses, loaded reviews and missing pages, assuming all crawls have finished."""
    crawl_statuses = []
    reviews = []
    missing_pages = []
    for (product_id, crawled_at), pages in crawls.items():
        watermark, fetched_pages = watermarks[product_id], [
            page for page in pages if not page.failed
        ]
        stop_page = min(
            (
                page.number
                for page in fetched_pages
                if page.dates and page.dates[-1] <= watermark
            ),
            default=pages[-1].number,
        )
        missing_numbers = (
            set(range(1, stop_page + 1)) - {page.number for page in fetched_pages}
            if crawled_at.date() > watermark
            else set()
        )
        status = (
            "skipped"
            if crawled_at.date() <= watermark
            else "held" if missing_numbers else "loaded"
        )
        rows = (
            reference_loaded_reviews(
                {(product_id, crawled_at): fetched_pages}, watermarks
            )
            if status == "loaded" and fetched_pages
            else []
        )
        watermarks[product_id] = max([watermark, *(day for _, day, *_ in rows)])
        crawl_statuses.append(
            (
                product_id,
                crawled_at,
                status,
                len(missing_numbers),
                len(rows),
                watermarks[product_id],
            )
        )
        reviews += [
            (product_id, day.isoformat(), *rest) for product_id, day, *rest in rows
        ]
        missing_pages += [
            (product_id, crawled_at, page_number) for page_number in missing_numbers
        ]
    return crawl_statuses, reviews, missing_pages
