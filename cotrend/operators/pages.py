"""Parse landed HTML review pages. A crawl is the set of pages with the same product and crawl time."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrend.defaults import (
    DATE_LABEL_SELECTOR,
    FEATURED_LABEL_COUNT,
    REVIEW_BLOCK_SELECTOR,
)
from cotrend.functions.date_readings import resolve_dates, date_readings
from cotrend.functions.dates import MONTH_FIRST, DateFormat, dates_in_text
from cotrend.functions.html import Selector, element_texts
from cotrend.functions.text import extract_content_lines
from cotrend.operators.columns import with_columns_evaluated_once
from cotrend.operators.date_orders import with_date_order
from cotrend.session import configure_arrow_batch_size
from cotrend.sources.folders import materialize

CRAWL_KEYS = ("product_id", "crawled_at")
PAGE_KEYS = (*CRAWL_KEYS, "page_no")


@dataclass(frozen=True)
class PageLayout:
    """Selectors and date formats for parsing a site's review pages.

    If ``infer_dates`` is set, any common format is parsed instead of ``date_forms``, and day-first or
    month-first order is inferred by majority vote over each crawl's labels.
    """

    block: Selector = REVIEW_BLOCK_SELECTOR
    label: Selector = DATE_LABEL_SELECTOR
    featured_labels: int = FEATURED_LABEL_COUNT
    date_forms: Sequence[DateFormat] = (MONTH_FIRST,)
    infer_dates: bool = False


def _filter_by_selector(elements: Column, index: int) -> Column:
    return F.filter(elements, lambda element: element["selector"] == index)


def explode_with_position(
    rows: DataFrame,
    keys: Sequence[str],
    items: Column | str,
    position_col: str,
    item: str,
) -> DataFrame:
    """Explode the array ``items`` into one row per element, with its 1-based position."""
    exploded = rows.select(*keys, F.posexplode(items).alias(position_col, item))
    return exploded.withColumn(position_col, F.col(position_col) + 1)


def extract_selector_texts(
    pages: DataFrame, keys: Sequence[str], selectors: Mapping[str, Selector]
) -> DataFrame:
    """Extract the text of every element in the ``html`` column that matches one of the named ``selectors``."""
    configure_arrow_batch_size(pages.sparkSession)
    extracted = pages.select(
        *keys, element_texts(F.col("html"), list(selectors.values())).alias("elements")
    )
    by_selector = [
        F.struct(
            F.lit(name).alias("selector"),
            _filter_by_selector(F.col("elements"), index)["text"].alias("texts"),
        )
        for index, name in enumerate(selectors)
    ]
    texts = extracted.select(*keys, F.inline(F.array(*by_selector)))
    return explode_with_position(
        texts, [*keys, "selector"], "texts", "element_no", "text"
    )


def is_failed_page() -> Column:
    """Return a predicate matching pages with no HTML, no HTTP status or an error status."""
    return (
        F.col("html").isNull()
        | F.col("http_status").isNull()
        | (F.col("http_status") >= 400)
    )


def extract_elements(pages: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Extract each page's review blocks and date labels as ``elements``, with a ``failed`` flag. No HTML is shuffled."""
    configure_arrow_batch_size(pages.sparkSession)
    elements = element_texts(F.make_valid_utf8("html"), [layout.block, layout.label])
    return pages.select(
        *PAGE_KEYS, is_failed_page().alias("failed"), elements.alias("elements")
    )


def _non_featured_labels(elements: Column, layout: PageLayout) -> Column:
    return F.slice(
        _filter_by_selector(elements, 1)["text"],
        layout.featured_labels + 1,
        F.size(elements),
    )


def parse_label_dates(elements: Column, layout: PageLayout) -> Column:
    """Parse the dates in a page's non-featured labels using the layout's ``date_forms``."""
    labels = _non_featured_labels(elements, layout)
    return F.flatten(
        F.transform(labels, lambda label: dates_in_text(label, layout.date_forms))
    )


def label_date_candidates(labels: Column) -> Column:
    """Return the ``date_readings`` of all ``labels`` as one flattened array."""
    return F.flatten(F.transform(labels, date_readings))


def parse_pages(pages: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Extract and parse the elements of landed pages. See ``parse_elements`` for the output columns."""
    return parse_elements(extract_elements(pages, layout), layout)


def parse_elements(
    extracted: DataFrame, layout: PageLayout = PageLayout()
) -> DataFrame:
    """Deduplicate pages and parse their elements into the columns below. Spark prunes any that are unused.

    - ``copies``, ``failed``: the number of landed copies of the page, and whether the request failed.
    - ``blocks``: each review block's ``text``, and the ``review_date`` of the label immediately before it.
    - ``labels``, ``listed_labels``: the text of all date labels, and of the non-featured ones.
    - ``text``, ``lines``: the concatenated text of all blocks, and its content lines.
    - ``label_dates``, ``dates``: the dates in the non-featured labels, nested per label and flattened.
    """
    deduplicated = extracted.groupBy(*PAGE_KEYS).agg(
        F.count("*").alias("copies"),
        F.first("failed").alias("failed"),
        F.first("elements").alias("elements"),
    )
    elements = F.col("elements")
    if layout.infer_dates:
        deduplicated = with_date_order(
            materialize(deduplicated),
            CRAWL_KEYS,
            label_date_candidates(_non_featured_labels(elements, layout)),
            PAGE_KEYS,
        )

    def parse_dates(label: Column) -> Column:
        if layout.infer_dates:
            return resolve_dates(date_readings(label), F.col("day_first"))
        return dates_in_text(label, layout.date_forms)

    def with_label_date(element: Column, index: Column) -> Column:
        previous = F.get(elements, index - 1)
        label = F.when(
            (element["selector"] == 0) & (previous["selector"] == 1), previous["text"]
        )
        return element.withField("review_date", F.get(parse_dates(label), 0))

    return (
        deduplicated.withColumn(
            "blocks", _filter_by_selector(F.transform(elements, with_label_date), 0)
        )
        .withColumn("text", F.array_join(_filter_by_selector(elements, 0)["text"], ""))
        .withColumn("labels", _filter_by_selector(elements, 1)["text"])
        .withColumn("listed_labels", _non_featured_labels(elements, layout))
        .withColumn("label_dates", F.transform("listed_labels", parse_dates))
        .withColumns(
            {
                "lines": extract_content_lines(F.col("text")),
                "dates": F.flatten("label_dates"),
            }
        )
        .drop("elements", "day_first")
    )


def with_line_count(pages: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Add ``num_lines``, the number of review lines in each row's ``html``."""
    configure_arrow_batch_size(pages.sparkSession)
    text = F.array_join(element_texts(F.col("html"), [layout.block])["text"], "")
    return pages.withColumn("num_lines", F.size(extract_content_lines(text)))


def explode_review_lines(parsed: DataFrame) -> DataFrame:
    """Return one row per review line of each page."""
    return explode_with_position(parsed, PAGE_KEYS, "lines", "line_no", "review")


def explode_review_dates(parsed: DataFrame) -> DataFrame:
    """Return one row per date on each page, with its label's position among all of the page's labels."""
    parsed = with_columns_evaluated_once(
        parsed, label_dates=F.col("label_dates"), label_count=F.size("labels")
    )
    first_label_no = F.col("label_count") - F.size("label_dates") + 1

    def with_label_no(dates: Column, index: Column) -> Column:
        label_no = (first_label_no + index).alias("label_no")
        return F.transform(
            dates,
            lambda review_date: F.struct(label_no, review_date.alias("review_date")),
        )

    date_structs = F.flatten(F.transform("label_dates", with_label_no))
    return explode_with_position(
        parsed, PAGE_KEYS, date_structs, "date_no", "found"
    ).select(*PAGE_KEYS, "date_no", "found.*")


def summarize_crawl_health(parsed: DataFrame) -> DataFrame:
    """Count each crawl's missing, failed and empty pages, and those with mismatched line and date counts."""
    pages = with_columns_evaluated_once(
        parsed, line_count=F.size("lines"), dates=F.col("dates")
    )
    succeeded = ~F.col("failed")
    return pages.groupBy(*CRAWL_KEYS).agg(
        F.sum("copies").alias("landed_rows"),
        F.count("*").alias("pages"),
        (
            F.greatest(F.max("page_no"), F.lit(0)) - F.count_if(F.col("page_no") >= 1)
        ).alias("missing_pages"),
        F.count_if("failed").alias("failed_pages"),
        F.count_if(succeeded & (F.col("line_count") == 0)).alias("empty_pages"),
        F.count_if(succeeded & (F.col("line_count") != F.size("dates"))).alias(
            "uneven_pages"
        ),
        F.min(F.array_min("dates")).alias("oldest_date"),
        F.max(F.array_max("dates")).alias("newest_date"),
    )
