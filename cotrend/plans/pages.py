"""Queries on landed HTML pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrend.jobs.crawls import load_whole_crawls, pages_to_fetch
from cotrend.jobs.reviews import load_reviews, merge_reviews
from cotrend.operators import cutoff, pages, pairing
from cotrend.operators.marks import get_stored_watermarks
from cotrend.operators.reviews import PRODUCT_KEYS
from cotrend.plans.shared import parsed_pages
from cotrend.sources.inputs import Inputs
from cotrend.sources.warehouse import Warehouse

AD_AND_ARTICLE_SELECTORS = {"div.ad": ("div", "ad"), "article": ("article", None)}


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed crawls into the review table and return the appended reviews."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(inputs, "reviews")
    load_reviews(warehouse, inputs.read_for_parsing("review_pages"))
    return (
        warehouse.table("reviews")
        .read_added()
        .withColumn("review_date", F.to_date("review_date"))
    )


def merge_crawled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping crawls into the review table, inserting missing reviews, including late-arriving ones."""
    inputs = Inputs(spark, data_dir)
    return merge_reviews(
        Warehouse.scratch(inputs, "reviews"), inputs.read_for_parsing("review_pages")
    )


def page_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's review lines, excluding blank lines and media placeholders."""
    return pages.explode_review_lines(parsed_pages(Inputs(spark, data_dir)))


def page_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's review dates, excluding those of featured reviews."""
    return pages.explode_review_dates(parsed_pages(Inputs(spark, data_dir)))


def crawl_page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the pages of each crawl that are required to reach the product's watermark."""
    watermarks = get_stored_watermarks(
        Inputs(spark, data_dir).read("reviews"), PRODUCT_KEYS, "review_date"
    )
    return pairing.flag_required_pages(
        pairing.compute_page_offsets(parsed_pages(Inputs(spark, data_dir))), watermarks
    )


def crawl_parsing_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl's landed, parsed and required pages, to show where the crawler over-fetches."""
    inputs = Inputs(spark, data_dir)
    watermarks = get_stored_watermarks(
        inputs.read("reviews"), PRODUCT_KEYS, "review_date"
    )
    return cutoff.parsing_effort(inputs.read_for_parsing("review_pages"), watermarks)


def pages_to_fetch_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only complete crawls and return the page ranges to refetch for incomplete ones."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(inputs, "reviews")
    load_whole_crawls(
        warehouse, inputs.read_for_parsing("review_pages"), ended_before=datetime.max
    )
    return pages_to_fetch(warehouse)


def pair_reviews_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each crawl's n-th date with its n-th review line, as the incremental load does."""
    return pairing.pair_by_position(
        pairing.compute_page_offsets(parsed_pages(Inputs(spark, data_dir)))
    )


def pair_reviews_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each review with its own date label, so media-only and multi-line reviews cannot misalign dates."""
    return pairing.pair_by_block(parsed_pages(Inputs(spark, data_dir)))


def pairing_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error in each crawl's daily counts from pairing by position instead of by block."""
    return pairing.compare_pairing_methods(parsed_pages(Inputs(spark, data_dir)))


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each crawl's missing, failed, empty and uneven pages, to check before advancing a watermark."""
    return pages.summarize_crawl_health(parsed_pages(Inputs(spark, data_dir)))


def html_class_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract advertisement and article text from generic web pages by tag and class."""
    return pages.extract_selector_texts(
        Inputs(spark, data_dir).read_for_parsing("pages"),
        ["page_id"],
        AD_AND_ARTICLE_SELECTORS,
    )
