"""Standalone queries for each step of the case and review loads, to trace where a row was changed or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrend.functions import text
from cotrend.functions.dates import dates_in_text
from cotrend.operators.marks import get_stored_watermarks, with_watermarks
from cotrend.operators.pages import CRAWL_KEYS, PAGE_KEYS, explode_with_position
from cotrend.operators.pairing import (
    explode_crawl_dates,
    explode_crawl_lines,
    compute_page_offsets,
)
from cotrend.operators.payloads import (
    check_payloads,
    get_latest_histories,
    explode_valid_entries,
)
from cotrend.operators.reviews import PRODUCT_KEYS, drop_blank_reviews
from cotrend.plans.shared import parsed_pages
from cotrend.plans.tables import union_with_table_name
from cotrend.sources.inputs import Inputs
from cotrend.sources.warehouse import CORE_TABLES, Warehouse


def _read_checked_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_payloads(Inputs(spark, data_dir).read_for_parsing("case_payloads"))


def json_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the country, population and date count from the ``All`` object of each valid payload."""
    valid_payloads = _read_checked_payloads(spark, data_dir).filter("verdict = 'ok'")
    metadata = F.from_json("body", "All struct<country: string, population: bigint>")[
        "All"
    ]
    return valid_payloads.withColumn("about", metadata).select(
        "payload_id", "about.*", F.size("entries").alias("dates")
    )


def map_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid payloads into one row per entry, regardless of key. Non-integer values become null."""
    return _read_checked_payloads(spark, data_dir).select(
        "payload_id", F.inline("entries")
    )


def json_payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date and case total in the valid payloads, before watermark filtering."""
    return explode_valid_entries(_read_checked_payloads(spark, data_dir))


def html_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct landed page with its copy count, failure flag, and block and label counts."""
    pages = parsed_pages(Inputs(spark, data_dir))
    return pages.select(
        *PAGE_KEYS,
        "copies",
        "failed",
        F.size("blocks").alias("blocks"),
        F.size("labels").alias("labels")
    )


def run_date_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag crawls whose run date is after the product's watermark. The load skips all other crawls."""
    inputs = Inputs(spark, data_dir)
    watermarks = get_stored_watermarks(
        inputs.read("reviews"), PRODUCT_KEYS, "review_date"
    )
    crawls = with_watermarks(
        inputs.read("review_pages").select(*CRAWL_KEYS).distinct(),
        watermarks,
        PRODUCT_KEYS,
        CRAWL_KEYS,
    )
    return crawls.withColumn("is_due", F.to_date("crawled_at") > F.col("mark"))


def html_review_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text of every review block."""
    return explode_with_position(
        parsed_pages(Inputs(spark, data_dir)),
        PAGE_KEYS,
        "blocks.text",
        "block_no",
        "text",
    )


def join_split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page's concatenated blocks into lines, before stripping and filtering."""
    return explode_with_position(
        parsed_pages(Inputs(spark, data_dir)),
        PAGE_KEYS,
        F.split("text", "\n"),
        "line_no",
        "line",
    )


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the review lines from each crawl's pages into one numbered sequence, keeping duplicates."""
    return explode_crawl_lines(
        compute_page_offsets(parsed_pages(Inputs(spark, data_dir)))
    )


def html_date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text of every date label."""
    return explode_with_position(
        parsed_pages(Inputs(spark, data_dir)), PAGE_KEYS, "labels", "label_no", "label"
    )


def skip_leading_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's date labels, skipping the leading ones that belong to featured reviews."""
    return explode_with_position(
        parsed_pages(Inputs(spark, data_dir)),
        PAGE_KEYS,
        "listed_labels",
        "position",
        "label",
    )


def dates_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all dates from each date label."""
    labels = html_date_labels(spark, data_dir)
    return explode_with_position(
        labels,
        [*PAGE_KEYS, "label_no"],
        dates_in_text(F.col("label")),
        "date_no",
        "review_date",
    )


def trim_surplus_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's dates, truncated after each page to the cumulative line count."""
    return explode_crawl_dates(
        compute_page_offsets(parsed_pages(Inputs(spark, data_dir)))
    )


def _read_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read("reviews").drop("loaded_at")


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews with leading and trailing whitespace removed."""
    return _read_review_texts(spark, data_dir).withColumn(
        "review", text.strip_text(F.col("review"))
    )


def drop_blank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stripped reviews, excluding empty strings and media placeholders."""
    return drop_blank_reviews(_read_review_texts(spark, data_dir))


def remove_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews with emoji removed."""
    return _read_review_texts(spark, data_dir).withColumn(
        "review", text.remove_emoji(F.col("review"))
    )


def _count_table_rows(warehouse: Warehouse) -> DataFrame:
    existing_tables = [name for name in CORE_TABLES if warehouse.table(name).exists()]
    return union_with_table_name(
        {
            name: warehouse.table(name).read().agg(F.count("*").alias("stored_rows"))
            for name in existing_tables
        }
    )


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the weekly job's four tables, seeded with the stored history, and return their row counts."""
    return _count_table_rows(Warehouse.scratch(Inputs(spark, data_dir), *CORE_TABLES))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full review table as exposed to jobs and SQL queries."""
    return Warehouse.scratch(Inputs(spark, data_dir), "reviews").table("reviews").read()


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the case table, as for a reload, and return the row counts of the remaining tables."""
    warehouse = Warehouse.scratch(Inputs(spark, data_dir), *CORE_TABLES)
    warehouse.table("daily_cases").drop()
    return _count_table_rows(warehouse)


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each area's latest history in full, restating dates already stored, and return the case table."""
    table = Warehouse.scratch(Inputs(spark, data_dir), "daily_cases").table(
        "daily_cases"
    )
    table.append(get_latest_histories(_read_checked_payloads(spark, data_dir)))
    return table.read()
