"""Streaming queries that process all available input and return the resulting table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrend.sources.inputs import Inputs
from cotrend.sources.warehouse import Warehouse
from cotrend.streaming import aggregates, loads


def _create_inputs_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Inputs, Warehouse]:
    inputs = Inputs(spark, data_dir)
    return inputs, Warehouse.scratch(inputs)


def stream_ingest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of response payloads into an empty case table."""
    inputs, warehouse = _create_inputs_and_warehouse(spark, data_dir)
    loads.stream_cases(warehouse, inputs.stream_for_parsing("case_payloads"))
    return (
        warehouse.table("daily_cases")
        .read()
        .withColumn("obs_date", F.to_date("obs_date"))
    )


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of crawled pages into an empty review table."""
    inputs, warehouse = _create_inputs_and_warehouse(spark, data_dir)
    loads.stream_reviews(warehouse, inputs.stream_for_parsing("review_pages"))
    return (
        warehouse.table("reviews")
        .read()
        .withColumn("review_date", F.to_date("review_date"))
    )


def stream_load_whole_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pages, load only crawls that have every page back to their watermark, and return each crawl's status."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(inputs, "reviews")
    loads.stream_whole_crawls(
        warehouse, inputs.stream_for_parsing("review_pages"), ended_before=datetime.max
    )
    return warehouse.table("crawl_log").read().drop("pages_to_fetch", "is_open")


def stream_daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily new cases from a stream of cumulative totals, emitting each day once."""
    inputs, warehouse = _create_inputs_and_warehouse(spark, data_dir)
    loads.stream_new_cases(warehouse, inputs.stream("daily_cases"))
    return warehouse.table("live_new_cases").read()


def stream_daily_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily review counts from a stream, updating earlier days when reviews arrive late."""
    inputs, warehouse = _create_inputs_and_warehouse(spark, data_dir)
    aggregates.stream_daily_counts(warehouse, inputs.stream("reviews"))
    return warehouse.table("live_daily_counts").read()


def stream_weekly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the weekly table from streams of reviews and case totals, regardless of which arrives first."""
    inputs, warehouse = _create_inputs_and_warehouse(spark, data_dir)
    aggregates.stream_weekly(
        warehouse,
        inputs.stream("reviews"),
        inputs.stream("daily_cases"),
        inputs.read("products"),
    )
    return warehouse.table("weekly_correlation").read()
