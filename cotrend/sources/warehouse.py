"""Definitions of the tables that the jobs maintain, and SQL access to them."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cotrend.functions.moments import MOMENTS_SCHEMA
from cotrend.sources.catalog import CatalogTable
from cotrend.sources.folders import HadoopFolder, create_scratch_folder
from cotrend.sources.inputs import SCHEMAS, Inputs
from cotrend.sources.tables import Table

_COUNTS_SCHEMA = "product_id bigint, review_date date, num_negative_reviews bigint, num_no_scent_reviews bigint"
_WEEKLY_SCHEMA = "product_id bigint, week date, num_no_scent_reviews bigint, number_of_cases_weekly bigint, correlation_coeff double"
_PRODUCT_DAY_KEY = ("product_id", "review_date")
_CRAWL_SCHEMA = "product_id bigint, crawled_at timestamp_ntz"
_FILES_SCHEMA = (
    "path string, bytes bigint, modified_at timestamp, landed_on date, series_id bigint, encoding string,"
    " damaged boolean"
)
_CASE_TOTAL_FIELDS = "loaded_at: timestamp_ntz, number_of_cases: bigint"

# The weekly job's tables, in load order.
CORE_TABLES = ("daily_cases", "reviews", "daily_counts", "weekly_correlation")

# Catalog names of the core tables.
SQL_NAMES = dict(zip(CORE_TABLES, ("daily_cases", "reviews", "daily_counts", "weekly")))
NAMING_FILE = "_naming.json"

# Series key, date and value columns of the tables that store dates as strings.
LOADED_TABLES = {
    "daily_cases": ("area_id", "obs_date", "number_of_cases"),
    "reviews": ("product_id", "review_date", "review"),
}

# Watermark column of each table that only grows. The watermarks are stored in <name>_marks.
WATERMARK_COLUMNS = {
    "daily_cases": "obs_date",
    "reviews": "review_date",
    "case_weeks": "week",
    "counts_by_load": "review_date",
    "live_new_cases": "obs_date",
}

# Each table's schema, optionally followed by its primary key, partition date column and state columns.
TABLES = {
    "daily_cases": (SCHEMAS["daily_cases"], (), "obs_date"),
    "reviews": (SCHEMAS["reviews"], (), "review_date"),
    "daily_counts": (_COUNTS_SCHEMA, _PRODUCT_DAY_KEY, "review_date"),
    "weekly_correlation": (
        _WEEKLY_SCHEMA,
        ("product_id", "week"),
        "week",
        f"moments {MOMENTS_SCHEMA}",
    ),
    "latest_weeks": (f"{_WEEKLY_SCHEMA}, moments {MOMENTS_SCHEMA}",),
    "case_weeks": (
        f"area_id bigint, week date, opening struct<earliness: int, {_CASE_TOTAL_FIELDS}>, closing struct<lateness: int, {_CASE_TOTAL_FIELDS}>,"
        " reported_days int, total bigint, number_of_cases_weekly bigint",
        ("area_id", "week"),
        "week",
    ),
    "flagged_days": (
        "product_id bigint, review_date date, num_no_scent_reviews bigint",
        _PRODUCT_DAY_KEY,
        "review_date",
    ),
    "product_areas": ("product_id bigint, area_id bigint", ("product_id",)),
    "daily_cases_files": (_FILES_SCHEMA,),
    "reviews_files": (_FILES_SCHEMA,),
    "open_pages": (
        f"{_CRAWL_SCHEMA}, page_no int, elements array<struct<selector: int, text: string>>, mark date, ended boolean",
    ),
    "crawl_log": (
        f"{_CRAWL_SCHEMA}, status string, missing_pages bigint, rows_appended bigint, mark_after date,"
        " pages_to_fetch array<struct<first_page: int, last_page: int>>, is_open boolean",
        ("product_id", "crawled_at"),
        "crawled_at",
    ),
    "undecided_crawls": (
        f"{_CRAWL_SCHEMA}, month_first_votes bigint, day_first_votes bigint, ambiguous_dates bigint",
        ("product_id", "crawled_at"),
    ),
    "daily_cases_marks": ("area_id bigint, mark date", ("area_id",)),
    "reviews_marks": ("product_id bigint, mark date", ("product_id",)),
    "case_weeks_marks": ("area_id bigint, mark date", ("area_id",)),
    "counts_by_load_marks": ("product_id bigint, mark date", ("product_id",)),
    "live_new_cases_marks": (
        "area_id bigint, mark date, number_of_cases bigint",
        ("area_id",),
    ),
    "counts_by_load": (
        f"{_COUNTS_SCHEMA}, loaded_at timestamp_ntz",
        _PRODUCT_DAY_KEY,
        "review_date",
    ),
    "case_revisions": (
        "area_id bigint, obs_date date, version int, number_of_cases bigint,"
        " valid_from timestamp_ntz, valid_to timestamp_ntz, revision bigint",
        ("area_id", "obs_date", "version"),
    ),
    "typed_daily_cases": (
        "area_id bigint, obs_date date, number_of_cases bigint, loaded_at timestamp_ntz",
        (),
    ),
    "typed_reviews": (
        "product_id bigint, review_date date, review string, loaded_at timestamp_ntz",
        (),
    ),
    "rejected_daily_cases": (f"{SCHEMAS['daily_cases']}, reason string", ()),
    "rejected_reviews": (f"{SCHEMAS['reviews']}, reason string", ()),
    "rejected_payloads": (
        f"{SCHEMAS['case_payloads']}, verdict string",
        ("payload_id",),
    ),
    "complaint_model": ("slot int, weight double", ()),
    "scored_reviews": (
        "product_id bigint, review_date date, review string, probability double, predicted boolean",
        (),
    ),
    "classified_correlation": (
        "area_id bigint, week date, num_negative_reviews bigint, num_complaints bigint,"
        " number_of_cases_weekly bigint, correlation_coeff double",
        ("area_id", "week"),
    ),
    "nowcast_backtest": (
        "area_id bigint, week date, actual bigint, baseline double, nowcast double",
        ("area_id", "week"),
    ),
    "nowcast_errors": (
        "area_id bigint, weeks bigint, baseline_error double, nowcast_error double",
        ("area_id",),
    ),
    "live_daily_counts": (
        f"{_COUNTS_SCHEMA}, last_loaded_at timestamp_ntz",
        _PRODUCT_DAY_KEY,
    ),
    "live_new_cases": (
        "area_id bigint, obs_date date, number_of_cases bigint, new_cases bigint, loaded_at timestamp_ntz",
        ("area_id", "obs_date"),
    ),
}


class Warehouse:
    """A folder with one subfolder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, inputs: Inputs, *table_names: str) -> "Warehouse":
        """Create a temporary warehouse, deleted on application exit, with the given tables seeded from ``inputs``."""
        warehouse = cls(inputs.spark, create_scratch_folder(inputs.spark))
        warehouse.create_tables(inputs, *table_names)
        return warehouse

    def table(self, name: str) -> Table:
        folder = HadoopFolder(self.spark, self.root)
        if name in SQL_NAMES and folder.has(NAMING_FILE):
            return self._named_table(name, **json.loads(folder.read_text(NAMING_FILE)))
        return Table(self.spark, f"{self.root}/{name}", *TABLES[name])

    def _named_table(self, name: str, namespace: str, buckets: int) -> CatalogTable:
        return CatalogTable(
            namespace,
            SQL_NAMES[name],
            buckets,
            self.spark,
            f"{self.root}/{name}",
            *TABLES[name],
        )

    def name_tables(self, namespace: str, buckets: int | None = None) -> list[str]:
        """Register the weekly job's four tables in the catalog under ``namespace`` and return their names.

        The configuration is persisted, so later writes keep the catalog up to date. In a session with
        an empty catalog, this call or any job registers the tables again without reading any rows.
        The daily counts and weekly tables are bucketed by product, and their existing rows are
        rewritten once. The default is one bucket per cluster core.
        """
        folder = HadoopFolder(self.spark, self.root)
        catalog_config = {
            "namespace": namespace,
            "buckets": buckets or self.spark.sparkContext.defaultParallelism,
        }
        if not folder.has(NAMING_FILE):
            for name in CORE_TABLES:
                self._named_table(name, **catalog_config).claim_names()
            folder.write_text(NAMING_FILE, json.dumps(catalog_config))
        saved_config = json.loads(folder.read_text(NAMING_FILE))
        if saved_config["namespace"] != namespace or buckets not in (
            None,
            saved_config["buckets"],
        ):
            raise ValueError(
                f"The tables in {self.root} already have the naming {saved_config}"
            )
        for table in map(self.table, CORE_TABLES):
            if table.exists():
                table.create()
        return [f"{namespace}.{name}" for name in SQL_NAMES.values()]

    def create_tables(self, inputs: Inputs, *table_names: str) -> None:
        """Create the given tables if missing, seeding each from the input table of the same name, if any."""
        if not HadoopFolder(self.spark, inputs.folder).has(""):
            raise FileNotFoundError(f"There is no input folder at {inputs.folder}")
        for name in table_names:
            self.table(name).create(inputs.path(name) if inputs.has(name) else None)

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run ``query`` with the warehouse tables registered as temporary views.

        ``parameters`` are bound as values to named markers such as ``:mark``, which prevents SQL injection.
        """
        for name in HadoopFolder(self.spark, self.root).names():
            if name in TABLES and self.table(name).exists():
                self.table(name).read().createOrReplaceTempView(name)
            elif name in TABLES:
                self.spark.catalog.dropTempView(name)
        return self.spark.sql(query, args=dict(parameters or {}))
