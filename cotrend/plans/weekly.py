"""Queries that build, publish and report on the weekly correlation table."""

import uuid
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cotrend.defaults import START_DATE
from cotrend.jobs.delivery import export_manifest, export_tables, send_weekly_changes
from cotrend.jobs.headlines import (
    latest_weeks,
    compute_period_correlations,
    save_latest_weeks,
)
from cotrend.jobs.reconciliation import drifted_products
from cotrend.jobs.upkeep import undo_reloads
from cotrend.jobs.weekly import (
    correlate_reviews,
    derive_tables,
    refresh_weekly,
    run_weekly,
    write_weekly,
)
from cotrend.operators import correlation, reports, restatement
from cotrend.operators.reviews import flag_reviews
from cotrend.plans.shared import product_weeks
from cotrend.sources.database import Database
from cotrend.sources.folders import create_scratch_folder
from cotrend.sources.inputs import Inputs
from cotrend.sources.tables import Table
from cotrend.sources.warehouse import CORE_TABLES, LOADED_TABLES, Warehouse

LAST_REFRESH = date(2022, 2, 1)
QUARTER_STARTS = tuple(
    date(2020 + quarter // 4, 1 + 3 * (quarter % 4), 1) for quarter in range(1, 9)
)
HALF_YEAR_STARTS = QUARTER_STARTS[1::2]

# Example query that an analyst might use to validate a run against the catalog tables.
RUN_CHECK_SQL = """
SELECT product_id, coalesce(stored_reviews, 0) AS stored_reviews, coalesce(stored_totals, 0) AS stored_totals,
       coalesce(flagged_daily, 0) AS flagged_daily, coalesce(flagged_weekly, 0) AS flagged_weekly,
       week, correlation_coeff
FROM {products}
LEFT JOIN (SELECT area_id, count(*) AS stored_totals FROM {namespace}.daily_cases GROUP BY area_id) USING (area_id)
LEFT JOIN (SELECT product_id, count(*) AS stored_reviews FROM {namespace}.reviews GROUP BY ALL) USING (product_id)
LEFT JOIN (
    SELECT product_id, sum(num_no_scent_reviews) AS flagged_daily FROM {namespace}.daily_counts GROUP BY product_id
) USING (product_id)
LEFT JOIN (
    SELECT product_id, sum(num_no_scent_reviews) AS flagged_weekly, max(week) AS week,
           max_by(correlation_coeff, week) AS correlation_coeff
    FROM {namespace}.weekly GROUP BY product_id
) USING (product_id)
"""


def weekly_correlation(
    spark: SparkSession, data_dir: str, start: date = START_DATE
) -> DataFrame:
    """Store and return each product's weekly flagged reviews, new cases, and their expanding correlation."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse.scratch(inputs).table("weekly_correlation")
    correlate_reviews(
        table,
        inputs.read("reviews"),
        inputs.read("daily_cases"),
        inputs.read("products"),
        start=start,
    )
    return table.read()


def run_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job end to end from the raw responses and pages, and return the weekly table."""
    warehouse = Warehouse.scratch(Inputs(spark, data_dir))
    run_weekly(spark, data_dir, warehouse.root)
    return warehouse.table("weekly_correlation").read()


def refresh_weekly_correlation(
    spark: SparkSession, data_dir: str, last_refresh: date = LAST_REFRESH
) -> DataFrame:
    """Refresh a weekly table built as of ``last_refresh``, and return each row with the action applied to it."""
    inputs = Inputs(spark, data_dir)
    reviews, cases, products = (
        inputs.read(name) for name in ("reviews", "daily_cases", "products")
    )
    table = Warehouse.scratch(inputs).table("weekly_correlation")
    before_cutoff = restatement.loaded_before(last_refresh)
    write_weekly(
        table,
        flag_reviews(reviews.filter(before_cutoff)),
        cases.filter(before_cutoff),
        products,
    )
    return refresh_weekly(table, flag_reviews(reviews), cases, products)


def _iter_incremental_runs(inputs: Inputs, last_run: date) -> Iterator[Warehouse]:
    """Yield the same warehouse twice: after processing rows loaded before ``last_run``, then after all later rows."""
    warehouse = Warehouse.scratch(inputs)
    before_cutoff = restatement.loaded_before(last_run)
    for load_filter in (before_cutoff, ~before_cutoff):
        for name in LOADED_TABLES:
            warehouse.table(name).create().append(inputs.read(name).filter(load_filter))
        derive_tables(warehouse, inputs.read("products"))
        yield warehouse


def _build_resumed_weekly_table(inputs: Inputs, last_run: date) -> Table:
    """Build the weekly table from rows loaded before ``last_run``, then update it incrementally with later rows."""
    *_, warehouse = _iter_incremental_runs(inputs, last_run)
    return warehouse.table("weekly_correlation")


def _build_latest_weeks_warehouse(inputs: Inputs, last_run: date) -> Warehouse:
    for warehouse in _iter_incremental_runs(inputs, last_run):
        save_latest_weeks(warehouse)
    return warehouse


def resumed_weekly_rows(
    spark: SparkSession, data_dir: str, last_run: date = LAST_REFRESH
) -> DataFrame:
    """Return only the weekly rows written for loads since ``last_run``, computed incrementally from stored moments."""
    return _build_resumed_weekly_table(Inputs(spark, data_dir), last_run).read_added()


def weekly_running_moments(
    spark: SparkSession, data_dir: str, last_run: date = LAST_REFRESH
) -> DataFrame:
    """Derive both series' running means and standard deviations per product and week from incremental moments."""
    moments_df = (
        _build_resumed_weekly_table(Inputs(spark, data_dir), last_run)
        .read(with_state=True)
        .select("product_id", "week", "moments.*")
    )
    return moments_df.selectExpr(
        "product_id",
        "week",
        "pairs AS weeks",
        "mean_x AS mean_reviews",
        "mean_y AS mean_cases",
        "sqrt(sxx / pairs) AS deviation_of_reviews",
        "sqrt(syy / pairs) AS deviation_of_cases",
    )


def latest_weekly_rows(
    spark: SparkSession, data_dir: str, last_run: date = LAST_REFRESH
) -> DataFrame:
    """Return each product's latest weekly row, maintained across runs so the dashboard avoids scanning history."""
    return latest_weeks(
        _build_latest_weeks_warehouse(Inputs(spark, data_dir), last_run)
    ).drop("moments")


def correlation_by_period(
    spark: SparkSession, data_dir: str, borders: Sequence[date] = HALF_YEAR_STARTS
) -> DataFrame:
    """Compute each product's correlation per period (half years by default) from stored end-of-period moments."""
    return compute_period_correlations(
        _build_latest_weeks_warehouse(Inputs(spark, data_dir), LAST_REFRESH), borders
    )


def correlation_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest coefficient as of the start of each quarter, alongside its current restated value."""
    inputs = Inputs(spark, data_dir)
    reviews, cases, products = (
        inputs.read(name) for name in ("reviews", "daily_cases", "products")
    )
    return restatement.as_known(reviews, cases, products, QUARTER_STARTS)


def weekly_table_via_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weekly rows to the session's database, and read them back as a dashboard would."""
    database = Database.from_settings(spark)
    database.publish(
        correlation.expanding(product_weeks(Inputs(spark, data_dir))),
        "weekly_correlation",
    )
    return database.read("weekly_correlation", split_by="product_id")


def _build_pre_ingest_warehouse(
    inputs: Inputs, namespace: str | None = None
) -> Warehouse:
    """Build the weekly job's four tables as they are before the raw responses and pages are ingested."""
    warehouse = Warehouse.scratch(inputs, *CORE_TABLES)
    if namespace:
        warehouse.name_tables(namespace)
    derive_tables(warehouse, inputs.read("products"))
    return warehouse


def send_changes_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weekly rows into a new database table, run the weekly job, sync its changes, and read the table."""
    warehouse = _build_pre_ingest_warehouse(Inputs(spark, data_dir))
    database = Database.from_settings(spark)
    table_name = f"weekly_{uuid.uuid4().hex[:16]}"
    send_weekly_changes(warehouse, database, table_name)
    run_weekly(spark, data_dir, warehouse.root)
    send_weekly_changes(warehouse, database, table_name)
    return database.read(table_name, split_by="product_id")


def database_drift(
    spark: SparkSession, data_dir: str, last_sync: date = LAST_REFRESH
) -> DataFrame:
    """Use checksums to find products whose weekly rows differ from the database copy as of ``last_sync``."""
    inputs = Inputs(spark, data_dir)
    before_cutoff = restatement.loaded_before(last_sync)
    counts = flag_reviews(inputs.read("reviews"))
    cases = inputs.read("daily_cases")
    products = inputs.read("products")
    database = Database.from_settings(spark)
    table_name = f"weekly_{uuid.uuid4().hex[:16]}"
    database.publish(
        correlation.weekly_correlation(
            counts.filter(before_cutoff), cases.filter(before_cutoff), products
        ),
        table_name,
    )
    return drifted_products(weekly_correlation(spark, data_dir), database, table_name)


def plain_sql_over_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Register the four tables in a catalog namespace (a new one by default) and check two runs with plain SQL."""
    inputs = Inputs(spark, data_dir)
    namespace = namespace or f"cotrend_{uuid.uuid4().hex[:16]}"
    run_weekly(spark, data_dir, _build_pre_ingest_warehouse(inputs, namespace).root)
    return spark.sql(
        RUN_CHECK_SQL.replace("{namespace}", namespace),
        products=inputs.read("products"),
    )


def export_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four tables as plain Parquet after a second run, and return the monthly totals of those files."""
    warehouse = _build_pre_ingest_warehouse(Inputs(spark, data_dir))
    run_weekly(spark, data_dir, warehouse.root)
    return export_manifest(
        spark, export_tables(warehouse, create_scratch_folder(spark))
    )


def undo_review_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored tables after duplicate review loads, and return the review table."""
    inputs = Inputs(spark, data_dir)
    warehouse = _build_pre_ingest_warehouse(inputs)
    undo_reloads(warehouse, inputs.read("products"))
    return warehouse.table("reviews").read()


def report_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's two time series for each product, oldest week first."""
    return reports.weekly_series(weekly_correlation(spark, data_dir))


def report_current_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's main metric: each product's latest coefficient, rounded to three decimal places."""
    return reports.current_correlation(weekly_correlation(spark, data_dir))


def report_correlation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's coefficient history for the dashboard, newest week first."""
    return reports.correlation_history(weekly_correlation(spark, data_dir))


def approx_correlation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's quantile band: each week's 10%, 50% and 90% coefficient quantiles across products."""
    return reports.correlation_band(
        correlation.expanding(product_weeks(Inputs(spark, data_dir)))
    )
