"""Jobs that maintain the weekly correlation table, and the scheduled pipeline that builds it."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrend.defaults import SCENT_PATTERN, START_DATE
from cotrend.functions.dates import strict_date
from cotrend.jobs.cases import load_cases
from cotrend.jobs.crawls import end_crawls, load_whole_crawls
from cotrend.jobs.ledger import LANDED_FOR, load_new_files
from cotrend.jobs.outcome import Outcome, RowCountObserver
from cotrend.jobs.resuming import resume_weekly, summarize_cases
from cotrend.jobs.reviews import complete_crawls, count_reviews, load_reviews
from cotrend.operators.cases import AREA_KEYS, invalid_total_conditions
from cotrend.operators.correlation import weekly_correlation
from cotrend.operators.inventory import summarize_appended_rows
from cotrend.operators.pages import PageLayout
from cotrend.operators.restatement import refresh_actions
from cotrend.operators.reviews import PRODUCT_KEYS, flag_reviews
from cotrend.sources.folders import materialize
from cotrend.sources.inputs import Inputs
from cotrend.sources.landing import RawFiles
from cotrend.sources.tables import Table
from cotrend.sources.warehouse import CORE_TABLES, Warehouse


def write_weekly(
    table: Table,
    counts: DataFrame,
    cases: DataFrame,
    products: DataFrame | None,
    start: date = START_DATE,
    keys: Sequence[str] = PRODUCT_KEYS,
    area_keys: Sequence[str] = AREA_KEYS,
) -> Outcome:
    """Sync ``table`` with the weekly correlations of the inputs, and report invalid case rows.

    Every coefficient depends on all earlier weeks, so the rows are derived from the full daily
    history, and only those that changed are written.
    """
    observer = RowCountObserver(cases, **invalid_total_conditions())
    weekly_df = weekly_correlation(
        counts, observer.rows, products, start, keys, area_keys
    )
    return observer.outcome("weekly_correlation", table.create().sync(weekly_df))


def correlate_reviews(
    table: Table,
    reviews: DataFrame,
    cases: DataFrame,
    products: DataFrame | None,
    pattern: str = SCENT_PATTERN,
    start: date = START_DATE,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> Outcome:
    """Run ``write_weekly`` directly on review rows, also reporting those without a valid date."""
    observer = RowCountObserver(
        reviews, invalid_review_date=strict_date(F.col("review_date")).isNull()
    )
    write_outcome = write_weekly(
        table, flag_reviews(observer.rows, pattern, start), cases, products, start, keys
    )
    return write_outcome + observer.outcome("weekly_correlation", 0)


def refresh_weekly(
    table: Table,
    counts: DataFrame,
    cases: DataFrame,
    products: DataFrame,
    start: date = START_DATE,
) -> DataFrame:
    """Upsert new and changed weeks into ``table``, and return all current rows with the ``action`` taken."""
    weekly_df = weekly_correlation(counts, cases, products, start)
    actions_df = materialize(refresh_actions(weekly_df, table.create().read()))
    table.upsert(actions_df.filter("action != 'keep'"))
    return actions_df


def update_weekly(
    warehouse: Warehouse, products: DataFrame, start: date = START_DATE
) -> Outcome:
    """Incrementally update the weekly table from the daily counts, the case table and ``products``.

    Each product is recomputed from its first changed week. Invalid new case rows are reported.
    """
    return summarize_cases(warehouse, start) + resume_weekly(warehouse, products, start)


def derive_tables(
    warehouse: Warehouse,
    products: DataFrame,
    start: date = START_DATE,
    pattern: str = SCENT_PATTERN,
) -> dict[str, Outcome]:
    """Update the daily counts and then the weekly table from the stored cases and reviews."""
    counts_outcome = count_reviews(warehouse, pattern, start)
    return {
        "daily_counts": counts_outcome,
        "weekly_correlation": update_weekly(warehouse, products, start),
    }


def run_weekly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    start: date = START_DATE,
    pattern: str = SCENT_PATTERN,
    raw_files: RawFiles | None = None,
    layout: PageLayout = PageLayout(),
    crawls_ended_before: datetime | None = None,
    namespace: str | None = None,
) -> dict[str, Outcome]:
    """Load new cases and reviews, count the reviews and update the weekly table. Return each table's outcome.

    Responses and pages come from ``raw_files`` if given, otherwise from the input tables. Only files not
    loaded by an earlier run are read. Each step is a single atomic write that resumes from stored state,
    so an interrupted run is safe to retry. Cases and reviews are independent and load concurrently.
    A crawl whose raw pages land over several runs is backfilled as they arrive.

    With ``crawls_ended_before``, only complete crawls are loaded, and those started since that time may
    still be in progress; see ``load_whole_crawls``. With ``namespace``, the tables are registered there for SQL.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    # Read the inputs first so a wrong path fails before any table is created without its historical data.
    products_df = inputs.read("products")
    if namespace:
        warehouse.name_tables(namespace)
    warehouse.create_tables(inputs, *CORE_TABLES)
    load_files = partial(
        load_new_files, warehouse, landed=raw_files or inputs, start=start.isoformat()
    )

    def ingest_cases() -> tuple[Outcome, Outcome]:
        return load_files(
            "daily_cases", load=partial(load_cases, warehouse, start=start)
        ), summarize_cases(warehouse, start)

    def ingest_reviews() -> Outcome:
        options = {"start": start, "layout": layout}
        if not crawls_ended_before:
            load_incremental, backfill = (
                partial(job, warehouse, **options)
                for job in (load_reviews, complete_crawls)
            )
            return load_files(
                "reviews", load=load_incremental, complete=backfill, pages=repr(layout)
            )
        options["ended_before"] = crawls_ended_before
        load_outcome = load_files(
            "reviews",
            load=partial(load_whole_crawls, warehouse, **options),
            whole_crawls=repr(layout),
        )
        return load_outcome + end_crawls(warehouse, **options)

    with ThreadPoolExecutor(1) as pool:
        cases_future = pool.submit(inheritable_thread_target(spark)(ingest_cases))
        reviews_outcome = ingest_reviews()
        counts_outcome = count_reviews(warehouse, pattern, start)
        cases_outcome, case_summary_outcome = cases_future.result()
    weekly_outcome = case_summary_outcome + resume_weekly(warehouse, products_df, start)
    return dict(
        zip(
            CORE_TABLES,
            (cases_outcome, reviews_outcome, counts_outcome, weekly_outcome),
        )
    )


def build_landing_report(warehouse: Warehouse) -> DataFrame:
    """Summarize loaded raw files and appended rows per core table and series, excluding the initial history."""

    def read_loaded_files(name: str) -> DataFrame:
        return (
            warehouse.table(f"{name}_files")
            .read()
            .select("series_id", "path")
            .dropna()
            .distinct()
        )

    loaded_summaries = [
        summarize_appended_rows(
            name, warehouse.table(name).read_added(), read_loaded_files(name)
        )
        for name in LANDED_FOR
    ]
    derived_summaries = [
        summarize_appended_rows(name, warehouse.table(name).read())
        for name in CORE_TABLES
        if name not in LANDED_FOR
    ]
    return reduce(DataFrame.union, loaded_summaries + derived_summaries)
