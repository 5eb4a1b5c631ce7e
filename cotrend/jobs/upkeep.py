"""Maintenance jobs that reset, validate and repair warehouse tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.defaults import SCENT_PATTERN, START_DATE
from cotrend.jobs.outcome import Outcome, RowCountObserver
from cotrend.jobs.progress import Backlog
from cotrend.jobs.weekly import derive_tables
from cotrend.operators.quality import (
    QUARANTINE_REASONS,
    flag_reloads,
    find_reloaded_reviews,
    split_valid_rows,
)
from cotrend.operators.resuming import running_correlation
from cotrend.operators.reviews import PRODUCT_KEYS, daily_counts
from cotrend.operators.sieve import split_by_bloom_filter
from cotrend.operators.weekly import build_product_weeks
from cotrend.sources.folders import materialize, scratch_scope
from cotrend.sources.warehouse import CORE_TABLES, LOADED_TABLES, Warehouse

# A partial repair materializes the affected products' reviews, so it only pays off for a minority of products.
MAX_PARTIAL_REPAIR_FRACTION = 1 / 3


def reset_tables(warehouse: Warehouse, *names: str) -> list[str]:
    """Truncate the named tables (default: all four core tables), resetting their watermarks, and return their names."""
    table_names = list(names or CORE_TABLES)
    for name in table_names:
        warehouse.table(name).reset()
    return table_names


def quarantine_rows(warehouse: Warehouse, name: str, strict: bool = False) -> Outcome:
    """Copy a loaded table's valid rows to ``typed_<name>`` and its invalid rows to ``rejected_<name>``.

    If ``strict``, a malformed date fails the job before either table changes.
    """
    _, date_col, value_col = LOADED_TABLES[name]
    valid_df, rejected_df = split_valid_rows(
        warehouse.table(name).read(), date_col, value_col, strict
    )
    rows_written = warehouse.table(f"typed_{name}").replace(valid_df)
    observer = RowCountObserver(
        rejected_df,
        **{reason: F.col("reason") == reason for reason in QUARANTINE_REASONS},
    )
    warehouse.table(f"rejected_{name}").replace(observer.rows)
    return observer.outcome(name, rows_written)


def _get_backlogs(warehouse: Warehouse, start: date, pattern: str) -> list[Backlog]:
    """Return the daily counts' review backlog, followed by the weekly table's backlog for each of its sources."""
    reviews_table, counts_table, weekly_table = map(
        warehouse.table, ("reviews", "daily_counts", "weekly_correlation")
    )
    sources = (
        counts_table,
        warehouse.table("case_weeks"),
        warehouse.table("product_areas"),
    )
    reviews_backlog = Backlog.of(
        counts_table, reviews_table, pattern=pattern, start=start.isoformat()
    )
    return [
        reviews_backlog,
        *(
            Backlog.of(weekly_table, source, start=start.isoformat())
            for source in sources
        ),
    ]


def _repair_affected_products(
    warehouse: Warehouse, duplicates: DataFrame, start: date, pattern: str
) -> dict[str, Outcome]:
    """Repair only the products in ``duplicates``, in all three tables. The derived tables must be up to date.

    Other products' reviews are copied without comparison, and their daily and weekly rows are unchanged.
    Deduplication keeps each review's first load, so no day or week is deleted and upserts suffice.
    """
    reviews_table, counts_table, weekly_table = map(
        warehouse.table, ("reviews", "daily_counts", "weekly_correlation")
    )
    candidates_df, unaffected_df = split_by_bloom_filter(
        reviews_table.read(), "product_id", duplicates.select(*PRODUCT_KEYS)
    )
    observer = RowCountObserver(
        flag_reloads(materialize(candidates_df), duplicates), reloaded=F.col("reloaded")
    )
    deduplicated_df = materialize(observer.rows.filter("NOT reloaded").drop("reloaded"))
    outcomes = {
        "reviews": observer.outcome(
            "reviews", reviews_table.replace(unaffected_df.union(deduplicated_df))
        )
    }

    reviews_backlog, *_ = _get_backlogs(warehouse, start, pattern)
    outcomes["daily_counts"] = Outcome(
        counts_table.upsert(
            daily_counts(deduplicated_df, pattern, start), **reviews_backlog.note
        )
    )

    _, counts_backlog, cases_backlog, products_backlog = _get_backlogs(
        warehouse, start, pattern
    )
    affected_products_df = materialize(
        products_backlog.source.read().join(duplicates, list(PRODUCT_KEYS), "left_semi")
    )
    weekly_df = running_correlation(
        build_product_weeks(
            counts_backlog.rows(),
            cases_backlog.source.read(start + timedelta(1)),
            affected_products_df,
        )
    )
    outcomes["weekly_correlation"] = Outcome(
        weekly_table.upsert(
            weekly_df,
            **counts_backlog.note,
            **cases_backlog.note,
            **products_backlog.note,
        )
    )
    return outcomes


@scratch_scope()
def undo_reloads(
    warehouse: Warehouse,
    products: DataFrame,
    start: date = START_DATE,
    pattern: str = SCENT_PATTERN,
) -> dict[str, Outcome]:
    """Remove duplicate reviews caused by reloads, and repair the derived tables.

    Removed rows are reported as ``reloaded``. Only the affected products are recomputed, unless there are
    too many or the derived tables were stale. Derived tables detect that the review table was rewritten,
    so an interrupted repair is completed by the next repair or the next run.
    """
    table, outcomes = warehouse.table("reviews"), {"reviews": Outcome(0)}
    duplicates_df = materialize(find_reloaded_reviews(table.read(), start))
    if affected_count := duplicates_df.select(*PRODUCT_KEYS).distinct().count():
        has_backlog = any(
            backlog.batches for backlog in _get_backlogs(warehouse, start, pattern)
        )
        if (
            has_backlog
            or affected_count > MAX_PARTIAL_REPAIR_FRACTION * products.count()
        ):
            observer = RowCountObserver(
                flag_reloads(table.read(), duplicates_df), reloaded=F.col("reloaded")
            )
            outcomes["reviews"] = observer.outcome(
                "reviews", table.replace(observer.rows.filter("NOT reloaded"))
            )
        else:
            outcomes = _repair_affected_products(
                warehouse, duplicates_df, start, pattern
            )
    derived_outcomes = derive_tables(warehouse, products, start, pattern)
    return outcomes | {
        name: outcomes.get(name, Outcome(0)) + outcome
        for name, outcome in derived_outcomes.items()
    }
