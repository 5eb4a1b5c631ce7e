"""Serve dashboard queries from a few rows per product instead of its full weekly history.

The ``latest_weeks`` table holds each product's latest weekly row with its moments. It is only a cache:
readers apply any changes written since it was saved, and scan the weekly table if it is missing or invalidated.
Readers never write to the warehouse.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.jobs.outcome import Outcome
from cotrend.jobs.progress import Backlog, read_series_tails
from cotrend.operators import periods
from cotrend.operators.reviews import PRODUCT_KEYS
from cotrend.sources.folders import materialize, scratch_scope
from cotrend.sources.tables import Table
from cotrend.sources.warehouse import Warehouse


def _apply_backlog(cache_table: Table, backlog: Backlog) -> DataFrame:
    if not backlog.resuming:
        return periods.get_latest_weeks(backlog.source.read(with_state=True))
    if not backlog.batches:
        return cache_table.read()
    # Weeks are contiguous, so the one before a product's first rewritten week is its latest if all later ones were deleted.
    affected_df = materialize(
        backlog.rows()
        .groupBy(*PRODUCT_KEYS)
        .agg(F.date_sub(F.min("week"), 7).alias("since"))
    )
    updated_df = periods.get_latest_weeks(
        read_series_tails(backlog.source, affected_df).drop("since")
    )
    return (
        cache_table.read()
        .join(affected_df, list(PRODUCT_KEYS), "left_anti")
        .unionByName(updated_df)
    )


def latest_weeks(warehouse: Warehouse) -> DataFrame:
    """Return each product's latest row in the weekly table, with the ``moments`` of its full history."""
    cache_table = warehouse.table("latest_weeks")
    weekly_table = warehouse.table("weekly_correlation")
    if not (cache_table.exists() and weekly_table.exists()):
        return periods.get_latest_weeks(weekly_table.read(with_state=True))
    return _apply_backlog(cache_table, Backlog.of(cache_table, weekly_table))


@scratch_scope()
def save_latest_weeks(warehouse: Warehouse) -> Outcome:
    """Refresh ``latest_weeks`` from the weekly table's new batches. Skip the write if there are none."""
    cache_table = warehouse.table("latest_weeks")
    backlog = Backlog.of(cache_table, warehouse.table("weekly_correlation"))
    return Outcome(
        cache_table.replace(_apply_backlog(cache_table, backlog), **backlog.note)
        if backlog.batches
        else 0
    )


def compute_period_correlations(
    warehouse: Warehouse, boundaries: Sequence[date]
) -> DataFrame:
    """Compute each product's statistics per period, splitting its history at the dates in ``boundaries``.

    Only the week before each boundary and the latest weeks are read. If a period's variance is too small to
    distinguish from rounding error in the preceding weeks, that product's weeks are aggregated directly instead.
    """
    weekly_table = warehouse.table("weekly_correlation")
    end_weeks = periods.get_period_end_weeks(boundaries)
    period_ends_df = (
        latest_weeks(warehouse)
        .filter(~F.col("week").isin(end_weeks))
        .unionByName(weekly_table.read_days(end_weeks))
    )
    moments_df = materialize(periods.moments_by_difference(period_ends_df, boundaries))
    imprecise_df = moments_df.filter("moments IS NULL")
    fallback_weeks_df = read_series_tails(
        weekly_table,
        imprecise_df.groupBy(*PRODUCT_KEYS).agg(F.min("since").alias("since")),
    )
    recomputed_df = periods.moments_by_summing(
        fallback_weeks_df, imprecise_df, boundaries
    )
    return periods.compute_period_stats(
        moments_df.filter("moments IS NOT NULL")
        .drop("since")
        .unionByName(recomputed_df)
    )
