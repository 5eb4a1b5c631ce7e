"""Tests for file exports and database publishing."""

from datetime import timedelta

import duckdb
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from cotrend.jobs.weekly import run_weekly
from cotrend.plans import shared_sql, weekly, weekly_sql
from cotrend.sources.database import Database
from cotrend.sources.warehouse import TABLES, Warehouse
from tests.plain_pages import parse_strict_iso_date
from tests.support import assert_rows_equal, day, create_df, parse_timestamp, query_rows

LOADED_AT = parse_timestamp("2020-03-02T05:01")
REVIEWS = [(1, "2020-02-01", "déjà \U0001f9ec", LOADED_AT)] * 2 + [
    (2, "2020-02-29", None, LOADED_AT),
    (2, "2020-02-30", "x", LOADED_AT),
]
WEEKS = [day("2020-01-06"), day("2020-01-13"), day("2020-01-20")]
WEEKLY_COLUMNS = TABLES["weekly_correlation"][0]


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("finished")))
    run_weekly(spark, awkward_dir, warehouse.root)
    return warehouse


def test_export_manifest_after_two_runs_matches_single_run(
    spark, awkward_dir, finished
):
    partitions = {}
    for name, column_index in {
        "daily_cases": 2,
        "reviews": 2,
        "daily_counts": 3,
        "weekly_correlation": 2,
    }.items():
        for row in finished.table(name).read().collect():
            month = str(row[1])[:7] if parse_strict_iso_date(str(row[1])) else "undated"
            value = (
                len(row[column_index] or "")
                if name == "reviews"
                else row[column_index] or 0
            )
            partitions.setdefault(
                (name.removesuffix("_correlation"), month), []
            ).append((row[0], value))
    expected = [
        (*key, len(rows), len(dict(rows)), sum(value for _, value in rows))
        for key, rows in partitions.items()
    ]
    assert_rows_equal(weekly.export_stored_tables(spark, awkward_dir), expected)


def generate_long_series(num_products: int, num_weeks: int) -> list[tuple]:
    return [
        (
            product_id,
            WEEKS[0] + timedelta(weeks=week),
            week % 3,
            (-1) ** week * 2**62 + product_id,
            None,
        )
        for product_id in range(num_products)
        for week in range(num_weeks)
    ]


@pytest.fixture
def rows_read(monkeypatch) -> list[int]:
    """Record the row count of each parallel database read."""
    counts, original_read = [], Database.read

    def read_and_count(*args):
        df = original_read(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(Database, "read", read_and_count)
    return counts


def test_drift_query_flags_each_changed_product_at_or_before_first_change(
    spark, awkward_dir
):
    changes_sql = f"SELECT product_id, min(week) FROM ({weekly_sql.RESUMED_WEEKLY_ROWS}) GROUP BY ALL"
    first_changed = dict(query_rows(awkward_dir, changes_sql))
    actual = {
        row.product_id: row.since
        for row in weekly.database_drift(spark, awkward_dir).collect()
    }
    assert (
        actual
        and actual.keys() == first_changed.keys()
        and all(actual[key] <= first_changed[key] for key in actual)
    )


def test_incremental_database_sync_matches_weekly_table(spark, awkward_dir, finished):
    initial_rows = {
        row[:4] for row in query_rows(awkward_dir, shared_sql.WEEKLY_CORRELATION)
    }
    expected, changed_products = [], set()
    for row in finished.table("weekly_correlation").read().orderBy("week").collect():
        if row[:4] not in initial_rows:
            changed_products.add(row.product_id)
        expected.append((*row, 1 + (row.product_id in changed_products)))
    assert changed_products
    assert_rows_equal(weekly.send_changes_to_database(spark, awkward_dir), expected)


def test_failed_publish_leaves_table_unchanged(spark):
    database = Database.from_settings(spark)
    database.publish(create_df(spark, "id bigint", [(1,)]), "guarded")
    with pytest.raises(Py4JJavaError, match="unknown_column"):
        database.publish(create_df(spark, "unknown_column bigint", [(2,)]), "guarded")
    assert_rows_equal(database.read("guarded", "id"), [(1,)])
