"""Tests for jobs across multiple runs: resumption, idempotency, interruption and resets."""

import json
import shutil

import pytest
from pyspark.errors import PySparkException

from cotrend.jobs import reviews, upkeep, weekly
from cotrend.jobs.outcome import Outcome
from cotrend.operators.correlation import weekly_correlation
from cotrend.plans import reviews_sql, shared_sql
from cotrend.sources.inputs import Inputs
from cotrend.sources.tables import Table
from cotrend.sources.warehouse import CORE_TABLES, LOADED_TABLES, Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    get_file_mtimes,
    create_df,
    read_input_rows,
    parse_timestamp,
    collect_sorted_rows,
    query_rows,
    write_inputs,
)


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def response(spark, totals: dict[int, int], status: int = 200):
    """Create a single case payload for area 1 with totals for the given days of January 2020."""
    body = json.dumps(
        {
            "All": {
                "dates": {
                    f"2020-01-{day_of_month:02}": total
                    for day_of_month, total in totals.items()
                }
            }
        }
    )
    return create_df(
        spark, "case_payloads", [(1, 1, parse_timestamp("2020-02-03"), status, body)]
    )


def stored_totals(warehouse) -> list[tuple[int, int]]:
    return sorted(
        (int(row.obs_date[-2:]), row.number_of_cases)
        for row in warehouse.table("daily_cases").read().collect()
    )


def test_merge_reviews_is_idempotent(warehouse, inputs):
    warehouse.create_tables(inputs, "reviews")
    first_run, second_run = (
        reviews.merge_reviews(warehouse, inputs.read("review_pages")).collect()
        for _ in range(2)
    )
    inserted_rows = [
        (row.product_id, str(row.review_date), row.review)
        for row in first_run
        for _ in range(row.copies_added)
    ]
    assert inserted_rows and not second_run
    assert_rows_equal(
        warehouse.table("reviews")
        .read()
        .exceptAll(inputs.read("reviews"))
        .drop("loaded_at"),
        inserted_rows,
    )


def test_daily_counts_are_rebuilt_after_pattern_change_or_source_reset(
    spark, warehouse
):
    reviews_table = warehouse.table("reviews").create()
    counts_table = warehouse.table("daily_counts")
    reviews_table.append(
        create_df(
            spark, "reviews", [(1, "2020-02-01", "soot", parse_timestamp("2020-02-03"))]
        )
    )
    reviews.count_reviews(warehouse)
    reviews.count_reviews(warehouse, pattern="so+t")
    assert_rows_equal(counts_table.read(), [(1, day("2020-02-01"), 1, 1)])
    upkeep.reset_tables(warehouse, "reviews")
    reviews.count_reviews(warehouse, pattern="so+t")
    assert_rows_equal(counts_table.read(), [])


@pytest.mark.parametrize("name", LOADED_TABLES)
def test_quarantine_splits_input_into_valid_and_rejected_rows(warehouse, inputs, name):
    warehouse.create_tables(inputs, name)
    with pytest.raises(PySparkException, match="Not a yyyy-MM-dd date"):
        upkeep.quarantine_rows(warehouse, name, strict=True)
    assert not warehouse.table(f"typed_{name}").exists()
    outcome = upkeep.quarantine_rows(warehouse, name)
    valid_df, rejected_df = (
        warehouse.table(f"{prefix}_{name}").read() for prefix in ("typed", "rejected")
    )
    assert_rows_equal(
        valid_df.to(inputs.read(name).schema).union(rejected_df.drop("reason")),
        inputs.read(name),
    )
    assert outcome == Outcome(
        valid_df.count(), dict(rejected_df.groupBy("reason").count().collect())
    )


def read_core_tables(warehouse: Warehouse) -> dict[str, list]:
    return {
        name: collect_sorted_rows(warehouse.table(name).read()) for name in CORE_TABLES
    }


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    """Return the warehouse and outcomes of one uninterrupted weekly run."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("finished")))
    return warehouse, weekly.run_weekly(spark, awkward_dir, warehouse.root)


def test_weekly_job_reports_written_row_counts(finished, inputs):
    warehouse, outcomes = finished
    for name, rows in read_core_tables(warehouse).items():
        assert (
            0
            < outcomes[name].written
            == len(rows) - (inputs.read(name).count() if inputs.has(name) else 0)
        )


def test_rerun_in_new_session_modifies_no_files(spark, finished, inputs):
    warehouse, _ = finished
    mtimes_before = get_file_mtimes(warehouse.root)
    outcomes = weekly.run_weekly(spark.newSession(), inputs.folder, warehouse.root)
    assert [outcome.written for outcome in outcomes.values()] == [0, 0, 0, 0]
    assert get_file_mtimes(warehouse.root) == mtimes_before


@pytest.fixture
def copy(finished, warehouse) -> Warehouse:
    """Return a copy of the ``finished`` warehouse for tests that modify it."""
    shutil.copytree(finished[0].root, warehouse.root)
    return warehouse


def test_interrupted_repair_completes_on_rerun(
    warehouse, inputs, tmp_path, monkeypatch
):
    warehouse.create_tables(inputs, *CORE_TABLES)
    products_df = inputs.read("products")
    weekly.derive_tables(warehouse, products_df)
    with monkeypatch.context() as patch:
        patch.setattr(upkeep, "derive_tables", lambda *_: {})
        removed_count = upkeep.undo_reloads(warehouse, products_df)[
            "reviews"
        ].set_aside["reloaded"]
    assert [(removed_count,)] == query_rows(
        inputs.folder,
        f"SELECT sum(reloaded_rows) FROM ({reviews_sql.REVIEW_LOAD_QUALITY})",
    )
    assert upkeep.undo_reloads(warehouse, products_df)["reviews"] == Outcome(0)

    other_tables = {
        name: read_input_rows(inputs.folder, name)
        for name in ("daily_cases", "products")
    }
    repaired_dir = write_inputs(
        tmp_path / "repaired",
        reviews=collect_sorted_rows(warehouse.table("reviews").read()),
        **other_tables,
    )
    assert_matches_sql(
        warehouse.table("daily_counts").read(),
        repaired_dir,
        shared_sql.DAILY_KEYWORD_COUNTS,
    )
    assert_matches_sql(
        warehouse.table("weekly_correlation").read(),
        repaired_dir,
        shared_sql.WEEKLY_CORRELATION,
    )


@pytest.mark.parametrize("name", CORE_TABLES)
def test_rerun_after_partial_write_matches_uninterrupted_run(
    spark, finished, inputs, warehouse, monkeypatch, name
):
    original_write = Table._write

    def fail_mid_write(table, mode, df, **metadata):
        if df is None or not table.folder.path.endswith(name):
            return original_write(table, mode, df, **metadata)
        partial_writer = df.limit(3).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        partial_writer.parquet(f"{table.folder.path}/batch=2")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_write", fail_mid_write)
        weekly.run_weekly(spark, inputs.folder, warehouse.root)
    weekly.run_weekly(spark, inputs.folder, warehouse.root)
    assert read_core_tables(warehouse) == read_core_tables(finished[0])


def test_create_tables_does_not_reload_history_after_full_reset(warehouse, inputs):
    warehouse.create_tables(inputs, *CORE_TABLES)
    assert upkeep.reset_tables(warehouse) == list(CORE_TABLES)
    warehouse.create_tables(inputs, *CORE_TABLES)
    assert read_core_tables(warehouse) == dict.fromkeys(CORE_TABLES, [])
