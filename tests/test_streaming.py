"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and duplicate deliveries."""

import itertools
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cotrend.jobs.outcome import Outcome
from cotrend.jobs.weekly import run_weekly
from cotrend.plans import shared_sql, streams_sql
from cotrend.sources.inputs import SCHEMAS, Inputs
from cotrend.sources.tables import Table
from cotrend.sources.warehouse import CORE_TABLES, Warehouse
from cotrend.streaming import aggregates, loads
from tests import plain_pages
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    read_input_rows,
)


class LandingFolder(Inputs):
    """An input folder in which files arrive one by one."""

    clock = itertools.count(1_700_000_000)

    def land(self, name: str, rows: list[tuple]) -> None:
        landed_at = next(self.clock)
        path = Path(self.path(name), f"{landed_at}.parquet")
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(create_arrow_table(SCHEMAS[name], rows), path)
        os.utime(path, (landed_at, landed_at))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a runner that crashes a stream after its first write to a table, before the micro-batch is committed."""

    def run(table_name: str, run_stream) -> None:
        original_write = Table._write

        def write_and_crash(table, mode, rows, **metadata):
            written = original_write(table, mode, rows, **metadata)
            if rows is not None and table_name in Path(table.folder.path).name:
                raise InterruptedError
            return written

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Table, "_write", write_and_crash)
            run_stream()

    return run


def split_chronologically(rows: list[tuple], timestamp_index: int) -> list[list[tuple]]:
    """Split rows into three chronological batches, keeping rows with the same timestamp together."""
    timestamps = sorted({row[timestamp_index] for row in rows})
    return [
        [
            row
            for row in rows
            if 3 * timestamps.index(row[timestamp_index]) // len(timestamps)
            == batch_index
        ]
        for batch_index in range(3)
    ]


def split_randomly(rows: list[tuple]) -> list[list[tuple]]:
    shuffled = random.Random(7).sample(rows, len(rows))
    return [shuffled[batch_index::3] for batch_index in range(3)]


@pytest.fixture
def deliver(landing, warehouse, crash_after_writing):
    """Return a runner that streams three files across a clean run, a crash and a restart, then reads the table."""

    def run(job, source: str, batches: list[list[tuple]], table_name: str):
        def run_stream() -> list:
            return job(warehouse, landing.stream(source, files_per_batch=1))

        landing.land(source, batches[0])
        assert len(run_stream()) == 1
        landing.land(source, batches[1])
        landing.land(source, batches[2])
        crash_after_writing(table_name, run_stream)
        assert len(run_stream()) == 2
        assert run_stream() == []
        return warehouse.table(table_name).read()

    return run


def test_stream_cases_recovers_from_crash(deliver, awkward_dir):
    batches = split_chronologically(read_input_rows(awkward_dir, "case_payloads"), 2)
    result_df = deliver(loads.stream_cases, "case_payloads", batches, "daily_cases")
    assert_matches_sql(
        result_df.withColumn("obs_date", result_df.obs_date.cast("date")),
        awkward_dir,
        streams_sql.STREAM_INGEST_CASES,
    )


def test_stream_reviews_recovers_from_crash(deliver, awkward_dir):
    result_df = deliver(
        loads.stream_reviews,
        "review_pages",
        split_chronologically(read_input_rows(awkward_dir, "review_pages"), 1),
        "reviews",
    )
    expected = plain_pages.reference_loaded_reviews(
        plain_pages.read_crawls(awkward_dir), plain_pages.read_watermarks(None)
    )
    assert_rows_equal(
        result_df,
        [
            (product_id, str(review_date), *rest)
            for product_id, review_date, *rest in expected
        ],
    )


def test_stream_new_cases_recovers_from_crash(deliver, awkward_dir):
    result_df = deliver(
        loads.stream_new_cases,
        "daily_cases",
        split_chronologically(read_input_rows(awkward_dir, "daily_cases"), 3),
        "live_new_cases",
    )
    assert_matches_sql(result_df, awkward_dir, streams_sql.STREAM_DAILY_NEW_CASES)


def test_stream_daily_counts_recovers_from_crash_and_rebuilds_after_reset(
    deliver, landing, warehouse, awkward_dir
):
    result_df = deliver(
        aggregates.stream_daily_counts,
        "reviews",
        split_randomly(read_input_rows(awkward_dir, "reviews")),
        "live_daily_counts",
    )
    assert_matches_sql(result_df, awkward_dir, streams_sql.STREAM_DAILY_KEYWORD_COUNTS)
    warehouse.table("live_daily_counts").reset()
    aggregates.stream_daily_counts(warehouse, landing.stream("reviews"))
    assert_rows_equal(warehouse.table("live_daily_counts").read(), result_df)


def test_incremental_weekly_runs_match_single_full_run(
    spark, landing, warehouse, awkward_dir
):
    for name in ("reviews", "daily_cases", "products"):
        landing.land(name, read_input_rows(awkward_dir, name))
    payload_batches = split_chronologically(
        read_input_rows(awkward_dir, "case_payloads"), 2
    )
    page_batches = split_chronologically(
        read_input_rows(awkward_dir, "review_pages"), 1
    )
    total_outcome = Outcome(0)
    for week in range(3):
        landing.land("case_payloads", payload_batches[week])
        landing.land("review_pages", page_batches[week])
        total_outcome += loads.run_weekly_on_new_files(
            spark, landing.folder, warehouse.root
        )["daily_cases"]
    full_run_warehouse = Warehouse.scratch(landing)
    assert (
        total_outcome
        == run_weekly(spark, awkward_dir, full_run_warehouse.root)["daily_cases"]
    )
    for name in CORE_TABLES:
        assert_rows_equal(
            warehouse.table(name).read(), full_run_warehouse.table(name).read()
        )


def test_weekly_table_from_two_interleaved_streams(
    spark, landing, warehouse, crash_after_writing, awkward_dir
):
    review_batches, case_batches = (
        split_randomly(read_input_rows(awkward_dir, name))
        for name in ("reviews", "daily_cases")
    )
    products_df = Inputs(spark, awkward_dir).read("products")

    def run_stream() -> list:
        return aggregates.stream_weekly(
            warehouse,
            landing.stream("reviews"),
            landing.stream("daily_cases"),
            products_df,
        )

    landing.land("reviews", review_batches[0])
    assert [outcome.written for outcome in run_stream()] == [0]
    landing.land("daily_cases", case_batches[0])
    crash_after_writing("weekly_correlation", run_stream)
    run_stream()
    landing.land(
        "reviews", review_batches[1] + [row for row in review_batches[2] if row[0] != 3]
    )
    landing.land(
        "daily_cases", case_batches[1] + [row for row in case_batches[2] if row[0] != 1]
    )
    crash_after_writing("flagged_days", run_stream)
    crash_after_writing("case_weeks", run_stream)
    landing.land("reviews", [row for row in review_batches[2] if row[0] == 3])
    landing.land("daily_cases", [row for row in case_batches[2] if row[0] == 1])
    assert len(run_stream()) == 2
    assert_matches_sql(
        warehouse.table("weekly_correlation").read(),
        awkward_dir,
        shared_sql.WEEKLY_CORRELATION,
    )
