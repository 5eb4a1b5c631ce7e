"""Tests for undoing duplicate loads, covering which rows are recomputed and which are left unchanged."""

from datetime import timedelta

import pytest

from cotrend.jobs import upkeep
from cotrend.jobs.outcome import Outcome
from cotrend.jobs.weekly import derive_tables
from cotrend.plans import shared_sql
from cotrend.sources.inputs import Inputs
from cotrend.sources.tables import Table
from cotrend.sources.warehouse import CORE_TABLES
from tests.support import (
    assert_matches_sql,
    day,
    create_df,
    parse_timestamp,
    collect_sorted_rows,
    write_inputs,
)

FIRST = parse_timestamp("2021-03-01")
AGAIN = parse_timestamp("2021-04-01")
DAYS = [
    str(day("2021-01-04") + timedelta(weeks=week_offset)) for week_offset in range(5)
]
OTHER_TABLES = {
    "daily_cases": [
        (1, obs_date, index**3, FIRST) for index, obs_date in enumerate(DAYS)
    ],
    "products": [(product_id, None, None, 1) for product_id in range(1, 10)],
}

# Synthetic reviews. Only the duplicates in RELOADED_REVIEWS should be removed.
EDGE_CASE_REVIEWS = [
    (1, DAYS[1], None),
    (1, None, "a"),
    (1, "2021-1-4", "a"),
    (1, "2019-05-01", "a"),
    (None, DAYS[1], "no scent"),
]
RETAINED_REVIEWS = [
    *[
        (product_id, date, "no scent", FIRST)
        for product_id in range(1, 10)
        for date in DAYS + DAYS[2:4]
    ],
    *[(*row, loaded_at) for row in EDGE_CASE_REVIEWS for loaded_at in (FIRST, AGAIN)],
    (1, DAYS[1], "No scent", AGAIN),
    (1, DAYS[1], "no scent", None),
]
RELOADED_REVIEWS = [(1, DAYS[0], "no scent", AGAIN)] * 2 + [
    (1, DAYS[2], "no scent", AGAIN)
]


@pytest.fixture
def inputs(spark, warehouse, tmp_path):
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path / "in", reviews=RETAINED_REVIEWS + RELOADED_REVIEWS, **OTHER_TABLES
        ),
    )
    warehouse.create_tables(inputs, *CORE_TABLES)
    derive_tables(warehouse, inputs.read("products"))
    return inputs


def assert_repaired(warehouse, folder, expected_reviews=RETAINED_REVIEWS):
    expected_dir = write_inputs(folder, reviews=expected_reviews, **OTHER_TABLES)
    assert collect_sorted_rows(
        warehouse.table("reviews").read()
    ) == collect_sorted_rows(expected_reviews)
    assert_matches_sql(
        warehouse.table("daily_counts").read(),
        expected_dir,
        shared_sql.DAILY_KEYWORD_COUNTS,
    )
    assert_matches_sql(
        warehouse.table("weekly_correlation").read(),
        expected_dir,
        shared_sql.WEEKLY_CORRELATION,
    )


def test_repair_recomputes_only_reloaded_products(warehouse, inputs, tmp_path):
    outcomes = upkeep.undo_reloads(warehouse, inputs.read("products"))
    assert outcomes["reviews"] == Outcome(
        len(RETAINED_REVIEWS), {"reloaded": len(RELOADED_REVIEWS)}
    )
    assert outcomes["weekly_correlation"].written == len(DAYS)
    assert collect_sorted_rows(
        warehouse.table("weekly_correlation")
        .read_added()
        .select("product_id")
        .distinct()
    ) == [(1,)]
    assert outcomes["daily_counts"].written == len(DAYS) + 1
    assert_repaired(warehouse, tmp_path / "out")
    assert derive_tables(warehouse, inputs.read("products")) == dict.fromkeys(
        CORE_TABLES[2:], Outcome(0)
    )


@pytest.mark.parametrize("stopped_at", ["daily_counts", "weekly_correlation"])
def test_repair_interrupted_between_writes_completes_on_retry(
    warehouse, inputs, tmp_path, monkeypatch, stopped_at
):
    original_upsert = Table.upsert

    def upsert_or_fail(table, rows, **metadata):
        if table.folder.path.endswith(stopped_at):
            raise InterruptedError
        return original_upsert(table, rows, **metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "upsert", upsert_or_fail)
        upkeep.undo_reloads(warehouse, inputs.read("products"))
    upkeep.undo_reloads(warehouse, inputs.read("products"))
    assert_repaired(warehouse, tmp_path / "out")


def test_repair_also_counts_unprocessed_reviews(spark, warehouse, inputs, tmp_path):
    unprocessed_reviews = [(2, DAYS[0], "weak smell", AGAIN)]
    warehouse.table("reviews").append(create_df(spark, "reviews", unprocessed_reviews))
    upkeep.undo_reloads(warehouse, inputs.read("products"))
    assert_repaired(warehouse, tmp_path / "out", RETAINED_REVIEWS + unprocessed_reviews)


def test_repair_uses_one_full_rewrite_when_most_products_were_reloaded(
    spark, warehouse, inputs, tmp_path
):
    duplicate_reviews = [
        (product_id, DAYS[3], "no scent", AGAIN) for product_id in range(1, 10)
    ]
    warehouse.table("reviews").append(create_df(spark, "reviews", duplicate_reviews))
    derive_tables(warehouse, inputs.read("products"))
    upkeep.undo_reloads(warehouse, inputs.read("products"))
    assert [
        metadata["mode"] for metadata in warehouse.table("weekly_correlation").batches()
    ] == ["replace"]
    assert_repaired(warehouse, tmp_path / "out")
