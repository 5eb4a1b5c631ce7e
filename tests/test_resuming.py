"""Tests for incremental runs that resume each series at its first changed week and prune earlier months."""

import random
import re
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cotrend.functions.moments import (
    correlation_from_moments,
    merge_moments,
    moments_over_window,
)
from cotrend.jobs.progress import Backlog, read_series_tails
from cotrend.jobs.weekly import derive_tables
from cotrend.plans import shared_sql, tables
from cotrend.sources.inputs import SCHEMAS
from cotrend.sources.tables import Table
from cotrend.streaming.aggregates import stream_weekly
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    create_df,
    read_input_rows,
    parse_timestamp,
    get_physical_plan,
    write_inputs,
)

LOADED_AT = parse_timestamp("2022-01-03T05:01")
PRODUCTS = [(product_id, None, None, product_id % 2) for product_id in range(6)]


def generate_daily_inputs(day_offsets: range) -> dict[str, list[tuple]]:
    """Generate a case total per area and two flagged reviews for each day offset from 2021-01-04."""
    rng = random.Random(day_offsets.start)
    dates = {
        offset: str(day("2021-01-04") + timedelta(offset)) for offset in day_offsets
    }
    return {
        "daily_cases": [
            (area_id, date_str, offset**2 + area_id, LOADED_AT)
            for offset, date_str in dates.items()
            for area_id in (0, 1)
        ],
        "reviews": [
            (rng.randrange(6), date_str, "no scent", LOADED_AT)
            for date_str in dates.values()
            for _ in range(2)
        ],
    }


@pytest.mark.parametrize("offset", [0, 10**12])
def test_merged_moments_match_full_series(spark, offset):
    x, y = np.random.default_rng(1).integers(0, 10**6, (2, 30))
    df = create_df(
        spark,
        "place int, x bigint, y bigint",
        zip(range(30), x.tolist(), (y + offset).tolist()),
    )
    window = Window.partitionBy(F.lit(0)).orderBy("place")
    prefix_moments, suffix_moments = (
        moments_over_window("x", "y", window.rowsBetween(*bounds))
        for bounds in ((-30, 0), (0, 30))
    )
    moments_df = df.select(
        "place", prefix_moments.alias("so_far"), suffix_moments.alias("rest")
    )
    merged_moments = merge_moments(F.lag("so_far").over(window), F.col("rest"))
    assert_rows_equal(
        moments_df.select(
            merged_moments["pairs"], correlation_from_moments(merged_moments)
        ),
        [(30, float(np.corrcoef(x, y)[0, 1]))] * 30,
    )


def test_late_rows_and_product_area_changes_match_full_recompute(
    spark, warehouse, awkward_dir, tmp_path
):
    rng = random.Random(3)
    original_products = read_input_rows(awkward_dir, "products")
    pending_rows = {
        name: read_input_rows(awkward_dir, name) for name in ("reviews", "daily_cases")
    }
    loaded_rows = {name: [] for name in pending_rows}
    reassigned_products = [
        (product_id, title, category, {1: 3, 3: None, 5: 2}.get(product_id, area_id))
        for product_id, title, category, area_id in original_products
    ]
    # Load a middle date range, then a later range after a gap, then a random sample, then the remaining rows.
    loads = [
        (lambda date_str: "2020-06" < date_str < "2020-10", original_products[1:]),
        (lambda date_str: "2021-03" < date_str < "2021-05", original_products),
        (lambda _: rng.random() < 0.3, reassigned_products[:-1]),
        (lambda _: True, original_products),
    ]
    for should_load, products in loads:
        for name, rows in pending_rows.items():
            load_mask = [should_load(row[1] or "") for row in rows]
            batch_rows = [row for row, selected in zip(rows, load_mask) if selected]
            pending_rows[name] = [
                row for row, selected in zip(rows, load_mask) if not selected
            ]
            loaded_rows[name] += batch_rows
            warehouse.table(name).create().append(create_df(spark, name, batch_rows))
        derive_tables(warehouse, create_df(spark, "products", products))
        snapshot_dir = write_inputs(
            tmp_path / "so_far", products=products, **loaded_rows
        )
        assert_matches_sql(
            warehouse.table("weekly_correlation").read(),
            snapshot_dir,
            shared_sql.WEEKLY_CORRELATION,
        )
    assert [
        metadata["mode"] for metadata in warehouse.table("weekly_correlation").batches()
    ] == ["replace", *["upsert"] * 3]


def test_stale_summary_requires_full_refresh_after_source_compaction(spark, warehouse):
    source = warehouse.table("reviews").create()
    summary = warehouse.table("reviews_marks")
    summary.replace(
        create_df(spark, "product_id bigint, mark date", []),
        **Backlog.of(summary, source).note,
    )
    source.append(create_df(spark, "reviews", [(1, "2021-01-04", "a", LOADED_AT)]))
    source.compact()
    backlog = Backlog.of(summary, source)
    assert not backlog.resuming and backlog.rows().count() == 1


def test_read_with_start_date_prunes_partitions(spark, warehouse, awkward_dir):
    review_dates = [
        "2021-02-28",
        "2021-03-01",
        "2021-03-02",
        "2021-04-31",
        "2022-1-1",
        "2022-01-01",
        None,
    ]
    review_dates += ["0221-03-02", "2220-03-02", "9021-03-02"]
    table = warehouse.table("reviews").create()
    table.append(
        create_df(
            spark,
            "reviews",
            [(1, review_date, "a", LOADED_AT) for review_date in review_dates],
        )
    )
    months = sorted(
        int(path.name.removeprefix("month="))
        for path in Path(table.folder.path).glob("batch=2/month=*")
    )
    assert (
        months == [0, 1999_12, 2021_02, 2021_03, 2022_01, 2050_01]
        and table.read().count() == 10
    )
    assert_rows_equal(
        table.read(day("2021-03-02")).select("review_date"),
        zip(["2021-03-02", "2022-01-01", *review_dates[-2:]]),
    )
    assert_rows_equal(
        table.read(day("3000-01-01")).select("review_date"), zip(review_dates[-1:])
    )
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 202112",
        get_physical_plan(tables.counts_after_mark(spark, awkward_dir)),
    )


@pytest.mark.parametrize("stragglers", [0, 1, 1_024])
def test_pushes_down_key_filter_for_series_with_early_start_date(
    spark, warehouse, monkeypatch, stragglers
):
    monkeypatch.setattr("cotrend.jobs.progress.MAX_STRAGGLERS", stragglers)
    rows = [
        (product_id, day(f"2021-{month:02}-15"), 1, 1)
        for product_id in range(4)
        for month in range(1, 13)
    ]
    table = warehouse.table("daily_counts")
    start_dates = {0: day("2021-02-15"), 1: day("2021-11-01"), 2: day("2021-12-16")}
    table.replace(
        create_df(spark, table.schema.simpleString()[7:-1].replace(":", " "), rows)
    )
    result_df = read_series_tails(
        table, create_df(spark, "product_id bigint, since date", start_dates.items())
    ).drop("since")
    assert_rows_equal(
        result_df,
        [
            row
            for row in rows
            if row[0] in start_dates and row[1] >= start_dates[row[0]]
        ],
    )
    if stragglers == 1:
        assert (
            "Or(GreaterThanOrEqual(review_date,2021-11-01),EqualTo(product_id,0))"
            in get_physical_plan(result_df)
        )


def test_table_without_monthly_partitions_is_rewritten_once(spark, warehouse):
    rows = [(1, "2021-01-04", "a", LOADED_AT), (1, "2021-02-04", "b", LOADED_AT)]
    Table(spark, f"{warehouse.root}/reviews", SCHEMAS["reviews"]).create().append(
        create_df(spark, "reviews", rows)
    )
    table = warehouse.table("reviews").create().create()
    assert [metadata["batch"] for metadata in table.batches()] == [3]
    assert_rows_equal(table.read(day("2021-02-01")), rows[1:])
