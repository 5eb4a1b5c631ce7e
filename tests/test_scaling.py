"""Tests for code paths specific to large or skewed data, and for the physical plans of the main queries."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cotrend.operators import pairing, topics, weekly
from cotrend.operators.skew import with_global_running_aggregate, salted_join
from cotrend.plans import (
    correlations,
    load_steps,
    pages,
    reviews,
    reviews_sql,
    series_steps,
)
from cotrend.plans.shared import parsed_pages
from cotrend.sources.folders import materialize
from cotrend.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    create_df,
    read_input_rows,
)


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large inputs by disabling auto-broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan(large, sample_dir, capsys):
    def explain(query) -> str:
        query(large, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(large, how):
    skewed_df = large.range(8_000).selectExpr(
        "CASE WHEN id % 10 < 8 THEN 1 WHEN id % 10 = 8 THEN id % 7 END AS key", "id"
    )
    lookup_df = create_df(
        large,
        "key bigint, name string",
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")],
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


@pytest.mark.parametrize("key", ["1L", "CAST(NULL AS bigint)"])
def test_salted_join_distributes_duplicate_rows(large, key):
    duplicates_df = large.range(6_400, numPartitions=64).selectExpr(
        f"if(id >= 0, {key}, id) AS key", "'same' AS text"
    )
    joined_df = salted_join(
        duplicates_df,
        create_df(large, "key bigint, name string", [(1, "a")]),
        ["key"],
        ["text"],
        "left",
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 6_400
        and len(partition_sizes) <= 8
        and max(partition_sizes) < 0.35 * 6_400
    )


def test_running_aggregates_carry_over_between_buckets(large):
    values = [5, -2, 7, 0, -9, 3, 3]
    df = create_df(large, "id bigint, value bigint", enumerate(values))
    for spark_agg, python_agg in ((F.sum, sum), (F.min, min), (F.max, max)):
        result_df = with_global_running_aggregate(
            df, "running", spark_agg, F.col("value"), "id", F.expr("id DIV 3")
        )
        assert_rows_equal(
            result_df,
            [
                (index, value, python_agg(values[: index + 1]))
                for index, value in enumerate(values)
            ],
        )


def test_sharded_keywords_count_each_review_once_per_topic(
    large, data_dir, monkeypatch
):
    monkeypatch.setattr(
        topics,
        "SHARD_BYTES",
        200 if len(read_input_rows(data_dir, "topic_keywords")) > 30 else 40,
    )
    monkeypatch.setattr(topics, "TOPICS_PER_BUNDLE", 2)
    assert_matches_sql(
        reviews.topic_weekly_counts(large, data_dir),
        data_dir,
        reviews_sql.TOPIC_WEEKLY_COUNTS,
    )
    assert_matches_sql(
        reviews.topic_correlation(large, data_dir),
        data_dir,
        reviews_sql.TOPIC_CORRELATION,
    )


def test_thousands_of_keywords_are_matched_without_shuffling_any_text(large):
    keywords = [
        (f"topic {index % 700}", f"#{index}{'.' * (index % 9)}")
        for index in range(5_000)
    ]
    texts = [f"Lot #{37 * index}... or #{index}." for index in range(200)]
    reviews_df = create_df(
        large,
        "reviews",
        [
            (product_id, "2021-03-01", text, None)
            for product_id, text in enumerate(texts)
        ],
    )
    matches_df = topics.count_topic_matches(
        reviews_df, create_df(large, "topic_keywords", keywords)
    ).select("product_id", "topic")
    assert_rows_equal(
        matches_df,
        {
            (product_id, topic)
            for product_id, text in enumerate(texts)
            for topic, keyword in keywords
            if keyword in text
        },
    )
    assert "Exchange" not in matches_df._jdf.queryExecution().executedPlan().toString()


def test_weekly_plan_prunes_scans_and_stays_in_jvm(plan):
    plan_text = plan(series_steps.expanding_corr)
    assert (
        "GreaterThan(review_date,2020-01-01)" in plan_text
        and "GreaterThan(obs_date,2020-01-01)" in plan_text
    )
    assert (
        "ReadSchema: struct<product_id:bigint,review_date:string,review:string>"
        in plan_text
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        series_steps.expanding_corr,
        correlations.lagged_correlation,
        correlations.rank_correlation,
        correlations.correlation_breakpoint,
    ],
    ids=lambda query: query.__name__,
)
def test_product_week_grid_is_never_shuffled(plan, query):
    plan_after_explode, explode_node, _ = plan(query).partition("Generate inline(weeks")
    assert explode_node and "Exchange" not in plan_after_explode


def test_calendar_alignment_ignores_out_of_range_weeks(large):
    def get_week_start(offset: int):
        return day("2021-01-04") + timedelta(weeks=offset)

    offsets_by_key = {
        1: [-9, -1, 0, 3, 4, 9, 10, 400_000],
        2: [5],
        3: [-2],
        4: [12],
        5: [],
    }
    rows = [
        (key, get_week_start(offset), offset + 100)
        for key, offsets in offsets_by_key.items()
        for offset in offsets
    ]
    counts_df = weekly.pivot_by_weekday(
        create_df(large, "key bigint, review_date date, hits bigint", rows),
        ["key"],
        ["hits"],
    )
    calendar_rows = [
        (key, get_week_start(offset), 0, 1)
        for key in offsets_by_key
        for offset in range(10)
    ]
    weeks_df = create_df(
        large,
        f"key bigint, week date, {weekly.WEEKLY_CASES_COL} bigint, reported_days int",
        calendar_rows,
    )
    assert_rows_equal(
        weekly.align_to_calendar(
            weekly.build_calendars(weeks_df, ["key"]), counts_df, ["key"], ["hits"]
        ),
        [
            (
                key,
                get_week_start(offset),
                (offset + 100) * (offset in offsets_by_key[key]),
                0,
            )
            for key in offsets_by_key
            for offset in range(10)
        ],
    )


def test_review_load_materializes_and_scans_text_once(large, awkward_dir, monkeypatch):
    materialized_columns = []
    monkeypatch.setattr(
        pairing,
        "materialize",
        lambda df: materialized_columns.extend(df.columns) or materialize(df),
    )
    watermarks_df = create_df(large, "product_id bigint, mark date", [])
    reviews_df = pairing.extract_new_reviews(
        pairing.materialize_pages(parsed_pages(Inputs(large, awkward_dir))),
        watermarks_df,
    )
    scans = re.findall(
        "ReadSchema: .*lines:",
        reviews_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert materialized_columns.count("lines") == len(scans) == 1


def test_review_load_does_not_broadcast_lines_even_from_small_files(spark, awkward_dir):
    watermarks_df = create_df(spark, "product_id bigint, mark date", [])
    reviews_df = pairing.extract_new_reviews(
        pairing.materialize_pages(parsed_pages(Inputs(spark, awkward_dir))),
        watermarks_df,
    )
    plan_text = reviews_df._jdf.queryExecution().executedPlan().toString()
    assert (
        re.findall(r"(\w+Join) .*(?:line|pair)_no", plan_text) == ["SortMergeJoin"] * 2
    )


def test_daily_counts_use_one_shuffle_and_no_join(plan):
    plan_text = plan(reviews.negation_aware_counts)
    assert plan_text.count("Exchange") == 1 and "Join" not in plan_text


def test_pages_and_responses_are_parsed_once(plan):
    assert plan(pages.pair_reviews_by_block).count("ArrowEvalPython") == 1
    assert plan(load_steps.json_payload_scan).count("lengthOfJsonArray") == 1


def test_sorting_by_date_is_global(spark, sample_dir):
    rows = series_steps.sort_by_date(spark, sample_dir).collect()
    assert rows == sorted(
        rows, key=lambda row: (-row.review_date.toordinal(), row.product_id)
    )
