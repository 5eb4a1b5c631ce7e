"""Tests that the search for terms correlated with case counts scales to many or large areas."""

from cotrend.operators import weekly
from cotrend.plans import reviews, reviews_sql
from tests.support import assert_matches_sql, day, create_df, count_shuffles_above


def test_only_top_terms_are_shuffled_for_unskewed_areas(spark, sample_dir):
    assert (
        count_shuffles_above(
            reviews.term_correlation_search(spark, sample_dir),
            "Generate explode(array_distinct",
        )
        == 1
    )


def test_splitting_areas_across_tasks_returns_same_terms(
    spark, data_dir, sample_dir, monkeypatch
):
    monkeypatch.setattr(
        weekly, "REVIEWS_PER_TASK", 1_000 if data_dir == sample_dir else 50
    )
    assert_matches_sql(
        reviews.term_correlation_search(spark, data_dir),
        data_dir,
        reviews_sql.TERM_CORRELATION_SEARCH,
    )


def test_duplicate_same_day_reviews_are_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(weekly, "REVIEWS_PER_TASK", 400)
    duplicates_df = spark.range(6_400, numPartitions=64).selectExpr(
        "if(id >= 0, 1L, id) AS product_id",
        "'2021-01-04' AS review_date",
        "'same' AS review",
    )
    weeks_df = create_df(
        spark,
        "area_id bigint, week date, reported_days int",
        [(7, day("2021-01-04"), 1)],
    )
    joined_df = weekly.join_reviews_to_weeks(
        duplicates_df,
        weeks_df,
        create_df(spark, "product_id bigint, area_id bigint", [(1, 7)]),
    )
    bucket_sizes = [
        size
        for _, size in joined_df.filter("counted").groupBy("slot").count().collect()
    ]
    assert sum(bucket_sizes) == 6_400 and max(bucket_sizes) < 0.25 * 6_400
