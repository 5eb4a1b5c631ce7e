"""Queries on the stored reviews: counts, terms, topics and trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cotrend.defaults import SCENT_PATTERN, START_DATE
from cotrend.jobs.reviews import count_new_days, count_reviews
from cotrend.operators import quality, reviews, terms, topics, trends
from cotrend.plans.shared import case_weeks, flagged_reviews
from cotrend.sources.inputs import Inputs
from cotrend.sources.warehouse import Warehouse


def daily_keyword_counts(
    spark: SparkSession,
    data_dir: str,
    pattern: str = SCENT_PATTERN,
    start: date = START_DATE,
) -> DataFrame:
    """Store and return each product's daily counts of all reviews and of those that mention a scent."""
    warehouse = Warehouse.scratch(Inputs(spark, data_dir), "reviews")
    count_reviews(warehouse, pattern, start)
    return warehouse.table("daily_counts").read()


def incremental_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily counts incrementally per load, without recomputing days already counted."""
    warehouse = Warehouse.scratch(Inputs(spark, data_dir), "reviews")
    count_new_days(warehouse)
    return warehouse.table("counts_by_load").read()


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews after stripping whitespace, dropping blanks and placeholders, and removing emoji."""
    cleaned = reviews.clean_reviews(Inputs(spark, data_dir).read("reviews"))
    return cleaned.select("product_id", "review_date", "review", "removed_chars")


def review_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's duplicate reviews and those that arrived too late for watermark-based counts."""
    return quality.profile_review_loads(Inputs(spark, data_dir).read("reviews"))


def lost_review_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review days excluded from the weekly table because no case total matches, with the reason."""
    inputs = Inputs(spark, data_dir)
    counts = reviews.daily_counts(inputs.read("reviews"))
    return quality.find_unmatched_days(
        counts, inputs.read("daily_cases"), inputs.read("products")
    )


def negation_aware_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with a scent negation and reviews with any scent mention, per product and day."""
    return reviews.count_daily_negations(Inputs(spark, data_dir).read("reviews"))


def keyword_flag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the keyword flag, each individual keyword and the negation rule against human labels."""
    return reviews.evaluate_flag_rules(Inputs(spark, data_dir).read("labelled_reviews"))


def keyword_match_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the word forms that trigger the keyword flag, to expose false positives such as 'fluorescent'."""
    return terms.count_keyword_forms(Inputs(spark, data_dir).read("reviews"))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each quarter's most frequent bigrams in flagged reviews, to show what the flag matches."""
    return terms.find_frequent_phrases(Inputs(spark, data_dir).read("reviews"))


def term_correlation_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the full vocabulary for the ten terms whose weekly frequency correlates most with each area's cases."""
    inputs = Inputs(spark, data_dir)
    return terms.find_top_correlated_terms(
        inputs.read("reviews"), case_weeks(inputs), inputs.read("products")
    )


def topic_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews matching each keyword topic per product and week."""
    inputs = Inputs(spark, data_dir)
    return topics.weekly_topic_counts(
        topics.count_topic_matches(
            inputs.read("reviews"), inputs.read("topic_keywords")
        )
    )


def topic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each topic with cases per area. Topics other than scent serve as negative controls."""
    inputs = Inputs(spark, data_dir)
    keywords = inputs.read("topic_keywords")
    matches = topics.count_topic_matches(inputs.read("reviews"), keywords)
    return topics.compute_topic_correlations(
        matches, keywords, case_weeks(inputs), inputs.read("products")
    )


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weeks in which a product's scent complaints spike above their trailing baseline."""
    return trends.detect_spikes(flagged_reviews(Inputs(spark, data_dir)))


def monthly_flagged_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of reviews that mention a scent, by category, by area and overall."""
    inputs = Inputs(spark, data_dir)
    return trends.compute_monthly_shares(
        flagged_reviews(inputs), inputs.read("products")
    )


def approx_complaining_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products with scent complaints per week, over a rolling four weeks and to date."""
    return trends.estimate_distinct_flagged_products(
        flagged_reviews(Inputs(spark, data_dir))
    )
