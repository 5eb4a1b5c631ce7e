"""Queries that fit a model to the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrend.functions.dates import week_of
from cotrend.jobs.complaints import correlate_complaints, load_latest_model, train_model
from cotrend.models import (
    classifier,
    clusters,
    expansion,
    matching,
    odds,
    panel,
    themes,
)
from cotrend.models.curves import Grid
from cotrend.operators.reviews import FLAGGED_COUNT_COL, sum_by
from cotrend.operators.weekly import WEEKLY_CASES_COL, with_case_incidence
from cotrend.plans.shared import case_weeks, flagged_reviews
from cotrend.sources.inputs import Inputs
from cotrend.sources.warehouse import Warehouse

# Products with fewer flagged reviews are too sparse for curve matching.
MIN_FLAGGED_REVIEWS = 20

# 90% of products must get a near-optimal area. The sample's recall target is higher to allow for sampling error.
SAMPLE_RECALL = 0.97


def complaint_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a no-scent complaint classifier on earlier labelled reviews and score the holdout set."""
    inputs = Inputs(spark, data_dir)
    labelled_reviews = inputs.read_for_parsing("labelled_reviews")
    warehouse = Warehouse.scratch(inputs)
    train_model(warehouse, labelled_reviews)
    holdout = labelled_reviews.filter(F.col("review_date") >= classifier.HOLDOUT_START)
    return (
        load_latest_model(warehouse)
        .score(holdout)
        .select("label_id", "probability", "predicted")
    )


def classified_weekly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's weekly correlation using classifier predictions instead of the keyword flag."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(inputs, "reviews", "daily_cases")
    train_model(warehouse, inputs.read_for_parsing("labelled_reviews"))
    correlate_complaints(warehouse, inputs.read("products"))
    return warehouse.table("classified_correlation").read()


def review_theme_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover themes without keywords and correlate each theme's weekly share with cases per area."""
    inputs = Inputs(spark, data_dir)
    reviews = inputs.read_for_parsing("reviews")
    return themes.track_themes(
        themes.discover_themes(reviews),
        reviews,
        case_weeks(inputs),
        inputs.read("products"),
    )


def narrow_review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms of narrow, single-issue complaint themes as candidates for keyword topics."""
    return themes.discover_themes(
        Inputs(spark, data_dir).read_for_parsing("reviews"), narrow=True
    )


def learned_keyword_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest synonyms and misspellings to add to each topic's keywords, based on contextual similarity."""
    inputs = Inputs(spark, data_dir)
    return expansion.suggest_keywords(
        inputs.read_for_parsing("reviews"), inputs.read("topic_keywords")
    )


def complaint_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the odds that a review mentions a scent as a function of local case incidence, per category."""
    inputs = Inputs(spark, data_dir)
    incidence = with_case_incidence(case_weeks(inputs), inputs.read("areas"))
    return odds.fit_complaint_odds(
        flagged_reviews(inputs), incidence, inputs.read("products")
    )


def panel_case_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of local cases on scent complaints per category, with product and week fixed effects."""
    inputs = Inputs(spark, data_dir)
    incidence = with_case_incidence(case_weeks(inputs), inputs.read("areas"))
    return panel.estimate_case_effects(
        flagged_reviews(inputs), incidence, inputs.read("products")
    )


def area_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas into six clusters by the shape of their weekly case curves, so similar areas can be compared."""
    inputs = Inputs(spark, data_dir)
    grid = Grid.of_cases(inputs.read("daily_cases"))
    [curves] = grid.unit_curves(
        grid.series(case_weeks(inputs), "area_id", WEEKLY_CASES_COL)
    )
    return clusters.cluster_curves(curves, grid.weeks).withColumnRenamed(
        "id", "area_id"
    )


def approx_best_matching_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which area's cases best match each product's complaints, since customers may live in any area."""
    inputs = Inputs(spark, data_dir)
    grid = Grid.of_cases(inputs.read("daily_cases"))
    flagged_counts = flagged_reviews(inputs).filter(F.col(FLAGGED_COUNT_COL) > 0)
    weekly_complaints = sum_by(
        flagged_counts,
        ["product_id", week_of("review_date").alias("week")],
        [FLAGGED_COUNT_COL],
    )
    product_series = grid.series(
        weekly_complaints, "product_id", FLAGGED_COUNT_COL
    ).filter(F.col("total") >= MIN_FLAGGED_REVIEWS)
    curves = grid.unit_curves(
        product_series, grid.series(case_weeks(inputs), "area_id", WEEKLY_CASES_COL)
    )
    matches = matching.find_best_matches(*curves, recall=SAMPLE_RECALL)
    return matches.withColumnsRenamed({"id": "product_id", "match": "area_id"})
