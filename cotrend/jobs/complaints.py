"""Jobs that train the complaint model and apply it in place of the keyword flag."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.defaults import START_DATE
from cotrend.jobs.outcome import Outcome
from cotrend.models.classifier import HOLDOUT_START, ComplaintModel, evaluate_accuracy
from cotrend.operators.cases import AREA_KEYS
from cotrend.operators.columns import filter_after_date
from cotrend.operators.correlation import expanding
from cotrend.operators.reviews import REVIEW_COUNT_COL
from cotrend.operators.weekly import area_weeks, case_weeks
from cotrend.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def train_model(
    warehouse: Warehouse, labelled_df: DataFrame, holdout_start: date = HOLDOUT_START
) -> dict:
    """Train and save ``complaint_model``, and return held-out accuracy for the model and the keyword baseline."""
    model = ComplaintModel.train(labelled_df, holdout_start)
    metrics = evaluate_accuracy(
        model.score(labelled_df.filter(F.col("review_date") >= holdout_start))
    )
    log.info("Held-out accuracy: %s", metrics)
    warehouse.table("complaint_model").replace(
        model.to_rows(warehouse.spark), held_out_accuracy=metrics
    )
    return metrics


def load_latest_model(warehouse: Warehouse) -> ComplaintModel:
    """Load the most recently trained model."""
    return ComplaintModel.from_rows(warehouse.table("complaint_model").read())


def correlate_complaints(
    warehouse: Warehouse, products: DataFrame, start: date = START_DATE
) -> Outcome:
    """Score the review table into ``scored_reviews``, and store each area's ``classified_correlation``."""
    scored_table = warehouse.table("scored_reviews")
    scored_table.replace(
        load_latest_model(warehouse).score(
            filter_after_date(warehouse.table("reviews").read(), "review_date", start)
        )
    )
    counts_df = scored_table.read().selectExpr(
        "*", f"1 AS {REVIEW_COUNT_COL}", "int(predicted) AS num_complaints"
    )
    weekly_cases_df = case_weeks(warehouse.table("daily_cases").read(), start)
    correlation_df = expanding(
        area_weeks(
            counts_df, weekly_cases_df, products, [REVIEW_COUNT_COL, "num_complaints"]
        ),
        AREA_KEYS,
        x="num_complaints",
    )
    return Outcome(
        warehouse.table("classified_correlation").create().sync(correlation_df)
    )
