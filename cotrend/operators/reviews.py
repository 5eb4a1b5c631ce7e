"""Clean, flag and count stored reviews."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.defaults import SCENT_PATTERN, SCENT_WORDS, START_DATE
from cotrend.functions.text import (
    denies_scent,
    has_content,
    mentions,
    remove_emoji,
    strip_text,
)
from cotrend.operators.columns import with_columns_evaluated_once, filter_after_date
from cotrend.operators.marks import filter_by_running_watermark, with_watermarks

PRODUCT_KEYS = ("product_id",)

# All stored reviews are negative. The flagged count covers those that match the keyword pattern.
REVIEW_COUNT_COL = "num_negative_reviews"
FLAGGED_COUNT_COL = "num_no_scent_reviews"
COUNT_COLS = (REVIEW_COUNT_COL, FLAGGED_COUNT_COL)


def drop_blank_reviews(reviews: DataFrame) -> DataFrame:
    """Trim ``review`` and drop the rows where it is empty or only a placeholder."""
    return with_columns_evaluated_once(
        reviews, review=strip_text(F.col("review"))
    ).filter(has_content(F.col("review")))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Apply the same text cleaning as the page load, counting the removed emoji code points in ``removed_chars``."""
    cleaned = drop_blank_reviews(reviews).withColumn(
        "cleaned", remove_emoji(F.col("review"))
    )
    changes = {
        "removed_chars": F.length("review") - F.length("cleaned"),
        "review": F.col("cleaned"),
    }
    return cleaned.withColumns(changes).drop("cleaned")


def flag_reviews(
    reviews: DataFrame, pattern: str = SCENT_PATTERN, start: date = START_DATE
) -> DataFrame:
    """Return the reviews with a valid date after ``start``, adding a 0/1 indicator for each count column."""
    text = F.col("review")
    flags = {
        REVIEW_COUNT_COL: text.isNotNull().cast("int"),
        FLAGGED_COUNT_COL: mentions(text, pattern).eqNullSafe(True).cast("int"),
    }
    return with_columns_evaluated_once(
        filter_after_date(reviews, "review_date", start), **flags
    )


def sum_by(
    df: DataFrame, keys: Sequence, measures: Sequence[str] = COUNT_COLS
) -> DataFrame:
    """Sum each measure per group, preserving its column name."""
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def daily_counts(
    reviews: DataFrame,
    pattern: str = SCENT_PATTERN,
    start: date = START_DATE,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Count total and flagged reviews per series and day."""
    return sum_by(flag_reviews(reviews, pattern, start), [*keys, "review_date"])


def compute_incremental_daily_counts(
    reviews: DataFrame,
    watermarks: DataFrame,
    pattern: str = SCENT_PATTERN,
    start: date = START_DATE,
) -> DataFrame:
    """Return the daily counts appended by processing the loads in order. Each day is counted from a single load."""
    new_reviews = with_watermarks(
        reviews, watermarks, PRODUCT_KEYS, ["review_date"], start
    ).filter("review_date > string(mark)")
    load_counts = daily_counts(
        new_reviews, pattern, start, keys=[*PRODUCT_KEYS, "loaded_at"]
    )
    return filter_by_running_watermark(
        load_counts, PRODUCT_KEYS, "review_date", ["loaded_at"]
    )


def count_daily_negations(reviews: DataFrame, start: date = START_DATE) -> DataFrame:
    """Count the reviews that mention a scent and those that negate one, per product and day."""
    # A negation always contains a scent word, so the more expensive check runs on flagged reviews only.
    negation = F.when(
        F.col(FLAGGED_COUNT_COL) == 1, denies_scent(F.col("review")).cast("int")
    ).otherwise(0)
    flagged = flag_reviews(reviews, start=start).withColumn("num_denials", negation)
    return sum_by(
        flagged, [*PRODUCT_KEYS, "review_date"], [FLAGGED_COUNT_COL, "num_denials"]
    )


def evaluate_flag_rules(labelled: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each flagging rule against human labels."""
    text, label = F.col("review"), F.col("no_scent")
    rules = {word: mentions(text, word) for word in SCENT_WORDS}
    rules |= {
        "any_keyword": mentions(text),
        "denial": mentions(text) & denies_scent(text),
    }
    predictions = with_columns_evaluated_once(
        labelled.filter(text.isNotNull() & label.isNotNull()), **rules
    )
    confusion_counts = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(F.col(name) & label).alias("true_pos"),
            F.count_if(F.col(name) & ~label).alias("false_pos"),
            F.count_if(~F.col(name) & label).alias("false_neg"),
            F.count_if(~F.col(name) & ~label).alias("true_neg"),
        )
        for name in rules
    ]
    return (
        predictions.agg(F.array(*confusion_counts).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("precision", F.expr("try_divide(true_pos, true_pos + false_pos)"))
        .withColumn("recall", F.expr("try_divide(true_pos, true_pos + false_neg)"))
    )
