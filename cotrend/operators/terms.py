"""Term frequencies in review text and their correlation with case counts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotrend.defaults import SCENT_PATTERN, START_DATE
from cotrend.functions.stats import round_for_ranking
from cotrend.functions.text import mentions, words
from cotrend.operators.columns import with_columns_evaluated_once, filter_after_date
from cotrend.operators.skew import top_n_per_group
from cotrend.operators.weekly import WEEKLY_CASES_COL, join_reviews_to_weeks
from cotrend.sources.folders import materialize


def count_keyword_forms(reviews: DataFrame, pattern: str = SCENT_PATTERN) -> DataFrame:
    """Count each word form that triggers the keyword flag, and the reviews in which it is the only trigger."""
    flagged = reviews.filter(mentions(F.col("review"), pattern))
    forms = F.sort_array(
        F.filter(words(F.col("review")), lambda word: mentions(word, pattern))
    )
    form = F.posexplode("forms").alias("place", "form")
    exploded = with_columns_evaluated_once(flagged, forms=forms).select(
        "product_id", "forms", form
    )
    is_first_occurrence = ~F.col("form").eqNullSafe(F.get("forms", F.col("place") - 1))
    is_only_form = F.element_at("forms", 1) == F.element_at("forms", -1)
    occurrences = exploded.select(
        "form",
        "product_id",
        is_first_occurrence.alias("first_use"),
        is_only_form.alias("only_form"),
    )
    return occurrences.groupBy("form").agg(
        F.count("*").alias("occurrences"),
        F.count_if("first_use").alias("num_reviews"),
        F.count_distinct("product_id").alias("num_products"),
        F.count_if(F.expr("first_use AND only_form")).alias("sole_trigger"),
    )


def find_frequent_phrases(
    reviews: DataFrame,
    support: float = 0.002,
    pattern: str = SCENT_PATTERN,
    start: date = START_DATE,
) -> DataFrame:
    """Find each quarter's frequent bigrams in flagged reviews using a frequent-items sketch.

    Every bigram with a relative frequency of at least ``support`` is returned, and none below half of it.
    The sketch is sized to keep the error under a quarter of ``support``, and only sketches are shuffled.
    """
    flagged = filter_after_date(
        reviews.filter(mentions(F.col("review"), pattern)), "review_date", start
    )
    tokenized = with_columns_evaluated_once(
        flagged, words=words(F.col("review")), quarter=F.trunc("review_date", "quarter")
    )
    bigram_ends = tokenized.select(
        "quarter", "words", F.posexplode("words").alias("place", "word")
    ).filter("place > 0")
    bigrams = bigram_ends.selectExpr(
        "quarter", "words[place - 1] || ' ' || word AS phrase"
    )
    top_k = F.expr(f"approx_top_k(phrase, {round(2 / support)}, {round(16 / support)})")
    return (
        bigrams.groupBy("quarter")
        .agg(top_k.alias("top"), F.count("*").alias("total_phrases"))
        .select(
            "quarter", F.inline("top").alias("phrase", "occurrences"), "total_phrases"
        )
        .filter(F.col("occurrences") >= 0.75 * support * F.col("total_phrases"))
    )


def standardize_weekly_cases(weeks: DataFrame) -> DataFrame:
    """Compute each area's number of ``weeks`` and weekly ``z_score`` (null if constant) from ``case_weeks``."""
    area_window = Window.partitionBy("area_id")
    return weeks.select(
        "area_id",
        "week",
        "reported_days",
        F.count("*").over(area_window).alias("weeks"),
        F.try_divide(
            F.col(WEEKLY_CASES_COL) - F.avg(WEEKLY_CASES_COL).over(area_window),
            F.stddev_pop(WEEKLY_CASES_COL).over(area_window),
        ).alias("z_score"),
    )


def correlate_term_counts(weekly: DataFrame, *keys: str) -> DataFrame:
    """Sum ``uses`` per area and ``keys``, and correlate them with the ``standardize_weekly_cases`` z-scores.

    The input may be sparse, since weeks with a zero count add nothing to the sums used for the coefficient.
    """
    sums = weekly.groupBy("area_id", *keys, "weeks").agg(
        F.sum("uses").alias("num_reviews"),
        F.expr("sum(uses * z_score) AS products"),
        F.expr("sum(double(uses) * uses) AS squares"),
        F.expr("max(uses) AS most"),
    )
    coefficient = F.expr(
        "greatest(-1, least(1, products / sqrt(weeks * squares - double(num_reviews) * num_reviews)))"
    )
    both_have_variance = F.expr("products IS NOT NULL AND most * weeks > num_reviews")
    return sums.select(
        "area_id",
        *keys,
        "num_reviews",
        F.when(both_have_variance, coefficient).alias("correlation_coeff"),
    )


def find_top_correlated_terms(
    reviews: DataFrame,
    weeks: DataFrame,
    products: DataFrame,
    top_n: int = 10,
    min_reviews: int = 20,
    start: date = START_DATE,
) -> DataFrame:
    """Return, per area, the terms whose weekly review counts correlate best with its ``case_weeks``.

    Counts by term and week far outnumber the reviews, so they are aggregated within the partition that holds the
    area's reviews. Only areas that span several partitions shuffle their counts, each of which covers many reviews.
    """
    standardized = materialize(
        standardize_weekly_cases(weeks).filter("z_score IS NOT NULL")
    )
    joined = join_reviews_to_weeks(reviews, standardized, products, start).filter(
        "counted"
    )

    def correlate(df: DataFrame, *partition_cols: str) -> DataFrame:
        exploded = df.withColumn(
            "term", F.explode(F.array_distinct(words(F.col("review"))))
        )
        term_counts = exploded.groupBy(
            "area_id", *partition_cols, "term", "weeks", "week", "z_score"
        ).agg(F.count("*").alias("uses"))
        return correlate_term_counts(term_counts, *partition_cols, "term").drop(
            *partition_cols
        )

    scored = correlate(joined.filter("slots = 1"), "slot").union(
        correlate(joined.filter("slots > 1"))
    )
    scored = scored.filter(F.col("num_reviews") >= min_reviews).dropna()
    top_terms = top_n_per_group(
        scored,
        ["area_id"],
        [round_for_ranking("correlation_coeff").desc(), "term"],
        top_n,
    )
    return top_terms.select(
        "area_id", "position", "term", "num_reviews", "correlation_coeff"
    )
