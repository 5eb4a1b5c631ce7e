"""Unsupervised discovery of complaint themes by community detection on a word co-occurrence graph.

Spark counts word co-occurrences across all reviews and partitions the resulting graph by modularity.
The vocabulary is not truncated, and the graph stays in DataFrames throughout. On texts as short as
reviews, this gives far more coherent themes than a document-level topic model.
"""

from datetime import date

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotrend.defaults import START_DATE
from cotrend.functions.text import words
from cotrend.operators.columns import with_columns_evaluated_once, filter_after_date
from cotrend.operators.communities import detect_communities
from cotrend.operators.correlation import expanding
from cotrend.operators.skew import salted_join, get_shuffle_partitions, top_n_per_group
from cotrend.operators.weekly import WEEKLY_CASES_COL, join_reviews_to_weeks
from cotrend.sources.folders import materialize, scratch_scope

CLAUSE_DELIMITERS = ".!?,;:()\n"
LABEL_WORDS = 8

# Require several recurring words per theme, to exclude fixed phrases and rare words from a single review.
MIN_THEME_WORDS = 3
MIN_PAIRS_PER_WORD = 8

# Broadcast up to this many theme words to avoid shuffling every word of every review.
MAX_BROADCAST_WORDS = 1 << 19


def _count_cooccurrences(reviews: DataFrame) -> DataFrame:
    """Count pairs of different content words in the same clause with at most one content word between them."""
    tokens = F.regexp_extract_all(
        F.lower("review"), F.lit(rf"\p{{L}}++|[{CLAUSE_DELIMITERS}]"), 0
    )
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    tokenized = with_columns_evaluated_once(
        reviews, tokens=F.filter(tokens, lambda token: ~token.isin(stop_words))
    )
    trigrams = (
        tokenized.select("tokens", F.posexplode("tokens").alias("place", "word"))
        .selectExpr(
            "word",
            "get(tokens, place + 1) AS second",
            "get(tokens, place + 2) AS third",
        )
        .filter(
            ~F.col("word").isin(*CLAUSE_DELIMITERS)
            & ~F.col("second").isin(*CLAUSE_DELIMITERS)
        )
    )
    pairs = trigrams.select(
        "word", F.explode(F.array("second", "third")).alias("other")
    )
    return (
        pairs.filter(~F.col("other").isin(*CLAUSE_DELIMITERS) & F.expr("word != other"))
        .groupBy("word", "other")
        .count()
    )


def discover_themes(
    reviews: DataFrame, resolution: float = 2.0, narrow: bool = False
) -> DataFrame:
    """Return each theme ``word`` with its ``theme_id`` (the theme's most frequent word) and the theme's ``top_words``.

    Each word belongs to at most one theme. A higher ``resolution`` gives smaller themes. Generic words
    can merge unrelated complaints into one theme. Setting ``narrow`` avoids that, but may split
    different phrasings of the same complaint into separate themes.
    """
    with scratch_scope() as scope:
        members = detect_communities(
            _count_cooccurrences(reviews), resolution, cohesive=narrow
        )
        members = members.filter(F.col("degree") >= MIN_PAIRS_PER_WORD)
        themes = (
            members.groupBy("community")
            .count()
            .filter(F.col("count") >= MIN_THEME_WORDS)
        )
        top_words = top_n_per_group(
            members, ["community"], [F.desc("degree"), "node"], LABEL_WORDS
        ).groupBy("community")
        labels = top_words.agg(
            F.sort_array(F.collect_list(F.struct("position", "node")))["node"].alias(
                "label"
            )
        )
        labelled = salted_join(
            members,
            labels.join(themes, "community", "left_semi"),
            ["community"],
            ["node"],
        )
        theme_words = labelled.selectExpr(
            "node AS word",
            "label[0] AS theme_id",
            "array_join(label, ' ') AS top_words",
        )
        return scope.keep(materialize(theme_words))


def _count_weekly_mentions(themes: DataFrame, weekly_reviews: DataFrame) -> DataFrame:
    """Count each theme's ``mentions`` by area and week in the output of ``join_reviews_to_weeks``.

    Mentions in reviews that are not ``counted`` get a null week.
    """
    week = F.when(F.col("counted"), F.col("week")).alias("week")
    review_words = weekly_reviews.select(
        "area_id", week, F.explode(words(F.col("review"))).alias("word")
    )
    theme_words = themes.select("word", "theme_id")
    if theme_words.count() <= MAX_BROADCAST_WORDS:
        matched = review_words.join(F.broadcast(theme_words), "word")
    else:
        matched = salted_join(review_words, theme_words, ["word"], ["area_id", "week"])
    return matched.groupBy("area_id", "theme_id", "week").agg(
        F.count("*").alias("mentions")
    )


def track_themes(
    themes: DataFrame,
    reviews: DataFrame,
    weeks: DataFrame,
    products: DataFrame,
    start: date = START_DATE,
) -> DataFrame:
    """Compute each theme's share of all theme mentions by area and week, and its expanding correlation with cases.

    An area has rows for every theme that its reviews mention at least once. Weeks with no theme
    mentions in that area have a null share and are excluded from the correlation.
    """
    weeks, num_partitions = materialize(weeks), get_shuffle_partitions(weeks)
    mentions = materialize(
        _count_weekly_mentions(
            themes, join_reviews_to_weeks(reviews, weeks, products, start)
        )
    )
    totals = mentions.groupBy("area_id", "week").agg(F.sum("mentions").alias("total"))
    calendar = (
        weeks.join(totals, ["area_id", "week"], "left")
        .repartition(num_partitions, "area_id")
        .groupBy("area_id")
    )
    calendar = calendar.agg(
        F.sort_array(F.collect_list(F.struct("week", WEEKLY_CASES_COL, "total"))).alias(
            "weeks"
        )
    )

    # Join each theme to its area's weeks as a single array, so the exploded theme-by-week grid is never shuffled.
    entries = F.collect_list(
        F.when(F.col("week").isNotNull(), F.struct("week", "mentions"))
    )
    theme_counts = mentions.groupBy("area_id", "theme_id").agg(
        F.map_from_entries(entries).alias("counts")
    )
    labelled = salted_join(
        theme_counts,
        themes.select("theme_id", "top_words").distinct(),
        ["theme_id"],
        ["area_id"],
    )
    grid = labelled.repartition(num_partitions, "area_id").join(
        calendar.hint("merge"), "area_id"
    )
    series_keys = ["area_id", "theme_id", "top_words"]
    shares = (
        grid.select(*series_keys, "counts", F.inline("weeks"))
        .withColumn("mentions", F.expr("coalesce(counts[week], 0)"))
        .withColumn("theme_share", F.try_divide("mentions", "total"))
    )
    columns = (
        *series_keys,
        "week",
        "mentions",
        "theme_share",
        WEEKLY_CASES_COL,
        "correlation_coeff",
    )
    return expanding(shares, series_keys, x="theme_share").select(*columns)
