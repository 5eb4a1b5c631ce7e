"""Match reviews against a table of topic keywords."""

import math
from collections import defaultdict
from collections.abc import Iterator
from datetime import date

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrend.defaults import START_DATE
from cotrend.functions.dates import week_of
from cotrend.operators.columns import filter_after_date
from cotrend.operators.reviews import sum_by
from cotrend.operators.skew import salted_join
from cotrend.operators.terms import correlate_term_counts, standardize_weekly_cases
from cotrend.operators.weekly import sum_reported_days, aggregate_by_area
from cotrend.sources.folders import materialize, release_materialized

# Approximate size in bytes of the keyword rows used to build one automaton.
SHARD_BYTES = 2 << 20
TOPICS_PER_BUNDLE = 1_024


def _iter_keyword_shards(keywords: DataFrame) -> Iterator[list]:
    """Yield all ``(topic, keyword)`` rows, collecting one shard of bounded size to the driver at a time."""
    total_bytes = (
        keywords.agg(F.sum(F.octet_length(F.concat(*keywords.columns)))).first()[0] or 0
    )
    num_shards = math.ceil(total_bytes / SHARD_BYTES)
    for shard_index in range(num_shards):
        if rows := keywords.filter(
            F.pmod(F.xxhash64(*keywords.columns), num_shards) == shard_index
        ).collect():
            yield rows


def _match_topics(text: Column, shard: list) -> Column:
    """Return the topics whose keywords occur in ``text``, using a single pass of an Aho-Corasick automaton."""
    topics_by_keyword = defaultdict(list)
    automaton = ahocorasick.Automaton()
    for topic, keyword in shard:
        topics_by_keyword[keyword].append(topic)
    for keyword, topics in topics_by_keyword.items():
        automaton.add_word(keyword, topics)
    automaton.make_automaton()

    @F.arrow_udf("array<string>")
    def find_topics(texts: pa.Array) -> pa.Array:
        matches = [
            {topic for _, topics in automaton.iter(review_text) for topic in topics}
            for review_text in texts.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.string()))

    return find_topics(text)


def count_topic_matches(
    reviews: DataFrame, topic_keywords: DataFrame, start: date = START_DATE
) -> DataFrame:
    """Return one ``(product_id, review_date, topic, num_reviews)`` row per review and matching topic.

    A review matches a topic if it contains one of its keywords as a case-insensitive substring. The
    review text is scanned once per keyword shard and is never shuffled.
    """
    keywords = (
        topic_keywords.filter("keyword != ''")
        .select("topic", F.lower("keyword").alias("keyword"))
        .distinct()
    )
    valid_reviews = filter_after_date(
        reviews.filter("review IS NOT NULL"), "review_date", start
    )
    text = F.make_valid_utf8(F.lower("review"))
    empty_topics = F.array().cast("array<string>")
    checkpoint = matched = valid_reviews.select(
        "product_id", "review_date", text.alias("text"), empty_topics.alias("topics")
    )
    for shard_index, shard in enumerate(_iter_keyword_shards(keywords)):
        if shard_index:
            previous_checkpoint = checkpoint
            checkpoint = materialize(matched)
            release_materialized(previous_checkpoint)
        matched = checkpoint.withColumn(
            "topics", F.array_union("topics", _match_topics(F.col("text"), shard))
        )
    return matched.select(
        "product_id",
        "review_date",
        F.explode("topics").alias("topic"),
        F.lit(1).alias("num_reviews"),
    )


def weekly_topic_counts(matches: DataFrame) -> DataFrame:
    """Count matching reviews per product, topic and week."""
    return sum_by(
        matches,
        ["product_id", "topic", week_of("review_date").alias("week")],
        ["num_reviews"],
    )


def _cross_join_topics(areas: DataFrame, topic_keywords: DataFrame) -> DataFrame:
    """Cross join area IDs with topic names, shuffling the names in hash buckets of bounded size."""
    topics = topic_keywords.select("topic").distinct()
    num_buckets = topics.count() // TOPICS_PER_BUNDLE + 1
    bucket = F.pmod(F.hash("topic"), num_buckets).alias("bundle")
    topic_buckets = topics.groupBy(bucket).agg(F.collect_list("topic").alias("topics"))
    replicated_areas = areas.withColumn(
        "bundle", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return salted_join(replicated_areas, topic_buckets, ["bundle"], ["area_id"]).select(
        "area_id", F.explode("topics").alias("topic")
    )


def compute_topic_correlations(
    matches: DataFrame, topic_keywords: DataFrame, weeks: DataFrame, products: DataFrame
) -> DataFrame:
    """Count matching reviews per area and topic, and compute their weekly correlation with new cases.

    Only weeks with a match are aggregated. Area-topic pairs with no matches are added at the end.
    """
    cases = materialize(standardize_weekly_cases(weeks))
    area_counts = aggregate_by_area(matches, products, ["num_reviews"], ["topic"]).join(
        cases, ["area_id", "week"]
    )
    correlations = correlate_term_counts(
        area_counts.withColumn("uses", sum_reported_days("num_reviews")), "topic"
    )
    areas = cases.select("area_id").intersect(products.select("area_id").distinct())
    return (
        _cross_join_topics(areas, topic_keywords)
        .join(correlations, ["area_id", "topic"], "left")
        .fillna(0, "num_reviews")
    )
