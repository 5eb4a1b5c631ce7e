"""Keyword expansion: find synonyms and misspellings of topic keywords by distributional similarity.

Each word is represented by its contexts (the ``slot`` column): the two preceding and the two
following tokens, weighted by positive pointwise mutual information (PPMI). Words are compared only
with keywords, by joining on shared contexts, and never with each other. Multi-word keywords and
symbols such as $ have contexts like any other word.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotrend.operators.columns import with_columns_evaluated_once
from cotrend.operators.skew import salted_join
from cotrend.sources.folders import materialize, scratch_scope

log = logging.getLogger(__name__)

MIN_SYNONYM_USES = 20

# Minimum cosine similarity for both left and right contexts. Held-out keywords reach 0.6 or more, other words 0.45.
MIN_SYNONYM_SIMILARITY = 0.5

# Misspellings are too rare for a high cosine similarity. Instead, on at least one side, this fraction
# of the word's squared weight must come from contexts shared with the keyword.
MIN_MISSPELLING_SCORE = 0.5

# A word is suggested for a topic only if that topic accounts for this share of the word's total similarity.
MIN_TOPIC_SHARE = 2 / 3


def _tokenize(text: Column) -> Column:
    """Split text into words and symbols, replacing numbers with 0 and padding sentence boundaries with two periods."""
    text = F.regexp_replace(
        F.concat(F.lit("."), F.lower(text), F.lit(".")), "[.!?]+", ".."
    )
    return F.regexp_extract_all(
        F.regexp_replace(text, "[0-9]+", "0"), F.lit(r"\p{L}++|[0.%\p{Sc}]"), 0
    )


def _normalize_keywords(topic_keywords: DataFrame) -> DataFrame:
    """Lowercase and deduplicate each topic's keywords, and add their tokenized ``form``."""
    keywords = (
        topic_keywords.filter("keyword != ''")
        .select("topic", F.lower("keyword").alias("keyword"))
        .distinct()
    )
    return keywords.withColumn(
        "form", F.array_join(F.array_remove(_tokenize(F.col("keyword")), "."), " ")
    )


def _count_word_contexts(reviews: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count occurrences of each word and multi-word keyword per context. Contexts never cross sentence boundaries."""
    parts = F.split("form", " ")
    phrases = keywords.select(
        parts[0].alias("word"), "form", F.size(parts).alias("length")
    )
    phrases = phrases.filter("length > 1").distinct()
    max_phrase_length = phrases.agg(F.max("length")).first()[0] or 1
    tokenized = with_columns_evaluated_once(reviews, tokens=_tokenize(F.col("review")))
    exploded = tokenized.select("tokens", F.posexplode("tokens").alias("place", "word"))
    occurrences = exploded.filter("word NOT IN ('0', '.')").selectExpr(
        "word", f"slice(tokens, place - 1, {max_phrase_length + 4}) AS around"
    )
    phrase_starts = salted_join(occurrences, phrases, ["word"], ["around"])
    phrase_occurrences = phrase_starts.filter(
        "array_join(slice(around, 3, length), ' ') = form"
    )
    context_expr = "stack(2, -1, around[1], around[0], 1, around[length + 2], around[length + 3]) AS (side, near, far)"
    return (
        occurrences.withColumn("length", F.lit(1))
        .union(phrase_occurrences.select("form", "around", "length"))
        .selectExpr("word", context_expr)
        .groupBy("word", "side", "near", "far")
        .count()
        .selectExpr(
            "word",
            "side",
            "concat_ws(' ', side, near, far) AS slot",
            "near != '.' AS telling",
            "count",
        )
    )


def build_context_vectors(reviews: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return each word-context pair with positive PMI, with its ``weight`` and the word's frequency (``uses``)."""
    counts = materialize(_count_word_contexts(reviews, keywords))
    word_freq = counts.groupBy("word").agg(F.expr("sum(count) DIV 2 AS uses"))
    # A context that occurs only once cannot be shared by two words.
    context_freq = (
        counts.filter("telling")
        .groupBy("slot")
        .agg(F.sum("count").alias("fills"))
        .filter("fills > 1")
    )
    total_occurrences = counts.select(F.sum("count") / 2).scalar()
    joined = salted_join(
        materialize(salted_join(counts, word_freq, ["word"], ["slot"])),
        context_freq,
        ["slot"],
        ["word"],
    )
    # The last factor down-weights contexts seen only once or twice, whose PMI is mostly noise.
    weight = F.log(F.expr("count / uses / fills") * total_occurrences) * F.log1p(
        "count"
    )
    return joined.select("word", "uses", "side", "slot", weight.alias("weight")).filter(
        "weight > 0"
    )


def _warn_unused_keywords(keywords: DataFrame, vectors: DataFrame) -> None:
    unused = keywords.join(
        vectors.selectExpr("word AS form").distinct(), "form", "left_anti"
    )
    for topic, keyword in unused.select("topic", "keyword").toLocalIterator():
        log.warning(
            "%s: the keyword %r suggests nothing, since no review uses it whole among other words",
            topic,
            keyword,
        )


def _find_similar_words(vectors: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return the words that qualify as a misspelling or synonym of a keyword, with their ``similarity``."""
    squared_norms = vectors.groupBy("word", "side", "uses").agg(
        F.expr("sum(weight * weight) AS squares")
    )
    seed_vectors = vectors.selectExpr(
        "word AS keyword", "slot", "weight AS seed_weight"
    )
    seed_vectors = seed_vectors.join(keywords, "keyword", "left_semi")
    seed_squared_norms = squared_norms.toDF(
        "keyword", "side", "seed_uses", "seed_squares"
    ).join(keywords, "keyword", "left_semi")
    scored_pairs = (
        salted_join(vectors, seed_vectors, ["slot"], ["word"])
        .groupBy("word", "keyword", "side")
        .agg(
            F.expr("sum(weight * seed_weight) AS dot"),
            F.expr("sum(weight * weight) AS shared_squares"),
        )
        .join(squared_norms, ["word", "side"])
        .join(seed_squared_norms, ["keyword", "side"])
        .groupBy("word", "keyword", "uses", "seed_uses")
        .agg(
            F.expr(
                "if(count(*) = 2, min(dot / sqrt(squares * seed_squares)), 0) AS cosine"
            ),
            F.expr("max(shared_squares / squares) AS fit"),
        )
    )
    is_one_edit = F.levenshtein("word", "keyword", 1) == 1
    is_misspelling = (
        is_one_edit
        & F.expr("uses < seed_uses")
        & (F.col("fit") >= MIN_MISSPELLING_SCORE)
    )
    is_synonym = (F.col("uses") >= MIN_SYNONYM_USES) & (
        F.col("cosine") >= MIN_SYNONYM_SIMILARITY
    )
    similarity = F.round(
        F.when(is_misspelling, F.col("fit")).otherwise(F.col("cosine")), 6
    )
    kind = F.when(is_misspelling, "misspelling").otherwise("synonym")
    matches = scored_pairs.filter(is_misspelling | is_synonym)
    return matches.select(
        "word", "uses", "keyword", kind.alias("kind"), similarity.alias("similarity")
    )


def suggest_keywords(reviews: DataFrame, topic_keywords: DataFrame) -> DataFrame:
    """Suggest related words that a topic's keywords do not match yet, ranked best first by ``position``.

    ``kind`` is 'misspelling' for a rarer word at edit distance 1 from ``keyword`` that shares its contexts,
    and 'synonym' for a word with similar contexts. Logs a warning for keywords not found in the reviews.
    """
    keywords = _normalize_keywords(topic_keywords)
    with scratch_scope() as scope:
        vectors = scope.keep(materialize(build_context_vectors(reviews, keywords)))
    _warn_unused_keywords(keywords, vectors)
    similar = _find_similar_words(
        vectors, keywords.selectExpr("form AS keyword")
    ).withColumnRenamed("keyword", "form")
    candidates = similar.filter(F.col("word").rlike(r"^\p{L}+$")).join(keywords, "form")
    share = F.sum("similarity") / F.sum(F.sum("similarity")).over(
        Window.partitionBy("word")
    )
    best_match = F.max(F.struct("similarity", "kind", "keyword"))
    topic_scores = candidates.groupBy("topic", "word", "uses").agg(
        share.alias("share"), best_match.alias("best")
    )
    unambiguous = topic_scores.filter(F.col("share") >= MIN_TOPIC_SHARE)
    existing = keywords.toDF("listed_topic", "listed", "listed_form")
    suggestions = unambiguous.join(existing, F.expr("word = listed_form"), "left_anti")
    suggestions = suggestions.join(
        existing, F.expr("topic = listed_topic AND contains(word, listed)"), "left_anti"
    )
    rank_window = Window.partitionBy("topic").orderBy(
        (F.col("best.similarity") * F.log1p("uses")).desc(), "word"
    )
    position = F.row_number().over(rank_window).alias("position")
    return suggestions.select(
        "topic",
        position,
        F.col("word").alias("suggestion"),
        "best.kind",
        "best.keyword",
        "best.similarity",
        "uses",
    )
