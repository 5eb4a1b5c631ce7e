"""Tests for the review text models, using holdout labels and synthetic data with known structure."""

import itertools
import random
import statistics
import string
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from cotrend.jobs.complaints import load_latest_model, train_model
from cotrend.models import classifier
from cotrend.models.classifier import HOLDOUT_START, ComplaintModel
from cotrend.models.expansion import suggest_keywords
from cotrend.models.themes import discover_themes
from cotrend.plans import models, reviews_sql, shared_sql
from cotrend.sources.inputs import Inputs
from tests.support import assert_rows_equal, day, create_df, read_input_rows, query_rows


def correlation_or_none(xs: list, ys: list) -> float | None:
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None]
    return (
        statistics.correlation(*zip(*pairs))
        if pairs and all(len(set(values)) > 1 for values in zip(*pairs))
        else None
    )


def generate_synthetic_words(count: int) -> list[str]:
    return [
        "zq" + "".join(letters)
        for letters in itertools.islice(
            itertools.product(string.ascii_lowercase, repeat=4), count
        )
    ]


def get_theme_words(reviews_df) -> list[list[str]]:
    words_by_theme = defaultdict(list)
    for row in discover_themes(reviews_df).collect():
        words_by_theme[row.theme_id].append(row.word)
    return sorted(map(sorted, words_by_theme.values()))


def test_classifier_scores_every_holdout_review(spark, data_dir):
    holdout_reviews = {
        label_id: review
        for label_id, _, review_date, review, _ in read_input_rows(
            data_dir, "labelled_reviews"
        )
        if review_date and review_date >= HOLDOUT_START and review is not None
    }
    predictions = models.complaint_classifier(spark, data_dir).collect()
    assert sorted(row.label_id for row in predictions) == sorted(holdout_reviews)
    assert all(
        0 <= row.probability <= 1 and row.predicted == (row.probability >= 0.5)
        for row in predictions
    )
    assert len(
        {(holdout_reviews[row.label_id], row.probability) for row in predictions}
    ) == len(set(holdout_reviews.values()))


def test_classifier_outperforms_keyword_flag_without_holdout_leakage(
    spark, sample_dir, warehouse
):
    labelled_df = Inputs(spark, sample_dir).read("labelled_reviews")
    metrics = train_model(warehouse, labelled_df)
    assert metrics["model"] >= 0.9 and metrics["model"] > metrics["keyword_flag"]
    assert load_latest_model(warehouse) == ComplaintModel.train(
        labelled_df.filter(labelled_df.review_date < HOLDOUT_START).repartition(3)
    )


def test_classifier_learns_rare_predictive_term_among_frequent_noise_terms(spark):
    # 80,000 synthetic unigrams and bigrams carry no signal, and each appears in more reviews than the predictive term.
    words = generate_synthetic_words(40_000)
    noise = [
        (" ".join(words[start::10]), label)
        for start in range(10)
        for label in (True, False) * 6
    ]
    examples = noise + [("pongless", True)] * 8 + [("fine", False)] * 8
    model = ComplaintModel.train(
        create_df(
            spark,
            "labelled_reviews",
            [(1, 1, day("2020-05-05"), *row) for row in examples],
        )
    )
    scores = dict(
        model.score(create_df(spark, "review string", [("pongless",), ("unheard",)]))
        .drop("predicted")
        .collect()
    )
    assert scores["pongless"] > 0.85 and scores["unheard"] < 0.6


def test_classifier_warns_when_training_does_not_converge(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(classifier, "MAX_ITERATIONS", 2)
    with pytest.warns(RuntimeWarning, match="not converged"):
        ComplaintModel.train(Inputs(spark, sample_dir).read("labelled_reviews"))


def test_load_latest_model_raises_without_trained_model(warehouse):
    with pytest.raises(FileNotFoundError, match="complaint_model"):
        load_latest_model(warehouse)


def test_classified_weekly_correlation_counts_predicted_complaints(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    model = ComplaintModel.train(inputs.read("labelled_reviews"))
    predictions = dict(
        model.score(inputs.read("reviews")).select("review", "predicted").collect()
    )
    reviews_query = f"SELECT area_id, week, review FROM ({shared_sql.join_to_case_days(reviews_sql.DATED_REVIEWS)})"
    complaints = Counter(
        (area, week)
        for area, week, review in query_rows(data_dir, reviews_query)
        if predictions.get(review)
    )
    expected = []
    history = defaultdict(lambda: ([], []))
    for area, week, total, _, cases, _ in sorted(
        query_rows(data_dir, shared_sql.AREA_WEEKLY_CORRELATION)
    ):
        expected.append(
            (
                area,
                week,
                total,
                complaints[area, week],
                cases,
                correlation_or_none(*history[area]),
            )
        )
        history[area][0].append(complaints[area, week])
        history[area][1].append(cases)
    assert_rows_equal(models.classified_weekly_correlation(spark, data_dir), expected)


def test_discover_themes_recovers_synthetic_themes(spark):
    expected_themes = [
        {"wick", "flame", "soot", "smoke"},
        {"parcel", "courier", "late", "van"},
        {"scent", "weak", "faint", "odour"},
    ]
    rng = random.Random(5)
    sentences = [
        [
            " the ".join(rng.sample(sorted(theme), 3))
            for theme in rng.sample(expected_themes, 2)
        ]
        for _ in range(300)
    ]
    reviews_df = create_df(
        spark,
        "review string",
        [(". ".join(pair).upper(),) for pair in sentences] + [(None,), ("",), ("?!",)],
    )
    assert get_theme_words(reviews_df) == sorted(map(sorted, expected_themes))


def test_discover_themes_recovers_hundreds_of_themes_including_rare_ones(spark):
    words = generate_synthetic_words(1_200)
    rng = random.Random(7)
    expected_themes = [words[start : start + 4] for start in range(0, 1_200, 4)]
    texts = [
        " ".join(rng.sample(theme, 3))
        for rank, theme in enumerate(expected_themes, 1)
        for _ in range(20 + 3_000 // rank)
    ]
    assert (
        get_theme_words(create_df(spark, "review string", zip(texts)))
        == expected_themes
    )


def test_narrow_themes_separate_keywords_of_unrelated_topics(spark, sample_dir):
    keywords = {
        (topic, keyword.lower())
        for topic, keyword in read_input_rows(sample_dir, "topic_keywords")
    }
    theme_words_df = (
        models.narrow_review_themes(spark, sample_dir)
        .groupBy("theme_id")
        .agg({"word": "collect_list"})
    )
    themes = [words for _, words in theme_words_df.collect()]
    topic_counts = [
        counts
        for words in themes
        if (counts := Counter(topic for topic, word in keywords if word in words))
    ]
    assigned_count = sum(counts.total() for counts in topic_counts)
    assert (
        assigned_count >= 30
        and sum(max(counts.values()) for counts in topic_counts)
        >= 0.85 * assigned_count
    )
    assert max(map(len, themes)) < 250


def test_theme_shares_sum_to_one_and_correlation_uses_prior_weeks(spark, data_dir):
    series = defaultdict(list)
    totals = defaultdict(float)
    for row in sorted(models.review_theme_model(spark, data_dir).collect()):
        series[row.area_id, row.theme_id].append(row)
        totals[row.area_id, row.week] += row.theme_share or 0
    assert all(total == 0 or total == pytest.approx(1) for total in totals.values())
    for *prior_rows, latest_row in series.values():
        assert not prior_rows or latest_row.week - prior_rows[0].week == timedelta(
            7 * len(prior_rows)
        )
        expected = correlation_or_none(
            [row.theme_share for row in prior_rows],
            [row.number_of_cases_weekly for row in prior_rows],
        )
        assert latest_row.correlation_coeff == pytest.approx(expected, abs=1e-9)


def test_scent_theme_has_highest_correlation_with_cases(spark, sample_dir):
    themes_df = models.review_theme_model(spark, sample_dir).filter(
        "week > DATE '2022-01-01'"
    )
    top_theme = max(
        themes_df.groupBy("top_words").avg("correlation_coeff").dropna().collect(),
        key=lambda row: row[1],
    )
    assert {"scent", "smell"} <= set(top_theme.top_words.split())


def test_suggest_keywords_finds_synonyms_and_misspellings(spark):
    rng = random.Random(6)
    # The misspellings are synthetic. "broker" is also one edit from a keyword, but appears in a different context.
    damage_words = (
        ["broken"] * 60
        + ["cracked"] * 60
        + ["smashed"] * 60
        + ["unbroken"] * 60
        + ["brokn"] * 3
    )
    texts = [
        rng.choice(
            ["the jar arrived {} in its box", "its lid was {} on arrival"]
        ).format(word)
        for word in damage_words
    ]
    texts += (
        ["ask my broker about shares"] * 30 + ["we waited for weeks"] * 100 + [None, ""]
    )
    keywords_df = create_df(
        spark,
        "topic_keywords",
        [("damage", "Broken"), ("damage", "cracked"), ("price", "$"), ("other", "")],
    )
    suggestions_df = suggest_keywords(
        create_df(spark, "review string", zip(texts)), keywords_df
    )
    result_df = suggestions_df.select("topic", "position", "suggestion", "kind")
    assert_rows_equal(
        result_df,
        [("damage", 1, "smashed", "synonym"), ("damage", 2, "brokn", "misspelling")],
    )


def test_suggest_keywords_expands_phrases_and_symbols_and_logs_unused_keywords(
    spark, caplog
):
    # The misspelling is synthetic and appears only once.
    texts = [
        f"i rang the {term} for two hours"
        for term in ["help desk", "hotline"] * 30 + ["helpdesk"]
    ]
    texts += [f"it cost me 30 {term} in all" for term in ["$", "bucks"] * 30] + [
        "we waited for weeks"
    ] * 100
    keywords_df = create_df(
        spark,
        "topic_keywords",
        [("service", "Help-Desk"), ("price", "$"), ("recall", "safety notice")],
    )
    result_df = suggest_keywords(
        create_df(spark, "review string", zip(texts)), keywords_df
    ).select("keyword", "suggestion", "kind")
    assert_rows_equal(
        result_df,
        [
            ("help-desk", "hotline", "synonym"),
            ("help-desk", "helpdesk", "misspelling"),
            ("$", "bucks", "synonym"),
        ],
    )
    assert [record.args for record in caplog.records if "expansion" in record.name] == [
        ("recall", "safety notice")
    ]


def test_suggest_keywords_recovers_holdout_synonyms(spark, sample_dir):
    """Keep one keyword from each of two synonym sets and hold out the rest."""
    inputs = Inputs(spark, sample_dir)
    holdout_synonyms = {
        "scent": ["smell", "fragrance"],
        "damage": ["cracked", "shattered", "chipped", "dented", "leak", "scuffed"],
    }
    keywords_df = inputs.read("topic_keywords")
    suggestions_df = suggest_keywords(
        inputs.read("reviews"),
        keywords_df.filter(
            ~keywords_df.keyword.isin(sum(holdout_synonyms.values(), []))
        ),
    )
    synonyms = suggestions_df.filter("kind = 'synonym'").collect()
    matches = [
        word
        for row in synonyms
        for word in holdout_synonyms.get(row.topic, [])
        if word in row.suggestion
    ]
    assert (
        len(set(matches)) / 8 >= 0.85 and len(matches) / len(synonyms) >= 0.9
    ), synonyms


def test_suggestions_exclude_existing_topic_keywords(spark, data_dir):
    keywords = [
        (topic, keyword.lower())
        for topic, keyword in read_input_rows(data_dir, "topic_keywords")
        if keyword
    ]
    for row in models.learned_keyword_expansion(spark, data_dir).collect():
        assert (row.topic, row.keyword) in keywords and 0 < row.similarity <= 1
        assert not any(
            topic == row.topic and keyword in row.suggestion
            for topic, keyword in keywords
        )


def test_sample_data_yields_expected_suggestions(spark, sample_dir):
    suggestions = {
        (row.topic, row.suggestion, row.kind)
        for row in models.learned_keyword_expansion(spark, sample_dir).collect()
    }
    assert {
        ("scent", "sent", "misspelling"),
        ("damage", "scuffed", "synonym"),
    } <= suggestions
