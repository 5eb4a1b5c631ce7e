import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cotrend.llm import queries, toxicity
from cotrend.llm.corpus import Corpus
from cotrend.llm.toxicity import SeverityModel, fit_severity
from cotrend.llm.words import Words
from tests.llm.support import (
    query_corpus,
    documents,
    generate_random_words,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df, read_input_rows

# Synthetic toxic words and the weight each adds to the severity score.
WEIGHTS = {"grumph": 2.0, "snarlog": 4.0, "vexwort": 7.0}
THRESHOLDS = np.array([3.0, 5.5, 8.0])
GRADES = np.array([0, 1, 2, 5])


def true_grade_probabilities(text: str) -> np.ndarray:
    score = sum(WEIGHTS.get(word, 0) for word in set(text.split()))
    return np.diff(1 / (1 + np.exp(score - THRESHOLDS)), prepend=0, append=1)


@pytest.fixture(scope="module")
def graded(spark):
    rng = np.random.default_rng(1)
    neutral_words = generate_random_words(200, 1)
    texts = [
        " ".join(
            [
                *rng.choice(neutral_words, 30),
                *(word for word in WEIGHTS if rng.random() < 0.3),
            ]
        )
        for _ in range(6_000)
    ]
    grades = [
        (doc_id, int(rng.choice(GRADES, p=true_grade_probabilities(text))))
        for doc_id, text in enumerate(texts)
    ]
    labels = create_df(
        spark,
        "doc_id bigint, toxic int",
        [*grades, grades[0], (None, 2), (1, None), (-1, 0), (-2, 1)],
    )
    return documents(spark, [*enumerate(texts), (-1, None), (None, "vexwort")]), labels


@pytest.fixture(scope="module")
def model(graded):
    return fit_severity(*graded)


def test_fit_recovers_true_grade_probabilities(model):
    texts = [
        "",
        "grumph",
        "snarlog",
        "grumph snarlog",
        "vexwort",
        "grumph snarlog vexwort",
    ]
    assert model.grades.tolist() == GRADES.tolist() and np.all(
        np.diff(model.thresholds) > 0
    )
    assert (
        np.abs(
            model.probabilities(pa.array(texts))
            - [true_grade_probabilities(text) for text in texts]
        ).max()
        < 0.07
    )


def test_predict_handles_edge_cases(spark, model):
    texts = [
        None,
        "",
        "vexwort",
        "VEXWORT!! vexwort",
        "mild words " * 200_000 + "Vexwort.",
    ]
    docs = documents(spark, [(None, text) for text in texts])
    null_pred, empty_pred, *toxic_preds = [
        row[0] for row in docs.select(model.predict("text")).collect()
    ]
    assert null_pred == empty_pred and empty_pred.grade == 0
    for pred in toxic_preds:
        assert pred.grade == 2 and pred.probabilities == pytest.approx(
            toxic_preds[0].probabilities
        )
        assert pred.severity == pytest.approx(GRADES @ pred.probabilities)


def test_ties_are_broken_by_lowest_grade(spark):
    uniform_model = SeverityModel(
        np.array([0, 1]), np.zeros(1), np.empty(0, np.int64), np.empty(0)
    )
    assert documents(spark, [(1, "text")]).select(
        uniform_model.predict("text")
    ).first()[0] == (0.5, 0, [0.5, 0.5])


def test_query_matches_reference_despite_corrupted_held_out_labels(
    spark, sample_dir, tmp_path
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    corpus = Corpus(spark, sample_dir)
    rows = read_input_rows(sample_dir, "documents")
    fitted_model = fit_severity(
        corpus.read("documents"), corpus.to_learn_from("labels")
    )
    weights = dict(zip(fitted_model.slots.tolist(), fitted_model.weights))
    expected = []
    for doc_id, text, *_ in rows:
        hashes = (
            Words(pa.array(re.findall(r"[^\W_]+", text.lower()), pa.string()))
            .hashes()
            .tolist()
        )
        score = sum(
            weights.get(bucket, 0)
            for bucket in {
                word_hash >> 64 - toxicity.FEATURE_BITS for word_hash in hashes
            }
        )
        probability = 1 / (1 + math.exp(fitted_model.thresholds[0] - score))
        expected.append(
            (
                doc_id,
                probability > 0.5,
                probability,
                int(probability > 0.5),
                is_held_out(doc_id),
            )
        )
    corrupted_labels = [
        (doc_id, None, toxic ^ is_held_out(doc_id))
        for doc_id, _, toxic in read_input_rows(sample_dir, "labels")
    ]
    assert_rows_equal(
        queries.toxicity_severity(
            spark, write_corpus(tmp_path, documents=rows, labels=corrupted_labels)
        ),
        expected,
    )


def test_fit_warns_when_not_converged(graded, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_PASSES", 1)
    with pytest.warns(RuntimeWarning, match="not converged"):
        fit_severity(*graded)


def test_handles_empty_corpus_and_single_grade(spark, empty_corpus):
    assert queries.toxicity_severity(spark, empty_corpus).collect() == []
    docs = documents(spark, [(1, "text")])
    model = fit_severity(docs, create_df(spark, "doc_id bigint, toxic int", [(1, 3)]))
    assert docs.select(model.predict("text")).first()[0] == (3.0, 3, [1.0])


def test_held_out_recall_meets_minimum_for_both_classes(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(query_corpus(data_dir, "SELECT doc_id, toxic FROM labels"))
    result = queries.toxicity_severity(spark, data_dir).filter("held_out").collect()
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        assert (
            np.mean(
                [
                    row.toxic == label
                    for row in result
                    if true_labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )
