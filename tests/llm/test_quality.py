import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cotrend.llm import quality, queries
from cotrend.llm.quality import (
    CHUNK_BYTES,
    OVERLAP_BYTES,
    Network,
    chunk_texts,
    fit_quality,
)
from tests.llm.support import (
    SCHEMAS,
    query_corpus,
    documents,
    get_physical_plan,
    read_texts_by_id,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df, read_input_rows


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return queries.quality_model(spark, sample_dir)


@pytest.mark.parametrize(
    "length",
    [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 2 * CHUNK_BYTES - OVERLAP_BYTES + 1, 5_000],
)
def test_chunks_cover_text_without_crossing_document_boundaries(length):
    text = "".join(f"{i:04}" for i in range(length))[:length]
    chunks = chunk_texts(pa.array(["x", text, "y" * 300]))
    text_chunks = [
        chunk.tobytes().rstrip(b"\xff").decode()
        for chunk in chunks.data[1 : 1 + chunks.counts[1]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[start : start + OVERLAP_BYTES] in chunk for chunk in text_chunks)
        for start in range(length)
    )


def test_forward_pass_matches_reference():
    rng = np.random.default_rng(2)
    network = Network(
        *(rng.normal(0, 0.3, param.shape) for param in Network.untrained(rng))
    )
    chunks = rng.integers(0, 256, (9, CHUNK_BYTES), np.uint8)
    fill = rng.normal(size=9)
    expected = []
    for chunk, chunk_fill in zip(chunks.tolist(), fill):
        windows = [chunk[start : start + 4] for start in range(CHUNK_BYTES - 3)]
        pooled = [
            max(
                sum(weights[position][byte] for position, byte in enumerate(window))
                for window in windows
            )
            for weights in network.filters.transpose(2, 0, 1).tolist()
        ]
        pre_activations = [
            math.sumprod([*pooled, chunk_fill], weights) for weights in network.hidden.T
        ] + network.hidden_bias
        expected.append(
            math.sumprod(map(math.tanh, pre_activations), network.output)
            + network.output_bias[0]
        )
    assert network.log_odds(chunks, fill).tolist() == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *(rng.normal(0, 0.3, param.shape) for param in Network.untrained(rng))
    )
    chunks = rng.integers(0, 256, (4, CHUNK_BYTES), np.uint8)
    fill = rng.normal(size=4)
    labels = np.array([1, 0])

    def compute_loss(candidate: Network) -> float:
        log_odds = candidate.log_odds(chunks, fill).reshape(2, 2).mean(axis=1)
        return np.logaddexp(0, (1 - 2 * labels) * log_odds).mean()

    for name, gradient in network.gradient(chunks, fill, labels)._asdict().items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = compute_loss(
            network._replace(**{name: getattr(network, name) + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_predictions_are_accurate_despite_corrupted_held_out_labels(
    spark, sample_dir, tmp_path, model
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    true_labels = dict(query_corpus(sample_dir, "SELECT doc_id, quality FROM labels"))
    corrupted_labels = [
        (doc_id, label ^ is_held_out(doc_id), None)
        for doc_id, label in true_labels.items()
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=read_input_rows(sample_dir, "documents")[::-1],
        labels=corrupted_labels,
    )
    result = queries.quality_scores(spark, data_dir).collect()

    texts = read_texts_by_id(sample_dir)
    scores = model.probabilities(pa.array(texts.values())).to_pylist()
    assert_rows_equal(
        result,
        [
            (doc_id, is_held_out(doc_id), score, int(score >= 0.7))
            for doc_id, score in zip(texts, scores)
        ],
    )
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in result
                    if row.held_out and true_labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )


def test_edge_case_documents_are_scored_on_full_text(spark, sample_dir, model):
    [(good_text,)] = query_corpus(
        sample_dir,
        "SELECT max_by(text, n_chars) FROM documents NATURAL JOIN labels WHERE quality = 1",
    )
    # The synthetic noise starts only after a long high-quality prefix.
    noisy_text = good_text * 3 + " the### of$$$ and&&& in***" * len(good_text)
    docs = documents(
        spark,
        [
            (1, good_text),
            (1, good_text),
            (None, good_text * 30),
            (2, noisy_text),
            (3, None),
            (4, ""),
        ],
    )
    scores = dict(docs.select("doc_id", model.score("text")).collect())
    assert scores[2] < 0.1 and 0 <= scores[3] == scores[4] <= 1
    accepted = model.accepted(docs.filter("text != ''"))
    assert_rows_equal(accepted, docs.filter("doc_id IS NULL OR doc_id = 1"))
    assert "Exchange" not in get_physical_plan(accepted)


def test_falls_back_to_prior_without_examples_of_both_classes(spark, empty_corpus):
    assert queries.quality_scores(spark, empty_corpus).collect() == []
    labels = create_df(
        spark,
        SCHEMAS["labels"],
        [(1, 1, None), (1, 1, None), (2, None, None), (None, 0, None)],
    )
    model = fit_quality(
        documents(spark, [(1, None), (2, "two"), (None, "three")]), labels
    )
    assert model.probabilities(pa.array(["", "any text"])).to_pylist() == pytest.approx(
        [5 / 6] * 2
    )
    assert 5 / 6 >= quality.THRESHOLD
