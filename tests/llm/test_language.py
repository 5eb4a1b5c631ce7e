import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from cotrend.llm import language, queries
from cotrend.llm.language import fit_languages
from tests.llm.support import (
    query_corpus,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df, read_input_rows

TRAINING_TEXTS = {
    "de": ["Der Hund läuft über die Straße.", "Die Katze und der Hund schlafen."],
    "en": ["The dog runs across the street.", "The cat and the dog are sleeping.", ""],
    "twin": ["The dog runs across the street.", "The cat and the dog are sleeping."],
}


def reference_code_length(text: str, training_texts: list[str], order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusions."""

    def encode_padded(value: str) -> bytes:
        return b"\xff" * order + value.lower().encode()

    observations = [
        (sample[:end], sample[end])
        for sample in map(encode_padded, training_texts)
        for end in range(order, len(sample))
    ]
    data, bits = encode_padded(text), 0.0
    for end in range(order, len(data)):
        excluded = set()
        for depth in range(order, -1, -1):
            counts = Counter(
                byte
                for context, byte in observations
                if context.endswith(data[end - depth : end])
            )
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            if counts:
                bits += math.log2(total / (counts[data[end]] or len(counts)))
            if data[end] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts
    ] + [("nameless", None), (None, "mute")]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = create_df(
        spark,
        "doc_id bigint, text string, lang string",
        [*rows_with_ids, rows_with_ids[0], (None, "without an id", "en")],
    )
    return fit_languages(with_conflicting_columns(docs))


@pytest.mark.parametrize("block_bytes", [4, language.SLICE_BYTES])
def test_code_lengths_match_reference(model, monkeypatch, block_bytes):
    monkeypatch.setattr(language, "SLICE_BYTES", block_bytes)
    texts = [
        "",
        "the dog and THE cat",
        "",
        "über den Hund",
        "x",
        "漢字 \U0001f9ec?",
        "the streets sleep",
        "",
    ]
    expected = [
        [
            reference_code_length(text, training_texts, model.order)
            for training_texts in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    assert list(model.trees) == list(TRAINING_TEXTS)
    assert model.code_lengths(pa.array(texts)).tolist() == [
        pytest.approx(row) for row in expected
    ]


def test_identify_handles_edge_cases(spark, model):
    # The long text starts in English but is mostly German. Identical models tie, and "en" sorts first.
    long_text = "the dog runs " * 20_000 + "der Hund läuft " * 200_000
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3 ?"),
            (None, long_text),
            (5, "the sleeping cat"),
            (5, "the sleeping cat"),
        ],
    )
    result = docs.select("doc_id", model.identify("text").alias("guess")).select(
        "doc_id", "guess.*"
    )
    undetermined = [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)]
    assert_rows_equal(
        result,
        [*undetermined, (None, "de", 1.0), (5, "en", 0.5), (5, "en", 0.5)],
        tolerance=1e-6,
    )


def test_fit_includes_texts_larger_than_one_megabyte(spark):
    rows = [
        (1, TRAINING_TEXTS["en"][0], "en"),
        (2, TRAINING_TEXTS["de"][0] * 40_000, "de"),
    ]
    assert list(
        fit_languages(
            create_df(spark, "doc_id bigint, text string, lang string", rows)
        ).trees
    ) == ["de", "en"]


def test_predictions_are_accurate_despite_corrupted_held_out_labels(
    spark, sample_dir, tmp_path
):
    mislabeled_rows = [
        (
            doc_id,
            text,
            "wrong" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else lang,
            *rest,
        )
        for doc_id, text, lang, *rest in read_input_rows(sample_dir, "documents")
    ]
    true_labels = dict(query_corpus(sample_dir, "SELECT doc_id, lang FROM documents"))
    result = queries.document_languages(
        spark, write_corpus(tmp_path, documents=mislabeled_rows)
    ).collect()
    assert sorted(row.doc_id for row in result) == sorted(true_labels) and all(
        0 <= row.score <= 1 for row in result
    )
    correct = [
        row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out
    ]
    assert sum(correct) >= 0.98 * len(correct) > 0


def test_language_is_undetermined_without_training_data(spark, empty_corpus):
    assert queries.document_languages(spark, empty_corpus).collect() == []
    assert documents(spark, [(1, "text")]).select(
        language.LanguageModel({}, 3).identify("text")
    ).first()[0] == ("und", 0)
