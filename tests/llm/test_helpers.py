"""Tests for batch slicing, word tokenization and stratified sampling of training data."""

from collections import Counter

import pyarrow as pa

from cotrend.llm.batches import iter_text_slices
from cotrend.llm.sampling import SampleLimit, draw_stratified_sample
from cotrend.llm.words import Words
from tests.support import assert_rows_equal


def test_slices_preserve_complete_texts_in_order():
    texts = pa.array(["a" * length for length in (0, 3, 50, 1, 1, 9, 0, 30)])
    slices = [text_slice.to_pylist() for text_slice in iter_text_slices(texts, 10)]
    assert sum(slices, []) == texts.to_pylist()
    assert all(len("".join(text_slice[1:])) <= 10 for text_slice in slices)


def test_tokenization_ignores_case_and_punctuation_and_respects_text_boundaries():
    words = Words(
        pa.array(
            ["Émile’s CAFÉ—42", "", "?!", "café漢字x" + "y" * 40, "x" + "y" * 39 + "z"]
        )
    )
    words_by_text = [
        [word.decode() for word in words.of_text(index)] for index in range(5)
    ]
    assert words_by_text[:4] == [
        ["émile", "s", "café", "42"],
        [],
        [],
        ["café", "漢", "字", "x" + "y" * 40],
    ]
    assert words.offsets.tolist() == [0, 4, 4, 4, 8, 9]
    word_hash_pairs = set(zip(sum(words_by_text, []), words.hashes().tolist()))
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len(set(words.hashes()))
        == 8
    )


def test_sample_is_bounded_deterministic_and_preserves_rare_labels(spark):
    docs = spark.range(3_000).selectExpr(
        "id", "lpad(string(id), if(id = 0, 90000, 100)) AS text"
    )
    labels = spark.range(3_000).selectExpr(
        "id", "if(id % 50 = 1, NULL, id % 100 = 0) AS label"
    )
    sample = draw_stratified_sample(
        docs, labels, SampleLimit(rows=200, text_bytes=100_000)
    )
    assert sample.population == {True: 30, False: 2_910}
    assert Counter(row.label for row in sample.rows.collect()) == {True: 29, False: 170}
    smaller_sample = draw_stratified_sample(
        docs.repartition(3), labels, SampleLimit(rows=200, text_bytes=5_050)
    )
    assert_rows_equal(smaller_sample.rows, sorted(sample.rows.collect())[:50])


def test_sample_excludes_long_text_only_when_over_byte_limit(spark):
    docs = spark.range(3).selectExpr("id", "repeat('a', int(1 + 900 * id)) AS text")
    sample = draw_stratified_sample(
        docs,
        spark.range(3).selectExpr("id", "id AS label"),
        SampleLimit(10, text_bytes=1_000),
    )
    assert_rows_equal(sample.rows.selectExpr("length(text)"), [(1,), (901,)])
