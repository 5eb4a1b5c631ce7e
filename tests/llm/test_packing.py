"""Tests for sequence packing against concatenated token IDs from the tokenizers library."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cotrend.llm import packing, queries
from cotrend.llm.corpus import get_vocabulary_path
from cotrend.llm.vocabulary import END_OF_ALPHABETS, TextEncoder
from tests.llm.support import (
    documents,
    generate_random_words,
    get_physical_plan,
    read_texts_by_id,
)
from tests.support import assert_rows_equal

EDGE_CASE_CHARS = [*" \t\n\x0b\x1c\x85\xa0.,'=<1_aAJsSİΣéß中\u0301\u030c\u0338\x00"]
EDGE_CASE_CHARS += ["'re", "'LL", "<|endoftext|>", "<|EndOfText|>", *"字語。、，！"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(get_vocabulary_path(packing.DEFAULT_VOCABULARY)))


@pytest.fixture(scope="module")
def encoder(library) -> TextEncoder:
    return TextEncoder(library.to_str())


def reference_token_ids(library: Tokenizer, text: str | None) -> list[int]:
    return [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def encoded(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.string()), 1).to_pylist()
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8"), max_size=30
        ).map("".join),
        max_size=4,
    )
)
def test_cached_word_encoding_matches_reference(library, encoder, texts):
    assert encoder.by_words
    assert encoded(encoder, texts) == [
        reference_token_ids(library, text) for text in texts
    ]


def test_encoding_matches_reference_for_every_alphabet_character(library, encoder):
    texts = [
        f"{letter} {letter * 2} s{letter}é"
        for letter in map(chr, range(END_OF_ALPHABETS))
    ]
    assert encoded(encoder, texts) == [
        reference_token_ids(library, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(library, encoder, monkeypatch):
    monkeypatch.setattr("cotrend.llm.vocabulary.MEMORY_BYTES", 0)
    for text in ("One word, two words.", "Two words, three words."):
        assert encoded(encoder, [text]) == [reference_token_ids(library, text)]


@pytest.mark.parametrize(
    "part",
    ["Some words, no.{}<|endoftext|>More\t<|EndOfText|> ", "第{}章的文字。」另一句，"],
)
def test_long_text_is_tokenized_in_short_chunks(library, monkeypatch, part):
    fresh_encoder = TextEncoder(library.to_str())
    text = "".join(map(part.format, range(500)))
    tokenizer_inputs = []
    original_learn = fresh_encoder._learn
    monkeypatch.setattr(
        fresh_encoder,
        "_learn",
        lambda word: tokenizer_inputs.append(word) or original_learn(word),
    )
    assert encoded(fresh_encoder, [text]) == [reference_token_ids(library, text)]
    assert max(map(len, tokenizer_inputs)) < 40


def test_added_token_can_contain_space(library):
    extended = Tokenizer.from_str(library.to_str())
    extended.add_tokens(["ice cream"])
    texts = ["Some Ice Cream, and more ice cream.", "", "No ice, only cream."]
    assert encoded(TextEncoder(extended.to_str()), texts) == [
        reference_token_ids(extended, text) for text in texts
    ]


def test_case_and_whitespace_preserving_tokenizer_encodes_whole_texts():
    cased = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))
    texts = ["Two  Spaces\n\nand lines", ""]
    assert encoded(TextEncoder(cased.to_str()), texts) == [
        reference_token_ids(cased, text) for text in texts
    ]


def test_default_vocabulary_requires_tokenizer_dir(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        packing.pack_pieces(documents(spark, []))


@pytest.mark.parametrize("sequence_tokens", [7, 2_048])
def test_packing_splits_concatenated_tokens_at_sequence_boundaries(
    spark, library, sequence_tokens
):
    rows = [(i, " ".join(generate_random_words(i, i))) for i in range(25)]
    rows += [
        rows[3],
        (3, "another text"),
        (None, "no id"),
        (30, None),
        (31, ""),
        (32, "a long one. " * 100_000),
    ]
    docs = documents(spark, rows).repartition(40, "doc_id")
    expected = []
    global_offset = 0
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids, start = reference_token_ids(library, text), 0
        while piece_ids := ids[
            start : start + sequence_tokens - global_offset % sequence_tokens
        ]:
            position = divmod(global_offset, sequence_tokens)
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece_ids),
                    len(ids),
                    *position,
                    np.array(piece_ids, "<u4").tobytes(),
                )
            )
            start = start + len(piece_ids)
            global_offset = global_offset + len(piece_ids)
    assert_rows_equal(
        packing.pack_pieces(docs, sequence_tokens=sequence_tokens), expected
    )


@pytest.mark.parametrize(
    ("words", "last"), [(7, [320, 1]), (8, [320, 320, 1, 0, 0, 0, 0, 0]), (5, None)]
)
def test_pads_only_last_sequence_unless_its_length_is_power_of_two(spark, words, last):
    docs = documents(spark, [(1, "b"), (2, "a " * words)]).coalesce(1)
    sequences = packing.assemble_sequences(
        packing.pack_pieces(docs, sequence_tokens=8), 8
    )
    first, *rest = sequences.orderBy("sequence_id").collect()
    assert (
        first.token_ids[:3] == [321, 1, 320]
        and first.n_tokens == len(first.token_ids) == 8
    )
    assert list(map(tuple, first.boundaries)) == [(0, 2, 1, 0), (2, 6, 2, 0)]
    assert [row.token_ids for row in rest] == [last] * (last is not None)


def test_query_packs_each_token_once_without_gaps_or_token_shuffle(
    spark, library, sample_dir
):
    ids_by_doc = {
        doc_id: reference_token_ids(library, text)
        for doc_id, text in read_texts_by_id(sample_dir).items()
    }
    result = queries.packed_documents(spark, sample_dir)
    global_offset = 0
    doc_offsets = defaultdict(int)
    assert "SortMergeJoin" not in get_physical_plan(result)
    for row in result.orderBy("sequence_id", "offset").collect():
        ids = ids_by_doc[row.doc_id]
        assert (row.sequence_id, row.offset) == divmod(
            global_offset, 2_048
        ) and 0 < row.length <= 2_048 - row.offset
        assert (row.start, row.doc_tokens) == (doc_offsets[row.doc_id], len(ids))
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.start : row.start + row.length], "<u4")
        )
        global_offset += row.length
        doc_offsets[row.doc_id] += row.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_empty_corpus_returns_no_pieces_or_sequences(spark, empty_corpus):
    assert queries.packed_documents(spark, empty_corpus).isEmpty()
    assert queries.training_sequences(spark, empty_corpus).isEmpty()
