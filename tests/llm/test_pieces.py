import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cotrend.llm import lattice, queries
from cotrend.llm.pieces import DEFAULT_MODEL, PieceCodec
from tests.llm.support import documents, read_texts_by_id
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 255]), min_size=1, max_size=90).map(bytes),
    st.integers(1, 40),
)
def test_suffix_array_is_sorted_to_requested_depth(data, depth):
    suffix_array = lattice.build_suffix_array(np.frombuffer(data, np.uint8), depth)
    assert [data[start : start + depth] for start in suffix_array] == sorted(
        data[start : start + depth] for start in range(len(data))
    )


@pytest.mark.parametrize("block_bytes", [4_001, lattice.BLOCK_BYTES])
def test_encoding_matches_sentencepiece_on_concatenated_pieces(
    codec, library, monkeypatch, block_bytes
):
    monkeypatch.setattr(lattice, "BLOCK_BYTES", block_bytes)
    rng = random.Random(block_bytes)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(library.get_piece_size())
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 8))) for _ in range(3_000)]
    texts += [
        "".join(
            char * rng.randint(1, 40)
            for char in rng.choices(" a=-.\n\0é\U0001f9ec", k=4)
        )
        for _ in range(500)
    ]
    ids = codec.encode_batch(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode_batch(ids).cast(pa.string()).to_pylist() == texts


def test_encode_handles_edge_cases(spark, codec, library):
    texts = [
        None,
        "",
        " ",
        "  two  ",
        "<s></s><unk><0x41>",
        "same",
        "same",
        "a" * 300_000,
        "many words, " * 100_000,
        "a▁b",
    ]
    expected = [
        (None, library.encode(text or ""), "▁" not in (text or "")) for text in texts
    ]
    docs = documents(spark, [(None, text) for text in texts])
    assert_rows_equal(codec.encoded(docs).drop("n_tokens"), expected)
    assert_rows_equal(
        docs.select("doc_id", codec.encode("text")), [row[:2] for row in expected]
    )


def test_decode_handles_null_special_and_invalid_ids(spark, codec, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [library.bos_id(), *word_ids, library.eos_id()],
        [*word_ids, None, -1, 10**6],
        [*word_ids, lead_byte_id],
    ]
    decoded = (
        spark.createDataFrame(zip(id_lists), "ids array<int>")
        .select(codec.decode("ids"))
        .collect()
    )
    assert [row[0] for row in decoded] == [
        "",
        "",
        "word",
        library.decode([*word_ids, *[library.unk_id()] * 3]),
        "word�",
    ]


def test_query_matches_sentencepiece(
    spark, sample_dir, empty_corpus, library, monkeypatch
):
    monkeypatch.setattr("cotrend.llm.pieces.ENCODING_BYTES", 100_000)
    for data_dir in (sample_dir, empty_corpus):
        expected = {
            doc_id: library.encode(text)
            for doc_id, text in read_texts_by_id(data_dir).items()
        }
        result = queries.document_tokens(spark, data_dir).toArrow().to_pydict()
        assert dict(zip(result["doc_id"], result["token_ids"])) == expected and all(
            result["round_trip"]
        )


def write_unigram_model(output_dir: Path, scores: dict[str, float]) -> str:
    """Write a synthetic vocabulary as a unigram model file, with byte fallback and no normalisation."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [encode_piece(text, score, normal_type) for text, score in scores.items()]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    preserve_whitespace = encode_field(3, b"\x20\x00")
    (output_dir / "unigram.model").write_bytes(
        b"".join(pieces) + unigram_with_byte_fallback + preserve_whitespace
    )
    return str(output_dir / "unigram.model")


def test_unigram_model_prefers_highest_total_score_over_longest_match(spark, tmp_path):
    model_path = write_unigram_model(
        tmp_path, {"▁": -1, "a": -3, "b": -3, "c": -3, "▁ab": -2, "▁a": -2, "bc": -2.5}
    )
    ids = SentencePieceProcessor(model_file=model_path).piece_to_id(
        ["▁a", "bc", "▁ab", "<0x21>"]
    )
    encoded = PieceCodec(model_path).encoded(
        documents(spark, [(1, "abc ab!"), (2, None)])
    )
    assert_rows_equal(encoded, [(1, ids, 4, True), (2, [], 0, True)])


@pytest.mark.parametrize("block_bytes", [501, lattice.BLOCK_BYTES])
def test_unigram_encoding_matches_sentencepiece_including_ties(
    tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(lattice, "BLOCK_BYTES", block_bytes)
    rng = random.Random(block_bytes)
    letters = "abcé漢"
    random_pieces = [
        rng.choice(["", "▁"]) + "".join(rng.choices(letters, k=rng.randint(1, 5)))
        for _ in range(400)
    ]
    model_path = write_unigram_model(
        tmp_path,
        {
            piece: -rng.randint(4, 16) / 4
            for piece in ["▁", "▁▁", *letters, *random_pieces]
        },
    )
    texts = [
        "".join(rng.choices(letters * 4 + "  z\n", k=rng.randint(0, 60)))
        for _ in range(1_000)
    ]
    texts += ["".join(rng.choices(letters, k=3_000)), "a" * 1_000, " " * 99]
    assert PieceCodec(model_path).encode_batch(
        pa.array(texts)
    ).to_pylist() == SentencePieceProcessor(model_path).encode(texts)


@pytest.mark.parametrize(
    "piece", ["a▁a", "ab"], ids=["across words", "unknown character"]
)
def test_rejects_vocabulary_incompatible_with_per_word_tokenization(tmp_path, piece):
    with pytest.raises(ValueError, match="Every piece"):
        PieceCodec(write_unigram_model(tmp_path, {"▁": -1, "a": -1, piece: -1}))
