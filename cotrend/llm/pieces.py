"""SentencePiece encoding and decoding of text columns, producing the same ids as the ``sentencepiece`` library.

Pieces never cross word boundaries, so each batch is deduplicated into distinct words. These are concatenated
and segmented into pieces (see ``lattice``), and each text is then reassembled from its words' token ids.

Results depend only on the input value, so duplicate rows get the same result and other columns are ignored.
Null text is treated as empty and produces no ids. Texts and words are never truncated. Control token
literals such as ``<s>`` are encoded as ordinary text. Empty input produces no rows.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cotrend.llm.batches import (
    PAD_BYTE,
    to_list_array,
    flatten_to_bytes,
    map_text_batches,
)
from cotrend.llm.corpus import get_vocabulary_path
from cotrend.llm.lattice import NO_PIECE, BytePairLattice, Lattice, UnigramLattice

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\u2581"
# Larger batches benefit more from word deduplication, but a batch needs about 30 times its size in memory.
ENCODING_BYTES = 5 << 20
DECODE_BATCH_SIZE = 128
PROBE_TEXT = "  The ﬁrst  Ｔhing:\tunderstandably 1984 naïve\r\nпримеры, 漢字 and \U0001f9ec overreactions "


def _build_lattice(model: SentencePieceProcessor, scores: dict[str, float]) -> Lattice:
    """Build the lattice for the model's type.

    The library does not expose the type, so probe for n-best encoding, which only unigram models support.
    """
    try:
        model.nbest_encode(PROBE_TEXT, nbest_size=2)
    except RuntimeError:
        return BytePairLattice(scores)
    return UnigramLattice(scores)


class PieceCodec:
    """Encoder and decoder for a BPE or unigram SentencePiece model with byte fallback and no normalisation.

    The model file is read on the driver, and the vocabulary is serialised with the tasks. The file
    defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``. Unsupported models raise ``ValueError``.
    Unigram scores are summed per word in double precision, so near ties late in a long text may
    resolve differently than in the library, where rounding error decides them.
    """

    def __init__(self, model_file: str | Path | None = None):
        model = SentencePieceProcessor(
            model_file=str(model_file or get_vocabulary_path(DEFAULT_MODEL))
        )
        piece_to_id = {}
        self._byte_ids = np.full(256, model.unk_id(), np.int32)
        surfaces = []
        for token_id in range(model.get_piece_size()):
            piece = model.id_to_piece(token_id).replace(SPACE_MARKER, " ")
            if model.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = token_id
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(model.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                piece_to_id[piece] = token_id
        self._unknown_id = model.unk_id()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        if any(
            " " in piece.lstrip(" ") for piece in piece_to_id
        ) or not piece_to_id.keys() >= set("".join(piece_to_id)):
            raise ValueError(
                "Every piece must lie within a word, and each of its characters must be a piece too"
            )
        self._lattice = _build_lattice(
            model,
            {
                piece: model.get_score(token_id)
                for piece, token_id in piece_to_id.items()
            },
        )
        self._piece_ids = np.array(
            [piece_to_id[piece] for piece in self._lattice.pieces], np.int32
        )

        [probe_ids] = self.encode_batch(pa.array([PROBE_TEXT])).to_pylist()
        if probe_ids != model.encode(PROBE_TEXT):
            raise ValueError(
                "Only byte-pair and unigram models with byte fallback and no normalisation are supported"
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(words)
        data = np.insert(data, offsets[1:], PAD_BYTE)
        ends, pieces = self._lattice.path(data)
        last_bytes = data[ends - 1]
        ids = np.where(
            pieces == NO_PIECE, self._byte_ids[last_bytes], self._piece_ids[pieces]
        )
        separators = np.flatnonzero(last_bytes == PAD_BYTE)
        return to_list_array(
            np.delete(ids, separators),
            np.insert(separators - np.arange(len(separators)), 0, 0),
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        data, offsets = flatten_to_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        # Each word includes all of its leading spaces.
        is_boundary = (
            np.diff(
                (data == ord(" ")).view(np.int8), prepend=np.int8(0), append=np.int8(0)
            )
            > 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _decode_rows(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self._surfaces)), self._unknown_id, ids)
        data, offsets = flatten_to_bytes(self._surfaces.take(ids))
        ends = offsets[np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
        return pa.array(
            [part.tobytes().removeprefix(b" ") for part in np.split(data, ends)[:-1]],
            pa.binary(),
        )

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        starts = range(0, max(len(id_lists), 1), DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                self._decode_rows(id_lists.slice(start, DECODE_BATCH_SIZE))
                for start in starts
            ]
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without BOS or EOS tokens. Out-of-vocabulary characters fall back to bytes."""
        return map_text_batches(self.encode_batch, "array<int>", text, ENCODING_BYTES)

    def encoded(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text)."""

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            round_trip = pc.equal(self.decode_batch(ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays(
                [ids, round_trip], ["token_ids", "round_trip"]
            )

        result = map_text_batches(
            encode_and_verify,
            "struct<token_ids: array<int>, round_trip: boolean>",
            text_col,
            ENCODING_BYTES,
        )
        encoded_df = docs.select(
            F.col(id_col).alias("id"), result.alias("result")
        ).select("id", "result.*")
        return encoded_df.select(
            F.col("id").alias(id_col),
            "token_ids",
            F.size("token_ids").alias("n_tokens"),
            "round_trip",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to the original text, except for U+2581, which SentencePiece treats as a space.

        A null array is treated as empty, and control tokens produce no text. Null or out-of-range ids decode
        as the unknown token, and invalid UTF-8 is replaced with U+FFFD.
        """

        @F.arrow_udf("binary")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return F.make_valid_utf8(decode_udf(ids).cast("string"))
