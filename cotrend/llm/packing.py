"""Pack documents into training sequences by concatenating their token ids and splitting at a fixed length.

The first pass tokenises each partition and materialises its documents with a running token count.
Prefix sums of the partition totals then give each document its global token offset, and the second
pass splits documents at sequence boundaries. Only the last sequence can be short.

Computing the offsets does not shuffle any tokens. Offsets are materialised with the ids, so losing an
executor cannot change them. Documents are ordered by partition and then by row.

A null or empty text produces only the end token, and a long text spans as many sequences as needed.
Each row is a separate document, even if its id is duplicated or null. Empty input produces no pieces
or sequences. Other columns are ignored.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cotrend.llm.batches import (
    to_list_array,
    flatten_to_bytes,
    iter_text_slices,
    sanitize_text,
)
from cotrend.llm.corpus import get_vocabulary_path
from cotrend.llm.vocabulary import ID_TYPE, TextEncoder
from cotrend.session import BATCH_BYTES
from cotrend.sources.folders import materialize

DEFAULT_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2_048
END_ID = 1
PADDING_ID = 0


def _tokenize_documents(
    texts_df: DataFrame, tokenizer_json: str, end_id: int
) -> DataFrame:
    """Return each document's token ``ids``, token count, ``partition`` and offset in that partition (``before``)."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total_tokens = None, 0
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_json)
            row_offset = 0
            for text_slice in iter_text_slices(batch["text"], BATCH_BYTES):
                ids = encoder.encode(text_slice, end_id)
                offsets = total_tokens + flatten_to_bytes(ids)[1] // ID_TYPE.itemsize
                columns = [
                    batch["id"].slice(row_offset, len(text_slice)),
                    offsets[:-1],
                    np.diff(offsets),
                    ids.cast(pa.binary()),
                ]
                yield pa.record_batch(columns, schema.names)
                row_offset = row_offset + len(text_slice)
                total_tokens = offsets[-1]

    schema = StructType(
        [
            texts_df.schema["id"],
            *StructType.fromDDL("before bigint, doc_tokens bigint, ids binary"),
        ]
    )
    return texts_df.mapInArrow(encode_partition, schema).withColumn(
        "partition", F.spark_partition_id()
    )


def pack_pieces(
    docs: DataFrame,
    vocabulary_path: str | Path | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and split them at sequence boundaries, returning one row per piece.

    Each row has the document id, the piece's ``start`` and ``length`` within the document's ``doc_tokens``,
    its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit integers.
    Positions are zero-based. ``vocabulary_path`` is a ``tokenizers`` file and defaults to ``DEFAULT_VOCABULARY``
    in ``TOKENIZER_DIR``. It is read on the driver and serialised with the tasks.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer_json = Path(
        vocabulary_path or get_vocabulary_path(DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")
    texts_df = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    encoded_df = materialize(_tokenize_documents(texts_df, tokenizer_json, end_id))

    # There is only one total per first-pass task, so a single-partition window and a broadcast join are safe.
    totals_df = encoded_df.groupBy("partition").agg(F.sum("doc_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("partition")) - F.col("total")
    offsets_df = encoded_df.join(
        F.broadcast(totals_df.select("partition", partition_offset.alias("earlier"))),
        "partition",
    )

    seq_len = f"{sequence_tokens:d}L"
    id_bytes = ID_TYPE.itemsize
    spans_df = offsets_df.selectExpr(
        "*", "earlier + before AS first", "earlier + before + doc_tokens AS beyond"
    )
    exploded_df = spans_df.selectExpr(
        "*",
        f"explode(sequence(first DIV {seq_len}, (beyond - 1) DIV {seq_len})) AS sequence_id",
    )
    piece_starts_df = exploded_df.selectExpr(
        "*", f"greatest(first, sequence_id * {seq_len}) AS place"
    )
    pieces_df = piece_starts_df.selectExpr(
        "*",
        "place - first AS start",
        f"least(beyond - place, {seq_len} - place % {seq_len}) AS length",
    )
    return pieces_df.select(
        F.col("id").alias(id_col),
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        F.expr(f"place % {seq_len} AS offset"),
        F.expr(
            f"substring(ids, int({id_bytes} * start + 1), int({id_bytes} * length)) AS ids"
        ),
    )


def _concat_and_pad(pieces: Column, sequence_tokens: int, padding_id: int) -> Column:
    """Concatenate the pieces' token ids and pad to ``sequence_tokens``, unless the length is a power of two."""

    def build_sequence(row_pieces: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(row_pieces), ID_TYPE).astype(np.int32)
        pad_length = 0 if len(ids).bit_count() == 1 else sequence_tokens - len(ids)
        return (
            np.pad(ids, (0, pad_length), constant_values=padding_id)
            if pad_length
            else ids
        )

    @F.arrow_udf("array<int>")
    def concat_and_pad_udf(piece_lists: pa.Array) -> pa.Array:
        rows = [build_sequence(row_pieces.as_py()) for row_pieces in piece_lists]
        return to_list_array(
            np.concatenate([np.empty(0, np.int32), *rows]),
            np.cumsum([0, *map(len, rows)]),
        )

    return concat_and_pad_udf(pieces)


def assemble_sequences(
    pieces_df: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    padding_id: int = PADDING_ID,
) -> DataFrame:
    """Group the output of ``pack_pieces`` by ``sequence_id`` into ``token_ids``, ``n_tokens`` and ``boundaries``.

    A short sequence is padded, unless its length is a power of two. ``n_tokens`` excludes the
    padding. ``boundaries`` holds each piece's ``offset``, ``length``, document id and ``start``, for
    attention masks. The aggregation also shuffles the sequence order, as required for training.
    """
    boundary = F.struct("offset", "length", pieces_df[0], "start").alias("boundary")
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(boundary, "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    token_ids = _concat_and_pad(F.col("pieces.ids"), sequence_tokens, padding_id).alias(
        "token_ids"
    )
    return grouped_df.select(
        "sequence_id",
        token_ids,
        "n_tokens",
        F.col("pieces.boundary").alias("boundaries"),
    )
