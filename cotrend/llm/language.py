"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat's method C).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after one escape from each longer context. Bytes observed in a longer context are excluded
from the shorter ones. Counts are frozen after training. The predicted language is the one that
encodes the lowercased text in the fewest bits.

Predictions depend only on the text, so duplicate rows get the same result and other columns are ignored.
Long texts are processed in blocks, without truncation. Ties go to the language that sorts first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrend.llm.batches import (
    PAD_BYTE,
    SLICE_BYTES,
    flatten_to_bytes,
    map_text_batches,
    windows,
)
from cotrend.llm.sampling import SampleLimit, draw_stratified_sample

UNDETERMINED = "und"
ORDER = 3
# An n-gram (a context plus the next byte) must fit in a signed 64-bit integer.
MAX_ORDER = 6
TRAINING_SAMPLE_LIMIT = SampleLimit(rows=16_384, text_bytes=16 << 20)


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of packed n-grams, each with the offsets of the texts within the block.

    Each text is left-padded to provide its initial context. N-grams that end in a pad byte are not part of any text.
    """
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    data = np.insert(data, np.repeat(offsets[:-1], order), PAD_BYTE)
    offsets = offsets + order * np.arange(len(offsets))
    packed = windows(data, ">u8")[: len(data) - order]
    for start in range(0, len(packed), 2 * SLICE_BYTES):
        ngrams = (packed[start : start + 2 * SLICE_BYTES] >> 8 * (7 - order)).view(
            np.int64
        )
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & 256**num_bytes - 1


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each query in the sorted ``keys``, and a mask of the queries that were found."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


class _ContextLevel(NamedTuple):
    """All contexts of one length, with the code lengths in bits of their observed bytes and escapes."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language, built from its highest-order n-gram counts.

    Any byte observed in a context was also observed in its shorter parent context. The bytes excluded after
    an escape therefore depend only on the escaped context, so the exclusion is precomputed in ``escape_bits``.
    """

    def __init__(self, max_order_ngrams: np.ndarray, uses: np.ndarray, order: int):
        self.levels = []
        parent_counts = parent_totals = None
        for depth in range(order + 1):
            ngrams, ngram_indices = np.unique(
                _last_bytes(max_order_ngrams, depth + 1), return_inverse=True
            )
            counts = np.bincount(ngram_indices, uses)
            contexts, context_indices, distinct_counts = np.unique(
                ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, counts) + distinct_counts
            if depth:
                parent = self.levels[-1]
                excluded = np.bincount(
                    context_indices,
                    parent_counts[
                        _search_sorted_keys(parent.grams, _last_bytes(ngrams, depth))[0]
                    ],
                )
                remaining = (
                    1
                    - excluded
                    / parent_totals[
                        _search_sorted_keys(
                            parent.contexts, _last_bytes(contexts, depth - 1)
                        )[0]
                    ]
                )
            else:
                remaining = 256 - distinct_counts
            ngram_bits = np.log2(totals[context_indices] / counts)
            escape_bits = np.log2(totals / distinct_counts * remaining)
            self.levels.append(_ContextLevel(ngrams, ngram_bits, contexts, escape_bits))
            parent_counts, parent_totals = counts, totals

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte. Unseen bytes share the final escape probability."""
        bits = np.zeros(len(ngrams))
        pending = np.flatnonzero(_last_bytes(ngrams, 1) != PAD_BYTE)
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], depth + 1)
            indices, ngram_found = _search_sorted_keys(level.grams, suffixes)
            bits[pending[ngram_found]] += level.gram_bits[indices[ngram_found]]
            pending = pending[~ngram_found]
            indices, context_found = _search_sorted_keys(
                level.contexts, suffixes[~ngram_found] >> 8
            )
            bits[pending[context_found]] += level.escape_bits[indices[context_found]]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of code lengths in bits, with one row per text and one column per language."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_ngram_blocks(texts, self.order):
            encoded = pc.dictionary_encode(ngrams)
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            block_rows = np.flatnonzero(np.diff(offsets))
            for column, tree in enumerate(self.trees.values()):
                lengths[block_rows, column] += np.add.reduceat(
                    tree.bits(distinct)[indices], offsets[block_rows]
                )
        return lengths

    def _guesses(self, texts: pa.Array) -> pa.Array:
        lengths = self.code_lengths(texts)
        confidence = 1 / np.exp2(lengths.min(axis=1, keepdims=True) - lengths).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predicted_langs = pa.array(list(self.trees)).take(lengths.argmin(axis=1))
        columns = [
            pc.if_else(has_letter, predicted_langs, UNDETERMINED),
            pc.if_else(has_letter, confidence, 0.0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang`` and its ``score``, the probability among the known languages.

        The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages.
        """
        if not self.trees:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )
        return map_text_batches(
            self._guesses, "struct<lang: string, score: double>", text
        )


def _count_ngrams(sample_df: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["label"].unique():
                for ngrams, _ in _iter_ngram_blocks(
                    batch["text"].filter(pc.equal(batch["label"], lang)), order
                ):
                    ngrams, counts = np.unique(
                        ngrams[_last_bytes(ngrams, 1) != PAD_BYTE], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "uses": counts,
                        }
                    )

    partial_counts_df = sample_df.select("label", "text").mapInArrow(
        count_partition, "lang string, gram bigint, uses bigint"
    )
    return partial_counts_df.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))


def fit_languages(
    docs: DataFrame,
    label_col: str = "lang",
    order: int = ORDER,
    sample_limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on labelled documents, sampled up to ``sample_limit``.

    The trees are not pruned: each level has at most one entry per byte of the sample. A
    language is omitted if all its sampled texts are empty.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    labels_df = docs.select(id_col, F.col(label_col).cast("string"))
    counts = _count_ngrams(
        draw_stratified_sample(
            docs.select(id_col, text_col), labels_df, sample_limit
        ).rows,
        order,
    ).toArrow()
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["uses"].to_numpy(), order
        )
    return LanguageModel(trees, order)
