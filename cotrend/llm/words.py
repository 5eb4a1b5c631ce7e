"""Vectorized word tokenization and 64-bit hashing for batches of texts.

A word is a lowercased run of letters, digits and combining marks. Chinese and Japanese are
written without spaces, so each of their characters counts as a word.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotrend.llm.batches import (
    flatten_to_bytes,
    lengths_to_offsets,
    expand_run_lengths,
    windows,
)

NON_ASCII_SEPARATOR_OR_IDEOGRAPH = (
    r"[^\x00-\x7f\pL\pN\pM]|([\p{Han}\p{Hiragana}\p{Katakana}])"
)
SEPARATORS_TO_SPACES = bytes(
    code if code > 0x7F or chr(code).isalnum() else ord(" ") for code in range(256)
)
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ values >> 30) * MULTIPLIERS[0]
    values = (values ^ values >> 27) * MULTIPLIERS[1]
    return values ^ values >> 31


class Words:
    """A batch of texts split into words. Text ``i`` has the word indices ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_SEPARATOR_OR_IDEOGRAPH, r" \1 "
        )
        data, self._text_starts = flatten_to_bytes(
            pc.binary_replace_slice(normalized, 0, 0, " ")
        )
        self._spaced = data.tobytes().translate(SEPARATORS_TO_SPACES) + b" "
        boundaries = (
            np.flatnonzero(np.diff(np.frombuffer(self._spaced, np.uint8) == ord(" ")))
            + 1
        )
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self._starts, self._text_starts)

    def of_text(self, text_index: int) -> list[bytes]:
        return self._spaced[
            self._text_starts[text_index] : self._text_starts[text_index + 1]
        ].split()

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its eight-byte chunks."""
        n_chunks = (self._lengths + 7) // 8
        word_idx, chunk_idx = expand_run_lengths(n_chunks)
        packed = windows(np.frombuffer(self._spaced, np.uint8), "<u8")[
            self._starts[word_idx] + 8 * chunk_idx
        ]
        packed &= LOW_BYTE_MASKS[np.minimum(self._lengths[word_idx] - 8 * chunk_idx, 8)]
        return np.add.reduceat(
            mix64(packed + chunk_idx.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_chunks)[:-1],
        )
