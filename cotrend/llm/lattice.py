"""Segment a batch of text into vocabulary pieces using suffix-array matching and edge relaxation.

Each occurrence of a piece is a lattice edge from its start to its end, and relaxation selects one incoming
edge per position. For a unigram vocabulary, this is the edge with the highest cumulative score (Viterbi).

Byte-pair encoding (BPE) is defined by merge order rather than by total score. However, a path is the
BPE segmentation if and only if every pair of adjacent pieces stays separate when encoded in isolation.
Relaxation therefore selects the one edge that is compatible with the edge selected at its start.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow.compute as pc

from cotrend.llm.batches import PAD_BYTE, expand_run_lengths, windows

BLOCK_BYTES = 1 << 17
# Longer words are rare, so edges past this offset are relaxed in a scalar loop.
LONG_WORD_BYTES = 48
# Sentinel for positions where no piece ends: at a separator or within an out-of-vocabulary character.
NO_PIECE = -1
MAX_CACHED_PAIRS = 1 << 19


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting suffixes by at least their first ``depth`` bytes."""
    keys = windows(data, ">u8").astype(np.uint64)
    prefix_length = 8
    suffix_array = np.argsort(keys)
    while prefix_length < depth:
        ranks = np.zeros(len(data) + prefix_length, np.uint64)
        ranks[suffix_array] = np.cumsum(
            np.diff(keys[suffix_array], prepend=np.uint64(0)) != 0
        )
        keys = ranks[: len(data)] << 32 | ranks[prefix_length:]
        prefix_length = 2 * prefix_length
        suffix_array = np.argsort(keys)
    return suffix_array


def _offsets_within_words(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each position within its word, capped at ``LONG_WORD_BYTES``."""
    positions = np.arange(len(data) + 1, dtype=np.int32)
    word_starts = np.maximum.accumulate(
        positions * np.insert(data == PAD_BYTE, 0, True)
    )
    return np.minimum(positions - word_starts, LONG_WORD_BYTES).astype(np.uint8)


class Lattice(ABC):
    """Segmentation lattice for one vocabulary. Piece indices refer to ``pieces``, which is sorted longest first."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces = sorted(pieces, key=lambda piece: (-len(piece.encode()), piece))
        encoded = [piece.encode() for piece in self.pieces]
        self._lengths = np.array([len(piece) for piece in encoded])
        self._lowest = np.array(encoded)
        self._highest = np.array(
            [piece.ljust(self._lowest.itemsize, b"\xff") for piece in encoded]
        )

    def edges(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and piece indices of each block's matches, sorted by end and then longest first."""
        depth = self._lowest.itemsize
        for block_start in range(0, len(data), BLOCK_BYTES):
            overlap_start = max(0, block_start - depth)
            block = data[overlap_start : block_start + BLOCK_BYTES]
            suffix_array = build_suffix_array(block, depth)
            suffixes = windows(block, f"S{depth}")[suffix_array]
            lower_bounds = np.searchsorted(suffixes, self._lowest, side="left")
            pieces, run_offsets = expand_run_lengths(
                np.searchsorted(suffixes, self._highest, side="right") - lower_bounds
            )
            ends = (
                overlap_start
                + suffix_array[lower_bounds[pieces] + run_offsets]
                + self._lengths[pieces]
            )
            edges = np.sort((ends << 32 | pieces)[ends > block_start])
            yield edges >> 32, edges & 2**32 - 1

    @abstractmethod
    def _relaxed(self, data: np.ndarray) -> np.ndarray:
        """Return the piece selected at each position. Edges ending at the same word offset are relaxed together."""

    def path(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment ``PAD_BYTE``-separated words into end positions and pieces. Unmatched bytes get ``NO_PIECE``."""
        best_pieces = self._relaxed(data)
        steps = np.append(self._lengths, 1).astype(np.uint16)[best_pieces].data
        is_end = bytearray(len(best_pieces))
        end = len(data)
        while end:
            is_end[end] = True
            end -= steps[end]
        ends = np.flatnonzero(is_end)
        return ends, best_pieces[ends]


class UnigramLattice(Lattice):
    """Lattice that selects the path with the highest total score. Ties go to the longest final piece."""

    def __init__(self, scores: dict[str, float]):
        super().__init__(scores)
        self._scores = np.array([scores[piece] for piece in self.pieces])

    def _relaxed(self, data: np.ndarray) -> np.ndarray:
        best_pieces = np.full(len(data) + 1, NO_PIECE, np.int32)
        word_offsets = _offsets_within_words(data)
        # Every path passes through the end of each separator or unknown character, so scores reset to zero there.
        best_scores = np.zeros(len(best_pieces))
        for ends, pieces in self.edges(data):
            starts, scores, end_offsets = (
                ends - self._lengths[pieces],
                self._scores[pieces],
                word_offsets[ends],
            )
            best_scores[ends] = -inf
            for offset in range(1, LONG_WORD_BYTES):
                edges = np.flatnonzero(end_offsets == offset)
                path_scores = best_scores[starts[edges]] + scores[edges]
                np.maximum.at(best_scores, ends[edges], path_scores)
                best_edges = edges[path_scores == best_scores[ends[edges]]]
                longest_edges = best_edges[np.diff(ends[best_edges], prepend=0) > 0]
                best_pieces[ends[longest_edges]] = pieces[longest_edges]
            long_word_edges = (
                column[end_offsets == LONG_WORD_BYTES].tolist()
                for column in (starts, ends, scores, pieces)
            )
            for start, end, score, piece in zip(*long_word_edges):
                if best_scores.item(start) + score > best_scores.item(end):
                    best_scores[end], best_pieces[end] = (
                        best_scores.item(start) + score,
                        piece,
                    )
        return best_pieces


class BytePairLattice(Lattice):
    """Lattice that selects the path produced by merging adjacent pieces, highest score first."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._histories, self._apart = {}, {}
        super().__init__(
            piece for piece in scores if self._merges(piece)[-1][0] == piece
        )

    def _merges(self, piece: str) -> list[tuple[str, str, float]]:
        """Return a piece's merge history as (first part, last part, next merge score) for each stage."""
        parts, stages = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            best_score = max(scores, default=-inf)
            stages.append((parts[0], parts[-1], best_score))
            if best_score == -inf:
                return stages
            merge_index = scores.index(best_score)
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent pieces are both fully merged before any merge across their boundary applies."""
        if left == NO_PIECE:
            return True
        for piece in (left, right):
            if piece not in self._histories:
                self._histories[piece] = self._merges(self.pieces[piece])
        left_stages = iter(self._histories[left])
        right_stages = iter(self._histories[right])
        (_, tail, left_score), (head, _, right_score) = next(left_stages), next(
            right_stages
        )
        while True:
            # Ties go to the leftmost merge.
            if left_score < self._scores.get(tail + head, -inf) >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_stages)
            else:
                head, _, right_score = next(right_stages)

    def _may_follow(self, packed_pair: int) -> bool:
        """Return the memoised ``_stay_apart`` result for two 32-bit piece indices packed into one integer."""
        if (is_compatible := self._apart.get(packed_pair)) is None:
            if len(self._apart) == MAX_CACHED_PAIRS:
                self._apart.clear()
            is_compatible = self._apart[packed_pair] = self._stay_apart(
                *divmod(packed_pair, 2**32)
            )
        return is_compatible

    def _relaxed(self, data: np.ndarray) -> np.ndarray:
        best_pieces = np.full(len(data) + 1, NO_PIECE, np.int32)
        word_offsets = _offsets_within_words(data)
        for ends, pieces in self.edges(data):
            starts = ends - self._lengths[pieces]
            longest_edges = np.flatnonzero(np.diff(ends, prepend=0))
            end_offsets = word_offsets[ends[longest_edges]]
            for offset in range(1, LONG_WORD_BYTES):
                candidates = longest_edges[end_offsets == offset]
                while len(candidates):
                    best_pieces[ends[candidates]] = pieces[candidates]
                    pairs = pc.dictionary_encode(
                        best_pieces[starts[candidates]].astype(np.int64) << 32
                        | pieces[candidates]
                    )
                    is_compatible = np.fromiter(
                        map(self._may_follow, pairs.dictionary.to_numpy().tolist()),
                        bool,
                    )
                    candidates = (
                        candidates[~is_compatible[pairs.indices.to_numpy()]] + 1
                    )
            for edge in longest_edges[end_offsets == LONG_WORD_BYTES].tolist():
                while not self._may_follow(
                    best_pieces.item(starts.item(edge)) << 32 | pieces.item(edge)
                ):
                    edge += 1
                best_pieces[ends[edge]] = pieces[edge]
        return best_pieces
