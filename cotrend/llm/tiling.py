"""Greedy string tiling of a benchmark item against a document, using Karp-Rabin rolling hashes (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from cotrend.llm.words import GOLDEN_RATIO_64

HASH_BASE = GOLDEN_RATIO_64
INVERSE_HASH_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))


class Tile(NamedTuple):
    """A contiguous span of words shared by the item and the document. Positions are zero-based word offsets."""

    item_start: int
    doc_start: int
    words: int


class Passage:
    """A word sequence with prefix sums for hashing any window in constant time."""

    def __init__(self, words: list[bytes], word_hashes: np.ndarray):
        self.words = words
        self._sums = np.insert(
            np.cumsum(word_hashes * np.cumprod(np.full(len(words), HASH_BASE))), 0, 0
        )
        self._scales = np.cumprod(np.full(len(words), INVERSE_HASH_BASE))

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self._sums[starts + length] - self._sums[starts]) * self._scales[starts]


class _Openings:
    """Tracks a passage's candidate tile start positions and the number of unmarked words available from each."""

    def __init__(self, passage: Passage):
        self._passage = passage
        self._starts = np.arange(len(passage.words))
        self._room = len(passage.words) - self._starts

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the unmarked windows of ``length`` words."""
        starts = self._starts[self._room[self._starts] >= length]
        return starts, self._passage.hashes(starts, length)

    def keep_shared(self, other: "_Openings", length: int) -> None:
        starts, hashes = self.windows(length)
        self._starts = starts[np.isin(hashes, other.windows(length)[1])]

    def fits(self, start: int, length: int) -> bool:
        return self._room[start] >= length

    def mark(self, start: int, length: int) -> None:
        """Mark a tile. Later tiles are never longer, so only positions within ``length`` of ``start`` need updating."""
        affected = np.arange(max(0, start - length), start + length)
        self._room[affected] = np.minimum(self._room[affected], start - affected)


def find_greedy_tiles(item: Passage, doc: Passage, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest match of unmarked words, down to ``min_match`` words.

    Tiles never overlap in either passage and may appear in any order. Ties are broken by the
    earliest position in the item, then in the document. Candidate matches are verified word by
    word to rule out hash collisions.
    """
    item_state = _Openings(item)
    doc_state = _Openings(doc)
    doc_state.keep_shared(item_state, min_match)
    tiles = []

    def has_shared_window(length: int) -> bool:
        return bool(
            np.isin(item_state.windows(length)[1], doc_state.windows(length)[1]).any()
        )

    def mark_matches(length: int) -> None:
        starts_by_hash = defaultdict(deque)
        for start, window_hash in zip(
            *map(np.ndarray.tolist, doc_state.windows(length))
        ):
            starts_by_hash[window_hash].append(start)
        for start, window_hash in zip(
            *map(np.ndarray.tolist, item_state.windows(length))
        ):
            while starts_by_hash[window_hash] and not doc_state.fits(
                starts_by_hash[window_hash][0], length
            ):
                starts_by_hash[window_hash].popleft()
            item_words = item.words[start : start + length]
            for doc_start in (
                starts_by_hash[window_hash] if item_state.fits(start, length) else ()
            ):
                if (
                    doc_state.fits(doc_start, length)
                    and doc.words[doc_start : doc_start + length] == item_words
                ):
                    item_state.mark(start, length)
                    doc_state.mark(doc_start, length)
                    tiles.append(Tile(start, doc_start, length))
                    break

    lengths = range(min(len(item.words), len(doc.words)), min_match - 1, -1)
    while lengths := lengths[bisect_left(lengths, True, key=has_shared_window) :]:
        mark_matches(lengths[0])
        lengths = lengths[1:]
    return tiles
