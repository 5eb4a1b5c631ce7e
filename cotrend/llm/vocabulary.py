"""Encode text as token IDs using a ``tokenizers`` vocabulary file, caching the result for each word."""

import re
import string
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cotrend.llm.batches import (
    split_at_offsets,
    flatten_to_bytes,
    lengths_to_offsets,
    windows,
)

ID_TYPE = np.dtype("<u4")
# Size at which a task clears its cache of words and token IDs, and the estimated overhead per entry.
MEMORY_BYTES, BYTES_PER_ENTRY = 128 << 20, 128
SPACE = ord(" ")
# Latin, Greek and Cyrillic lie below this code point. Normalisation never composes two of their letters.
END_OF_ALPHABETS = 0x500
# Chinese and Japanese use this punctuation but no spaces. These UTF-8 lead bytes cover U+5000 to U+8FFF, all letters.
CLAUSE_MARKS = "。、，！？"
IDEOGRAPH_LEADS = range(0xE5, 0xE9)
# Covers every ASCII character after and within a word, plus some characters that normalisers change.
PROBE_TEXT = (
    " ".join(f"Word{chr(code)} it{chr(code)}s" for code in range(128))
    + " É e\u0301\tJ\u030c  İΣ 中文.\n"
)
PROBE_TEXT += "".join(f"文字{mark}" for mark in CLAUSE_MARKS)


def _make_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


IS_LETTER, IS_CAPITAL, IS_SPACE = map(
    _make_byte_mask, (string.ascii_letters, string.ascii_uppercase, string.whitespace)
)


def _find_clause_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets in UTF-8 text where one of ``CLAUSE_MARKS`` follows an ideograph."""
    ideograph_ends = (
        np.flatnonzero(
            (data[:-3] >= IDEOGRAPH_LEADS.start) & (data[:-3] < IDEOGRAPH_LEADS.stop)
        )
        + 3
    )
    return ideograph_ends[
        np.isin(
            windows(data, "S3")[ideograph_ends],
            [mark.encode() for mark in CLAUSE_MARKS],
        )
    ]


def _get_context_free_spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map lowercase code points to their pre-tokenized form, where it is the same in isolation and within a word."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer is not None
            else [text]
        )

    letters = [
        char
        for char in map(chr, range(END_OF_ALPHABETS))
        if char.isalpha() and char.islower()
    ]
    forms = {letter: "".join(pre_tokenize(letter)) for letter in letters}
    return {
        ord(letter): form
        for letter, form in forms.items()
        if pre_tokenize(f"a{letter}a") == [f"a{form}a"]
    }


class TextEncoder:
    """Encode text as little-endian 32-bit token IDs, matching the tokenizer without added special tokens.

    Many vocabularies ignore case and whitespace, and have no tokens that span a letter and following
    punctuation. If a probe confirms this, texts are split into words whose IDs are cached, which is several
    times faster. It also bounds memory, since the tokenizer needs about 200 bytes per input byte. For
    any other vocabulary, each text is passed to the tokenizer unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._spellings = (
            self._tokenizer.model,
            _get_context_free_spellings(self._tokenizer),
        )
        self._plain_letters = frozenset(map(chr, self._spellings))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = "|".join(re.escape(token.content) for token in added_tokens)
        self._added_have_spaces = any(
            set(token.content) & set(string.whitespace) for token in added_tokens
        )
        self._known, self._known_bytes = {}, 0
        self.by_words = self._by_words(pa.array([PROBE_TEXT])).to_pylist() == [
            self._whole(PROBE_TEXT)
        ]

    def _whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _learn(self, word: bytes) -> bytes:
        text = word.lstrip(b" ").decode()
        # Fast path: lowercase words skip normalisation and pre-tokenization, which dominate the tokenizer's runtime.
        if self._plain_letters.issuperset(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spellings))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        self._known_bytes += len(word) + ID_TYPE.itemsize * len(ids) + BYTES_PER_ENTRY
        return self._known.setdefault(word, struct.pack(f"<{len(ids)}I", *ids))

    def _ids_of_words(self, words: list[bytes]) -> pa.Array:
        if self._known_bytes > MEMORY_BYTES:
            self._known, self._known_bytes = {}, 0
        cache_lookups = zip(words, map(self._known.get, words))
        return pa.array(
            [self._learn(word) if ids is None else ids for word, ids in cache_lookups],
            pa.large_binary(),
        )

    def _spell_added(self, texts: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(texts, self._added, ignore_case=True).to_numpy(
            zero_copy_only=False
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(texts)
        is_ascii = data < 0x80
        is_space = IS_SPACE.take(data)
        # Preserve uppercase before non-ASCII characters, since a combining mark may compose with only one case.
        to_lower = IS_CAPITAL.take(data) & np.roll(is_ascii, -1)
        starts_word = (
            is_space
            | (np.diff(IS_LETTER.take(data).view(np.int8), prepend=np.int8(0)) < 0)
            & is_ascii
        )
        starts_word[_find_clause_ends(data)] = True
        if self._added and self._spell_added(texts).any():
            # Pass added tokens to the tokenizer verbatim, together with any adjoining text.
            starts_run = is_space & (not self._added_have_spaces)
            runs = np.union1d(np.flatnonzero(starts_run), offsets)
            is_regular = np.repeat(
                ~self._spell_added(
                    split_at_offsets(data, runs).cast(pa.large_string())
                ),
                np.diff(runs),
            )
            is_space = is_space & is_regular
            to_lower = to_lower & is_regular
            starts_word = starts_word & is_regular | starts_run
        is_boundary = np.append(starts_word, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = split_at_offsets(
            np.where(is_space, SPACE, data | to_lower.view(np.uint8) << 5), boundaries
        ).dictionary_encode()
        distinct_word_ids = self._ids_of_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_starts = flatten_to_bytes(distinct_word_ids.take(words.indices))
        return split_at_offsets(ids, word_starts[np.searchsorted(boundaries, offsets)])

    def encode(self, texts: pa.Array, eos_id: int) -> pa.Array:
        """Return the token IDs of each text, followed by ``eos_id``."""
        if self.by_words:
            data, offsets = flatten_to_bytes(self._by_words(texts))
        else:
            data, offsets = flatten_to_bytes(
                pa.array(map(self._whole, texts.to_pylist()), pa.large_binary())
            )
        ids = np.insert(data.view(ID_TYPE), offsets[1:] // ID_TYPE.itemsize, eos_id)
        return split_at_offsets(
            ids, lengths_to_offsets(np.diff(offsets) + ID_TYPE.itemsize)
        )
