"""Review text processing: cleaning, keyword matching, tokenization and negation detection."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cotrend.defaults import EMOJI_RANGES, MEDIA_PLACEHOLDER, SCENT_PATTERN, SCENT_WORDS

# Unicode whitespace and the separators U+001C to U+001F. None is above U+3000.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Words that indicate no scent on their own, and words that negate a scent word shortly after them.
SCENTLESS_WORDS = ("unscented", "scentless")
NEGATORS = (
    "no",
    "not",
    "zero",
    "without",
    "barely",
    "hardly",
    "weak",
    "faint",
    "cannot",
)
NEGATION_WINDOW = 3


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_content(
    stripped_text: Column, placeholders: Sequence[str] = (MEDIA_PLACEHOLDER,)
) -> Column:
    """Return true if the stripped text is neither empty nor a placeholder."""
    return ~stripped_text.isin("", *placeholders)


def extract_content_lines(text: Column) -> Column:
    """Split ``text`` into stripped lines, dropping empty lines and placeholders."""
    return F.filter(
        F.transform(F.split(text, "\n"), strip_text), lambda line: has_content(line)
    )


def remove_emoji(
    text: Column, ranges: Sequence[tuple[int, int]] = EMOJI_RANGES
) -> Column:
    """Remove the code points in ``ranges``. ASCII-only text, the common case, skips the regex where possible."""
    char_class = "".join(rf"\x{{{low:X}}}-\x{{{high:X}}}" for low, high in ranges)
    cleaned = F.regexp_replace(text, f"[{char_class}]", "")
    if min(low for low, _ in ranges) < 0x80:
        return cleaned
    return F.when(F.length(text) == F.octet_length(text), text).otherwise(cleaned)


def fingerprint(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the full text, for use in equality comparisons."""
    return F.unhex(F.sha2(text, 256))


def contains_any(text: Column, literals: Sequence[str]) -> Column:
    """Return true if ``text`` contains any of ``literals`` as an exact substring."""
    return reduce(or_, [text.contains(literal) for literal in literals])


def mentions(text: Column, pattern: str = SCENT_PATTERN) -> Column:
    """Return true if the regex matches anywhere in ``text``, ignoring case.

    An alternation of plain words, the common case, uses substring search at less than half the cost.
    """
    if re.fullmatch(r"[A-Za-z ]+(\|[A-Za-z ]+)*", pattern):
        return contains_any(F.lower(text), pattern.lower().split("|"))
    return text.rlike(f"(?iu){pattern}")


def words(text: Column) -> Column:
    """Tokenize the lowercased text into maximal runs of Unicode letters, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}++"), 0)


def make_bigrams(tokens: Column) -> Column:
    """Return each pair of consecutive tokens, joined by a space."""
    count = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, count),
        F.slice(tokens, 2, count),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )


def denies_scent(text: Column) -> Column:
    """Return true if ``text`` reports a missing scent, rather than just mentioning one.

    A match requires a scentless word, or a negator (or a word ending in n't) within the three words before
    a scent word in the same sentence.
    """
    word_char = r"[\p{L}0-9']"
    separator = r"[^\p{L}0-9'.!?]++"
    scentless = f"(?:{'|'.join(SCENTLESS_WORDS)})(?!{word_char})"
    negator = f"(?:{'|'.join(NEGATORS)}|{word_char}++(?<=n't))"
    negated = f"{negator}(?:{separator}{word_char}++){{0,{NEGATION_WINDOW - 1}}}{separator}(?:{'|'.join(SCENT_WORDS)})"
    normalized = F.replace(F.lower(text), F.lit("’"), F.lit("'"))
    return normalized.rlike(rf"(?:^|[^\p{{L}}0-9'])(?:{scentless}|{negated})")
