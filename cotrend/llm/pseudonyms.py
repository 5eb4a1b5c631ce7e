"""Format-preserving pseudonymisation of personally identifiable information (PII) using a secret key.

Card numbers, IBANs, social security numbers, phone numbers, IP addresses and dates are matched by
regex, validated, and permuted among the valid values of their format; check digits are recomputed.
Email addresses and access tokens are permuted within each character class. Equal values get the same
pseudonym in every document regardless of spacing, and no lookup table is stored or shuffled.
Anyone with the key can restore the originals, so it must be protected like the data itself.

Results depend only on the text and the key, so duplicate rows get the same result and other columns are
ignored. Null text stays null and has no spans, and empty input produces no rows. Texts and values may have
any length. Value boundaries depend on each format's own alphabet, so a value adjacent to an underscore or an
ideograph is still detected. Overlaps resolve to the valid match that starts first, then to the format listed
first. Matches that fail validation are left unchanged and do not hide nested or overlapping values.
"""

import re
import string
import unicodedata
from collections.abc import Callable, Hashable, Iterator
from datetime import date
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cotrend.llm.batches import sanitize_text
from cotrend.llm.feistel import Permutation

MONTHS = "January February March April May June July August September October November December".split()
DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Valid area, group and serial values of a US social security number.
SSN_PARTS = [
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
]
OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
NATIONAL_DIGITS = 10
# North American area codes and exchange codes never start with 0 or 1.
DIALLABLE = re.compile("[2-9][0-9]{2}[2-9][0-9]{6}")
# Card number prefixes and lengths for each network.
CARD_NETWORKS = {
    "Visa": "4(?:.{12}|.{15}|.{18})",
    "Mastercard and Mir": "(?:5[1-5]|2[2-7]).{14}",
    "American Express": "3[47].{13}",
    "Diners Club": "3[0689].{12,17}",
    "JCB": "35.{14,17}",
    "Discover, UnionPay and RuPay": "(?:6[0245]|8[12]).{14,17}",
    "Maestro": "(?:5[0678]|6[37]).{11,17}",
    "store, fuel and national cards": "[3-9].{15}",
}
IBAN_ACCOUNT_LENGTHS = range(11, 31)

SPANS_SCHEMA = "array<struct<start: int, length: int, kind: string>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "length": pa.int32(), "kind": pa.string()})
)


class InvalidValueError(ValueError):
    """Raised when text matches a format's pattern but fails validation."""


def _require(condition: bool) -> None:
    if not condition:
        raise InvalidValueError


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_matches(text: str, pattern: str, replacements) -> str:
    """Replace each match of ``pattern`` in ``text`` with the next item from ``replacements``."""
    replacements = iter(replacements)
    return re.sub(pattern, lambda _: next(replacements), text)


def _permute_digits(digits: str, move: Permutation, domain: str) -> str:
    return f"{move.of_number(int(digits), 10 ** len(digits), domain):0{len(digits)}}"


def _cycle_walk(value, step: Callable, signature_fn: Callable[..., Hashable]):
    """Apply ``step`` until the result has the same signature as ``value``, permuting values with that signature."""
    permuted = step(value)
    while signature_fn(permuted) != signature_fn(value):
        permuted = step(permuted)
    return permuted


def _luhn_check_digit(digits: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _detect_card_network(digits: str) -> str | None:
    return next(
        (
            name
            for name, pattern in CARD_NETWORKS.items()
            if re.fullmatch(pattern, digits)
        ),
        None,
    )


def _permute_card(text: str, move: Permutation) -> str:
    """Permute a card number, preserving its first digit and card network."""

    def step(number: str) -> str:
        payload = number[0] + _permute_digits(number[1:-1], move, f"card {number[0]}")
        return payload + _luhn_check_digit(payload)

    digits = _extract_digits(text)
    _require(
        _luhn_check_digit(digits[:-1]) == digits[-1]
        and _detect_card_network(digits) is not None
    )
    return _replace_matches(
        text, "[0-9]", _cycle_walk(digits, step, _detect_card_network)
    )


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in account + country + '00')) % 97:02}"


def _permute_iban(text: str, move: Permutation) -> str:
    country, check_digits, account = text[:2], text[2:4], re.sub(SPACE, "", text[4:])
    _require(
        len(account) in IBAN_ACCOUNT_LENGTHS
        and _iban_check_digits(country, account) == check_digits
    )
    account = "".join(
        move.of_symbols(
            account,
            [_get_substitution_alphabet(symbol) for symbol in account],
            f"iban {country}",
        )
    )
    return _replace_matches(
        text, r"\w", country + _iban_check_digits(country, account) + account
    )


def _numbers(text: str, allowed_values: list, move: Permutation, domain: str) -> str:
    parts = re.findall("[0-9]+", text)
    _require(all(int(part) in values for part, values in zip(parts, allowed_values)))
    permuted = move.of_symbols([int(part) for part in parts], allowed_values, domain)
    return _replace_matches(
        text,
        "[0-9]+",
        (f"{number:0{len(part)}}" for number, part in zip(permuted, parts)),
    )


def _permute_ssn(text: str, move: Permutation) -> str:
    return _numbers(text, SSN_PARTS, move, "ssn")


def _permute_ip_address(text: str, move: Permutation) -> str:
    return _numbers(
        text, [OCTETS_BY_LENGTH[len(octet)] for octet in text.split(".")], move, "ip"
    )


def _permute_phone(text: str, move: Permutation) -> str:
    """Permute only the national digits, so a number maps consistently with or without its country code."""
    digits = _extract_digits(text)
    national_length = min(NATIONAL_DIGITS, len(digits) - text.startswith("+"))
    step = partial(_permute_digits, move=move, domain="phone")
    permuted = _cycle_walk(
        digits[-national_length:],
        step,
        lambda number: bool(DIALLABLE.fullmatch(number)),
    )
    return _replace_matches(text, "[0-9]", digits[:-national_length] + permuted)


def _date_layout_signature(day: date) -> tuple:
    """Return a date's layout properties: field widths, day/month ambiguity and whether the month can be abbreviated."""
    return day.day < 10, day.day > 12, day.month < 10, len(MONTHS[day.month - 1]) > 3


def _make_date_permuter(*field_order: str) -> Callable[[str, Permutation], str]:
    """Return a function that permutes dates written in ``field_order``.

    All layouts share one permutation of the dates from 1900 to 2099, which preserves ``_date_layout_signature``.
    """

    def permute_date(text: str, move: Permutation) -> str:
        def step(day: date) -> date:
            return date.fromordinal(
                move.of_symbols([day.toordinal()], [DAYS], "date")[0]
            )

        fields = dict(zip(field_order, re.findall(r"\w+", text)))
        if (
            field_order[0] == "month"
            and fields["month"].isdigit()
            and int(fields["month"]) > 12
        ):
            fields = dict(zip(("day", "month", "year"), fields.values()))
        month_name = fields["month"] if fields["month"].isalpha() else None
        month = (
            [name[:3] for name in MONTHS].index(month_name[:3]) + 1
            if month_name
            else int(fields["month"])
        )
        try:
            day = date(int(fields["year"]), month, int(fields["day"]))
        except ValueError as exc:
            raise InvalidValueError from exc
        _require(day.toordinal() in DAYS)

        day = _cycle_walk(day, step, _date_layout_signature)
        formatted = {
            field: f"{getattr(day, field):0{len(original)}}"
            for field, original in fields.items()
        }
        if month_name:
            formatted["month"] = MONTHS[day.month - 1][
                : None if month_name in MONTHS else 3
            ]
        return _replace_matches(text, r"\w+", formatted.values())

    return permute_date


def _get_substitution_alphabet(symbol: str) -> str:
    """Return the characters that can replace ``symbol``: same Unicode category and same block of 128 code points."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if symbol in alphabet:
            return alphabet
    block = ord(symbol) & ~127
    category = unicodedata.category(symbol)
    return "".join(
        char
        for char in map(chr, range(block, block + 128))
        if unicodedata.category(char) == category
    )


def _permute_letters(
    text: str, get_alphabet: Callable[[str], str], move: Permutation, domain: str
) -> str:
    """Permute alphanumerics, preserving punctuation and ASCII case. ASCII case does not affect the mapping."""
    symbols = re.findall(r"[^\W_]", text)
    upper_mask = [symbol in string.ascii_uppercase for symbol in symbols]
    lowercased = [
        symbol.lower() if is_upper else symbol
        for symbol, is_upper in zip(symbols, upper_mask)
    ]
    permuted = move.of_symbols(
        lowercased, [get_alphabet(symbol) for symbol in lowercased], domain
    )
    return _replace_matches(
        text,
        r"[^\W_]",
        (
            symbol.upper() if is_upper else symbol
            for symbol, is_upper in zip(permuted, upper_mask)
        ),
    )


def _permute_email(text: str, move: Permutation) -> str:
    address, dot, tld = text.rpartition(".")
    return (
        _permute_letters(address, _get_substitution_alphabet, move, "email") + dot + tld
    )


def _permute_token(text: str, move: Permutation) -> str:
    """Permute an access token, preserving its identifying name or prefix. Hexadecimal tokens stay hexadecimal."""

    def get_alphabet(symbol: str) -> str:
        return next(
            chars
            for chars in (string.digits, "abcdef", string.ascii_lowercase[6:])
            if symbol in chars
        )

    marker = re.match(f"{KEY_PREFIX}|{TOKEN_MARKER}", text)
    return marker[0] + _permute_letters(
        text[marker.end() :], get_alphabet, move, "token"
    )


class PiiFormat(NamedTuple):
    kind: str
    pattern: str
    moved: Callable[[str, Permutation], str]


# AWS and GitHub access key prefixes. Any other token must follow a ``TOKEN_MARKER`` and contain a digit.
KEY_PREFIX = "AKIA|gh[pousr]_"
TOKEN_MARKER = r"""(?:(?<![_-])sk-|(?<!_)(?i:[a-z0-9_]*(?:token|secret|password|key))["']? ?[=:] ?["']?)"""
# The ASCII space, plus the non-breaking and thin spaces used to separate digit groups.
SPACES = " \u00a0\u2007\u2009\u202f"
SPACE = f"[{SPACES}]"
DASH = f"[{SPACES}-]"
BREAK = f"[{SPACES}.-]"
# Scripts without spaces between words: Thai, Lao and East Asian scripts. Their letters delimit a Latin mailbox name.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u2e80-\U0010ffff"
NAME_LETTER = rf"(?:[^\W{UNSPACED_SCRIPT_RANGES}]|[.+%-])"
UNSPACED_LETTER = rf"(?:(?=\w)[{UNSPACED_SCRIPT_RANGES}])"
MAILBOX = (
    rf"(?:(?<!{NAME_LETTER}){NAME_LETTER}++|(?<!{UNSPACED_LETTER}){UNSPACED_LETTER}++)"
)
IBAN_GROUPS = rf"{SPACE}[A-Z0-9]{{4}}(?:{SPACE}(?![A-Z]{{4}})[A-Z0-9]{{4}}){{1,7}}(?:{SPACE}[A-Z0-9]{{1,3}})?"
CARD_GROUPS = (
    rf"[0-9]{{4}}(?:(?:{DASH}[0-9]{{4}}){{3}}|{DASH}[0-9]{{6}}{DASH}[0-9]{{4,5}})"
)
PHONE_GROUPS = (
    rf"\([0-9]{{3}}\){SPACE}?[0-9]{{3}}{BREAK}",
    rf"[0-9]{{3}}{BREAK}[0-9]{{3}}[.-]",
    rf"[2-9][0-9]{{2}}{BREAK}[2-9][0-9]{{2}}{SPACE}",
)
WORD_END = "(?![A-Za-z0-9])"
NUMBER_END = WORD_END + "(?![.-][0-9])"
DAY, YEAR = "[0-9]{1,2}", "[0-9]{4}"
MONTH_NAME = rf"(?:{'|'.join(MONTHS)}|(?:{'|'.join(name[:3] for name in MONTHS)})\.?)"
PII_FORMATS = [
    PiiFormat(
        "email", MAILBOX + r"@(?:[\w-]++\.)+[A-Za-z]{2,}+" + WORD_END, _permute_email
    ),
    PiiFormat("token", f"(?:{KEY_PREFIX})[A-Za-z0-9]{{16,}}", _permute_token),
    PiiFormat(
        "token",
        TOKEN_MARKER + "(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}",
        _permute_token,
    ),
    PiiFormat(
        "iban",
        rf"[A-Z]{{2}}[0-9]{{2}}(?:[A-Z0-9]{{11,30}}|{IBAN_GROUPS})" + WORD_END,
        _permute_iban,
    ),
    PiiFormat("card", f"(?:[0-9]{{13,19}}|{CARD_GROUPS})" + NUMBER_END, _permute_card),
    PiiFormat("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + NUMBER_END, _permute_ssn),
    PiiFormat(
        "phone",
        rf"(?:\+?1{BREAK}?)?(?:{'|'.join(PHONE_GROUPS)})[0-9]{{4}}" + NUMBER_END,
        _permute_phone,
    ),
    PiiFormat(
        "phone",
        rf"\+[1-9](?:[{SPACES}.()-]{{0,2}}[0-9]){{7,14}}" + WORD_END,
        _permute_phone,
    ),
    PiiFormat(
        "ip",
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])" + WORD_END,
        _permute_ip_address,
    ),
    PiiFormat(
        "date",
        YEAR + "-[0-9]{2}-[0-9]{2}(?![0-9])",
        _make_date_permuter("year", "month", "day"),
    ),
    PiiFormat(
        "date",
        f"{YEAR}/{DAY}/{DAY}" + WORD_END,
        _make_date_permuter("year", "month", "day"),
    ),
    PiiFormat(
        "date",
        rf"{DAY}\.{DAY}\.{YEAR}" + NUMBER_END,
        _make_date_permuter("day", "month", "year"),
    ),
    PiiFormat(
        "date",
        f"{DAY}(?:/{DAY}/|-{DAY}-){YEAR}" + WORD_END,
        _make_date_permuter("month", "day", "year"),
    ),
    PiiFormat(
        "date",
        f"{MONTH_NAME}{SPACE}{DAY},?{SPACE}{YEAR}" + WORD_END,
        _make_date_permuter("month", "day", "year"),
    ),
    PiiFormat(
        "date",
        f"{DAY}{DASH}{MONTH_NAME}{DASH}{YEAR}" + WORD_END,
        _make_date_permuter("day", "month", "year"),
    ),
]
# The number of the matching capture group is the 1-based index into ``PII_FORMATS``.
PII_REGEX = re.compile(
    rf"(?<![A-Za-z0-9])(?:{'|'.join(f'({fmt.pattern})' for fmt in PII_FORMATS)})"
)
# Prefilter: every PII value contains this pattern and fits on one line, so other lines can be skipped.
PII_HINT_PATTERN = f"[0-9@]|{KEY_PREFIX}"
CANDIDATE_LINE_REGEX = re.compile(f"(?m)^.*?(?:{PII_HINT_PATTERN}).*")


def _iter_valid_matches(
    text: str, move: Permutation
) -> Iterator[tuple[re.Match, str, str]]:
    """Yield (match, kind, pseudonym) for each valid PII value.

    If a match fails validation, try a shorter match at the same position, then resume from the next character.
    """
    for line in CANDIDATE_LINE_REGEX.finditer(text):
        match = PII_REGEX.search(text, *line.span())
        while match:
            kind, _, permute = PII_FORMATS[match.lastindex - 1]
            try:
                pseudonym = permute(match[0], move)
            except InvalidValueError:
                last_space = max(text.rfind(space, *match.span()) for space in SPACES)
                shorter_match = PII_REGEX.match(text, match.start(), last_space)
                match = shorter_match or PII_REGEX.search(
                    text, match.start() + 1, line.end()
                )
            else:
                yield match, kind, pseudonym
                match = PII_REGEX.search(text, match.end(), line.end())


def _rewrite_text(
    text: str, move: Permutation
) -> tuple[str, list[tuple[int, int, str]]]:
    parts = []
    spans = []
    input_offset = 0
    output_offset = 0
    for match, kind, pseudonym in _iter_valid_matches(text, move):
        parts += [text[input_offset : match.start()], pseudonym]
        spans.append(
            (output_offset + match.start() - input_offset, len(pseudonym), kind)
        )
        input_offset = match.end()
        output_offset = sum(spans[-1][:2])
    return "".join(parts) + text[input_offset:], spans


def _rewrite_spans(text: str, spans: list[dict], move: Permutation) -> str:
    parts, input_offset = [], 0
    for span in spans:
        start = span["start"]
        stop = span["start"] + span["length"]
        parts += [text[input_offset:start], _rewrite_text(text[start:stop], move)[0]]
        input_offset = stop
    return "".join(parts) + text[input_offset:]


def _rewrite_column(text: Column | str, move: Permutation) -> Column:
    @F.arrow_udf(f"struct<text: string, spans: {SPANS_SCHEMA}>")
    def rewrite_udf(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, PII_HINT_PATTERN).fill_null(
            False
        )
        results = [
            _rewrite_text(candidate.as_py(), move)
            for candidate in texts.filter(candidate_mask)
        ]
        rewritten = pc.replace_with_mask(
            texts,
            candidate_mask,
            pa.array([new_text for new_text, _ in results], texts.type),
        )
        spans_iter = (spans for _, spans in results)
        spans = pa.array(
            [
                next(spans_iter) if is_candidate else []
                for is_candidate in candidate_mask.to_pylist()
            ],
            SPANS_ARROW_TYPE,
        )
        return pa.StructArray.from_arrays([rewritten, spans], ["text", "spans"])

    return rewrite_udf(F.when(F.isnotnull(text), sanitize_text(text)))


def pseudonymise(text: Column | str, key: bytes) -> Column:
    """Return a struct of the pseudonymised ``text`` and the ``spans`` of its pseudonyms, in zero-based code points."""
    if not key:
        raise ValueError("Pseudonyms need a secret key")
    return _rewrite_column(text, Permutation(key))


def restore(
    text: Column | str, key: bytes, spans: Column | str | None = None
) -> Column:
    """Reverse ``pseudonymise`` using the same ``key`` and return the original text.

    Restoration is exact when given the ``spans`` from ``pseudonymise``. Without them the text is rescanned,
    and a pseudonym is restored incorrectly if it happens to form another valid value with adjacent digits.
    """
    inverse = Permutation(key, -1)
    if spans is None:
        return _rewrite_column(text, inverse)["text"]

    @F.arrow_udf("string")
    def restore_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                row_text and _rewrite_spans(row_text, row_spans or [], inverse)
                for row_text, row_spans in rows
            ],
            texts.type,
        )

    return restore_udf(text, spans)
