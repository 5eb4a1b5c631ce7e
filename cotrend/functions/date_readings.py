"""Parse dates of unknown format from free text.

Each date has two candidate parses, ``month_first`` and ``day_first``, either of which is null if it is not
a valid date. They can differ only for all-numeric dates that end with the year.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cotrend.functions.dates import MONTHS

_SHORT_MONTHS = [name[:3].lower() for name in MONTHS.split("|")]
_MONTH = rf"(?:{MONTHS}|sept|{'|'.join(_SHORT_MONTHS)})\.?"
_DAY = r"\d{1,2}(?:st|nd|rd|th)?"
_SPACE = r"[\s\h]+"

# March 5, 2021 and Mar. 5th 2021; 5 March 2021, the 5th of March, 2021 and 05-Mar-2021.
_MONTH_NAME_PATTERNS = (
    rf"{_MONTH}{_SPACE}{_DAY}(?:,|,?{_SPACE})\d{{4}}",
    rf"{_DAY}(?:\.?{_SPACE}(?:of{_SPACE})?{_MONTH},?{_SPACE}|-{_MONTH}-)\d{{4}}",
)
# 2021-03-05 and 5/3/2021, with any of the three separators, but not within a longer numeric sequence.
_NUMERIC_DATE_PATTERNS = [
    rf"(?<!\d[{sep}])(?:\d{{4}}[{sep}]\d\d?[{sep}]\d\d?|\d\d?[{sep}]\d\d?[{sep}]\d{{4}})(?![{sep}]\d)"
    for sep in "-/."
]
_ANY_DATE_PATTERN = rf"(?i)(?<![a-z0-9])(?:{'|'.join([*_MONTH_NAME_PATTERNS, *_NUMERIC_DATE_PATTERNS])})(?![a-su-z0-9]|t(?!\d))"


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    return F.when(year != "0000", F.concat_ws("-", year, month, day).try_cast("date"))


def _parse_date_candidates(parts: Column) -> Column:
    first, second, third = (F.get(parts["numbers"], index) for index in range(3))
    month = parts["month"].cast("string")
    unambiguous = F.when(month != "0", _try_make_date(second, month, first)).when(
        F.length(first) == 4, _try_make_date(first, second, third)
    )
    return F.struct(
        unambiguous.otherwise(_try_make_date(third, first, second)).alias(
            "month_first"
        ),
        unambiguous.otherwise(_try_make_date(third, second, first)).alias("day_first"),
    )


def date_readings(text: Column) -> Column:
    """Return the candidate parses of each date in ``text``, in order. English month names are case-insensitive."""

    def extract_parts(date_str: Column) -> Column:
        month_name = F.regexp_extract(F.lower(date_str), "|".join(_SHORT_MONTHS), 0)
        numbers = F.regexp_extract_all(date_str, F.lit(r"\d+"), 0)
        return F.struct(
            F.array_position(F.lit(_SHORT_MONTHS), month_name).alias("month"),
            numbers.alias("numbers"),
        )

    candidates = F.transform(
        F.transform(
            F.regexp_extract_all(text, F.lit(_ANY_DATE_PATTERN), 0), extract_parts
        ),
        _parse_date_candidates,
    )
    return F.filter(
        candidates,
        lambda pair: F.coalesce(pair["month_first"], pair["day_first"]).isNotNull(),
    )


def is_ambiguous(candidate_pair: Column) -> Column:
    """Return true if both candidate parses are valid dates and differ."""
    return (candidate_pair["month_first"] != candidate_pair["day_first"]).eqNullSafe(
        True
    )


def resolve_dates(candidates: Column, day_first: Column) -> Column:
    """Select each date's valid parse, using ``day_first`` if both are valid. A null flag means month first."""
    return F.transform(
        candidates,
        lambda pair: F.coalesce(
            F.when(day_first, pair["day_first"]), pair["month_first"], pair["day_first"]
        ),
    )
