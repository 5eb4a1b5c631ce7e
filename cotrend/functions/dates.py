"""Date helpers: strict ISO parsing, extraction from free text, and week and month keys."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

# Month keys are clamped to this range so mistyped years cannot create an unbounded number of partitions.
MONTH_RANGE = (1999_12, 2050_01)

# A date format: the regex that matches it and the Spark datetime pattern that parses it.
DateFormat = tuple[str, str]
MONTH_FIRST: DateFormat = (rf"(?:{MONTHS}) \d{{1,2}}, \d{{4}}", "MMMM d, yyyy")
DAY_FIRST: DateFormat = (rf"\d{{1,2}} (?:{MONTHS}) \d{{4}}", "d MMMM yyyy")


def strict_date(text: Column) -> Column:
    """Parse ``text`` as a date in exactly yyyy-MM-dd format, returning null if it is invalid.

    A plain cast would also accept padding, single digits and a trailing time.
    """
    return F.when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def required_date(text: Column) -> Column:
    """Parse like ``strict_date``, but fail the job on an invalid date. Nulls pass through."""
    parse_error = F.raise_error(
        F.concat(F.lit("Not a yyyy-MM-dd date: '"), text, F.lit("'"))
    )
    return F.when(text.isNotNull(), F.coalesce(strict_date(text), parse_error))


def iso_text(day: Column) -> Column:
    """Format a date or timestamp as a yyyy-MM-dd string."""
    return day.cast("date").cast("string")


def week_of(day: Column | str) -> Column:
    """Truncate a date to the start of its Monday-to-Sunday week."""
    return F.trunc(day, "week")


def to_month_key(df: DataFrame, day: str) -> Column:
    """Convert a date, timestamp or string column to yyyyMM, clamped to ``MONTH_RANGE``; 0 if null or invalid."""
    date_col = (
        strict_date(F.col(day)) if dict(df.dtypes)[day] == "string" else F.col(day)
    )
    min_key, max_key = map(F.lit, MONTH_RANGE)
    return F.when(date_col.isNull(), 0).otherwise(
        F.greatest(
            min_key, F.least(100 * F.year(date_col) + F.month(date_col), max_key)
        )
    )


def month_key_from_date(day: date) -> int:
    """Return the month key for a Python date, matching ``to_month_key``."""
    min_key, max_key = MONTH_RANGE
    return max(min_key, min(100 * day.year + day.month, max_key))


def dates_in_text(text: Column, forms: Sequence[DateFormat] = (MONTH_FIRST,)) -> Column:
    """Extract every valid date in ``text`` that matches one of ``forms``, in order of appearance."""
    combined_pattern = "|".join(pattern for pattern, _ in forms)
    matches = F.regexp_extract_all(
        text, F.lit(rf"(?<![A-Za-z0-9])(?:{combined_pattern})(?![A-Za-z0-9])"), 0
    )
    dates = F.transform(
        matches,
        lambda date_str: F.coalesce(
            *[F.try_to_date(date_str, fmt) for _, fmt in forms]
        ),
    )
    return F.filter(dates, lambda day: F.year(day) >= 1)
