"""Helpers for adding and reading columns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrend.functions.dates import strict_date


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Predicate pushdown copies a projected column's expression into a filter for every reference to it.
    Filters on generator output are not pushed down, so the columns are emitted by a one-row generator.
    """
    struct_col = F.struct(*[column.alias(name) for name, column in columns.items()])
    if not columns.keys() & rows.columns:
        return rows.select("*", F.inline(F.array(struct_col)))
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, F.inline(F.array(struct_col))).select(
        *dict.fromkeys([*rows.columns, *columns])
    )


def filter_after_date(rows: DataFrame, date_col: str, start: date) -> DataFrame:
    """Strictly parse the string column ``date_col`` as a date and keep rows with a valid date after ``start``.

    ISO date strings sort chronologically, so the filter compares strings and is pushed down to the Parquet scan.
    """
    filtered = rows.filter(F.col(date_col) > start.isoformat())
    return with_columns_evaluated_once(
        filtered, **{date_col: strict_date(F.col(date_col).cast("string"))}
    ).filter(F.col(date_col).isNotNull())
