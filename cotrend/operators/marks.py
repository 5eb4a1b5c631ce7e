"""High watermarks for incremental loads.

A series' watermark is its latest stored date. A load appends only dates strictly after the watermark,
which advances it. Watermarks are derived from the stored rows, so they can never be ahead of the data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotrend.defaults import START_DATE
from cotrend.functions.dates import strict_date
from cotrend.operators.skew import salted_join
from cotrend.sources.folders import materialize


def _max_valid_date(date_col: str) -> Column:
    return F.max(strict_date(F.col(date_col).cast("string")))


def get_stored_watermarks(
    stored: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return each series' latest valid date as ``mark``, ignoring malformed dates."""
    return stored.groupBy(*keys).agg(_max_valid_date(date_col).alias("mark"))


def with_watermarks(
    df: DataFrame,
    watermarks: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    start: date = START_DATE,
) -> DataFrame:
    """Add each row's series watermark as ``mark``, with ``start`` as the default and lower bound."""
    return salted_join(df, watermarks, keys, salt_cols, "left").withColumn(
        "mark", F.greatest("mark", F.lit(start))
    )


def filter_by_running_watermark(
    df: DataFrame, keys: Sequence[str], date_col: str, arrival_cols: Sequence[str]
) -> DataFrame:
    """Keep the rows that incremental loads would store if run in ``arrival_cols`` order.

    Expects one row per series, date and arrival. Only the first row to arrive for a date can exceed the
    watermark, and it does so if and only if no later date arrived before it. Any number of loads can
    therefore be replayed with one aggregation and one window over each series' dates.
    """
    value_cols = [
        name for name in df.columns if name not in (*keys, date_col, *arrival_cols)
    ]
    earliest = F.min(F.struct(*arrival_cols, *value_cols)).alias("earliest")
    first_arrivals = (
        df.groupBy(*keys, date_col).agg(earliest).select(*keys, date_col, "earliest.*")
    )
    on_or_after_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(date_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    arrival = F.struct(*arrival_cols)
    return (
        first_arrivals.withColumn(
            "in_time", arrival == F.min(arrival).over(on_or_after_window)
        )
        .filter("in_time")
        .drop("in_time")
    )


def watermark_at_arrival(initial: Column, updates: Column, arrival: Column) -> Column:
    """Return the watermark just before ``arrival``, given a series' ``updates``, an array of ``(arrival, mark)``."""
    prior_updates = F.filter(updates, lambda update: update["arrival"] < arrival)
    return F.greatest(initial, F.array_max(prior_updates["mark"]))


def build_watermark_report(
    stored: DataFrame,
    expected_series: DataFrame,
    key: str,
    date_col: str,
    start: date = START_DATE,
) -> DataFrame:
    """Report the watermark, row count and days behind the latest watermark for every stored or expected series."""
    combined = stored.select(key, date_col, F.lit(1).alias("stored")).unionByName(
        expected_series.select(key), allowMissingColumns=True
    )
    watermarks = materialize(
        combined.groupBy(F.col(key).alias("series_id")).agg(
            F.greatest(_max_valid_date(date_col), F.lit(start)).alias("mark"),
            F.count("stored").alias("stored_rows"),
        )
    )
    return watermarks.withColumn(
        "days_behind", F.datediff(watermarks.select(F.max("mark")).scalar(), "mark")
    )
