"""Infer day-first or month-first date order by majority vote over the labels of a source, such as a crawl.

A date that is valid in only one order, such as 25/3/2021, counts as a vote for that order. Votes are
pre-aggregated before the shuffle, and each source is resolved independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotrend.functions.date_readings import resolve_dates, date_readings, is_ambiguous
from cotrend.operators.skew import salted_join
from cotrend.sources.folders import materialize


def count_date_order_votes(
    df: DataFrame, keys: Sequence[str], candidates: Column
) -> DataFrame:
    """Count the votes for each order and the ``ambiguous_dates`` per source with dates, and derive ``day_first``.

    ``day_first`` is null if the votes are tied or there are none.
    """
    dates = df.select(*keys, F.explode(candidates).alias("reading"))
    votes = dates.groupBy(*keys).agg(
        F.count_if(F.isnull("reading.day_first")).alias("month_first_votes"),
        F.count_if(F.isnull("reading.month_first")).alias("day_first_votes"),
        F.count_if(is_ambiguous(F.col("reading"))).alias("ambiguous_dates"),
    )
    return votes.withColumn(
        "day_first",
        F.expr("day_first_votes > nullif(month_first_votes, day_first_votes)"),
    )


def filter_ambiguous_sources(votes: DataFrame) -> DataFrame:
    """Filter ``count_date_order_votes`` output to sources with ambiguous dates and no inferred order."""
    return votes.filter("day_first IS NULL AND ambiguous_dates > 0").drop("day_first")


def with_date_order(
    df: DataFrame, keys: Sequence[str], candidates: Column, salt_cols: Sequence[str]
) -> DataFrame:
    """Add each source's ``day_first`` flag to its rows. ``df`` is read twice, so it should be materialized."""
    return salted_join(
        df,
        count_date_order_votes(df, keys, candidates).select(*keys, "day_first"),
        keys,
        salt_cols,
        "left",
    )


def infer_dates(
    labels: DataFrame, keys: Sequence[str], label_col: str = "label"
) -> DataFrame:
    """Add each label's first date as ``review_date``, flagged ``guessed`` if ambiguous and defaulted to month-first."""
    parsed = materialize(
        labels.withColumn("_readings", date_readings(F.col(label_col)))
    )
    candidates = F.col("_readings")
    return with_date_order(parsed, keys, candidates, [label_col]).select(
        *labels.columns,
        F.get(resolve_dates(candidates, F.col("day_first")), 0).alias("review_date"),
        (F.isnull("day_first") & is_ambiguous(F.get(candidates, 0))).alias("guessed"),
    )
