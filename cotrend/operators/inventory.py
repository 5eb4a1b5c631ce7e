"""Control totals for reconciling the weekly job's four tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.functions.dates import strict_date

UNDATED = "undated"


class TableSpec(NamedTuple):
    """A table's report label, series and date columns, and the SQL expression summed for its control total."""

    label: str
    series: str
    day: str
    control: str


TABLE_SPECS = {
    "daily_cases": TableSpec("daily_cases", "area_id", "obs_date", "number_of_cases"),
    "reviews": TableSpec("reviews", "product_id", "review_date", "length(review)"),
    "daily_counts": TableSpec(
        "daily_counts", "product_id", "review_date", "num_no_scent_reviews"
    ),
    "weekly_correlation": TableSpec(
        "weekly", "product_id", "week", "num_no_scent_reviews"
    ),
}


def _normalize_schema(table_name: str, df: DataFrame) -> DataFrame:
    label, series_col, date_col, control_expr = TABLE_SPECS[table_name]
    return df.select(
        F.lit(label).alias("table_name"),
        F.col(series_col).alias("series_id"),
        strict_date(F.col(date_col).cast("string")).alias("day"),
        F.expr(control_expr).alias("control"),
    )


def compute_monthly_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Compute monthly row counts, series counts and control totals. Rows without a valid date go under ``undated``."""
    month = F.coalesce(F.date_format("day", "yyyy-MM"), F.lit(UNDATED)).alias("month")
    return (
        _normalize_schema(table_name, df)
        .groupBy("table_name", month)
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("series_id").alias("num_series"),
            F.coalesce(F.sum("control"), F.lit(0)).alias("control_total"),
        )
    )


def summarize_appended_rows(
    table_name: str, appended: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Return the number of landed ``files`` and the count and date range of ``appended`` rows per series."""
    entries = _normalize_schema(table_name, appended).select(
        "table_name", "series_id", "day", F.lit(False).alias("is_file")
    )
    if files is not None:
        entries = entries.union(
            files.select(
                F.lit(TABLE_SPECS[table_name].label),
                "series_id",
                F.lit(None),
                F.lit(True),
            )
        )
    return entries.groupBy("table_name", "series_id").agg(
        F.count_if("is_file").alias("files_landed"),
        F.count_if(~F.col("is_file")).alias("rows_written"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
