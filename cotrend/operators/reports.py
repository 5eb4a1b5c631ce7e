"""Dashboard queries over the weekly table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotrend.functions.dates import iso_text
from cotrend.functions.stats import for_display
from cotrend.operators.correlation import by_week
from cotrend.operators.reviews import FLAGGED_COUNT_COL, PRODUCT_KEYS
from cotrend.operators.weekly import WEEKLY_CASES_COL


def weekly_series(table: DataFrame, keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """Return each series' weekly flagged review and case counts, numbered from the earliest week."""
    return table.select(
        *keys,
        "week",
        F.row_number().over(by_week(keys)).alias("position"),
        FLAGGED_COUNT_COL,
        WEEKLY_CASES_COL,
    )


def current_correlation(
    table: DataFrame, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Return each series' latest correlation coefficient, rounded half-even to three decimal places."""
    latest = F.max_by("correlation_coeff", "week")
    return table.groupBy(*keys).agg(
        F.max("week").alias("week"), for_display(latest).alias("correlation_coeff")
    )


def correlation_history(
    table: DataFrame, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Return each series' coefficients with the week as an ISO date string, numbered from the latest week."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("week")))
    numbered = table.select(
        *keys, "week", position.alias("position"), "correlation_coeff"
    )
    return numbered.withColumn("week", iso_text(F.col("week")))


def correlation_band(table: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Return the approximate p10, p50 and p90 of each week's coefficients, with relative rank error ``1 / accuracy``."""
    band = F.percentile_approx("correlation_coeff", [0.1, 0.5, 0.9], accuracy).alias(
        "band"
    )
    weeks = (
        table.filter("correlation_coeff IS NOT NULL")
        .groupBy("week")
        .agg(F.count("*").alias("num_products"), band)
    )
    return weeks.selectExpr(
        "week", "num_products", "band[0] AS p10", "band[1] AS p50", "band[2] AS p90"
    )
