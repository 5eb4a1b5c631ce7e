"""Queries on the state of the stored tables."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrend.defaults import START_DATE
from cotrend.jobs.reviews import count_reviews
from cotrend.jobs.upkeep import quarantine_rows
from cotrend.operators.marks import build_watermark_report
from cotrend.operators.quality import profile_load_delays
from cotrend.sources.inputs import Inputs
from cotrend.sources.warehouse import LOADED_TABLES, Warehouse

# Maps each loaded table to the dimension table that lists its series.
DIMENSION_TABLES = {"daily_cases": "areas", "reviews": "products"}

RECENT_WATERMARK = date(2021, 12, 15)


def union_with_table_name(dfs_by_table: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, labeling each row with its source ``table_name``."""
    labeled_dfs = [
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def read_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' watermark (last loaded date) and its lag behind the table's latest watermark."""
    inputs = Inputs(spark, data_dir)
    return union_with_table_name(
        {
            name: build_watermark_report(
                inputs.read(name),
                inputs.read(DIMENSION_TABLES[name]),
                key_col,
                date_col,
            )
            for name, (key_col, date_col, _) in LOADED_TABLES.items()
        }
    )


def quarantine_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored dates, then quarantine and return the rows that would distort the weekly step."""
    warehouse = Warehouse.scratch(Inputs(spark, data_dir), *LOADED_TABLES)
    rejected_dfs = {}
    for name, (key_col, date_col, _) in LOADED_TABLES.items():
        quarantine_rows(warehouse, name)
        df = warehouse.table(f"rejected_{name}").read()
        rejected_dfs[name] = df.selectExpr(
            f"{key_col} AS series_id", f"{date_col} AS raw_date", "loaded_at", "reason"
        )
    return union_with_table_name(rejected_dfs)


def reviews_after_mark_sql(
    spark: SparkSession, data_dir: str, mark: str = START_DATE.isoformat()
) -> DataFrame:
    """Select reviews whose date string sorts after the watermark ``mark``, bound as a named SQL parameter."""
    warehouse = Warehouse.scratch(Inputs(spark, data_dir), *LOADED_TABLES)
    query = (
        "SELECT product_id, review_date, review FROM reviews WHERE review_date > :mark"
    )
    return warehouse.sql(query, {"mark": mark})


def counts_after_mark(
    spark: SparkSession, data_dir: str, mark: date = RECENT_WATERMARK
) -> DataFrame:
    """Store all daily counts, then read those after the watermark ``mark``, pruning earlier monthly partitions."""
    warehouse = Warehouse.scratch(Inputs(spark, data_dir), "reviews")
    count_reviews(warehouse)
    return warehouse.table("daily_counts").read(since=mark + timedelta(1))


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile load delays in weeks, which show how long a weekly value stays provisional."""
    inputs = Inputs(spark, data_dir)
    return union_with_table_name(
        {
            name: profile_load_delays(inputs.read(name), date_col)
            for name, (_, date_col, _) in LOADED_TABLES.items()
        }
    )
