"""Joins and running aggregates that handle data skew."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotrend.sources.folders import is_local_mode

ROWS_PER_SLOT = 128
MAX_SALTED_KEYS = 4_096


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the partition count for a small but compute-heavy shuffle that Spark must not coalesce.

    Uses ``spark.sql.shuffle.partitions``, capped at twice the default parallelism in local mode.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, 2 * spark.sparkContext.defaultParallelism)
        if is_local_mode(spark)
        else num_partitions
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, fraction: float = 1) -> bool:
    """Return whether the estimated size of ``df`` is within the given fraction of Spark's broadcast threshold."""
    return (
        _estimate_size_bytes(df)
        <= fraction * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``left``, which may have hot keys, to ``right``, which has none.

    Uses a plain join if ``left`` is tiny or ``right`` is within the broadcast threshold. Otherwise, rows
    with a hot key are salted with a hash of ``salt_cols``, and only their matching rows in ``right`` are
    replicated for each salt value. Only the ``MAX_SALTED_KEYS`` most frequent hot keys are salted. Any
    other key has too small a share of the rows to matter, and is joined unsalted. Spark's own skew join
    optimization is no substitute: it does not apply next to an aggregate or a window.

    The key columns of ``left`` are read twice, so it should be a scan or a materialized DataFrame.
    """
    keys = list(keys)
    if fits_broadcast(left, 1 / 4) or fits_broadcast(right):
        return left.join(right, keys, how)
    required_salts = F.least(
        F.ceil(F.count("*") / ROWS_PER_SLOT), F.lit(4 * get_shuffle_partitions(left))
    )
    hot_keys = (
        left.groupBy(*keys).agg(required_salts.alias("_slots")).filter("_slots > 1")
    )
    hot_keys = F.broadcast(
        hot_keys.orderBy(F.desc("_slots"), *keys).limit(MAX_SALTED_KEYS)
    )
    num_salts = F.coalesce("_slots", F.lit(1))
    # The partition ID spreads even identical rows and, unlike a random salt, is stable across task retries.
    salt_hash = F.xxhash64(*salt_cols, F.spark_partition_id())
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = reduce(or_, [F.col(key).isNull() for key in keys])
    salt = F.when(has_null_key, salt_hash).otherwise(F.pmod(salt_hash, num_salts))
    salted = left.join(hot_keys, keys, "left").withColumn("_slot", salt)
    replicated = right.join(hot_keys, keys, "left").withColumn(
        "_slot", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_slots")
        .join(replicated.drop("_slots"), [*keys, "_slot"], how)
        .drop("_slot")
    )


def with_global_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    order_by: str,
    bucket: Column,
) -> DataFrame:
    """Add ``output_col``: the global running ``F.sum``, ``F.min`` or ``F.max`` of ``value``, ordered by ``order_by``.

    ``bucket`` must be non-decreasing in ``order_by`` and have bounded cardinality. Rows are aggregated
    within their bucket, and only one total per bucket passes through a single task.
    """
    combiners = {
        F.sum: lambda current, offset: current + F.coalesce(offset, F.lit(0)),
        F.min: F.least,
        F.max: F.greatest,
    }
    df = df.withColumn("_bucket", bucket)
    preceding_buckets = Window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_offsets = df.groupBy("_bucket").agg(
        agg_func(agg_func(value)).over(preceding_buckets).alias("_carried")
    )
    bucket_running = agg_func(value).over(
        Window.partitionBy("_bucket").orderBy(order_by)
    )
    global_running = combiners[agg_func](bucket_running, F.col("_carried"))
    return (
        df.join(bucket_offsets, "_bucket")
        .withColumn(output_col, global_running)
        .drop("_bucket", "_carried")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``position``.

    Spark applies the limit in every task before the shuffle, so a large group does not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)
