"""Assign turn positions within arbitrarily long conversations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotrend.operators.skew import get_shuffle_partitions
from cotrend.sources.folders import materialize, release_materialized

TURNS_PER_BLOCK = 4_096
MOST_ROWS_PER_BLOCK = 65_536


def _assign_range_blocks(turns: DataFrame, *order_by: str) -> DataFrame:
    """Assign blocks by range partitioning, splitting even duplicate rows. Materializing keeps retries consistent."""
    with_ids = materialize(turns.withColumn("_copy", F.monotonically_increasing_id()))
    partitioned = with_ids.repartitionByRange(
        get_shuffle_partitions(turns), "conv_id", *order_by, "_copy"
    ).drop("_copy")
    with_blocks = materialize(
        partitioned.withColumn(
            "_block", F.struct("conv_id", F.spark_partition_id().alias("number"))
        )
    )
    release_materialized(with_ids)
    return with_blocks


def assign_blocks(turns: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add a ``_block`` key that splits each conversation into contiguous ranges and sorts in turn order.

    Blocks are derived from turn numbers without a shuffle. If any is oversized, fall back to range partitioning.
    """
    # Struct equality is null-safe for the fields, so this works as a regular join key.
    with_blocks = turns.withColumn(
        "_block", F.struct("conv_id", F.floor(F.col("turn") / TURNS_PER_BLOCK))
    )
    oversized_blocks = (
        with_blocks.groupBy("_block")
        .count()
        .filter(F.col("count") > MOST_ROWS_PER_BLOCK)
    )
    return (
        with_blocks
        if oversized_blocks.isEmpty()
        else _assign_range_blocks(turns, "turn", *tie_breakers)
    )


def with_turn_positions(turns: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add each row's zero-based ``position`` within its ``conv_id``, ordered by ``turn`` with nulls first.

    Rows are numbered within blocks, so only a conversation's block counts are shuffled to a single task.
    """
    with_blocks = assign_blocks(turns, *tie_breakers)
    running_total = F.sum("count").over(
        Window.partitionBy("_block.conv_id").orderBy("_block")
    )
    offsets = (
        with_blocks.groupBy("_block")
        .count()
        .select("_block", (running_total - F.col("count")).alias("_earlier"))
    )
    row_index = (
        F.row_number().over(Window.partitionBy("_block").orderBy("turn", *tie_breakers))
        - 1
    )
    return with_blocks.join(offsets, "_block").select(
        *turns.columns, (F.col("_earlier") + row_index).alias("position")
    )
