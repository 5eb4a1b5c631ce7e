"""Run a streaming query with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cotrend.sources.warehouse import Warehouse


def run_available_now(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    write_batch: Callable[[Warehouse, DataFrame], object],
    output_mode: str = "append",
) -> list:
    """Call ``write_batch`` on each available micro-batch of ``stream_df``, then stop and return the results.

    The checkpoint is stored in the warehouse, so the next run reads only new files. An interrupted
    batch is replayed, so ``write_batch`` must be idempotent. Resetting the target table restarts
    the stream from the beginning.
    """
    generation = warehouse.table(table_name).create().generation()
    results = []

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        results.append(
            write_batch(Warehouse(batch_df.sparkSession, warehouse.root), batch_df)
        )

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option(
            "checkpointLocation", f"{warehouse.root}/_streams/{table_name}-{generation}"
        )
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return results
