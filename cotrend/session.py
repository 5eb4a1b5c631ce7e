"""Spark sessions for the command line, tests and local development."""

import sys

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One weekly run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Without its native library, Hadoop spawns a process for each local file it creates. vfork reduces that overhead.
VFORK_JVM_OPTION = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)

# Keep all cores busy in local mode, where files and shuffles are small.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:NewSize=1g {VFORK_JVM_OPTION}",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# Streams that never drop late rows have unbounded state, which soon outgrows the heap.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a size.

    Each task holds several off-heap copies of a batch. Spark's default is sixteen times as large.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def submitted_session() -> SparkSession:
    """Get or create the session for a job whose master and resources come from ``spark-submit``."""
    spark = SparkSession.builder.appName("cotrend").config(map=SETTINGS).getOrCreate()
    if not spark.sparkContext.getConf().contains(STATE_STORE_SETTING):
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER)
    return spark


def create_local_session(
    cores: int, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with ``cores`` threads. ``settings`` override the defaults."""
    config = {
        **SETTINGS,
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cotrend")
        .config(map=config)
        .getOrCreate()
    )
