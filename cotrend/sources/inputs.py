"""The input tables, always read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from cotrend.sources.folders import HadoopFolder

SCHEMAS = {
    "reviews": "product_id bigint, review_date string, review string, loaded_at timestamp_ntz",
    "review_pages": "product_id bigint, crawled_at timestamp_ntz, page_no int, http_status int, html string",
    "daily_cases": "area_id bigint, obs_date string, number_of_cases bigint, loaded_at timestamp_ntz",
    "case_payloads": "payload_id bigint, area_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "products": "product_id bigint, title string, category string, area_id bigint",
    "areas": "area_id bigint, area_name string, province_id bigint, population bigint",
    "labelled_reviews": "label_id bigint, product_id bigint, review_date date, review string, no_scent boolean",
    "topic_keywords": "topic string, keyword string",
    "pages": "page_id bigint, url string, html string",
}

# Below this many bytes per core, a table scan produces fewer tasks than there are cores.
SMALL_BYTES_PER_CORE = 4 << 20


class Inputs:
    """Reader for a folder that stores each input table as ``<name>.parquet``, a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return HadoopFolder(self.spark, self.folder).has(f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def on_all_cores(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition ``df`` across all cores if its source table ``name`` is too small to use them all."""
        num_cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            HadoopFolder(self.spark, self.folder).size(f"{name}.parquet")
            < num_cores * SMALL_BYTES_PER_CORE
        )
        return df.repartition(num_cores) if is_small else df

    def read_for_parsing(self, name: str) -> DataFrame:
        """Read a table whose rows are expensive to process, using every core even if it is small.

        A large table is not shuffled: its scan has enough tasks already.
        """
        return self.on_all_cores(name, self.read(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's files as a stream, oldest first. The table need not exist yet."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def stream_for_parsing(self, name: str) -> DataFrame:
        """Stream a table with the same repartitioning as ``read_for_parsing``."""
        return self.on_all_cores(name, self.stream(name))
