"""A content-addressed web archive that deduplicates payloads and reconstructs every record losslessly.

An archive is a folder with two Parquet tables. ``payloads`` stores the bytes keyed by their SHA-256
hash, the ``address``. ``headers`` stores each record's exact header and its payload's address. Payloads
in one crawl that share an address are compared byte by byte, and every payload is verified against its
address on read.

Any number of crawls can be added, one at a time, and each stores only new payloads. Headers are
written last, so each crawl is committed atomically. An empty input adds no records.
"""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrend.llm import warc
from cotrend.llm.corpus import null_to_empty
from cotrend.operators.columns import with_columns_evaluated_once
from cotrend.operators.sieve import bloom_anti_join, split_by_bloom_filter
from cotrend.operators.skew import salted_join
from cotrend.sources.folders import HadoopFolder, materialize

# Below this size, a revisit record saves too little to be worth the indirection.
MIN_REVISIT_BYTES = 1_000
SCHEMAS = {
    "payloads": "address binary, payload binary",
    "headers": "header binary, address binary",
}


def address_of(payload: Column) -> Column:
    """Return the payload's SHA-256 content address, or null for an empty payload, which needs no storage."""
    return F.when(F.length(payload) > 0, F.unhex(F.sha2(payload, 256)))


class Archive:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _parts(self, name: str) -> list[str]:
        folder = HadoopFolder(self.spark, f"{self.folder}/{name}")
        return [
            f"{folder.path}/{part}"
            for part in folder.names()
            if folder.has(f"{part}/_SUCCESS")
        ]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(*self._parts(name))

    def _write(self, name: str, rows: DataFrame) -> None:
        """Append a part to a table. A payload part is committed only after passing a hash collision check."""
        part = HadoopFolder(self.spark, f"{self.folder}/{name}/{uuid.uuid4().hex}")
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(part.path, compression="zstd")
        written_df = self.spark.read.schema(SCHEMAS[name]).parquet(part.path)
        if (
            name == "payloads"
            and not written_df.groupBy("address").count().filter("count > 1").isEmpty()
        ):
            raise ValueError("Different payloads have the same address")
        part.write_text("_SUCCESS", "")

    def _store_payloads(self, payloads: DataFrame, addresses: DataFrame) -> None:
        """Deduplicate and store new payloads.

        Only payloads whose address may already be stored, or may be duplicated in ``addresses``, are shuffled.
        """
        duplicate_addresses_df = materialize(
            addresses.groupBy("address").count().filter("count > 1").select("address")
        )
        payloads = payloads.select("payload").filter(F.length("payload") > 0)
        hashed_df = with_columns_evaluated_once(
            payloads, address=address_of(F.col("payload"))
        )
        if self._parts("payloads"):
            existing_addresses_df = (
                addresses.select("address")
                .distinct()
                .join(self.table("payloads"), "address", "left_semi")
            )
            hashed_df = bloom_anti_join(
                hashed_df, "address", materialize(existing_addresses_df)
            )
        possible_duplicates_df, unique_df = split_by_bloom_filter(
            hashed_df, "address", duplicate_addresses_df
        )
        self._write("payloads", unique_df.union(possible_duplicates_df.distinct()))

    def store_records(self, records: DataFrame) -> None:
        """Append the WARC records in the ``record`` column. Duplicate records are preserved."""
        split_df = warc.split_records(records)
        headers_df = materialize(
            split_df.select("header", address_of(F.col("payload")).alias("address"))
        )
        self._store_payloads(split_df, headers_df)
        self._write("headers", headers_df)

    def store_pages(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> None:
        """Append a WARC record for each row of ``pages`` (page_id, url, html).

        The payload is the untruncated UTF-8 HTML, or empty for null. Among pages with the same payload
        of at least ``min_revisit_bytes``, the one with the largest ID becomes a response record and the
        others become revisit records. Null IDs sort lowest, and the record ID breaks ties. Duplicate rows
        produce identical records. A missing URL becomes ``about:blank``. Other columns are ignored.
        """
        payload = F.col("payload")
        pages = pages.select(
            "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
        )
        metadata_df = pages.select(
            "page_id",
            warc.sanitize_target_uri(F.col("url").cast("string")).alias("uri"),
            F.sha1(payload).alias("payload_sha1"),
            F.length(payload).alias("payload_bytes"),
            address_of(payload).alias("address"),
        )
        metadata_df = materialize(metadata_df)
        self._store_payloads(pages, metadata_df)

        with_ids_df = metadata_df.withColumn(
            "record_id",
            warc.record_id(F.to_json(F.struct("page_id", "uri", "address"))),
        )
        capture = F.struct(
            "page_id", "record_id", "uri", "payload_sha1", "payload_bytes"
        )
        captures_df = with_ids_df.select(
            "address", "record_id", capture.alias("capture")
        )
        large_pages_df = with_ids_df.filter(F.col("payload_bytes") >= min_revisit_bytes)
        originals_df = large_pages_df.groupBy("address").agg(
            F.max(capture).alias("original"), F.count("*").alias("copies")
        )
        joined_df = salted_join(
            captures_df,
            originals_df.filter("copies > 1"),
            ["address"],
            ["record_id"],
            "left",
        )
        revisit_target = F.when(
            F.col("original.record_id") != F.col("record_id"), F.col("original")
        )
        header = warc.build_page_header(F.col("capture"), revisit_target, captured_at)
        address = F.when(revisit_target.isNull(), F.col("address"))
        self._write(
            "headers",
            joined_df.select(header.alias("header"), address.alias("address")),
        )

    def records(self) -> DataFrame:
        """Every stored ``record``, byte for byte. A missing or damaged payload is an error."""
        if not self._parts("headers"):
            raise FileNotFoundError(f"There is no archive at {self.folder}")
        payloads_df = self.table("payloads").withColumn(
            "is_intact", address_of(F.col("payload")) == F.col("address")
        )
        joined_df = salted_join(
            self.table("headers"), payloads_df, ["address"], ["header"], "left"
        )
        integrity_error = F.raise_error(
            F.concat(F.lit("Missing or damaged payload "), F.hex("address"))
        )
        payload = (
            F.when(F.isnull("address"), F.lit(b""))
            .when(F.col("is_intact"), F.col("payload"))
            .otherwise(integrity_error)
        )
        return joined_df.select(
            F.concat("header", payload, F.lit(warc.BLANK_LINE.encode())).alias("record")
        )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build a page index from WARC records, resolving each revisit to its response.

    The columns are ``page_id``, the ``payload_bytes`` and the SHA-1 ``payload_digest`` of the full
    payload, ``record_type``, the page that a revisit ``refers_to``, and ``url``. Size and digest are
    computed from the response's bytes, and are null for a revisit whose response is missing. Every
    record produces exactly one row, even if it or its response is duplicated.
    """
    header = F.col("header")
    payload = F.col("payload")
    entries_df = warc.split_records(records).select(
        warc.field(header, "WARC-Page-ID").try_cast("bigint").alias("page_id"),
        warc.field(header, "WARC-Type").alias("record_type"),
        warc.field(header, "WARC-Target-URI").alias("url"),
        F.coalesce(
            warc.field(header, "WARC-Refers-To"), warc.field(header, "WARC-Record-ID")
        ).alias("response_id"),
        F.length(payload).cast("bigint").alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
    )
    entries_df = materialize(entries_df)
    responses_df = entries_df.filter("record_type = 'response'")
    revisits_df = entries_df.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    targets_df = responses_df.selectExpr(
        "response_id", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    resolved_df = salted_join(
        revisits_df, targets_df.distinct(), ["response_id"], ["page_id"], "left"
    )
    pages_df = resolved_df.unionByName(responses_df, allowMissingColumns=True)
    return pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
