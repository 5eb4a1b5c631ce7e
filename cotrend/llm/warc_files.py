"""Read and write WARC files with one gzip member per record, allowing random access by offset.

Spark's built-in data sources cannot write or stream this format, so tasks open the files through Arrow.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cotrend.llm.batches import SLICE_BYTES
from cotrend.llm.warc import BLANK_LINE, field
from cotrend.sources.folders import HadoopFolder

GZIP_MAGIC = b"\x1f\x8b"
RECORD_END = BLANK_LINE.encode()
INDEX_SCHEMA = "record_id string, uri string, file string, offset bigint, length bigint"


def write_warc_files(records: DataFrame, folder: str) -> DataFrame:
    """Write the ``record`` column to a new folder as one ``.warc.gz`` file per task, and return the index.

    The index holds each record's ``record_id``, ``uri``, ``file``, ``offset`` and ``length``. It is written
    last, to ``_index``. Each file is renamed from a temporary path once complete, so task retries are idempotent.
    """
    spark = records.sparkSession
    target = HadoopFolder(records.sparkSession, folder)
    target.make("")
    root_uri = quote(target.absolute(), safe=":/@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(root_uri)
        file_name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for batch in batches:
                offsets, lengths = [], []
                for record in batch["record"]:
                    offsets.append(stream.tell())
                    lengths.append(
                        stream.write(
                            gzip.compress(record.as_py(), compresslevel=6, mtime=0)
                        )
                    )
                locations = {
                    "file": [file_name] * len(offsets),
                    "offset": offsets,
                    "length": lengths,
                }
                yield pa.record_batch(
                    {"record_id": batch["record_id"], "uri": batch["uri"], **locations}
                )
        fs.move(temp_path, f"{root}/{file_name}")

    non_null = records.filter("record IS NOT NULL")
    id_columns = [
        field(non_null["record"], name)
        for name in ("WARC-Record-ID", "WARC-Target-URI")
    ]
    index = (
        non_null.select(*id_columns, "record")
        .toDF("record_id", "uri", "record")
        .mapInArrow(write_partition, INDEX_SCHEMA)
    )
    index.write.parquet(f"{target.path}/_index/rows")
    return read_warc_index(spark, folder)


def read_warc_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a folder written by ``write_warc_files``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/_index/rows")


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _batch_records(records: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record)
        if buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch({"record": buffer})
            buffer, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(buffer, pa.binary())})


def fetch_records(index_entries: DataFrame, folder: str) -> DataFrame:
    """Fetch the ``record`` for each index entry, reading only the referenced byte ranges."""
    root_uri = quote(
        HadoopFolder(index_entries.sparkSession, folder).absolute(), safe=":/@"
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for file_name, entries in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            with _open_input_file(f"{root_uri}/{file_name}") as file:
                yield from (
                    gzip.decompress(file.read_at(entry["length"], entry["offset"]))
                    for entry in entries
                )

    sorted_entries = index_entries.select(
        "file", "offset", "length"
    ).sortWithinPartitions("file", "offset")
    return sorted_entries.mapInArrow(
        lambda batches: _batch_records(fetch_partition(batches)), "record binary"
    )


def _iter_file_records(uri: str) -> Iterator[bytes]:
    with io.BufferedReader(_open_input_file(uri), SLICE_BYTES) as file:
        stream = gzip.open(file) if file.peek().startswith(GZIP_MAGIC) else file
        while header := stream.readline():
            while not header.endswith(RECORD_END) and (line := stream.readline()):
                header += line
            length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*([0-9]+)", header)
            if not header.startswith(b"WARC/") or not length_match:
                raise ValueError(f"Not the start of a WARC record: {header[:80]!r}")
            body = stream.read(int(length_match[1]) + len(RECORD_END))
            if body[int(length_match[1]) :] != RECORD_END:
                raise ValueError(
                    f"A WARC record does not end where its Content-Length says: {header[:80]!r}"
                )
            yield header + body


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` byte for byte from plain or gzipped WARC files, streaming files of any size."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_records(
            record
            for batch in batches
            for uri in batch[0].to_pylist()
            for record in _iter_file_records(uri)
        )

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path")
        .mapInArrow(read_partition, "record binary")
    )
