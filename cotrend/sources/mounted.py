"""List and read millions of small files in a folder mounted on every executor.

Spark's file sources collect all file names on the driver and assign each task only a few dozen files,
however small. Here the executors build the listing as a DataFrame, so it can be joined like any other.
"""

import math
import os
import re
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrend.sources.folders import HadoopFolder, materialize

SCHEME = "file:"
MAX_LENGTH_SETTING = "spark.sql.sources.binaryFile.maxLength"

BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 4 << 20
ROWS_PER_BATCH = 10_000
# Opening a file costs about as much as reading and decoding this many bytes.
OPEN_COST = 4 << 10

_ENTRY_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "bytes": pa.int64(), "millis": pa.int64()}
)
_ENTRY_DDL = "path string, bytes bigint, millis bigint"
_ESCAPED_IN_URI = re.compile(r"""[\x00-\x20"#%<>?\[\\\]^`{|}\x7f-\x9f\s]""")


def get_mounted_path(folder: HadoopFolder) -> str | None:
    """Return the folder's OS path, or None if it is not a directory on the local file system."""
    uri = folder.absolute()
    path = uri.removeprefix(SCHEME)
    return path if uri.startswith(SCHEME) and os.path.isdir(path) else None


def _path_to_uri(path: str) -> str:
    """Encode a path as Spark's file sources do, so a file has the same URI however it was listed."""
    return SCHEME + _ESCAPED_IN_URI.sub(lambda match: quote(match[0]), path)


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _scan_folder(
    folder: str, suffix: str, skipped: Collection[str], descend: bool
) -> Iterator[tuple]:
    """Yield a folder's files. Recurse into subfolders if ``descend``; otherwise yield them with a null size."""
    with os.scandir(folder) as entries:
        for entry in entries:
            if _is_hidden(entry.name) or entry.path in skipped:
                continue
            if entry.is_dir():
                yield from (
                    _scan_folder(entry.path, suffix, skipped, descend)
                    if descend
                    else [(entry.path, None, None)]
                )
            elif entry.name.endswith(suffix):
                try:
                    file_stat = entry.stat()
                except FileNotFoundError:
                    continue
                if file_stat.st_size:
                    yield _path_to_uri(
                        entry.path
                    ), file_stat.st_size, file_stat.st_mtime_ns // 1_000_000


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group file entries, with optional trailing content, into Arrow record batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(map(len, row[len(_ENTRY_ARROW_SCHEMA) :]))
        if buffered_bytes >= BYTES_PER_BATCH or len(buffer) >= ROWS_PER_BATCH:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _scan_folder_batches(
    batches: Iterable[pa.RecordBatch], **options
) -> Iterator[pa.RecordBatch]:
    entry_groups = (
        _scan_folder(row[0], **options) if row[1] is None else [row]
        for row in _iter_rows(batches)
    )
    return _batches(
        (entry for entries in entry_groups for entry in entries), _ENTRY_ARROW_SCHEMA
    )


def _read_file_batches(
    batches: Iterable[pa.RecordBatch], max_length: int
) -> Iterator[pa.RecordBatch]:
    def read_content(uri: str, size: int) -> bytes:
        if size > max_length:
            raise ValueError(
                f"{uri} has {size} bytes, which exceeds the max length of {MAX_LENGTH_SETTING}"
            )
        with open(unquote(uri.removeprefix(SCHEME)), "rb", buffering=0) as stream:
            return stream.read()

    rows = (
        (uri, size, mtime_ms, read_content(uri, size))
        for uri, size, mtime_ms in _iter_rows(batches)
    )
    return _batches(rows, _ENTRY_ARROW_SCHEMA.append(pa.field("content", pa.binary())))


def _with_modified_at(entries_df: DataFrame) -> DataFrame:
    return entries_df.withColumn("modified_at", F.timestamp_millis("millis")).drop(
        "millis"
    )


def list_files(
    spark: SparkSession, root: str, suffix: str, skipped: Collection[str] = ()
) -> DataFrame:
    """Materialize the ``path``, ``bytes`` and ``modified_at`` of files under ``root`` that end in ``suffix``.

    As in Spark's file sources, empty and hidden files are excluded. So are the ``skipped`` subfolders of
    ``root``. Folders in the first two levels are distributed across all cores.
    """
    options = {
        "suffix": suffix,
        "skipped": {os.path.join(root, name) for name in skipped},
    }
    entries_df = spark.range(1, numPartitions=1).select(
        F.lit(root).alias("path"),
        *[F.lit(None).cast("bigint").alias(name) for name in ("bytes", "millis")],
    )
    for _ in range(2):
        entries_df = entries_df.mapInArrow(
            partial(_scan_folder_batches, descend=False, **options), _ENTRY_DDL
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    return materialize(
        _with_modified_at(
            entries_df.mapInArrow(
                partial(_scan_folder_batches, descend=True, **options), _ENTRY_DDL
            )
        )
    )


def with_content(files_df: DataFrame) -> DataFrame:
    """Add each file's full ``content`` to a subset of ``list_files`` rows. No other files are opened."""
    spark = files_df.sparkSession
    num_files, cost_bytes = files_df.agg(
        F.count("*"), F.sum(F.col("bytes") + OPEN_COST)
    ).first()
    num_tasks = max(
        min(num_files, spark.sparkContext.defaultParallelism),
        math.ceil((cost_bytes or 1) / BYTES_PER_TASK),
    )
    entries_df = files_df.select(
        "path", "bytes", F.unix_millis("modified_at").alias("millis")
    ).repartition(num_tasks, "path")
    read_files = partial(
        _read_file_batches, max_length=int(spark.conf.get(MAX_LENGTH_SETTING))
    )
    return _with_modified_at(
        entries_df.mapInArrow(read_files, f"{_ENTRY_DDL}, content binary")
    )
