"""Folder operations on any Spark-accessible file system, and the session's shared scratch space."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made = set()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._at("")).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """List the folder's direct children, or return an empty list if it does not exist."""
        return (
            [
                status.getPath().getName()
                for status in self._files.listStatus(self._at(""))
            ]
            if self.has("")
            else []
        )

    def matching(self, pattern: str) -> list[str]:
        """List the names that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern)) or []
        ]

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or subfolder, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._at(name)).getLength()
            if self.has(name)
            else 0
        )

    def extent(self) -> str:
        """Summarize the file count and total bytes at this path, which may also be a single file."""
        summary = self._files.getContentSummary(self._at(""))
        return f"{summary.getFileCount()} files of {summary.getLength()} bytes"

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a subfolder. Fails if the destination exists."""
        self._files.mkdirs(self._at(new_name).getParent())
        if self.has(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"Cannot rename {self.path}/{name} to {new_name}")

    def make(self, name: str) -> None:
        """Create a subfolder. Fails if it exists."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._at(name))
        self._made.add(name)

    def undo(self, name: str) -> None:
        """Delete a subfolder created by this instance. Any other name raises ``KeyError``."""
        self._made.remove(name)
        self._files.delete(self._at(name), True)

    def new_temporary(self) -> str:
        """Create a subfolder that is deleted on application exit and return its unique name."""
        name = f"cotrend-{uuid.uuid4().hex}"
        self.make(name)
        self._files.deleteOnExit(self._at(name))
        return name


def is_local_mode(spark: SparkSession) -> bool:
    """Return True if the driver and all tasks run in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


class _ScratchFolder:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach."""

    def __init__(self, spark: SparkSession):
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        if not shared_dir:
            if not is_local_mode(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.gettempdir()
        self._parent = HadoopFolder(spark, shared_dir)
        self._name = self._parent.new_temporary()
        self._exists = True
        self.path = f"{self._parent.path}/{self._name}"

    def remove(self) -> None:
        if self._exists:
            self._exists = False
            self._parent.undo(self._name)


class ScratchScope:
    """Tracks the scratch folders of DataFrames materialized within one ``scratch_scope``."""

    def __init__(self, outer: "ScratchScope | None"):
        self._outer = outer
        self.folders: set[_ScratchFolder] = set()

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a materialized DataFrame from this scope's cleanup, moving it to the outer scope, if any."""
        self.folders.remove(_SCRATCH_FOLDER_BY_DF[df])
        if self._outer:
            self._outer.folders.add(_SCRATCH_FOLDER_BY_DF[df])
        return df


_SCRATCH_FOLDER_BY_DF: WeakKeyDictionary[DataFrame, _ScratchFolder] = (
    WeakKeyDictionary()
)
_SCOPE: ContextVar[ScratchScope | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is accessible to all executors and deleted on application exit."""
    return _ScratchFolder(spark).path


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in the scratch space and reading it back.

    This truncates the lineage and survives executor loss. Unlike a cache or an RDD checkpoint, it
    allows column pruning and gives the planner accurate size statistics. The files are kept until
    ``release_materialized`` is called, the enclosing ``scratch_scope`` exits, or the application ends.
    """
    folder = _ScratchFolder(df.sparkSession)
    if scope := _SCOPE.get():
        scope.folders.add(folder)
    df.write.parquet(f"{folder.path}/rows", partitionBy=partition_by)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(
        f"{folder.path}/rows"
    )
    _SCRATCH_FOLDER_BY_DF[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read afterwards.

    DataFrames that were not returned by ``materialize`` are ignored.
    """
    for df in dfs:
        if df in _SCRATCH_FOLDER_BY_DF:
            _SCRATCH_FOLDER_BY_DF[df].remove()


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Release all DataFrames materialized within a block or decorated function when it exits."""
    scope = ScratchScope(_SCOPE.get())
    token = _SCOPE.set(scope)
    try:
        yield scope
    finally:
        _SCOPE.reset(token)
        for folder in scope.folders:
            folder.remove()
