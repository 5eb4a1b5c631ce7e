"""Parquet tables with atomic writes.

A plain Parquet append can fail partway, advancing watermarks past rows that were never written,
and a plain overwrite deletes rows that it may still be reading. So each write goes to a new folder,
``<table>/batch=<n>``, and is committed only once Spark writes ``_SUCCESS`` there. A metadata file in
the folder records whether the batch adds to earlier batches or supersedes them. Superseded folders
are listed but never deleted here. A table supports one writer at a time.

Within a batch, dated rows are partitioned by ``month=<yyyyMM>``, so reads of recent dates prune older months.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cotrend.functions.dates import to_month_key, month_key_from_date
from cotrend.sources.folders import HadoopFolder

log = logging.getLogger(__name__)

METADATA_FILE = "_note.json"
NEW_DAYS_MARKER = "_NEW_DAYS"
RESERVED_METADATA_KEYS = (
    "batch",
    "mode",
    "layout",
    "history",
    "extent",
    "origin",
    "through",
)

# Each upsert adds read overhead, so a table with this many batches is compacted before the next upsert.
MAX_BATCHES = 32

_parse_ddl = cache(StructType.fromDDL)


class Table:
    """A folder of Parquet batches with a fixed schema.

    ``key`` is the primary key for upserts, and ``day`` is the date column used for partitioning. ``state``
    defines internal job state columns that are stored with each row and returned only on request.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        day: str = "",
        state: str = "",
    ):
        self.spark = spark
        self.folder = HadoopFolder(spark, path)
        self.schema = _parse_ddl(schema)
        self.key = list(key)
        self.day = day
        self.layout = "by month" if day else None
        self._extras = (
            _parse_ddl(", ".join(filter(None, [state, "removed boolean"]))).fields
            if key
            else []
        )

    def _numbers(self) -> list[int]:
        return sorted(
            int(name.removeprefix("batch="))
            for name in self.folder.names()
            if name.startswith("batch=")
        )

    def _newest_first(self) -> Iterator[dict]:
        for batch_id in reversed(self._numbers()):
            if self.folder.has(f"batch={batch_id}/_SUCCESS"):
                yield {
                    "batch": batch_id,
                    **json.loads(
                        self.folder.read_text(f"batch={batch_id}/{METADATA_FILE}")
                    ),
                }

    def batches(self) -> list[dict]:
        """Return metadata for the active committed batches, oldest first; empty if the table does not exist."""
        commits = []
        for commit in self._newest_first():
            commits.insert(0, commit)
            if commit["mode"] not in ("append", "upsert"):
                break
        return [commit for commit in commits if commit["mode"] != "drop"]

    def generation(self) -> int:
        """Return an ID that changes when the table is reset or recreated, but not when it is rewritten."""
        return next(
            (
                commit["batch"]
                for commit in self._newest_first()
                if commit["mode"] == "create"
            ),
            0,
        )

    def exists(self) -> bool:
        return bool(self.batches())

    def is_blank(self) -> bool:
        """Return True if the table has no historical data and no writes since it was created."""
        return all(
            commit["mode"] == "create" and not commit["history"]
            for commit in self.batches()
        )

    def _scan(self, commits: Sequence[dict]) -> DataFrame:
        schema = (
            StructType([*self.schema, *self._extras])
            .add("batch", "integer")
            .add("month", "integer")
        )
        paths = [
            f"{self.folder.path}/batch={commit['batch']}"
            for commit in commits
            if commit["mode"] != "create"
        ]
        if paths:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.folder.path)
                .parquet(*paths)
            )
        else:
            df = (
                self.spark.range(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        if commits and commits[0].get("history"):
            if (
                size_summary := HadoopFolder(self.spark, commits[0]["history"]).extent()
            ) != commits[0].get("extent", size_summary):
                raise RuntimeError(
                    f"The history {commits[0]['history']} had {commits[0]['extent']} and now has {size_summary}"
                )
            history_df = self._with_month(
                self.spark.read.schema(self.schema).parquet(commits[0]["history"])
            )
            df = df.unionByName(
                history_df.withColumn("batch", F.lit(commits[0]["batch"])),
                allowMissingColumns=True,
            )
        return df

    def _with_month(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("month", to_month_key(rows, self.day)) if self.day else rows
        )

    def _current(self, commits: Sequence[dict], predicate: Column) -> DataFrame:
        df = self._scan(commits).filter(predicate)
        if upserts := [commit for commit in commits if commit["mode"] == "upsert"]:
            key = F.struct(*self.key)
            upsert_keys_df = (
                self._scan(upserts)
                .filter(predicate)
                .select(key.alias("key"), F.col("batch").alias("newer"))
            )
            df = df.join(
                upsert_keys_df,
                (key == F.col("key")) & F.expr("batch < newer"),
                "left_anti",
            )
            return df.filter("removed IS NOT TRUE")
        return df

    def read_batches(self, commits: Sequence[dict]) -> DataFrame:
        """Read the rows written by the given batches, including each row's ``batch`` ID."""
        return self._scan(commits).select(*self.schema.names, "batch")

    def read(self, since: date | None = None, with_state: bool = False) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        If ``since`` is given, include only rows with a valid date on or after it.
        """
        commits = self.batches()
        if not commits:
            raise FileNotFoundError(f"There is no table at {self.folder.path}")
        predicate = (
            f"month >= {month_key_from_date(since)} AND {self.day} >= '{since}'"
            if since
            else "true"
        )
        df = self._current(commits, F.expr(predicate))
        return (
            df.drop("removed", "batch", "month")
            if with_state
            else df.select(*self.schema.names)
        )

    def read_days(self, days: Sequence[date]) -> DataFrame:
        """Read the rows and state columns for the given dates, scanning only their month partitions."""
        date_literals = [
            F.lit(day).cast(self.schema[self.day].dataType) for day in days
        ]
        predicate = F.col("month").isin(
            [month_key_from_date(day) for day in days]
        ) & F.col(self.day).isin(date_literals)
        return self._current(self.batches(), predicate).drop(
            "removed", "batch", "month"
        )

    def read_added(self) -> DataFrame:
        """Read the rows written since the table was created or last replaced."""
        return self.read_batches(self.batches()[1:]).drop("batch")

    def _save(self, rows: DataFrame, batch_id: int, observation: Observation) -> None:
        rows = self._with_month(rows).hint("rebalance", "month") if self.day else rows
        rows = rows.observe(observation, F.count("*").alias("rows"))
        # Sort by series so that Parquet statistics enable data skipping when reading only a few series.
        writer = (
            rows.sortWithinPartitions("month", rows[0]).write.partitionBy("month")
            if self.day
            else rows.write
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.folder.path}/batch={batch_id}", mode="append")

    def _write(self, mode: str, rows: DataFrame | None, **metadata) -> int:
        batch_id = max(self._numbers(), default=0) + 1
        batch_dir = f"batch={batch_id}"
        self.folder.make(batch_dir)
        self.folder.write_text(
            f"{batch_dir}/{METADATA_FILE}",
            json.dumps({"mode": mode, "layout": self.layout, **metadata}),
        )
        if rows is None:
            self.folder.write_text(f"{batch_dir}/_SUCCESS", "")
            return 0
        observation = Observation()
        self._save(self._conformed(rows), batch_id, observation)
        row_count = observation.get["rows"]
        if not row_count and not metadata and mode != "replace":
            self.folder.undo(batch_dir)
        log.info("%s: %s of %d rows", self.folder.path, mode, row_count)
        return row_count

    def _conformed(self, rows: DataFrame) -> DataFrame:
        rows = rows.withColumns(
            {
                field.name: F.lit(None)
                for field in self._extras
                if field.name not in rows.columns
            }
        )
        return rows.select(
            *[
                F.col(field.name).cast(field.dataType)
                for field in [*self.schema, *self._extras]
            ]
        )

    def _is_laid_out(self, commit: dict) -> bool:
        return commit["mode"] == "create" or commit.get("layout") == self.layout

    def create(self, history_path: str | None = None) -> "Table":
        """Create the table if it does not exist, seeded with the Parquet data at ``history_path``.

        That data must not change afterwards. A table written in a different layout is rewritten once.
        """
        if not self.exists():
            source = history_path and HadoopFolder(self.spark, history_path)
            self._write(
                "create",
                None,
                history=source and source.absolute(),
                extent=source and source.extent(),
            )
        if not all(map(self._is_laid_out, self.batches())):
            self.compact()
        return self

    def drop(self) -> None:
        """Logically drop the table, invalidating its rows and the watermarks derived from them."""
        if self.exists():
            self._write("drop", None)

    def reset(self) -> None:
        """Atomically drop the table and recreate it empty."""
        self._write("create", None, history=None)

    def append(self, rows: DataFrame, **metadata) -> int:
        """Append ``rows`` by column name and return the row count."""
        return self._write("append", rows, **metadata)

    def append_new_days(self, rows: DataFrame) -> int:
        """Append rows that are all dated after their series' latest stored date, and mark the batch as such."""
        if row_count := self.append(rows):
            self.folder.write_text(f"batch={self._numbers()[-1]}/{NEW_DAYS_MARKER}", "")
        return row_count

    def are_new_days(self, commits: Sequence[dict]) -> bool:
        """Return True if these batches are known not to overlap earlier batches on series and date."""
        return all(
            self.folder.has(f"batch={commit['batch']}/{NEW_DAYS_MARKER}")
            for commit in commits
        )

    def replace(self, rows: DataFrame, **metadata) -> int:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        return self._write("replace", rows, **metadata)

    def upsert(self, rows: DataFrame, **metadata) -> int:
        """Upsert ``rows``, which must be unique by key. Only these rows are written (merge-on-read).

        A row with ``removed`` set to true is a tombstone that deletes its key from the table.
        """
        if len(self.batches()) >= MAX_BATCHES:
            self.compact()
        return self._write("append" if self.is_blank() else "upsert", rows, **metadata)

    def changes(self, rows: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the upserts and tombstones that turn ``existing_df``, a subset of this table, into ``rows``."""
        key = F.struct(*self.key).alias("key")
        row_struct = F.struct(*self.schema.names)
        incoming_df = self._conformed(rows).select(key, row_struct.alias("fresh"))
        joined_df = incoming_df.join(
            existing_df.select(key, row_struct.alias("stored")), "key", "full"
        )
        changed_df = joined_df.filter("fresh IS DISTINCT FROM stored").withColumn(
            "row", F.coalesce("fresh", "stored")
        )
        return changed_df.selectExpr("row.*", "fresh IS NULL AS removed")

    def sync(self, rows: DataFrame, within: DataFrame | None = None, **metadata) -> int:
        """Update the table to match ``rows``, writing only the changes.

        ``within`` restricts the comparison to existing rows that match it on all of its columns.
        """
        if self.is_blank():
            return self.append(rows, **metadata)
        existing_df = (
            self.read()
            if within is None
            else self.read().join(within, within.columns, "left_semi")
        )
        return self.upsert(self.changes(rows, existing_df), **metadata)

    def origin(self) -> int:
        """Return the base batch ID, which changes on overwrite but is preserved by compaction."""
        first_commit = self.batches()[0]
        return first_commit.get("origin", first_commit["batch"])

    def compact(self) -> int:
        """Rewrite the table as one batch to speed up reads and remove its dependency on the history files."""
        df = self.read(with_state=True)
        latest_commit = self.batches()[-1]
        custom_metadata = {
            name: value
            for name, value in latest_commit.items()
            if name not in RESERVED_METADATA_KEYS
        }
        return self.replace(
            df,
            origin=self.origin(),
            through=latest_commit.get("through", latest_commit["batch"]),
            **custom_metadata,
        )

    def superseded(self) -> list[str]:
        """List the superseded data folders, which can be deleted once no reader is using them."""
        commits = list(self._newest_first())[len(self.batches()) :]
        return [
            f"{self.folder.path}/batch={commit['batch']}"
            for commit in commits
            if commit["mode"] not in ("create", "drop")
        ]
