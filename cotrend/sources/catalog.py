"""Stored tables registered in the Spark catalog, so they can be queried by name in SQL.

``<name>_batches`` is an external table over the stored files, partitioned by batch and month. ``<name>``
is a view of its current rows, redefined after every write to reference the active batches.

Keyed tables are also bucketed by series. All versions of a series' rows are then colocated in one bucket,
so selecting the latest version, joining by series and merging new rows do not shuffle stored rows.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cotrend.sources.tables import Table


def _quote_sql_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


class CatalogTable(Table):
    """A date-partitioned ``Table`` registered as ``<namespace>.<name>``. Its first column is a non-null series key."""

    def __init__(self, namespace: str, name: str, buckets: int, *table):
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(
                f"A namespace has only letters, digits and underscores, unlike {namespace!r}"
            )
        super().__init__(*table)
        self.namespace, self.buckets, self.series = (
            namespace,
            buckets,
            self.schema.names[0],
        )
        self.view = f"`{namespace}`.{name}"
        self.files = f"`{namespace}`.{name}_batches"
        if self.key:
            self.layout += f" in {buckets} buckets"

    def _comment(self, commits: Sequence[dict] = ()) -> str:
        return f"Stored in {self.folder.absolute()}, batches {', '.join(str(commit['batch']) for commit in commits)}"

    def _comment_of(self, name: str) -> str | None:
        return (
            (self.spark.catalog.getTable(name).description or "")
            if self.spark.catalog.tableExists(name)
            else None
        )

    def claim_names(self) -> None:
        """Raise ``ValueError`` if the view or external table name belongs to an unrelated catalog object."""
        for name in (self.view, self.files):
            comment = self._comment_of(name)
            if comment is not None and not comment.startswith(self._comment()):
                raise ValueError(
                    f"The name {name} does not belong to {self.folder.path}"
                )

    def _declare_files(self) -> None:
        columns_ddl = StructType([*self.schema, *self._extras]).toDDL()
        bucket_clause = f"CLUSTERED BY ({self.series}) SORTED BY ({', '.join(self.key)}) INTO {self.buckets} BUCKETS"
        namespace_path = self.folder.absolute().rpartition("/")[0] + "/_namespace"
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` LOCATION {_quote_sql_literal(namespace_path)}"
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.files} ({columns_ddl}, batch int, month int) USING parquet
            PARTITIONED BY (batch, month) {bucket_clause if self.key else ""}
            LOCATION {_quote_sql_literal(self.folder.absolute())} COMMENT {_quote_sql_literal(self._comment() + "of any age")}"""
        )

    def _newest_versions(self, commits: Sequence[dict]) -> str:
        query = f"SELECT * FROM {self.files} WHERE batch IN ({', '.join(str(commit['batch']) for commit in commits)})"
        if all(commit["mode"] != "upsert" for commit in commits):
            return query
        # The key determines the month. Including it lets month filters push down past the window and prune partitions.
        version_rank = f"row_number() OVER (PARTITION BY {', '.join(self.key)}, month ORDER BY batch DESC) AS age"
        return f"SELECT * EXCEPT (age) FROM (SELECT *, {version_rank} FROM ({query})) WHERE age = 1 AND removed IS NOT TRUE"

    def _point_view(self, commits: Sequence[dict]) -> None:
        if not commits:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.view}")
            return
        query = f"SELECT {', '.join(self.schema.names)} FROM ({self._newest_versions(commits)})"
        if history_path := commits[0].get("history"):
            cast_columns = ", ".join(
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in self.schema
            )
            query += f" UNION ALL SELECT {cast_columns} FROM parquet.`{history_path.replace('`', '``')}`"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view} COMMENT {_quote_sql_literal(self._comment(commits))} AS {query}"
        )

    def _catch_up(self) -> None:
        """Sync the catalog with batches written by another session or left unregistered by an interrupted write."""
        commits = self.batches()
        if self._comment_of(self.view) != self._comment(commits):
            self.claim_names()
            self._declare_files()
            if any(commit["mode"] != "create" for commit in commits):
                self.spark.catalog.recoverPartitions(self.files)
            if all(map(self._is_laid_out, commits)):
                self._point_view(commits)

    def _is_laid_out(self, commit: dict) -> bool:
        return super()._is_laid_out(commit) and not (self.key and commit.get("history"))

    def _current(self, commits: Sequence[dict], predicate: Column) -> DataFrame:
        if not self.key or not all(map(self._is_laid_out, commits)):
            return super()._current(commits, predicate)
        self._catch_up()
        return self.spark.sql(self._newest_versions(commits)).filter(predicate)

    def _save(self, rows: DataFrame, batch_id: int, observation: Observation) -> None:
        rows = self._with_month(rows.withColumn("batch", F.lit(batch_id)))
        rows = (
            rows.repartition(self.buckets, self.series)
            if self.key
            else rows.hint("rebalance", "month")
        )
        rows.observe(observation, F.count("*").alias("rows")).write.insertInto(
            self.files
        )
        self.folder.write_text(f"batch={batch_id}/_SUCCESS", "")

    def _write(self, mode: str, rows: DataFrame | None, **metadata) -> int:
        self._catch_up()
        rows_written = super()._write(mode, rows, **metadata)
        self._point_view(self.batches())
        return rows_written

    def create(self, history_path: str | None = None) -> "CatalogTable":
        super().create(history_path)
        self._catch_up()
        return self

    def changes(self, rows: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Diff ``rows`` against ``stored_df`` and return upserts and deletes, distinguished by ``removed``.

        Both sides are aggregated to one row per series before the join, so only ``rows`` is shuffled into the
        buckets. The size of each aggregated row is bounded by the number of calendar dates.
        """
        collected_rows = F.collect_list(F.struct(*self.schema.names))
        new_by_series = (
            self._conformed(rows)
            .repartition(self.buckets, self.series)
            .groupBy(self.series)
        )
        old_by_series = stored_df.groupBy(self.series).agg(collected_rows.alias("old"))
        joined_df = new_by_series.agg(collected_rows.alias("new")).join(
            old_by_series, self.series, "full"
        )
        joined_df = joined_df.withColumns(
            {side: F.coalesce(side, F.array()) for side in ("new", "old")}
        )
        upserts_expr = "transform(array_except(new, old), row -> struct(row AS row, false AS removed))"
        deletes_expr = f"filter(array_except(old, new), row -> NOT array_contains(new.{self.day}, row.{self.day}))"
        tombstones_expr = (
            f"transform({deletes_expr}, row -> struct(row AS row, true AS removed))"
        )
        return joined_df.selectExpr(
            f"inline({upserts_expr} || {tombstones_expr})"
        ).select("row.*", "removed")
