"""Write DataFrames to a relational database over JDBC and read them back.

Spark tasks write to a staging table in parallel. A single transaction then moves the rows to the
target table, so each write is atomic for readers and an interrupted write can simply be retried.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cotrend.sources.folders import materialize, is_local_mode, scratch_scope

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.cotrend.jdbc."
STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database configured with Spark JDBC options: ``url``, ``user``, ``password`` and so on."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Build a ``Database`` from the session's ``spark.cotrend.jdbc.*`` settings.

        Without a URL, a local session falls back to an in-memory Derby database. It is visible only
        within its own process, so a cluster must configure an external database.
        """
        settings = spark.conf.getAll.items()
        options = {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in settings
            if name.startswith(SETTING_PREFIX)
        }
        if "url" not in options:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {SETTING_PREFIX}url to a database that all executors can reach"
                )
            spark._jvm.System.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
            options["url"] = "jdbc:derby:memory:cotrend;create=true"
        return cls(spark, options, int(options.pop("connections", cls.connections)))

    def query(self, sql: str) -> DataFrame:
        """Run a query in the database over a single connection and return the result."""
        return self.spark.read.format("jdbc").options(**self.options, query=sql).load()

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    def quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)

    def bounds(self, table: str, column: str) -> tuple:
        """Return the minimum and maximum of a column; both are null if it has no values."""
        quoted_col = self.quoted(column)
        return self.query(
            f"SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM {table}"
        ).first()

    def read(self, table: str, split_by: str, query: str | None = None) -> DataFrame:
        """Read a table, or a ``query`` on it, over parallel connections range-partitioned on ``split_by``."""
        lower_bound, upper_bound = self.bounds(table, split_by)
        source = f"({query}) results" if query else table
        reader = self.spark.read.format("jdbc").options(
            **{"fetchsize": 10_000, **self.options}, dbtable=source
        )
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        return reader.load()

    def tails(self, table: str, start_dates_df: DataFrame, date_col: str) -> DataFrame:
        """Read and materialize each series' rows where ``date_col`` is on or after its start date.

        ``start_dates_df`` (series, since) is staged in the database so that the filtering runs there.
        """
        series_col, since_col = map(self.quoted, start_dates_df.columns)
        with self._staged(start_dates_df) as (staging_table, _):
            join_condition = f"t.{series_col} = s.{series_col} AND t.{self.quoted(date_col)} >= s.{since_col}"
            query = (
                f"SELECT t.* FROM {staging_table} s JOIN {table} t ON {join_condition}"
            )
            return materialize(
                self.read(staging_table, start_dates_df.columns[0], query)
            )

    def _save(self, rows: DataFrame, table: str, mode: str) -> None:
        options = {
            "batchsize": 10_000,
            **self.options,
            "numPartitions": self.connections,
        }
        rows.write.format("jdbc").options(**options, dbtable=table).mode(mode).save()

    def _connection(self):
        jvm = self.spark._jvm
        options = jvm.PythonUtils.toScalaMap({**self.options, "dbtable": "unused"})
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            options
        )
        return closing(self._dialect().createConnectionFactory(options).apply(-1))

    def _transaction(self, *statements: str) -> None:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _stage(self, rows: DataFrame, expected_count: int, staging_table: str) -> None:
        """Write ``rows`` to the staging table, retrying on a row count mismatch.

        Each task commits independently, so a retried task can write duplicates. The count check detects this.
        """
        for _ in range(STAGING_ATTEMPTS):
            self._save(rows, staging_table, "overwrite")
            staged_count = self.query(
                f"SELECT COUNT(*) AS stored_rows FROM {staging_table}"
            ).first()[0]
            if staged_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d",
                staging_table,
                staged_count,
                expected_count,
            )
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows in {staging_table}"
        )

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[tuple[str, int]]:
        """Load ``rows`` into a new staging table, yield its name and row count, and drop it on exit."""
        staging_table = f"staging_{uuid.uuid4().hex[:16]}"
        self.create(staging_table, rows)
        try:
            with scratch_scope():
                rows = materialize(rows)
                row_count = rows.count()
                self._stage(rows, row_count, staging_table)
            yield staging_table, row_count
        finally:
            self._transaction(f"DROP TABLE {staging_table}")

    def _deliver(self, rows: DataFrame, table: str, *pre_statements: str) -> int:
        """Stage ``rows``, then run ``pre_statements`` and insert into ``table`` in one transaction.

        ``{staging}`` in a statement is replaced with the staging table name.
        """
        columns = ", ".join(map(self.quoted, rows.columns))
        self.create(table, rows)
        with self._staged(rows) as (staging_table, row_count):
            insert_sql = (
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            self._transaction(
                *[
                    statement.format(staging=staging_table)
                    for statement in pre_statements
                ],
                insert_sql,
            )
        log.info("%s: sent %d rows", table, row_count)
        return row_count

    def create(self, table: str, template_df: DataFrame) -> None:
        """Create a table with the schema of ``template_df`` if it does not exist."""
        self._save(template_df.limit(0), table, "ignore")

    def indexed_columns(self, table: str) -> set[str]:
        """Return the leading column of each index on the table."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            if (
                metadata.storesUpperCaseIdentifiers()
                or metadata.storesLowerCaseIdentifiers()
            ):
                table = (
                    table.upper()
                    if metadata.storesUpperCaseIdentifiers()
                    else table.lower()
                )
            schema, _, table_name = table.rpartition(".")
            index_info = metadata.getIndexInfo(
                None, schema or connection.getSchema(), table_name, False, True
            )
            leading_flags = (
                index_info.getInt("ORDINAL_POSITION") == 1
                for _ in iter(index_info.next, False)
            )
            return {
                index_info.getString("COLUMN_NAME")
                for is_leading in leading_flags
                if is_leading
            }

    def index(self, table: str, key: Sequence[str]) -> None:
        """Create a unique index on ``key``, unless an existing index starts with the key's first column."""
        if key[0] not in self.indexed_columns(table):
            index_name = f"{table.rpartition('.')[2]}_key"
            columns = ", ".join(map(self.quoted, key))
            self._transaction(
                f"CREATE UNIQUE INDEX {index_name} ON {table} ({columns})"
            )

    def append(self, rows: DataFrame, table: str) -> int:
        """Append ``rows`` to ``table`` by column name, creating it if needed, and return the row count."""
        return self._deliver(rows, table)

    def upsert(self, rows: DataFrame, table: str, key: Sequence[str]) -> int:
        """Insert ``rows``, replacing existing rows with the same ``key``, and return the row count."""
        key = [self.quoted(column) for column in key]
        key_condition = " AND ".join(
            f"{{staging}}.{column} = {table}.{column}" for column in key
        )
        index_sql = (
            f"CREATE UNIQUE INDEX {{staging}}_key ON {{staging}} ({', '.join(key)})"
        )
        delete_sql = f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {{staging}} WHERE {key_condition})"
        return self._deliver(rows, table, index_sql, delete_sql)

    def publish(self, rows: DataFrame, table: str) -> int:
        """Overwrite the contents of ``table`` with ``rows`` and return the row count."""
        return self._deliver(rows, table, f"DELETE FROM {table}")
