"""Checkpoints and watermarks for updating summary tables incrementally, without full source scans."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.functions.dates import strict_date
from cotrend.sources.tables import Table
from cotrend.sources.warehouse import WATERMARK_COLUMNS, Warehouse

# Saved watermarks are refreshed once this many batches have been added since the last save.
WATERMARK_SAVE_INTERVAL = 8

# Maximum number of series keys listed in a scan's IN predicate.
MAX_STRAGGLERS = 1_024


@dataclass(frozen=True)
class Backlog:
    """The ``batches`` of a ``source`` table not yet processed into a summary table.

    If ``resuming`` is false, the summary is invalid and ``batches`` covers the entire source.
    Writing the summary with ``note`` as commit metadata atomically checkpoints these batches. A summary
    with multiple sources must be written with the ``note`` of each.
    """

    source: Table
    batches: list[dict]
    resuming: bool
    note: dict

    @classmethod
    def of(cls, summary: Table, source: Table, **settings: str) -> "Backlog":
        """Return the backlog of ``source`` batches for ``summary``.

        A summary is invalid if its source was reset or replaced, or if it was built with different
        ``settings``. Compacting the source invalidates a summary only if it had unprocessed batches.
        """
        batches = source.create().batches()
        source_name = source.folder.path.rpartition("/")[2]
        batch_ids = [batch.get("through", batch["batch"]) for batch in batches]
        basis = {"first_batch": source.origin(), **settings}
        checkpoint = get_last_commit_metadata(summary).get(source_name, {})
        resuming = (
            checkpoint.get("basis") == basis
            and checkpoint["last_batch"] >= batch_ids[0]
        )
        pending = [
            batch
            for batch, batch_id in zip(batches, batch_ids)
            if not resuming or batch_id > checkpoint["last_batch"]
        ]
        return cls(
            source,
            pending,
            resuming,
            {source_name: {"basis": basis, "last_batch": batch_ids[-1]}},
        )

    def rows(self) -> DataFrame:
        return self.source.read_batches(self.batches)


def get_last_commit_metadata(table: Table) -> dict:
    """Return the metadata of the table's latest commit, or an empty dict if the table does not exist."""
    return next(reversed(table.batches()), {})


def get_current_watermarks(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return an append-only table's watermarks: those saved in ``<table_name>_marks``, advanced by newer rows.

    Any additional columns of the watermark table come from the row that sets the watermark. Saved
    watermarks are derived only from committed rows, so they can never be ahead of the data.
    """
    table = warehouse.table(table_name)
    watermark_table = warehouse.table(f"{table_name}_marks")
    key_col, _, *value_cols = watermark_table.schema.names
    backlog = Backlog.of(watermark_table, table)
    dates_df = backlog.rows().select(
        key_col,
        strict_date(F.col(WATERMARK_COLUMNS[table_name]).cast("string")).alias("mark"),
        *value_cols,
    )
    if backlog.resuming:
        dates_df = dates_df.unionByName(watermark_table.read())
    latest_values = [
        F.max_by(col_name, "mark").alias(col_name) for col_name in value_cols
    ]
    watermarks_df = dates_df.groupBy(key_col).agg(
        F.max("mark").alias("mark"), *latest_values
    )
    if table.is_blank() or (
        backlog.resuming and len(backlog.batches) < WATERMARK_SAVE_INTERVAL
    ):
        return watermarks_df
    watermark_table.replace(watermarks_df, **backlog.note)
    return watermark_table.read()


def read_series_tails(table: Table, start_dates: DataFrame) -> DataFrame:
    """Read the rows and state of each series in ``start_dates``, from its ``since`` date onward.

    ``start_dates`` must be small and materialized. Months before the earliest start are pruned. A few
    series with very late-arriving rows would still force a scan of old months for all series, so their
    keys are pushed down as a filter, letting the scan skip the other series' row groups.
    """
    series_col = table.schema.names[0]
    start_dates = start_dates.select(series_col, "since").dropna()
    earliest = start_dates.orderBy("since").take(MAX_STRAGGLERS + 1)
    cutoff_date = earliest[-1].since if len(earliest) > MAX_STRAGGLERS else None
    straggler_keys = ", ".join(
        f"{key}L" for key, since in earliest if since != cutoff_date
    )
    predicates = [
        cutoff_date and f"{table.day} >= '{cutoff_date}'",
        straggler_keys and f"{series_col} IN ({straggler_keys})",
        "false",
    ]
    df = table.read(earliest[0].since if earliest else date.max, with_state=True)
    return (
        df.filter(" OR ".join(filter(None, predicates)))
        .join(start_dates, series_col)
        .filter(f"{table.day} >= since")
    )
