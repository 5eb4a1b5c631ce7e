"""Run the jobs and queries from the command line."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cotrend import plans
from cotrend.defaults import SCENT_PATTERN, START_DATE
from cotrend.jobs import (
    cases,
    complaints,
    crawls,
    delivery,
    headlines,
    nowcast,
    reviews,
    upkeep,
    weekly,
)
from cotrend.jobs.reconciliation import drifted_products
from cotrend.operators import reports
from cotrend.operators.pages import PageLayout
from cotrend.operators.weekly import area_weeks, case_weeks
from cotrend.session import create_local_session, submitted_session
from cotrend.sources.database import Database
from cotrend.sources.inputs import Inputs
from cotrend.sources.landing import RawFiles
from cotrend.sources.warehouse import CORE_TABLES, LOADED_TABLES, TABLES, Warehouse
from cotrend.streaming import aggregates, loads

REPORTS = {
    "series": reports.weekly_series,
    "current": reports.current_correlation,
    "history": reports.correlation_history,
    "band": reports.correlation_band,
}
STREAMS = ("cases", "reviews", "whole-crawls", "new-cases", "daily-counts", "weekly")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``cotrend.plans`` that take a ``data_dir``, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


class Commands:
    """CLI command handlers. Each returns a DataFrame to show or write, or a summary to print as JSON."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.args.inputs)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    def _with_history(self, *table_names: str) -> Warehouse:
        """Return the warehouse, first seeding each named table from its input table if it does not exist."""
        self.warehouse.create_tables(self.inputs, *table_names)
        return self.warehouse

    @property
    def _ended_before(self) -> datetime:
        """Cutoff for treating a crawl as ended, in naive UTC to match crawl timestamps."""
        return datetime.now(UTC).replace(tzinfo=None) - timedelta(
            hours=self.args.patience
        )

    @property
    def _layout(self) -> PageLayout:
        return PageLayout(infer_dates=self.args.infer_dates)

    def run(self):
        """Load new cases and reviews, count the reviews and update the weekly table."""
        job_args = (
            self.spark,
            self.args.inputs,
            self.args.warehouse,
            self.args.start,
            self.args.pattern,
        )
        raw_files = self.args.raw and RawFiles(
            self.spark, *self.args.raw, self.args.list_from
        )
        job = (
            loads.run_weekly_on_new_files
            if self.args.new_files
            else partial(weekly.run_weekly, raw_files=raw_files)
        )
        ended_before = self._ended_before if self.args.whole_crawls else None
        outcomes = job(
            *job_args,
            layout=self._layout,
            crawls_ended_before=ended_before,
            namespace=self.args.namespace,
        )
        headlines.save_latest_weeks(self.warehouse)
        return outcomes

    def stream(self):
        """Process the files that landed since this stream last ran, then stop."""
        warehouse = self.warehouse
        start = self.args.start
        pattern = self.args.pattern
        source = partial(self.inputs.stream, files_per_batch=self.args.files_per_batch)
        match self.args.name:
            case "cases":
                return loads.stream_cases(
                    self._with_history("daily_cases"), source("case_payloads"), start
                )
            case "reviews":
                return loads.stream_reviews(
                    self._with_history("reviews"),
                    source("review_pages"),
                    start,
                    self._layout,
                )
            case "whole-crawls":
                pages = source("review_pages")
                warehouse = self._with_history("reviews")
                return loads.stream_whole_crawls(
                    warehouse, pages, self._ended_before, start, self._layout
                )
            case "new-cases":
                return loads.stream_new_cases(warehouse, source("daily_cases"), start)
            case "daily-counts":
                return aggregates.stream_daily_counts(
                    warehouse, source("reviews"), pattern, start
                )
        sources = source("reviews"), source("daily_cases"), self.inputs.read("products")
        outcomes = aggregates.stream_weekly(warehouse, *sources, pattern, start)
        headlines.save_latest_weeks(warehouse)
        return outcomes

    def validate(self):
        """Validate every landed response and quarantine the rejected ones."""
        return cases.quarantine_payloads(
            self.warehouse, self.inputs.read_for_parsing("case_payloads")
        )

    def refetch(self):
        """List the pages missing from pending crawls."""
        return crawls.pages_to_fetch(self.warehouse)

    def backfill(self):
        """Overwrite the case table with each area's latest valid history."""
        return cases.backfill_cases(
            self.warehouse,
            self.inputs.read_for_parsing("case_payloads"),
            self.args.start,
        )

    def revise(self):
        """Merge revised and late-arriving totals into the case table."""
        payloads = self.inputs.read_for_parsing("case_payloads")
        return cases.apply_revisions(
            self._with_history("daily_cases"), payloads, self.args.start
        )

    def merge(self):
        """Insert crawled reviews missing from the review table, including late-arriving ones."""
        pages = self.inputs.read_for_parsing("review_pages")
        return reviews.merge_reviews(
            self._with_history("reviews"), pages, self.args.start
        )

    def quarantine(self):
        """Split the stored cases and reviews into typed and rejected rows."""
        return {
            name: upkeep.quarantine_rows(self.warehouse, name, self.args.strict)
            for name in LOADED_TABLES
        }

    def train(self):
        """Train the complaint model on labelled reviews and save it."""
        return complaints.train_model(
            self.warehouse, self.inputs.read_for_parsing("labelled_reviews")
        )

    def classify(self):
        """Score the stored reviews with the saved model and correlate predicted complaints with cases."""
        products = self.inputs.read("products")
        return complaints.correlate_complaints(
            self._with_history(*LOADED_TABLES), products, self.args.start
        )

    def backtest(self):
        """Test whether flagged reviews improve weekly case estimates, and report each area's errors."""
        counts, totals = (
            self.warehouse.table(name).read()
            for name in ("daily_counts", "daily_cases")
        )
        weekly_df = area_weeks(
            counts, case_weeks(totals, self.args.start), self.inputs.read("products")
        )
        _, errors = nowcast.backtest_nowcast(self.warehouse, weekly_df)
        return errors

    def repair(self):
        """Remove reviews duplicated by reloads, and correct the daily counts and the weekly table."""
        return upkeep.undo_reloads(
            self.warehouse,
            self.inputs.read("products"),
            self.args.start,
            self.args.pattern,
        )

    def reset(self):
        """Truncate one table, or all four of the weekly job's tables, to force a full reload."""
        return upkeep.reset_tables(self.warehouse, *filter(None, [self.args.table]))

    def compact(self):
        """Compact a table into a single batch and list the superseded directories."""
        table = self.warehouse.table(self.args.table)
        return {"written": table.compact(), "superseded": table.superseded()}

    def publish(self):
        """Copy a table to the database configured by the spark.cotrend.jdbc.* settings."""
        df = self.warehouse.table(self.args.table).read()
        return {
            "written": Database.from_settings(self.spark).publish(df, self.args.table)
        }

    def send(self):
        """Sync only a table's new and updated rows to the configured database."""
        database = Database.from_settings(self.spark)
        if self.args.table in LOADED_TABLES:
            return delivery.send_new_rows(self.warehouse, database, self.args.table)
        return delivery.send_weekly_changes(self.warehouse, database)

    def reconcile(self):
        """List products whose weekly rows differ in the configured database, using database-side checksums."""
        weekly_df = self.warehouse.table("weekly_correlation").read()
        return drifted_products(
            weekly_df, Database.from_settings(self.spark), "weekly_correlation"
        )

    def name(self):
        """Register the weekly job's four tables in a Spark catalog namespace for SQL access."""
        return self.warehouse.name_tables(self.args.namespace, self.args.buckets)

    def export(self):
        """Export one table, or the weekly job's four tables, as plain Parquet and list monthly control totals."""
        paths = delivery.export_tables(
            self.warehouse, self.args.target, *filter(None, [self.args.table])
        )
        return delivery.export_manifest(self.spark, paths)

    def report(self):
        """Read one of the dashboard's views of the weekly table."""
        if self.args.name == "current":
            return reports.current_correlation(headlines.latest_weeks(self.warehouse))
        return REPORTS[self.args.name](
            self.warehouse.table("weekly_correlation").read()
        )

    def periods(self):
        """Compute each product's correlation before, between and after the given dates from the stored moments."""
        return headlines.compute_period_correlations(self.warehouse, self.args.borders)

    def sql(self):
        """Run SQL over the stored tables."""
        return self.warehouse.sql(self.args.text, dict(self.args.parameter))

    def query(self):
        """Run a named query on the input tables."""
        return discover_queries()[self.args.name](self.spark, self.args.inputs)


OPTIONS = {
    "inputs": {"required": True, "help": "folder of the input tables"},
    "warehouse": {"required": True, "help": "folder of the stored tables"},
    "start": {
        "type": date.fromisoformat,
        "default": START_DATE,
        "help": "history starts after this day (%(default)s)",
    },
    "pattern": {
        "default": SCENT_PATTERN,
        "help": "regular expression that flags a review (%(default)s)",
    },
    "patience": {
        "type": float,
        "default": 24,
        "help": "hours after which a crawl counts as ended (%(default)s)",
    },
    "infer-dates": {
        "action": "store_true",
        "help": "read the dates of labels in any common form",
    },
    "output": {
        "help": "write all rows to this new Parquet folder, instead of showing the first ones"
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cotrend", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine rather than under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, *options: str) -> argparse.ArgumentParser:
        summary = getattr(Commands, name).__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        return subparser

    run = add_command(
        "run", "inputs", "warehouse", "start", "pattern", "patience", "infer-dates"
    )
    run.add_argument(
        "--whole-crawls",
        action="store_true",
        help="hold back the crawls that lack a page",
    )
    run.add_argument("--namespace", help="let plain SQL name the tables there")
    source_group = run.add_mutually_exclusive_group()
    source_group.add_argument(
        "--new-files",
        action="store_true",
        help="read the landed tables as file streams",
    )
    source_group.add_argument(
        "--raw",
        nargs=2,
        metavar=("RESPONSES", "PAGES"),
        help="load these folders of .json and .html files",
    )
    run.add_argument(
        "--list-from",
        type=date.fromisoformat,
        default=date.max,
        metavar="DAY",
        help="list closed landing days again",
    )
    stream = add_command(
        "stream", "inputs", "warehouse", "start", "pattern", "patience", "infer-dates"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    add_command("validate", "inputs", "warehouse", "output")
    add_command("refetch", "warehouse", "output")
    add_command("backfill", "inputs", "warehouse", "start")
    add_command("revise", "inputs", "warehouse", "start", "output")
    add_command("merge", "inputs", "warehouse", "start", "output")
    add_command("quarantine", "warehouse").add_argument(
        "--strict", action="store_true", help="fail on a malformed date"
    )
    add_command("train", "inputs", "warehouse")
    add_command("classify", "inputs", "warehouse", "start")
    add_command("backtest", "inputs", "warehouse", "start", "output")
    add_command("repair", "inputs", "warehouse", "start", "pattern")
    add_command("reset", "warehouse").add_argument("table", nargs="?", choices=TABLES)
    add_command("compact", "warehouse").add_argument("table", choices=TABLES)
    add_command("publish", "warehouse").add_argument(
        "table", nargs="?", choices=TABLES, default="weekly_correlation"
    )
    send = add_command("send", "warehouse")
    send.add_argument(
        "table",
        nargs="?",
        choices=[*LOADED_TABLES, "weekly_correlation"],
        default="weekly_correlation",
    )
    add_command("reconcile", "warehouse", "output")
    name_parser = add_command("name", "warehouse")
    name_parser.add_argument("namespace")
    name_parser.add_argument(
        "--buckets",
        type=int,
        help="for the daily counts and the weekly table; by default one a core",
    )
    export = add_command("export", "warehouse", "output")
    export.add_argument("table", nargs="?", choices=CORE_TABLES)
    export.add_argument(
        "--target", required=True, help="folder that gets one subfolder for each table"
    )
    add_command("report", "warehouse", "output").add_argument("name", choices=REPORTS)
    periods = add_command("periods", "warehouse", "output")
    periods.add_argument(
        "borders",
        nargs="*",
        type=date.fromisoformat,
        metavar="DAY",
        help="a period begins then",
    )
    sql = add_command("sql", "warehouse", "output")
    sql.add_argument("text", help="the statement, with markers such as :mark")
    sql.add_argument(
        "--parameter", nargs=2, metavar=("NAME", "VALUE"), action="append", default=[]
    )
    query = add_command("query", "inputs", "output")
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    result = getattr(Commands(spark, args), args.command)()
    if not isinstance(result, DataFrame):
        print(json.dumps(result, default=asdict))
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cotrend").setLevel(logging.INFO)
    execute(
        create_local_session(args.local) if args.local else submitted_session(), args
    )
