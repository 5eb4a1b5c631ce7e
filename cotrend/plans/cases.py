"""Queries on case payloads and case time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotrend.jobs import cases as jobs
from cotrend.operators import cases, neighbours, payloads, quality, weekly
from cotrend.operators.marks import get_stored_watermarks
from cotrend.plans.shared import case_weeks
from cotrend.sources.inputs import Inputs
from cotrend.sources.warehouse import Warehouse


def ingest_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw payloads into the case table and return the appended rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(inputs, "daily_cases")
    jobs.load_cases(warehouse, inputs.read_for_parsing("case_payloads"))
    return (
        warehouse.table("daily_cases")
        .read_added()
        .withColumn("obs_date", F.to_date("obs_date"))
    )


def reset_and_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the case table, backfill each area's history from its latest valid payload, and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(inputs, "daily_cases")
    jobs.backfill_cases(warehouse, inputs.read_for_parsing("case_payloads"))
    return (
        warehouse.table("daily_cases")
        .read()
        .withColumn("obs_date", F.to_date("obs_date"))
    )


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw payload and quarantine those that cannot be loaded."""
    inputs = Inputs(spark, data_dir)
    return jobs.quarantine_payloads(
        Warehouse.scratch(inputs), inputs.read_for_parsing("case_payloads")
    )


def case_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log with each payload's usable and appended row counts, and the watermark before and after."""
    inputs = Inputs(spark, data_dir)
    watermarks = get_stored_watermarks(
        inputs.read("daily_cases"), cases.AREA_KEYS, "obs_date"
    )
    return payloads.build_load_log(inputs.read_for_parsing("case_payloads"), watermarks)


def upsert_case_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revised, late-arriving and new totals into the case table, which append-only loads would leave stale."""
    inputs = Inputs(spark, data_dir)
    return jobs.apply_revisions(
        Warehouse.scratch(inputs, "daily_cases"),
        inputs.read_for_parsing("case_payloads"),
    )


def case_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every version of each daily total with its validity interval (SCD Type 2)."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(inputs)
    jobs.record_revisions(warehouse, inputs.read_for_parsing("case_payloads"))
    return warehouse.table("case_revisions").read()


def _read_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.deduplicate_daily_totals(Inputs(spark, data_dir).read("daily_cases"))


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each area's cumulative totals to new cases per reported day."""
    return cases.new_cases(_read_daily_totals(spark, data_dir))


def interpolate_case_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each area's cases over missing days so that reporting gaps do not appear as spikes."""
    return cases.interpolate_gaps(_read_daily_totals(spark, data_dir))


def monotone_case_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's totals with the closest non-decreasing series, so that no day has negative new cases."""
    return cases.repair_falling_totals(_read_daily_totals(spark, data_dir))


def weekly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's gap-filled weekly new cases and incidence per 100,000 residents."""
    inputs = Inputs(spark, data_dir)
    return weekly.with_case_incidence(case_weeks(inputs), inputs.read("areas"))


def case_series_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each stored case series to identify those that need a backfill."""
    return quality.profile_case_series(Inputs(spark, data_dir).read("daily_cases"))


def area_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of weekly new cases within each province, to identify proxy areas."""
    inputs = Inputs(spark, data_dir)
    return neighbours.compute_pairwise_correlations(
        case_weeks(inputs), inputs.read("areas")
    )


def area_comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas with highly correlated case series so that their sparse reviews can be pooled."""
    inputs = Inputs(spark, data_dir)
    return neighbours.find_comovement_groups(case_weeks(inputs), inputs.read("areas"))
