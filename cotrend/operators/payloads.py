"""Process landed JSON responses, each of which contains an area's full history of cumulative totals."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotrend.defaults import START_DATE
from cotrend.functions.dates import iso_text, strict_date
from cotrend.functions.json import (
    extract_history_totals,
    is_json,
    deduplicate_map_entries,
    parse_history,
)
from cotrend.operators.cases import deduplicate_daily_totals
from cotrend.operators.columns import with_columns_evaluated_once
from cotrend.operators.marks import (
    filter_by_running_watermark,
    watermark_at_arrival,
    with_watermarks,
)
from cotrend.sources.folders import materialize

# The order in which an area's responses are loaded.
ARRIVAL_ORDER = ("fetched_at", "payload_id")

# Reasons for rejecting a response, in order of precedence.
REJECTION_REASONS = ("no_response", "http_error", "malformed", "missing_dates")


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Validate each response, adding its ``verdict`` and, if that is 'ok', its history ``entries``."""
    status, body = F.col("http_status"), F.col("body")
    failure = (
        F.when(status.isNull() | body.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(~is_json(body), "malformed")
    )
    valid_body = F.when(F.col("failure").isNull(), body)
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(payloads, failure=failure),
        parsed=parse_history(valid_body),
    )
    validated = with_columns_evaluated_once(
        with_columns_evaluated_once(
            parsed, totals=extract_history_totals(body, F.col("parsed"))
        ),
        verdict=F.coalesce(
            "failure", F.when(F.col("totals").isNull(), "missing_dates").otherwise("ok")
        ),
        entries=deduplicate_map_entries(F.col("totals")),
    )
    return validated.drop("failure", "parsed", "totals")


def explode_valid_entries(validated: DataFrame) -> DataFrame:
    """Return one row per valid entry: a well-formed date with an integer total.

    If ``validated`` has a watermark column (``mark``), entries on or before it are filtered out before date parsing.
    """
    lower_bound = iso_text(F.col("mark")) if "mark" in validated.columns else F.lit("")
    entries = validated.withColumn("floor", lower_bound).select(
        "area_id", *ARRIVAL_ORDER, "floor", F.inline("entries")
    )
    dated = with_columns_evaluated_once(
        entries.filter("key > floor AND value IS NOT NULL"),
        obs_date=strict_date(F.col("key")),
    )
    valid_entries = dated.filter("obs_date IS NOT NULL")
    return valid_entries.select(
        "area_id", "obs_date", F.col("value").alias("number_of_cases"), *ARRIVAL_ORDER
    )


def summarize_payloads(validated: DataFrame) -> DataFrame:
    """Replace ``entries`` with their count, and add the count, date range and latest total of the valid entries."""

    def parse_entry(entry: Column) -> Column:
        return F.struct(
            strict_date(entry["key"]).alias("day"), entry["value"].alias("total")
        )

    parsed_entries = F.transform("entries", parse_entry)
    valid_entries = F.filter(
        parsed_entries,
        lambda entry: entry["day"].isNotNull() & entry["total"].isNotNull(),
    )
    summary = {
        "entries": F.array_size("entries").cast("bigint"),
        "usable_entries": F.array_size("usable").cast("bigint"),
        "first_date": F.array_min("usable.day"),
        "last_date": F.array_max("usable.day"),
        "last_total": F.array_max("usable")["total"],
        "usable_days": F.col("usable.day"),
    }
    return (
        with_columns_evaluated_once(validated, usable=valid_entries)
        .withColumns(summary)
        .drop("usable")
    )


def _to_case_rows(entries: DataFrame) -> DataFrame:
    return entries.select(
        "area_id", "obs_date", "number_of_cases", F.col("fetched_at").alias("loaded_at")
    )


def extract_new_case_rows(validated: DataFrame) -> DataFrame:
    """Return the rows appended by loading the responses in order, given each area's watermark in ``mark``."""
    return _to_case_rows(
        filter_by_running_watermark(
            explode_valid_entries(validated), ["area_id"], "obs_date", ARRIVAL_ORDER
        )
    )


def get_latest_histories(validated: DataFrame, start: date = START_DATE) -> DataFrame:
    """Return the totals after ``start`` from each area's latest valid response, even if that response is empty."""
    valid_payloads = validated.filter("verdict = 'ok'")
    latest = valid_payloads.groupBy("area_id").agg(
        F.max(F.struct(*ARRIVAL_ORDER, "entries")).alias("newest")
    )
    return _to_case_rows(
        explode_valid_entries(
            latest.select("area_id", "newest.*", F.lit(start).alias("mark"))
        )
    )


def build_load_log(
    payloads: DataFrame, watermarks: DataFrame, start: date = START_DATE
) -> DataFrame:
    """Return each response's valid and appended row counts, and the area's watermark before and after loading it."""
    summaries = summarize_payloads(check_payloads(payloads))
    summaries = materialize(
        summaries.select("area_id", *ARRIVAL_ORDER, "last_date", "usable_days")
    )
    # Only the first response ending on a date can advance the watermark to it: at most one update per date.
    updates = (
        summaries.groupBy("area_id", F.col("last_date").alias("mark"))
        .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival"))
        .groupBy("area_id")
        .agg(F.collect_list(F.struct("arrival", "mark")).alias("moves"))
    )
    watermarked = with_watermarks(
        summaries,
        updates.join(watermarks, "area_id", "left"),
        ["area_id"],
        ["payload_id"],
        start,
    )
    watermarked = with_columns_evaluated_once(
        watermarked,
        mark_before=watermark_at_arrival(
            F.col("mark"), F.col("moves"), F.struct(*ARRIVAL_ORDER)
        ),
    )
    valid_days = F.coalesce("usable_days", F.array())
    return watermarked.select(
        "payload_id",
        "area_id",
        "mark_before",
        F.greatest("mark_before", "last_date").alias("mark_after"),
        F.size(valid_days).cast("bigint").alias("rows_offered"),
        F.size(F.filter(valid_days, lambda day: day > F.col("mark_before")))
        .cast("bigint")
        .alias("rows_appended"),
    )


def merge_revisions(
    payloads: DataFrame, cases: DataFrame, start: date = START_DATE
) -> DataFrame:
    """Upsert the latest incoming total per area and date into the stored totals, recording the ``action`` taken."""
    incoming = (
        explode_valid_entries(check_payloads(payloads).withColumn("mark", F.lit(start)))
        .groupBy("area_id", "obs_date")
        .agg(F.max(F.struct(*ARRIVAL_ORDER, "number_of_cases")).alias("offer"))
    )
    stored_total = F.col("number_of_cases")
    incoming_total = F.col("offer.number_of_cases")
    action = (
        F.when(stored_total.isNull(), "insert")
        .when(incoming_total != stored_total, "update")
        .otherwise("keep")
    )
    joined = deduplicate_daily_totals(cases, start).join(
        incoming, ["area_id", "obs_date"], "full"
    )
    return joined.select(
        "area_id",
        "obs_date",
        F.coalesce(incoming_total, stored_total).alias("number_of_cases"),
        stored_total.alias("previous_cases"),
        action.alias("action"),
        F.when(action == "keep", F.col("loaded_at"))
        .otherwise(F.col("offer.fetched_at"))
        .alias("loaded_at"),
    )


def build_revision_history(payloads: DataFrame) -> DataFrame:
    """Return every version of each daily total with its validity interval (SCD Type 2)."""
    arrival_window = Window.partitionBy("area_id", "obs_date").orderBy(*ARRIVAL_ORDER)
    total = F.col("number_of_cases")
    entries = explode_valid_entries(check_payloads(payloads)).withColumn(
        "previous", F.lag(total).over(arrival_window)
    )
    return entries.filter(~total.eqNullSafe(F.col("previous"))).select(
        "area_id",
        "obs_date",
        F.row_number().over(arrival_window).alias("version"),
        total,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(arrival_window).alias("valid_to"),
        (total - F.col("previous")).alias("revision"),
    )
