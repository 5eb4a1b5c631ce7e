"""Jobs that load the review table from landed pages and aggregate it into daily counts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.defaults import SCENT_PATTERN, START_DATE
from cotrend.functions.dates import strict_date
from cotrend.jobs.outcome import Outcome, RowCountObserver
from cotrend.jobs.progress import Backlog, get_current_watermarks, read_series_tails
from cotrend.operators.cutoff import pages_worth_parsing, parse_to_marks
from cotrend.operators.date_orders import (
    count_date_order_votes,
    filter_ambiguous_sources,
)
from cotrend.operators.pages import (
    CRAWL_KEYS,
    PageLayout,
    label_date_candidates,
    parse_pages,
)
from cotrend.operators.pairing import (
    recover_partial_load_reviews,
    find_missing_reviews,
    extract_new_reviews,
    materialize_pages,
)
from cotrend.operators.reviews import (
    COUNT_COLS,
    PRODUCT_KEYS,
    daily_counts,
    compute_incremental_daily_counts,
)
from cotrend.sources.folders import materialize, scratch_scope
from cotrend.sources.tables import MAX_BATCHES
from cotrend.sources.warehouse import Warehouse


def report_ambiguous_dates(warehouse: Warehouse, parsed_pages: DataFrame) -> Outcome:
    """Record in ``undecided_crawls`` the parsed crawls whose date labels have an ambiguous day/month order."""
    votes_df = materialize(
        count_date_order_votes(
            parsed_pages, CRAWL_KEYS, label_date_candidates(F.col("listed_labels"))
        )
    )
    warehouse.table("undecided_crawls").create().sync(
        filter_ambiguous_sources(votes_df), within=votes_df.select(*CRAWL_KEYS)
    )
    ambiguous_count = filter_ambiguous_sources(votes_df).count()
    return Outcome(0, {"undecided_crawl": ambiguous_count} if ambiguous_count else {})


@scratch_scope()
def load_reviews(
    warehouse: Warehouse,
    pages: DataFrame,
    start: date = START_DATE,
    layout: PageLayout = PageLayout(),
) -> Outcome:
    """Append the cleaned reviews dated after each product's watermark, pairing dates and text by position.

    Each crawl is loaded as is, and parsed only as far back as its watermark requires.
    """
    table = warehouse.table("reviews").create()
    watermarks_df = get_current_watermarks(warehouse, "reviews")
    if not layout.infer_dates:
        parsed_df = parse_to_marks(pages, watermarks_df, start, layout)
        return Outcome(
            table.append_new_days(extract_new_reviews(parsed_df, watermarks_df, start))
        )
    parsed_df = parse_pages(pages_worth_parsing(pages, watermarks_df, start), layout)
    ambiguity_outcome = report_ambiguous_dates(warehouse, parsed_df)
    return (
        Outcome(
            table.append_new_days(
                extract_new_reviews(materialize_pages(parsed_df), watermarks_df, start)
            )
        )
        + ambiguity_outcome
    )


@scratch_scope()
def complete_crawls(
    warehouse: Warehouse,
    pages: DataFrame,
    start: date = START_DATE,
    layout: PageLayout = PageLayout(),
) -> Outcome:
    """Backfill the reviews that ``load_reviews`` missed because it had only some of these ``pages``.

    Pages are ordered newest first, so loading the first ones advanced the watermark past the rest.
    ``pages`` must contain every landed page of the partially loaded crawl and of its product's later
    crawls. The review table is read only as far back as the months they cover. This job is idempotent.
    """
    table = warehouse.table("reviews").create()
    parsed_df = parse_pages(pages, layout)
    ambiguity_outcome = (
        report_ambiguous_dates(warehouse, parsed_df)
        if layout.infer_dates
        else Outcome(0)
    )
    parsed_df = materialize_pages(parsed_df)
    min_date = F.min(F.least(F.array_min("dates"), F.to_date("crawled_at")))
    existing_df = read_series_tails(
        table,
        materialize(parsed_df.groupBy(*PRODUCT_KEYS).agg(min_date.alias("since"))),
    )
    return (
        Outcome(
            table.append(recover_partial_load_reviews(parsed_df, existing_df, start))
        )
        + ambiguity_outcome
    )


def merge_reviews(
    warehouse: Warehouse,
    pages: DataFrame,
    start: date = START_DATE,
    layout: PageLayout = PageLayout(),
) -> DataFrame:
    """Append all crawled reviews missing from the table, ignoring watermarks, and return the added reviews."""
    table = warehouse.table("reviews").create()
    missing_df = materialize(
        find_missing_reviews(parse_pages(pages, layout), table.read, start)
    )
    table.append(
        missing_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies_added")))
    )
    return missing_df.drop("loaded_at")


@scratch_scope()
def count_reviews(
    warehouse: Warehouse, pattern: str = SCENT_PATTERN, start: date = START_DATE
) -> Outcome:
    """Incrementally update ``daily_counts`` from the review table, including late-arriving reviews.

    Processed review batches are checkpointed, so a run reads only newer ones. Batches loaded by
    watermark contain only new days and need no lookup of existing counts. For other batches, existing
    counts are read back to the earliest affected month. All counts are recomputed if the review table
    was reset or replaced, or if the settings changed.
    """
    reviews_table = warehouse.table("reviews")
    counts_table = warehouse.table("daily_counts").create()
    backlog = Backlog.of(
        counts_table, reviews_table, pattern=pattern, start=start.isoformat()
    )
    if not backlog.batches:
        return Outcome(0)

    observer = RowCountObserver(
        backlog.rows(), invalid_date=strict_date(F.col("review_date")).isNull()
    )
    counts_df = daily_counts(observer.rows, pattern, start)
    if not backlog.resuming:
        return observer.outcome(
            "daily_counts", counts_table.replace(counts_df, **backlog.note)
        )
    if reviews_table.are_new_days(backlog.batches):
        # An upsert compacts a table that has too many batches.
        write = (
            counts_table.append
            if len(counts_table.batches()) < MAX_BATCHES
            else counts_table.upsert
        )
        return observer.outcome("daily_counts", write(counts_df, **backlog.note))
    counts_df = materialize(counts_df)
    existing_df = read_series_tails(
        counts_table,
        materialize(
            counts_df.groupBy(*PRODUCT_KEYS).agg(F.min("review_date").alias("since"))
        ),
    )
    joined_df = counts_df.join(
        existing_df.select(*counts_table.key, F.struct(*COUNT_COLS).alias("stored")),
        counts_table.key,
        "left",
    )
    totals_df = joined_df.withColumns(
        {
            name: F.col(name) + F.coalesce(f"stored.{name}", F.lit(0))
            for name in COUNT_COLS
        }
    )
    return observer.outcome(
        "daily_counts", counts_table.upsert(totals_df, **backlog.note)
    )


def count_new_days(
    warehouse: Warehouse, pattern: str = SCENT_PATTERN, start: date = START_DATE
) -> Outcome:
    """Append counts to ``counts_by_load`` for days after each product's watermark. Existing days are never updated.

    A run reads the saved watermarks and only the unprocessed review batches.
    """
    table = warehouse.table("counts_by_load").create()
    backlog = Backlog.of(table, warehouse.table("reviews"))
    if not backlog.batches:
        return Outcome(0)
    new_counts_df = compute_incremental_daily_counts(
        backlog.rows(),
        get_current_watermarks(warehouse, "counts_by_load"),
        pattern,
        start,
    )
    return Outcome(table.append(new_counts_df, **backlog.note))
