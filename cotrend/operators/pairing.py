"""Assign dates to the reviews on parsed pages, by position or by page structure."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cotrend.defaults import SCENT_PATTERN, START_DATE
from cotrend.functions.text import (
    extract_content_lines,
    fingerprint,
    mentions,
    remove_emoji,
)
from cotrend.operators.columns import with_columns_evaluated_once, filter_after_date
from cotrend.operators.marks import (
    watermark_at_arrival,
    get_stored_watermarks,
    with_watermarks,
)
from cotrend.operators.pages import (
    CRAWL_KEYS,
    PAGE_KEYS,
    explode_with_position,
    explode_review_lines,
)
from cotrend.operators.skew import salted_join
from cotrend.sources.folders import materialize

PAIR_KEYS = (*CRAWL_KEYS, "pair_no")
CHUNK_KEYS = (*CRAWL_KEYS, "chunk")
PAGES_PER_CHUNK = 4_096


def _running_chunk_window() -> WindowSpec:
    return (
        Window.partitionBy(*CHUNK_KEYS)
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_chunk_offsets(pages: DataFrame) -> DataFrame:
    """Add the line count, surplus, dropped date count and minimum ``last_date`` of the crawl's preceding chunks."""
    zero = F.lit(0)
    if not pages.filter("chunk != 0").count():
        zero_offsets = dict.fromkeys(
            ["carried_lines", "carried_surplus", "carried_cut"], zero
        )
        return pages.withColumns(
            {**zero_offsets, "carried_date": F.lit(None).cast("date")}
        )
    preceding_chunks = (
        Window.partitionBy(*CRAWL_KEYS)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = (
        pages.withColumn("surplus", F.sum("gain").over(_running_chunk_window()))
        .groupBy(*CHUNK_KEYS)
        .agg(
            F.max("surplus").alias("peak"),
            F.coalesce(F.sum(F.sum("line_count")).over(preceding_chunks), zero).alias(
                "carried_lines"
            ),
            F.coalesce(F.sum(F.sum("gain")).over(preceding_chunks), zero).alias(
                "carried_surplus"
            ),
            F.min(F.min("last_date")).over(preceding_chunks).alias("carried_date"),
        )
        .withColumn(
            "carried_cut",
            F.greatest(
                F.max(F.expr("carried_surplus + peak")).over(preceding_chunks), zero
            ),
        )
    )
    return pages.join(chunk_offsets, list(CHUNK_KEYS))


def compute_page_offsets(
    parsed: DataFrame, pages_per_chunk: int = PAGES_PER_CHUNK
) -> DataFrame:
    """Compute each page's line and date offsets within its crawl.

    - ``lines_before``, ``dates_before``: the number of lines and kept dates on preceding pages.
    - ``kept_dates``: the page's dates, truncated so the running date count never exceeds the running line count.
    - ``last_date``: the page's last date before truncation.
    - ``reached``: the minimum of the crawl date and the ``last_date`` of all preceding pages.
      The page is required if and only if this date is after the product's watermark.

    The surplus is the running count of dates minus lines. The number of dates dropped so far equals the
    running maximum surplus, floored at 0, so window functions suffice. Windows are partitioned by chunk,
    and one summary row per chunk carries the totals forward, so even a huge crawl is spread over many tasks.
    """
    return with_page_offsets(materialize_pages(parsed, pages_per_chunk))


def materialize_pages(
    parsed: DataFrame, pages_per_chunk: int = PAGES_PER_CHUNK
) -> DataFrame:
    """Materialize each page's lines, dates and counts, so the counts can be read without scanning the text."""
    pages = with_columns_evaluated_once(
        parsed, lines=F.col("lines"), dates=F.col("dates")
    ).selectExpr(
        *PAGE_KEYS,
        "lines",
        "dates",
        f"floor(page_no / {pages_per_chunk}) AS chunk",
        "size(lines) AS line_count",
        "size(dates) - size(lines) AS gain",
        "try_element_at(dates, -1) AS last_date",
    )
    return materialize(pages)


def with_page_offsets(pages: DataFrame) -> DataFrame:
    """Add the offsets described in ``compute_page_offsets`` to the output of ``materialize_pages``."""
    running_window = _running_chunk_window()
    min_preceding_date = F.min("last_date").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    dropped_date_count = F.greatest(
        "carried_cut", F.max("surplus_before").over(running_window)
    )
    return (
        _with_chunk_offsets(pages)
        .withColumns(
            {
                "lines_before": F.sum("line_count").over(running_window)
                + F.expr("carried_lines - line_count"),
                "surplus_before": F.sum("gain").over(running_window)
                + F.expr("carried_surplus - gain"),
                "reached": F.least(
                    F.to_date("crawled_at"), "carried_date", min_preceding_date
                ),
            }
        )
        .withColumn("undated_lines", dropped_date_count - F.col("surplus_before"))
        .selectExpr(
            *PAGE_KEYS,
            "lines",
            "line_count",
            "lines_before",
            "slice(dates, 1, int(least(undated_lines + line_count, size(dates)))) AS kept_dates",
            "lines_before - undated_lines AS dates_before",
            "last_date",
            "reached",
        )
    )


def explode_crawl_lines(page_offsets: DataFrame) -> DataFrame:
    """Return one row per line, indexed by ``pair_no`` across all pages of the crawl."""
    lines = explode_with_position(
        page_offsets, [*PAGE_KEYS, "lines_before"], "lines", "line_no", "review"
    )
    return lines.selectExpr(
        *CRAWL_KEYS,
        "lines_before + line_no AS pair_no",
        "review",
        "page_no AS line_page",
    )


def explode_crawl_dates(page_offsets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per kept date, indexed as in ``explode_crawl_lines``."""
    dates = explode_with_position(
        page_offsets,
        [*PAGE_KEYS, "dates_before", *extra_cols],
        "kept_dates",
        "date_no",
        "review_date",
    )
    return dates.selectExpr(
        *CRAWL_KEYS,
        "dates_before + date_no AS pair_no",
        "review_date",
        "page_no AS date_page",
        *extra_cols,
    )


def pair_by_position(page_offsets: DataFrame) -> DataFrame:
    """Pair each crawl's n-th kept date with its n-th line. Unmatched trailing lines are dropped."""
    pairs = explode_crawl_dates(page_offsets).join(
        explode_crawl_lines(page_offsets), list(PAIR_KEYS)
    )
    return pairs.select(*PAIR_KEYS, "review_date", "review", "line_page", "date_page")


def pair_by_block(parsed: DataFrame) -> DataFrame:
    """Return one cleaned review per block with content, dated by the label immediately before it."""
    blocks = explode_with_position(parsed, PAGE_KEYS, "blocks", "block_no", "block")
    non_empty = with_columns_evaluated_once(
        blocks, lines=extract_content_lines(F.col("block.text"))
    ).filter("size(lines) > 0")
    return non_empty.select(
        *PAGE_KEYS,
        "block_no",
        "block.review_date",
        remove_emoji(F.array_join("lines", " ")).alias("review"),
    )


def flag_required_pages(
    page_offsets: DataFrame, watermarks: DataFrame, start: date = START_DATE
) -> DataFrame:
    """Flag the pages required to reach the product's watermark, evaluating each crawl independently."""
    pages = materialize(page_offsets.select(*PAGE_KEYS, "last_date", "reached"))
    watermarked = with_watermarks(pages, watermarks, ["product_id"], PAGE_KEYS, start)
    return watermarked.selectExpr(
        *PAGE_KEYS, "mark", "last_date", "reached > mark AS needed"
    )


def compute_watermark_updates(
    page_offsets: DataFrame, watermarks: DataFrame, start: date
) -> DataFrame:
    """Return each product's initial watermark (``mark``) and the updates (``moves``) from loading its crawls in order.

    The watermark determines which pages of a crawl are read, and those determine the next watermark, so
    this is a fold. Only two dates of a page matter, ``reached`` and its latest kept date, and among pages
    that share both, only the first can advance the watermark. The size of the folded array is therefore
    bounded by the date range, regardless of how many pages and crawls a product has.

    An optional ``needs`` column gives the minimum watermark for loading a crawl. Such crawls are grouped separately.
    """
    min_watermark = (
        F.col("needs") if "needs" in page_offsets.columns else F.lit(None).cast("date")
    )
    extra_group_keys = min_watermark.alias("needs"), F.when(
        min_watermark.isNotNull(), F.col("crawled_at")
    )
    candidate = F.struct("arrival", F.col("newest").alias("mark"), "reached", "needs")
    candidates = (
        page_offsets.groupBy(
            "product_id",
            "reached",
            F.array_max("kept_dates").alias("newest"),
            *extra_group_keys,
        )
        .agg(F.min("crawled_at").alias("arrival"))
        .join(watermarks, "product_id", "left")
        .withColumn("mark", F.greatest("mark", F.lit(start)))
        .filter("reached > mark AND newest > mark")
        .groupBy("product_id", "mark")
        .agg(F.sort_array(F.collect_list(candidate)).alias("steps"))
    )

    def apply_update(updates: Column, candidate: Column) -> Column:
        watermark = watermark_at_arrival(F.col("mark"), updates, candidate["arrival"])
        is_read = (candidate["reached"] > watermark) & (
            candidate["needs"].isNull() | (candidate["needs"] <= watermark)
        )
        is_newer = candidate["mark"] > F.greatest("mark", F.array_max(updates["mark"]))
        return F.when(
            is_read & is_newer, F.concat(updates, F.array(candidate))
        ).otherwise(updates)

    no_updates = F.array().cast(
        "array<struct<arrival: timestamp_ntz, mark: date, reached: date, needs: date>>"
    )
    return candidates.select(
        "product_id",
        "mark",
        F.aggregate("steps", no_updates, apply_update).alias("moves"),
    )


def extract_reviews_after_watermarks(
    pages: DataFrame, page_offsets: DataFrame, watermarked: DataFrame
) -> DataFrame:
    """Return the cleaned reviews dated after their crawl's watermark, the ``mark`` column of ``watermarked``."""
    new_dates = explode_crawl_dates(
        watermarked.filter("reached > mark"), "mark"
    ).filter("review_date > mark")
    positions = page_offsets.filter("line_count > 0").withColumn(
        "line_no", F.explode(F.sequence(F.lit(1), "line_count"))
    )
    positions = positions.selectExpr(
        *PAGE_KEYS, "line_no", "lines_before + line_no AS pair_no"
    )
    # Force sort-merge joins: Spark sizes exploded lines by their page files and would broadcast millions of rows.
    dated = new_dates.join(positions.hint("merge"), list(PAIR_KEYS))
    return dated.join(
        explode_review_lines(pages).hint("merge"), [*PAGE_KEYS, "line_no"]
    ).select(
        "product_id",
        "review_date",
        remove_emoji(F.col("review")).alias("review"),
        F.col("crawled_at").alias("loaded_at"),
    )


def extract_new_reviews(
    pages: DataFrame, watermarks: DataFrame, start: date = START_DATE
) -> DataFrame:
    """Return the cleaned reviews appended by loading each product's crawls from ``materialize_pages`` in time order.

    Lines are indexed and dated using counts only. The text is materialized once and shuffled once, at the end.
    """
    page_offsets = materialize(with_page_offsets(pages).drop("lines"))
    with_updates = salted_join(
        page_offsets,
        compute_watermark_updates(page_offsets, watermarks, start),
        ["product_id"],
        PAGE_KEYS,
    )
    watermarked = with_updates.withColumn(
        "mark", watermark_at_arrival(F.col("mark"), F.col("moves"), F.col("crawled_at"))
    )
    return extract_reviews_after_watermarks(pages, page_offsets, watermarked)


def recover_partial_load_reviews(
    pages: DataFrame, stored: DataFrame, start: date = START_DATE
) -> DataFrame:
    """Run ``extract_new_reviews`` on partially loaded crawls, excluding the rows they already wrote to ``stored``.

    The crawls are replayed from the watermarks of all other stored rows, so ``stored`` must go back as
    far as they do. A previously missing page can shift the dates of the lines after it. A line stored
    under its previous date still counts as stored, so no duplicates are introduced.
    """
    review_keys = ["product_id", "review_date", "review"]
    load_keys = ["product_id", "loaded_at"]
    crawls = (
        pages.select(*CRAWL_KEYS)
        .toDF(*load_keys)
        .distinct()
        .withColumn("copies", F.lit(-1))
    )
    stored = salted_join(
        filter_after_date(stored, "review_date", start),
        crawls,
        load_keys,
        ["review_date"],
        "left",
    )
    watermarks = materialize(
        get_stored_watermarks(
            stored.filter("copies IS NULL"), ["product_id"], "review_date"
        )
    )
    expected = extract_new_reviews(pages, watermarks, start).withColumn(
        "copies", F.lit(1)
    )
    combined = expected.unionByName(
        stored.filter("copies < 0").select(*review_keys, "copies"),
        allowMissingColumns=True,
    )
    net_counts = combined.groupBy(*review_keys).agg(
        F.sum("copies").alias("copies"), F.max("loaded_at").alias("loaded_at")
    )
    # Dates with excess copies of a text sort first, so the excess offsets copies missing on other dates.
    text_window = Window.partitionBy("product_id", "review").orderBy(
        F.col("copies") > 0, "review_date"
    )
    missing = net_counts.withColumn(
        "lacking", F.least("copies", F.sum("copies").over(text_window))
    ).filter("lacking > 0")
    return missing.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "lacking"))
    ).select(*review_keys, "loaded_at")


def compare_pairing_methods(
    parsed: DataFrame, pattern: str = SCENT_PATTERN
) -> DataFrame:
    """Return each crawl's daily counts under both pairing methods and flag any differences."""
    parsed = materialize(parsed.select(*PAGE_KEYS, "lines", "dates", "blocks"))
    columns = (
        *CRAWL_KEYS,
        "review_date",
        mentions(F.col("review"), pattern).alias("flagged"),
    )
    by_position = pair_by_position(compute_page_offsets(parsed)).select(
        *columns, F.lit(True).alias("positional")
    )
    by_block = (
        pair_by_block(parsed)
        .filter("review_date IS NOT NULL")
        .select(*columns, F.lit(False).alias("positional"))
    )
    positional = F.col("positional")
    flagged = F.col("flagged")
    return (
        by_position.unionByName(by_block)
        .groupBy(*CRAWL_KEYS, "review_date")
        .agg(
            F.count_if(positional).alias("by_position"),
            F.count_if(~positional).alias("by_block"),
            F.count_if(positional & flagged).alias("flagged_by_position"),
            F.count_if(~positional & flagged).alias("flagged_by_block"),
        )
        .withColumn(
            "differs",
            F.expr(
                "by_position != by_block OR flagged_by_position != flagged_by_block"
            ),
        )
    )


def find_missing_reviews(
    parsed: DataFrame,
    read_stored: Callable[[date], DataFrame],
    start: date = START_DATE,
) -> DataFrame:
    """Return the reviews that occur more often in a single crawl than in the stored table.

    Reviews have no ID, so product, date and text form the key. ``copies_added`` is the number of missing
    copies, and ``late`` flags reviews that a watermark-based load would miss. ``read_stored`` reads the
    table from a given date onward. Its text is fingerprinted before the shuffle.
    """
    review_keys = ["product_id", "review_date", "review"]
    per_crawl = (
        pair_by_block(parsed)
        .filter(F.col("review_date") > start)
        .groupBy(*review_keys, "crawled_at")
        .count()
    )
    crawled_counts = materialize(
        per_crawl.groupBy(*review_keys).agg(
            F.max("count").alias("seen"), F.max("crawled_at").alias("loaded_at")
        )
    )
    min_date = crawled_counts.agg(F.min("review_date")).first()[0] or date.max
    # Older stored rows can neither match a crawled review nor make one late, so the scan skips them.
    recent = filter_after_date(
        read_stored(min_date), "review_date", min_date - timedelta(1)
    )
    digest = fingerprint(F.col("review")).alias("digest")
    stored_counts = recent.groupBy("product_id", "review_date", digest).count()
    return (
        with_watermarks(
            crawled_counts,
            get_stored_watermarks(recent, ["product_id"], "review_date"),
            ["product_id"],
            review_keys,
            start,
        )
        .select("*", digest)
        .join(stored_counts, ["product_id", "review_date", "digest"], "left")
        .selectExpr(
            *review_keys,
            "seen - coalesce(count, 0) AS copies_added",
            "review_date <= mark AS late",
            "loaded_at",
        )
        .filter("copies_added > 0")
    )
