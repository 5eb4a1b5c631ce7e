"""Detect benchmark items in training documents with greedy string tiling, even if their parts are reordered.

A seed is an n-gram of ``min_match`` words, and every tile consists of seeds. Joining document seeds
to item seeds therefore gives an upper bound on each pair's coverage, and only pairs whose bound
reaches the threshold are tiled. This prefilter has no false negatives.

Case, punctuation and whitespace are ignored. Null text is treated as empty and matches nothing; long
texts are not truncated. Rows with the same id (including null) are one document: each text is tiled
separately, and the rows share one result. Items are deduplicated. Other columns are ignored.
An empty corpus produces no rows, and with an empty benchmark no document is contaminated.
"""

import warnings
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotrend.llm.batches import to_list_array, map_text_batches, sanitize_text
from cotrend.llm.corpus import select_id_and_text
from cotrend.llm.tiling import HASH_BASE, Passage, find_greedy_tiles
from cotrend.llm.words import Words
from cotrend.operators.sieve import (
    SLOTS,
    LocalBloomFilter,
    bloom_anti_join,
    build_bloom_filter,
    split_by_bloom_filter,
)
from cotrend.operators.skew import salted_join, get_shuffle_partitions
from cotrend.sources.folders import materialize

# Seeds that occur in the benchmark more often than this are treated as template text.
TEMPLATE_FREQUENCY_THRESHOLD = 16
ITEMS_PER_ROW = 64
# The Bloom filter grows with the number of benchmark seeds, up to 32 MB. Beyond that, seeds are sharded across filters.
SEEDS_PER_SLOT = 2
MAX_SIEVE_SLOTS = 1 << 22
TILES_SCHEMA = "array<struct<item_start: bigint, doc_start: bigint, words: bigint>>"
TILES_ARROW_TYPE = pa.list_(
    pa.struct({"item_start": pa.int64(), "doc_start": pa.int64(), "words": pa.int64()})
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    Each tile needs at least ``min_match`` words, and all tiles at least ``min_words`` in total; a shorter item
    must match in full. Tiles must cover the fraction ``min_coverage`` of the item's non-template words. Template
    words, such as an instruction shared by many items, count only if the item has too few other words for a tile.

    Items with fewer than ``min_match`` words cannot be searched. A warning reports how many were skipped.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_words: int = 8

    def words_needed(self, counted_words: Column, item_words: Column) -> Column:
        """Return how many of an item's counted words must be covered, even if all its other words are."""
        for_min_coverage = F.ceil(
            counted_words * F.lit(self.min_coverage).cast("decimal(10, 9)")
        ).cast("int")
        for_min_words = F.least(item_words, F.lit(self.min_words)) - (
            item_words - counted_words
        )
        return F.greatest(for_min_coverage, for_min_words, F.lit(self.min_match))


def _hash_seed_ngrams(
    text: str, length: int, bloom_filter: LocalBloomFilter | None = None
) -> Column:
    """Return the Karp-Rabin hashes of all ``length``-word n-grams in order, filtered by ``bloom_filter`` if given."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        hashes = word_hashes = words.hashes()
        for shift in range(1, length):
            hashes = hashes[:-1] * HASH_BASE + word_hashes[shift:]
        starts = (
            bloom_filter.passing(hashes) if bloom_filter else np.arange(len(hashes))
        )
        starts = starts[starts + length <= words.offsets[words.owners(starts) + 1]]
        return to_list_array(
            hashes[starts].view(np.int64), np.searchsorted(starts, words.offsets)
        )

    return map_text_batches(hash_batch, "array<bigint>", text)


def _prepare_benchmark_items(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the distinct searchable items, each with a non-null surrogate key ``item``.

    ``seeds`` lists each seed with its position (``place``) and frequency (``uses``, 0 for non-template seeds).
    ``words`` lists the position of each word that counts towards coverage, and the highest ``uses`` among its seeds.
    """
    items = benchmark.select(
        "item_id", sanitize_text("text").alias("item_text")
    ).distinct()
    item_key = F.unhex(F.md5(F.to_json(F.struct("item_id", "item_text"))))
    items = materialize(
        items.withColumns(
            {"item": item_key, "seeds": _hash_seed_ngrams("item_text", rule.min_match)}
        )
    )
    if num_too_short := items.filter("size(seeds) = 0").count():
        warnings.warn(
            f"{num_too_short} items have under {rule.min_match} words and cannot be searched",
            stacklevel=3,
        )

    seeds = items.select("item", F.posexplode("seeds").alias("place", "seed"))
    template_seeds = (
        seeds.groupBy("seed")
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") > TEMPLATE_FREQUENCY_THRESHOLD)
    )
    seeds_with_counts = salted_join(
        seeds, template_seeds, ["seed"], ["item"], "left"
    ).fillna(0, "uses")
    seeds_by_item = seeds_with_counts.groupBy("item").agg(
        F.expr("sort_array(collect_list(struct(place, seed, uses))) AS seeds")
    )
    items = (
        items.drop("seeds")
        .join(seeds_by_item, "item")
        .withColumn("item_words", F.size("seeds") + (rule.min_match - 1))
    )

    def build_word_struct(position: Column) -> Column:
        first_seed = F.greatest(position - (rule.min_match - 1), F.lit(0))
        max_frequency = F.array_max(
            F.slice("seeds", first_seed + 1, position - first_seed + 1)["uses"]
        )
        return F.struct(
            position.cast("bigint").alias("place"), max_frequency.alias("uses")
        )

    items = items.withColumn(
        "words",
        F.transform(F.sequence(F.lit(0), F.col("item_words") - 1), build_word_struct),
    )
    non_template_words = F.filter("words", lambda word: word["uses"] == 0)
    items = items.withColumn(
        "words",
        F.when(
            F.size(non_template_words) >= rule.min_match, non_template_words
        ).otherwise(F.col("words")),
    )
    return materialize(
        items.withColumn(
            "needed", rule.words_needed(F.size("words"), F.col("item_words"))
        )
    )


def _select_informative_seeds(items: DataFrame) -> DataFrame:
    """Select the seeds to join on, with their ``item``, position (``place``) and the word count they must cover.

    Template seeds would pair every document containing them with every item, without covering any non-template
    words. Where template words do count, their seeds are pruned, most frequent first, as long as the pruned seeds
    cannot reach the threshold alone. Their words are then assumed to match, which preserves the upper bound.
    """
    ranked = items.withColumn("covers", F.sort_array("words.uses", asc=False))
    ranked = ranked.withColumn("most_uses", F.element_at("covers", F.col("needed")))
    assumed_matches = F.array_position("covers", F.col("most_uses")) - 1
    informative_seeds = F.filter(
        "seeds", lambda seed: seed["uses"] <= F.col("most_uses")
    )
    return ranked.select(
        "item",
        (F.col("needed") - assumed_matches).alias("to_find"),
        F.inline(informative_seeds),
    ).drop("uses")


def _prefilter_seeds(texts: DataFrame, item_seeds: DataFrame, length: int) -> DataFrame:
    """Bloom-filter each text's distinct seeds against ``item_seeds``. The false positive rate is at most about 1/500."""
    required_slots = max(item_seeds.count() // SEEDS_PER_SLOT, 1)
    slots = min(max(1 << required_slots.bit_length(), SLOTS), MAX_SIEVE_SLOTS)
    num_shards = -(-required_slots // slots)
    shard_results = []
    for shard in range(num_shards):
        shard_seeds = item_seeds.filter(
            F.pmod(F.xxhash64("seed"), F.lit(num_shards)) == shard
        )
        candidate_seeds = _hash_seed_ngrams(
            "text",
            length,
            LocalBloomFilter(
                build_bloom_filter(shard_seeds, F.col("seed"), slots), slots
            ),
        )
        shard_results.append(
            materialize(
                texts.select(
                    "id", F.explode(F.array_distinct(candidate_seeds)).alias("seed")
                )
            )
        )
    return reduce(DataFrame.union, shard_results)


def find_candidate_pairs(texts: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Return the ``(id, item)`` pairs that share enough seeds to reach the coverage threshold."""
    item_seeds = materialize(_select_informative_seeds(items))
    doc_seeds = _prefilter_seeds(texts, item_seeds, length)
    matched_seeds = salted_join(doc_seeds, item_seeds, ["seed"], ["id"])
    pairs = matched_seeds.groupBy("id", "item", "to_find").agg(
        F.collect_set("place").alias("places")
    )
    covered_positions = F.array_distinct(
        F.flatten(
            F.transform("places", lambda start: F.sequence(start, start + (length - 1)))
        )
    )
    return pairs.filter(F.size(covered_positions) >= F.col("to_find")).select(
        "id", "item"
    )


def _compute_tilings(text: str, item_texts: str, min_match: int) -> Column:
    """Compute the greedy string tiling between a document and each of its candidate items."""

    def tile_document(texts: list[str]) -> list:
        words = Words(pa.array(texts, pa.large_string()))
        hashes = words.hashes()
        spans = enumerate(pairwise(words.offsets))
        doc, *items = (
            Passage(words.of_text(index), hashes[start:stop])
            for index, (start, stop) in spans
        )
        return [find_greedy_tiles(item, doc, min_match) for item in items]

    @F.arrow_udf(f"array<{TILES_SCHEMA}>")
    def tile_batch(docs: pa.Array, items: pa.Array) -> pa.Array:
        return pa.array(
            [
                tile_document([doc.as_py(), *doc_items.as_py()])
                for doc, doc_items in zip(docs, items)
            ],
            pa.list_(TILES_ARROW_TYPE),
        )

    return tile_batch(sanitize_text(text), item_texts)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per match between a row of ``docs`` and an item of ``benchmark`` (item_id, text).

    The columns are the document id, ``item_id``, ``coverage`` of the item's counted words, and ``tiles`` (longest first).
    """
    texts = select_id_and_text(docs, id_col, text_col)
    items = _prepare_benchmark_items(benchmark, rule)
    candidates = materialize(find_candidate_pairs(texts, items, rule.min_match))
    counted_positions = F.col("words.place").alias("counted")
    item_details = items.select(
        "item",
        F.struct(
            "item_id", "item_words", "needed", "item_text", counted_positions
        ).alias("details"),
    )
    block = F.floor(
        (F.row_number().over(Window.partitionBy("id").orderBy("item")) - 1)
        / ITEMS_PER_ROW
    )
    blocks = salted_join(candidates, item_details, ["item"], ["id"]).withColumn(
        "block", block
    )
    blocks = blocks.groupBy(F.col("id").alias("suspect"), "block").agg(
        F.collect_list("details").alias("items")
    )

    candidate_texts, _ = split_by_bloom_filter(texts, "id", candidates.select("id"))
    joined = candidate_texts.join(blocks, F.col("id").eqNullSafe(F.col("suspect")))
    joined = joined.repartition(get_shuffle_partitions(joined), "id", "block")
    tiled = joined.select(
        "id",
        "items",
        _compute_tilings("text", "items.item_text", rule.min_match).alias("tiles"),
    )
    pairs = tiled.select("id", F.inline(F.arrays_zip("items", "tiles")))
    positions_expr = "flatten(transform(tiles, tile -> sequence(tile.item_start, tile.item_start + tile.words - 1))) AS places"
    pairs = pairs.selectExpr("*", positions_expr).withColumn(
        "covered", F.size(F.array_intersect("places", "items.counted"))
    )
    meets_min_words = F.size("places") >= F.least(
        "items.item_words", F.lit(rule.min_words)
    )
    return pairs.filter(meets_min_words & F.expr("covered >= items.needed")).select(
        F.col("id").alias(id_col),
        "items.item_id",
        F.expr("covered / size(items.counted) AS coverage"),
        "tiles",
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``contaminated`` flag and ``leaked_items`` count.

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties
    broken by smallest id. They are null for uncontaminated documents.
    """
    matches = find_contamination(docs, benchmark, rule, id_col, text_col).toDF(
        "suspect", "item_id", "coverage", "tiles"
    )
    summary = matches.groupBy("suspect").agg(
        F.count_distinct(F.struct("item_id")).alias("leaked_items"),
        F.min(F.struct(-F.col("coverage"), "item_id", "coverage", "tiles")).alias(
            "best"
        ),
    )
    ids = docs.select(F.col(id_col).alias("id"))
    return ids.join(summary, F.col("id").eqNullSafe(F.col("suspect")), "left").select(
        F.col("id").alias(id_col),
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("leaked_items", F.lit(0)).alias("leaked_items"),
        "best.item_id",
        "best.coverage",
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop documents that leak a benchmark item and return the remaining rows unchanged."""
    matches = find_contamination(docs, benchmark, rule, id_col, text_col)
    return bloom_anti_join(docs, id_col, materialize(matches.select(matches[0])))
